"""Reading and writing shop table snapshots.

A snapshot is a folder with one Parquet dataset per table (``<name>.parquet``).
``Store`` opens the tables lazily under their declared schemas; it never
collects data, it only builds DataFrames.
"""

from __future__ import annotations

import os
from concurrent.futures import ThreadPoolExecutor
from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.sources.schemas import ALL_TABLES, SHOP_TABLES


class SchemaMismatch(ValueError):
    """A stored table lacks a declared column or holds one of the wrong kind."""


def conform(df: DataFrame, schema: T.StructType, table: str = "table") -> DataFrame:
    """Project ``df`` onto ``schema``: every declared column, in order, cast where
    the stored type differs.  A missing column raises ``SchemaMismatch``; a type
    that cannot be cast fails when Spark analyses the projection."""
    have = {f.name.lower(): f for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        src = have.get(field.name.lower())
        if src is None:
            raise SchemaMismatch(f"{table}: missing column {field.name!r}")
        col = F.col(f"`{src.name}`")
        if src.dataType != field.dataType:
            if isinstance(src.dataType, (T.StructType, T.ArrayType, T.MapType)) and not isinstance(
                field.dataType, type(src.dataType)
            ):
                raise SchemaMismatch(
                    f"{table}.{field.name}: {src.dataType.simpleString()} cannot become "
                    f"{field.dataType.simpleString()}"
                )
            col = col.cast(field.dataType)
        cols.append(col.alias(field.name))
    return df.select(*cols)


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, in whichever file system ``path`` names."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark._jsc.hadoopConfiguration()).exists(target)


def is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` names one file rather than a folder, in any file system."""
    target = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = target.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.exists(target) and files.getFileStatus(target).isFile()


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def load_table(
    spark: SparkSession,
    name: str,
    source: str,
    fmt: str = "parquet",
    schema: T.StructType | None = None,
) -> DataFrame:
    """Read one shop table from a snapshot folder (or a direct path) under its
    declared schema.  Parquet, ORC and JSON sources are read as stored and then
    conformed; CSV and JSON text get the schema directly, so nothing is inferred."""
    schema = schema or ALL_TABLES[name]
    path = source if source.endswith(f".{fmt}") or not os.path.isdir(source) else table_path(source, name)
    if fmt in ("csv", "json"):
        reader = spark.read.schema(schema)
        if fmt == "csv":
            reader = reader.option("header", "true")
        return reader.format(fmt).load(path)
    return conform(spark.read.format(fmt).load(path), schema, name)


def load_jdbc_table(spark: SparkSession, name: str, url: str, properties: dict[str, str],
                    num_partitions: int = 64) -> DataFrame:
    """Read one shop table from the shop's relational database over JDBC, in
    ``num_partitions`` parallel range reads split on ``id``, then conform it to
    the declared schema.  The id bounds come from one single-row query."""
    bounds = spark.read.jdbc(url, f"(SELECT MIN(id) AS lo, MAX(id) AS hi FROM {name}) b",
                             properties=properties).first()
    if bounds is None or bounds["lo"] is None:
        return empty_table(spark, name)
    df = spark.read.jdbc(url, name, column="id", lowerBound=int(bounds["lo"]),
                         upperBound=int(bounds["hi"]) + 1, numPartitions=num_partitions,
                         properties=properties)
    return conform(df, ALL_TABLES[name], name)


def empty_table(spark: SparkSession, name: str) -> DataFrame:
    return spark.createDataFrame([], ALL_TABLES[name])


class Store:
    """An immutable set of shop tables.  ``store.products`` or
    ``store["products"]`` gives the DataFrame; ``with_tables`` returns a new
    store with some tables replaced (the result of a batch of changes)."""

    def __init__(self, spark: SparkSession, tables: Mapping[str, DataFrame] | None = None,
                 root: str | None = None):
        self.spark = spark
        self.root = root
        self._tables: dict[str, DataFrame] = dict(tables or {})

    @classmethod
    def open(cls, spark: SparkSession, root: str) -> "Store":
        return cls(spark, root=root)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._tables:
            if self.root is None:
                raise KeyError(name)
            path = table_path(self.root, name)
            if name not in SHOP_TABLES and not path_exists(self.spark, path):
                self._tables[name] = empty_table(self.spark, name)
            else:
                self._tables[name] = load_table(self.spark, name, path)
        return self._tables[name]

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name in ("spark", "root"):
            raise AttributeError(name)
        try:
            return self[name]
        except KeyError as exc:
            raise AttributeError(name) from exc

    def with_tables(self, **tables: DataFrame) -> "Store":
        merged = {**self._tables, **tables}
        return Store(self.spark, merged, self.root)

    def names(self) -> Iterable[str]:
        return list(SHOP_TABLES)


def load_shop_tables(store: Store) -> DataFrame:
    """One row per shop table with the number of rows read (repeats included).

    Every table is read under its declared schema, so a missing column or an
    uncastable type fails here rather than deep inside a report."""
    parts = [
        store[name].agg(F.count(F.lit(1)).alias("rows")).select(
            F.lit(name).alias("table_name"), F.col("rows")
        )
        for name in SHOP_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def write_tables(tables: Mapping[str, DataFrame], path: str, mode: str = "errorifexists",
                 concurrent: bool = True) -> str:
    """Persist a snapshot: one Parquet dataset per table under ``path``.

    The tables are written as concurrent Spark jobs.  The default mode refuses
    to overwrite, so every snapshot goes to a fresh folder and a half-written
    one never replaces a good one."""
    items = list(tables.items())
    if not items:
        return path
    if not concurrent:
        for name, df in items:
            df.write.mode(mode).parquet(table_path(path, name))
        return path
    with ThreadPoolExecutor(max_workers=min(8, len(items))) as pool:
        futures = [pool.submit(df.write.mode(mode).parquet, table_path(path, name)) for name, df in items]
        for f in futures:
            f.result()
    return path


def snapshot(store: Store, path: str, names: Iterable[str] | None = None) -> Store:
    """Write the store's tables to ``path`` and reopen them from there, which
    also cuts the lineage of long chains of changes."""
    names = list(names or SHOP_TABLES)
    write_tables({n: store[n] for n in names}, path)
    return Store.open(store.spark, path)
