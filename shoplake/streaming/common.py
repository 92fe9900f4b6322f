"""Shared pieces of the streaming jobs.

Each stream reads the request log as files arriving in a folder, keeps its
progress in a checkpoint, and writes the rows a micro-batch changed to a
folder named after the batch id.  A batch that is replayed after a failure
overwrites its own folder, so replays never double-count.  The current state
is the newest version of each key across the batch folders, laid over the
opening table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplake.sources.schemas import COMMAND_LOG
from shoplake.sources.tables import is_file


def log_stream(spark: SparkSession, source: str, max_files: int | None = None) -> DataFrame:
    """The request log as a stream of Parquet files.  ``source`` is the folder
    files arrive in; a single file is watched through its folder, filtered by
    its name."""
    reader = spark.readStream.schema(COMMAND_LOG)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    if is_file(spark, source):
        folder, _, name = source.rpartition("/")
        return reader.option("pathGlobFilter", name).parquet(folder or ".")
    return reader.parquet(source)


def batch_folder(out: str, batch_id: int) -> str:
    return f"{out.rstrip('/')}/batch={batch_id:012d}"


def write_batch(df: DataFrame, out: str, batch_id: int) -> None:
    df.write.mode("overwrite").parquet(batch_folder(out, batch_id))


def run_available(query_builder, checkpoint: str) -> None:
    """Start a query over everything available now and wait for it."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()


def latest_per_key(spark: SparkSession, out: str, keys: list[str], cols: list[str], only: str = "true") -> DataFrame:
    """The newest version of every key written by any batch, among the rows that satisfy
    the condition ``only``."""
    changes = spark.read.parquet(out).filter(only)
    newest = F.max_by(F.struct(*cols), "batch").alias("_v")
    return changes.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in cols])


def overlay(opening: DataFrame, changed: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """``opening`` with the columns of keys present in ``changed`` replaced."""
    c = changed.select(F.col(key).alias("_k"), *[F.col(x).alias(f"_n_{x}") for x in cols])
    joined = opening.join(c, opening[key] == c["_k"], "left")
    return joined.select(*[F.when(F.col("_k").isNotNull(), F.col(f"_n_{x}")).otherwise(opening[x]).alias(x)
                           if x in cols else opening[x] for x in opening.columns])
