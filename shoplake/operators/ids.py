"""Dense, ordered ids for new rows without a global window.

A window over the whole table would pull every row into one task.  Instead
rows are bucketed by their ordering key, each bucket is numbered on its own,
and the bucket sizes (one small row per bucket) are turned into running
offsets.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A bucket is numbered in one task.  Arrival numbers of millions of requests must fill
# many of them, while a row per bucket still fits a broadcast.
BUCKET_WIDTH = 1 << 14


def next_id(table: DataFrame, id_col: str = "id") -> DataFrame:
    """One row, ``_base``: the highest id of ``table`` (0 when empty)."""
    return table.agg(F.coalesce(F.max(id_col), F.lit(0)).cast("bigint").alias("_base"))


def assign_ids(rows: DataFrame, order_col: str, base: DataFrame | int,
               id_col: str = "id", width: int = BUCKET_WIDTH,
               then: tuple[str, ...] = ()) -> DataFrame:
    """Number ``rows`` 1, 2, ... in ``order_col`` order (unique values), plus
    ``base`` (an int or a one-row DataFrame with column ``_base``).

    ``order_col`` should be a non-negative integer such as an arrival number;
    ``then`` breaks ties between rows sharing an ``order_col`` value."""
    bucket = F.floor(F.col(order_col) / F.lit(width)).cast("bigint")
    keyed = rows.withColumn("_bucket", bucket)
    sizes = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select(
        "_bucket",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ).alias("_offset"),
    )
    # One row per ``width`` arrival numbers: small by construction.
    numbered = keyed.join(F.broadcast(offsets), "_bucket").withColumn(
        "_local", F.row_number().over(Window.partitionBy("_bucket").orderBy(order_col, *then))
    )
    if isinstance(base, DataFrame):
        numbered = numbered.crossJoin(F.broadcast(base))
        base_col: Column = F.col("_base")
    else:
        base_col = F.lit(int(base))
    return numbered.withColumn(
        id_col, (base_col + F.col("_offset") + F.col("_local")).cast("bigint")
    ).drop("_bucket", "_offset", "_local", "_base")
