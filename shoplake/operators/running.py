"""Running totals that split a long group over many tasks."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.operators.ids import BUCKET_WIDTH


def running_total(rows: DataFrame, group: Sequence[str], order_col: str, value_col: str,
                  total_col: str, width: int = BUCKET_WIDTH) -> DataFrame:
    """Add the sum of ``value_col`` over the group's rows up to and with each row, in
    the order of ``order_col`` (an integer, unique within a group).

    Rows are summed within ranges of ``width`` order values, each range of a group in a
    task of its own; only one row per range is put in sequence for the group."""
    keyed = rows.withColumn("_range", F.floor(F.col(order_col) / F.lit(width)))
    sums = keyed.groupBy(*group, "_range").agg(F.sum(value_col).alias("_sum"))
    earlier = Window.partitionBy(*group).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select(*group, "_range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy(*group, "_range").orderBy(order_col).rowsBetween(Window.unboundedPreceding, 0)
    inside = keyed.withColumn("_inside", F.coalesce(F.sum(value_col).over(within), F.lit(0)))
    return inside.join(before, [*group, "_range"]).withColumn(
        total_col, F.col("_before") + F.col("_inside")).drop("_range", "_before", "_inside")
