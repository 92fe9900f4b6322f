"""Exact, order-dependent "add unless it would exceed a cap" over a sequence.

Each line (for example a cart line) starts at ``used = 0`` under a cap ``C``;
its requests arrive in order and an add of ``d`` is accepted only when
``used + d <= C``.  Whether a request is accepted depends on every earlier
acceptance, so this is not a running sum.

A line of up to ``CHUNK_SIZE`` requests is replayed in one row.  A longer one is never
gathered.  It is decided in passes, each a running total spread over many tasks: of
the requests that could still fit, all are accepted up to the first whose total exceeds
what is left.  That one is refused, and so is every later one of its size or more, so
a line needs no more passes than its requests have different sizes.  Neither the cap
nor the number of requests changes how much a task holds.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.operators.materialize import materialize
from shoplake.operators.running import running_total

CHUNK_SIZE = 1024


def capped_fold(requests: DataFrame, line: Sequence[str], order_col: str, delta_col: str,
                cap_col: str, chunk_size: int = CHUNK_SIZE) -> DataFrame:
    """Label each request with ``accepted`` and ``used_after``.

    ``requests`` has the line key columns (never null), a unique integer ``order_col`` per
    line, ``delta_col`` (a positive int, or null for a request that cannot be
    accepted but still reports the state) and ``cap_col`` (same on every row of
    a line; a negative cap accepts nothing)."""
    line = list(line)
    r = requests.select(*line, F.col(order_col).cast("bigint").alias("_o"), F.col(delta_col).cast("int").alias("_d"),
                        F.col(cap_col).cast("int").alias("_cap"))
    sizes = r.groupBy(*line).count().filter(F.col("count") > chunk_size).select(*line)
    if sizes.isEmpty():
        folded = _replayed(r, line)
    else:
        long = materialize(sizes)
        folded = _replayed(r.join(long, line, "left_anti"), line).unionByName(_in_passes(materialize(r.join(long, line)), line))
    return folded.withColumnRenamed("_o", order_col)


def _replayed(r: DataFrame, line: list[str]) -> DataFrame:
    """Fold lines whose requests fit in one row."""
    steps = F.array_sort(F.collect_list(F.struct(F.col("_o").alias("o"), F.col("_d").alias("d"))))
    lines = r.groupBy(*line).agg(F.first("_cap").alias("_cap"), steps.alias("_steps"))

    def step(acc, s):
        fits = F.coalesce(s["d"] <= F.col("_cap") - acc["u"], F.lit(False))
        used = F.when(fits, acc["u"] + s["d"]).otherwise(acc["u"])
        return F.struct(used.alias("u"), F.concat(acc["out"], F.array(F.struct(
            s["o"].alias("o"), fits.alias("a"), used.alias("u")))).alias("out"))

    start = F.struct(F.lit(0).alias("u"), F.array().cast("array<struct<o:bigint,a:boolean,u:int>>").alias("out"))
    return lines.select(*line, F.explode(F.aggregate("_steps", start, step)["out"]).alias("_r")).select(
        *line, F.col("_r.o").alias("_o"), F.col("_r.a").alias("accepted"), F.col("_r.u").alias("used_after"))


def _in_passes(r: DataFrame, line: list[str]) -> DataFrame:
    """Fold lines of any length."""
    left = r.groupBy(*line).agg(F.first("_cap").cast("bigint").alias("_left"), F.lit(None).cast("bigint").alias("_done"))
    taken = []
    while taken == [] or not left.isEmpty():
        fitting = r.join(left, line).filter((F.col("_d") <= F.col("_left")) & (F.col("_done").isNull() | (F.col("_o") > F.col("_done"))))
        totals = materialize(running_total(fitting, line, "_o", "_d", "_total").select(*line, "_o", "_d", "_left", "_total"))
        taken.append(totals.filter("_total <= _left").select(*line, "_o", "_d"))
        left = materialize(totals.groupBy(*line).agg(
            F.min(F.when(F.col("_total") > F.col("_left"), F.col("_o"))).alias("_done"),
            (F.first("_left") - F.coalesce(F.max(F.when(F.col("_total") <= F.col("_left"), F.col("_total"))), F.lit(0))).alias("_left")
        ).filter("_done is not null"))
    accepted = reduce(DataFrame.unionByName, taken).withColumnRenamed("_d", "_used")
    labelled = r.drop("_d").join(accepted, [*line, "_o"], "left")
    return running_total(labelled, line, "_o", "_used", "_total").select(
        *line, "_o", F.col("_used").isNotNull().alias("accepted"), F.col("_total").cast("int").alias("used_after"))
