"""Ordering operators: global top-k, top-k per key and pages.

Global top-k compiles to ``TakeOrderedAndProject`` (a bounded heap per task,
then a merge of n rows per task).  Per-key top-k filters directly on
``row_number``, which Spark turns into a ``WindowGroupLimit`` applied before
and after the shuffle, so a hot key never ships more than n rows per task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoplake.functions.values import since_epoch


def top_k(df: DataFrame, order: Sequence[Column], n: int | None) -> DataFrame:
    """The first n rows in ``order`` (every row when n is None)."""
    out = df.orderBy(*order)
    return out if n is None else out.limit(n)


def page(df: DataFrame, order: Sequence[Column], page_no: int, limit: int,
         rank_col: str | None = "rank") -> DataFrame:
    """Rows ``(page_no - 1) * limit + 1`` to ``page_no * limit`` of ``df`` in
    ``order``, with their 1-based rank over the whole ordering.

    Only ``page_no * limit`` rows survive the per-task heaps, so the cost grows
    with the page's end, not with the table.  To rank a whole table use
    ``global_rank``."""
    page_no = max(int(page_no), 1)
    end = page_no * int(limit)
    top = df.orderBy(*order).limit(end)
    # The n-row head is small by construction; ranking it needs one partition.
    ranked = top.withColumn(rank_col or "_rank", F.row_number().over(Window.orderBy(*order)))
    ranked = ranked.filter(F.col(rank_col or "_rank") > end - limit)
    return ranked if rank_col else ranked.drop("_rank")


def rank_within(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column],
                n: int | None = None, rank_col: str = "rank",
                first: int | None = None) -> DataFrame:
    """Rank rows within each key by ``order`` (1-based, ties broken by the
    order itself) and keep ranks ``first`` to ``n``."""
    w = Window.partitionBy(*keys).orderBy(*order)
    out = df.withColumn(rank_col, F.row_number().over(w))
    if n is not None:
        out = out.filter(F.col(rank_col) <= n)
    if first is not None:
        out = out.filter(F.col(rank_col) >= first)
    return out


def global_rank(df: DataFrame, bucket: Column, order: Sequence[Column], rank_col: str = "rank") -> DataFrame:
    """1-based rank of every row in ``order`` without a single-partition window.

    ``bucket`` is an integer that never decreases along ``order`` (for a
    newest-first order, for example, minus the day of the timestamp).  Rows
    are numbered within their bucket and shifted by the sizes of all earlier
    buckets, which form a small table of one row per bucket."""
    keyed = df.withColumn("_bucket", bucket)
    sizes = keyed.groupBy("_bucket").agg(F.count(F.lit(1)).alias("_n"))
    offsets = sizes.select("_bucket", F.coalesce(
        F.sum("_n").over(Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)),
        F.lit(0)).alias("_offset"))
    # One row per bucket (per day of data): small by construction.
    numbered = keyed.join(F.broadcast(offsets), "_bucket").withColumn(
        "_local", F.row_number().over(Window.partitionBy("_bucket").orderBy(*order)))
    return numbered.withColumn(rank_col, (F.col("_offset") + F.col("_local")).cast("int")).drop(
        "_bucket", "_offset", "_local")


def rank_by_text(df: DataFrame, keys: Sequence[str], text: Column, then: Sequence[Column],
                 rank_col: str = "rank", beginning: int = 4) -> DataFrame:
    """1-based rank of every row within ``keys`` by ``text`` (nulls first) and ``then``,
    without sorting a whole key in one task.

    Rows are numbered among those whose text begins with the same few characters
    and shifted by the number of rows with earlier beginnings."""
    keyed = df.withColumn("_begins", F.coalesce(F.substring(text, 1, beginning), F.lit("")))
    sizes = keyed.groupBy(*keys, "_begins").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy("_begins").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*keys, "_begins", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    local = F.row_number().over(Window.partitionBy(*keys, "_begins").orderBy(text.asc_nulls_first(), *then))
    return keyed.withColumn("_local", local).join(offsets, [*keys, "_begins"]).withColumn(
        rank_col, F.col("_offset") + F.col("_local")).drop("_begins", "_offset", "_local")


def newest_first_bucket(ts: Column) -> Column:
    """A ``global_rank`` bucket for newest-first orders: minus the day number,
    with null times in a last bucket of their own."""
    day = F.floor(since_epoch(ts, "SECOND") / F.lit(86400)).cast("bigint")
    return F.coalesce(-day, F.lit(9223372036854775807))
