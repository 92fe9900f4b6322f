"""Shared steps of the change jobs."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.text import strip
from shoplake.sources.tables import Store


@dataclass
class Changes:
    """The outcome of a batch of requests: one DataFrame describing what was
    decided, and new versions of the tables the batch changed."""

    outcomes: DataFrame
    tables: dict[str, DataFrame] = field(default_factory=dict)


def actor_key(r: DataFrame) -> Column:
    """The actor of a request as a join key.  Guests have no account: each of their
    requests gets a key of its own below zero, so a shuffle spreads them evenly."""
    return F.coalesce(r["actor_id"], -1 - r["seq"])


def with_actor(r: DataFrame, store: Store, admin: bool = False, alias: str = "actor_ok") -> DataFrame:
    """Flag requests whose actor is an active account (and an admin when
    ``admin``).  Admins are few, so that side stays small."""
    users = store.users.filter(F.col("status") == "active")
    if admin:
        users = users.filter(F.col("role") == "admin")
    ok = users.select(F.col("id").alias("_actor")).withColumn(alias, F.lit(True))
    return (r.join(ok, actor_key(r) == ok["_actor"], "left").drop("_actor")
            .withColumn(alias, F.coalesce(F.col("actor_id").isNotNull() & F.col(alias), F.lit(False))))


def lookup(r: DataFrame, table: DataFrame, left_key: Column | str, right_key: str,
           cols: Sequence[str], prefix: str) -> DataFrame:
    """Left-join a few columns of ``table`` by key, renamed ``prefix + name``,
    plus ``prefix + 'found'``."""
    right = table.select(F.col(right_key).alias(f"{prefix}key"),
                         *[F.col(c).alias(f"{prefix}{c}") for c in cols],
                         F.lit(True).alias(f"{prefix}found"))
    lk = F.col(left_key) if isinstance(left_key, str) else left_key
    out = r.join(right, lk == right[f"{prefix}key"], "left").drop(f"{prefix}key")
    return out.withColumn(f"{prefix}found", F.coalesce(F.col(f"{prefix}found"), F.lit(False)))


def first_per_key(valid: DataFrame, keys: Sequence[str], order: str = "seq",
                  alias: str = "_first") -> DataFrame:
    """The lowest ``order`` value of each key, as a small per-key table."""
    return valid.groupBy(*keys).agg(F.min(order).alias(alias))


def mark_first(r: DataFrame, valid_col: str, keys: Sequence[str], order: str = "seq") -> DataFrame:
    """``accepted`` = the request is valid and the earliest valid one of its key."""
    firsts = first_per_key(r.filter(F.col(valid_col)), keys, order)
    out = r.join(firsts, list(keys), "left")
    return out.withColumn("accepted", F.coalesce(F.col(valid_col) & (F.col(order) == F.col("_first")),
                                                 F.lit(False))).drop("_first")


def last_values(accepted: DataFrame, key: str, cols: Sequence[str], order: str = "seq") -> DataFrame:
    """Per key, the last non-null value of each column in ``order``, and the
    ``ts`` of the last request."""
    aggs = [F.max_by(F.col(c), F.when(F.col(c).isNotNull(), F.col(order))).alias(c) for c in cols]
    return accepted.groupBy(key).agg(*aggs, F.max_by("ts", order).alias("last_ts"))


def clean_text(col: Column) -> Column:
    return strip(col)


def bool_or_false(col: Column) -> Column:
    return F.coalesce(col, F.lit(False))
