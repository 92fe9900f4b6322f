"""Nesting child rows under their parent in a fixed order.

``collect_list`` gives no order, so children are collected as structs that
lead with their sort keys, sorted with ``array_sort`` and then projected to
the wanted fields.  Each child table is aggregated on its own before any join,
so two child tables never multiply each other's rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoplake.functions.values import since_epoch


def ordered_children(children: DataFrame, key: str, sort_keys: Sequence[Column],
                     value: Column, alias: str) -> DataFrame:
    """One row per ``key`` with ``alias`` = array of ``value`` ordered by
    ``sort_keys`` (ascending; negate or invert a key for descending)."""
    fields = [k.alias(f"k{i}") for i, k in enumerate(sort_keys)] + [value.alias("v")]
    return (
        children.groupBy(key)
        .agg(F.array_sort(F.collect_list(F.struct(*fields))).alias("_sorted"))
        .select(key, F.transform("_sorted", lambda s: s["v"]).alias(alias))
    )


def children_of(children: DataFrame, key: str, parents: DataFrame, parent_key: str = "id") -> DataFrame:
    """The child rows of ``parents``: chosen before they are grouped, so that a page of
    parents costs no aggregate over all children."""
    return children.join(parents.select(F.col(parent_key).alias(key)), key, "left_semi")


def attach(parent: DataFrame, nested: DataFrame, key_left: str, key_right: str,
           alias: str, empty: Column) -> DataFrame:
    """Left-join a nested child aggregate and turn a missing one into ``empty``."""
    n = nested.withColumnRenamed(key_right, "_nest_key")
    return (
        parent.join(n, parent[key_left] == n["_nest_key"], "left")
        .drop("_nest_key")
        .withColumn(alias, F.coalesce(F.col(alias), empty))
    )


def latest_value_map(rows: DataFrame, key: str, map_key: Column, map_value: Column,
                     order: Column, alias: str) -> DataFrame:
    """One row per ``key`` with a map from ``map_key`` to the ``map_value`` of
    the row with the highest ``order`` for that map key.  Repeated map keys are
    settled before the map is built, so map construction never sees a duplicate."""
    latest = (
        rows.groupBy(key, map_key.alias("_mk"))
        .agg(F.max_by(map_value, order).alias("_mv"))
    )
    return latest.groupBy(key).agg(
        F.map_from_entries(F.array_sort(F.collect_list(F.struct("_mk", "_mv")))).alias(alias)
    )


def newest_first_key(ts: Column) -> Column:
    """An ascending sort key that orders timestamps newest first, nulls last."""
    return F.coalesce(-since_epoch(ts), F.lit(9223372036854775807))
