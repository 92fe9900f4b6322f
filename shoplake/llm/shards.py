"""Shards of near-equal size through fixed virtual slots.

A record's id is hashed into one of ``SLOTS`` virtual slots, for ever.  Only the
map from slots to shards changes: it is balanced by the bytes in each slot and
kept as a versioned table.  To rebalance or to add shards, a new version of the
map moves a few whole slots, and no record is hashed anew.
"""

from __future__ import annotations

import heapq

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

SLOTS = 4096
MAP_SCHEMA = "version int, virtual_slot int, shard int, bytes bigint, rows bigint"


def virtual_slot(doc_id: Column, text: Column) -> Column:
    """The text counts too, so that rows without an id, or with the same one, spread out."""
    return F.pmod(F.xxhash64(doc_id, text), F.lit(SLOTS)).cast("int")


def record_size(text: Column) -> Column:
    """UTF-8 bytes of the text plus eight for the id."""
    return (F.coalesce(F.octet_length(text), F.lit(0)) + 8).cast("bigint")


def slot_sizes(docs: DataFrame) -> DataFrame:
    """``virtual_slot``, ``bytes`` and ``rows``: at most ``SLOTS`` rows."""
    return docs.groupBy(virtual_slot(F.col("doc_id"), F.col("text")).alias("virtual_slot")).agg(
        F.sum(record_size(F.col("text"))).alias("bytes"), F.count("*").alias("rows"))


def balanced_map(spark: SparkSession, sizes: DataFrame, shards: int) -> DataFrame:
    """Version 1 of the slot map: each slot, largest first, goes to the shard with
    the fewest bytes.  Empty slots are mapped too, so later records have a place."""
    known = {r["virtual_slot"]: (r["bytes"], r["rows"]) for r in sizes.collect()}  # at most SLOTS rows
    loads = [(0, 0, shard) for shard in range(shards)]
    rows = []
    for slot in sorted(range(SLOTS), key=lambda s: (-known.get(s, (0, 0))[0], s)):
        size, count = known.get(slot, (0, 0))
        load, slots, shard = heapq.heappop(loads)
        heapq.heappush(loads, (load + size, slots + 1, shard))
        rows.append((1, slot, shard, size, count))
    return spark.createDataFrame(rows, MAP_SCHEMA)


def rebalanced_map(spark: SparkSession, slot_map: DataFrame, sizes: DataFrame, shards: int) -> DataFrame:
    """The next version of the map for ``shards`` shards (no fewer than before) and
    the present slot sizes.  A slot moves from the fullest shard to the emptiest
    as long as that lowers the larger of the two; all others stay."""
    known = {r["virtual_slot"]: (r["bytes"], r["rows"]) for r in sizes.collect()}
    old = slot_map.collect()  # SLOTS rows
    held: list[list[tuple[int, int]]] = [[] for _ in range(shards)]
    for r in old:
        heapq.heappush(held[r["shard"]], (known.get(r["virtual_slot"], (0, 0))[0], r["virtual_slot"]))
    loads = [sum(size for size, _ in slots) for slots in held]
    while True:
        full, empty = loads.index(max(loads)), loads.index(min(loads))
        gap = loads[full] - loads[empty]
        fitting = [x for x in held[full] if 0 < x[0] < gap]
        if not fitting:
            break
        moved = min(fitting, key=lambda x: (abs(gap - 2 * x[0]), x))
        held[full].remove(moved)
        held[empty].append(moved)
        loads[full] -= moved[0]
        loads[empty] += moved[0]
    version = max(r["version"] for r in old) + 1
    return spark.createDataFrame(
        [(version, slot, shard, *known.get(slot, (0, 0))) for shard, slots in enumerate(held) for _, slot in slots], MAP_SCHEMA)


def save_map(slot_map: DataFrame, folder: str) -> None:
    """Add one version to the stored maps; a version that exists is an error."""
    version = slot_map.first()["version"]
    slot_map.coalesce(1).write.parquet(f"{folder}/version={version}")


def load_map(spark: SparkSession, folder: str, version: int) -> DataFrame:
    return spark.read.schema(MAP_SCHEMA).parquet(f"{folder}/version={version}").withColumn("version", F.lit(version))


def assign_shards(docs: DataFrame, slot_map: DataFrame) -> DataFrame:
    """``doc_id``, ``size``, ``text_crc32``, ``virtual_slot``, ``shard`` and ``slot``
    for every row of ``docs``.  ``slot`` is the row's place in its shard, from 0
    without gaps.  Rows are numbered within their virtual slot, and each virtual
    slot starts where the one before it in the shard ends, so no task needs a whole
    shard.  A null text has no bytes, and the
    checksum of nothing.  Repeated rows each take a place."""
    rows = docs.select(
        "doc_id", record_size(F.col("text")).alias("size"),
        F.crc32(F.coalesce(F.encode("text", "UTF-8"), F.lit(b""))).alias("text_crc32"),
        virtual_slot(F.col("doc_id"), F.col("text")).alias("virtual_slot"))
    before = Window.partitionBy("shard").orderBy("virtual_slot").rowsBetween(Window.unboundedPreceding, -1)
    starts = slot_map.select("virtual_slot", "shard", F.coalesce(F.sum("rows").over(before), F.lit(0)).alias("start"))
    place = F.row_number().over(Window.partitionBy("virtual_slot").orderBy("doc_id", "text_crc32", "size"))
    return rows.withColumn("place", place).join(F.broadcast(starts), "virtual_slot").select(  # SLOTS rows
        "doc_id", "size", "text_crc32", "virtual_slot", "shard", (F.col("start") + F.col("place") - 1).cast("bigint").alias("slot"))
