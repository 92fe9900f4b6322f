"""Connected components of a link table."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.storage import stored


def _local_stars(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join each batch's links by union-find and point every node at the
    smallest node that it reaches within the batch."""
    for batch in batches:
        parent: dict = {}

        def root(x):
            while parent.setdefault(x, x) != x:
                parent[x] = parent[parent[x]]
                x = parent[x]
            return x

        for a, b in zip(*(column.to_pylist() for column in batch.columns)):
            a, b = root(a), root(b)
            if a != b:
                parent[max(a, b)] = min(a, b)
        nodes = [x for x in parent if root(x) != x]
        yield pa.RecordBatch.from_arrays(
            [pa.array(nodes, batch.schema.field(0).type), pa.array([root(x) for x in nodes], batch.schema.field(0).type)],
            ["node", "root"])


def connected_components(links: DataFrame) -> DataFrame:
    """``links`` has two columns of one type.  Returns ``node`` and ``root``, the
    smallest node of its component, for every node but the roots themselves.

    Each pass links all parents of a node to its smallest parent and then lets
    every node skip to its parent's parent.  It ends when each node has one
    parent and no parent has a parent.  Passes write their links to shared
    storage; nothing is gathered on the driver."""
    kind = links.schema[0].dataType.simpleString()
    a, b = (F.col(c) for c in links.columns)
    tree = stored(links.select(F.greatest(a, b).alias("node"), F.least(a, b).alias("root"))
                  .mapInArrow(_local_stars, f"node {kind}, root {kind}").distinct(), "components")
    while True:
        lowest = tree.groupBy("node").agg(F.min("root").alias("low"))
        linked = tree.join(lowest, "node").select(F.explode(F.array(
            F.struct("node", F.col("low").alias("root")),
            F.struct(F.col("root").alias("node"), F.col("low").alias("root")))).alias("x")).select("x.*")
        linked = linked.filter("node != root").distinct()
        up = linked.groupBy(F.col("node").alias("root")).agg(F.min("root").alias("higher"))
        tree = stored(linked.join(up, "root", "left").select("node", F.coalesce("higher", "root").alias("root"),
                                                             F.col("higher").isNotNull().alias("moved")), "components")
        left = tree.agg(F.count("*").alias("rows"), F.countDistinct("node").alias("nodes"),
                        F.coalesce(F.max("moved"), F.lit(False)).alias("moved")).first()
        tree = tree.select("node", "root")
        if left["rows"] == left["nodes"] and not left["moved"]:
            return tree
