"""Clusters of vectors around centroids, with exact integer arithmetic.

Every vector keeps its two nearest centroids and bounds on the distances to them.  When the
centroids have moved, the bounds alone settle most vectors.  For the others the search
starts at the closer of the two remembered centroids and goes through that centroid's
neighbours from near to far.  It ends at the first neighbour outside the ball in which a better
centroid could lie; the ball shrinks with every better one found.  Only centroids inside
it are compared, in integers.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.storage import stored
from shoplake.llm.vectors import is_whole, matrix, to_integers

FAR = np.int64(1) << 62
SLACK = 1e-9         # bounds are floats; anything this close is compared exactly


def _squared(rows: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    apart = rows - centroids
    return np.einsum("ij,ij->i", apart, apart)


class CentroidSearch:
    """Finds nearest centroids; ``moved`` is how far each has gone since the bounds were set."""

    def __init__(self, centroids: np.ndarray, moved: np.ndarray):
        self.centroids, self.moved = centroids, moved
        self.gap = np.sqrt(np.array([_squared(centroids, c) for c in centroids], dtype=float))
        self.neighbours = np.argsort(self.gap, axis=1, kind="stable")
        apart = self.gap + np.diag(np.full(len(centroids), np.inf))
        self.safe = apart.min(axis=1) / 2

    def assign(self, rows: np.ndarray, near: np.ndarray, second: np.ndarray, upper: np.ndarray,
               lower: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """The same four values as of now; ``near`` is exact, of equal distances the smaller
        number.  Rows not assigned before have a ``near`` of -1."""
        known = near >= 0
        near, second = np.where(known, near, 0), second.copy()
        upper = np.where(known, upper + self.moved[near], np.inf)
        lower = np.where(known, lower - self.moved.max(), 0.0)

        def open_rows(at):
            return at[upper[at] * (1 + SLACK) + SLACK >= np.maximum(lower[at], self.safe[near[at]])]

        left = open_rows(np.arange(len(rows)))
        upper[left] = np.sqrt(_squared(rows[left], self.centroids[near[left]]))
        left = open_rows(left)
        if len(left):
            near[left], second[left], best, runner = self._search(rows[left], near[left], second[left])
            upper[left], lower[left] = np.sqrt(best), np.sqrt(runner)
        return near, second, upper, lower

    def _search(self, rows, near, second):
        best = _squared(rows, self.centroids[near])
        runner = np.where(second >= 0, _squared(rows, self.centroids[second]), FAR)
        swap = (runner < best) | ((runner == best) & (second < near))
        near, second = np.where(swap, second, near), np.where(swap, near, second)
        best, runner = np.minimum(best, runner), np.maximum(best, runner)
        start, radius = near.copy(), np.sqrt(best)
        for anchor in np.unique(start):
            at = np.flatnonzero(start == anchor)
            for other in self.neighbours[anchor]:
                at = at[self.gap[anchor, other] <= (radius[at] + np.sqrt(runner[at])) * (1 + SLACK) + SLACK]
                if not len(at):
                    break
                new = at[(near[at] != other) & (second[at] != other)]
                found = _squared(rows[new], self.centroids[other])
                first = (found < best[new]) | ((found == best[new]) & (other < near[new]))
                a = new[first]
                second[a], runner[a] = near[a], best[a]
                near[a], best[a] = other, found[first]
                closer = ~first & (found < runner[new])
                b = new[closer]
                second[b], runner[b] = other, found[closer]
        return near, second, best, runner


_STATE = "near int, second int, upper double, lower double"


def _assigner(shared):
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = CentroidSearch(*shared.value)
        for batch in batches:
            rows = matrix(batch.column("vector"), search.centroids.shape[1])
            state = search.assign(rows, *(batch.column(c).to_numpy() for c in ("near", "second", "upper", "lower")))
            state = [pa.array(s, t) for s, t in zip(state, (pa.int32(), pa.int32(), pa.float64(), pa.float64()))]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("vector"), *state], batch.schema.names)

    return assign


def _adder(clusters: int, width: int):
    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows and component sums of every cluster in a partition."""
        total, count = np.zeros((clusters, width), dtype=np.int64), np.zeros(clusters, dtype=np.int64)
        for batch in batches:
            near = batch.column("near").to_numpy()
            np.add.at(total, near, matrix(batch.column("vector"), width))
            count += np.bincount(near, minlength=clusters)
        some = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), pa.array(count[some]), pa.array(list(total[some]), pa.list_(pa.int64()))],
                                         ["cluster", "rows", "sums"])

    return add


def _measurer(shared):
    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            near = batch.column("near").to_numpy()
            distance = _squared(matrix(batch.column("vector"), shared.value.shape[1]), shared.value[near])
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("near"), pa.array(distance)], ["vec_id", "cluster", "distance"])

    return measure


def _moved_to(assigned: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The mean of every cluster, rounded down; empty clusters keep their centroid."""
    sums = assigned.select("near", "vector").mapInArrow(_adder(*centroids.shape), "cluster int, rows bigint, sums array<bigint>")
    sums = sums.select("cluster", "rows", F.posexplode("sums").alias("at", "total")).groupBy("cluster", "at").agg(F.sum("rows").alias("rows"), F.sum("total").alias("total"))
    out = centroids.copy()
    for row in sums.collect():  # clusters times components
        out[row["cluster"], row["at"]] = row["total"] // row["rows"]
    return out


def cluster_vectors(vectors: DataFrame, clusters: int = 16, rounds: int = 3, scale: int = 64, dimensions: int = 64) -> DataFrame:
    """Cluster the ``embedding`` of every row with ``dimensions`` finite components, each
    taken as ``floor(scale * x)``: ``vec_id``, ``cluster``, squared ``distance``, its sum over
    the cluster and over all rows (``cluster_inertia``, ``inertia``) and ``centroid_sha256``
    of the centroid's components, joined by commas.

    The first centroids are the rows with the smallest hash of ``1:<vec_id>`` (a null id
    counts as an empty one), then the smallest vector.  With fewer rows than ``clusters``
    each row starts one.  Other rows, of null, short or non-finite vectors, are left out;
    repeated rows count each.  Scaled components must lie within ``vectors.LARGEST``."""
    spark = vectors.sparkSession
    id_type = vectors.schema["vec_id"].dataType.simpleString()
    kept = vectors.filter(is_whole(F.col("embedding")) & (F.size("embedding") == dimensions))
    kept = stored(kept.select("vec_id", to_integers(F.col("embedding"), scale).alias("vector")), "vectors")
    name = F.sha2(F.concat(F.lit("1:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = kept.orderBy(name, "vector").limit(clusters).collect()
    schema = f"vec_id {id_type}, cluster int, distance bigint, cluster_inertia bigint, inertia bigint, centroid_sha256 string"
    if not first:
        return spark.createDataFrame([], schema)
    centroids = np.array([row["vector"] for row in first], dtype=np.int64)

    state = kept.selectExpr("*", "-1 near", "-1 second", "0d upper", "0d lower")
    before = centroids
    for number in range(rounds + 1):
        moved = np.sqrt(_squared(centroids, before).astype(float))
        shared = spark.sparkContext.broadcast((centroids, moved))
        state = stored(state.mapInArrow(_assigner(shared), f"vec_id {id_type}, vector array<bigint>, {_STATE}"), "clusters")
        if number < rounds:
            before, centroids = centroids, _moved_to(state, centroids)

    shared = spark.sparkContext.broadcast(centroids)
    placed = stored(state.mapInArrow(_measurer(shared), f"vec_id {id_type}, cluster int, distance bigint"), "distances")
    inertia = {row["cluster"]: row["total"] for row in placed.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    facts = spark.createDataFrame([(c, total, sum(inertia.values()), digests[c]) for c, total in inertia.items()],
                                  "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return placed.join(F.broadcast(facts), "cluster").select(*(part.split()[0] for part in schema.split(", ")))
