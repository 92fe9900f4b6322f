"""Hard negatives for contrastive training: rows of another label that score almost as
high as a positive.

What an anchor looks for is a set of windows: a range of scores, the label relation and how
many rows are needed from the top of the range.  Windows are filled by threshold joins.  A
join takes every pair that scores at least the window's threshold; windows with too few
rows get a lower threshold in the next one, down to the end of their range, so the
thresholds only decide how much work is done and never what is found.

Each batch of rows becomes an inverted index by component.  The leading, weakest components of
a row stay out of it as long as their norms alone cannot reach the threshold.  Scores are
accumulated over the index; pairs that the norms of the omitted components cannot
lift to the threshold are dropped, and the others are completed.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.storage import stored
from shoplake.llm.vectors import is_whole, matrix, to_integers

ANCHORS_PER_PASS = 8192
SAMPLE_ROWS = 4096       # rows that the first thresholds are guessed from
EXTRA = 3                # rows that a first threshold should let through for each one needed
WIDEN = 16               # how many times more a lowered threshold should let through
TILE = 256               # anchors scored together, each with as many rows as BLOCK
BLOCK = 2048
LISTS = 8                # components accumulated together
LOWEST = -(np.int64(1) << 60)
HIT = "query int, vec_id bigint, score bigint"


@dataclass
class Queries:
    """Windows, sorted by anchor: rows with ``same`` or another label and a score of
    ``low`` to ``high``, of which this pass looks for those from ``least`` on."""

    number: np.ndarray
    anchor: np.ndarray
    same: np.ndarray
    low: np.ndarray
    least: np.ndarray
    high: np.ndarray

    def take(self, chosen: np.ndarray) -> Queries:
        return Queries(*(getattr(self, f)[chosen] for f in self.__dataclass_fields__))


@dataclass
class Anchors:
    ids: np.ndarray
    labels: np.ndarray
    vectors: np.ndarray


def pairs_above(anchors: np.ndarray, least: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Anchor, row and score of every pair whose inner product reaches ``least[anchor]``."""
    order = np.argsort((rows.astype(float) ** 2).sum(axis=0), kind="stable")  # weak components first
    anchors, rows = anchors[:, order].astype(float), rows[:, order].astype(float)
    norms, reach = (np.sqrt(np.cumsum(m * m, axis=1)) * (1 + 1e-12) for m in (rows, anchors))
    omitted = (norms * reach.max(axis=0) < least.min()).sum(axis=1)
    by_omitted = np.argsort(omitted, kind="stable")
    omitted, rows, norms = omitted[by_omitted], rows[by_omitted], norms[by_omitted]
    score = np.zeros((len(anchors), len(rows)))
    for start in range(0, rows.shape[1], LISTS):
        listed = np.searchsorted(omitted, start + LISTS)
        values = np.where(np.arange(start, min(start + LISTS, rows.shape[1])) >= omitted[:listed, None], rows[:listed, start : start + LISTS], 0)
        score[:, :listed] += anchors[:, start : start + LISTS] @ values.T
    # What the omitted components can still add.
    some = int(np.searchsorted(omitted, 1))
    rest = np.zeros_like(score)
    rest[:, some:] = reach[:, omitted[some:] - 1] * norms[np.arange(some, len(rows)), omitted[some:] - 1]
    a, b = np.nonzero(score + rest >= least[:, None] - 0.5)
    total = score[a, b]
    for i in range(0, len(a), 1 << 16):
        part = slice(i, i + (1 << 16))
        missing = np.arange(rows.shape[1]) < omitted[b[part], None]
        total[part] += np.einsum("ij,ij->i", anchors[a[part]], np.where(missing, rows[b[part]], 0))
    enough = total >= least[a]
    return a[enough], by_omitted[b[enough]], total[enough].astype(np.int64)


def _best(query: np.ndarray, ids: np.ndarray, score: np.ndarray, need: int) -> np.ndarray:
    """Places of the ``need`` best rows of each query; of equal scores the lower ids."""
    order = np.lexsort((ids, -score, query))
    sorted_query = query[order]
    start = np.flatnonzero(np.concatenate(([True], sorted_query[1:] != sorted_query[:-1]))) if len(order) else order
    rank = np.arange(len(order)) - np.repeat(start, np.diff(start, append=len(order)))
    return order[rank < need]


def _joiner(shared, need: int):
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The pairs of a partition; of each query, no more than the ``need`` best."""
        anchors, queries = Anchors(*shared.value[0]), Queries(*shared.value[1])
        least, high = queries.least.copy(), queries.high
        held = [np.empty(0, dtype=np.int64)] * 3
        used, first = np.unique(queries.anchor, return_index=True)
        count = np.diff(first, append=len(queries.anchor))
        for batch in (b.slice(i, BLOCK) for b in batches for i in range(0, len(b), BLOCK)):
            ids, labels = batch.column("vec_id").to_numpy(), batch.column("label").to_numpy()
            rows = matrix(batch.column("vector"), anchors.vectors.shape[1])
            lowest = np.minimum.reduceat(least, first)
            order = np.argsort(lowest, kind="stable")
            for i in range(0, len(order), TILE):
                tile = order[i : i + TILE]
                a, b, score = pairs_above(anchors.vectors[used[tile]], lowest[tile], rows)
                # Every query of the pair's anchor.
                n = count[tile[a]]
                query = np.repeat(first[tile[a]] - np.concatenate(([0], np.cumsum(n)[:-1])), n) + np.arange(n.sum())
                b, score = np.repeat(b, n), np.repeat(score, n)
                at = queries.anchor[query]
                fits = (score >= least[query]) & (score <= high[query]) & (ids[b] != anchors.ids[at])
                fits &= (labels[b] == anchors.labels[at]) == queries.same[query]
                found = [np.concatenate(pair) for pair in zip(held, (query[fits], ids[b[fits]], score[fits]))]
                best = _best(*found, need)
                held = [values[best] for values in found]
            # Queries with enough rows here only take better ones from now on.
            full, size = np.unique(held[0], return_counts=True)
            last = np.cumsum(size)[size == need] - 1
            least[full[size == need]] = held[2][last]
        yield pa.RecordBatch.from_arrays([pa.array(queries.number[held[0]], pa.int32()), pa.array(held[1]), pa.array(held[2])],
                                         ["query", "vec_id", "score"])

    return join


def _guess(anchors: Anchors, queries: Queries, sample: Anchors, share: float) -> np.ndarray:
    """Thresholds at which about ``share`` of all rows should be within each window.  A share
    below one row of the sample is extrapolated from its highest scores."""
    out = np.empty(len(queries.number), dtype=np.int64)
    wanted = share * len(sample.ids)
    for i in range(0, len(out), TILE):
        part = queries.take(slice(i, i + TILE))
        at = part.anchor
        score = anchors.vectors[at].astype(float) @ sample.vectors.T.astype(float)
        fits = ((sample.labels == anchors.labels[at][:, None]) == part.same[:, None]) & (sample.ids != anchors.ids[at][:, None])
        score = -np.sort(-np.where(fits & (score <= part.high[:, None]), score, -np.inf), axis=1)
        if wanted >= 1:
            guess = score[:, min(int(wanted), len(sample.ids)) - 1]
        else:
            top = score[:, :32]
            valid = np.isfinite(top)
            mean = np.where(valid, top, 0).sum(axis=1) / np.maximum(valid.sum(axis=1), 1)
            least = np.where(valid, top, np.inf).min(axis=1)
            guess = np.where(valid[:, 0], top[:, 0] + (mean - least) * -np.log(max(wanted, 1e-12)), -np.inf)
        guess = np.minimum(np.where(np.isfinite(guess), guess, LOWEST), part.high)
        out[i : i + TILE] = np.clip(np.floor(guess), part.low, None)
    return out


def _fill(rows: DataFrame, total: int, anchors: Anchors, queries: Queries, sample: Anchors, need: int) -> DataFrame:
    """The ``need`` best rows in every window: ``query``, ``rank``, ``vec_id`` and ``score``."""
    spark, found, high, share = rows.sparkSession, None, queries.high, EXTRA * need / max(total, 1)
    size = np.zeros(queries.number.max(initial=-1) + 1, dtype=np.int64)
    while len(queries.number):
        least = _guess(anchors, replace(queries, high=high), sample, share) if share < 1 else queries.low
        queries = replace(queries, least=np.minimum(least, queries.high))
        shared = spark.sparkContext.broadcast(tuple(tuple(vars(part).values()) for part in (anchors, queries)))
        hits = stored(rows.mapInArrow(_joiner(shared, need), HIT), "hits")
        found = hits if found is None else found.unionByName(hits)
        for row in hits.groupBy("query").count().collect():  # one row for each window of the pass
            size[row["query"]] += row["count"]
        # The next pass looks below the thresholds of this one.
        left = (size[queries.number] < need) & (queries.least > queries.low)
        queries, high = replace(queries, high=queries.least - 1).take(left), high[left]
        share *= WIDEN
    best = Window.partitionBy("query").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= need)


def _gathered(rows: list, width: int) -> Anchors:
    vectors = np.zeros((len(rows), width), dtype=np.int64)
    for i, row in enumerate(rows):
        vectors[i, : len(row["vector"])] = row["vector"]
    return Anchors(np.array([r["vec_id"] for r in rows], dtype=np.int64), np.array([r["label"] for r in rows], dtype=np.int64), vectors)


def _mined(rows: DataFrame, total: int, anchors: Anchors, sample: Anchors, positives: int, negatives: int, percent: int) -> DataFrame:
    """The hard negatives of one block of anchors."""
    n = len(anchors.ids)
    every, end = np.arange(n), np.full(n, -LOWEST)
    found = stored(_fill(rows, total, anchors, Queries(every, every, end > 0, -end, -end, end), sample, positives), "positives")
    known = found.orderBy("query", "rank").collect()  # ``positives`` rows an anchor
    anchor, score = (np.array([r[c] for r in known], dtype=np.int64) for c in ("query", "score"))
    # The rows that satisfy percent * positive <= 100 * negative <= 100 * positive.
    low = -(-percent * score // 100)
    some = low <= score
    windows = Queries(np.flatnonzero(some), anchor[some], np.zeros(some.sum(), dtype=bool), low[some], low[some], score[some])
    if not len(windows.number):
        return rows.sparkSession.createDataFrame([], RESULT)
    near = _fill(rows, total, anchors, windows, sample, negatives)
    pairs = rows.sparkSession.createDataFrame(
        [(i, int(anchors.ids[r["query"]]), r["vec_id"], r["score"]) for i, r in enumerate(known)],
        "query int, anchor_id bigint, positive_id bigint, positive_score bigint")
    return near.join(F.broadcast(pairs), "query").select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))


RESULT = "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 5, percent: int = 80, scale: int = 256) -> DataFrame:
    """For every row of ``anchors`` and each of its ``positives`` best rows of the same label in
    ``vectors``: the first ``negatives`` rows of another label that score at least
    ``percent`` % of the positive and no more than it.  Returns ``anchor_id``,
    ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    Both tables have ``vec_id`` (bigint), ``embedding`` and ``label``.  The score is the inner
    product of the vectors, each component taken as ``floor(scale * x)``; missing components of
    a shorter vector are zero.  Higher scores come first, then lower ids.  Rows take no part
    if the id, the label, the vector or a component is null or not finite.  An anchor never
    meets rows of its own id; repeated rows, anchors included, count one by one.

    Anchors go to all rows in blocks of ``ANCHORS_PER_PASS``."""
    spark = vectors.sparkSession

    def whole(df):
        usable = df.filter("vec_id is not null and label is not null").filter(is_whole(F.col("embedding")))
        return usable.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col("label").cast("bigint").alias("label"),
                             to_integers(F.col("embedding"), scale).alias("vector"))

    rows, asked = stored(whole(vectors), "vectors"), stored(whole(anchors), "anchors")
    facts = rows.agg(F.count("*").alias("rows"), F.max(F.size("vector")).alias("width")).first()
    width = max(facts["width"] or 0, asked.agg(F.max(F.size("vector"))).first()[0] or 0, 1)
    sample = _gathered(rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE_ROWS).collect(), width)
    found, held = None, []

    def mined(block):
        part = stored(_mined(rows, facts["rows"], _gathered(block, width), sample, positives, negatives, percent), "negatives")
        return part if found is None else found.unionByName(part)

    for row in asked.toLocalIterator():
        held.append(row)
        if len(held) == ANCHORS_PER_PASS:
            found, held = mined(held), []
    if held:
        found = mined(held)
    return spark.createDataFrame([], RESULT) if found is None else found
