"""Exact top-k search by BM25, a block of queries at a time.

Documents are dealt to shards of bounded size.  A shard's task scores a block of queries
against all its documents at once: the shard's commonest terms as a product of two dense
single-precision matrices, the others from their postings.  Documents that come within
rounding error of the best scores are then scored again in full precision.
Shards are searched in growing groups, and each group starts from the best scores of those
before it, so later shards return few rows.  Term and length statistics come from the
whole corpus, so scores of different shards compare and merge into the exact result.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoplake.llm.storage import stored
from shoplake.llm.words import slices_of, texts_of, word_hashes

K1, B = 1.2, 0.75
SHARD_POSTINGS = 1_500_000
BLOCK_ROWS = 128     # queries scored at once
DENSE_TERMS = 512    # a shard's terms that are scored as matrices
QUERY_TERMS_PER_PASS = 4_000_000
FIRST_SHARDS, GROWTH = 8, 8
ROUNDING = 1e-4      # single-precision sums of DENSE_TERMS positive parts are off by a smaller share


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Distinct words of each text with their counts, as packed arrays."""
    for batch in slices_of(batches):
        terms, counts, lengths = [], [], []
        for text in texts_of(batch):
            words = word_hashes(text)
            term, count = np.unique(words, return_counts=True)
            terms.append(term.view(np.int64))
            counts.append(count.astype(np.int32))
            lengths.append(len(words))
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array(terms, pa.list_(pa.int64())), pa.array(counts, pa.list_(pa.int32())), pa.array(lengths, pa.int64())],
            ["doc_id", "terms", "counts", "n_words"])


class Queries(NamedTuple):
    """Queries whose words are numbered by their place in ``terms``, which is sorted."""

    ids: np.ndarray
    start: np.ndarray    # where each query's words begin in ``words``, and their end
    words: np.ndarray
    terms: np.ndarray
    weights: np.ndarray  # one for each of ``terms``


def _numbered(held: list[tuple]) -> Queries:
    ids, terms, weights = zip(*held) if held else ((), (), ())
    terms, first, words = np.unique(np.concatenate([*terms, np.empty(0, np.int64)]), return_index=True, return_inverse=True)
    return Queries(np.array(ids, dtype=np.int64), np.cumsum([0, *(len(h[1]) for h in held)]), words.astype(np.int32), terms,
                   np.concatenate([*weights, np.empty(0)])[first])


class ShardIndex:
    """One shard's documents with the parts that their words add to the score of a query."""

    def __init__(self, ids: list, terms: list[np.ndarray], counts: list[np.ndarray], lengths: np.ndarray, mean_length: float, queries: Queries):
        self.ids, self.queries = np.array(ids), queries
        sizes = np.array([len(t) for t in terms])
        self.doc_start = np.cumsum([0, *sizes])
        rows = np.repeat(np.arange(len(ids), dtype=np.int32), sizes)
        part = np.concatenate(counts).astype(float)
        part *= (K1 + 1) / (part + (K1 * (1 - B + B * lengths / mean_length))[rows])
        term = np.concatenate(terms)
        order = np.argsort(term, kind="stable").astype(np.int32)
        term = term[order]
        first = np.flatnonzero(np.concatenate(([True], term[1:] != term[:-1])))
        self.start = np.append(first, len(term))
        found, df = term[first], np.diff(self.start)
        del term
        at = np.searchsorted(queries.terms, found)
        at[at == len(queries.terms)] = 0
        asked = queries.terms[at] == found
        self.number = np.full(len(queries.terms), -1, dtype=np.int32)  # the shard's number of each word of the queries
        self.number[at[asked]] = np.flatnonzero(asked)
        self.weights = np.where(asked, queries.weights[at], 0.0)
        # By document, for full precision.
        self.doc_term = np.empty(len(order), dtype=np.int32)
        self.doc_term[order] = np.repeat(np.arange(len(first), dtype=np.int32), df)
        self.doc_part = part
        # By term: rows and weighted parts.
        self.rows = rows[order]
        self.part = part[order] * np.repeat(self.weights, df)
        common = np.argsort(-df * asked, kind="stable")[:DENSE_TERMS]
        self.column = np.full(len(first), -1, dtype=np.int32)
        self.column[common] = np.arange(len(common))
        postings = _ranges(self.start[common], self.start[common + 1])
        self.dense = np.zeros((len(common), len(ids)), dtype=np.float32)
        self.dense[np.repeat(np.arange(len(common)), df[common]), self.rows[postings]] = self.part[postings]

    def top(self, k: int, least: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """For each query with results its number and the rows and scores of its k best
        documents that score at least ``least``; of equal scores, the lowest ids."""
        start, wanted = self.queries.start, np.zeros(len(self.weights))
        for low in range(0, len(least), BLOCK_ROWS):
            high = min(low + BLOCK_ROWS, len(least))
            terms = self.number[self.queries.words[start[low] : start[high]]]
            owner = np.repeat(np.arange(high - low), np.diff(start[low : high + 1]))
            for i, near in enumerate(self._scores(terms, owner, high - low)):
                bar = least[low + i] or (np.partition(near, -k)[-k] if len(near) > k else 0.0)
                close = np.flatnonzero(near >= bar * (1 - ROUNDING)) if bar else np.flatnonzero(near)
                if len(close) > k:
                    bar = np.partition(near[close], -k)[-k]
                    close = close[near[close] >= bar * (1 - ROUNDING)]
                if not len(close):
                    continue
                mine = self.number[self.queries.words[start[low + i] : start[low + i + 1]]]
                mine = mine[mine >= 0]
                wanted[mine] = self.weights[mine]
                begin, end = self.doc_start[close], self.doc_start[close + 1]
                postings = _ranges(begin, end)
                scores = np.bincount(np.repeat(np.arange(len(close)), end - begin), wanted[self.doc_term[postings]] * self.doc_part[postings])
                wanted[mine] = 0.0
                best = np.lexsort((self.ids[close], -np.round(scores, 9)))[:k]
                yield low + i, close[best], scores[best]

    def _scores(self, terms: np.ndarray, owner: np.ndarray, queries: int) -> np.ndarray:
        """Scores of all documents for each query, but for rounding."""
        terms, owner = terms[terms >= 0], owner[terms >= 0]
        column = self.column[terms]
        dense = np.zeros((queries, len(self.dense)), dtype=np.float32)
        dense[owner[column >= 0], column[column >= 0]] = 1
        terms, owner = terms[column < 0], owner[column < 0]
        begin, end = self.start[terms], self.start[terms + 1]
        postings = _ranges(begin, end)
        at = np.repeat(owner * len(self.ids), end - begin)
        at += self.rows[postings]
        scores = np.bincount(at, self.part[postings], minlength=queries * len(self.ids)).astype(float, copy=False).reshape(queries, -1)
        scores += dense @ self.dense  # in place: a block has millions of scores
        return scores


def _ranges(start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """The numbers from each start to its end, one range after another."""
    size = end - start
    if not len(size):
        return np.empty(0, dtype=np.int64)
    return np.repeat(start - np.concatenate(([0], np.cumsum(size)[:-1])), size) + np.arange(size.sum())


def _searcher(shared, bars, mean_length: float, k: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def answer(held):
            if not held:
                return
            ids, terms, counts, lengths = map(list, zip(*held))
            held.clear()
            index = ShardIndex(ids, terms, counts, np.array(lengths, dtype=float), mean_length, shared.value)
            del ids, terms, counts
            queries, out, scores = [], [], []
            for query, found, score in index.top(k, bars.value):
                queries += [shared.value.ids[query]] * len(found)
                out += index.ids[found].tolist()
                scores += score.tolist()
            yield pa.RecordBatch.from_arrays([pa.array(queries, pa.int64()), pa.array(out, pa.int64()), pa.array(scores, pa.float64())],
                                             ["query_id", "doc_id", "score"])

        shard, held = None, []
        for batch in batches:
            columns = [batch.column(c) for c in ("doc_id", "shard", "terms", "counts", "n_words")]
            for i in range(len(batch)):
                if columns[1][i].as_py() != shard:
                    yield from answer(held)
                    shard, held = columns[1][i].as_py(), []
                if columns[4][i].as_py():
                    held.append((columns[0][i].as_py(), columns[2][i].values.to_numpy(), columns[3][i].values.to_numpy(), columns[4][i].as_py()))
        yield from answer(held)

    return search


def search_top_k(docs: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` best rows of ``docs`` (``doc_id`` bigint, ``text``) by BM25 for the whole
    text of every row of ``queries`` (``query_id`` bigint, ``text``): ``query_id``,
    ``rank``, ``doc_id`` and ``score``.  A query's repeated words count once.

    Ties go to the lower id.  Documents that share no word with a query are no result,
    so a query may have fewer than ``k`` rows, and one without words has none.  Rows with
    a null id are left out; of rows that share an id, each can be a result."""
    spark = docs.sparkSession
    schema = "doc_id bigint, terms array<bigint>, counts array<int>, n_words bigint"
    counted = stored(docs.filter("doc_id is not null").select("doc_id", "text").mapInArrow(_term_counts, schema), "term-counts")
    total = counted.agg(F.count("*").alias("rows"), F.avg("n_words").alias("mean"), F.sum(F.size("terms")).alias("postings")).first()
    asked = queries.filter("query_id is not null").select(F.col("query_id").alias("doc_id"), "text").mapInArrow(_term_counts, schema)
    asked = asked.select(F.col("doc_id").alias("query_id"), F.explode("terms").alias("term"))
    frequency = counted.select(F.explode("terms").alias("term")).groupBy("term").agg(F.count("*").alias("df"))
    weight = F.log(1 + (F.lit(total["rows"]) - F.col("df") + 0.5) / (F.col("df") + 0.5))
    weighted = stored(asked.join(frequency, "term").groupBy("query_id").agg(
        F.collect_list("term").alias("terms"), F.collect_list(weight).alias("weights")), "query-terms")

    shards = max(-(-(total["postings"] or 0) // SHARD_POSTINGS), 1)
    dealt = counted.withColumn("shard", F.pmod(F.xxhash64("doc_id"), F.lit(shards)).cast("int"))
    best = Window.partitionBy("query_id").orderBy(F.round("score", 9).desc(), "doc_id")
    found, held, size = None, [], 0

    def answered(block):
        rows, least, first = None, {}, 0
        queries = _numbered(block)
        shared = spark.sparkContext.broadcast(queries)
        while first < shards:
            end = min(shards, max(FIRST_SHARDS, GROWTH * first))
            bars = spark.sparkContext.broadcast(np.array([least.get(query, 0.0) for query in queries.ids.tolist()]))
            group = dealt.filter(F.col("shard").between(first, end - 1)).repartitionById(end - first, F.col("shard") - first)
            part = stored(group.sortWithinPartitions("shard").mapInArrow(
                _searcher(shared, bars, total["mean"] or 1.0, k), "query_id bigint, doc_id bigint, score double"), "shard-results")
            rows, first = part if rows is None else rows.unionByName(part), end
            if first < shards:  # one score for each query of the block
                least = dict(rows.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") == k).select("query_id", "score").collect())
        return rows if found is None else found.unionByName(rows)

    # Queries go to all shards in blocks of bounded size.
    for row in weighted.toLocalIterator():
        held.append((row["query_id"], np.array(row["terms"], dtype=np.int64), np.array(row["weights"])))
        size += len(row["terms"])
        if size >= QUERY_TERMS_PER_PASS:
            found, held, size = answered(held), [], 0
    if held or found is None:
        found = answered(held)
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")
