"""Benchmark passages in documents, found by Wu-Manber multi-pattern search.

Texts are compared as sequences of words: A-Z count as a-z, and every other
ASCII character except a-z and 0-9 separates words.  A pattern is a run of
``WINDOW`` consecutive words of a benchmark item, or a whole shorter item.

The search slides over a document's words and looks at the last two words of the
current window.  The shift table tells how far the window can move before these
two could be part of a pattern, so most positions are never looked at.  Where the
shift is zero, the two words select the patterns that end in them, and those are
compared word by word.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shoplake.llm.words import texts_of

WINDOW = 10
ITEMS_PER_PASS = 20_000
_SPAN = T.StructType([T.StructField("start", T.LongType()), T.StructField("end", T.LongType())])
_FOUND = T.StructType([T.StructField("n_words", T.LongType()), T.StructField("hit_spans", T.ArrayType(_SPAN)),
                       T.StructField("item_ids", T.ArrayType(T.StringType()))])
_WORD_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def words_of(text: bytes | None) -> list[bytes]:
    return text.translate(_WORD_BYTES).split() if text else []


class PatternTable:
    """Shift and suffix tables for patterns of one length, in words."""

    def __init__(self, length: int):
        self.length = length
        self.block = min(2, length)
        self.shift: dict[tuple, int] = {}
        self.ending: dict[tuple, dict[tuple, set]] = defaultdict(lambda: defaultdict(set))

    def add(self, pattern: tuple, item: str | None) -> None:
        for end in range(self.block, self.length + 1):
            block = pattern[end - self.block : end]
            self.shift[block] = min(self.shift.get(block, self.length), self.length - end)
        self.ending[pattern[-self.block :]][pattern].add(item)

    def search(self, words: list[bytes]) -> Iterator[tuple[int, set]]:
        """The start and the items of every occurrence."""
        far, length, block = self.length - self.block + 1, self.length, self.block
        shift, end, last = self.shift, length, len(words)
        while end <= last:
            suffix = tuple(words[end - block : end])
            step = shift.get(suffix, far)
            if not step:
                items = self.ending[suffix].get(tuple(words[end - length : end]))
                if items:
                    yield end - length, items
                step = 1
            end += step


def pattern_tables(items: list[tuple[str | None, bytes | None]], window: int) -> list[PatternTable]:
    tables: dict[int, PatternTable] = {}
    for item, text in items:
        words = words_of(text)
        length = min(window, len(words))
        for i in range(len(words) - length + 1 if length else 0):
            tables.setdefault(length, PatternTable(length)).add(tuple(words[i : i + length]), item)
    return list(tables.values())


def _searcher(shared, window: int):
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tables = pattern_tables(shared.value, window)
        for batch in batches:
            counts, spans, found = [], [], []
            for text in texts_of(batch):
                words, items, covered = words_of(text), set(), []
                for start, end, named in sorted((s, s + t.length, n) for t in tables for s, n in t.search(words)):
                    items |= named
                    if covered and start <= covered[-1][1]:
                        covered[-1][1] = max(end, covered[-1][1])
                    else:
                        covered.append([start, end])
                counts.append(len(words))
                spans.append([{"start": a, "end": b} for a, b in covered])
                found.append(sorted(x for x in items if x is not None))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, pa.array(counts, pa.int64()),
                 pa.array(spans, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))),
                 pa.array(found, pa.list_(pa.string()))],
                [*batch.schema.names, "n_words", "hit_spans", "item_ids"])

    return search


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """Add to every row of ``docs`` (its ``text`` must be a string) the columns
    ``n_words``; ``hit_spans``, the disjoint word ranges covered by benchmark
    windows; and ``item_ids``, the ids (as strings, sorted) of the items found.
    Columns of ``docs`` with these names are replaced.

    Null and empty texts have no words.  Items without words match nothing; an
    item with a null id hits words but is not listed; repeated items count once.
    The patterns go to every executor, so items are searched ``ITEMS_PER_PASS``
    at a time and larger benchmarks take several passes over the documents."""
    docs = docs.drop("n_words", "hit_spans", "item_ids")
    items = benchmark.filter("text is not null").select(F.col("item_id").cast("string"), F.encode("text", "UTF-8")).distinct()
    context = docs.sparkSession.sparkContext
    out, held = None, []

    def searched(batch):
        shared = context.broadcast([(item, bytes(text)) for item, text in batch])
        if out is None:
            return docs.mapInArrow(_searcher(shared, window), T.StructType(docs.schema.fields + _FOUND.fields))
        again = out.withColumnsRenamed({"n_words": "_n", "hit_spans": "_spans", "item_ids": "_items"})
        again = again.mapInArrow(_searcher(shared, window), T.StructType(again.schema.fields + _FOUND.fields))
        return again.withColumns({
            "hit_spans": _merged(F.concat("_spans", "hit_spans")),
            "item_ids": F.array_sort(F.array_union("_items", "item_ids"))}).drop("_n", "_spans", "_items")

    for row in items.toLocalIterator():
        held.append(row)
        if len(held) == ITEMS_PER_PASS:
            out, held = searched(held), []
    return searched(held) if held or out is None else out


def _merged(spans):
    """Join overlapping and adjacent spans."""
    empty = F.array().cast("array<struct<start:bigint,end:bigint>>")

    def add(done, span):
        last = F.try_element_at(done, F.lit(-1))
        joined = F.struct(last["start"].alias("start"), F.greatest(last["end"], span["end"]).alias("end"))
        return F.when(F.coalesce(span["start"] <= last["end"], F.lit(False)),
                      F.concat(F.slice(done, 1, F.size(done) - 1), F.array(joined))).otherwise(F.concat(done, F.array(span)))

    return F.aggregate(F.array_sort(spans), empty, add)


def contamination_report(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """One row per document: ``doc_id``, ``n_words``, ``n_hit`` (words inside any
    occurrence), ``n_items``, ``items_sha256`` (of the comma-joined item ids) and
    ``contaminated``."""
    found = find_benchmark_passages(docs.select("doc_id", "text"), benchmark, window)
    hits = F.aggregate("hit_spans", F.lit(0).cast("bigint"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_words", hits.alias("n_hit"), F.size("item_ids").cast("bigint").alias("n_items"),
                        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"), (hits > 0).alias("contaminated"))


def without_benchmark_passages(docs: DataFrame, benchmark: DataFrame, window: int = WINDOW) -> DataFrame:
    """The rows of ``docs``, all columns unchanged, that hold no benchmark window."""
    found = find_benchmark_passages(docs.select(F.struct("*").alias("row"), "text"), benchmark, window)
    return found.filter(F.size("hit_spans") == 0).select("row.*")
