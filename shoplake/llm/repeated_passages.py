"""Removal of lines that repeat across a corpus.

A text is cut into units: its lines, each cut again behind the end of a sentence,
since a repeated passage often begins in the middle of a line.  Long sentences are
cut at commas too.  Consecutive short pieces are joined, at places that depend only on
the words around them, so that a passage is cut alike wherever it stands.  What is
still short is compared together with the unit beside it.

Units are compared by a digest of their normalised words.  The corpus keeps the
occurrence that comes first by document id and position; every other one is removed,
and its place in the original text is recorded.
"""

from __future__ import annotations

import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LEAST_WORDS = 5
LONG_SENTENCE = 30       # words from which a sentence is cut into clauses
LEAST_CLAUSE = 8         # words of a clause; shorter ones are often set phrases
MOST_JOINED = 4          # times the least number of words, where joined pieces are cut at the latest
WORD_CHARS = 20          # a longer run of letters counts as several words, as in texts without spaces
# Part of a line up to the white space behind a sentence, or the rest of a line.
_UNIT = re.compile(r"[^\n.!?]*(?:[.!?]+(?![.!?\s])[^\n.!?]*)*(?:[.!?]+[^\S\n]*\n?|\n|$)")
_CLAUSE = re.compile(r"[^,;:]*(?:[,;:]\s*|$)")
_WORD = re.compile(r"\w+")
_SPANS = "array<struct<start:bigint,length:bigint,first_doc_id:{}>>"


def _size(words: list[str]) -> int:
    return len(words) + sum(len(word) // WORD_CHARS for word in words if len(word) >= WORD_CHARS)


def _joined(pieces: list[tuple], least: int) -> Iterator[tuple]:
    """Join consecutive short pieces (start, end, words and size).  A unit begins at a
    piece whose checksum is the lowest within ``least`` words on either side."""
    sums = [zlib.crc32(" ".join(piece[2]).encode("utf-8", "replace")) for piece in pieces]

    def lowest(i: int) -> bool:
        for step in (-1, 1):
            at, seen = i + step, 0
            while 0 <= at < len(pieces) and seen < least:
                if sums[at] < sums[i] or step < 0 and sums[at] == sums[i]:
                    return False
                seen += pieces[at][3]
                at += step
        return True

    first, size = 0, 0
    for i in range(len(pieces) + 1):
        if i == len(pieces) or i > first and (size >= MOST_JOINED * least or lowest(i)):
            if i > first:
                yield pieces[first][0], pieces[i - 1][1], [word for piece in pieces[first:i] for word in piece[2]], size
            first, size = i, 0
        if i < len(pieces):
            size += pieces[i][3]


def _pieces(pieces: Iterator[tuple], least: int) -> Iterator[tuple]:
    """Pieces of at least ``least`` words as they are, and the others joined."""
    short: list[tuple] = []
    for piece in pieces:
        if piece[3] < least:
            short.append(piece)
        else:
            yield from _joined(short, least)
            short = []
            yield piece
    yield from _joined(short, least)


def text_units(text: str, least_words: int = LEAST_WORDS) -> Iterator[tuple[int, int, bytes]]:
    """Start, length and digest of each unit.  Every word is in one, unless the whole
    text has fewer than ``least_words``."""
    def found(pattern, start, end):
        for match in pattern.finditer(text, start, end):
            words = _WORD.findall(match.group().lower())
            if words:
                yield match.start(), match.end(), words, _size(words)

    def units():
        sentences: list[tuple] = []
        for sentence in found(_UNIT, 0, len(text)):
            if sentence[3] < LONG_SENTENCE:
                sentences.append(sentence)
                continue
            yield from _pieces(sentences, least_words)
            sentences = []
            yield from _pieces(found(_CLAUSE, sentence[0], sentence[1]), max(least_words, LEAST_CLAUSE))
        yield from _pieces(sentences, least_words)

    cut = list(units())
    if sum(unit[3] for unit in cut) < least_words:
        return
    for i, (start, end, words, size) in enumerate(cut):
        if size < least_words and len(cut) > 1:
            words = [*cut[i - 1][2], "", *words] if i else [*words, "", *cut[1][2]]
        yield start, end - start, hashlib.blake2b(" ".join(words).encode("utf-8", "replace"), digest_size=16).digest()


def _cutter(least_words: int):
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, len(batch), 500):
                part = batch.slice(i, 500)
                found = [(row, *unit) for row, text in enumerate(part.column("text").to_pylist()) if text
                         for unit in text_units(text, least_words)]
                rows, starts, lengths, digests = zip(*found) if found else ((), (), (), ())
                at = pa.array(rows, pa.int64())
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(at), part.column(1).take(at), pa.array(starts, pa.int64()),
                     pa.array(lengths, pa.int64()), pa.array(digests, pa.binary())],
                    ["doc_id", "row_key", "start", "length", "digest"])

    return cut


def _remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        texts = []
        for text, spans in zip(batch.column("text").to_pylist(), batch.column("removed").to_pylist()):
            kept, at = [], 0
            for span in spans or ():
                kept.append(text[at : span["start"]])
                at = span["start"] + span["length"]
            texts.append(text if text is None else "".join(kept) + text[at:])
        yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))


def remove_repeated_passages(docs: DataFrame, least_words: int = LEAST_WORDS) -> DataFrame:
    """Remove repeated units of at least ``least_words`` words; shorter ones, such as a
    lone "Yes.", go only if what stands beside them is the same too.

    Returns ``doc_id``, ``text`` (what is left), ``removed`` (the spans taken out, in
    order: ``start`` and ``length`` in characters of the original text, and
    ``first_doc_id``, the document that keeps the passage) and ``n_removed`` for
    every row.  Null and empty texts stay as they are.  Rows with one id and one text
    are one document and keep the same text; null ids rank last."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    rows = docs.select("doc_id", F.xxhash64("doc_id", "text").alias("row_key"), "text")
    units = rows.mapInArrow(_cutter(least_words), f"doc_id {id_type}, row_key bigint, start bigint, length bigint, digest binary")
    place = F.struct(F.col("doc_id").isNull().alias("last"), "doc_id", "row_key", "start")
    # Units are cut twice rather than stored: reading a text is cheaper than keeping
    # a row for each of its sentences.
    repeated = units.groupBy("digest").agg(F.min(place).alias("first"), F.max(place).alias("final")).filter("first != final")
    again = units.join(repeated.select("digest", "first"), "digest").filter(place != F.col("first"))
    spans = again.groupBy("row_key").agg(F.array_sort(F.collect_set(
        F.struct("start", "length", F.col("first.doc_id").alias("first_doc_id")))).alias("removed"))
    spans_type = _SPANS.format(id_type)
    out = rows.join(spans, "row_key", "left").select(
        "doc_id", "text", F.coalesce("removed", F.array().cast(spans_type)).alias("removed"))
    return out.mapInArrow(_remove, f"doc_id {id_type}, text string, removed {spans_type}").withColumn(
        "n_removed", F.size("removed").cast("bigint"))
