"""Token counts of texts under a sentence-piece vocabulary of byte-pair merges.

A text is cut wherever no piece of the vocabulary holds the two characters beside each
other; no merge can cross such a place.  The parts are counted once per distinct part
and block: all of them lie in one array of symbols, and in every round each part merges
the pair with the lowest rank, all parts at once, until none has a pair left.  The
symbols that survive are the tokens.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoplake.llm.words import mix, texts_of

TOKEN_LIMIT = 4096
BLOCK = 1 << 19          # characters counted together
LONG = 512               # parts of more symbols are merged one by one
REMEMBERED = 1 << 19     # distinct parts whose counts a task keeps
_NONE = np.int64(1) << 30
_BASE = 0x9E3779B97F4A7C15


def merge_tables(model: bytes) -> dict[str, np.ndarray]:
    """The merges of a vocabulary as arrays.  Symbols are numbered: 0 to 3 stand for
    characters of one to four bytes that no piece has, then come the characters of
    the pieces, then the longer pieces."""
    import sentencepiece

    vocabulary = sentencepiece.SentencePieceProcessor(model_proto=model)
    ids = range(vocabulary.get_piece_size())
    if sum(map(vocabulary.is_byte, ids)) != 256 or any(map(vocabulary.is_unused, ids)):
        raise ValueError("the vocabulary must have a piece for every byte and no unused pieces")
    score = {vocabulary.id_to_piece(i): vocabulary.get_score(i) for i in ids
             if not (vocabulary.is_byte(i) or vocabulary.is_control(i) or vocabulary.is_unknown(i))}
    letters = sorted({c for piece in score for c in piece})
    number = {c: i for i, c in enumerate(letters, 4)}
    for piece in score:
        number.setdefault(piece, len(number) + 4)
    rank = {s: i for i, s in enumerate(sorted(set(score.values()), reverse=True))}
    pairs = sorted((number[piece[:i]] << 32 | number[piece[i:]], rank[score[piece]], number[piece])
                   for piece in score for i in range(1, len(piece)) if piece[:i] in number and piece[i:] in number)
    # A character that is no piece by itself falls back to its bytes.
    cost = np.ones(len(number) + 4, dtype=np.int64)
    cost[:4] = range(1, 5)
    cost[4 : 4 + len(letters)] = [1 if c in score else len(c.encode()) for c in letters]
    neighbours = {(number[a], number[b]) for piece in score for a, b in zip(piece, piece[1:])}
    key, rank_of, merged = np.array(pairs, dtype=np.int64).reshape(-1, 3).T.copy()
    return {"letters": np.array(list(map(ord, letters)), dtype=np.int64), "cost": cost, "key": key, "rank": rank_of, "merged": merged,
            "neighbours": np.array(sorted(neighbours), dtype=np.int64).reshape(-1, 2)}


class TokenCounter:
    """Counts the tokens of texts; remembers the counts of parts that it has seen."""

    def __init__(self, model: bytes, tables: dict[str, np.ndarray]):
        import sentencepiece

        self.normalize = sentencepiece.SentencePieceProcessor(model_proto=model).normalize
        self.key, self.rank, self.merged, self.cost = (tables[k] for k in ("key", "rank", "merged", "cost"))
        point = np.arange(0x110000)
        self.symbol = ((point > 0x7F).astype(np.int64) + (point > 0x7FF) + (point > 0xFFFF)).astype(np.int32)
        self.symbol[tables["letters"]] = np.arange(4, 4 + len(tables["letters"]))
        size = 4 + len(tables["letters"])
        self.joined = np.zeros((size, size), dtype=bool)
        self.joined[tuple(tables["neighbours"].T)] = True
        self.code = mix(np.arange(1, size + 1, dtype=np.uint64))
        self.known, self.known_count = np.empty(0, dtype=np.uint64), np.empty(0, dtype=np.int64)
        self.power = self.inverse = np.empty(0, dtype=np.uint64)

    def count(self, texts: Sequence[bytes | None]) -> np.ndarray:
        totals = np.zeros(len(texts), dtype=np.int64)
        held, size = [], 0
        for i, text in enumerate(texts):
            if not text:
                continue
            points = np.frombuffer(self.normalize(text.decode("utf-8", "replace")).encode("utf-32-le"), dtype=np.uint32)
            symbols = self.symbol[points]
            while len(symbols):
                end = self._cut(symbols)
                held.append((i, symbols[:end]))
                symbols, size = symbols[end:], size + end
                if size >= BLOCK:
                    self._add(held, totals)
                    held, size = [], 0
        if held:
            self._add(held, totals)
        return totals

    def _cut(self, symbols: np.ndarray) -> int:
        """Where a block of a long text ends: at a place that no merge crosses."""
        size = BLOCK
        while len(symbols) > size:
            apart = np.flatnonzero(~self.joined[symbols[size // 2 : size - 1], symbols[size // 2 + 1 : size]])
            if len(apart):
                return size // 2 + 1 + int(apart[-1])
            size *= 2
        return len(symbols)

    def _add(self, held: list[tuple[int, np.ndarray]], totals: np.ndarray) -> None:
        symbols = np.concatenate([s for _, s in held])
        first = np.concatenate(([True], ~self.joined[symbols[:-1], symbols[1:]]))
        first[np.cumsum([len(s) for _, s in held])[:-1]] = True
        start = np.flatnonzero(first)
        end = np.append(start[1:], len(symbols))
        owner = np.repeat([i for i, _ in held], np.add.reduceat(first, np.cumsum([0] + [len(s) for _, s in held[:-1]])))
        count = self.cost[symbols[start]]
        several = np.flatnonzero(end - start > 1)
        if len(several):
            count[several] = self._parts(symbols, start[several], end[several])
        np.add.at(totals, owner, count)

    def _parts(self, symbols: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Tokens of every part, each distinct one merged once.  Parts are told apart by a
        64-bit hash of their symbols."""
        if len(self.power) < len(symbols):
            steps = np.full((2, max(len(symbols), BLOCK)), [[_BASE], [pow(_BASE, -1, 1 << 64)]], dtype=np.uint64)
            steps[:, 0] = 1
            self.power, self.inverse = np.multiply.accumulate(steps, axis=1)
        total = np.zeros(len(symbols) + 1, dtype=np.uint64)
        np.cumsum(self.code[symbols] * self.power[: len(symbols)], out=total[1:])
        part, at, back = np.unique(mix((total[end] - total[start]) * self.inverse[start]), return_index=True, return_inverse=True)
        place = np.minimum(np.searchsorted(self.known, part), max(len(self.known) - 1, 0))
        seen = self.known[place] == part if len(self.known) else np.zeros(len(part), dtype=bool)
        count = np.empty(len(part), dtype=np.int64)
        count[seen] = self.known_count[place[seen]]
        new = np.flatnonzero(~seen)
        if len(new):
            count[new] = self._merge([symbols[a:b] for a, b in zip(start[at[new]], end[at[new]])])
            if len(self.known) + len(new) > REMEMBERED:
                self.known, self.known_count = self.known[:0], self.known_count[:0]
            known = np.concatenate((self.known, part[new]))
            order = np.argsort(known, kind="stable")
            self.known, self.known_count = known[order], np.concatenate((self.known_count, count[new]))[order]
        return count[back]

    def _merge(self, parts: list[np.ndarray]) -> np.ndarray:
        count = np.array([self._merge_long(p.tolist()) if len(p) > LONG else 0 for p in parts], dtype=np.int64)
        short = [i for i, p in enumerate(parts) if len(p) <= LONG]
        if not short:
            return count
        symbols = np.concatenate([parts[i] for i in short]).astype(np.int64)
        owner = np.repeat(short, [len(parts[i]) for i in short])
        while len(symbols):
            key = symbols[:-1] << 32 | symbols[1:]
            at = np.minimum(np.searchsorted(self.key, key), len(self.key) - 1)
            fits = (self.key[at] == key) & (owner[1:] == owner[:-1])
            # Rank and place in one number: the lowest is the leftmost of the best pairs.
            order = np.append(np.where(fits, self.rank[at], _NONE), _NONE) << 32 | np.arange(len(symbols))
            start = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1])))
            best = np.minimum.reduceat(order, start)
            done = best >> 32 == _NONE
            count[owner[start[done]]] = np.add.reduceat(self.cost[symbols], start)[done]
            left = best[~done] & 0xFFFFFFFF
            symbols[left] = self.merged[at[left]]
            keep = np.repeat(~done, np.diff(start, append=len(symbols)))
            keep[left + 1] = False
            symbols, owner = symbols[keep], owner[keep]
        return count

    def _merge_long(self, symbols: list[int]) -> int:
        """The same merges of one part, with its pairs in a heap, as a round for every merge
        would take a part of many symbols quadratic time."""
        key = self.key

        def pair(i, j):
            want = symbols[i] << 32 | symbols[j]
            at = int(np.searchsorted(key, want))
            if at < len(key) and key[at] == want:
                heapq.heappush(heap, (int(self.rank[at]), i, j, want, int(self.merged[at])))

        after, before, heap = [*range(1, len(symbols)), -1], [*range(-1, len(symbols) - 1)], []
        for i in range(len(symbols) - 1):
            pair(i, i + 1)
        while heap:
            _, i, j, want, merged = heapq.heappop(heap)
            if symbols[i] < 0 or after[i] != j or symbols[i] << 32 | symbols[j] != want:
                continue
            symbols[i], symbols[j], after[i] = merged, -1, after[j]
            if after[i] >= 0:
                before[after[i]] = i
                pair(i, after[i])
            if before[i] >= 0:
                pair(before[i], i)
        return int(self.cost[[s for s in symbols if s >= 0]].sum())


def _counter(shared):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(*shared.value)
        for batch in batches:
            texts = texts_of(batch)
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), pa.array([len(t or b"") for t in texts], pa.int64()), pa.array(counter.count(texts))],
                ["doc_id", "n_bytes", "n_tokens"])

    return count


def token_counts(docs: DataFrame, model: bytes, limit: int = TOKEN_LIMIT) -> DataFrame:
    """For every row of ``docs``: ``doc_id``, ``n_bytes`` (UTF-8), ``n_tokens`` under the
    vocabulary file ``model``, without begin and end tokens, and ``over_limit`` (more than
    ``limit`` tokens).

    Null and empty texts have no bytes and no tokens.  Names of special tokens inside a text
    are ordinary text.  Repeated rows and rows with a null ``doc_id`` are counted one by one."""
    shared = docs.sparkSession.sparkContext.broadcast((model, merge_tables(model)))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    counted = docs.select("doc_id", "text").mapInArrow(_counter(shared), f"doc_id {id_type}, n_bytes bigint, n_tokens bigint")
    return counted.withColumn("over_limit", F.col("n_tokens") > limit)
