"""Words of a text as 64-bit hashes, computed with numpy over whole texts.

A word is a run of characters other than space and the control characters tab
to carriage return; A-Z count as a-z.  Hashes depend on the word alone, never
on the process, so texts hashed by different tasks can be compared.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

BLOCK_BYTES = 1 << 18
SLICE_ROWS = 1000
_SPACE = re.compile(rb"[ \t-\r]")
_BASE = 0x9E3779B97F4A7C15
_CACHE: dict[str, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _tables(length: int) -> dict[str, np.ndarray]:
    """Per-byte codes, the separator mask and powers of the base (and of its
    inverse modulo 2**64) for blocks of up to ``length`` bytes."""
    if not _CACHE:
        byte = np.arange(256, dtype=np.uint8)
        folded = np.where((byte >= 65) & (byte <= 90), byte + 32, byte)
        _CACHE["code"] = mix(folded.astype(np.uint64) + np.uint64(0x51ED270B))
        _CACHE["is_word"] = ~((byte == 32) | ((byte >= 9) & (byte <= 13)))
    if len(_CACHE.get("power", ())) < length:
        n = max(length, 2 * BLOCK_BYTES)
        for name, base in (("power", _BASE), ("inverse", pow(_BASE, -1, 1 << 64))):
            steps = np.full(n, base, dtype=np.uint64)
            steps[0] = 1
            _CACHE[name] = np.multiply.accumulate(steps)
    return _CACHE


def _block_hashes(block: bytes) -> np.ndarray:
    tables = _tables(len(block))
    data = np.frombuffer(block, dtype=np.uint8)
    edge = np.diff(tables["is_word"][data].astype(np.int8), prepend=np.int8(0), append=np.int8(0))
    start, end = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1)
    total = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(tables["code"][data] * tables["power"][: len(data)], out=total[1:])
    return mix((total[end] - total[start]) * tables["inverse"][start])


def word_hashes(text: bytes | None) -> np.ndarray:
    """One hash per word, in text order.  Long texts are hashed in blocks cut
    between words, so memory stays bounded by the block, not the text."""
    if not text:
        return np.empty(0, dtype=np.uint64)
    parts, at = [], 0
    while at < len(text):
        cut = _SPACE.search(text, at + BLOCK_BYTES) if len(text) - at > BLOCK_BYTES else None
        end = cut.start() if cut else len(text)
        parts.append(_block_hashes(text[at:end]))
        at = end
    return parts[0] if len(parts) == 1 else np.concatenate(parts)


def runs_of(words: np.ndarray, size: int) -> np.ndarray:
    """A hash for each run of ``size`` consecutive words; the whole sequence as
    one run if it is shorter; nothing if there are no words."""
    size = min(size, len(words))
    if not size:
        return words
    n = len(words) - size + 1
    out = np.full(n, size, dtype=np.uint64)
    for i in range(size):
        out = out * np.uint64(_BASE) + words[i : i + n]
    return mix(out)


def shingle_set(text: bytes | None, size: int) -> np.ndarray:
    """The sorted distinct runs of ``size`` words of a text."""
    return np.unique(runs_of(word_hashes(text), size))


def slices_of(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in smaller batches, so that a task holds few texts at once."""
    for batch in batches:
        for i in range(0, len(batch), SLICE_ROWS):
            yield batch.slice(i, SLICE_ROWS)


def texts_of(batch: pa.RecordBatch, column: str = "text") -> list[bytes | None]:
    """A string column as UTF-8 bytes without decoding."""
    values = batch.column(column)
    wide = pa.types.is_large_string(values.type)
    return values.view(pa.large_binary() if wide else pa.binary()).to_pylist()
