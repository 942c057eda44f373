"""Hashing the words of many texts at once, on the bytes of an Arrow column.

A word's hash is a polynomial over its bytes read off two running sums, so a whole batch
is hashed with a few array operations and no loop over words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Bytes hashed at a time; one longer text is taken alone.
CHUNK_BYTES = 1 << 19

_ODD = 0x9E3779B97F4A7C15
_rng = np.random.default_rng(20240917)
BYTE_VALUES = _rng.integers(1, 1 << 63, 256, dtype=np.uint64) | np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32

#: Bytes of a word: anything but ASCII white space, or only digits, a-z and non-ASCII.
NOT_SPACE = np.ones(256, dtype=bool)
NOT_SPACE[[32, 9, 10, 11, 12, 13]] = False
ALPHANUMERIC = np.zeros(256, dtype=bool)
ALPHANUMERIC[48:58] = ALPHANUMERIC[97:123] = ALPHANUMERIC[128:] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts and the offsets between them; null counts as empty."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    if texts.buffers()[2] is None or len(texts) == 0:
        return np.zeros(0, np.uint8), np.zeros(len(texts) + 1, np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets - offsets[0]


def chunks(batches: Iterator[pa.RecordBatch], limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of about ``limit`` bytes, to bound a task's memory."""
    for batch in batches:
        _, offsets = text_bytes(batch.column("text"))
        start = 0
        while start < batch.num_rows:
            end = int(np.searchsorted(offsets, offsets[start] + limit, side="right")) - 1
            end = max(end, start + 1)
            yield batch.slice(start, end - start)
            start = end


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n + 1, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_power_tables: list[np.ndarray] = []


def power_tables(n: int) -> list[np.ndarray]:
    """Powers of an odd number and of its inverse, up to ``n`` at least."""
    if not _power_tables or len(_power_tables[0]) <= n:
        size = max(n, CHUNK_BYTES)
        _power_tables[:] = [_powers(_ODD, size), _powers(pow(_ODD, -1, 1 << 64), size)]
    return _power_tables


def word_hashes(texts: pa.Array, word_bytes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-cased (A-Z) words of all texts in order, and the offsets of
    each text's words."""
    data, offsets = text_bytes(texts)
    n = len(data)
    if n == 0:
        return np.zeros(0, np.uint64), np.zeros(len(offsets), np.int64)
    data = _LOWER[data]
    inside = np.zeros(n + 1, dtype=bool)
    inside[:-1] = word_bytes[data]
    first = inside[:-1].copy()
    first[1:] &= ~inside[:-2]
    last = inside[:-1] & ~inside[1:]
    edges = offsets[1:-1]
    edges = edges[(edges > 0) & (edges < n)]
    first[edges] = inside[edges]
    last[edges - 1] = inside[edges - 1]
    starts, ends = np.flatnonzero(first), np.flatnonzero(last)
    powers, inverse = power_tables(n)
    sums = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(BYTE_VALUES[data] * powers[:n], out=sums[1:])
    hashes = mix((sums[ends + 1] - sums[starts]) * inverse[starts])
    return hashes, np.searchsorted(starts, offsets)


def gram_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hashes of every run of ``size`` words (runs across texts are the caller's to drop)."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(n, size * 0xD6E8FEB86659FD93 % (1 << 64), dtype=np.uint64)
    for k in range(size):
        total += words[k : k + n] * np.uint64(pow(_ODD, k + 1, 1 << 64))
    return mix(total)


def shingle_set(words: np.ndarray, size: int) -> np.ndarray:
    """The distinct shingles of one text's words, sorted; a shorter text is one shingle."""
    if len(words) == 0:
        return np.zeros(0, np.uint64)
    return np.unique(gram_hashes(words, min(size, len(words))))
