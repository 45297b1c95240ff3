"""Words of many texts at once, as numpy arrays over Arrow's own buffers.

A word is a longest run of bytes outside space, tab, line feed, vertical tab,
form feed and carriage return. Words and runs of words get 64-bit polynomial
hashes; a null text has no words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SPACE, NEWLINE = b" \t\n\v\f\r", b"\n"
_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
_VALUE = np.random.default_rng(1).integers(1, 2**63, 256, dtype=np.uint64)
_BASE, _WORD_BASE = 0x9E3779B97F4A7C15, 0xD1342543DE82EF95
_STEP = 1 << 17
_powers: list[np.ndarray] = []


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit result (changes ``h``)."""
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xFF51AFD7ED558CCD)
    h ^= h >> np.uint64(33)
    h *= np.uint64(0xC4CEB9FE1A85EC53)
    h ^= h >> np.uint64(33)
    return h


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes end to end, and where each text starts (one more entry for the end)."""
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    column = pc.fill_null(column.cast(pa.large_string()), "")
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    raw = column.buffers()[2]
    data = np.frombuffer(raw, np.uint8) if raw else np.empty(0, np.uint8)
    return data[offsets[0] : offsets[-1]], offsets - offsets[0]


def slices(batches: Iterator[pa.RecordBatch], column: str, max_bytes: int = 4 << 20) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each part holds about ``max_bytes`` of text, one text at least."""
    for batch in batches:
        size = pc.fill_null(pc.binary_length(batch[column]), 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(size, dtype=np.int64) // max_bytes
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(batch)] if len(batch) else []
        for a, b in zip(cuts, cuts[1:]):
            yield batch.slice(a, b - a)


def spans(data: np.ndarray, offsets: np.ndarray, gaps: bytes = SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word in ``data``, and each text's first word (one more entry for the end).

    Words are what stands between ``gaps``: with ``NEWLINE``, the lines that are not empty.
    """
    inside = np.ones(256, bool)
    inside[list(gaps)] = False
    word = inside[data]
    start, end = word.copy(), word.copy()
    start[1:] &= ~word[:-1]
    end[:-1] &= ~word[1:]
    full = offsets[:-1] < offsets[1:]
    start[offsets[:-1][full]] = word[offsets[:-1][full]]
    end[offsets[1:][full] - 1] = word[offsets[1:][full] - 1]
    starts = np.flatnonzero(start)
    return starts, np.flatnonzero(end) + 1, np.searchsorted(starts, offsets)


def _power_tables(n: int) -> list[np.ndarray]:
    if not _powers or len(_powers[0]) < n:
        size = max(n, _STEP)
        for k, base in enumerate((_BASE, pow(_BASE, -1, 2**64))):
            factors = np.full(size, base, np.uint64)
            factors[0] = 1
            _powers[k : k + 1] = [np.cumprod(factors)]
    return _powers


def word_hashes(column, fold_case: bool = False, gaps: bytes = SPACE) -> tuple[np.ndarray, np.ndarray]:
    """A hash for every word, and each text's first word. ``fold_case`` reads A-Z as a-z."""
    data, offsets = utf8(column)
    starts, ends, first = spans(data, offsets, gaps)
    value = _VALUE[_FOLD] if fold_case else _VALUE
    out = np.empty(len(starts), np.uint64)
    i = 0
    while i < len(starts):
        base = starts[i]
        j = max(i + 1, int(np.searchsorted(ends, base + _STEP, "right")))
        n = int(ends[j - 1] - base)
        power, inverse = _power_tables(n)
        run = np.zeros(n + 1, np.uint64)
        np.cumsum(value[data[base : base + n]] * power[:n], out=run[1:])
        a = starts[i:j] - base
        out[i:j] = (run[ends[i:j] - base] - run[a]) * inverse[a]
        i = j
    return mix(out), first


def run_hashes(words: np.ndarray, k: int) -> np.ndarray:
    """A hash for each run of ``k`` words, by the run's start; runs that cross texts are included."""
    done, width, part, m, left = None, 0, words, 1, k
    while left:
        if left & 1:
            if done is None:
                done = part
            else:
                n = max(0, min(len(done), len(part) - width))
                done = done[:n] + part[width : width + n] * np.uint64(pow(_WORD_BASE, width, 2**64))
            width += m
        left >>= 1
        if left:
            n = max(0, len(part) - m)
            part = part[:n] + part[m : m + n] * np.uint64(pow(_WORD_BASE, m, 2**64))
            m *= 2
    return mix(done + np.uint64(k))


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """``starts[0], starts[0] + 1, ...`` for ``counts[0]`` numbers, then the same for the next start."""
    ends = np.cumsum(counts)
    total = int(ends[-1]) if len(ends) else 0
    return np.arange(total) + np.repeat(starts - (ends - counts), counts)
