"""Words, shingles and their hashes, computed with numpy over Arrow batches of texts.

Texts are handled as UTF-8 bytes, many documents at a time, so the cost is a few array
operations per byte. A chunk holds whole texts only and about ``CHUNK_BYTES`` bytes, or one
text that is longer, which bounds the memory of a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 18

WHITE_SPACE = np.zeros(256, bool)
WHITE_SPACE[[0x20, *range(0x09, 0x0E)]] = True
LOWER = np.arange(256, dtype=np.uint8)
LOWER[ord("A"):ord("Z") + 1] += 32

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = [np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)]
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * _MIX[0]
    x = x ^ (x >> np.uint64(27))
    x = x * _MIX[1]
    return x ^ (x >> np.uint64(31))


def multipliers(n: int, seed: int = 1) -> np.ndarray:
    """``n`` fixed odd multipliers."""
    return mix(np.arange(seed, seed + n, dtype=np.uint64) * np.uint64(_BASE)) | np.uint64(1)


def _power(base: int, n: int) -> np.ndarray:
    """base ** 0 .. base ** (n - 1), modulo 2 ** 64."""
    if base not in _powers or len(_powers[base]) < n:
        table = np.full(max(n, 1), base, dtype=np.uint64)
        table[0] = 1
        table = np.multiply.accumulate(table)
        if n > 2 * CHUNK_BYTES:  # not worth keeping for one long text
            return table
        _powers[base] = table
    return _powers[base][:n]


class Chunk(NamedTuple):
    first: int          # row of the first text in its batch
    data: np.ndarray    # UTF-8 bytes of the texts, end to end
    offsets: np.ndarray  # where each text begins, and the end of the last


def chunks(texts: pa.Array) -> Iterator[Chunk]:
    """Whole texts in pieces of about ``CHUNK_BYTES`` bytes; a null text counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    texts = texts.cast(pa.large_string()).fill_null("")
    if not len(texts):
        return
    _, where, what = texts.buffers()
    offsets = np.frombuffer(where, np.int64)[texts.offset:texts.offset + len(texts) + 1]
    data = np.frombuffer(what, np.uint8) if what is not None else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + CHUNK_BYTES, "right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield Chunk(row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        row = end


class Words(NamedTuple):
    doc: np.ndarray     # which text of the chunk
    start: np.ndarray   # first byte in the chunk
    end: np.ndarray
    hash: np.ndarray    # uint64
    bounds: np.ndarray  # index of each text's first word, and the number of words


def words(chunk: Chunk, separator: np.ndarray = WHITE_SPACE) -> Words:
    """Maximal runs of bytes that are no separators, A-Z lower-cased, with 64-bit hashes."""
    n = len(chunk.data)
    data = LOWER[chunk.data]
    gap = np.ones(n + 2, bool)
    gap[1:-1] = separator[data]
    starts = ~gap[1:-1] & gap[:-2]
    ends = ~gap[1:-1] & gap[2:]
    inner = chunk.offsets[:-1][np.diff(chunk.offsets) > 0]
    starts[inner] = ~gap[1:-1][inner]
    last = inner[1:] - 1
    ends[last] = ~gap[1:-1][last]
    start, end = np.flatnonzero(starts), np.flatnonzero(ends) + 1
    value = np.zeros(n + 1, np.uint64)
    np.multiply(data, _power(_BASE, n), out=value[:n], dtype=np.uint64, casting="unsafe")
    if len(start):
        at = np.empty(2 * len(start), np.int64)
        at[::2], at[1::2] = start, end
        total = np.add.reduceat(value, at)[::2] * _power(_BASE_INVERSE, n)[start]
        total = mix(total + (end - start).astype(np.uint64) * np.uint64(_BASE))
    else:
        total = np.zeros(0, np.uint64)
    bounds = np.searchsorted(start, chunk.offsets)
    doc = np.repeat(np.arange(len(chunk.offsets) - 1), np.diff(bounds))
    return Words(doc, start, end, total, bounds)


def shingles(w: Words, size: int) -> np.ndarray:
    """The hash of ``size`` words from each word on; words past the text's end add nothing."""
    n, total = len(w.hash), np.zeros(len(w.hash), np.uint64)
    for j, m in enumerate(multipliers(size)):
        part = w.hash[j:] * m
        total[:n - j] += part if j == 0 else np.where(w.doc[j:] == w.doc[:n - j], part, 0)
    return mix(total)


def runs(w: Words, size: int) -> np.ndarray:
    """Like ``shingles`` at a cost that does not grow with ``size``; only for runs inside the chunk."""
    n = len(w.hash)
    if n < size:
        return np.zeros(0, np.uint64)
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(w.hash * _power(_BASE, n), dtype=np.uint64)])
    return mix((total[size:] - total[:-size]) * _power(_BASE_INVERSE, n)[:n - size + 1])


def shingle_sets(chunk: Chunk, size: int) -> Iterator[np.ndarray]:
    """For each text, its distinct shingles in ascending order.

    A text of fewer than ``size`` words has its whole word sequence as its only shingle; one
    without words has none.
    """
    w = words(chunk)
    every = shingles(w, size)
    for lo, hi in zip(w.bounds[:-1], w.bounds[1:]):
        yield np.unique(every[lo:max(hi - size + 1, min(lo + 1, hi))])


def _slide(x: np.ndarray, size: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` over each ``size`` consecutive values; one value per window."""
    span = 1
    while 2 * span <= size:
        x = pick(x[:-span], x[span:])
        span *= 2
    return pick(x[:len(x) - (size - span)], x[size - span:]) if size > span else x


def winnowed(w: Words, size: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Positions and hashes of selected shingles: the least of every ``window`` in a row.

    Two texts that share ``size + window - 1`` words in a row select a common shingle there. A
    shingle that recurs in a text is given at every place. Shorter texts have no selection.
    """
    reach = size + window - 1
    n = len(w.hash) - reach + 1
    if n <= 0:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64)
    h = shingles(w, size)[:len(w.hash) - size + 1]
    least = np.where(w.doc[:n] == w.doc[reach - 1:], _slide(h, window, np.minimum), 0)
    around = np.concatenate([np.zeros(window - 1, np.uint64), least, np.zeros(window - 1, np.uint64)])
    at = np.flatnonzero((_slide(around, window, np.maximum) == h) & (h > 0))
    return at, h[at]
