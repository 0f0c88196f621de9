"""Words, hashes and windows of many texts at once, on whole Arrow columns.

A word is a maximal run of characters other than space, tab, line feed, vertical
tab, form feed and carriage return. These six are single bytes in UTF-8 that never
occur inside another character, so words can be found and hashed on the bytes of a
column without building a Python string per word.

Hashes have 64 bits and depend on the content only, so equal words, windows and sets
get equal hashes in every task.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

WORD = r"[^\x20\x09-\x0D]+"
# Bytes of text hashed at a time; the arrays built for them take about 40 times as much.
CHUNK_BYTES = 1 << 20

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"):ord("Z") + 1] += 32


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (an invertible finalizer, so nothing collides)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x ^= x >> np.uint64(33)
    x *= np.uint64(0xC4CEB9FE1A85EC53)
    x ^= x >> np.uint64(33)
    return x


_BYTE = mix(np.arange(1, 257, dtype=np.uint64))
_BASE = 0x9E3779B97F4A7C17 | 3  # 3 modulo 4: swapped bytes keep different hashes
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        size = max(size, CHUNK_BYTES)
        table = np.ones(size, np.uint64)
        table[1:] = np.uint64(base)
        table = np.multiply.accumulate(table)
        if size <= 2 * CHUNK_BYTES:
            _powers[base] = table
    return table


class Words:
    """The words of consecutive texts: byte spans, owning text and hash."""

    def __init__(self, data: np.ndarray, bounds: np.ndarray, lower: bool = False):
        self.data, self.bounds = data, bounds
        size = len(data)
        space = _SPACE[data]
        first = ~space
        last = first.copy()
        # A text's first byte begins a word and its last byte ends one, whatever comes next door.
        edge = np.zeros(size + 1, bool)
        edge[bounds] = True
        first[1:] &= space[:-1] | edge[1:-1]
        last[:-1] &= space[1:] | edge[1:-1]
        self.start = np.flatnonzero(first)
        self.end = np.flatnonzero(last) + 1
        per_text = np.diff(np.searchsorted(self.start, bounds))
        self.count = per_text
        self.first = np.concatenate(([0], np.cumsum(per_text)))
        self.text = np.repeat(np.arange(len(per_text)), per_text)
        self._lower = lower
        self._hash: np.ndarray | None = None

    @property
    def hash(self) -> np.ndarray:
        """A hash for each word, from prefix sums of a polynomial over the bytes."""
        if self._hash is None:
            size = len(self.data)
            if not len(self.start):
                self._hash = np.zeros(0, np.uint64)
                return self._hash
            sums = _BYTE[_LOWER[self.data] if self._lower else self.data]
            sums *= _power_table(_BASE, size)[:size]
            np.cumsum(sums, out=sums)
            value = sums[self.end - 1]
            value[self.start > 0] -= sums[self.start[self.start > 0] - 1]
            value *= _power_table(_BASE_INVERSE, size)[self.start]
            self._hash = mix(value)
        return self._hash


def texts_of(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the bounds of its rows; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, offsets, data = column.buffers()
    bounds = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1] \
        if len(column) else np.zeros(1, np.int64)
    data = np.frombuffer(data, np.uint8)[bounds[0]:bounds[-1]] if data is not None and bounds[-1] else np.zeros(0, np.uint8)
    return data, bounds - bounds[0]


def chunks(column, lower: bool = False, chunk_bytes: int = CHUNK_BYTES,
           chunk_rows: int = 4096) -> Iterator[tuple[int, int, Words]]:
    """(from row, to row, words) for runs of rows of about ``chunk_bytes``; texts stay whole."""
    data, bounds = texts_of(column)
    rows, at = len(bounds) - 1, 0
    while at < rows:
        to = int(np.searchsorted(bounds, bounds[at] + chunk_bytes, "right")) - 1
        to = min(max(to, at + 1), at + chunk_rows, rows)
        yield at, to, Words(data[bounds[at]:bounds[to]], bounds[at:to + 1] - bounds[at], lower)
        at = to


def run_hashes(word_hash: np.ndarray, size: int) -> np.ndarray:
    """Hash of the ``size`` words from each word on, across text ends; longer runs from shorter ones."""
    done, out = 0, None
    part, width = word_hash, 1
    while True:
        if size & width:
            if out is None:
                done, out = width, part
            else:
                n = len(word_hash) - done - width + 1
                out = part[:max(n, 0)] * np.uint64(pow(_STEP, done, 1 << 64)) + out[width:]
                done += width
        if width * 2 > size:
            return out if done == 1 else mix(out ^ np.uint64(size))
        part = part[:-width] * np.uint64(pow(_STEP, width, 1 << 64)) + part[width:]
        width *= 2


_STEP = 0xD6E8FEB86659FD93


def run_starts(text: np.ndarray, size: int) -> np.ndarray:
    """Words from which ``size`` words stay within one text."""
    n = len(text) - size + 1
    return np.flatnonzero(text[:n] == text[size - 1:]) if n > 0 else np.zeros(0, np.int64)


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """Least of ``size`` neighbours, from each value on."""
    width, out = 1, values
    while width < size:
        step = min(width, size - width)
        out = np.minimum(out[:-step], out[step:])
        width += step
    return out


def find(values: np.ndarray, ordered: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of the values that occur in ``ordered`` (sorted, distinct), and where they do."""
    if not len(ordered) or not len(values):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    # A bitmap turns most of the others away before the binary search.
    mask = np.uint64((1 << max(10, min(22, len(ordered).bit_length() + 3))) - 1)
    known = np.zeros(int(mask) + 1, bool)
    known[ordered & mask] = True
    maybe = np.flatnonzero(known[values & mask])
    at = np.searchsorted(ordered, values[maybe])
    at[at == len(ordered)] = 0
    right = ordered[at] == values[maybe]
    return maybe[right], at[right]
