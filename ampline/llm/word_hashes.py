"""Hashes of the words of many texts at once, on the bytes that Arrow hands over.

Words are runs of anything but blanks. Every word gets a 64-bit hash from running
sums over the bytes, so no word becomes a Python object. Texts are worked on in
segments of bounded size, whatever the size of a text.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

SEGMENT = 1 << 17
_MASK = (1 << 64) - 1
_BASE = 0x9E3779B97F4A7C15
_BLANK = np.zeros(256, bool)
_BLANK[[9, 10, 11, 12, 13, 32]] = True


def _powers(base: int, count: int) -> np.ndarray:
    with np.errstate(over="ignore"):
        factors = np.full(count + 1, base, np.uint64)
        factors[0] = 1
        return np.cumprod(factors, dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers; different numbers stay different."""
    with np.errstate(over="ignore"):
        x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_VALUES = mixed(np.arange(1, 257, dtype=np.uint64) * np.uint64(0xD1342543DE82EF95))
_LOWERED = _VALUES.copy()
_LOWERED[ord("A") : ord("Z") + 1] = _VALUES[ord("a") : ord("z") + 1]
_UP, _DOWN = _powers(_BASE, SEGMENT), _powers(pow(_BASE, -1, 1 << 64), SEGMENT)


def _segment(data: np.ndarray, breaks: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hash and first byte of each word; `breaks` are bytes at which a text begins."""
    word = ~_BLANK[data]
    first = word.copy()
    first[1:] &= ~word[:-1]
    first[breaks] = word[breaks]
    start = np.flatnonzero(first)
    if not len(start):
        return np.zeros(0, np.uint64), start
    last = word.copy()
    last[:-1] &= ~word[1:]
    cut = breaks[breaks > 0] - 1
    last[cut] = word[cut]
    end = np.flatnonzero(last) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(values[data] * _UP[: len(data)], dtype=np.uint64, out=sums[1:])
    return mixed((sums[end] - sums[start]) * _DOWN[start] + (end - start).astype(np.uint64)), start


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string column and where each row starts in them; null rows are empty."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = column.buffers()[2]
    return np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8), offsets


def words_of(column: pa.Array, *, lower: bool = False) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and word hashes of each text, in order. `lower` ignores the case of A to Z."""
    data, offsets = text_bytes(column)
    values, row, rows = _LOWERED if lower else _VALUES, 0, len(column)
    while row < rows:
        upto = max(row + 1, int(np.searchsorted(offsets, offsets[row] + SEGMENT, "right")) - 1)
        low, high = int(offsets[row]), int(offsets[upto])
        if high - low <= SEGMENT:
            bounds = offsets[row : upto + 1] - low
            starts = bounds[:-1]
            hashes, at = _segment(data[low:high], np.unique(starts[starts < high - low]), values)
            edges = np.searchsorted(at, bounds)
            for i in range(upto - row):
                yield row + i, hashes[edges[i] : edges[i + 1]]
        else:
            yield row, _long_text(data[low:high], values)
        row = upto


def _long_text(data: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Segments end at blanks; a word longer than a segment is hashed from its parts."""
    found, at, carried = [], 0, []
    none = np.zeros(0, np.int64)
    while at < len(data):
        part = data[at : at + SEGMENT]
        if at + SEGMENT < len(data):
            blanks = np.flatnonzero(_BLANK[part[::-1][:4096]])
            if not len(blanks):
                blanks = np.flatnonzero(_BLANK[part[::-1]])
            if len(blanks):
                part = part[: len(part) - int(blanks[0])]
        hashes, start = _segment(part, none, values)
        whole = len(hashes) == 1 and start[0] == 0 and not _BLANK[part[-1]] and at + len(part) < len(data)
        if whole:
            carried.append(hashes[0])
        elif carried:
            if len(hashes) and start[0] == 0:
                carried.append(hashes[0])
                hashes = hashes[1:]
            found.append(runs(np.array(carried, np.uint64), len(carried)))
            carried = []
            found.append(hashes)
        else:
            found.append(hashes)
        at += len(part)
    if carried:
        found.append(runs(np.array(carried, np.uint64), len(carried)))
    return np.concatenate(found) if found else np.zeros(0, np.uint64)


def runs(words: np.ndarray, size: int) -> np.ndarray:
    """One hash for each run of `size` neighbouring words."""
    count = len(words) - size + 1
    if count <= 0:
        return np.zeros(0, np.uint64)
    total, factor = np.full(count, size, np.uint64), 1
    for k in range(size):
        total += words[k : k + count] * np.uint64(factor)
        factor = factor * 0xDA942042E4DD58B5 & _MASK
    return mixed(total)


def signed(x: np.ndarray) -> np.ndarray:
    """The same bits as Spark's bigint."""
    return x.view(np.int64)
