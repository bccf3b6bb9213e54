"""Word and shingle hashes of Arrow string columns, computed with NumPy over whole batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256)
_LOWER[ord("A") : ord("Z") + 1] += 32


def mixed(values: np.ndarray) -> np.ndarray:
    """64-bit values with every input bit spread over all output bits."""
    x = values.astype(np.uint64)
    for shift, factor in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        x = (x ^ (x >> np.uint64(shift))) * np.uint64(factor)
    return x ^ (x >> np.uint64(31))


BYTE_VALUE = mixed(np.arange(1, 257))


def byte_groups(column: pa.Array, size: int = 2_000_000, rows: int | None = None) -> Iterator[pa.Array]:
    """Slices of a string column of about ``size`` bytes and at most ``rows`` rows, to bound a step's memory."""
    ends = np.cumsum(np.asarray(pa.compute.binary_length(column), np.int64))
    start = 0
    while start < len(column):
        before = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, before + size, "right")))
        stop = min(stop, start + rows) if rows else stop
        yield column.slice(start, stop - start)
        start = stop


def word_hashes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """A hash of each word (runs of bytes other than ASCII white space, with A-Z lower-cased).

    Returns the hashes of all texts in order, and for each text the index of its first word,
    with the number of all words at the end. The column has no nulls.
    """
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    data = np.frombuffer(column.buffers()[2] or b"", np.uint8)[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    inside = ~_SPACE[data]
    after_space = np.ones(len(data), bool)
    after_space[1:] = ~inside[:-1]
    after_space[offsets[:-1][offsets[:-1] < len(data)]] = True
    is_start = inside & after_space
    places, starts = np.flatnonzero(inside), np.flatnonzero(is_start)
    if not len(starts):
        return np.empty(0, np.uint64), np.zeros(len(offsets), np.int64)
    heads = np.flatnonzero(is_start[places])
    lengths = np.diff(np.append(heads, len(places)))
    position = np.arange(len(places)) - np.repeat(heads, lengths)
    weights = mixed(np.arange(1000, 1000 + lengths.max())) | np.uint64(1)
    values = BYTE_VALUE[_LOWER[data[places]]] * weights[position]
    return mixed(np.add.reduceat(values, heads) + lengths.astype(np.uint64)), np.searchsorted(starts, offsets)


def shingle_sets(column: pa.Array, words: int) -> Iterator[np.ndarray]:
    """For each text, the sorted distinct hashes of its shingles of ``words`` words.

    A text with fewer words is one shingle; a text without words has none.
    """
    hashes, first = word_hashes(column)
    factors = mixed(np.arange(7, 7 + words)) | np.uint64(1)
    count = max(0, len(hashes) - words + 1)
    joined = np.zeros(count, np.uint64)
    for i, factor in enumerate(factors):
        joined += mixed(hashes[i : i + count] * factor)
    joined = mixed(joined)
    for start, end in zip(first[:-1], first[1:]):
        if end - start >= words:
            found = np.sort(joined[start : end - words + 1])
            yield found[np.append(True, found[1:] != found[:-1])]
        elif end > start:
            few = mixed(hashes[start:end] * factors[: end - start]).sum(dtype=np.uint64)
            yield mixed(np.array([few + np.uint64(end - start)]))
        else:
            yield np.empty(0, np.uint64)
