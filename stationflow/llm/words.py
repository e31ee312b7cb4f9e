"""Words of many texts at once, found in the raw UTF-8 buffer of an Arrow column.

A word is a longest run of characters other than space, tab, line feed, vertical tab, form feed and
carriage return.  Positions are kept as offsets, and each word gets a 64-bit key, so the operators
compare words as integers and never build Python strings.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

_SPACE = np.zeros(256, dtype=bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2**64
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
_powers: dict[int, np.ndarray] = {}

# Texts worked on together; a longer text makes a slice of its own.
SLICE_BYTES = 4 << 20
SLICE_ROWS = 4096


class Words(NamedTuple):
    """Words of a column of texts, in reading order."""

    first: np.ndarray  # of each text, the index of its first word; one more entry closes the last
    start: np.ndarray  # byte offset in ``data``
    end: np.ndarray
    key: np.ndarray  # uint64, equal for equal words
    data: np.ndarray  # bytes of all texts
    text_at: np.ndarray  # byte offset of each text in ``data``, closed like ``first``

    def text_of(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.first) - 1), np.diff(self.first))


def bounded_batches(spark: SparkSession) -> None:
    """Keep the batches that Spark hands to Python small enough for columns of long texts."""
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "1000")


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches into runs of at most SLICE_ROWS rows whose texts hold about ``limit`` bytes, one row at least."""
    for batch in batches:
        sizes = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
        if not len(sizes):
            continue
        share = np.concatenate(([0], np.cumsum(sizes.astype(np.int64))[:-1])) // limit
        cuts = [0, *(np.flatnonzero(np.diff(share) | np.diff(np.arange(len(sizes)) // SLICE_ROWS)) + 1).tolist(), len(sizes)]
        for begin, end in zip(cuts, cuts[1:]):
            yield batch.slice(begin, end - begin)


def buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts on end, and each text's offset; a null text counts as empty."""
    flat = pc.fill_null(texts.cast(pa.large_string()), "")
    at = np.frombuffer(flat.buffers()[1], dtype=np.int64)[flat.offset : flat.offset + len(flat) + 1]
    held = flat.buffers()[2]
    data = np.frombuffer(held, dtype=np.uint8) if held is not None and held.size else np.zeros(0, np.uint8)
    return data[at[0] : at[-1]], at - at[0]


def mixed(keys: np.ndarray) -> np.ndarray:
    """Spread 64-bit keys so that every bit depends on all others (a finalising hash)."""
    keys = keys ^ (keys >> np.uint64(33))
    keys = keys * np.uint64(0xFF51AFD7ED558CCD)
    keys ^= keys >> np.uint64(33)
    keys *= np.uint64(0xC4CEB9FE1A85EC53)
    return keys ^ (keys >> np.uint64(33))


def _power(base: int, count: int) -> np.ndarray:
    held = _powers.get(base)
    if held is None or len(held) < count:
        steps = np.full(max(count, SLICE_BYTES + 1), base, dtype=np.uint64)
        steps[0] = 1
        held = np.multiply.accumulate(steps)
        if count <= SLICE_BYTES + 1:  # what one very long text needs is not kept
            _powers[base] = held
    return held


def scan(texts: pa.Array, fold_case: bool = True) -> Words:
    """Find all words; ``fold_case`` makes the keys of A-Z and a-z agree."""
    data, at = buffer(texts)
    inside = ~_SPACE[data]
    before, after = np.empty_like(inside), np.empty_like(inside)
    if len(data):
        before[0] = after[-1] = False
        before[1:], after[:-1] = inside[:-1], inside[1:]
        borders = at[1:-1][(at[1:-1] > 0) & (at[1:-1] < len(data))]
        before[borders] = False
        after[borders - 1] = False
    start = np.flatnonzero(inside & ~before)
    end = np.flatnonzero(inside & ~after) + 1
    return Words(np.searchsorted(start, at), start, end, span_keys(_LOWER[data] if fold_case else data, start, end), data, at)


def span_keys(data: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """A 64-bit key of each span of bytes, equal for equal contents (differences of one running sum)."""
    if not len(start):
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(data.astype(np.uint64) * _power(_BASE, len(data) + 1)[: len(data)], out=sums[1:])
    key = (sums[end] - sums[start]) * _power(_BASE_INVERSE, len(data) + 1)[start]
    return mixed(key + (end - start).astype(np.uint64))


def windows(keys: np.ndarray, size: int) -> np.ndarray:
    """A key for each run of ``size`` neighbouring keys, by its first position; shorter input has none."""
    if len(keys) < size:
        return np.zeros(0, np.uint64)
    held, width = keys, 1
    while width * 2 <= size:
        held = mixed(held[:-width] * np.uint64(3) + held[width:] + np.uint64(width))
        width *= 2
    if width < size:
        rest = size - width
        held = mixed(held[:-rest] * np.uint64(5) + held[rest:] + np.uint64(size))
    return held


def window_starts(words: Words, size: int) -> np.ndarray:
    """Positions whose run of ``size`` words lies within one text."""
    last = np.repeat(words.first[1:], np.diff(words.first))
    return np.flatnonzero(np.arange(len(last)) + size <= last)


def characters_before(data: np.ndarray) -> np.ndarray:
    """For each byte offset, the number of code points that begin before it."""
    out = np.zeros(len(data) + 1, dtype=np.int64)
    np.cumsum((data & 0xC0) != 0x80, out=out[1:])
    return out
