"""Word and shingle hashes of whole texts, computed with numpy inside Arrow tasks.

A word is a run of characters other than the six ASCII white-space characters, with A-Z lower-cased.
Texts are read as UTF-8 bytes; every word gets a 64-bit hash of its bytes from prefix sums, so no
Python string is made per word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SHINGLE = 5
_SLICE_BYTES = 1 << 20
_GOLDEN = np.uint64(0x9E3779B97F4A7C15)
_BASE = 0xD1342543DE82EF95
_INVERSE = pow(_BASE, -1, 1 << 64)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of unsigned 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _byte_tables() -> tuple[np.ndarray, np.ndarray]:
    values = mix((np.arange(256, dtype=np.uint64) + np.uint64(1)) * _GOLDEN)
    values[ord("A"):ord("Z") + 1] = values[ord("a"):ord("z") + 1]
    inside = np.ones(256, dtype=bool)
    inside[[0x20, *range(0x09, 0x0E)]] = False
    return values, inside


_VALUES, _INSIDE = _byte_tables()
_POWERS = np.ones((2, 1), dtype=np.uint64)


def base_powers(n: int) -> np.ndarray:
    """Powers 0..n of the base and of its inverse, kept for the next call."""
    global _POWERS
    if _POWERS.shape[1] <= n:
        rows = np.empty((2, max(n, _SLICE_BYTES) + 1), dtype=np.uint64)
        rows[:, 0] = 1
        rows[0, 1:], rows[1, 1:] = np.uint64(_BASE), np.uint64(_INVERSE)
        _POWERS = np.multiply.accumulate(rows, axis=1)
    return _POWERS


def text_slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows with about 1 MB of text each (a longer text comes alone)."""
    ends = np.cumsum(np.asarray(pc.fill_null(pc.binary_length(batch[column]), 0), dtype=np.int64))
    at = 0
    while at < batch.num_rows:
        before = ends[at - 1] if at else 0
        stop = max(at + 1, int(np.searchsorted(ends, before + _SLICE_BYTES, side="right")))
        yield batch.slice(at, stop - at)
        at = stop


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(first word index of each text plus the end, hashes of all words); null counts as empty."""
    lengths = np.asarray(pc.fill_null(pc.binary_length(texts), 0), dtype=np.int64)
    bounds = np.concatenate(([0], np.cumsum(lengths)))
    joined = pc.binary_join(pa.ListArray.from_arrays(
        pa.array([0, len(texts)], pa.int32()), pc.fill_null(texts.cast(pa.large_binary()), b"").cast(pa.binary())), b"")
    data = np.frombuffer(joined[0].as_buffer(), dtype=np.uint8)
    if not len(data):
        return np.zeros(len(texts) + 1, dtype=np.int64), np.empty(0, dtype=np.uint64)
    inside = _INSIDE[data]
    first = inside.copy()
    first[1:] &= ~inside[:-1]
    edges = bounds[:-1][lengths > 0]
    first[edges] = inside[edges]  # a text's first byte starts a word of its own
    starts = np.flatnonzero(first)
    stop = ~inside
    stop[edges] = True
    stops = np.append(np.flatnonzero(stop), len(data))
    ends = stops[np.searchsorted(stops, starts, side="right")]
    powers = base_powers(len(data))
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum(_VALUES[data] * powers[0, :len(data)], out=sums[1:])
    hashes = (sums[ends] - sums[starts]) * powers[1, starts]
    return np.searchsorted(starts, bounds), mix(hashes + (ends - starts).astype(np.uint64) * _GOLDEN)


def shingle_hashes(offsets: np.ndarray, words: np.ndarray, size: int = SHINGLE) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``size`` words per text, in order; a shorter text is one run of all its words."""
    counts = np.diff(offsets)
    runs = np.where(counts >= size, counts - size + 1, np.minimum(counts, 1))
    bounds = np.concatenate(([0], np.cumsum(runs)))
    at = np.arange(bounds[-1]) + np.repeat(offsets[:-1] - bounds[:-1], runs)
    last = np.repeat(offsets[1:], runs)
    padded = np.concatenate((words, np.zeros(size, dtype=np.uint64)))
    total = np.zeros(len(at), dtype=np.uint64)
    for k in range(size):
        total = total * np.uint64(_BASE) + np.where(at + k < last, padded[at + k], np.uint64(k))
    return bounds, mix(total)
