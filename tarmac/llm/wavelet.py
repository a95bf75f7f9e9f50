"""A wavelet matrix over token ids in one compressed file.

The ids are stored as bit-planes, highest bit first; after each plane the ids are ordered stably by
that bit, which decides where the next plane finds them. Planes are cut into blocks that are
compressed on their own and listed with the ones before them, so access, counting and occurrence lookup
read a block or two per plane instead of the whole file.
"""

from __future__ import annotations

import struct
import zlib
from functools import lru_cache

import numpy as np

MAGIC = b"WVM1"
_HEAD = struct.Struct("<4sIQQqq")
_BLOCK = 1 << 16  # bits


def _narrowest(width: int) -> type:
    """The type that holds ids of so many bits in the least memory."""
    return np.uint16 if width <= 16 else np.uint32


def pack(ids: np.ndarray, doc_ids: np.ndarray, doc_lengths: np.ndarray, place: tuple[int, int] = (0, 0)) -> bytes:
    """The file's bytes for the documents' ids in order; ``place`` orders the file among others.

    ``doc_ids`` is an integer array; ``doc_lengths`` holds each document's number of ids.
    """
    width = max(1, int(ids.max()).bit_length()) if len(ids) else 1
    zeros, ones, sizes, blocks = [], [], [], []
    kind = _narrowest(width)
    current = ids.astype(kind)
    for bit in range(width - 1, -1, -1):
        plane = (current & kind(1 << bit)) != 0
        before = 0
        for at in range(0, len(plane), _BLOCK):
            part = plane[at:at + _BLOCK]
            packed = np.packbits(part).tobytes()
            if not at:  # planes of low bits hardly shrink; their blocks stay as they are
                level = 1 if len(zlib.compress(packed, 1)) < 0.9 * len(packed) else 0
            blocks.append(zlib.compress(packed, level))
            sizes.append(len(blocks[-1]))
            ones.append(before)
            before += int(np.count_nonzero(part))
        zeros.append(len(plane) - before)
        current = np.concatenate((current[~plane], current[plane]))
    head = _HEAD.pack(MAGIC, width, len(ids), len(doc_ids), *place)
    tables = [np.asarray(x, dtype="<i8").tobytes() for x in (doc_ids, doc_lengths, zeros, ones, sizes)]
    return b"".join([head, *tables, *blocks])


class WaveletFile:
    """Reads what ``pack`` wrote."""

    def __init__(self, data: bytes | memoryview):
        magic, self.width, self.n, docs, *place = _HEAD.unpack_from(data)
        if magic != MAGIC:
            raise ValueError("not a wavelet matrix file")
        self.place = tuple(place)
        self._per_plane = -(-self.n // _BLOCK)
        at = _HEAD.size
        tables = []
        for size in (docs, docs, self.width, self.width * self._per_plane, self.width * self._per_plane):
            tables.append(np.frombuffer(data, dtype="<i8", count=size, offset=at))
            at += 8 * size
        self.doc_ids, self.doc_lengths, self._zeros, self._ones, sizes = tables
        self._ends = at + np.cumsum(sizes)
        self._sizes, self._data = sizes, memoryview(data)
        self._bits = lru_cache(maxsize=64)(self._read_bits)

    def _read_bits(self, plane: int, block: int) -> np.ndarray:
        k = plane * self._per_plane + block
        raw = zlib.decompress(self._data[self._ends[k] - self._sizes[k]:self._ends[k]])
        return np.unpackbits(np.frombuffer(raw, dtype=np.uint8), count=min(_BLOCK, self.n - block * _BLOCK))

    def _rank(self, plane: int, position: int) -> int:
        """Ones before a position of a plane."""
        if position >= self.n:
            return self.n - int(self._zeros[plane])
        block, rest = divmod(position, _BLOCK)
        return int(self._ones[plane * self._per_plane + block]) + int(np.count_nonzero(self._bits(plane, block)[:rest]))

    def _select(self, plane: int, bit: int, k: int) -> int:
        """The position of the k-th zero or one (from 0) of a plane."""
        ones = self._ones[plane * self._per_plane:(plane + 1) * self._per_plane]
        before = ones if bit else np.arange(self._per_plane) * _BLOCK - ones
        block = int(np.searchsorted(before, k, side="right")) - 1
        return block * _BLOCK + int(np.flatnonzero(self._bits(plane, block) == bit)[k - int(before[block])])

    def access(self, position: int) -> int:
        """The id at a position."""
        if not 0 <= position < self.n:
            raise IndexError(position)
        value = 0
        for plane in range(self.width):
            block, rest = divmod(position, _BLOCK)
            bit = int(self._bits(plane, block)[rest])
            value = value << 1 | bit
            rank = self._rank(plane, position)
            position = int(self._zeros[plane]) + rank if bit else position - rank
        return value

    def _span(self, token: int, start: int, stop: int) -> tuple[int, int]:
        if token >> self.width:
            return 0, 0
        for plane in range(self.width):
            a, b = self._rank(plane, start), self._rank(plane, stop)
            if token >> (self.width - 1 - plane) & 1:
                start, stop = int(self._zeros[plane]) + a, int(self._zeros[plane]) + b
            else:
                start, stop = start - a, stop - b
        return start, stop

    def count(self, token: int, start: int = 0, stop: int | None = None) -> int:
        """How often an id occurs among the positions from start to stop."""
        a, b = self._span(token, start, self.n if stop is None else stop)
        return b - a

    def occurrence(self, token: int, k: int) -> int:
        """The position of an id's k-th occurrence (from 0)."""
        first, last = self._span(token, 0, self.n)
        if not 0 <= k < last - first:
            raise IndexError(k)
        position = first + k
        for plane in range(self.width - 1, -1, -1):
            bit = token >> (self.width - 1 - plane) & 1
            position = self._select(plane, bit, position - int(self._zeros[plane]) if bit else position)
        return position

    def ids(self) -> np.ndarray:
        """All ids in order."""
        kind = _narrowest(self.width)
        values = np.zeros(self.n, dtype=kind)
        for plane in range(self.width - 1, -1, -1):
            bits = np.concatenate([self._read_bits(plane, b) for b in range(self._per_plane)] or [values]).astype(bool)
            ordered = np.empty_like(values)
            zeros = int(self._zeros[plane])
            ordered[~bits] = values[:zeros]
            ordered[bits] = values[zeros:] | kind(1 << (self.width - 1 - plane))
            values = ordered
        return values.astype(np.uint32)
