"""Bitmaps of fixed size that tell tasks which rows may have a partner, before anything is shuffled."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_BITS = 24


def hash_bitmap(hashes: DataFrame) -> np.ndarray:
    """Marks for the low bits of a column of 64-bit hashes: 2 MB for any number of them.

    More hashes mark more by chance, which lets more rows through but never holds back a marked one.
    """
    slot = F.col(hashes.columns[0]).bitwiseAND(F.lit((1 << _BITS) - 1))
    words = (hashes.select(slot.alias("slot")).groupBy(F.shiftright("slot", 6).alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(slot & 63 as int)))").alias("bits"))).toArrow()
    marks = np.zeros(1 << (_BITS - 6), dtype=np.uint64)
    marks[np.asarray(words["word"])] = np.asarray(words["bits"]).view(np.uint64)
    return marks


def is_marked(marks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which of the unsigned hashes may be among the marked ones."""
    slots = hashes & np.uint64((1 << _BITS) - 1)
    return (marks[(slots >> np.uint64(6)).astype(np.int64)] >> (slots & np.uint64(63)) & np.uint64(1)).astype(bool)
