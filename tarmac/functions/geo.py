"""Coordinate expressions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_up(c: Column | str, scale: int = 5) -> Column:
    """Round half away from zero, taking the double's shortest decimal text as exact."""
    return F.round(_col(c), scale)


def quantize(c: Column | str, precision: int = 10, scale: int = 5) -> Column:
    """An exact decimal key of the rounded value; values outside the decimal's range give null."""
    return round_half_up(c, scale).try_cast(f"decimal({precision},{scale})")
