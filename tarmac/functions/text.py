"""Text expressions."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, FloatType


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trim_spaces(c: Column | str) -> Column:
    """Strip leading and trailing U+0020 spaces; tabs and other white space stay."""
    return F.trim(_col(c))


def title_case(c: Column | str) -> Column:
    """Strip outer spaces, lower-case, then upper-case the first character of each word.

    Words are separated by single spaces only, so 'Dyfed-Powys' becomes 'Dyfed-powys' and
    'Taxi/Private hire car' becomes 'Taxi/private Hire Car'. The result is a fixed point.
    """
    return F.initcap(F.trim(_col(c)))


def replace_values(c: Column | str, mapping: Mapping[str, str]) -> Column:
    """Replace whole values, case-sensitively; anything not in the mapping passes through."""
    col = _col(c)
    if not mapping:
        return col
    expr = None
    for wrong, right in mapping.items():
        expr = (F.when(col == F.lit(wrong), F.lit(right)) if expr is None
                else expr.when(col == F.lit(wrong), F.lit(right)))
    return expr.otherwise(col)


def as_text(c: Column | str, data_type: DataType | None = None) -> Column:
    """A value as its plain text form; null stays null.

    Doubles are written without an exponent ('-0.000512', not '-5.12E-4'; '10000000.0', not
    '1.0E7'): the shortest decimal text that gives the value again, with at least one digit after
    the point. So two texts are equal exactly when the values are; -0.0 is 0.0.
    """
    col = _col(c)
    if not isinstance(data_type, (DoubleType, FloatType)):
        return col.cast("string")
    text = (col + F.lit(0.0).cast(data_type)).cast("string")
    digits = F.regexp_replace(F.regexp_replace(F.regexp_extract(text, "^-?([0-9.]+)E", 1), "[.]0$", ""), "[.]", "")
    exponent = F.regexp_extract(text, "E(-?[0-9]+)$", 1).try_cast("int")
    size = F.length(digits)
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -exponent - 1), digits)
    large = F.when(size <= exponent + 1, F.concat(digits, F.repeat(F.lit("0"), exponent + 1 - size), F.lit(".0"))).otherwise(
        F.concat(F.substring(digits, F.lit(1), exponent + 1), F.lit("."), F.substring(digits, exponent + 2, size)))
    plain = F.concat(F.when(text.startswith("-"), "-").otherwise(""), F.when(exponent < 0, small).otherwise(large))
    return F.when(exponent.isNotNull(), plain).otherwise(text)
