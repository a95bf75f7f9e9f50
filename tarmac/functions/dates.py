"""Date and time-of-day parsing that never raises: text that names no real value becomes null."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_MDY = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$"
_YMD = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"
_HM = r"^([01]?[0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9])?$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_date_mdy(c: Column | str) -> Column:
    """Month/day/year with one or two digit month and day and a four-digit year; else null."""
    col = _col(c)
    return F.when(col.rlike(_MDY), F.try_to_date(col, "M/d/yyyy"))


def parse_date_strict(c: Column | str, pattern: str = "M/d/yyyy") -> Column:
    """Parse with one pattern; with ANSI mode on, text that does not parse fails the query."""
    return F.to_date(_col(c), pattern)


def parse_date_any(c: Column | str) -> Column:
    """Month/day/year, then year-month-day (ISO or one or two digit parts); null when none fits.

    Outer spaces are not removed, and a text naming no calendar day (2/30/2021) gives null.
    """
    col = _col(c)
    return F.coalesce(parse_date_mdy(col),
                      F.when(col.rlike(_YMD), F.try_to_date(col, "yyyy-M-d")))


def parse_time_of_day(c: Column | str) -> Column:
    """'H:mm' or 'H:mm:ss' as zero-padded 'HH:mm:ss' text; out-of-range or other text gives null."""
    col = _col(c)
    text = F.regexp_extract(col, "^[0-9:]+", 0)
    return F.when(col.rlike(_HM), F.lpad(F.when(F.length(text) <= 5, F.concat(text, F.lit(":00"))).otherwise(text), 8, "0"))


def hour_of(time_text: Column | str) -> Column:
    """The hour of an 'HH:mm:ss' text, as an int."""
    return F.substring(_col(time_text), 1, 2).try_cast("int")
