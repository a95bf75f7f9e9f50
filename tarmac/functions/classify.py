"""Classifiers that replace row-wise Python rules with native CASE expressions."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tarmac import domain
from tarmac.functions.dates import hour_of


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def classify_membership(c: Column | str, groups: Mapping[str, Sequence[str]], default: str | None) -> Column:
    """The label of the first group whose members contain the value exactly; else the default."""
    col = _col(c)
    expr = None
    for label, members in groups.items():
        cond = col.isin(list(members))
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def map_with_default(c: Column | str, mapping: Mapping[str, object], default: object) -> Column:
    """Look a value up in a small literal mapping; anything else, null included, gets the default."""
    col = _col(c)
    expr = None
    for key, value in mapping.items():
        cond = col == F.lit(key)
        expr = F.when(cond, F.lit(value)) if expr is None else expr.when(cond, F.lit(value))
    return expr.otherwise(F.lit(default)) if expr is not None else F.lit(default)


def country_of_force(force: Column | str) -> Column:
    """Scotland or Wales for their forces (exact, case-sensitive); anything else is England."""
    return classify_membership(
        force, {"Scotland": domain.SCOTTISH_FORCES, "Wales": domain.WELSH_FORCES}, domain.DEFAULT_COUNTRY)


def population_of_country(country: Column | str) -> Column:
    """The fixed population of a country; any other value gets England's."""
    return map_with_default(country, domain.COUNTRY_POPULATION, domain.DEFAULT_POPULATION).cast("int")


def season_of(date: Column | str, starts: Sequence[tuple[str, int, int]] = domain.SEASON_STARTS) -> Column:
    """The season whose (inclusive) start is the latest one on or before the date's month and day.

    Dates before the first start belong to the last season (Winter); a null date gives null.
    """
    d = _col(date)
    md = F.month(d) * 100 + F.dayofmonth(d)
    ordered = sorted(starts, key=lambda s: (s[1], s[2]))
    expr = F.when(d.isNull(), F.lit(None).cast("string"))
    for label, month, day in reversed(ordered):
        expr = expr.when(md >= month * 100 + day, F.lit(label))
    return expr.otherwise(F.lit(ordered[-1][0]))


def part_of_day(time_text: Column | str, parts: Sequence[tuple[str, int, int]] = domain.DAY_PARTS,
                other: str = domain.NIGHT) -> Column:
    """The part of the day of an 'HH:mm:ss' text by hour ranges [start, end); null gives null."""
    hour = hour_of(time_text)
    expr = F.when(hour.isNull(), F.lit(None).cast("string"))
    for label, start, end in parts:
        expr = expr.when((hour >= start) & (hour < end), F.lit(label))
    return expr.otherwise(F.lit(other))
