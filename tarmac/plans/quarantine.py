"""Screening a feed before it is loaded: rows that the star can't hold are set aside with the reasons."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.operators.joins import broadcast_if_small
from tarmac.plans.model import STAR
from tarmac.plans.star import CONFORMED_COLUMNS, align_types, conform, country_ids

DELIVERED = "delivered"
REASONS = "reasons"
WIDTHS = {c.name: c.width for t in STAR for c in t.columns if c.width}


def with_reasons(rows: DataFrame, faults: Mapping[str, Column], name: str = REASONS) -> DataFrame:
    """Add the names of all faults that a row has, in text order, joined by commas; empty text for none.

    A fault whose condition is null doesn't count.
    """
    found = F.array_compact(F.array(*[F.when(condition, F.lit(fault)) for fault, condition in sorted(faults.items())]))
    return rows.withColumn(name, F.array_join(found, ", "))


def screen_feed(feed: DataFrame, countries: DataFrame) -> DataFrame:
    """A feed's conformed rows with the reasons against them and, in a struct, the columns as delivered.

    A row is judged by its own values once its labels are trimmed and title-cased: a column is a reason if it is null
    or longer than declared, and ``country_id`` if no seeded country has the row's country.
    """
    tagged = feed.withColumn(DELIVERED, F.struct(*feed.columns))
    rows = conform(align_types(tagged, keep=[DELIVERED]), "extract", 1, keep=[DELIVERED])
    seeds = broadcast_if_small(country_ids(countries).where("country_id IS NOT NULL").select("_cname").distinct())
    rows = rows.join(seeds, F.col("country") == F.col("_cname"), "left")
    faults = {"country_id": F.col("_cname").isNull()}
    for name in CONFORMED_COLUMNS:
        is_text = isinstance(rows.schema[name].dataType, T.StringType)
        faults[name] = F.col(name).isNull() | (F.length(name) > WIDTHS[name] if is_text else F.lit(False))
    return with_reasons(rows, faults).select(*CONFORMED_COLUMNS, DELIVERED, REASONS)
