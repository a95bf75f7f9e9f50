"""Jobs over the location dimension's history: what later geography loads changed, and how that moves accidents."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.jobs import common
from tarmac.jobs.star import star_of
from tarmac.plans import history
from tarmac.session import materialise
from tarmac.sources.tables import read_table


def location_history(spark: SparkSession, folder: str) -> DataFrame:
    """The whole location dimension after all loads of ``location_loads``, written once per session."""
    return common.memo(spark, folder, "location-history", lambda: materialise(history.apply_location_loads(
        star_of(spark, folder).tables["dim_location"], read_table(spark, folder, "location_loads"), common.countries(spark, folder)),
        "location-history"))


def location_history_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Every member, closed or current, of the places whose geography has changed since the star was built."""
    return history.changed_locations(location_history(spark, folder))


def accidents_by_authority_then_and_now(spark: SparkSession, folder: str) -> DataFrame:
    """Accidents and casualties per local authority, by the borders of the accident's day and by today's."""
    tables = star_of(spark, folder).tables
    return history.authorities_then_and_now(tables["fact_accident"], tables["dim_time"], location_history(spark, folder))
