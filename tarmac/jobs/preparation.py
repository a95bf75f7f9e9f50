"""Preparation jobs: each cleaning and enrichment step, the prepared table and its split."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import domain
from tarmac.functions import (country_of_force, parse_date_mdy, parse_time_of_day, part_of_day,
                              population_of_country, season_of)
from tarmac.jobs import common
from tarmac.jobs.oracle import (PREPARED_ROWS_SQL, duck_country, duck_date_mdy, duck_part_of_day,
                                duck_population, duck_season, duck_time)
from tarmac.operators import profiling
from tarmac.operators.columns import drop_incomplete
from tarmac.operators.dedupe import distinct_rows
from tarmac.operators.joins import conflict_details as conflict_rows
from tarmac.operators.joins import enrich_lookup
from tarmac.operators.profiling import duplicate_count as count_surplus
from tarmac.plans import cleaning
from tarmac.plans.cleaning import LOCATION_DEPENDENTS, LOCATION_KEYS
from tarmac.session import scratch_path
from tarmac.sources.delimited import write_csv
from tarmac.sources.tables import read_table

PRUNED = [c for c in domain.RAW_COLUMNS if c not in domain.UNUSED_COLUMNS]


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "accident_reports")


def exclude_other_vehicle(spark: SparkSession, folder: str) -> DataFrame:
    """Raw reports without the catch-all vehicle type (null types kept)."""
    return _raw(spark, folder).filter(~F.col("vehicle_type").eqNullSafe(F.lit(domain.OTHER_VEHICLE)))


def drop_incomplete_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Pruned raw reports with no null in any of their 18 columns."""
    return drop_incomplete(_raw(spark, folder).select(*PRUNED))


def distinct_reports(spark: SparkSession, folder: str) -> DataFrame:
    """One of each group of identical pruned raw reports."""
    return distinct_rows(_raw(spark, folder).select(*PRUNED))


def repair_spellings(spark: SparkSession, folder: str) -> DataFrame:
    """Raw reports with the severity and authority misspellings repaired."""
    return cleaning.repair_spellings(_raw(spark, folder)).select(*domain.RAW_COLUMNS)


def parse_accident_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw date text parsed as month/day/year."""
    texts = _raw(spark, folder).select(F.col("accident_date").alias("raw_date")).dropna().distinct()
    return texts.withColumn("accident_date", parse_date_mdy("raw_date"))


def parse_accident_times(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw time text as 'HH:mm:ss'."""
    texts = _raw(spark, folder).select(F.col("time").alias("raw_time")).dropna().distinct()
    return texts.withColumn("time_of_day", parse_time_of_day("raw_time"))


def season_of_date(spark: SparkSession, folder: str) -> DataFrame:
    """The season of each distinct parsed accident date."""
    dates = _raw(spark, folder).select(parse_date_mdy("accident_date").alias("accident_date")).dropna().distinct()
    return dates.withColumn("season", season_of("accident_date"))


def part_of_day_of_time(spark: SparkSession, folder: str) -> DataFrame:
    """The part of day of each distinct parsed time."""
    times = _raw(spark, folder).select(parse_time_of_day("time").alias("time_of_day")).dropna().distinct()
    return times.withColumn("part_of_day", part_of_day("time_of_day"))


def country_of_force_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct police force (null included) with its country."""
    forces = _raw(spark, folder).select("police_force").distinct()
    return forces.withColumn("country", country_of_force("police_force"))


def population_of_country_job(spark: SparkSession, folder: str) -> DataFrame:
    """Each country produced by the force rule with its fixed population."""
    countries = _raw(spark, folder).select(country_of_force("police_force").alias("country")).distinct()
    return countries.withColumn("population", population_of_country("country"))


def enrich_vehicle_attributes(spark: SparkSession, folder: str) -> DataFrame:
    """Raw reports with wheels, capacity and category from the catalogue by exact type."""
    catalog = common.catalog(spark, folder).select("vehicle_type", "wheels", "capacity", "category")
    return enrich_lookup(_raw(spark, folder), catalog, "vehicle_type")


def location_attribute_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct area, authority and force values per raw coordinate, after the authority repairs."""
    raw = cleaning.repair_spellings(_raw(spark, folder))
    return profiling.grouped_distinct_counts(
        raw, LOCATION_KEYS, ["urban_or_rural_area", "local_authority_district", "police_force"],
        ["n_area", "n_authority", "n_force"]).select(
            "latitude", "longitude", *[F.col(c).cast("bigint") for c in ("n_area", "n_authority", "n_force")])


def location_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Coordinates of the deduplicated, repaired rows with an inconsistent area, authority or force.

    Conflicting coordinates are found cheaply (min differs from max); exact distinct counts
    are then taken only over the rows at those coordinates.
    """
    stages = common.stages(spark, folder)
    bad = cleaning.location_conflicts(stages)
    at_bad = stages.located.join(bad, LOCATION_KEYS, "left_semi")
    return profiling.grouped_distinct_counts(at_bad, LOCATION_KEYS, LOCATION_DEPENDENTS,
                                             ["n_area", "n_authority", "n_force"]).select(
        "latitude", "longitude", *[F.col(c).cast("bigint") for c in ("n_area", "n_authority", "n_force")])


def conflict_details(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct (area, authority, force) recorded at each conflicting coordinate."""
    return conflict_rows(common.stages(spark, folder).located, LOCATION_KEYS, LOCATION_DEPENDENTS)


def drop_location_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """The deduplicated, repaired rows without any row at a conflicting coordinate."""
    return common.cleaned(spark, folder).select(*domain.CLEAN_COLUMNS)


def duplicate_count(spark: SparkSession, folder: str) -> DataFrame:
    """Surplus identical rows before deduplication, and after it (always 0)."""
    stages = common.stages(spark, folder)
    before = count_surplus(stages.incomplete_removed.select(*domain.CLEAN_COLUMNS)).first()["surplus"]
    after = count_surplus(stages.deduplicated.select(*domain.CLEAN_COLUMNS)).first()["surplus"]
    return spark.createDataFrame([(int(before), int(after))], "surplus bigint, after_dedup bigint")


def table_shape(spark: SparkSession, folder: str) -> DataFrame:
    """Rows and columns after each preparation stage."""
    counts = cleaning.stage_counts(common.stages(spark, folder))
    rows = [(i + 1, name, int(n), int(c)) for i, (name, n, c) in enumerate(counts)]
    return spark.createDataFrame(rows, "stage_order int, stage string, rows bigint, columns int")


def clean_accidents(spark: SparkSession, folder: str) -> DataFrame:
    """The 18-column cleaned accident table."""
    return common.cleaned(spark, folder).select(*domain.CLEAN_COLUMNS)


def enrich_accidents(spark: SparkSession, folder: str) -> DataFrame:
    """The cleaned rows with country, population, season, part of day and vehicle attributes."""
    return common.prepared(spark, folder).select(*domain.PREPARED_COLUMNS)


def prepare_accidents(spark: SparkSession, folder: str, out: str | None = None) -> DataFrame:
    """Prepared rows with their portion; the 80 and 20 portions are written as headed CSV files.

    Both portions are written in one pass to ``out`` (a new folder under the checkpoint folder
    by default), as ``<out>/portion=80`` and ``<out>/portion=20``, dates as yyyy-MM-dd and times
    as HH:mm:ss.
    """
    rows = common.prepared(spark, folder)
    target = out or scratch_path(spark, "prepared")
    write_csv(rows.select(*domain.PREPARED_COLUMNS, "portion"), target, partition_by=["portion"])
    return rows.select(*domain.PREPARED_COLUMNS, F.col("portion").cast("int"))


def sample_exact(spark: SparkSession, folder: str) -> DataFrame:
    """Exactly round(0.2 x N) prepared rows drawn with seed 1."""
    return common.portion(spark, folder, 20).select(*domain.PREPARED_COLUMNS)


def sample_complement(spark: SparkSession, folder: str) -> DataFrame:
    """The prepared rows not drawn by the exact sample."""
    return common.portion(spark, folder, 80).select(*domain.PREPARED_COLUMNS)


def value_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Frequencies of country, season, part of day and category over the prepared rows."""
    rows = common.prepared(spark, folder)
    return profiling.value_frequencies(rows, ["country", "season", "part_of_day", "category"]).select(
        "column_name", "value", F.col("rows").cast("bigint"))


def null_enrichment_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Prepared rows that an enrichment left empty, labelled with the first empty column."""
    rows = common.prepared(spark, folder)
    shown = ["accident_date", "police_force", "vehicle_type", "latitude", "longitude", "time",
             "wheels", "capacity", "category"]
    return profiling.null_rows(rows, domain.ENRICHED_COLUMNS, shown)


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


def _q(c: str) -> str:
    return f'"{c}"'


_REPAIRED_AUTHORITY = ("CASE local_authority_district " + " ".join(
    f"WHEN '{w}' THEN '{r}'" for w, r in domain.AUTHORITY_REPAIRS.items()) + " ELSE local_authority_district END")
_REPAIRED_SEVERITY = "CASE accident_severity WHEN 'Fetal' THEN 'Fatal' ELSE accident_severity END"
_SHOWN = ["accident_date", "police_force", "vehicle_type", "latitude", "longitude", "time", "wheels", "capacity",
          "category"]

# DuckDB SQL stating the expected result for the preparation jobs, over views named after the source tables.
EXPECTED_SQL = {
    "exclude_other_vehicle": "SELECT * FROM accident_reports WHERE vehicle_type IS DISTINCT FROM 'Other vehicle'",
    "drop_incomplete_reports": f"SELECT {', '.join(map(_q, PRUNED))} FROM accident_reports WHERE "
                               + " AND ".join(f"{_q(c)} IS NOT NULL" for c in PRUNED),
    "distinct_reports": f"SELECT DISTINCT {', '.join(map(_q, PRUNED))} FROM accident_reports",
    "repair_spellings": "SELECT " + ", ".join(
        f"{_REPAIRED_SEVERITY} AS accident_severity" if c == "accident_severity" else
        f"{_REPAIRED_AUTHORITY} AS local_authority_district" if c == "local_authority_district" else _q(c)
        for c in domain.RAW_COLUMNS) + " FROM accident_reports",
    "parse_accident_dates": f"SELECT raw_date, {duck_date_mdy('raw_date')} AS accident_date FROM "
                            "(SELECT DISTINCT accident_date AS raw_date FROM accident_reports WHERE accident_date IS NOT NULL)",
    "parse_accident_times": f"SELECT raw_time, {duck_time('raw_time')} AS time_of_day FROM "
                            '(SELECT DISTINCT "time" AS raw_time FROM accident_reports WHERE "time" IS NOT NULL)',
    "season_of_date": f"SELECT d AS accident_date, {duck_season('d')} AS season FROM "
                      f"(SELECT DISTINCT {duck_date_mdy('accident_date')} AS d FROM accident_reports) WHERE d IS NOT NULL",
    "part_of_day_of_time": f"SELECT t AS time_of_day, {duck_part_of_day('t')} AS part_of_day FROM "
                           f"(SELECT DISTINCT {duck_time(_q('time'))} AS t FROM accident_reports) WHERE t IS NOT NULL",
    "country_of_force": f"SELECT police_force, {duck_country('police_force')} AS country FROM "
                        "(SELECT DISTINCT police_force FROM accident_reports)",
    "population_of_country": f"SELECT country, CAST({duck_population('country')} AS INTEGER) AS population FROM "
                             f"(SELECT DISTINCT {duck_country('police_force')} AS country FROM accident_reports)",
    "enrich_vehicle_attributes": "SELECT r.*, v.wheels, v.capacity, v.category FROM accident_reports r "
                                 "LEFT JOIN vehicle_catalog v ON r.vehicle_type = v.vehicle_type",
    "location_attribute_counts": f"""
SELECT latitude, longitude, CAST(count(DISTINCT urban_or_rural_area) AS BIGINT) AS n_area,
       CAST(count(DISTINCT {_REPAIRED_AUTHORITY}) AS BIGINT) AS n_authority,
       CAST(count(DISTINCT police_force) AS BIGINT) AS n_force
FROM accident_reports WHERE latitude IS NOT NULL AND longitude IS NOT NULL GROUP BY latitude, longitude""",
    "location_conflicts": PREPARED_ROWS_SQL + """
SELECT latitude, longitude, CAST(count(DISTINCT urban_or_rural_area) AS BIGINT) AS n_area,
       CAST(count(DISTINCT local_authority) AS BIGINT) AS n_authority,
       CAST(count(DISTINCT police_force) AS BIGINT) AS n_force
FROM repaired GROUP BY latitude, longitude
HAVING count(DISTINCT urban_or_rural_area) > 1 OR count(DISTINCT local_authority) > 1
    OR count(DISTINCT police_force) > 1""",
    "conflict_details": PREPARED_ROWS_SQL + """
SELECT DISTINCT r.latitude, r.longitude, r.urban_or_rural_area, r.local_authority, r.police_force
FROM repaired r SEMI JOIN conflicts c ON r.latitude = c.latitude AND r.longitude = c.longitude""",
    "drop_location_conflicts": PREPARED_ROWS_SQL + "SELECT * FROM cleaned",
    "clean_accidents": PREPARED_ROWS_SQL + "SELECT * FROM cleaned",
    "enrich_accidents": PREPARED_ROWS_SQL + "SELECT * FROM prepared",
    "duplicate_count": PREPARED_ROWS_SQL + """
SELECT (SELECT CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM (SELECT *, count(*) AS n FROM complete GROUP BY ALL)) AS surplus,
       (SELECT CAST(coalesce(sum(n - 1), 0) AS BIGINT) FROM (SELECT *, count(*) AS n FROM deduplicated GROUP BY ALL)) AS after_dedup""",
    "table_shape": PREPARED_ROWS_SQL + """
SELECT 1 AS stage_order, 'raw' AS stage, (SELECT CAST(count(*) AS BIGINT) FROM accident_reports) AS rows, 21 AS columns
UNION ALL SELECT 2, 'pruned', (SELECT count(*) FROM pruned), 18
UNION ALL SELECT 3, 'vehicles_excluded', (SELECT count(*) FROM excluded), 18
UNION ALL SELECT 4, 'incomplete_removed', (SELECT count(*) FROM complete), 18
UNION ALL SELECT 5, 'deduplicated', (SELECT count(*) FROM deduplicated), 18
UNION ALL SELECT 6, 'conflicts_removed', (SELECT count(*) FROM cleaned), 18
UNION ALL SELECT 7, 'enriched', (SELECT count(*) FROM prepared), 25""",
    "value_counts": PREPARED_ROWS_SQL + _union([
        f"SELECT '{c}' AS column_name, CAST({_q(c)} AS VARCHAR) AS value, CAST(count(*) AS BIGINT) AS rows "
        f"FROM prepared WHERE {_q(c)} IS NOT NULL GROUP BY 1, 2" for c in ["country", "season", "part_of_day", "category"]]),
    "null_enrichment_rows": PREPARED_ROWS_SQL + "SELECT CASE " + " ".join(
        f"WHEN {_q(c)} IS NULL THEN '{c}'" for c in domain.ENRICHED_COLUMNS) + " END AS empty_column, "
        + ", ".join(map(_q, _SHOWN)) + " FROM prepared WHERE " + " OR ".join(
        f"{_q(c)} IS NULL" for c in domain.ENRICHED_COLUMNS),
}
