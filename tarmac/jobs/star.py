"""Star-schema jobs: conformed rows, dimensions, the fact and their sizes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import domain
from tarmac.functions import parse_date_any, quantize, title_case, trim_spaces
from tarmac.jobs import common
from tarmac.jobs.oracle import (ALIGNED_EXTRACT_SELECT, BOTH_FEEDS_STAR_SQL, CONFORMED_CTES, PREPARED_ROWS_SQL,
                                STAR_COUNTS_SELECT, STAR_TABLES_SQL, duck_date_any, duck_round5, duck_title)
from tarmac.operators.dedupe import dedupe_by_key
from tarmac.operators.joins import backfill_id, broadcast_if_small
from tarmac.operators.sets import merge_members as merge_member_sources
from tarmac.operators.sets import union_sources as union_frames
from tarmac.plans import star as plan
from tarmac.plans.cleaning import POSITION
from tarmac.sources.tables import read_table


def star_of(spark: SparkSession, folder: str, with_extract: bool = False) -> plan.Star:
    """The star built from the conformed rows (of the reports, or of both feeds) and checked, memoised."""
    what = "star+extract" if with_extract else "star"

    def build() -> plan.Star:
        rows = common.conformed(spark, folder, with_extract)
        star = plan.build_star(rows, common.catalog(spark, folder), common.countries(spark, folder))
        plan.verify_star(star, rows)
        return star

    return common.memo(spark, folder, what, build)


def _counts(spark: SparkSession, star: plan.Star) -> DataFrame:
    rows = [(name, int(n)) for name, n in star.counts().items()]
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def dim_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """Observed (weather, road surface, light) combinations numbered in that order."""
    return star_of(spark, folder).tables["dim_conditions"]


def dim_location(spark: SparkSession, folder: str) -> DataFrame:
    """One member per five-decimal coordinate with its geography, country id and validity."""
    return star_of(spark, folder).tables["dim_location"]


def dim_road(spark: SparkSession, folder: str) -> DataFrame:
    """Observed (junction, road type, speed limit) combinations numbered in that order."""
    return star_of(spark, folder).tables["dim_road"]


def dim_time(spark: SparkSession, folder: str) -> DataFrame:
    """Observed (time, date) pairs numbered by time text, then date."""
    return star_of(spark, folder).tables["dim_time"]


def dim_vehicle(spark: SparkSession, folder: str) -> DataFrame:
    """Every catalogue vehicle type plus types seen in the rows, numbered by type."""
    return star_of(spark, folder).tables["dim_vehicle"]


def fact_accident(spark: SparkSession, folder: str) -> DataFrame:
    """One fact per conformed report row with its five dimension keys."""
    return star_of(spark, folder).tables["fact_accident"]


def build_star(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the six star tables built from the prepared reports."""
    return _counts(spark, star_of(spark, folder))


def integrate_extract_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the star built from both feeds in one run."""
    return _counts(spark, star_of(spark, folder, with_extract=True))


def resolve_dimension_keys(spark: SparkSession, folder: str) -> DataFrame:
    """How many conformed rows of both feeds find each dimension's member."""
    star = star_of(spark, folder, with_extract=True)
    return plan.dimension_hits(common.conformed(spark, folder, True), star.keymaps)


def conform_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Prepared reports and the extract in one shape, united, with their source."""
    return common.conformed(spark, folder, True).select(plan.SOURCE, *plan.CONFORMED_COLUMNS)


def align_source_types(spark: SparkSession, folder: str) -> DataFrame:
    """The extract with the prepared names and types; text kept as given."""
    return plan.align_types(common.extract(spark, folder)).select(*domain.PREPARED_COLUMNS)


def union_sources(spark: SparkSession, folder: str) -> DataFrame:
    """The 80 and 20 portions and the aligned extract, concatenated by name with repeats."""
    frames = [common.portion(spark, folder, 80).select(*domain.PREPARED_COLUMNS),
              common.portion(spark, folder, 20).select(*domain.PREPARED_COLUMNS),
              plan.align_types(common.extract(spark, folder)).select(*domain.PREPARED_COLUMNS)]
    return union_frames(frames)


def _location_members(rows: DataFrame) -> DataFrame:
    return plan.with_location_key(rows).dropna(subset=[plan.LAT_KEY, plan.LON_KEY])


def merge_members(spark: SparkSession, folder: str) -> DataFrame:
    """Location members of the reports and of the extract, one per key, reports preferred."""
    reports = _location_members(plan.conform(common.prepared(spark, folder).drop("portion"), "reports", 0))
    extract = _location_members(plan.conform(plan.align_types(common.extract(spark, folder)), "extract", 1))
    attrs = ["urban_or_rural_area", "local_authority", "police_force"]
    merged = merge_member_sources([("reports", reports), ("extract", extract)], [plan.LAT_KEY, plan.LON_KEY], attrs)
    return merged.select(F.col(plan.LAT_KEY).alias("latitude"), F.col(plan.LON_KEY).alias("longitude"),
                         *attrs, "source")


def dedupe_locations_by_key(spark: SparkSession, folder: str) -> DataFrame:
    """One row per rounded coordinate of the prepared rows: its smallest geography tuple."""
    keyed = _location_members(common.prepared(spark, folder))
    attrs = ["urban_or_rural_area", "local_authority", "police_force", "country", "population"]
    return dedupe_by_key(keyed, [plan.LAT_KEY, plan.LON_KEY], attrs).select(
        F.col(plan.LAT_KEY).alias("latitude"), F.col(plan.LON_KEY).alias("longitude"), *attrs)


def stamp_location_validity(spark: SparkSession, folder: str) -> DataFrame:
    """The location keys with the constant validity of an initial load."""
    keys = dedupe_locations_by_key(spark, folder).select("latitude", "longitude")
    return keys.withColumns(plan.validity_columns())


def backfill_country_id(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct extract country text with the seeded id of its title-cased name."""
    texts = common.extract(spark, folder).select("country").distinct()
    filled = backfill_id(texts, common.countries(spark, folder), "country", "name", "country_id", title_case)
    return filled.select("country", F.col("country_id").cast("bigint").alias("country_id"))


def _extract_strings(spark: SparkSession, folder: str, skip: tuple[str, ...] = ()) -> tuple[DataFrame, list[str]]:
    ex = common.extract(spark, folder).drop(POSITION)
    cols = [f.name for f in ex.schema.fields if f.dataType.simpleString() == "string" and f.name not in skip]
    return ex, cols


def trim_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct non-null text value of the extract with outer spaces stripped."""
    ex, cols = _extract_strings(spark, folder)
    pairs = ex.select(*cols).unpivot([], cols, "column_name", "raw").filter(F.col("raw").isNotNull()).distinct()
    return pairs.withColumn("trimmed", trim_spaces("raw"))


def title_case_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct non-null label of the extract (dates and times aside), title-cased."""
    ex, cols = _extract_strings(spark, folder, skip=("accident_date", "time"))
    pairs = ex.select(*cols).unpivot([], cols, "column_name", "raw").filter(F.col("raw").isNotNull()).distinct()
    return pairs.withColumn("titled", title_case("raw"))


def parse_dates_any_format(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct extract date text parsed month/day/year, else year-month-day; null if neither."""
    texts = common.extract(spark, folder).select(F.col("accident_date").alias("raw_date")).dropna().distinct()
    return texts.withColumn("parsed", parse_date_any("raw_date"))


def round_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw coordinate pair with both values rounded half-up to five decimals."""
    pairs = read_table(spark, folder, "accident_reports").select("latitude", "longitude").dropna().distinct()
    return pairs.select("latitude", "longitude", F.round("latitude", 5).alias("lat5"),
                        F.round("longitude", 5).alias("lon5"))


def quantize_coordinates(spark: SparkSession, folder: str) -> DataFrame:
    """Each distinct raw coordinate pair with exact decimal(10,5) keys."""
    pairs = read_table(spark, folder, "accident_reports").select("latitude", "longitude").dropna().distinct()
    return pairs.select("latitude", "longitude", quantize("latitude").alias("lat_key"),
                        quantize("longitude").alias("lon_key"))


def facts_per_location(spark: SparkSession, folder: str) -> DataFrame:
    """Locations ranked by their number of facts (dense rank, most first)."""
    from tarmac.operators.validation import facts_per_member
    star = star_of(spark, folder)
    ranked = facts_per_member(star.tables["fact_accident"], "location_tk")
    loc = star.tables["dim_location"].select("location_tk", "latitude", "longitude", "local_authority")
    return (ranked.join(broadcast_if_small(loc), "location_tk", "left")
            .select("location_tk", "latitude", "longitude", "local_authority", F.col("facts").cast("bigint"), "rank"))


def _q(c: str) -> str:
    return f'"{c}"'


_EXTRACT_TEXT = ["accident_date", "day_of_week", "junction_detail", "accident_severity", "light_conditions",
                 "local_authority", "police_force", "road_surface_conditions", "road_type", "time",
                 "urban_or_rural_area", "weather_conditions", "vehicle_type", "country", "season", "part_of_day",
                 "category"]
_CONFORMED = [plan.SOURCE] + plan.CONFORMED_COLUMNS
_LOCATION = ["location_tk", "latitude", "longitude", "urban_or_rural_area", "local_authority", "police_force",
             "country_id", "country", "population", "date_from", "date_to", "is_current"]


def _location_keys_sql(rows: str) -> str:
    return f"""
SELECT CAST(lat5 AS DECIMAL(10, 5)) AS latitude, CAST(lon5 AS DECIMAL(10, 5)) AS longitude,
       urban_or_rural_area, local_authority, police_force, country, population FROM (
    SELECT *, row_number() OVER (PARTITION BY lat5, lon5 ORDER BY urban_or_rural_area, local_authority,
                                 police_force, country, population) AS rn
    FROM (SELECT *, {duck_round5('latitude')} AS lat5, {duck_round5('longitude')} AS lon5 FROM {rows})
    WHERE lat5 IS NOT NULL AND lon5 IS NOT NULL) WHERE rn = 1"""


def _text_pairs(fn, skip=()) -> str:
    return "\nUNION ALL\n".join(
        f"SELECT DISTINCT '{c}' AS column_name, {_q(c)} AS raw, {fn(_q(c))} AS out FROM accident_extract "
        f"WHERE {_q(c)} IS NOT NULL" for c in _EXTRACT_TEXT if c not in skip)


# DuckDB SQL stating the expected result for the star jobs, over views named after the source tables.
EXPECTED_SQL = {
    "dim_conditions": STAR_TABLES_SQL + "SELECT * FROM dim_conditions",
    "dim_road": STAR_TABLES_SQL + "SELECT * FROM dim_road",
    "dim_time": STAR_TABLES_SQL + "SELECT * FROM dim_time",
    "dim_vehicle": STAR_TABLES_SQL + "SELECT * FROM dim_vehicle",
    "dim_location": STAR_TABLES_SQL + f"SELECT {', '.join(_LOCATION)} FROM dim_location",
    "fact_accident": STAR_TABLES_SQL + "SELECT * FROM fact_accident",
    "build_star": STAR_TABLES_SQL + STAR_COUNTS_SELECT,
    "integrate_extract_feed": BOTH_FEEDS_STAR_SQL + STAR_COUNTS_SELECT,
    "resolve_dimension_keys": BOTH_FEEDS_STAR_SQL + """
SELECT 'time' AS dimension, CAST(count(time_tk) AS BIGINT) AS matched, CAST(count(*) - count(time_tk) AS BIGINT) AS missed FROM keyed
UNION ALL SELECT 'location', count(location_tk), count(*) - count(location_tk) FROM keyed
UNION ALL SELECT 'conditions', count(conditions_tk), count(*) - count(conditions_tk) FROM keyed
UNION ALL SELECT 'vehicle', count(vehicle_tk), count(*) - count(vehicle_tk) FROM keyed
UNION ALL SELECT 'road', count(road_tk), count(*) - count(road_tk) FROM keyed""",
    "facts_per_location": STAR_TABLES_SQL + """
SELECT f.location_tk, l.latitude, l.longitude, l.local_authority, f.facts,
       CAST(dense_rank() OVER (ORDER BY f.facts DESC) AS INTEGER) AS rank
FROM (SELECT location_tk, CAST(count(*) AS BIGINT) AS facts FROM fact_accident GROUP BY location_tk) f
LEFT JOIN dim_location l ON f.location_tk = l.location_tk""",
    "conform_sources": STAR_TABLES_SQL + f"""
SELECT {', '.join(map(_q, _CONFORMED))} FROM cr_reports
UNION ALL SELECT {', '.join(map(_q, _CONFORMED))} FROM cr_extract""",
    "align_source_types": ALIGNED_EXTRACT_SELECT,
    "parse_dates_any_format": f"SELECT raw_date, {duck_date_any('raw_date')} AS parsed FROM "
                              "(SELECT DISTINCT accident_date AS raw_date FROM accident_extract WHERE accident_date IS NOT NULL)",
    "union_sources": PREPARED_ROWS_SQL + CONFORMED_CTES + f"""
SELECT {', '.join(map(_q, domain.PREPARED_COLUMNS))} FROM prepared
UNION ALL SELECT {', '.join(map(_q, domain.PREPARED_COLUMNS))} FROM aligned_extract""",
    "round_coordinates": f"""
SELECT latitude, longitude, CAST({duck_round5('latitude')} AS DOUBLE) AS lat5,
       CAST({duck_round5('longitude')} AS DOUBLE) AS lon5
FROM (SELECT DISTINCT latitude, longitude FROM accident_reports WHERE latitude IS NOT NULL AND longitude IS NOT NULL)""",
    "quantize_coordinates": f"""
SELECT latitude, longitude, TRY_CAST({duck_round5('latitude')} AS DECIMAL(10, 5)) AS lat_key,
       TRY_CAST({duck_round5('longitude')} AS DECIMAL(10, 5)) AS lon_key
FROM (SELECT DISTINCT latitude, longitude FROM accident_reports WHERE latitude IS NOT NULL AND longitude IS NOT NULL)""",
    "trim_labels": "SELECT column_name, raw, out AS trimmed FROM (" + _text_pairs(lambda c: f"trim({c}, ' ')") + ")",
    "title_case_labels": "SELECT column_name, raw, out AS titled FROM ("
                         + _text_pairs(duck_title, skip=("accident_date", "time")) + ")",
    "backfill_country_id": f"""
SELECT e.country, CAST(s.country_id AS BIGINT) AS country_id
FROM (SELECT DISTINCT country FROM accident_extract) e
LEFT JOIN country_seed s ON {duck_title('s.name')} = {duck_title('e.country')}""",
    "dedupe_locations_by_key": PREPARED_ROWS_SQL + _location_keys_sql("prepared"),
    "stamp_location_validity": PREPARED_ROWS_SQL + "SELECT latitude, longitude, TIMESTAMP '2000-01-01 00:00:00' AS "
                               "date_from, CAST(NULL AS TIMESTAMP) AS date_to, TRUE AS is_current FROM ("
                               + _location_keys_sql("prepared") + ")",
    "merge_members": STAR_TABLES_SQL + """
SELECT CAST(lat5 AS DECIMAL(10, 5)) AS latitude, CAST(lon5 AS DECIMAL(10, 5)) AS longitude,
       urban_or_rural_area, local_authority, police_force, source FROM (
    SELECT *, row_number() OVER (PARTITION BY lat5, lon5 ORDER BY prio, urban_or_rural_area NULLS FIRST,
                                 local_authority NULLS FIRST, police_force NULLS FIRST) AS rn
    FROM (SELECT lat5, lon5, urban_or_rural_area, local_authority, police_force, source, prio FROM cr_reports
          UNION ALL
          SELECT lat5, lon5, urban_or_rural_area, local_authority, police_force, source, prio FROM cr_extract)
    WHERE lat5 IS NOT NULL AND lon5 IS NOT NULL) WHERE rn = 1""",
}
