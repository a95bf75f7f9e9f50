"""Profiling jobs over the raw reports, as delivered."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac import domain
from tarmac.jobs import common
from tarmac.operators import profiling
from tarmac.operators.columns import normalized_headers
from tarmac.operators.dependencies import column_dependencies
from tarmac.operators.keys import first_seen_ids as number_first_seen
from tarmac.operators.load_profiles import add_load, load_profiles
from tarmac.operators.similar_names import suggest_repairs
from tarmac.plans.cleaning import POSITION
from tarmac.session import scratch_path
from tarmac.sources.tables import read_table


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "accident_reports")


def describe_schema(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw column with its stored position and simple type name."""
    return profiling.describe_schema(_raw(spark, folder))


def normalize_headers(spark: SparkSession, folder: str) -> DataFrame:
    """Each raw header with its lower-case snake name (the authority header shortened)."""
    pairs = normalized_headers(_raw(spark, folder).columns, domain.HEADER_RENAMES)
    return spark.createDataFrame(pairs, "raw_name string, clean_name string")


def suggest_authority_repairs(spark: SparkSession, folder: str) -> DataFrame:
    """Authority names one or two characters apart that are filed at the same coordinate; the rarer one may be misspelled."""
    found = suggest_repairs(_raw(spark, folder), "local_authority_district", ["latitude", "longitude"])
    return found.toDF("suspect", "suggested", "suspect_reports", "suggested_reports", "shared_coordinates")


def discover_column_dependencies(spark: SparkSession, folder: str) -> DataFrame:
    """Which columns of the prepared reports, alone or in pairs, determine others: the lookup tables that the data supports."""
    return column_dependencies(common.prepared(spark, folder).select(*domain.PREPARED_COLUMNS))


def profile_location_loads(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Rows, nulls and estimated distinct values of every geography load and column, and of all loads up to it.

    Loads are added to the summaries in ``root`` (by default a new folder) one after the other, each from its own rows alone.
    """
    root = root or scratch_path(spark, "load-profiles")
    loads = read_table(spark, folder, "location_loads")
    before = None
    for day in sorted(r[0] for r in loads.select("load_date").distinct().collect()):  # the days of loads, not their rows
        add_load(spark, root, str(day), loads.where(F.col("load_date") == F.lit(day)), before)
        before = str(day)
    return load_profiles(spark, root).withColumn("load_date", F.col("load").cast("date")).select(
        "load_date", "column_name", "rows", "null_cells", "distinct_values", "distinct_so_far")


def null_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Null cells per raw column."""
    return profiling.null_counts(_raw(spark, folder))


def distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Exact distinct non-null values per raw column."""
    return profiling.distinct_counts(_raw(spark, folder))


def approx_distinct_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct non-null values per raw column (2 percent relative standard error)."""
    return profiling.approx_distinct_counts(_raw(spark, folder), 0.02)


def distinct_coordinate_count(spark: SparkSession, folder: str) -> DataFrame:
    """Distinct (latitude, longitude) pairs of the raw reports, pairs with a null included."""
    return profiling.distinct_key_count(_raw(spark, folder), ["latitude", "longitude"], "pairs").select(
        F.col("pairs").cast("bigint"))


def distinct_values(spark: SparkSession, folder: str) -> DataFrame:
    """The domain of every raw text column but the report id, null included."""
    raw = _raw(spark, folder)
    cols = [f.name for f in raw.schema.fields if f.dataType.simpleString() == "string" and f.name != "accident_index"]
    return profiling.distinct_values(raw, cols)


def sentinel_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Cells containing the missing-data sentinel per raw column, columns with none omitted."""
    return profiling.sentinel_counts(_raw(spark, folder), domain.MISSING_SENTINEL)


def top_values(spark: SparkSession, folder: str) -> DataFrame:
    """The 1,000 most frequent values of every raw column."""
    return profiling.top_values(_raw(spark, folder), 1000)


def preview_reports(spark: SparkSession, folder: str) -> DataFrame:
    """The first five raw reports in stored order."""
    rows = common.reports(spark, folder)
    return profiling.preview(rows, POSITION, 5).select(F.col(POSITION).cast("int").alias("position"),
                                                      *domain.RAW_COLUMNS)


def profile_raw_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Type, null cells, distinct values and sentinel cells of every raw column."""
    return profiling.profile_columns(_raw(spark, folder), domain.MISSING_SENTINEL)


def first_seen_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Weather values numbered by first appearance in stored order."""
    rows = common.reports(spark, folder)
    ids = number_first_seen(rows, "weather_conditions", POSITION)
    return ids.select(F.col("weather_conditions").alias("value"), F.col("first_position").cast("bigint"),
                      F.col("id").cast("bigint"))


_STRINGS = [c for c in domain.RAW_COLUMNS if c not in ("latitude", "longitude", "number_of_casualties",
                                                       "number_of_vehicles", "speed_limit")]
_DUCK_TYPE = "CASE typeof({c}) WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int' WHEN 'DOUBLE' THEN 'double' " \
             "WHEN 'BIGINT' THEN 'bigint' ELSE lower(typeof({c})) END"


def _union(parts: list[str]) -> str:
    return "\nUNION ALL\n".join(parts)


# DuckDB SQL stating the expected result for the profiling jobs, over a view named accident_reports.
EXPECTED_SQL = {
    "null_counts": _union([
        f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE \"{c}\" IS NULL) AS BIGINT) AS null_cells "
        f"FROM accident_reports" for c in domain.RAW_COLUMNS]),
    "distinct_counts": _union([
        f"SELECT '{c}' AS column_name, CAST(count(DISTINCT \"{c}\") AS BIGINT) AS distinct_values "
        f"FROM accident_reports" for c in domain.RAW_COLUMNS]),
    "distinct_coordinate_count":
        "SELECT CAST(count(*) AS BIGINT) AS pairs FROM (SELECT DISTINCT latitude, longitude FROM accident_reports)",
    "distinct_values": _union([
        f"SELECT DISTINCT '{c}' AS column_name, \"{c}\" AS value FROM accident_reports"
        for c in _STRINGS if c != "accident_index"]),
    "sentinel_counts": "SELECT * FROM (" + _union([
        f"SELECT '{c}' AS column_name, CAST(count(*) FILTER (WHERE contains(CAST(\"{c}\" AS VARCHAR), "
        f"'{domain.MISSING_SENTINEL}')) AS BIGINT) AS sentinel_cells FROM accident_reports"
        for c in domain.RAW_COLUMNS]) + ") WHERE sentinel_cells > 0",
    "top_values": """
SELECT column_name, CAST(rank AS INTEGER) AS rank, value, rows FROM (
    SELECT column_name, value, rows,
           row_number() OVER (PARTITION BY column_name ORDER BY rows DESC, value) AS rank
    FROM (SELECT column_name, value, CAST(count(*) AS BIGINT) AS rows FROM (""" + _union([
        f"SELECT '{c}' AS column_name, CAST(\"{c}\" AS VARCHAR) AS value FROM accident_reports"
        for c in domain.RAW_COLUMNS]) + """) WHERE value IS NOT NULL GROUP BY 1, 2))
WHERE rank <= 1000
""",
    "preview_reports":
        "SELECT CAST(row_number() OVER () AS INTEGER) AS position, * FROM (SELECT * FROM accident_reports LIMIT 5)",
    "describe_schema": _union([
        f"SELECT {i + 1} AS position, '{c}' AS column_name, {_DUCK_TYPE.format(c=chr(34) + c + chr(34))} AS data_type "
        f"FROM (SELECT * FROM accident_reports LIMIT 1)" for i, c in enumerate(domain.RAW_COLUMNS)]),
    "profile_raw_reports": _union([
        f"SELECT '{c}' AS column_name, (SELECT {_DUCK_TYPE.format(c=chr(34) + c + chr(34))} FROM accident_reports LIMIT 1) AS data_type, "
        f"CAST(count(*) FILTER (WHERE \"{c}\" IS NULL) AS BIGINT) AS null_cells, "
        f"CAST(count(DISTINCT \"{c}\") AS BIGINT) AS distinct_values, "
        f"CAST(count(*) FILTER (WHERE contains(CAST(\"{c}\" AS VARCHAR), '{domain.MISSING_SENTINEL}')) AS BIGINT) AS sentinel_cells, "
        f"CAST(count(*) AS BIGINT) AS rows FROM accident_reports" for c in domain.RAW_COLUMNS]),
}
