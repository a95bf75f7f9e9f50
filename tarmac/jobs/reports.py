"""Analytical reports over the prepared rows and the star."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.functions import title_case
from tarmac.jobs import common
from tarmac.functions import parse_date_mdy
from tarmac.jobs.oracle import PREPARED_ROWS_SQL, STAR_TABLES_SQL, duck_date_mdy, duck_title
from tarmac.sources.tables import read_table
from tarmac.jobs.star import star_of
from tarmac.operators.calendar import rolling_sums
from tarmac.operators.joins import broadcast_if_small
from tarmac.plans import black_spots


def accidents_by_country_season_severity(spark: SparkSession, folder: str) -> DataFrame:
    """Accidents and casualties per country, season and severity, read from the star.

    A location and time seldom repeat, so the fact meets its dimensions row by row and is then
    aggregated to the few groups within each task.
    """
    star = star_of(spark, folder)
    fact = star.tables["fact_accident"].select("location_tk", "time_tk", "accident_severity", "number_of_casualties")
    loc = broadcast_if_small(star.tables["dim_location"].select("location_tk", "country"))
    tim = broadcast_if_small(star.tables["dim_time"].select("time_tk", "season"))
    joined = fact.join(loc, "location_tk", "left").join(tim, "time_tk", "left")
    return (joined.groupBy("country", "season", "accident_severity")
            .agg(F.count(F.lit(1)).cast("bigint").alias("accidents"), F.sum("number_of_casualties").cast("bigint").alias("casualties")))


def accident_black_spots(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of locations within 50 metres of each other where ten accidents and more lie that near, by casualties."""
    tables = star_of(spark, folder).tables
    return black_spots.accident_black_spots(tables["fact_accident"], tables["dim_location"])


def rolling_casualties_by_force(spark: SparkSession, folder: str) -> DataFrame:
    """Accidents and casualties per police force and day, with the casualties of the last 7 and 365 days.

    Facts are added up per place and time first, so a busy force is a few thousand days, not all its rows.
    """
    tables = star_of(spark, folder).tables
    sums = tables["fact_accident"].groupBy("location_tk", "time_tk").agg(F.count("*").alias("accidents"), F.sum("number_of_casualties").alias("casualties"))
    days = (sums.join(tables["dim_location"].select("location_tk", "police_force"), "location_tk").join(tables["dim_time"].select("time_tk", "date"), "time_tk")
            .groupBy("police_force", "date").agg(F.sum("accidents").alias("accidents"), F.sum("casualties").alias("casualties")))
    return rolling_sums(days, "police_force", "date", ["accidents", "casualties"],
                        {"casualties_7_days": ("casualties", 7), "casualties_365_days": ("casualties", 365)})


def casualties_by_part_of_day_and_light(spark: SparkSession, folder: str) -> DataFrame:
    """Accidents and casualties per part of day and (title-cased) light conditions."""
    rows = common.prepared(spark, folder)
    return (rows.groupBy(title_case("part_of_day").alias("part_of_day"), title_case("light_conditions").alias("light"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("accidents"),
                 F.sum("number_of_casualties").cast("bigint").alias("casualties")))


def monthly_accidents_by_force(spark: SparkSession, folder: str) -> DataFrame:
    """Accidents, casualties and fatal accidents per police force and calendar month."""
    rows = common.prepared(spark, folder)
    return (rows.groupBy("police_force", F.trunc("accident_date", "month").alias("month"))
            .agg(F.count(F.lit(1)).cast("bigint").alias("accidents"),
                 F.sum("number_of_casualties").cast("bigint").alias("casualties"),
                 F.count_if(F.col("accident_severity") == "Fatal").cast("bigint").alias("fatal")))


def severity_by_vehicle_category(spark: SparkSession, folder: str) -> DataFrame:
    """Accidents per vehicle category and severity, with each severity's share of the category."""
    rows = common.prepared(spark, folder)
    counts = rows.groupBy("category", "accident_severity").agg(F.count(F.lit(1)).cast("bigint").alias("accidents"))
    # The window runs over the aggregated (category, severity) pairs, not over rows.
    total = F.sum("accidents").over(Window.partitionBy("category"))
    return counts.withColumn("share", (F.col("accidents") / total).cast("double"))


def casualties_by_speed_limit(spark: SparkSession, folder: str) -> DataFrame:
    """Accidents, casualties and casualties per accident per speed limit and area type."""
    rows = common.prepared(spark, folder)
    return (rows.groupBy("speed_limit", "urban_or_rural_area")
            .agg(F.count(F.lit(1)).cast("bigint").alias("accidents"),
                 F.sum("number_of_casualties").cast("bigint").alias("casualties"))
            .withColumn("casualties_per_accident", (F.col("casualties") / F.col("accidents")).cast("double")))


def weekday_label_mismatches(spark: SparkSession, folder: str) -> DataFrame:
    """Raw reports whose filed weekday label differs from their date's calendar weekday.

    One row per (filed label, calendar weekday) pair that disagrees, with its number of
    reports; reports with no label or no parseable date are left out. Labels compare exactly.
    """
    raw = read_table(spark, folder, "accident_reports")
    dated = raw.select("day_of_week", parse_date_mdy("accident_date").alias("_d")).dropna()
    calendar = F.date_format("_d", "EEEE")
    return (dated.withColumn("calendar_day", calendar).filter(F.col("day_of_week") != F.col("calendar_day"))
            .groupBy(F.col("day_of_week").alias("filed_day"), "calendar_day")
            .agg(F.count(F.lit(1)).cast("bigint").alias("reports")))


# DuckDB SQL stating the expected result for the reports above, over views named after the source tables.
EXPECTED_SQL = {
    "accidents_by_country_season_severity": STAR_TABLES_SQL + """
SELECT l.country, t.season, f.accident_severity, CAST(count(*) AS BIGINT) AS accidents,
       CAST(sum(f.number_of_casualties) AS BIGINT) AS casualties
FROM fact_accident f
LEFT JOIN dim_location l ON f.location_tk = l.location_tk
LEFT JOIN dim_time t ON f.time_tk = t.time_tk
GROUP BY l.country, t.season, f.accident_severity
""",
    "casualties_by_part_of_day_and_light": PREPARED_ROWS_SQL + f"""
SELECT {duck_title("part_of_day")} AS part_of_day, {duck_title("light_conditions")} AS light,
       CAST(count(*) AS BIGINT) AS accidents, CAST(sum(number_of_casualties) AS BIGINT) AS casualties
FROM prepared GROUP BY 1, 2
""",
    "monthly_accidents_by_force": PREPARED_ROWS_SQL + """
SELECT police_force, CAST(date_trunc('month', accident_date) AS DATE) AS month,
       CAST(count(*) AS BIGINT) AS accidents, CAST(sum(number_of_casualties) AS BIGINT) AS casualties,
       CAST(count(*) FILTER (WHERE accident_severity = 'Fatal') AS BIGINT) AS fatal
FROM prepared GROUP BY 1, 2
""",
    "casualties_by_speed_limit": PREPARED_ROWS_SQL + """
SELECT speed_limit, urban_or_rural_area, CAST(count(*) AS BIGINT) AS accidents,
       CAST(sum(number_of_casualties) AS BIGINT) AS casualties,
       sum(number_of_casualties) / count(*) AS casualties_per_accident
FROM prepared GROUP BY 1, 2
""",
    "weekday_label_mismatches": f"""
SELECT day_of_week AS filed_day, dayname(d) AS calendar_day, CAST(count(*) AS BIGINT) AS reports
FROM (SELECT day_of_week, {duck_date_mdy("accident_date")} AS d FROM accident_reports)
WHERE day_of_week IS NOT NULL AND d IS NOT NULL AND day_of_week <> dayname(d)
GROUP BY 1, 2
""",
    "severity_by_vehicle_category": PREPARED_ROWS_SQL + """
SELECT category, accident_severity, CAST(count(*) AS BIGINT) AS accidents,
       count(*) / sum(count(*)) OVER (PARTITION BY category) AS share
FROM prepared GROUP BY 1, 2
""",
}


def fatal_rate_by_conditions(spark: SparkSession, folder: str) -> DataFrame:
    """The share of fatal accidents under each combination of weather, road surface and light."""
    star = star_of(spark, folder)
    counts = star.tables["fact_accident"].groupBy("conditions_tk").agg(
        F.count(F.lit(1)).alias("accidents"), F.count_if(F.col("accident_severity") == "Fatal").alias("fatal"))
    members = star.tables["dim_conditions"].select("conditions_tk", "weather", "road_surface", "light")
    return members.join(counts, "conditions_tk").select(
        F.col("conditions_tk").cast("bigint").alias("conditions_tk"), "weather", "road_surface", "light", "accidents", "fatal",
        (F.col("fatal") / F.col("accidents")).alias("fatal_rate"))


def star_summary_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Accidents, casualties, vehicles and places by year, country, category and severity, with subtotals at every level.

    ``level`` names the labels that a row is broken down by; the others are null in it.
    """
    star = star_of(spark, folder)
    labels = ["year", "country", "category", "accident_severity"]
    rows = (star.tables["fact_accident"]
            .join(star.tables["dim_time"].select("time_tk", F.year("date").alias("year")), "time_tk", "left")
            .join(star.tables["dim_location"].select("location_tk", "country"), "location_tk", "left")
            .join(star.tables["dim_vehicle"].select("vehicle_tk", "category"), "vehicle_tk", "left"))
    sums = ["accidents", "casualties", "vehicles"]
    places = rows.groupBy("location_tk", *labels).agg(F.count(F.lit(1)).alias("accidents"), F.sum("number_of_casualties").alias("casualties"),
                                                      F.sum("number_of_vehicles").alias("vehicles"))
    # Each place's rows lie in one task, which makes them rows of every level, one for each group that the place is in. Then places
    # need only be counted, and no row is copied before a shuffle.
    cuts = [[c for k, c in enumerate(labels) if cut >> k & 1] for cut in range(1 << len(labels))]
    leveled = places.repartition("location_tk").withColumn("_cut", F.explode(F.array(*[F.array(*map(F.lit, cut)).cast("array<string>") for cut in cuts])))
    leveled = leveled.select("location_tk", F.concat_ws(", ", "_cut").alias("level"), *[F.when(F.array_contains("_cut", c), F.col(c)).alias(c) for c in labels], *sums)
    once = leveled.groupBy("location_tk", "level", *labels).agg(*[F.sum(c).alias(c) for c in sums])
    summed = once.groupBy("level", *labels).agg(*[F.sum(c).cast("bigint").alias(c) for c in sums], F.count("location_tk").alias("locations"))
    return summed.select(F.when(F.col("level") == "", "total").otherwise(F.col("level")).alias("level"), *labels, *sums, "locations")
