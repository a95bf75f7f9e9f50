"""Profiles of a table that grows load by load, kept without reading earlier loads again.

Every load leaves a summary: per column its rows, its nulls and two sketches of distinct values, one of the load
and one of everything up to it. A sketch has a few kilobytes whatever it has seen, and two can be merged. So a
new load reads its own rows and the summary before it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType

from tarmac.sources import warehouse as store

# 2^13 registers: estimates are off by 1.2 percent as a rule, and hardly ever by 4.
SKETCH_BITS = 13
SUMMARY = "load_summaries"


def summarise_load(rows: DataFrame) -> DataFrame:
    """(column_name, rows, null_cells, sketch) for every column of ``rows``; doubles are equal by value."""
    cells = []
    for field in rows.schema.fields:
        value = F.col(field.name) + F.lit(0.0) if isinstance(field.dataType, (DoubleType, FloatType)) else F.col(field.name)
        cells.append(F.struct(F.lit(field.name).alias("column_name"), F.when(value.isNotNull(), F.xxhash64(value)).alias("value")))
    return rows.select(F.inline(F.array(*cells))).groupBy("column_name").agg(
        F.count("*").alias("rows"), F.count_if(F.col("value").isNull()).alias("null_cells"), F.hll_sketch_agg("value", SKETCH_BITS).alias("sketch"))


def add_load(spark: SparkSession, root: str, name: str, rows: DataFrame, before: str | None) -> None:
    """Write the summary of load ``name`` to ``root``, built on that of the load ``before`` (None for the first).

    Writing a load again replaces its summary; those of later loads then have to follow.
    """
    path = lambda load: f"{store.table_location(root, SUMMARY)}/load={load}"
    summary = summarise_load(rows)
    if before is None:
        summary = summary.withColumn("sketch_so_far", F.col("sketch"))
    else:
        earlier = spark.read.parquet(path(before)).select("column_name", F.col("sketch_so_far").alias("earlier"))
        summary = summary.join(earlier, "column_name", "left").withColumn(
            "sketch_so_far", F.coalesce(F.hll_union("sketch", "earlier"), "sketch")).drop("earlier")
    summary.coalesce(1).write.mode("overwrite").parquet(path(name))  # a row per column


def load_profiles(spark: SparkSession, root: str) -> DataFrame:
    """(load, column_name, rows, null_cells, distinct_values, distinct_so_far) of all loads in ``root``."""
    return spark.read.parquet(store.table_location(root, SUMMARY)).select(
        "load", "column_name", "rows", "null_cells", F.hll_sketch_estimate("sketch").alias("distinct_values"),
        F.hll_sketch_estimate("sketch_so_far").alias("distinct_so_far"))
