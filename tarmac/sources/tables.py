"""Reading the accident source tables from a folder of Parquet tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tarmac.operators.keys import with_stored_position


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One table of a folder that holds ``<name>.parquet`` files or folders."""
    return spark.read.parquet(table_path(folder, name))


def read_positioned(spark: SparkSession, folder: str, name: str, position: str) -> DataFrame:
    """A table with each row's 1-based stored position as an extra column, spread over the cores."""
    return spread(with_stored_position(read_table(spark, folder, name), position), position)


def spread(df: DataFrame, key: str) -> DataFrame:
    """Hash-partition a scan that yields fewer tasks than the session's parallelism.

    A small file (one row group) is read by one task; spreading it on a unique key lets the
    row-local work that follows use every core. A large input is returned unchanged.
    """
    target = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < target:
        return df.repartition(target, key)
    return df
