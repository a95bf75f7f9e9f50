"""A warehouse of Parquet tables in one folder, loaded parents first.

A load refuses a target that already holds any of its tables unless overwrite is requested,
and each table is replaced whole, so a rerun after a failure never leaves duplicate rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from tarmac.session import run_concurrently


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath)


def table_location(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def existing_tables(spark: SparkSession, root: str, names: Sequence[str]) -> list[str]:
    return [n for n in names if _exists(spark, table_location(root, n))]


def load_tables(spark: SparkSession, root: str, tables: Mapping[str, DataFrame], order: Sequence[str],
                overwrite: bool = False, partition_by: Mapping[str, Sequence[str]] | None = None) -> list[tuple[int, str, int]]:
    """Write tables in ``order`` (parents first); returns (load order, table, rows written)."""
    present = existing_tables(spark, root, order)
    if present and not overwrite:
        raise RuntimeError(f"target already holds {present}; pass overwrite=True to replace them")
    for name in order:
        writer = tables[name].write.mode("overwrite")
        if partition_by and name in partition_by:
            writer = writer.partitionBy(*partition_by[name])
        writer.parquet(table_location(root, name))
    # Rows are counted from what landed, all tables at once, once every write has finished.
    counts = run_concurrently({name: (lambda n=name: spark.read.parquet(table_location(root, n)).count())
                               for name in order})
    return [(i, name, counts[name]) for i, name in enumerate(order, start=1)]


def read_warehouse_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(table_location(root, name))


def create_catalog_tables(spark: SparkSession, model, database: str | None = None) -> list[str]:
    """Create each missing table of a model in the session catalog, empty, with its declared schema."""
    created = []
    for t in model:
        name = f"{database}.{t.name}" if database else t.name
        if not spark.catalog.tableExists(name):
            spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({t.ddl}) USING parquet")
            created.append(t.name)
    return created


def drop_catalog_tables(spark: SparkSession, model, database: str | None = None) -> None:
    """Drop a model's catalog tables ahead of a rebuild, children first."""
    for t in reversed(list(model)):
        name = f"{database}.{t.name}" if database else t.name
        spark.sql(f"DROP TABLE IF EXISTS {name}")
