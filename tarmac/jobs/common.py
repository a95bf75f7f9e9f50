"""Shared inputs of the jobs: the source tables and the materialised prepared rows.

Prepared rows are checkpointed once per session and state of the source files, because most jobs start from
them; ``forget`` drops that memo (for example between timed runs).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tarmac.plans import cleaning
from tarmac.plans.cleaning import POSITION
from tarmac.plans.star import conform_sources
from tarmac.session import materialise, release_scratch
from tarmac.sources.tables import read_positioned, read_table, table_path

SOURCES = ("accident_reports", "accident_extract", "vehicle_catalog", "country_seed", "location_loads")
_MEMO: dict[tuple[str, str, str], DataFrame] = {}


def forget() -> None:
    """Drop the memoised frames (they read from scratch folders that may be released)."""
    _MEMO.clear()


def release(spark: SparkSession) -> list[str]:
    """Forget memoised frames and delete the scratch folders this process wrote for the session."""
    forget()
    return release_scratch(spark)


def source_state(spark: SparkSession, folder: str) -> str:
    """Path, size and modification time of every file of the source tables, so a change gives another text."""
    jvm = spark.sparkContext._jvm
    root = jvm.org.apache.hadoop.fs.Path(folder)
    fs = root.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    found = [folder]
    for name in SOURCES:
        path = jvm.org.apache.hadoop.fs.Path(table_path(folder, name))
        files = fs.listFiles(path, True) if fs.exists(path) else None
        while files is not None and files.hasNext():
            file = files.next()
            found.append(f"{file.getPath()}:{file.getLen()}:{file.getModificationTime()}")
    return "\n".join(sorted(found))


def memo(spark: SparkSession, folder: str, what: str, build) -> DataFrame:
    """``build()`` once per session, name and state of the source files; later calls get the same (materialised) result."""
    key = (spark.sparkContext.applicationId, source_state(spark, folder), what)
    if key not in _MEMO:
        _MEMO[key] = build()
    return _MEMO[key]


def reports(spark: SparkSession, folder: str) -> DataFrame:
    """Raw reports with their stored position."""
    return read_positioned(spark, folder, "accident_reports", POSITION)


def extract(spark: SparkSession, folder: str) -> DataFrame:
    """The processed extract feed with its stored position."""
    return read_positioned(spark, folder, "accident_extract", POSITION)


def catalog(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "vehicle_catalog")


def countries(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "country_seed")


def stages(spark: SparkSession, folder: str) -> cleaning.CleaningStages:
    return cleaning.clean_stages(reports(spark, folder))


def cleaned(spark: SparkSession, folder: str) -> DataFrame:
    """The 18 cleaned columns plus position, materialised."""
    return memo(spark, folder, "cleaned", lambda: materialise(stages(spark, folder).conflicts_removed))


def prepared(spark: SparkSession, folder: str) -> DataFrame:
    """The 25 prepared columns plus position and portion (20 or 80).

    The enriched rows are written once; a row's portion follows from its position whenever they are read.
    """
    def build():
        return cleaning.split_portions(materialise(cleaning.enrich(stages(spark, folder).conflicts_removed, catalog(spark, folder))))
    return memo(spark, folder, "prepared", build)


def portion(spark: SparkSession, folder: str, which: int) -> DataFrame:
    """One portion of the prepared rows (80 or 20), position kept."""
    return prepared(spark, folder).filter(F.col("portion") == which).drop("portion")


def conformed(spark: SparkSession, folder: str, with_extract: bool = False) -> DataFrame:
    """Conformed rows of all prepared reports (and the extract), materialised."""
    what = "conformed+extract" if with_extract else "conformed"
    def build():
        rows = prepared(spark, folder).drop("portion")
        return materialise(conform_sources(rows, extract(spark, folder) if with_extract else None))
    return memo(spark, folder, what, build)
