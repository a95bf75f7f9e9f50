"""Cleaning report files as they arrive, with restartable progress and running totals.

The stream applies the row-local cleaning steps (pruning, vehicle exclusion, severity repair,
parsing, incomplete-row removal). Each micro-batch then:

- drops rows that repeat, in the batch or in what earlier batches wrote, however late they arrive,
  so no executor has to remember rows in memory;
- writes its new rows as its own partition of the row table; authority spellings are repaired on reading,
  because repeats are told by the texts as delivered;
- merges a fixed-size summary per coordinate: the smallest and largest area, authority and
  force seen there, and the coordinate's rows and casualties. Min and max merge exactly and a
  coordinate whose min and max differ stays in conflict, so the summary never needs the rows;
- derives the running accident and casualty totals per force from the summary's coordinates
  that are not in conflict.

Every write is keyed by the batch id (a partition or a version), so a batch replayed after a
failure rewrites the same output instead of adding to it, and the stream's checkpoint records
which files were consumed. A row removed because of a later conflict leaves the result as soon
as the conflict is seen.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac import domain
from tarmac.functions import parse_date_mdy, parse_time_of_day, replace_values
from tarmac.operators.columns import drop_incomplete
from tarmac.operators.dedupe import row_digest
from tarmac.plans import cleaning
from tarmac.session import materialise

BATCH = "batch_id"
VERSION = "version"
BATCH_BYTES = 1 << 30
_KEYS = cleaning.LOCATION_KEYS
_DEPS = cleaning.LOCATION_DEPENDENTS


def row_local_cleaning(rows: DataFrame) -> DataFrame:
    """The cleaning steps that look at one row at a time, ending in the 18 cleaned columns."""
    rows = rows.drop(*domain.UNUSED_COLUMNS)
    rows = rows.filter(~F.col("vehicle_type").eqNullSafe(F.lit(domain.OTHER_VEHICLE)))
    rows = rows.withColumns({
        "accident_severity": replace_values("accident_severity", domain.SEVERITY_REPAIRS),
        "accident_date": parse_date_mdy("accident_date"),
        "time": parse_time_of_day("time"),
    }).withColumnsRenamed(domain.HEADER_RENAMES)
    return drop_incomplete(rows, domain.CLEAN_COLUMNS).select(*domain.CLEAN_COLUMNS)


def stream_location(spark: SparkSession, source: str) -> tuple[str, str | None]:
    """A file source reads folders: a single file is read as its folder filtered to its name."""
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(source)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(path).isDirectory():
        return source, None
    return path.getParent().toString(), path.getName()


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def coordinate_summary(rows: DataFrame) -> DataFrame:
    """Per coordinate: min and max of each dependent column, rows and casualties."""
    aggs = []
    for d in _DEPS:
        aggs += [F.min(d).alias(f"min_{d}"), F.max(d).alias(f"max_{d}")]
    # Spark sorts rows to find the least text, so equal ones are added up first, which needs no sort.
    recorded = rows.groupBy(*_KEYS, *_DEPS).agg(F.count(F.lit(1)).alias("rows"), F.sum("number_of_casualties").alias("casualties"))
    return recorded.groupBy(*_KEYS).agg(*aggs, F.sum("rows").alias("rows"), F.sum("casualties").cast("bigint").alias("casualties"))


def merge_summaries(old: DataFrame, new: DataFrame) -> DataFrame:
    """Two coordinate summaries merged: mins of mins, maxes of maxes, sums of counts."""
    aggs = []
    for d in _DEPS:
        aggs += [F.min(f"min_{d}").alias(f"min_{d}"), F.max(f"max_{d}").alias(f"max_{d}")]
    return old.unionByName(new).groupBy(*_KEYS).agg(*aggs, F.sum("rows").alias("rows"),
                                                     F.sum("casualties").alias("casualties"))


def in_conflict() -> F.Column:
    cond = None
    for d in _DEPS:
        c = F.col(f"min_{d}") != F.col(f"max_{d}")
        cond = c if cond is None else (cond | c)
    return cond


def totals_from_summary(summary: DataFrame) -> DataFrame:
    """Accidents and casualties per force over the coordinates that are not in conflict."""
    clean = summary.filter(~in_conflict())
    return (clean.groupBy(F.col("min_police_force").alias("police_force"))
            .agg(F.sum("rows").cast("bigint").alias("accidents"), F.sum("casualties").cast("bigint").alias("casualties")))


def _latest_version(spark: SparkSession, path: str, before: int | None = None) -> int | None:
    if not _exists(spark, path):
        return None
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    versions = []
    for st in fs.listStatus(hpath):
        name = st.getPath().getName()
        if name.startswith(f"{VERSION}="):
            v = int(name.split("=", 1)[1])
            if before is None or v < before:
                versions.append(v)
    return max(versions) if versions else None


def _drop_version(spark: SparkSession, state: str, version: int) -> None:
    jvm = spark.sparkContext._jvm
    for kind in ("summary", "totals"):
        path = jvm.org.apache.hadoop.fs.Path(f"{state}/{kind}/{VERSION}={version}")
        path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def read_summary(spark: SparkSession, state: str, before: int | None = None) -> DataFrame | None:
    """The coordinate summary as of the latest batch (or the latest one before ``before``)."""
    v = _latest_version(spark, f"{state}/summary", before)
    if v is None:
        return None
    return spark.read.parquet(f"{state}/summary/{VERSION}={v}")


def stored_rows(spark: SparkSession, state: str) -> DataFrame:
    """The new rows of all batches, authority spellings repaired."""
    return spark.read.parquet(f"{state}/rows").withColumn("local_authority", replace_values("local_authority", domain.AUTHORITY_REPAIRS))


def new_rows(batch: DataFrame, batch_id: int, state: str) -> DataFrame:
    """The distinct rows of a batch that no earlier batch wrote."""
    spark, rows = batch.sparkSession, batch.distinct()
    if batch_id == 0 or not _exists(spark, f"{state}/rows"):
        return rows
    rows = materialise(rows, "arrived")
    first, last = rows.agg(F.min("accident_date"), F.max("accident_date")).first()
    stored = T.StructType([*rows.schema.fields, T.StructField(BATCH, T.LongType())])
    earlier = spark.read.schema(stored).parquet(f"{state}/rows").where(
        (F.col(BATCH) < batch_id) & F.col("accident_date").between(F.lit(first), F.lit(last)))
    digest = row_digest(domain.CLEAN_COLUMNS)
    names = ["_digest0", "_digest1"]
    return rows.select("*", *digest).join(earlier.select(*digest), names, "left_anti").drop(*names)


def start_report_stream(spark: SparkSession, source: str, schema: T.StructType, state: str,
                        files_per_batch: int | None = None, until_available: bool = True):
    """Start (or resume) the stream from ``source`` into the state folder; returns the query.

    Every batch rewrites the summary of all coordinates and looks for repeats among all earlier rows, so files that wait
    together are taken together, up to ``BATCH_BYTES``, unless ``files_per_batch`` says how many.
    """
    limit = ("maxBytesPerTrigger", BATCH_BYTES) if files_per_batch is None else ("maxFilesPerTrigger", files_per_batch)
    reader = spark.readStream.schema(schema).option(*limit)
    folder, pattern = stream_location(spark, source)
    if pattern:
        reader = reader.option("pathGlobFilter", pattern)
    else:
        # Arrivals may be folders of part files (as Spark writes them), so look inside them.
        reader = reader.option("recursiveFileLookup", "true")
    arriving = row_local_cleaning(reader.parquet(folder))

    written: list[int] = []

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        # A batch without new rows leaves an empty table of its own, which reads like any other.
        new_rows(batch, batch_id, state).write.mode("overwrite").parquet(f"{state}/rows/{BATCH}={batch_id}")
        added = coordinate_summary(stored_rows(session, state).where(F.col(BATCH) == batch_id))
        previous = read_summary(session, state, before=batch_id)
        merged = added if previous is None else merge_summaries(previous, added)
        merged.write.mode("overwrite").parquet(f"{state}/summary/{VERSION}={batch_id}")
        summary = session.read.parquet(f"{state}/summary/{VERSION}={batch_id}")
        totals_from_summary(summary).write.mode("overwrite").parquet(f"{state}/totals/{VERSION}={batch_id}")
        # The version before stays for a replay of this batch; older ones written by this run go.
        written.append(batch_id)
        while len(written) > 2:
            _drop_version(session, state, written.pop(0))

    writer = arriving.writeStream.foreachBatch(write_batch).option("checkpointLocation", f"{state}/progress")
    writer = writer.trigger(availableNow=True) if until_available else writer.trigger(processingTime="1 second")
    return writer.start()


def run_to_end(spark: SparkSession, source: str, schema: T.StructType, state: str, files_per_batch: int | None = None) -> None:
    """Consume everything available at ``source``, resuming from the state's saved progress."""
    query = start_report_stream(spark, source, schema, state, files_per_batch, until_available=True)
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def cleaned_from_state(spark: SparkSession, state: str) -> DataFrame:
    """The 18 cleaned columns as of the latest batch: every new row, minus conflicting coordinates."""
    rows = stored_rows(spark, state).drop(BATCH)
    summary = read_summary(spark, state)
    if summary is None:
        return rows.select(*domain.CLEAN_COLUMNS)
    conflicts = summary.filter(in_conflict()).select(*_KEYS)
    return rows.join(conflicts, _KEYS, "left_anti").select(*domain.CLEAN_COLUMNS)


def running_totals(spark: SparkSession, state: str) -> DataFrame:
    """Accidents and casualties per force as of the latest batch."""
    v = _latest_version(spark, f"{state}/totals")
    if v is None:
        return spark.createDataFrame([], "police_force string, accidents bigint, casualties bigint")
    return spark.read.parquet(f"{state}/totals/{VERSION}={v}")
