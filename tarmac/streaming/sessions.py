"""User sessions over an event stream, kept right however late events arrive.

A session is known by its first and last event and its counts, so sessions merge without their events. Each
micro-batch leaves out events that an earlier one had, and merges the rest with

- the running sessions, which an event in time could still extend, and
- the finished sessions that a late event touches. Only the days that late events lie in are read.

Sessions that have ended leave the running state for the table of finished ones. One that a late event changes later is
named in a list of replaced sessions, and its new version is written beside it.

Everything a batch writes lies in folders named by its id, and it reads only what earlier batches wrote. A batch
that is replayed after a failure therefore writes the same output again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tarmac.session import materialise
from tarmac.streaming.reports import stream_location

SESSION = "user_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, events bigint, purchases bigint"
_COLUMNS = [c.split()[0] for c in SESSION.split(", ")]
_VERSION = ["user_id", "session_start", "written"]
_FINISHED = f"{SESSION}, written bigint, batch bigint, day date"


def short_runs(events: DataFrame, gap_seconds: int) -> DataFrame:
    """Events added up per user and stretch of time as long as the gap: all events in one belong to one session.

    So a user has as many rows as there are such stretches, however many events.
    """
    stretch = F.floor(F.unix_micros(F.col("ts").cast("timestamp")) / F.lit(gap_seconds * 1_000_000))
    return (events.groupBy("user_id", stretch.alias("stretch"))
            .agg(F.min("ts").alias("session_start"), F.max("ts").alias("session_end"), F.count("*").alias("events"),
                 F.count_if(F.col("event_type").eqNullSafe("purchase")).alias("purchases")).select(*_COLUMNS))


def merge_sessions(parts: DataFrame, gap: Column) -> DataFrame:
    """Sessions and parts of them, joined wherever one begins at most ``gap`` after all before it have ended."""
    before = Window.partitionBy("user_id").orderBy("session_start", "session_end")
    ended = F.max("session_end").over(before.rowsBetween(Window.unboundedPreceding, -1))
    starts = parts.withColumn("is_new", F.when(F.col("session_start") <= ended + gap, 0).otherwise(1))
    return (starts.withColumn("number", F.sum("is_new").over(before.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("user_id", "number").agg(F.min("session_start").alias("session_start"), F.max("session_end").alias("session_end"),
                                              F.sum("events").alias("events"), F.sum("purchases").alias("purchases")).select(*_COLUMNS))


def days_between(first: Column, last: Column) -> Column:
    return F.explode(F.sequence(first.cast("date"), last.cast("date")))


def _written(spark: SparkSession, path: str, schema: str | T.StructType, before: int) -> DataFrame:
    """What batches before a given one wrote to a folder."""
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).where(F.col("batch") < before)


def _current(spark: SparkSession, state: str, before: int) -> DataFrame:
    """Finished sessions that no later version has replaced; one row for each day they touch."""
    replaced = _written(spark, f"{state}/replaced", "user_id bigint, session_start timestamp_ntz, written bigint, batch bigint", before)
    return _written(spark, f"{state}/finished", _FINISHED, before).join(replaced.select(*_VERSION), _VERSION, "left_anti")


def _running(spark: SparkSession, state: str, before: int) -> DataFrame:
    written = _written(spark, f"{state}/running", f"{SESSION}, batch bigint", before)
    last = _written(spark, f"{state}/progress", "newest timestamp_ntz, batch bigint", before).agg(F.max("batch")).first()[0]
    return written.where(F.col("batch") == F.lit(last)).select(*_COLUMNS)


def add_events(batch: DataFrame, batch_id: int, state: str, gap_seconds: int) -> None:
    """Bring the sessions in ``state`` up to date with one micro-batch of events."""
    spark, gap = batch.sparkSession, F.make_dt_interval(secs=F.lit(gap_seconds))

    def write(rows: DataFrame, name: str, *by: str) -> None:
        rows.write.mode("overwrite").partitionBy(*by).parquet(f"{state}/{name}/batch={batch_id}")

    rows = materialise(batch.where("ts IS NOT NULL AND user_id IS NOT NULL").distinct().withColumn("day", F.col("ts").cast("date")), "arrived")
    days = [r.day for r in rows.select("day").distinct().collect()]  # as many as the batch has calendar days
    stored = T.StructType([*rows.schema.fields, T.StructField("batch", T.LongType())])
    earlier = _written(spark, f"{state}/events", stored, batch_id).where(F.col("day").isin(days)).select(
        *[F.col(c).alias(f"_{c}") for c in rows.columns])
    same = [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in rows.columns]
    write(rows.join(earlier, same, "left_anti"), "events", "day")
    new = _written(spark, f"{state}/events", stored, batch_id + 1).where(F.col("batch") == batch_id)

    newest = _written(spark, f"{state}/progress", "newest timestamp_ntz, batch bigint", batch_id).agg(F.max("newest")).first()[0]
    runs = materialise(short_runs(new, gap_seconds), "runs")
    # Finished sessions ended more than a gap before the newest event, so only events before that one can touch them.
    late = runs.where(F.col("session_start") <= F.lit(newest).cast("timestamp_ntz"))
    near = late.select(F.col("user_id").alias("_user"), (F.col("session_start") - gap).alias("_from"), (F.col("session_end") + gap).alias("_to"))
    near = near.withColumn("_day", days_between(F.col("_from"), F.col("_to")))
    late_days = [r[0] for r in near.select("_day").distinct().collect()]
    touched = (F.col("user_id") == F.col("_user")) & (F.col("day") == F.col("_day")) & (F.col("session_start") <= F.col("_to")) & (
        F.col("session_end") >= F.col("_from"))
    reopened = materialise(_current(spark, state, batch_id).where(F.col("day").isin(late_days)).join(near, touched, "left_semi")
                           .select(*_COLUMNS, "written").distinct(), "reopened")
    write(reopened.select(*_VERSION), "replaced")

    parts = runs.unionByName(_running(spark, state, batch_id)).unionByName(reopened.select(*_COLUMNS))
    merged = materialise(merge_sessions(parts, gap), "merged")
    latest = max((t for t in (newest, runs.agg(F.max("session_end")).first()[0]) if t is not None), default=None)
    is_running = F.col("session_end") + gap >= F.lit(latest).cast("timestamp_ntz")
    write(merged.where(~is_running).withColumns({"written": F.lit(batch_id).cast("long"), "day": days_between(
        F.col("session_start"), F.col("session_end"))}), "finished", "day")
    write(merged.where(is_running), "running")
    write(spark.range(1).select(F.lit(latest).cast("timestamp_ntz").alias("newest")), "progress")


def follow_sessions(spark: SparkSession, source: str, schema: T.StructType, state: str, gap_seconds: int = 6 * 3600,
                    files_per_batch: int = 1) -> None:
    """Read all events that have arrived at ``source`` since the last call with this ``state`` folder.

    Events have ts, user_id and event_type; those without a time or user are left out, and events equal in all columns are one.
    """
    folder, pattern = stream_location(spark, source)
    reader = spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
    reader = reader.option("pathGlobFilter", pattern) if pattern else reader.option("recursiveFileLookup", "true")
    query = (reader.parquet(folder).writeStream.foreachBatch(lambda batch, batch_id: add_events(batch, batch_id, state, gap_seconds))
             .option("checkpointLocation", f"{state}/offsets").trigger(availableNow=True).start())
    query.awaitTermination()


def user_sessions(spark: SparkSession, state: str) -> DataFrame:
    """All sessions, finished and running, as of the last finished batch."""
    last = _written(spark, f"{state}/progress", "newest timestamp_ntz, batch bigint", 1 << 62).agg(F.max("batch")).first()[0]
    if last is None:
        return spark.createDataFrame([], SESSION)
    finished = _current(spark, state, last + 1).where(F.col("day") == F.col("session_start").cast("date"))
    return finished.select(*_COLUMNS).unionByName(_running(spark, state, last + 1))
