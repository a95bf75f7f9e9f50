"""Daily series without holes, and sums over the days before each day."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def rolling_sums(days: DataFrame, key: str, date: str, measures: Sequence[str], windows: Mapping[str, tuple[str, int]]) -> DataFrame:
    """One row per value of ``key`` and calendar day, with the day's ``measures`` and sums over the last days.

    ``days`` has a row per key and day that saw anything. The calendar runs from the first to the last day of all keys; other
    days get zeros. ``windows`` maps a new column to a measure and the number of days that end with the day itself.
    Rows without a date don't extend the calendar and are left out.
    """
    first, last = days.agg(F.min(date), F.max(date)).first()
    dated = days.where(F.col(date).isNotNull())
    calendar = dated.select(key).distinct().withColumn(date, F.explode(F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))))
    same = F.col("k").eqNullSafe(F.col(key)) & (F.col("d") == F.col(date))
    filled = calendar.join(dated.withColumnsRenamed({key: "k", date: "d"}), same, "left").select(
        key, date, *[F.coalesce(m, F.lit(0)).cast("long").alias(m) for m in measures])
    by_day = Window.partitionBy(key).orderBy(F.unix_date(date))
    return filled.withColumns({name: F.sum(measure).over(by_day.rangeBetween(1 - length, 0)) for name, (measure, length) in windows.items()})
