"""Streaming jobs over the report files."""

from __future__ import annotations

from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from tarmac import domain
from tarmac.jobs import common
from tarmac.plans import cleaning
from tarmac.session import scratch_path
from tarmac.sources.tables import read_table, table_path
from tarmac.streaming.reports import cleaned_from_state, run_to_end, running_totals
from tarmac.streaming.sessions import follow_sessions, user_sessions


def _consume(spark: SparkSession, folder: str, state: str | None) -> str:
    root = state or scratch_path(spark, "report-stream")
    schema = read_table(spark, folder, "accident_reports").schema
    run_to_end(spark, table_path(folder, "accident_reports"), schema, root)
    return root


def stream_clean_reports(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Reports read as a stream, cleaned and enriched: equal to the batch prepared rows."""
    root = _consume(spark, folder, state)
    return cleaning.enrich(cleaned_from_state(spark, root), common.catalog(spark, folder)).select(
        *domain.PREPARED_COLUMNS)


def stream_casualties_by_force(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Running accident and casualty totals per police force over the cleaned report stream,
    as of the last micro-batch (kept up to date batch by batch)."""
    root = _consume(spark, folder, state)
    return running_totals(spark, root)


def stream_user_sessions(spark: SparkSession, folder: str, state: str | None = None) -> DataFrame:
    """Sessions of every user's events, read as a stream: a gap of more than six hours starts a new one."""
    root = state or scratch_path(spark, "session-stream")
    follow_sessions(spark, table_path(folder, "events"), read_table(spark, folder, "events").schema, root)
    return user_sessions(spark, root)


EXPECTED_SQL = {"stream_user_sessions": Path(__file__).with_name("user_sessions.sql").read_text()}
