"""How work is dealt out and kept small, read from plans and written files, so that large tables stay cheap."""

from __future__ import annotations

import datetime
import shutil

from tarmac.jobs import common, reports, star
from tarmac.jobs.normalised import model_of
from tarmac.operators.dedupe import dedupe_by_key, distinct_rows
from tarmac.operators.dependencies import _spreads
from tarmac.operators.joins import conflict_details, conflicting_keys, drop_conflicts, note_row_bound
from tarmac.plans import history
from tarmac.plans.star import resolve_keys
from tarmac.sources import delimited
from tarmac.sources.tables import read_table
from tarmac.streaming.reports import coordinate_summary, run_to_end, start_report_stream


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def rows_with_texts(spark):
    return spark.range(60).selectExpr("id % 7 AS k", "string(id % 3) AS a", "string(id % 2) AS b")


def test_conflicts_are_found_without_sorting(spark):
    assert "Sort" not in plan_of(conflicting_keys(rows_with_texts(spark), ["k"], ["a", "b"]))


def test_few_conflicts_leave_the_other_rows_where_they_are(spark):
    assert "SortMergeJoin" not in plan_of(drop_conflicts(rows_with_texts(spark), ["k"], ["a", "b"]))


def test_details_of_few_conflicts_leave_the_other_rows_where_they_are(spark):
    threshold = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")  # as for a table that the planner takes for large
    try:
        details = conflict_details(rows_with_texts(spark), ["k"], ["a", "b"])
        assert "BroadcastHashJoin" in plan_of(details)
        assert details.count() == 42
    finally:
        spark.conf.set(threshold, before)


def test_repeats_are_removed_without_moving_whole_rows(spark):
    rows = spark.createDataFrame([(3, "a", None), (1, "a", None), (2, None, "a"), (4, "b", "b"), (5, "a", None)], "pos long, x string, y string")
    kept = distinct_rows(rows, ["x", "y"], keep_first="pos")
    assert "Exchange hashpartitioning" not in plan_of(kept) and "BroadcastHashJoin" in plan_of(kept)
    many = distinct_rows(rows, ["x", "y"], keep_first="pos", max_groups=0)
    for found in (kept, many):
        assert sorted(tuple(r) for r in found.select("pos").collect()) == [(1,), (2,), (4,)]


def test_a_text_and_a_null_are_no_conflict(spark):
    rows = spark.createDataFrame([(1, "x"), (1, None), (2, "x"), (2, "y"), (3, None)], "k int, a string")
    assert [r.k for r in conflicting_keys(rows, ["k"], ["a"]).collect()] == [2]


def test_dependencies_are_tested_without_sorting(spark):
    assert "Sort" not in plan_of(_spreads(rows_with_texts(spark), ("k",), ["a", "b"]))


def test_repeats_go_before_rows_of_a_key_are_sorted(spark):
    plan = plan_of(dedupe_by_key(rows_with_texts(spark), ["k"], ["a", "b"]))
    assert "HashAggregate" in plan and plan.rindex("HashAggregate") > plan.rindex("SortAggregate")


def test_equal_records_of_a_coordinate_are_added_up_before_they_are_sorted(spark):
    rows = spark.range(9).selectExpr("1.0D AS latitude", "2.0D AS longitude", "'Urban' AS urban_or_rural_area", "'x' AS local_authority",
                                     "string(id % 2) AS police_force", "1 AS number_of_casualties")
    summary = coordinate_summary(rows)
    plan = plan_of(summary)
    assert plan.rindex("HashAggregate") > plan.rindex("SortAggregate")
    found = summary.first()
    assert (found["rows"], found["casualties"], found["min_police_force"], found["max_police_force"]) == (9, 9, "0", "1")


def test_files_with_line_breaks_stay_small(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(delimited, "FILE_ROWS", 10)
    delimited.write_csv(spark.range(25).coalesce(1), str(tmp_path / "out"))
    assert len(list((tmp_path / "out").glob("part-*"))) == 3
    assert delimited.read_csv(spark, str(tmp_path / "out"), "id long").count() == 25


def test_waiting_files_are_taken_together(spark, data_dir, tmp_path):
    raw = read_table(spark, str(data_dir / "sf0.001"), "accident_reports")
    raw.repartition(3).write.parquet(str(tmp_path / "reports"))
    run_to_end(spark, str(tmp_path / "reports"), raw.schema, str(tmp_path / "state"))
    assert len(list((tmp_path / "state" / "rows").glob("batch_id=*"))) == 1


def test_the_report_stream_keeps_no_rows_in_executor_memory(spark, data_dir, tmp_path):
    raw = read_table(spark, str(data_dir / "sf0.001"), "accident_reports")
    raw.write.parquet(str(tmp_path / "reports"))
    query = start_report_stream(spark, str(tmp_path / "reports"), raw.schema, str(tmp_path / "state"))
    query.awaitTermination()
    assert query.exception() is None and not any(p.stateOperators for p in query.recentProgress)


def test_subtotals_copy_no_row_before_a_shuffle(spark, data_dir):
    assert "Expand" not in plan_of(reports.star_summary_cube(spark, str(data_dir / "sf0.001")))


def test_rows_that_move_to_meet_places_hold_keys_for_texts(spark, data_dir):
    folder, threshold = str(data_dir / "sf0.001"), "spark.sql.autoBroadcastJoinThreshold"
    keymaps = dict(star.star_of(spark, folder).keymaps)
    keys, places = keymaps["location_tk"]
    keymaps["location_tk"] = keys, note_row_bound(places.select("*"), 10**9)  # as on a large table
    before = spark.conf.get(threshold)
    spark.conf.set(threshold, "-1")
    try:
        plan = plan_of(resolve_keys(common.conformed(spark, folder), keymaps).select(*keymaps))
    finally:
        spark.conf.set(threshold, before)
    moved = plan[plan.index("Exchange hashpartitioning(_lat"):].split("\n")[1]
    assert "road_tk" in moved and "junction_detail" not in moved


def test_prepared_rows_are_written_once(spark, data_dir, tmp_path, monkeypatch):
    written, write = [], common.materialise
    monkeypatch.setattr(common, "materialise", lambda df, *name: written.append(df.columns) or write(df, *name))
    folder = str(shutil.copytree(data_dir / "sf0.001", tmp_path / "tables"))
    assert common.prepared(spark, folder).count() > 0 and len(written) == 1


def test_numbered_accidents_are_written_once(spark, data_dir):
    files = model_of(spark, str(data_dir / "sf0.001")).tables["accident"].inputFiles()
    assert any("/numbered-" in file for file in files)


def test_accidents_find_their_day_without_moving(spark):
    facts = spark.createDataFrame([(1, 1, 2)], "location_tk long, time_tk long, number_of_casualties int")
    times = note_row_bound(spark.createDataFrame([(1, datetime.date(2021, 5, 1))], "time_tk long, date date"), 2_000_000)
    places = spark.sql("SELECT 1L AS location_tk, 1.0D AS latitude, 2.0D AS longitude, 'x' AS local_authority, TIMESTAMP_NTZ'2000-01-01' AS date_from, "
                       "CAST(NULL AS TIMESTAMP_NTZ) AS date_to, true AS is_current")
    found = history.authorities_then_and_now(facts, times, places)
    assert "hashpartitioning(location_tk" in plan_of(found) and "time_tk" not in "".join(
        line for line in plan_of(found).split("\n") if "hashpartitioning" in line)
    assert [tuple(r) for r in found.collect()] == [("x", 1, 1, 2, 2)]


def test_staged_files_can_be_compressed(spark, tmp_path):
    delimited.write_csv(spark.range(25), str(tmp_path / "out"), compression="gzip")
    assert all(file.name.endswith(".csv.gz") for file in (tmp_path / "out").glob("part-*"))
    assert delimited.read_csv(spark, str(tmp_path / "out"), "id long").count() == 25
