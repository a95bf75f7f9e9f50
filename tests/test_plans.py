"""Plan checks: no Python evaluation, and no step that moves fact-sized data into one task."""

from __future__ import annotations

import pytest

from tarmac.jobs import common, preparation, profiling, reports, star

JOBS = {
    "clean_accidents": preparation.clean_accidents,
    "enrich_accidents": preparation.enrich_accidents,
    "distinct_reports": preparation.distinct_reports,
    "location_conflicts": preparation.location_conflicts,
    "top_values": profiling.top_values,
    "profile_raw_reports": profiling.profile_raw_reports,
    "accidents_by_country_season_severity": reports.accidents_by_country_season_severity,
    "severity_by_vehicle_category": reports.severity_by_vehicle_category,
}


def _plan(df) -> str:
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def _rows_into_one_task(plan: str) -> list[str]:
    """Single-partition exchanges that carry rows; merging one partial aggregate per task is fine."""
    lines = plan.splitlines()
    bad = []
    for i, line in enumerate(lines):
        if "Exchange SinglePartition" in line:
            child = lines[i + 1] if i + 1 < len(lines) else ""
            if "partial_" not in child:
                bad.append(line.strip())
    return bad


@pytest.mark.parametrize("name", sorted(JOBS))
def test_plans_stay_in_the_jvm_and_never_use_one_partition(spark, data_dir, name):
    plan = _plan(JOBS[name](spark, str(data_dir / "sf0.01")))
    assert "EvalPython" not in plan and "PythonUDF" not in plan
    assert _rows_into_one_task(plan) == []


def test_numbering_never_sorts_all_rows_in_one_task(spark, data_dir):
    from pyspark.sql import functions as F
    from tarmac.operators.keys import dense_keys
    rows = common.conformed(spark, str(data_dir / "sf0.01"))
    keyed = dense_keys(rows.select("date", "time", "_pos"), ["date", "time", "_pos"], key="k")
    assert _rows_into_one_task(_plan(keyed.agg(F.max("k")))) == []
    fact = star.fact_accident(spark, str(data_dir / "sf0.01"))
    assert _rows_into_one_task(_plan(fact)) == []


def test_filters_and_columns_reach_the_scan(spark, data_dir):
    plan = _plan(preparation.exclude_other_vehicle(spark, str(data_dir / "sf0.01")))
    assert "PushedFilters: [Not(EqualNullSafe(vehicle_type,Other vehicle))]" in plan
    coords = _plan(profiling.distinct_coordinate_count(spark, str(data_dir / "sf0.01")))
    assert "ReadSchema: struct<latitude:double,longitude:double>" in coords
