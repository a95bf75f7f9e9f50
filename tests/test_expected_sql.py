"""Each job with expected-result SQL returns exactly what DuckDB computes from the same tables."""

from __future__ import annotations

import pytest

from compare import assert_same_rows, duck_rows
from tarmac.jobs import normalised, preparation, profiling, reports, star, streams
from tarmac.jobs.oracle import expected_sql

JOBS = {
    "accidents_by_country_season_severity": reports.accidents_by_country_season_severity,
    "casualties_by_part_of_day_and_light": reports.casualties_by_part_of_day_and_light,
    "monthly_accidents_by_force": reports.monthly_accidents_by_force,
    "severity_by_vehicle_category": reports.severity_by_vehicle_category,
    "casualties_by_speed_limit": reports.casualties_by_speed_limit,
    "weekday_label_mismatches": reports.weekday_label_mismatches,
    "null_counts": profiling.null_counts,
    "distinct_counts": profiling.distinct_counts,
    "distinct_coordinate_count": profiling.distinct_coordinate_count,
    "distinct_values": profiling.distinct_values,
    "sentinel_counts": profiling.sentinel_counts,
    "top_values": profiling.top_values,
    "preview_reports": profiling.preview_reports,
    "describe_schema": profiling.describe_schema,
    "profile_raw_reports": profiling.profile_raw_reports,
    "exclude_other_vehicle": preparation.exclude_other_vehicle,
    "drop_incomplete_reports": preparation.drop_incomplete_reports,
    "distinct_reports": preparation.distinct_reports,
    "repair_spellings": preparation.repair_spellings,
    "parse_accident_dates": preparation.parse_accident_dates,
    "parse_accident_times": preparation.parse_accident_times,
    "season_of_date": preparation.season_of_date,
    "part_of_day_of_time": preparation.part_of_day_of_time,
    "country_of_force": preparation.country_of_force_job,
    "population_of_country": preparation.population_of_country_job,
    "enrich_vehicle_attributes": preparation.enrich_vehicle_attributes,
    "location_attribute_counts": preparation.location_attribute_counts,
    "location_conflicts": preparation.location_conflicts,
    "conflict_details": preparation.conflict_details,
    "drop_location_conflicts": preparation.drop_location_conflicts,
    "clean_accidents": preparation.clean_accidents,
    "enrich_accidents": preparation.enrich_accidents,
    "duplicate_count": preparation.duplicate_count,
    "table_shape": preparation.table_shape,
    "value_counts": preparation.value_counts,
    "null_enrichment_rows": preparation.null_enrichment_rows,
    "dim_conditions": star.dim_conditions,
    "dim_road": star.dim_road,
    "dim_time": star.dim_time,
    "dim_vehicle": star.dim_vehicle,
    "dim_location": star.dim_location,
    "fact_accident": star.fact_accident,
    "build_star": star.build_star,
    "integrate_extract_feed": star.integrate_extract_feed,
    "resolve_dimension_keys": star.resolve_dimension_keys,
    "facts_per_location": star.facts_per_location,
    "conform_sources": star.conform_sources,
    "align_source_types": star.align_source_types,
    "parse_dates_any_format": star.parse_dates_any_format,
    "union_sources": star.union_sources,
    "round_coordinates": star.round_coordinates,
    "quantize_coordinates": star.quantize_coordinates,
    "trim_labels": star.trim_labels,
    "title_case_labels": star.title_case_labels,
    "backfill_country_id": star.backfill_country_id,
    "dedupe_locations_by_key": star.dedupe_locations_by_key,
    "stamp_location_validity": star.stamp_location_validity,
    "merge_members": star.merge_members,
    "order_snowflake_flatten": normalised.order_snowflake_flatten,
    "stream_user_sessions": streams.stream_user_sessions,
}

SQL = expected_sql()


def test_every_expected_sql_has_a_job():
    assert set(SQL) <= set(JOBS), sorted(set(SQL) - set(JOBS))


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(SQL))
def test_job_matches_expected_sql(spark, data_dir, folder, name):
    names, expected = duck_rows(data_dir / folder, SQL[name])
    assert_same_rows(JOBS[name](spark, str(data_dir / folder)), names, expected)
