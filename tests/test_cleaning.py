"""Cleaning and enrichment rules on made-up raw reports, one rule per test."""

from __future__ import annotations

from pyspark.sql import functions as F

from rows import raw_frame
from tarmac import domain
from tarmac.plans import cleaning
from tarmac.plans.star import build_star, conform_sources


def _clean(spark, variants):
    return cleaning.clean_stages(raw_frame(spark, variants))


def test_null_in_a_dropped_column_keeps_the_row(spark):
    st = _clean(spark, [{"carriageway_hazards": None, "junction_control": None}])
    assert st.conflicts_removed.count() == 1


def test_rows_differing_only_in_report_id_are_one(spark):
    st = _clean(spark, [{"accident_index": "A1"}, {"accident_index": "A2"}])
    assert st.incomplete_removed.count() == 2 and st.deduplicated.count() == 1


def test_repair_after_deduplication_keeps_identical_rows(spark):
    st = _clean(spark, [{"local_authority_district": "Stevege"}, {"local_authority_district": "Stevenage"}])
    rows = st.conflicts_removed.select(*domain.CLEAN_COLUMNS).collect()
    assert len(rows) == 2 and rows[0] == rows[1] and rows[0]["local_authority"] == "Stevenage"


def test_a_conflicting_coordinate_loses_every_row(spark):
    st = _clean(spark, [{"urban_or_rural_area": "Urban", "accident_index": "1", "number_of_casualties": 1},
                        {"urban_or_rural_area": "Urban", "accident_index": "2", "number_of_casualties": 2},
                        {"urban_or_rural_area": "Rural", "accident_index": "3"},
                        {"latitude": 52.0, "accident_index": "4"}])
    assert [r.latitude for r in st.conflicts_removed.collect()] == [52.0]


def test_severity_and_vehicle_rules(spark):
    st = _clean(spark, [{"accident_severity": "Fetal"}, {"vehicle_type": "Other vehicle", "accident_index": "2"},
                        {"vehicle_type": None, "accident_index": "3"}, {"time": "25:00", "accident_index": "4"},
                        {"accident_date": "2/30/2021", "accident_index": "5"}])
    assert st.vehicles_excluded.count() == 4
    assert [r.accident_severity for r in st.conflicts_removed.collect()] == ["Fatal"]


def test_unknown_vehicle_type_is_kept_with_empty_attributes(spark, data_dir):
    catalog = spark.read.parquet(str(data_dir / "sf0.001" / "vehicle_catalog.parquet"))
    st = _clean(spark, [{"vehicle_type": "Hovercraft"}, {"vehicle_type": "Car", "latitude": 52.0}])
    rows = {r.vehicle_type: r for r in cleaning.enrich(st.conflicts_removed, catalog).collect()}
    assert rows["Hovercraft"].wheels is None and rows["Hovercraft"].category is None
    assert (rows["Car"].wheels, rows["Car"].capacity, rows["Car"].category) == (4, 5, "light")
    assert rows["Car"].country == "England" and rows["Car"].season == "Winter"
    assert rows["Car"].part_of_day == "Morning" and rows["Car"].population == 56489800


def test_rounding_collision_gives_one_location_and_two_facts(spark, data_dir):
    catalog = spark.read.parquet(str(data_dir / "sf0.001" / "vehicle_catalog.parquet"))
    countries = spark.read.parquet(str(data_dir / "sf0.001" / "country_seed.parquet"))
    st = _clean(spark, [{"latitude": 51.512271}, {"latitude": 51.512273, "accident_index": "2", "time": "9:00"}])
    prepared = cleaning.enrich(st.conflicts_removed, catalog)
    star = build_star(conform_sources(prepared), catalog, countries)
    assert star.tables["dim_location"].count() == 1
    fact = star.tables["fact_accident"].collect()
    assert len(fact) == 2 and all(r.location_tk == 1 for r in fact)
    assert sorted(r.accidents_tk for r in fact) == [1, 2]
    assert star.tables["dim_vehicle"].count() == 14


def test_empty_input_gives_empty_tables(spark, data_dir):
    catalog = spark.read.parquet(str(data_dir / "sf0.001" / "vehicle_catalog.parquet"))
    countries = spark.read.parquet(str(data_dir / "sf0.001" / "country_seed.parquet"))
    st = _clean(spark, [{}])
    empty = st.conflicts_removed.filter(F.lit(False))
    prepared = cleaning.enrich(empty, catalog)
    assert prepared.count() == 0 and prepared.columns[:25] == domain.PREPARED_COLUMNS
    star = build_star(conform_sources(prepared), catalog, countries)
    counts = star.counts()
    assert counts["fact_accident"] == 0 and counts["dim_time"] == 0 and counts["dim_vehicle"] == 14
