"""Changed inputs, repeated deliveries and stopped runs give whole results."""

from __future__ import annotations

import shutil

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tarmac import domain
from tarmac.functions.text import as_text
from tarmac.jobs import common, star, warehouse
from tarmac.operators.profiling import distinct_counts
from tarmac.plans.star import Star
from tarmac.session import scratch_path
from tarmac.sources import warehouse as store
from tarmac.streaming import reports as stream


@pytest.fixture
def folder(data_dir, tmp_path):
    """A copy of the smallest tables that a test may change."""
    for name in common.SOURCES:
        shutil.copyfile(data_dir / "sf0.001" / f"{name}.parquet", tmp_path / f"{name}.parquet")
    return tmp_path


def _replace(spark, folder, name, change):
    """Replace a table of the copy by a changed version of itself."""
    rows = change(spark.read.parquet(str(folder / f"{name}.parquet"))).toArrow()
    pq.write_table(rows, folder / f"{name}.parquet")
    spark.catalog.refreshByPath(str(folder))


def test_every_new_extract_adds_all_its_facts(spark, folder):
    root = scratch_path(spark, "two-extracts")
    added = lambda: {r.table_name: r.rows_added for r in warehouse.append_extract_to_star(spark, str(folder), root).collect()}
    first = common.extract(spark, str(folder)).count()
    assert added()["fact_accident"] == first
    assert set(added().values()) == {0}
    _replace(spark, folder, "accident_extract", lambda rows: rows.limit(50).withColumn("number_of_casualties", F.lit(9)))
    assert added()["fact_accident"] == 50
    assert set(added().values()) == {0}


@pytest.mark.parametrize("stop_at", ["dim_location", "fact_accident"])
def test_a_first_load_that_stopped_is_done_again(spark, folder, stop_at):
    root = scratch_path(spark, "stopped-load")
    built = star.star_of(spark, str(folder))
    broken = dict(built.tables)
    # The made-up fault: this table's rows can't be computed.
    broken[stop_at] = broken[stop_at].withColumn(broken[stop_at].columns[0], F.raise_error(F.lit("stopped")).cast("bigint"))
    with pytest.raises(Exception, match="stopped"):
        warehouse.ensure_star(spark, root, lambda: Star(broken, built.keymaps))
    report = {r.table_name: r for r in warehouse.append_extract_to_star(spark, str(folder), root).collect()}
    assert report["fact_accident"].rows_before == built.tables["fact_accident"].count()


def test_results_follow_the_source_files(spark, folder):
    whole = common.cleaned(spark, str(folder)).count()
    _replace(spark, folder, "accident_reports", lambda rows: rows.limit(100))
    assert 0 < common.cleaned(spark, str(folder)).count() <= 100 < whole


def test_labels_that_look_like_null_tokens_survive_the_load(spark, folder):
    labels = F.element_at(F.array(*[F.lit(x) for x in ("", "NA", "null", "NaN", "Fine")]), F.pmod(F.hash("accident_index"), F.lit(5)) + 1)
    _replace(spark, folder, "accident_reports", lambda rows: rows.withColumn("weather_conditions", labels))
    target = scratch_path(spark, "labels")
    warehouse.run_etl(spark, str(folder), target).collect()
    built = star.star_of(spark, str(folder)).tables["dim_conditions"]
    loaded = spark.read.parquet(f"{target}/dim_conditions")
    assert sorted(map(tuple, loaded.collect())) == sorted(map(tuple, built.collect()))
    assert spark.read.parquet(f"{target}/fact_accident").where("conditions_tk IS NULL").isEmpty()


def test_the_normalised_model_needs_no_country_table(spark, folder):
    (folder / "country_seed.parquet").unlink()
    from tarmac.jobs.normalised import model_of
    assert model_of(spark, str(folder)).tables["country"].count() == len(domain.SEEDED_COUNTRIES)


def test_repeated_filtered_and_empty_files_keep_the_stream_alive(spark, data_dir):
    raw = spark.read.parquet(str(data_dir / "sf0.001" / "accident_reports.parquet"))
    source, state = scratch_path(spark, "repeats"), scratch_path(spark, "repeats-state")
    some = raw.limit(200)
    deliveries = [raw.limit(0), some, some, raw.limit(20).withColumn("vehicle_type", F.lit(domain.OTHER_VEHICLE)), raw]
    for number, rows in enumerate(deliveries):
        rows.coalesce(1).write.parquet(f"{source}/part{number}")
        stream.run_to_end(spark, source, raw.schema, state)
    want = stream.row_local_cleaning(raw).distinct().count()
    assert spark.read.parquet(f"{state}/rows").count() == want


def test_doubles_compare_by_value(spark):
    values = [0.0, -0.0, 1e-20, 2e-20, 1e300, 12345678.5, -5.12e-4, 1e7, 0.1 + 0.2, 0.3]
    frame = spark.createDataFrame([(v,) for v in values], "x double")
    assert distinct_counts(frame).first()["distinct_values"] == len(set(values))
    texts = [r[0] for r in frame.select(as_text("x", frame.schema["x"].dataType)).collect()]
    assert [float(t) for t in texts] == values and not any("E" in t for t in texts)
    assert texts[:2] == ["0.0", "0.0"] and texts[5:8] == ["12345678.5", "-0.000512", "10000000.0"]
