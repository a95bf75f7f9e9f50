"""Laws the pipeline jobs must satisfy on the test tables, where no SQL states the result."""

from __future__ import annotations

import collections

import pytest
from pyspark.sql import functions as F

from tarmac import domain
from tarmac.jobs import common, normalised, preparation, profiling, star, streams, warehouse
from tarmac.operators.sampling import sample_size
from tarmac.plans.model import NORMALISED, STAR
from tarmac.session import scratch_path

FOLDERS = ["sf0.001", "odd"]


def _multiset(df, cols):
    return collections.Counter(tuple(r) for r in df.select(*cols).collect())


@pytest.mark.parametrize("folder", FOLDERS)
def test_split_is_exact_disjoint_and_complete(spark, data_dir, folder):
    path = str(data_dir / folder)
    prepared = common.prepared(spark, path)
    n = prepared.count()
    drawn = preparation.sample_exact(spark, path)
    rest = preparation.sample_complement(spark, path)
    assert drawn.count() == sample_size(0.2, n)
    assert _multiset(drawn, domain.PREPARED_COLUMNS) + _multiset(rest, domain.PREPARED_COLUMNS) == _multiset(
        prepared, domain.PREPARED_COLUMNS)
    ids = prepared.groupBy("_pos").count().filter("count > 1").count()
    assert ids == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_normalised_model_round_trips(spark, data_dir, folder):
    path = str(data_dir / folder)
    p80 = common.portion(spark, path, 80)
    assert _multiset(normalised.flatten_snowflake_job(spark, path), domain.PREPARED_COLUMNS) == _multiset(
        p80, domain.PREPARED_COLUMNS)
    missing = normalised.roundtrip_check(spark, path).collect()
    assert all(r.side == "missing" and r.category is None for r in missing)
    assert len(missing) == p80.filter(F.col("category").isNull()).count()
    assert normalised.reconcile_tables(spark, path).count() == 0
    assert all(r.ok for r in normalised.check_columns(spark, path).collect())
    counts = {r.table_name: r.row_count for r in normalised.normalize_accidents(spark, path).collect()}
    assert counts["accident"] == p80.count() and counts["country"] == 3 and len(counts) == 16
    fks = {(r.child_table, r.key_column): (r.null_keys, r.orphan_keys)
           for r in normalised.check_foreign_keys(spark, path).collect()}
    assert len(fks) == 14 and all(v == (0, 0) for v in fks.values())


@pytest.mark.parametrize("folder", FOLDERS)
def test_lookups_number_distinct_values_without_gaps(spark, data_dir, folder):
    path = str(data_dir / folder)
    p80 = common.portion(spark, path, 80).toPandas()
    flat = normalised.extract_flat_lookups(spark, path).toPandas()
    sources = {"vehicle_category": "category"}
    for lookup, group in flat.groupby("lookup"):
        col = sources.get(lookup, lookup)
        assert sorted(group["id"]) == list(range(1, len(group) + 1))
        assert set(group["name"]) == set(p80[col].dropna().astype(str))
        first = p80.dropna(subset=[col]).groupby(col)["_pos"].min().sort_values()
        assert list(group.sort_values("id")["name"]) == [str(v) for v in first.index]
    children = normalised.extract_child_lookups(spark, path).toPandas()
    forces = children[children.lookup == "local_authority"]
    want = p80[["local_authority", "police_force"]].drop_duplicates()
    assert len(forces) == len(want)
    dupes = {r.key_value for r in normalised.check_unique(spark, path).collect() if r.table_name == "local_authority"}
    assert dupes == set(want["local_authority"][want["local_authority"].duplicated()])


def test_encoded_keys_decode_to_the_rows(spark, data_dir):
    path = str(data_dir / "sf0.001")
    encoded = normalised.encode_foreign_keys(spark, path)
    assert encoded.count() == common.portion(spark, path, 80).count()
    assert encoded.filter(F.col("local_authority_fk").isNull() | F.col("accident_date_fk").isNull()).count() == 0


@pytest.mark.parametrize("folder", FOLDERS)
def test_star_keys_are_dense_and_facts_complete(spark, data_dir, folder):
    path = str(data_dir / folder)
    s = star.star_of(spark, path)
    for name, key in [("dim_conditions", "conditions_tk"), ("dim_location", "location_tk"), ("dim_road", "road_tk"),
                      ("dim_time", "time_tk"), ("dim_vehicle", "vehicle_tk"), ("fact_accident", "accidents_tk")]:
        keys = sorted(r[0] for r in s.tables[name].select(key).collect())
        assert keys == list(range(1, len(keys) + 1)), name
    fact = s.tables["fact_accident"]
    assert fact.count() == common.prepared(spark, path).count()
    assert fact.filter(F.greatest(*[F.col(c).isNull() for c in
                                    ["time_tk", "location_tk", "conditions_tk", "vehicle_tk", "road_tk"]])).count() == 0
    checks = {r.table_name: r for r in normalised.check_row_counts(spark, path).collect()}
    assert checks["fact_accident"].ok
    rules = normalised.check_column_rules(spark, path).collect()
    assert len(rules) == sum(len(t.columns) for t in NORMALISED) + sum(len(t.columns) for t in STAR)


def test_etl_loads_the_same_star_and_refuses_a_full_target(spark, data_dir):
    path = str(data_dir / "sf0.001")
    target = scratch_path(spark, "etl-test")
    report = warehouse.run_etl(spark, path, target=target).collect()
    assert [r.table_name for r in report] == ["dim_conditions", "dim_location", "dim_road", "dim_time",
                                              "dim_vehicle", "fact_accident"]
    built = star.star_of(spark, path)
    for r in report:
        loaded = spark.read.parquet(f"{target}/{r.table_name}")
        assert r.rows_written == loaded.count()
        assert _multiset(loaded, loaded.columns) == _multiset(built.tables[r.table_name], loaded.columns), r.table_name
    with pytest.raises(RuntimeError):
        warehouse.run_etl(spark, path, target=target)
    again = warehouse.run_etl(spark, path, target=target, overwrite=True).collect()
    assert [r.rows_written for r in again] == [r.rows_written for r in report]


def test_appending_a_batch_keeps_keys_and_is_idempotent(spark, data_dir):
    path = str(data_dir / "sf0.001")
    root = scratch_path(spark, "append-test")
    first = {r.table_name: r for r in warehouse.append_extract_to_star(spark, path, root=root).collect()}
    extract_rows = common.extract(spark, path).count()
    assert first["fact_accident"].rows_added == extract_rows
    before = star.star_of(spark, path)
    loc = spark.read.parquet(f"{root}/dim_location")
    kept = loc.join(before.tables["dim_location"], ["location_tk", "latitude", "longitude"], "inner").count()
    assert kept == before.tables["dim_location"].count()
    second = {r.table_name: r for r in warehouse.append_extract_to_star(spark, path, root=root).collect()}
    assert all(r.rows_added == 0 for r in second.values())
    integrated = {r.table_name: r.row_count for r in star.integrate_extract_feed(spark, path).collect()}
    assert {t: r.rows_after for t, r in first.items()} == integrated
    facts = spark.read.parquet(f"{root}/fact_accident")
    keys = sorted(r[0] for r in facts.select("accidents_tk").collect())
    assert keys == list(range(1, len(keys) + 1))


def test_stream_restarts_without_losing_or_repeating_rows(spark, data_dir):
    path = str(data_dir / "sf0.001")
    raw = spark.read.parquet(f"{path}/accident_reports.parquet")
    source = scratch_path(spark, "arrivals")
    state = scratch_path(spark, "stream-state")
    # The reports arrive as three files; the stream is run after each arrives, resuming each time.
    parts = raw.withColumn("_part", F.col("_metadata.row_index") % 3)
    from tarmac.streaming.reports import run_to_end, running_totals
    batch = common.cleaned(spark, path)
    for i in range(3):
        parts.filter(F.col("_part") == i).drop("_part").coalesce(1).write.parquet(f"{source}/part{i}.parquet")
        run_to_end(spark, source, raw.schema, state)
        # After each arrival the running totals equal the batch totals over the files so far.
        so_far = common.cleaning.clean_stages(
            spark.read.parquet(*[f"{source}/part{j}.parquet" for j in range(i + 1)]).withColumn(
                "_pos", F.monotonically_increasing_id())).conflicts_removed
        want = {r.police_force: (r.a, r.c) for r in so_far.groupBy("police_force").agg(
            F.count(F.lit(1)).alias("a"), F.sum("number_of_casualties").alias("c")).collect()}
        assert {r.police_force: (r.accidents, r.casualties) for r in running_totals(spark, state).collect()} == want
    from tarmac.plans.cleaning import enrich
    from tarmac.streaming.reports import cleaned_from_state
    got = enrich(cleaned_from_state(spark, state), common.catalog(spark, path))
    assert _multiset(got, domain.PREPARED_COLUMNS) == _multiset(common.prepared(spark, path), domain.PREPARED_COLUMNS)
    totals = {r.police_force: (r.accidents, r.casualties) for r in running_totals(spark, state).collect()}
    assert totals == {r.police_force: (r.a, r.c) for r in batch.groupBy("police_force").agg(
        F.count(F.lit(1)).alias("a"), F.sum("number_of_casualties").alias("c")).collect()}


def test_stream_jobs_equal_the_batch_results(spark, data_dir):
    path = str(data_dir / "odd")
    got = streams.stream_clean_reports(spark, path)
    assert _multiset(got, domain.PREPARED_COLUMNS) == _multiset(common.prepared(spark, path), domain.PREPARED_COLUMNS)
    totals = {r.police_force: (r.accidents, r.casualties) for r in streams.stream_casualties_by_force(spark, path).collect()}
    batch = common.cleaned(spark, path).groupBy("police_force").agg(F.count(F.lit(1)).alias("a"),
                                                                   F.sum("number_of_casualties").alias("c"))
    assert totals == {r.police_force: (r.a, r.c) for r in batch.collect()}


def test_csv_reader_handles_quotes_tabs_and_tokens(spark):
    from tarmac.sources.delimited import read_csv, write_csv
    # Made-up cells that stress quoting and null tokens.
    rows = [("a, \"b\"", 1), ("  spaced\t", 2), ("NA", 3), ("", 4), (None, 5), ("Pont-y-Glâs", None)]
    df = spark.createDataFrame(rows, "s string, n int")
    target = scratch_path(spark, "csv-test")
    write_csv(df, target)
    back = sorted((tuple(r) for r in read_csv(spark, target, "s string, n int", ["", "NA"]).collect()), key=repr)
    want = sorted([("a, \"b\"", 1), ("  spaced\t", 2), (None, 3), (None, 4), (None, 5), ("Pont-y-Glâs", None)], key=repr)
    assert back == want


def test_approximate_distinct_counts_are_close(spark, data_dir):
    path = str(data_dir / "sf0.01")
    exact = {r.column_name: r.distinct_values for r in profiling.distinct_counts(spark, path).collect()}
    approx = {r.column_name: r.estimate for r in profiling.approx_distinct_counts(spark, path).collect()}
    assert set(exact) == set(approx)
    for c, n in exact.items():
        assert abs(approx[c] - n) <= 0.06 * n + 1, c


def test_first_seen_ids_follow_stored_order(spark, data_dir):
    path = str(data_dir / "odd")
    raw = spark.read.parquet(f"{path}/accident_reports.parquet").select("weather_conditions").toPandas()
    raw["pos"] = range(1, len(raw) + 1)
    first = raw.dropna().groupby("weather_conditions")["pos"].min().sort_values()
    got = profiling.first_seen_ids(spark, path).orderBy("id").collect()
    assert [(r.value, r.first_position, r.id) for r in got] == [
        (v, int(p), i + 1) for i, (v, p) in enumerate(first.items())]


def test_prepare_writes_both_portions(spark, data_dir):
    path = str(data_dir / "sf0.001")
    out = scratch_path(spark, "prepared-test")
    rows = preparation.prepare_accidents(spark, path, out=out)
    from tarmac.sources.delimited import read_csv
    p80 = read_csv(spark, f"{out}/portion=80", domain.PREPARED_DDL, domain.NULL_TOKENS)
    p20 = read_csv(spark, f"{out}/portion=20", domain.PREPARED_DDL, domain.NULL_TOKENS)
    assert _multiset(p80, domain.PREPARED_COLUMNS) == _multiset(rows.filter("portion = 80"), domain.PREPARED_COLUMNS)
    assert _multiset(p20, domain.PREPARED_COLUMNS) == _multiset(rows.filter("portion = 20"), domain.PREPARED_COLUMNS)


def test_header_names_are_normalised(spark, data_dir):
    got = {r.raw_name: r.clean_name for r in profiling.normalize_headers(spark, str(data_dir / "sf0.001")).collect()}
    assert got["local_authority_district"] == "local_authority"
    assert all(v == k for k, v in got.items() if k != "local_authority_district")
    assert len(got) == 21


@pytest.mark.parametrize("folder", FOLDERS)
def test_column_rules_match_a_brute_force_count(spark, data_dir, folder):
    path = str(data_dir / folder)
    rules = {(r.table_name, r.column_name): (r.nulls, r.too_long)
             for r in normalised.check_column_rules(spark, path).collect()}
    tables = normalised.model_of(spark, path).tables
    authorities = tables["local_authority"].toPandas()
    assert rules[("local_authority", "name")] == (0, int((authorities["name"].str.len() > 75).sum()))
    vehicles = tables["vehicle_type"].toPandas()
    assert rules[("vehicle_type", "wheels")][0] == int(vehicles["wheels"].isna().sum())
    assert rules[("vehicle_type", "category_fk")] == (0, 0)
    location = star.star_of(spark, path).tables["dim_location"].toPandas()
    assert rules[("dim_location", "local_authority")] == (0, int((location["local_authority"].str.len() > 75).sum()))
    assert rules[("dim_location", "date_to")] == (0, 0)


def test_encoded_ids_decode_to_the_portion(spark, data_dir):
    path = str(data_dir / "odd")
    m = normalised.model_of(spark, path)
    encoded = normalised.encode_foreign_keys(spark, path)
    t = m.tables
    decoded = (encoded
               .join(t["accident_date"].withColumnRenamed("id", "accident_date_fk"), "accident_date_fk", "left")
               .join(t["day_of_week"].withColumnRenamed("id", "day_of_week_fk"), "day_of_week_fk", "left")
               .join(t["local_authority"].withColumnRenamed("id", "local_authority_fk")
                     .withColumnRenamed("name", "local_authority"), "local_authority_fk", "left")
               .join(t["light_conditions"].withColumnRenamed("id", "light_conditions_fk")
                     .withColumnRenamed("name", "light_conditions"), "light_conditions_fk", "left")
               .join(t["vehicle_type"].withColumnRenamed("id", "vehicle_type_fk")
                     .withColumnRenamed("name", "vehicle_type"), "vehicle_type_fk", "left"))
    cols = ["date", "day_of_week", "local_authority", "light_conditions", "vehicle_type", "latitude",
            "number_of_casualties"]
    p80 = common.portion(spark, path, 80).withColumnRenamed("accident_date", "date")
    assert _multiset(decoded, cols) == _multiset(p80, cols)


def test_a_stopped_append_resumes_without_duplicate_facts(spark, data_dir, monkeypatch):
    from tarmac.plans import star as star_plan
    path = str(data_dir / "odd")
    root = scratch_path(spark, "append-stop")
    real = star_plan.build_fact
    stopped = {"done": False}

    def failing_once(resolved, offset=0):
        if offset and not stopped["done"]:
            stopped["done"] = True
            raise RuntimeError("stopped while adding facts")
        return real(resolved, offset)

    monkeypatch.setattr(star_plan, "build_fact", failing_once)
    with pytest.raises(RuntimeError):
        warehouse.append_extract_to_star(spark, path, root=root)
    report = {r.table_name: r for r in warehouse.append_extract_to_star(spark, path, root=root).collect()}
    facts = spark.read.parquet(f"{root}/fact_accident")
    assert facts.count() == common.prepared(spark, path).count() + common.extract(spark, path).count()
    assert report["fact_accident"].rows_added == common.extract(spark, path).count()
    keys = sorted(r[0] for r in facts.select("accidents_tk").collect())
    assert keys == list(range(1, len(keys) + 1))
    integrated = {r.table_name: r.row_count for r in star.integrate_extract_feed(spark, path).collect()}
    assert {t: r.rows_after for t, r in report.items()} == integrated
