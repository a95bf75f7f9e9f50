"""Operators checked against brute-force versions on small frames the tests build."""

from __future__ import annotations

import collections
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tarmac.operators import profiling
from tarmac.operators.columns import drop_columns, normalized_headers
from tarmac.operators.dedupe import dedupe_by_key, distinct_rows
from tarmac.operators.joins import Edge, conflict_details, drop_conflicts, flatten_snowflake
from tarmac.operators.keys import dense_keys, first_seen_ids
from tarmac.operators.sampling import draw_exact, sample_size
from tarmac.operators.sets import merge_members


def test_sample_size_rounds_half_to_even():
    assert [sample_size(0.2, n) for n in (0, 1, 2, 3, 7, 12, 13, 297447)] == [0, 0, 0, 1, 1, 2, 3, 59489]


@pytest.mark.parametrize("rows", [0, 1, 7, 1000])
def test_exact_sample_has_exact_size_and_ignores_partitioning(spark, rows):
    df = spark.range(1, rows + 1).withColumnRenamed("id", "pos").withColumn("v", F.col("pos") % 3)
    a = draw_exact(df, 0.2, 1, "pos")
    b = draw_exact(df.repartition(5, "v"), 0.2, 1, "pos")
    drawn_a = sorted(r.pos for r in a.filter("drawn").collect())
    drawn_b = sorted(r.pos for r in b.filter("drawn").collect())
    assert len(drawn_a) == sample_size(0.2, rows)
    assert drawn_a == drawn_b
    assert a.count() == rows


def test_exact_sample_narrows_through_small_bands(spark):
    df = spark.range(1, 5001).withColumnRenamed("id", "pos")
    wide = sorted(r.pos for r in draw_exact(df, 0.3, 7, "pos").filter("drawn").collect())
    narrow = sorted(r.pos for r in draw_exact(df, 0.3, 7, "pos", band_rows=3).filter("drawn").collect())
    assert wide == narrow and len(wide) == 1500


def test_dense_keys_match_a_global_row_number(spark):
    random.seed(3)
    rows = [(random.choice(["b", "a", None, "c"]), random.randint(0, 40), i) for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, v int, i long")
    for within in ([], ["g"]):
        got = dense_keys(df, ["v", "i"], key="k", within=within, partitions=7)
        w = Window.partitionBy(*within).orderBy("v", "i") if within else Window.orderBy("v", "i")
        ref = df.withColumn("k2", F.row_number().over(w)).select("i", "k2")
        joined = got.join(ref, "i")
        assert joined.count() == 3000
        assert joined.filter(F.col("k") != F.col("k2")).count() == 0


def test_first_seen_ids_follow_first_position(spark):
    rows = [(1, "Fog"), (2, None), (3, "Fine"), (4, "Fog"), (5, "Rain"), (6, "Fine")]
    df = spark.createDataFrame(rows, "pos long, w string")
    got = {r.w: (r.first_position, r.id) for r in first_seen_ids(df, "w", "pos").collect()}
    assert got == {"Fog": (1, 1), "Fine": (3, 2), "Rain": (5, 3)}


def test_distinct_rows_keeps_the_first_position(spark):
    df = spark.createDataFrame([(1, "a", None), (2, "a", None), (3, "b", 1), (4, "a", 1)], "pos long, x string, y int")
    got = sorted((tuple(r) for r in distinct_rows(df, ["x", "y"], keep_first="pos").collect()), key=repr)
    assert got == sorted([("a", None, 1), ("a", 1, 4), ("b", 1, 3)], key=repr)


def test_dedupe_by_key_takes_one_whole_smallest_tuple(spark):
    df = spark.createDataFrame([(1, "b", "x"), (1, "a", "z"), (1, "a", "y"), (2, "c", "c")], "k int, a string, b string")
    got = sorted(tuple(r) for r in dedupe_by_key(df, ["k"], ["a", "b"]).collect())
    assert got == [(1, "a", "y"), (2, "c", "c")]


def test_merge_members_prefers_the_first_source(spark):
    first = spark.createDataFrame([(1, "Urban"), (2, "Rural")], "k int, a string")
    second = spark.createDataFrame([(1, "Rural"), (3, "Urban"), (3, "Rural")], "k int, a string")
    got = sorted(tuple(r) for r in merge_members([("one", first), ("two", second)], ["k"], ["a"]).collect())
    assert got == [(1, "Urban", "one"), (2, "Rural", "one"), (3, "Rural", "two")]


def test_conflicts_remove_every_row_at_the_key(spark):
    rows = [(1.0, 1.0, "Urban"), (1.0, 1.0, "Urban"), (1.0, 1.0, "Rural"), (2.0, 2.0, "Urban"), (2.0, 2.0, None),
            (None, 3.0, "Urban"), (None, 3.0, "Rural")]
    df = spark.createDataFrame(rows, "lat double, lon double, area string")
    kept = sorted(((r.lat, r.area) for r in drop_conflicts(df, ["lat", "lon"], ["area"]).collect()
                   if r.lat is not None), key=repr)
    assert kept == sorted([(2.0, None), (2.0, "Urban")], key=repr)
    details = [tuple(r) for r in conflict_details(df, ["lat", "lon"], ["area"]).collect()]
    assert details == [(1.0, 1.0, "Rural"), (1.0, 1.0, "Urban")]


def test_flatten_keeps_orphans_on_left_joins_and_drops_them_on_inner(spark):
    child = spark.createDataFrame([(1, 10), (2, 20), (3, None), (4, 99)], "id int, p int")
    parent = spark.createDataFrame([(10, "ten", 100), (20, "twenty", None)], "id int, name string, g int")
    grand = spark.createDataFrame([(100, "hundred")], "id int, name string")
    edges = [Edge("p", parent, {"name": "pname", "g": "_g"}), Edge("_g", grand, {"name": "gname"})]
    left = sorted(tuple(r) for r in flatten_snowflake(child, edges).select("id", "pname", "gname").collect())
    assert left == [(1, "ten", "hundred"), (2, "twenty", None), (3, None, None), (4, None, None)]
    inner = [tuple(r) for r in flatten_snowflake(child, edges, "inner").select("id", "pname", "gname").collect()]
    assert inner == [(1, "ten", "hundred")]


def test_profiles_match_pandas(spark):
    # Made-up rows with nulls, repeats, sentinels and case variants.
    rows = [("a", 1, 1.5), ("a", 1, 1.5), ("A", None, -0.000512), (None, 2, None),
            ("Data missing or out of range", 2, 3.0), ("data missing", 3, 3.0)]
    df = spark.createDataFrame(rows, "s string, n int, x double")
    pdf = df.toPandas()
    nulls = {r.column_name: r.null_cells for r in profiling.null_counts(df).collect()}
    assert nulls == {c: int(pdf[c].isna().sum()) for c in pdf.columns}
    distinct = {r.column_name: r.distinct_values for r in profiling.distinct_counts(df).collect()}
    assert distinct == {c: int(pdf[c].nunique()) for c in pdf.columns}
    sentinels = {r.column_name: r.sentinel_cells for r in profiling.sentinel_counts(df, "Data missing").collect()}
    assert sentinels == {"s": 1}
    assert profiling.duplicate_count(df).first()["surplus"] == 1
    assert profiling.distinct_key_count(df, ["n", "x"]).first()["pairs"] == 5


def test_top_values_match_a_brute_force_ranking(spark):
    random.seed(5)
    rows = [(random.choice("abcdefghij"), random.randint(0, 300)) for _ in range(4000)]
    df = spark.createDataFrame(rows, "c string, n int")
    k = 7
    got = [(r.column_name, r.rank, r.value, r.rows) for r in profiling.top_values(df, k, buckets=4).collect()]
    want = []
    for col, idx in (("c", 0), ("n", 1)):
        counts = collections.Counter(str(r[idx]) for r in rows)
        ranked = sorted(counts.items(), key=lambda kv: (-kv[1], kv[0]))[:k]
        want += [(col, i + 1, v, n) for i, (v, n) in enumerate(ranked)]
    assert sorted(got) == sorted(want)


def test_header_normalisation_rejects_collisions():
    assert normalized_headers(["Accident Date", "Local_Authority_(District)"], {"local_authority_(district)": "x"}) == [
        ("Accident Date", "accident_date"), ("Local_Authority_(District)", "x")]
    with pytest.raises(ValueError):
        normalized_headers(["A b", "a_b"])


def test_dropping_unknown_columns_is_an_error(spark):
    df = spark.createDataFrame([(1,)], "a int")
    with pytest.raises(ValueError):
        drop_columns(df, ["b"])


def test_strict_date_parsing_raises_on_bad_text(spark):
    from tarmac.functions import parse_date_strict
    df = spark.createDataFrame([("1/5/2021",), ("soon",)], "d string")
    with pytest.raises(Exception):
        df.select(parse_date_strict("d")).collect()
    assert df.limit(1).select(parse_date_strict("d")).first()[0].isoformat() == "2021-01-05"


def test_release_removes_only_the_runs_own_folders(spark, tmp_path):
    from tarmac.jobs.common import release
    from tarmac.session import materialise, release_scratch, scratch_path
    keep = tmp_path / "keep"
    keep.mkdir()
    made = materialise(spark.range(3), "release-test")
    path = made.inputFiles()[0].rsplit("/", 1)[0]
    removed = release(spark)
    assert any(path.endswith(p.rsplit("/", 1)[-1]) for p in removed)
    assert keep.exists()
    assert release_scratch(spark) == []
    assert scratch_path(spark, "x")


def test_projection_casts_and_dependency_violations(spark):
    from tarmac.operators.columns import cast_columns, project_columns
    from tarmac.operators.profiling import dependency_violations, grouped_distinct_counts
    df = spark.createDataFrame([("1", "a"), ("x", "b"), (None, "c")], "n string, s string")
    assert [r.n for r in cast_columns(df, {"n": "int"}).collect()] == [1, None, None]
    assert project_columns(df, {"s": "label", "n": "number"}).columns == ["label", "number"]
    rows = spark.createDataFrame([(1, "Urban", "A"), (1, "Rural", "A"), (2, "Urban", "B"), (2, None, "B"),
                                  (None, "Urban", "C")], "k int, area string, force string")
    counts = grouped_distinct_counts(rows, ["k"], ["area", "force"])
    assert sorted(tuple(r) for r in counts.collect()) == [(1, 2, 1), (2, 1, 1)]
    assert [r.k for r in dependency_violations(counts, ["n_area", "n_force"]).collect()] == [1]


def test_catalog_tables_follow_the_declared_model(spark):
    from tarmac.plans.model import STAR, load_order
    from tarmac.sources.warehouse import create_catalog_tables, drop_catalog_tables
    spark.sql("CREATE DATABASE IF NOT EXISTS model_test")
    created = create_catalog_tables(spark, STAR, "model_test")
    assert sorted(created) == sorted(t.name for t in STAR)
    fact = spark.table("model_test.fact_accident")
    assert fact.columns == [c.name for c in STAR[-1].columns] and fact.count() == 0
    assert create_catalog_tables(spark, STAR, "model_test") == []
    assert load_order(STAR)[-1] == "fact_accident"
    drop_catalog_tables(spark, STAR, "model_test")
    assert not spark.catalog.tableExists("model_test.dim_time")


def test_replicate_spreads_large_counts(spark):
    from tarmac.operators.sets import replicate
    df = spark.createDataFrame([("a", 7), ("b", 0), ("c", 2)], "v string, n long")
    got = collections.Counter(r.v for r in replicate(df, "n", chunk=3).collect())
    assert got == collections.Counter({"a": 7, "c": 2})


def test_stored_positions_span_several_files(spark):
    from tarmac.operators.keys import with_stored_position
    from tarmac.session import scratch_path
    target = scratch_path(spark, "positions")
    spark.range(0, 10, 1, 3).withColumn("v", F.col("id") * 10).write.parquet(target)
    df = spark.read.parquet(target)
    assert len(df.inputFiles()) == 3
    where = spark.read.parquet(target).select("v", F.col("_metadata.file_path").alias("f"),
                                              F.col("_metadata.row_index").alias("r"))
    rows = with_stored_position(df, "pos").join(where, "v").collect()
    assert sorted(r.pos for r in rows) == list(range(1, 11))
    by_file = sorted(rows, key=lambda r: (r.f, r.r))
    assert [r.pos for r in by_file] == list(range(1, 11))


def test_broadcasts_only_under_both_bounds(spark, monkeypatch):
    from tarmac.operators import joins
    small = spark.range(10).selectExpr("id", "cast(id as string) s")

    def hinted(df):
        return "broadcast" in df._jdf.queryExecution().analyzed().toString().lower()

    assert not hinted(joins.broadcast_if_small(small))  # no count proves it small
    joins.note_row_bound(small, 10)
    assert hinted(joins.broadcast_if_small(small))
    assert not hinted(joins.broadcast_if_small(small, max_rows=5))
    monkeypatch.setattr(joins, "BROADCAST_BYTE_LIMIT", 100)
    assert not hinted(joins.broadcast_if_small(small))
    bounded = joins.note_row_bound(spark.range(3), 3)
    monkeypatch.setattr(joins, "BROADCAST_BYTE_LIMIT", 256 * 1024 * 1024)
    assert hinted(joins.broadcast_if_small(bounded))
