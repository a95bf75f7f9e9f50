"""Every corpus operator against a plain version of itself, on small texts and odd ones."""

from __future__ import annotations

import collections
import hashlib
import os
import re
import zlib
from pathlib import Path

import numpy as np
import pytest
from made_up_texts import DDL, ODD_TEXTS, documents, text, words
from pyspark.sql import functions as F

import corpus_pipeline
from tarmac.llm import common_lines, fingerprints, queries
from tarmac.llm.cross_entropy import score_documents, train_bigram_models
from tarmac.llm.decontamination import find_benchmark_passages, greedy_tiles
from tarmac.llm.language_id import identify_languages, train_language_model
from tarmac.llm.secrets import RandomStrings, scan_secrets
from tarmac.llm.source_mix import draw_mix, plan_mix, planned_documents, split_quotas, target_words, word_count
from tarmac.llm.token_files import read_token_files, write_token_files
from tarmac.llm.wavelet import WaveletFile, pack
from tarmac.session import materialise, scratch_path

VOCABULARIES = Path(os.environ.get("TOKENIZER_DIR", "/nonexistent"))
needs_vocabularies = pytest.mark.skipif(not VOCABULARIES.exists(), reason="TOKENIZER_DIR names no folder")
digest = lambda value: hashlib.sha256(value.encode()).hexdigest()


@pytest.fixture
def empty(spark):
    return spark.createDataFrame([], DDL)


# Lines

@pytest.mark.parametrize("keep_first", [False, True])
def test_common_lines_go(spark, keep_first):
    texts = [f"All rights kept\n{text(4, k)}\n\n  all RIGHTS kept \nrare {k % 4}" for k in range(12)] + ODD_TEXTS
    keys = [[re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(common_lines.WHITE_SPACE)) for line in (t or "").split("\n")] for t in texts]
    # Two rows with the same id and text are one document; here every id is its own.
    seen = collections.Counter(key for lines in keys for key in set(lines) if key)
    first = {}
    for k, lines in enumerate(keys):
        for line, key in enumerate(lines):
            first.setdefault(key, (k, line))
    kept = ["\n".join(line for at, (line, key) in enumerate(zip((t or "").split("\n"), keys[k]))
                      if seen[key] < 10 or keep_first and first[key] == (k, at)) for k, t in enumerate(texts)]
    found = common_lines.with_keep_bitmaps(documents(spark, texts), keep_first=keep_first)
    got = {r.doc_id: r.kept for r in found.select("doc_id", common_lines.kept_text(F.col("text"), F.col("keep_bitmap")).alias("kept")).collect()}
    assert [got[k] for k in range(len(texts))] == kept


def test_lines_of_long_documents_and_rows_without_id(spark, empty):
    long = "\n".join("common" if k % 70 == 0 else f"line {k}" for k in range(300))
    rows = [(None, long), *((k, long.replace("line", f"line{k}")) for k in range(11))]
    got = common_lines.with_keep_bitmaps(documents(spark, rows).withColumnRenamed("lang", "n_dropped")).collect()
    assert [r.n_dropped for r in got] == [5] * 12
    assert common_lines.with_keep_bitmaps(empty).collect() == []


def test_a_common_line_fills_several_sorted_ranges(spark):
    texts = documents(spark, [f"common\nrare {k}\ncommon" for k in range(4000)]).withColumn("_text_hash", F.xxhash64("text"))
    lines = common_lines.sorted_lines(texts.repartition(8))
    plan = lines._jdf.queryExecution().executedPlan().toString()
    assert plan.index("Window") < plan.index("Sort [key") < plan.index("rangepartitioning(key") and plan.count("Exchange range") == 1
    assert "hashpartitioning(key" not in plan
    # Small ranges would be joined again, so they are looked at as a bigger table would have them.
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        places = lines.groupBy("key").agg(F.count_distinct("range").alias("ranges"), F.count("*").alias("n"), F.count_if("is_first").alias("documents"))
        top = places.orderBy(F.desc("n")).first()
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert top.ranges > 1 and (top.n, top.documents) == (8000, 4000)


# Fingerprints

def test_fingerprints_ignore_order_and_add_up(spark):
    a, b = "One here. Two there.\nThree", "Four. Five\nSix"
    row = spark.createDataFrame([(a, b, f"{b}\n{a}", "Three\nTwo there. One here.")], "a string, b string, both string, turned string").select(
        *[fingerprints.fingerprint(F.col(c)).alias(c) for c in ("a", "b", "both", "turned")])
    row = row.withColumn("sum", fingerprints.add_fingerprints(F.col("a"), F.col("b")))
    got = row.withColumn("rest", fingerprints.subtract_fingerprints(F.col("sum"), F.col("b"))).first()
    assert got["sum"] == got["both"] and got["rest"] == got["a"] != got["b"] and got["turned"] == got["a"]


def test_the_next_text_follows_in_id_order(spark, empty):
    rows = [(k * 7 % 31, text(12, k)) for k in range(31)] + [(10**12, "last"), (None, None)]
    got = fingerprints.with_next_text(documents(spark, rows), rows_per_range=4).collect()
    order = sorted(rows, key=lambda r: -1 if r[0] is None else r[0])
    want = {name: order[(k + 1) % len(order)][1] or "" for k, (name, _) in enumerate(order)}
    assert {r.doc_id: r.next_text for r in got} == want
    assert fingerprints.with_next_text(empty).collect() == []


def test_edits_look_nearer_than_other_texts(spark):
    base = ". ".join(text(6, k) for k in range(40))
    other = ". ".join(text(6, k) for k in range(50, 90))
    prints = [fingerprints.fingerprint(F.lit(t)) for t in (base, base[:len(base) * 3 // 4] + other[:200], other)]
    near, far, same = spark.range(1).select(fingerprints.likeness(prints[0], prints[1]), fingerprints.likeness(prints[0], prints[2]),
                                            fingerprints.likeness(prints[0], prints[0])).first()
    assert same == 1.0 and 0.5 < near < 1 and far < 0.4


# Passages


# Benchmark items

def test_tiles_are_the_longest_matches_first():
    rng = np.random.default_rng(1)
    item = rng.integers(1, 1 << 60, 30).astype(np.uint64)
    document = np.concatenate((item[18:30], item[:5], item[5:18], item[:4]))
    assert sorted(greedy_tiles(document, item)) == [(0, 18, 12), (12, 0, 18)]


def test_cut_up_items_are_found(spark, empty):
    item, other = words(40, 1), words(40, 2)
    benchmark = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(other)), (3, None), (3, ""), (4, "two words")], "item_id long, text string")
    texts = [" ".join([*words(20, 3), *item[20:], *words(9, 4), *item[:20]]).upper() + "!!", " ".join(item[:20] + words(50, 5)), "two words",
             text(100, 6), *ODD_TEXTS]
    got = {(r.doc_id, r.item_id): r.n_covered for r in find_benchmark_passages(documents(spark, texts), benchmark).collect()}
    assert got == {(0, 1): 40, (2, 4): 2}
    assert find_benchmark_passages(empty, benchmark).collect() == []
    assert find_benchmark_passages(documents(spark, texts), benchmark.limit(0)).collect() == []


# Secrets (all made up for the test)

@needs_vocabularies
def test_secrets_are_found_in_whole_texts(spark, empty):
    unknown = "q7Zt0Lx9Vb2Kw8Rj4Hs6Pd1"
    texts = ['🎈 API_KEY = "abc123"', "token=ab password=token:abcdef", "AKIA" + "Q" * 16 + " AKIAQ", "f" * 24 + " " + "e" * 23,
             f"see {unknown} here", "id 123e4567-e89b-12d3-a456-426614174000 and " + "AB" * 20, "some_long_identifier_with_words", *ODD_TEXTS]
    got = {r.doc_id: r for r in scan_secrets(documents(spark, texts), (VOCABULARIES / "byte_bpe_50k.tiktoken").read_bytes()).collect()}
    assert [got[k].spans for k in range(7)] == ["assign:2:19", "", "access:0:20", "hex:0:24", "random:4:27", "", ""]
    assert (got[0].n_assign, got[2].n_access, got[3].n_hex) == (1, 1, 1)
    assert got[0].base_sha256 == digest("assign:2:19") and got[4].base_sha256 == digest("")
    assert scan_secrets(empty, (VOCABULARIES / "byte_bpe_50k.tiktoken").read_bytes()).collect() == []


@needs_vocabularies
def test_random_letters_are_secrets_and_identifiers_are_not():
    find = RandomStrings((VOCABULARIES / "byte_bpe_50k.tiktoken").read_bytes(), 2.0).find
    assert find("key QZXWK-PLMRT-VBNHJ-KDFGS", []) == [(4, 3, 27)]
    for name in ("some_long_identifier_with_words", "MAX_CONNECTION_RETRY_COUNT", "src/main/resources/config", "2024-01-02-2025-03-04"):
        assert find(name, []) == []


# Token files

def test_wavelet_files_answer_like_the_ids():
    ids = np.random.default_rng(2).integers(0, 90, 150_000).astype(np.uint32)
    file = WaveletFile(pack(ids, np.array([3, 4]), np.array([100_000, 50_000])))
    assert (file.ids() == ids).all() and list(file.doc_ids) == [3, 4]
    assert [file.access(k) for k in (0, 65_535, 65_536, 149_999)] == [ids[k] for k in (0, 65_535, 65_536, 149_999)]
    places = np.flatnonzero(ids == 17)
    assert file.count(17) == len(places) and file.count(17, 500, 90_000) == ((places >= 500) & (places < 90_000)).sum()
    assert [file.occurrence(17, k) for k in (0, 700, len(places) - 1)] == [places[k] for k in (0, 700, -1)]
    assert file.count(200) == 0
    assert WaveletFile(pack(ids[:0], np.array([]), np.array([]))).ids().size == 0


@needs_vocabularies
def test_token_files_hold_the_ids_of_whole_texts(spark, empty):
    from tokenizers import Tokenizer
    definition = (VOCABULARIES / "byte_bpe_50k.json").read_text()
    tokenizer = Tokenizer.from_str(definition)
    texts = [f"It's {text(40, k)}, isn't  it?\n ok" for k in range(40)] + [" lead", "trail ", "<|endoftext|> a <|endoftext|>", *ODD_TEXTS]
    path = scratch_path(spark, "tokens")
    write_token_files(documents(spark, texts).repartition(3), definition, path, shard_tokens=500)
    at, want = 0, []
    for k, value in enumerate(texts):
        ids = np.array(tokenizer.encode(value or "", add_special_tokens=False).ids + [0], dtype="<u4")
        want.append((k, at, len(ids), zlib.crc32(ids.tobytes())))
        at += len(ids)
    assert sorted(map(tuple, read_token_files(spark, path).collect())) == want
    none = scratch_path(spark, "tokens")
    write_token_files(empty, definition, none)
    assert read_token_files(spark, none).collect() == []


@needs_vocabularies
def test_token_files_keep_the_order_of_the_mix(spark):
    docs = documents(spark, [text(30, k) for k in range(60)])
    mix = materialise(corpus_pipeline.mix_to_target_weights(spark, docs, ""))
    got = corpus_pipeline.write_tokens(spark, mix, "").orderBy("start").collect()
    want = [r.doc_id for r in mix.orderBy("_shard", "_turn").collect()]
    assert [r.doc_id for r in got] == want != sorted(want)


# Languages

def test_languages_are_told_apart_and_odd_texts_rejected(spark, empty):
    # Two invented languages with letters in common.
    def speech(syllables: str, seed: int, n: int) -> str:
        rng = np.random.default_rng(seed)
        parts = syllables.split()
        return " ".join("".join(rng.choice(parts, 3)) for _ in range(n))
    rows = [(k, speech("ka to mi né", k, 40) if k % 2 else speech("kra sto mil end", k, 40), "x", "a" if k % 2 else "b", 0) for k in range(300)]
    docs = spark.createDataFrame(rows, DDL)
    model = train_language_model(docs.where("doc_id < 200"))
    new = {r.doc_id: r for r in identify_languages(docs.where("doc_id >= 200").withColumn("score", F.lit("clash")), model).collect()}
    assert all(r.lang_pred == r.lang and 0 <= r.score <= 1 and not r.rejected for r in new.values()) and len(new) == 100
    odd = identify_languages(documents(spark, [None, "", "123 !?"]), model).collect()
    assert [(r.lang_pred, r.score, r.rejected) for r in odd] == [("und", 0.0, True)] * 3
    assert len(identify_languages(documents(spark, ODD_TEXTS), model).collect()) == len(ODD_TEXTS)
    assert train_language_model(empty) is None and identify_languages(empty, None).collect() == []


# Mixing

def test_targets_share_the_total_up_to_the_limit():
    assert target_words([100, 100, 100], (5, 2, 1), 3) == [187.5, 75.0, 37.5]
    targets = target_words([10, 500, 490, 0], (5, 2, 1, 5), 3)
    assert targets[0] == 30 and targets[3] == 0 and abs(sum(targets) - 1000) < 1e-6 and targets[1] == 2 * targets[2]


def test_the_tree_deals_out_exactly_all_blocks():
    quotas = np.array([1000, 30, 0, 7])
    leaves = list(split_quotas(quotas, 13, 0, np.zeros(4, dtype=np.int64), 5))
    assert (sum(q for *_, q, _ in leaves) == quotas).all() and [n[0] for n in leaves] == list(range(13))
    parts = [leaf for node in split_quotas(quotas, 13, 0, np.zeros(4, dtype=np.int64), 5, leaf=4)
             for leaf in split_quotas(node[2], node[1], node[0], node[3], 5)]
    assert all((a[2] == b[2]).all() and (a[3] == b[3]).all() for a, b in zip(leaves, parts))
    assert max(q.sum() for *_, q, _ in leaves) - min(q.sum() for *_, q, _ in leaves) <= 1


def test_a_mix_meets_its_targets_and_repeats_itself(spark, empty):
    texts = [text(20 + k % 50, k) for k in range(900)] + ODD_TEXTS[:6]
    docs = documents(spark, texts).withColumn("source", F.expr("CASE WHEN doc_id % 4 < 3 THEN 'big' WHEN doc_id % 8 = 3 THEN 'small' END"))
    docs = docs.withColumn("size", word_count(F.col("text")))
    plan = plan_mix(docs, block_words=500, shard_words=4000)
    mix = draw_mix(docs, plan)
    taken = {r.source: r.words for r in mix.groupBy("source").agg(F.sum("size").alias("words")).collect()}
    assert plan.sources == ["big", "small", None] and plan.shards > 5
    assert all(abs(taken[s] - t) < 80 for s, t in zip(plan.sources, plan.targets))
    assert mix.groupBy("doc_id").count().agg(F.max("count")).first()[0] <= 3
    assert mix.count() == planned_documents(docs, plan).agg(F.sum("copies")).first()[0]
    assert mix.exceptAll(draw_mix(docs.repartition(5), plan_mix(docs.repartition(3), block_words=500, shard_words=4000))).isEmpty()
    sized = empty.withColumn("size", word_count(F.col("text")))
    assert draw_mix(sized, plan_mix(sized)).collect() == []


# Language models

def test_texts_like_the_target_score_lower(spark, empty):
    good, bad = words(30, 1), words(30, 2)
    texts = [" ".join(np.random.default_rng(k).choice(good if k % 3 == 0 else bad, 50)) for k in range(120)] + ODD_TEXTS
    docs = documents(spark, texts)
    models = train_bigram_models(docs.withColumn("is_target", F.expr("doc_id % 3 = 0 AND doc_id < 60")), vocabulary=40)
    assert np.allclose(np.exp(-models.target.astype(float)).sum(axis=1), 1) and np.allclose(np.exp(-models.background.astype(float)).sum(axis=1), 1)
    got = {r.doc_id: r for r in score_documents(docs, models).collect()}
    assert max(got[k].difference for k in range(60, 120, 3)) < min(got[k].difference for k in range(61, 120, 3))
    assert got[120].difference is None and got[120].n_words == 0 and len(got) == len(texts)
    assert score_documents(empty, train_bigram_models(empty.withColumn("is_target", F.lit(True)))).collect() == []


def test_losses_equal_those_of_a_plain_model(spark):
    texts = ["a b a c", "a b rare", "b a rare odd", "a a b b", "once", "", None]
    target, prior, frequent = {0, 1}, 50.0, ["a", "b"]
    streams = [["<end>", *(w if w in frequent else "<other>" for w in (t or "").split()), "<end>"] for t in texts]
    entries = ["<other>", "<end>", *frequent]

    def bigrams(chosen, scale=1.0):
        counts = collections.Counter(pair for k in chosen if len(streams[k]) > 2 for pair in zip(streams[k], streams[k][1:]))
        return {(a, b): counts[a, b] * scale for a in entries for b in entries}

    everything = bigrams(range(len(texts)))
    chosen = bigrams(target)
    models = [chosen, bigrams(range(len(texts)), sum(chosen.values()) / sum(everything.values()))]
    others = [collections.Counter(w for k in part for w in (texts[k] or "").split() if w not in frequent) for part in (target, range(len(texts)))]

    def loss(counts, k, is_target):
        total, sums = sum(counts.values()), 0.0
        for a, b in zip(streams[k], streams[k][1:]):
            single = (sum(counts[x, b] for x in entries) + 0.5) / (total + 0.5 * len(entries))
            sums -= np.log((counts[a, b] + prior * single) / (sum(counts[a, x] for x in entries) + prior))
        for w in (texts[k] or "").split():
            if w not in frequent:
                share = others[1][w] / others[1].total()
                sums -= np.log((others[0][w] + prior * share) / (others[0].total() + prior) if is_target else share)
        return sums / (len(streams[k]) - 1)

    docs = documents(spark, texts)
    trained = train_bigram_models(docs.withColumn("is_target", F.expr("doc_id < 2")), vocabulary=2)
    for r in score_documents(docs, trained).collect():
        if r.n_words:
            assert np.allclose([r.target_loss, r.background_loss], [loss(models[0], r.doc_id, True), loss(models[1], r.doc_id, False)], atol=1e-5)


# Jobs

@needs_vocabularies
def test_jobs_return_every_document(spark, data_dir):
    folder = str(data_dir / "sf0.001")
    n = spark.read.parquet(f"{folder}/documents.parquet").count()
    for job in (queries.secret_scan, queries.token_files, queries.document_languages, queries.source_mix, queries.edited_fingerprints,
                queries.near_duplicates, queries.common_line_removal, queries.quality_scores):
        assert job(spark, folder).select("doc_id").distinct().count() == n, job.__name__
