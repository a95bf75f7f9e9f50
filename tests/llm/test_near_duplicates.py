"""Near-duplicate groups equal those of an exhaustive comparison."""

from __future__ import annotations

import re

import numpy as np
from made_up_texts import DDL, ODD_TEXTS, documents, text, words

from tarmac.llm.graph import connected_components
from tarmac.llm.near_duplicates import COORDINATES, near_duplicate_groups, similarity_sketch
from tarmac.llm.words import mix


def shingles(value: str | None) -> frozenset:
    found = [w for w in re.split(r"[\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), value or "")) if w]
    return frozenset(tuple(found[k:k + 5]) for k in range(max(1, len(found) - 4))) if found else frozenset()


def exhaustive_groups(texts: list[str | None], percent: int = 75) -> list[int]:
    sets, root = [shingles(t) for t in texts], list(range(len(texts)))

    def find(k: int) -> int:
        while root[k] != k:
            k = root[k]
        return k

    for a in range(len(sets)):
        for b in range(a):
            shared = len(sets[a] & sets[b])
            if sets[a] and sets[b] and 100 * shared >= percent * (len(sets[a]) + len(sets[b]) - shared):
                low, high = sorted((find(a), find(b)))
                root[high] = low
    return [find(k) for k in range(len(texts))]


def edited(base: list[str], changes: int, seed: int) -> str:
    rng = np.random.default_rng(seed)
    out = list(base)
    for place in rng.choice(len(out), changes, replace=False):
        out[place] = f"edit{seed}x{place}"
    return " ".join(out)


def test_groups_equal_the_exhaustive_ones(spark):
    base = words(150, 1)
    # Copies with few to many edits: many pairs lie near the threshold and only some reach the group.
    texts = [edited(base, k % 12, k) for k in range(1, 70)] + [" ".join(base)] * 3 + [text(80, k) for k in range(100, 120)]
    texts += [texts[0].upper(), *ODD_TEXTS]
    got = {r.doc_id: r for r in near_duplicate_groups(documents(spark, texts)).collect()}
    want = exhaustive_groups(texts)
    assert [got[k].component_id for k in range(len(texts))] == want
    assert [got[k].n_shingles for k in range(len(texts))] == [len(shingles(t)) for t in texts]
    assert all(r.kept == (r.doc_id == r.component_id) for r in got.values())


def test_repeated_and_missing_ids_and_empty_tables(spark):
    rows = [(1, text(20, 1)), (1, text(20, 1)), (None, text(20, 1)), (2, text(20, 2))]
    got = sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in near_duplicate_groups(documents(spark, rows)).collect())
    assert got == [(0, 0, True), (1, 1, True), (1, 1, True), (2, 2, True)]
    assert near_duplicate_groups(spark.createDataFrame([], DDL)).collect() == []


def test_extra_columns_with_clashing_names_are_ignored(spark):
    docs = documents(spark, [text(20, 1)] * 2).withColumnsRenamed({"source": "bands", "lang": "component_id", "n_chars": "kept"})
    assert {r.component_id for r in near_duplicate_groups(docs).collect()} == {0}


def test_sketches_fill_and_estimate_similarity():
    assert len(similarity_sketch(np.array([7], dtype=np.uint64))) == COORDINATES
    values = mix(np.arange(3000, dtype=np.uint64))
    a, b = similarity_sketch(values[:2000]), similarity_sketch(values[500:2500])
    assert abs((a == b).mean() - 0.6) < 0.15
    assert (similarity_sketch(values[:1]) != 0xFFFFFFFFFFFFFFFF).all()


def test_components_of_a_long_path_and_a_star(spark):
    edges = [(k, k + 1) for k in range(100, 140)] + [(7, k) for k in range(200, 260)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {**{k: 100 for k in range(100, 141)}, **{k: 7 for k in [7, *range(200, 260)]}}
