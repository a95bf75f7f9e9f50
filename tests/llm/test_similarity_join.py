"""The prefix join finds the same components as an exhaustive comparison."""

from __future__ import annotations

import numpy as np
from made_up_texts import DDL, ODD_TEXTS, documents, text, words
from test_near_duplicates import edited, exhaustive_groups, shingles

from tarmac.llm.similarity_join import join_similar_documents, least_common, prefix_length


def test_components_equal_the_exhaustive_ones(spark):
    base = words(150, 1)
    passage = text(60, 2)
    # Copies with few to many edits, so that many pairs lie near the threshold, in a group and without one; texts
    # that share a passage but no more; prefixes of one text, whose sets differ in size.
    texts = [edited(base, k % 9, k) for k in range(1, 70)] + [" ".join(base)] * 3
    texts += [edited(words(100, 50 + k // 4), k % 4 * 2, k) for k in range(40)]
    texts += [f"{text(20 + k, 200 + k)} {passage}" for k in range(40)] + [" ".join(base[:k]) for k in range(4, 150, 7)]
    texts += [texts[0].upper(), *ODD_TEXTS]
    got = {r.doc_id: r for r in join_similar_documents(documents(spark, texts)).collect()}
    assert [got[k].component_id for k in range(len(texts))] == exhaustive_groups(texts, 80)
    assert [got[k].n_shingles for k in range(len(texts))] == [len(shingles(t)) for t in texts]


def test_repeated_and_missing_ids_and_empty_tables(spark):
    rows = [(1, text(20, 1)), (1, text(20, 1)), (None, text(20, 1)), (2, text(20, 2)), (3, None)]
    got = sorted((r.doc_id or 0, r.component_id or 0, r.n_shingles) for r in join_similar_documents(documents(spark, rows)).collect())
    assert got == [(0, 0, 16), (1, 1, 16), (1, 1, 16), (2, 2, 16), (3, 3, 0)]
    assert join_similar_documents(spark.createDataFrame([], DDL)).collect() == []


def test_extra_columns_with_clashing_names_are_ignored(spark):
    docs = documents(spark, [text(20, 1)] * 2).withColumnsRenamed({"source": "shingle", "lang": "component_id", "n_chars": "n_shingles"})
    assert {r.component_id for r in join_similar_documents(docs).collect()} == {0}


def test_prefixes_grow_with_the_cost_of_comparisons():
    assert least_common(10, 80) == 8 and least_common(11, 80) == 9
    assert prefix_length(np.full(79, 2), 100, 80) == (0, 0)  # too few in common with any other
    rare, frequent = prefix_length(np.full(100, 2), 100, 80), prefix_length(np.r_[np.full(21, 2), np.full(79, 10**6)], 100, 80)
    assert rare[0] == rare[1] + 20 and rare[1] > frequent[1] == 1
