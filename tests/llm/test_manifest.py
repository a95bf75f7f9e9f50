"""The hash tree and its proofs against a plain version that holds all rows."""

from __future__ import annotations

import hashlib
import random

from made_up_texts import DDL, ODD_TEXTS, documents
from pyspark.sql import functions as F

from tarmac.llm.manifest import BLOCK, merkle_proofs, row_digest


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_levels(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][k:k + 3]) for k in range(0, len(levels[-1]), 3)])
    return levels


def siblings(levels: list[list[str]], place: int) -> str:
    found = ""
    for nodes in levels[:-1]:
        first = place // 3 * 3
        found += "".join(n for k, n in enumerate(nodes[first:first + 3], first) if k != place)
        place //= 3
    return found


def plain_proofs(rows: list[tuple]) -> dict:
    """{doc_id: (subroot, root, proof, folded root)} of (doc_id, source, leaf, claimed), every changed root folded anew."""
    by_source = {}
    for row in sorted(rows, key=lambda r: (r[1] is not None, (r[1] or "").encode(), r[0])):
        by_source.setdefault(row[1], []).append(row)
    trees = [plain_levels([r[2] for r in group]) for group in by_source.values()]
    subroots = [tree[-1][0] for tree in trees]
    top = plain_levels(subroots)
    out = {}
    for turn, (group, tree) in enumerate(zip(by_source.values(), trees)):
        for place, (name, _, _, claimed) in enumerate(group):
            changed = plain_levels([*tree[0][:place], claimed, *tree[0][place + 1:]])[-1][0] if claimed else subroots[turn]
            folded = plain_levels([*subroots[:turn], changed, *subroots[turn + 1:]])[-1][0]
            out[name] = (subroots[turn], top[-1][0], digest(siblings(tree, place), siblings(top, turn)), folded)
    return out


def proofs(spark, rows: list[tuple]) -> list:
    # Other columns may have any name, those of the result included.
    return merkle_proofs(spark.createDataFrame([(*r, "x", "y") for r in rows], "doc_id long, source string, leaf string, claimed string, root string, tree string")).collect()


def test_proofs_equal_the_plain_ones(spark):
    # One source needs several blocks and starts a new one; the others have from one leaf to a run of runs.
    sizes = {"hot": BLOCK + 1, None: 10, "": 1, "é": 3, "z": 4}
    sources = [name for name, n in sizes.items() for _ in range(n)]
    ids = random.Random(1).sample(range(10**6), len(sources))
    rows = [(k, name, digest(str(at)), digest("changed", str(at)) if at % 97 == 0 else None) for at, (k, name) in enumerate(zip(ids, sources))]
    want = plain_proofs(rows)
    found = proofs(spark, rows)
    for r in found:
        assert (r.subroot, r.root, r.proof_sha256, r.folded_root) == want[r.doc_id]
        assert r.verified == (r.folded_root == r.root)
    assert len(found) == len(rows) and {r.doc_id for r in found if not r.verified} == {r[0] for r in rows if r[3]}


def test_a_single_leaf_is_the_root_and_no_leaf_gives_none(spark):
    (only,) = proofs(spark, [(5, None, digest("a"), None)])
    assert (only.subroot, only.root, only.folded_root, only.proof_sha256, only.verified) == (digest("a"), digest("a"), digest("a"), digest(""), True)
    assert proofs(spark, []) == []


def test_repeated_and_missing_ids(spark):
    got = proofs(spark, [(None, "a", digest("1"), None), (3, "a", digest("2"), None), (3, "a", digest("2"), None)])
    assert [(r.doc_id, r.verified) for r in sorted(got, key=lambda r: r.doc_id or 0)] == [(None, True), (3, True), (3, True)]
    assert got[0].root == digest(digest("1"), digest("2"), digest("2"))


def test_row_digests_tell_values_apart(spark):
    rows = documents(spark, ODD_TEXTS, DDL).select("doc_id", "text", row_digest(F.col("doc_id"), F.col("text"), F.col("lang")).alias("leaf"))
    for r in rows.collect():
        parts = [str(r.doc_id), r.text, None]
        assert r.leaf == digest(*["-" if p is None else f"{len(p.encode())}:{p}" for p in parts])
