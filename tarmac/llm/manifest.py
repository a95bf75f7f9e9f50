"""A hash tree over a dataset: one root for all rows, and a proof for every row.

The rows' digests are the leaves of one tree per source, in id order; the sources' roots are the leaves
of the tree above them. Every parent is the SHA-256 of up to three consecutive children's digests.

A parent keeps a copy of its hash state before each child. When a row may have changed, folding goes
on from the copy that ends before it, so that only the new digest and the siblings to its right are
hashed again on each level, and the result is compared with the root.

No task holds a source: its nodes are dealt in blocks of 2187, each of which is folded to one node, and
so on until one is left. On the way back every block learns the siblings of the nodes above it.
"""

from __future__ import annotations

import hashlib

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.operators.keys import dense_keys
from tarmac.session import materialise

FANOUT = 3
HEIGHT = 7
BLOCK = FANOUT ** HEIGHT

_NODES = "tree string, place long, digest string"
_PATHS = "tree string, place long, subroot string, lefts array<string>, rights array<string>"
_PROOFS = "doc_id long, leaf string, subroot string, proof_sha256 string, folded_root string"


def row_digest(*values: Column) -> Column:
    """The SHA-256 of a row: each value's length in bytes, a colon and the value, or a dash for null."""
    texts = [v.cast("string") for v in values]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


class Subtree:
    """The levels above one block of nodes, with the hash states that each parent had before its children."""

    def __init__(self, digests: list[str], whole: bool):
        """``whole`` is false for a block that is all its tree has: it ends at the first level with one node."""
        self.levels, self.states = [digests], []
        while len(self.states) < HEIGHT if whole else len(self.levels[-1]) > 1:
            states, parents = [], []
            for at, child in enumerate(self.levels[-1]):
                if at % FANOUT == 0:
                    state = hashlib.sha256()
                    parents.append(state)
                states.append(state.copy())
                state.update(child.encode())
            self.states.append(states)
            self.levels.append([p.hexdigest() for p in parents])

    @property
    def root(self) -> str:
        return self.levels[-1][0]

    def siblings(self, place: int) -> tuple[list[str], list[str]]:
        """What stands left and right of a node and of its ancestors, level by level."""
        lefts, rights = [], []
        for nodes in self.levels[:-1]:
            first = place - place % FANOUT
            lefts.append("".join(nodes[first:place]))
            rights.append("".join(nodes[place + 1:first + FANOUT]))
            place //= FANOUT
        return lefts, rights

    def fold(self, place: int, digest: str) -> str:
        """The root if the node at ``place`` had another digest."""
        for nodes, states in zip(self.levels, self.states):
            state = states[place].copy()
            state.update("".join([digest, *nodes[place + 1:place - place % FANOUT + FANOUT]]).encode())
            digest = state.hexdigest()
            place //= FANOUT
        return digest


def _block(nodes: pa.Table) -> tuple[pa.Table, Subtree]:
    nodes = nodes.sort_by("place")
    whole = nodes["place"][0].as_py() >= BLOCK or len(nodes) == BLOCK
    return nodes, Subtree(nodes["digest"].to_pylist(), whole)


def _block_root(nodes: pa.Table) -> pa.Table:
    nodes, tree = _block(nodes)
    return pa.table({"tree": nodes["tree"][:1], "place": pa.array([nodes["place"][0].as_py() // BLOCK], pa.int64()), "digest": [tree.root]})


def _node_paths(nodes: pa.Table, above: pa.Table) -> pa.Table:
    nodes, tree = _block(nodes)
    lefts, rights = above["lefts"][0].as_py(), above["rights"][0].as_py()
    own = [tree.siblings(k) for k in range(len(nodes))]
    strings = pa.list_(pa.string())
    return pa.table({"tree": nodes["tree"], "place": nodes["place"],
                     "subroot": pa.array([above["subroot"][0].as_py()] * len(nodes), pa.string()),
                     "lefts": pa.array([a + lefts for a, _ in own], strings), "rights": pa.array([b + rights for _, b in own], strings)})


def _leaf_proofs(leaves: pa.Table, above: pa.Table) -> pa.Table:
    leaves, tree = _block(leaves)
    rights = above["rights"][0].as_py()
    states = [hashlib.sha256(left.encode()) for left in above["lefts"][0].as_py()]
    upper = "".join(a + b for a, b in zip(above["lefts"][0].as_py(), rights))
    proofs, roots = [], []
    for place, claimed in enumerate(leaves["claimed"].to_pylist()):
        own = "".join(a + b for a, b in zip(*tree.siblings(place)))
        proofs.append(hashlib.sha256((own + upper).encode()).hexdigest())
        digest = tree.fold(place, claimed)
        for state, right in zip(states, rights):
            resumed = state.copy()
            resumed.update((digest + right).encode())
            digest = resumed.hexdigest()
        roots.append(digest)
    return pa.table({"doc_id": leaves["doc_id"], "leaf": leaves["digest"],
                     "subroot": pa.array([above["subroot"][0].as_py()] * len(leaves), pa.string()),
                     "proof_sha256": pa.array(proofs, pa.string()), "folded_root": pa.array(roots, pa.string())})


def _by_block(nodes: DataFrame):
    return nodes.groupBy("tree", F.expr(f"place div {BLOCK}"))


def _fold_blocks(nodes: DataFrame) -> list[DataFrame]:
    """The nodes, the roots of their blocks, the roots of those, until every tree has one node."""
    levels = [nodes]
    while not levels[-1].where("place > 0").isEmpty():
        levels.append(materialise(_by_block(levels[-1]).applyInArrow(_block_root, _NODES), "nodes"))
    return levels


def _paths(levels: list[DataFrame], above: DataFrame) -> DataFrame:
    """The siblings above every node of the lowest level, given those above the trees' roots."""
    for nodes in reversed(levels):
        above = _by_block(nodes).cogroup(above.groupBy("tree", "place")).applyInArrow(_node_paths, _PATHS)
    return above


def merkle_proofs(rows: DataFrame) -> DataFrame:
    """A proof per row of ``rows`` (columns doc_id, source, leaf and claimed; others are ignored).

    ``leaf`` is the row's recorded digest and ``claimed`` that of the row as it is found now; null means
    unchanged. The result has doc_id, leaf, subroot (its source's), root, proof_sha256 (a digest of all
    siblings from the leaf up), folded_root (the root that follows from ``claimed``) and verified.

    Leaves follow their doc_id, null first; rows that repeat an id follow their digest. A null source
    is a source of its own, before all others. An empty table gives an empty result.
    """
    ordered = rows.select(F.col("source").cast("string").alias("tree"), F.col("doc_id").cast("long").alias("doc_id"),
                          F.col("leaf").alias("digest"), F.coalesce("claimed", "leaf").alias("claimed"))
    numbered = dense_keys(ordered, ["doc_id", "digest", "claimed"], key="place", within=["tree"])
    leaves = numbered.withColumn("place", F.col("place") - 1)
    sources = _fold_blocks(leaves.select("tree", "place", "digest"))
    subroots = sources[-1].select(F.col("tree").alias("source"), F.col("digest").alias("subroot"), F.lit("").alias("tree"))
    subroots = materialise(dense_keys(subroots, ["source"], key="place").select(
        "tree", (F.col("place") - 1).alias("place"), F.col("subroot").alias("digest"), "source"), "subroots")
    upper = _fold_blocks(subroots.select("tree", "place", "digest"))
    root = upper[-1].first()
    top = rows.sparkSession.createDataFrame([("", 0, None, [], [])], _PATHS)
    paths = _paths(upper[:-1] or upper, top).select("place", "lefts", "rights").join(subroots, "place").select(
        F.col("source").alias("tree"), F.lit(0).cast("long").alias("place"), F.col("digest").alias("subroot"), "lefts", "rights")
    proofs = _by_block(leaves).cogroup(_paths(sources[1:-1], paths).groupBy("tree", "place")).applyInArrow(_leaf_proofs, _PROOFS)
    return proofs.select("doc_id", "leaf", "subroot", F.lit(root.digest if root else None).alias("root"), "proof_sha256", "folded_root",
                         (F.col("folded_root") == F.lit(root.digest if root else None)).alias("verified"))
