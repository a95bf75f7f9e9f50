"""Mixing sources to target weights in exact proportions, shard by shard.

Sources get targets in words by weight, with a limit on how often a document may repeat. A seeded
hash orders each source's documents at random and cuts them into blocks; a source above its size
runs through all of them again, and one more run stops at the document where the target is reached.
A splitting tree deals the sources' exact numbers of drawn blocks out to the output shards: each node
halves its shards and draws the left half's blocks from a multivariate hypergeometric distribution, as
if all blocks had been shuffled together. Every shard then takes blocks of its own and shuffles its
documents locally.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.session import materialise

WORD = r"[^\x20\x09-\x0D]+"
_DIGITS = (24, 16, 8, 0)
_WHOLE = 1 << 32


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("bigint")


def target_words(sizes: Sequence[int], weights: Sequence[float], most_repeats: int) -> list[float]:
    """Each source's words when all share the total by weight and none exceeds ``most_repeats`` times its size."""
    targets: dict[int, float] = {}
    left, open_ones = float(sum(sizes)), set(range(len(sizes)))
    while open_ones:
        unit = left / sum(weights[k] for k in open_ones)
        full = {k for k in open_ones if weights[k] * unit > most_repeats * sizes[k]}
        if not full:
            targets.update({k: weights[k] * unit for k in open_ones})
            break
        targets.update({k: float(most_repeats * sizes[k]) for k in full})
        left -= sum(most_repeats * sizes[k] for k in full)
        open_ones -= full
    return [targets[k] for k in range(len(sizes))]


def split_quotas(quotas: np.ndarray, shards: int, first: int, offsets: np.ndarray, seed: int, leaf: int = 1
                 ) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first shard, shards, quotas, offsets) of the tree's nodes with ``leaf`` shards at most, left to right.

    ``quotas`` are the sources' drawn blocks below a node and ``offsets`` the first of each. A node's
    draw depends on the seed and its shards alone, so any part of the tree can be continued elsewhere.
    """
    if shards <= leaf:
        yield first, shards, quotas, offsets
        return
    half = shards // 2
    rng = np.random.default_rng([seed, first, shards])
    left = rng.multivariate_hypergeometric(quotas, int(quotas.sum()) * half // shards, method="marginals")
    yield from split_quotas(left, half, first, offsets, seed, leaf)
    yield from split_quotas(quotas - left, shards - half, first + half, offsets + left, seed, leaf)


@dataclass
class MixPlan:
    """One row per source, in order: what it takes and where its last run stops in the hash's range."""

    sources: list[str | None]
    sizes: list[int]
    targets: list[float]
    runs: list[int]
    cuts: list[int]
    blocks: list[int]
    shards: int
    seed: int

    def frame(self, like: DataFrame) -> DataFrame:
        rows = list(zip(self.sources, range(len(self.sources)), self.sizes, self.targets, self.runs, self.cuts, self.blocks))
        return like.sparkSession.createDataFrame(
            rows, "_source string, _number int, source_size long, target double, _runs int, _cut long, _blocks long")


def _place(seed: int) -> Column:
    """A document's place in its source's random order, from 0 to 2^32 - 1."""
    return F.call_function("shiftrightunsigned", F.xxhash64(F.lit(seed), "doc_id", "size"), F.lit(32))


def plan_mix(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), most_repeats: int = 3,
             block_words: int = 100_000, shard_words: int = 20_000_000, seed: int = 11) -> MixPlan:
    """The plan for ``docs`` (columns doc_id, source and size in words).

    Sources in ascending order, null last, take the weights in turn. The driver holds a few numbers per
    source; where a last run stops is found with 256 sums per source and step, narrowing the place
    down by a digit each time.
    """
    rows = materialise(docs.select("source", "size", _place(seed).alias("place")), "sizes")
    found = {r["source"]: int(r["words"]) for r in rows.groupBy("source").agg(F.sum("size").alias("words")).collect()}
    sources = sorted(found, key=lambda s: (s is None, s or ""))
    sizes = [found[s] for s in sources]
    targets = target_words(sizes, [weights[k % len(weights)] for k in range(len(sources))], most_repeats)
    runs = [int(target // size) if size else 0 for target, size in zip(targets, sizes)]
    rest = [target - run * size for target, run, size in zip(targets, runs, sizes)]
    cuts, before = [0] * len(sources), [0] * len(sources)
    names = rows.sparkSession.createDataFrame(list(zip(sources, range(len(sources)))), "_source string, number int")
    numbered = rows.join(names, F.col("source").eqNullSafe(F.col("_source"))).select("number", "size", "place")
    for shift in _DIGITS if sources else ():
        open_cells = rows.sparkSession.createDataFrame([(k, cut >> shift + 8) for k, cut in enumerate(cuts)], "number int, cell long")
        inside = numbered.withColumn("cell", F.shiftright("place", shift + 8)).join(open_cells, ["number", "cell"])
        sums = {(r["number"], r["digit"]): int(r["words"]) for r in inside.groupBy(
            "number", F.shiftright("place", shift).bitwiseAND(F.lit(255)).alias("digit")).agg(F.sum("size").alias("words")).collect()}
        for k in range(len(sources)):
            digit = 0
            while digit < 255 and before[k] + sums.get((k, digit), 0) <= rest[k]:
                before[k] += sums.get((k, digit), 0)
                digit += 1
            cuts[k] += digit << shift
            if not shift and abs(before[k] + sums.get((k, digit), 0) - rest[k]) < abs(before[k] - rest[k]):
                cuts[k] += 1  # the document at the cut brings the sum closer to the target
    blocks = [max(1, -(-size // block_words)) for size in sizes]
    return MixPlan(sources, sizes, targets, runs, cuts, blocks, max(1, round(sum(targets) / shard_words)), seed)


def planned_documents(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """Add source_size, target and ``copies``, how often the mix takes the document, to every row."""
    joined = docs.join(plan.frame(docs), F.col("source").eqNullSafe(F.col("_source")), "left")
    return joined.withColumn("_place", _place(plan.seed)).withColumn(
        "copies", F.col("_runs") + (F.col("_place") < F.col("_cut")).cast("int"))


def draw_mix(docs: DataFrame, plan: MixPlan) -> DataFrame:
    """The mix of ``docs`` (columns doc_id, source and size; others are kept): a row for each copy taken, with its ``shard``.

    ``run`` numbers a document's copies and ``turn`` orders a shard's rows at random. Documents of an empty or
    null text have no words and follow their source. Rows that repeat id and size are taken together.
    Reruns give the same mix; an empty table gives an empty one.
    """
    cut_blocks = [-(-cut * n // _WHOLE) if cut else 0 for cut, n in zip(plan.cuts, plan.blocks)]
    quotas = np.array([run * n + cut for run, n, cut in zip(plan.runs, plan.blocks, cut_blocks)], dtype=np.int64)
    nodes = [(first, shards, quota.tolist(), offset.tolist()) for first, shards, quota, offset in split_quotas(
        quotas, plan.shards, 0, np.zeros_like(quotas), plan.seed, leaf=max(1, plan.shards // 256))] if len(quotas) else []
    seed = plan.seed

    def leaves(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for node in batch.to_pylist():
                for shard, _, quota, offset in split_quotas(
                        np.array(node["quotas"]), node["shards"], node["first"], np.array(node["offsets"]), seed):
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([shard] * len(quota), pa.int64()), pa.array(range(len(quota)), pa.int32()), pa.array(offset), pa.array(quota)],
                        ["shard", "number", "begin", "n"])

    tree = docs.sparkSession.createDataFrame(nodes, "first long, shards long, quotas array<long>, offsets array<long>")
    dealt = (tree.mapInArrow(leaves, "shard long, number int, begin long, n long").where("n > 0")
             .select("shard", F.col("number").alias("_number"), F.explode(F.expr("sequence(begin, begin + n - 1)")).alias("_draw")))
    taken = planned_documents(docs, plan).where("copies > 0").withColumn("run", F.explode(F.expr("sequence(0, copies - 1)")))
    drawn = taken.withColumn("_draw", F.expr(f"run * _blocks + (_place * _blocks) div {_WHOLE}L"))
    return (drawn.join(dealt, ["_number", "_draw"]).withColumn("turn", F.xxhash64("doc_id", "run", F.lit(seed)))
            .select(*docs.columns, "run", "shard", "turn"))


def shuffled_locally(mix: DataFrame) -> DataFrame:
    """The mix with every shard's rows together, in random order."""
    return mix.repartition("shard").sortWithinPartitions("shard", "turn")
