"""A similarity join of documents by adaptive prefixes of their shingles.

A document's set holds its distinct five-word shingles (all its words as one when it has fewer). Two
documents are linked when their sets' Jaccard similarity reaches the threshold t, so both hold at least a
share t of either set in common. If the sets are read in one order, rare shingles first, then the first
(1 - t) n + k shingles of both hold at least k common ones, for every k. The steps:

1. Documents with equal sets are one class from then on. A first look at a quarter of each set, in the
   order of the hashes, drops all classes that share too little with any other.
2. The shingles of the others are counted and sorted by frequency. Each document chooses its own k: a longer
   prefix means more rows to join, but asks for more common shingles and so leaves fewer pairs to compare.
   The frequencies in the prefix give both costs.
3. Every document is compared with one typical partner, its hub. That joins large groups of edited copies
   into components.
4. Then come the pairs of different components: those with different hubs, if they share enough of their
   prefixes, and those with one hub, if what either shares with the hub allows it or they share enough of what the
   hub lacks. Edited copies that are too far apart are hardly ever paired this way.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.graph import connected_components
from tarmac.llm.words import mix, shingle_hashes, text_slices, word_hashes
from tarmac.session import materialise

# What it costs to compare two documents' sets, in rows of the prefix join.
COMPARISON_COST = 50
_HOT_SHINGLES = 50_000
_SALT = np.uint64(0x9E3779B97F4A7C15)


def _sets(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Slices of the batch with each text's sorted distinct shingle hashes."""
    for part in text_slices(batch):
        bounds, shingles = shingle_hashes(*word_hashes(part["text"]))
        yield part, [np.unique(shingles[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]


def _lists(arrays: list[np.ndarray]) -> pa.ListArray:
    ends = np.cumsum([0, *map(len, arrays)])
    values = np.concatenate(arrays) if arrays else np.empty(0, np.uint64)
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(values.view(np.int64)))


def least_common(n: int, percent: int) -> int:
    """How many shingles a set of n has in common with every set that is similar enough."""
    return -(-percent * n // 100)


def _first_look(percent: int):
    def look(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part, sets in _sets(batch):
                needed = [-(-len(s) // 10) for s in sets]
                seen = [s[:len(s) - least_common(len(s), percent) + k] for s, k in zip(sets, needed)]
                digests = np.array([[np.sum(s), np.sum(mix(s ^ _SALT))] for s in sets], dtype=np.uint64).view(np.int64)
                yield pa.RecordBatch.from_arrays([
                    part["doc_id"], pa.array([len(s) for s in sets], pa.int64()), pa.array(digests[:, 0]), pa.array(digests[:, 1]),
                    pa.array(needed, pa.int64()), _lists(seen)], ["doc_id", "n", "digest", "digest2", "needed", "seen"])
    return look


def _with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, sets in _sets(batch):
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array([s.tobytes() for s in sets], pa.binary())], ["doc_id", "elements"])


def _shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name, elements in zip(batch["doc_id"].to_pylist(), batch["elements"]):
            values = np.frombuffer(elements.as_buffer(), dtype=np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(values), name)), pa.array(values), pa.array(np.full(len(values), len(values)))],
                                             ["doc_id", "shingle", "n"])


def prefix_length(frequencies: np.ndarray, n: int, percent: int) -> tuple[int, int]:
    """(shingles in the prefix, common ones it asks for) of a set of n, given the sorted frequencies of those not its own.

    (0, 0) if the set has too many shingles of its own for any partner.
    """
    spare = len(frequencies) - least_common(n, percent)
    if spare < 0 or not n:
        return 0, 0
    rows = np.cumsum(frequencies - 1)[spare:]
    asked = np.arange(1, len(rows) + 1)
    best = int(np.argmin(rows + COMPARISON_COST * rows / asked))
    return spare + best + 1, best + 1


def _prefixes(percent: int):
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            asked, prefixes = [], []
            for n, shared in zip(batch["n"].to_pylist(), batch["shared"]):
                fields = shared.values
                frequency, shingle = np.asarray(fields.field("frequency")), np.asarray(fields.field("shingle"))
                order = np.lexsort((shingle, frequency))
                length, least = prefix_length(frequency[order], n, percent)
                asked.append(least)
                prefixes.append(shingle[order[:length]].view(np.uint64))
            own = pa.array(np.asarray(batch["n"]) - np.asarray(batch["shared"].value_lengths(), dtype=np.int64))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["n"], own, pa.array(asked, pa.int64()), _lists(prefixes)],
                                             ["doc_id", "n", "own", "asked", "prefix"])
    return choose


def _compared(percent: int):
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, others = [], []
            for left, right in zip(batch["left"], batch["right"]):
                x, y = (np.frombuffer(v.as_buffer(), dtype=np.uint64) for v in (left, right))
                others.append(np.setdiff1d(x, y, assume_unique=True))
                sizes.append((len(x), len(y), len(x) - len(others[-1])))
            n, n_hub, common = np.array(sizes, dtype=np.int64).reshape(-1, 3).T
            yield pa.RecordBatch.from_arrays([
                batch["a"], batch["b"], pa.array(n), pa.array(n_hub), pa.array(common),
                pa.array(100 * common >= percent * (n + n_hub - common)), _lists(others)], ["a", "b", "n", "n_hub", "common", "near", "others"])
    return compare


def _compare(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Pairs (a, b) with their whole sets' sizes, what these have in common, and the shingles that only the first has."""
    both = (pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("elements").alias("left")), "a")
            .join(sets.select(F.col("doc_id").alias("b"), F.col("elements").alias("right")), "b"))
    return both.select("a", "b", "left", "right").mapInArrow(
        _compared(percent), "a long, b long, n long, n_hub long, common long, near boolean, others array<long>")


def _with_frequencies(shingles: DataFrame) -> DataFrame:
    """Rows (doc_id, n, shingle) of shingles that several documents have, with the number of these documents.

    A shingle above a fifty-thousandth of all rows is joined by broadcast, so that no task gets all its
    rows; there are fewer than fifty thousand of these.
    """
    counts = materialise(shingles.groupBy("shingle").agg(F.count("*").alias("frequency")), "frequencies")
    total = counts.agg(F.sum("frequency")).first()[0] or 0
    several, limit = counts.where("frequency > 1"), max(1, total // _HOT_SHINGLES)
    hot = F.broadcast(several.where(F.col("frequency") > limit))
    return shingles.join(hot, "shingle").unionByName(
        shingles.join(hot, "shingle", "left_anti").join(several.where(F.col("frequency") <= limit), "shingle"))


def join_similar_documents(docs: DataFrame, percent: int = 80) -> DataFrame:
    """doc_id, n_shingles and component_id for every row of ``docs`` (columns doc_id and text; others are ignored).

    ``component_id`` is the smallest doc_id that links lead to. A null or wordless text has no shingles and
    no links. Rows that repeat a doc_id with other texts all carry that document's result, for which one of the
    texts is compared. A row without an id can't be named by a link; its component is null. An empty
    table gives an empty result.
    """
    percent = int(percent)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    looks = materialise(texts.mapInArrow(_first_look(percent), "doc_id long, n long, digest long, digest2 long, needed long, seen array<long>"), "first-look")
    classes = materialise(looks.where("n > 0 AND doc_id IS NOT NULL").groupBy("digest", "digest2").agg(
        F.min("doc_id").alias("doc_id"), F.first("needed").alias("needed"), F.first("seen").alias("seen")), "classes")
    alone = (classes.select("doc_id", F.explode("seen").alias("shingle")).groupBy("shingle")
             .agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id")).where("n = 1").groupBy("doc_id").agg(F.count("*").alias("alone")))
    able = materialise(classes.select("doc_id", "needed", F.size("seen").alias("seen")).join(alone, "doc_id", "left")
                       .where("seen - coalesce(alone, 0) >= needed").select("doc_id").distinct(), "able")
    sets = materialise(texts.join(able, "doc_id", "left_semi").mapInArrow(_with_sets, "doc_id long, elements binary")
                       .groupBy("doc_id").agg(F.min("elements").alias("elements")), "sets")

    shingles = sets.mapInArrow(_shingles, "doc_id long, shingle long, n long")
    shared = _with_frequencies(shingles).groupBy("doc_id", "n").agg(F.collect_list(F.struct("frequency", "shingle")).alias("shared"))  # part of one set
    places = materialise(shared.mapInArrow(_prefixes(percent), "doc_id long, n long, own long, asked long, prefix array<long>")
                         .where("asked > 0").withColumn("shingle", F.explode("prefix")).drop("prefix"), "prefixes")
    groups = _components(places, sets, percent)

    firsts = classes.select("digest", "digest2", F.col("doc_id").alias("first"))
    return (looks.select("doc_id", F.col("n").alias("n_shingles"), "digest", "digest2").join(firsts, ["digest", "digest2"], "left")
            .withColumn("first", F.when(F.col("doc_id").isNotNull(), F.when(F.col("n_shingles") > 0, F.col("first")).otherwise(F.col("doc_id"))))
            .join(groups.withColumnRenamed("node", "first"), "first", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "first").alias("component_id")))


def _components(places: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(node, component) over all links between documents, given their prefixes (doc_id, n, own, asked, shingle)."""
    typical = places.groupBy("shingle").agg(F.min(F.struct(F.expr("own / n"), "doc_id")).alias("typical")).select("shingle", F.col("typical.doc_id").alias("b"))
    partner = (places.select("shingle", F.col("doc_id").alias("a")).join(typical, "shingle").where("a != b")
               .groupBy("a", "b").agg(F.count("*").alias("common")).groupBy("a").agg(F.max(F.struct("common", "b")).alias("best")))
    compared = materialise(_compare(partner.select("a", "best.b"), sets, percent), "compared")
    links = compared.where("near").select("a", "b")
    groups = connected_components(links).withColumnRenamed("node", "doc_id")

    members = compared.select(F.col("a").alias("doc_id"), F.col("b").alias("hub"), "n", "common", "others")
    members = materialise(members.join(groups, "doc_id", "left").withColumn("component", F.coalesce("component", "doc_id")).join(
        groups.select(F.col("doc_id").alias("hub"), F.col("component").alias("main")), "hub", "left").withColumn("main", F.coalesce("main", "hub")), "members")
    pairs = _pairs_of_hubs(places, members, percent).union(_pairs_of_one_hub(members, percent)).distinct()
    more = materialise(_compare(pairs, sets, percent).where("near").select("a", "b"), "links")
    return connected_components(links if more.isEmpty() else links.union(more))


_PAIR = ["least(x.doc_id, y.doc_id) AS a", "greatest(x.doc_id, y.doc_id) AS b"]


def _pairs_of_hubs(places: DataFrame, members: DataFrame, percent: int) -> DataFrame:
    """Pairs with different hubs in different components that share enough of their prefixes.

    One of them has a hub other than the most frequent one at a shingle, so the many documents with that
    hub are never paired with each other.
    """
    named = materialise(places.join(members.select("doc_id", "hub", "component"), "doc_id", "left").withColumns(
        {c: F.coalesce(c, "doc_id") for c in ("hub", "component")}), "named")
    sizes = named.groupBy("shingle", "hub").agg(F.count("*").alias("size"))
    main = sizes.groupBy("shingle").agg(F.max(F.struct("size", "hub")).alias("main"), F.count("*").alias("hubs")).where("hubs > 1")
    mixed = materialise(named.join(main.select("shingle", F.col("main.hub").alias("main")), "shingle"), "mixed")
    return (mixed.where("hub != main").alias("x").join(mixed.alias("y"), F.expr(
        "x.shingle = y.shingle AND x.hub != y.hub AND x.hub != y.doc_id AND x.doc_id != y.hub AND x.component != y.component AND (y.hub = y.main OR x.doc_id < y.doc_id) "
        f"AND 100 * least(x.n, y.n) >= {percent} * greatest(x.n, y.n) "
        f"AND {100 + percent} * least(x.n - x.own, y.n - y.own) >= {percent} * (x.n + y.n)"))
        .groupBy(*map(F.expr, _PAIR), F.least("x.asked", "y.asked").alias("asked")).agg(F.count("*").alias("common")).where("common >= asked").select("a", "b"))


def _pairs_of_one_hub(members: DataFrame, percent: int) -> DataFrame:
    """Pairs with the same hub in different components that may be similar enough.

    Two sets of x and y shingles need t (x + y) common ones, with t = percent / (100 + percent). They can't share more of
    the hub's shingles than either has; what is missing must be among the others.
    """
    apart = members.where("component != main")
    least, most = F.expr(f"-((-{percent} * n) div 100)"), F.expr(f"{100 + percent} * common div {percent} - n")
    sized = apart.where(least <= most).withColumn("size", F.explode(F.sequence(least, most)))
    by_hub = sized.alias("x").join(members.alias("y"), F.expr(
        f"x.hub = y.hub AND x.size = y.n AND x.component != y.component AND {100 + percent} * y.common >= {percent} * (x.n + y.n)")).selectExpr(*_PAIR)
    by_others = (apart.withColumn("shingle", F.explode("others")).alias("x").join(members.withColumn("shingle", F.explode("others")).alias("y"), F.expr(
        "x.hub = y.hub AND x.shingle = y.shingle AND x.component != y.component "
        f"AND 100 * least(x.n, y.n) >= {percent} * greatest(x.n, y.n)"))
        .groupBy(F.col("x.doc_id").alias("_x"), F.col("y.doc_id").alias("_y"), F.expr("x.n + y.n").alias("both"), F.least("x.common", "y.common").alias("common"))
        .agg(F.count("*").alias("others")).where(f"{100 + percent} * (common + others) >= {percent} * both")
        .select(F.least("_x", "_y").alias("a"), F.greatest("_x", "_y").alias("b")))
    return by_hub.union(by_others)
