"""Near-duplicate documents: fast similarity sketches, banding and exact verification.

A document's set holds its distinct five-word shingles (all its words as one when it has fewer).
Two documents are linked when their sets' Jaccard similarity reaches the threshold, and a group is
everything reachable over links. The steps:

1. One pass over the texts gives each document its set's size, digest and sketch bands. Documents
   with equal sets are one class from then on, so thousands of copies cost one row each.
2. In every bucket of classes that share a band, each class is compared with the bucket's smallest
   one, and the links found are merged into components.
3. Where a bucket still holds several components, each class is compared with the bucket's most
   typical one, which has the smallest share of shingles of its own.
4. Last come the remaining pairs of one bucket in different components, except those that can't
   reach the threshold: shingles found in no other document bound a pair's similarity, and so does the
   triangle inequality of the Jaccard distance. In a large group of edited copies this leaves few.

A sketch has 128 coordinates in 32 bands of four: a pair at similarity 0.75 shares no band with a
probability of 5 in a million, and a more similar pair with less.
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

COORDINATES = 128
BANDS = 32
_STEP = np.uint64(0x9E3779B97F4A7C15)
_PARTS = 64
_PART_SHIFT = np.uint64(58)
_EMPTY = np.uint64(0xFFFFFFFFFFFFFFFF)


def similarity_sketch(elements: np.ndarray) -> np.ndarray:
    """The fast similarity sketch of a non-empty set of 64-bit hashes.

    In round i every element is placed into a bin drawn by that round's hash, with a value between i
    and i + 1; a bin keeps its least value. Bins still empty after as many rounds as there are bins
    each take the least value of all elements in a round of their own, so every coordinate fills.
    """
    sketch = np.full(COORDINATES, _EMPTY)
    together = max(1, 1024 // len(elements))
    for begin in range(0, COORDINATES, together):
        rounds = np.arange(begin, min(begin + together, COORDINATES), dtype=np.uint64)[:, None]
        drawn = mix(elements[None, :] + (rounds + np.uint64(1)) * _STEP)
        np.minimum.at(sketch, (drawn % np.uint64(COORDINATES)).ravel().astype(np.int64),
                      ((rounds << np.uint64(56)) | (drawn >> np.uint64(8))).ravel())
        if (sketch != _EMPTY).all():
            return sketch
    for coordinate in np.flatnonzero(sketch == _EMPTY):
        turn = np.array([COORDINATES + coordinate], dtype=np.uint64)
        drawn = mix(elements + (turn + np.uint64(1)) * _STEP)
        sketch[coordinate] = ((turn << np.uint64(56)) | (drawn >> np.uint64(8))).min()
    return sketch


def band_hashes(sketches: np.ndarray) -> np.ndarray:
    """One hash per band of each sketch; equal bands at the same place give equal hashes."""
    parts = sketches.reshape(len(sketches), BANDS, -1)
    total = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64) * _STEP, parts.shape[:2]).copy()
    for k in range(parts.shape[2]):
        total = mix(total ^ parts[:, :, k])
    return total


def _sets(batch: pa.RecordBatch) -> Iterator[tuple[pa.RecordBatch, list[np.ndarray]]]:
    """Slices of the batch with each text's sorted distinct shingle hashes."""
    for part in text_slices(batch):
        bounds, shingles = shingle_hashes(*word_hashes(part["text"]))
        yield part, [np.unique(shingles[a:b]) for a, b in zip(bounds[:-1], bounds[1:])]


def _sketched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, sets in _sets(batch):
            sketches = np.zeros((len(sets), COORDINATES), dtype=np.uint64)
            for row, elements in enumerate(sets):
                if len(elements):
                    sketches[row] = similarity_sketch(elements)
            bands = band_hashes(sketches).view(np.int64)
            digests = np.array([[np.sum(s), np.sum(mix(s ^ _STEP))] for s in sets], dtype=np.uint64).view(np.int64)
            yield pa.RecordBatch.from_arrays([
                part["doc_id"], pa.array([len(s) for s in sets], pa.int64()), pa.array(digests[:, 0]), pa.array(digests[:, 1]),
                pa.ListArray.from_arrays(pa.array(np.arange(len(sets) + 1) * BANDS, pa.int32()), pa.array(bands.ravel())),
            ], ["doc_id", "n_shingles", "digest", "digest2", "bands"])


def _with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part, sets in _sets(batch):
            yield pa.RecordBatch.from_arrays([part["doc_id"], pa.array([s.tobytes() for s in sets], pa.binary())],
                                             ["doc_id", "elements"])


def _elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for name, elements in zip(batch["doc_id"], batch["elements"]):
            values = np.frombuffer(elements.as_buffer(), dtype=np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(np.full(len(values), name.as_py())), pa.array(values)], ["doc_id", "element"])


def _counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Sizes of sets and of their own elements, and how many of the others lie in each part of the hash's range."""
    for batch in batches:
        rows = []
        for elements, own in zip(batch["elements"], batch["own"]):
            values = np.frombuffer(elements.as_buffer(), dtype=np.uint64)
            alone = np.asarray(own.values if own.is_valid else [], dtype=np.int64).view(np.uint64)
            parts = [np.bincount((x >> _PART_SHIFT).astype(np.int64), minlength=_PARTS) for x in (values, alone)]
            rows.append((len(values), len(alone), parts[0] - parts[1]))
        n, own, parts = (list(x) for x in zip(*rows)) if rows else ([], [], [])
        yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(n, pa.int64()), pa.array(own, pa.int64()), pa.array(parts, pa.list_(pa.int32()))],
                                         ["doc_id", "n", "own", "parts"])


def _compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        both = []
        for left, right in zip(batch["left"], batch["right"]):
            x, y = (np.frombuffer(v.as_buffer(), dtype=np.uint64) for v in (left, right))
            both.append((np.intersect1d(x, y, assume_unique=True).size, len(x) + len(y)))
        counts = np.array(both, dtype=np.int64).reshape(-1, 2)
        yield pa.RecordBatch.from_arrays([batch["a"], batch["b"], pa.array(counts[:, 0]), pa.array(counts[:, 1] - counts[:, 0])],
                                         ["a", "b", "shared", "joined"])


def _compare(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Pairs (a, b) with the exact sizes of their sets' intersection and union."""
    left = pairs.join(sets.select(F.col("doc_id").alias("a"), F.col("elements").alias("left")), "a")
    both = left.join(sets.select(F.col("doc_id").alias("b"), F.col("elements").alias("right")), "b")
    return both.select("a", "b", "left", "right").mapInArrow(_compared, "a long, b long, shared long, joined long")


def near_duplicate_groups(docs: DataFrame, percent: int = 75) -> DataFrame:
    """doc_id, n_shingles, component_id and kept for every row of ``docs`` (columns doc_id and text; others are ignored).

    ``component_id`` is the smallest doc_id of the group; ``kept`` marks that document. A null or
    wordless text has no shingles and is its own group. Rows that repeat a doc_id count as one
    document, and all of them carry its result. A row without an id can't be named by a link: its
    component is null and it is kept. An empty table gives an empty result.
    """
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text"))
    sketched = materialise(texts.mapInArrow(
        _sketched, "doc_id long, n_shingles long, digest long, digest2 long, bands array<long>"), "sketches")
    named = sketched.where("n_shingles > 0 AND doc_id IS NOT NULL")
    classes = materialise(named.groupBy("digest", "digest2").agg(F.min("doc_id").alias("doc_id"), F.first("bands").alias("bands")), "classes")
    placed = classes.select("doc_id", F.explode("bands").alias("band"))
    shared = placed.groupBy("band").agg(F.min("doc_id").alias("hub"), F.max("doc_id").alias("last")).where("hub < last")
    buckets = materialise(placed.join(shared.select("band", "hub"), "band"), "buckets")
    sets = materialise(texts.join(buckets.select("doc_id").distinct(), "doc_id", "left_semi")
                       .mapInArrow(_with_sets, "doc_id long, elements binary").dropDuplicates(["doc_id"]), "sets")
    spokes = materialise(_compare(buckets.where("doc_id != hub").select(F.col("doc_id").alias("a"), F.col("hub").alias("b")).distinct(), sets)
                         .withColumn("close", F.expr(f"100 * shared >= {int(percent)} * joined")), "compared")
    groups = _merge_open_buckets(buckets, spokes, sets, int(percent))
    firsts = classes.select("digest", "digest2", F.col("doc_id").alias("first"))
    return (sketched.select("doc_id", "n_shingles", "digest", "digest2").join(firsts, ["digest", "digest2"], "left")
            .withColumn("first", F.when(F.col("doc_id").isNotNull(), F.coalesce("first", "doc_id")))
            .join(groups.withColumnRenamed("node", "first"), "first", "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "first").alias("component_id"))
            .withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id"))))


def _merge_open_buckets(buckets: DataFrame, spokes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Components (node, component) over all links, given those between every bucket's members and its hub."""
    share = percent / 100
    members = buckets.join(spokes.select(F.col("a").alias("doc_id"), F.col("b").alias("hub"), "close",
                                         (1 - F.col("shared") / F.col("joined")).alias("distance")), ["doc_id", "hub"])
    members = materialise(members, "members")
    unsettled = materialise(members.join(members.where("NOT close").select("band").distinct(), "band"), "unsettled")
    some = materialise(sets.join(unsettled.select("doc_id").distinct(), "doc_id", "left_semi"), "unsettled-sets")
    own = (some.mapInArrow(_elements, "doc_id long, element long").groupBy("element")
           .agg(F.count("*").alias("n"), F.min("doc_id").alias("doc_id")).where("n = 1")
           .groupBy("doc_id").agg(F.collect_list("element").alias("own")))  # part of one document's set
    counts = some.join(own, "doc_id", "left").mapInArrow(_counted, "doc_id long, n long, own long, parts array<int>")
    unsettled = materialise(unsettled.join(counts, "doc_id"), "unsettled")
    typical = unsettled.groupBy("band").agg(F.min(F.struct(F.expr("own / n"), "doc_id", "close")).alias("typical"))
    second = (unsettled.join(typical, "band").where("doc_id != typical.doc_id AND NOT (close AND typical.close)")
              .select(F.col("doc_id").alias("a"), F.col("typical.doc_id").alias("b")).distinct())
    near = F.expr(f"100 * shared >= {percent} * joined")
    links = materialise(spokes.where("close").select("a", "b").union(_compare(second, sets).where(near).select("a", "b")), "links")
    groups = connected_components(links)

    # A pair shares at most the shingles that neither has for itself, and no more of them in any part
    # of the hash's range than either has there.
    named = (unsettled.join(groups.withColumnRenamed("node", "doc_id"), "doc_id", "left")
             .withColumn("component", F.coalesce("component", "doc_id")))
    mixed = (named.groupBy("band").agg(F.min("component").alias("low"), F.max("component").alias("high"), F.min("n").alias("least"))
             .where("low < high"))
    able = materialise(named.join(mixed.select("band", "least"), "band")
                       .where(f"n - own >= {share} * (greatest(least, n - own) + own)"), "able")
    rest = (able.alias("x").join(able.alias("y"), F.expr(
        "x.band = y.band AND x.component < y.component "
        f"AND abs(x.distance - y.distance) <= {1 - share + 1e-9} "
        f"AND least(x.n - x.own, y.n - y.own) >= {share} * (x.n + y.n - least(x.n - x.own, y.n - y.own)) "
        f"AND aggregate(zip_with(x.parts, y.parts, (a, b) -> least(a, b)), 0, (s, a) -> s + a) * {1 + share} >= {share} * (x.n + y.n)"))
        .select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b")).distinct())
    more = materialise(_compare(rest, sets).where(near).select("a", "b"), "links")
    return groups if more.isEmpty() else connected_components(links.union(more))
