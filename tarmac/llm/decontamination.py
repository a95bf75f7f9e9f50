"""Finding benchmark passages in documents by greedy string tiling.

Passages may be cut up and put back in another order, so an item isn't looked for as a whole: its
words are tiled with the longest matches found in the document, and the share of words covered
decides. The steps:

1. Every run of five words of the benchmark is a seed. A bitmap of fixed size, whatever the
   benchmark's, marks the seeds' hashes.
2. One pass over the documents keeps the passages whose runs the bitmap marks, which is little text.
3. A join on the seeds themselves pairs these passages with the items they may come from.
4. Each pair is tiled: the longest unmarked matches are found with rolling hashes and marked, longest
   first, until none of the minimum length is left.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tarmac.llm.bitmaps import hash_bitmap, is_marked
from tarmac.llm.words import SHINGLE, base_powers, mix, shingle_hashes, text_slices, word_hashes
from tarmac.session import materialise

_GAP = np.uint64(0)  # stands between passages that don't touch


def _rolling(words: np.ndarray, size: int) -> np.ndarray:
    """Karp-Rabin hashes of all runs of ``size`` words, from prefix sums."""
    powers, inverses = base_powers(len(words))[:, :len(words)]
    sums = np.concatenate((np.zeros(1, dtype=np.uint64), np.cumsum(words * powers)))
    return mix((sums[size:] - sums[:-size]) * inverses[:len(words) - size + 1])


def greedy_tiles(document: np.ndarray, item: np.ndarray, least: int = SHINGLE) -> list[tuple[int, int, int]]:
    """(document position, item position, length) of greedy string tiling over two arrays of word hashes.

    The longest match of unmarked words comes first, ties by item and then document position; its
    words are marked on both sides, and so on down to matches of ``least`` words.
    """
    document, item = document.copy(), item.copy()
    # Marked and separating words get values of their own, so no match holds one.
    marks = iter(range(1, 2 * (len(document) + len(item)) + 2))
    unique = lambda n: mix(np.fromiter((next(marks) for _ in range(n)), dtype=np.uint64, count=n))
    document[document == _GAP] = unique(int((document == _GAP).sum()))
    tiles = []
    longest = min(len(document), len(item))
    while longest >= least:
        low, high = least - 1, longest  # the longest match by bisection over its length
        found = None
        while low < high:
            size = (low + high + 1) // 2
            _, at, to = np.intersect1d(_rolling(item, size), _rolling(document, size), return_indices=True)
            if len(at):
                low, found = size, (size, at, to)
            else:
                high = size - 1
        if found is None or found[0] != low:
            return tiles
        longest, at, to = found
        first = np.argmin(at)
        a, b = int(to[first]), int(at[first])
        tiles.append((a, b, longest))
        document[a:a + longest], item[b:b + longest] = unique(longest), unique(longest)
    return tiles


def _seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch):
            offsets, words = word_hashes(part["text"])
            bounds, seeds = shingle_hashes(offsets, words)
            rows = np.repeat(np.arange(part.num_rows), np.diff(bounds))
            yield pa.RecordBatch.from_arrays([part["item_id"].take(pa.array(rows)), pa.array(seeds.view(np.int64))], ["item_id", "seed"])


def _with_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for part in text_slices(batch):
            offsets, words = word_hashes(part["text"])
            yield pa.RecordBatch.from_arrays(
                [part["item_id"], pa.array([words[a:b].tobytes() for a, b in zip(offsets[:-1], offsets[1:])], pa.binary())],
                ["item_id", "item"])


def plain_words(text: Column) -> Column:
    """Lower-case words without punctuation, so that neither hides a passage."""
    return F.lower(F.regexp_replace(text, r"[^\p{L}\p{M}\p{N}]+", " "))


def find_benchmark_passages(docs: DataFrame, benchmark: DataFrame, percent: int = 75) -> DataFrame:
    """doc_id, item_id, n_words and n_covered for every document that holds an item of the benchmark.

    ``docs`` has doc_id and text, ``benchmark`` item_id and text. An item is held when tiles of five
    words and more cover ``percent`` of its words; an item of fewer words is held by a text of just these
    words. Null and empty texts hold nothing and aren't held. Repeated rows count once; a null id is an id like any other.
    Case and punctuation don't matter. Empty tables give an empty result.
    """
    items = benchmark.select("item_id", plain_words(F.col("text")).alias("text")).dropDuplicates()
    seeds = materialise(items.repartition("item_id").mapInArrow(_seeds, f"item_id {items.schema['item_id'].dataType.simpleString()}, seed long").distinct(), "seeds")
    marks = hash_bitmap(seeds.select("seed"))

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                names, kept, shared = [], [], []
                offsets, words = word_hashes(part["text"])
                bounds, runs = shingle_hashes(offsets, words)
                hits = np.flatnonzero(is_marked(marks, runs))
                rows = np.searchsorted(bounds, hits, side="right") - 1
                for row in np.unique(rows):
                    own = hits[rows == row]
                    inside = words[offsets[row]:offsets[row + 1]]
                    places = own - bounds[row]
                    cover = np.zeros(len(inside) + 1, dtype=np.int64)
                    np.add.at(cover, places, 1)
                    np.add.at(cover, np.minimum(places + SHINGLE, len(inside)), -1)
                    taken = np.cumsum(cover[:-1]) > 0
                    # A gap takes the place of the words left out between two passages.
                    starts = taken & ~np.concatenate(([False], taken[:-1]))
                    names.append(int(row))
                    kept.append(np.insert(inside[taken], np.flatnonzero(starts[taken]), _GAP).tobytes())
                    shared.append(np.unique(runs[own]).view(np.int64))
                if names:
                    yield pa.RecordBatch.from_arrays(
                        [part["doc_id"].take(pa.array(names)), pa.array(kept, pa.binary()), pa.array(shared, pa.list_(pa.int64()))],
                        ["doc_id", "passages", "seeds"])

    found = materialise(docs.select(F.col("doc_id").cast("long").alias("doc_id"), plain_words(F.col("text")).alias("text")).mapInArrow(
        passages, "doc_id long, passages binary, seeds array<long>").withColumn("row", F.xxhash64("doc_id", "passages")), "passages")
    pairs = (found.select("row", F.explode("seeds").alias("seed")).join(seeds, "seed").select("row", "item_id").distinct())
    words = items.mapInArrow(_with_words, f"item_id {items.schema['item_id'].dataType.simpleString()}, item binary")
    named = words.withColumnRenamed("item_id", "_item")
    both = (pairs.join(found.select("row", "doc_id", "passages").dropDuplicates(["row"]), "row")
            .join(named, F.col("item_id").eqNullSafe(F.col("_item"))).select("doc_id", "item_id", "passages", "item"))

    def tiled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, covered = [], []
            for passages, item in zip(batch["passages"], batch["item"]):
                document, words = (np.frombuffer(x.as_buffer(), dtype=np.uint64) for x in (passages, item))
                sizes.append(len(words))
                covered.append(sum(t[2] for t in greedy_tiles(document, words, min(SHINGLE, len(words)))))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["item_id"], pa.array(sizes, pa.int64()), pa.array(covered, pa.int64())],
                ["doc_id", "item_id", "n_words", "n_covered"])

    schema = f"doc_id long, item_id {items.schema['item_id'].dataType.simpleString()}, n_words long, n_covered long"
    return both.mapInArrow(tiled, schema).where(F.expr(f"100 * n_covered >= {int(percent)} * n_words")).distinct()
