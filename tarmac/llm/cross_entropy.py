"""Scoring documents by cross-entropy difference: how much more a target domain expects them than the corpus at large.

Two word bigram models are matched: one vocabulary, the same smoothing, and background counts scaled to
the target's size, so that neither gains from having seen more. Both have two parts. A table of fixed size tells how
the most frequent words follow each other; all other words share one entry in it. How likely each of those is among
them comes from a Spark table with the counts of every single word, which grows with the corpus. A word's
probability is the product of both. Counts cover every document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tarmac.llm.words import text_slices, word_hashes
from tarmac.session import materialise

_OTHER, _END = 0, 1
_HELD_WORDS = 2_000_000


@dataclass
class BigramModels:
    """Losses in nats per (word, next word), as square tables over the shared vocabulary."""

    words: np.ndarray  # sorted hashes; the k-th is entry k + 2
    target: np.ndarray
    background: np.ndarray
    others: DataFrame  # word, target_loss and background_loss of every other word, given that it is one


def word_pairs(texts: pa.Array, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(first pair of each text plus the end, pairs as entry * size + next entry), ends of texts included."""
    offsets, hashes = word_hashes(texts)
    found = np.minimum(np.searchsorted(words, hashes), max(len(words) - 1, 0))
    entries = np.where(words[found] == hashes, found + 2, _OTHER) if len(words) else np.zeros(len(hashes), dtype=np.int64)
    stream = np.append(np.insert(entries, offsets[:-1], _END), _END)
    return offsets + np.arange(len(offsets)), stream[:-1] * (len(words) + 2) + stream[1:]


def other_words(texts: pa.Array, words: np.ndarray) -> list[np.ndarray]:
    """Per text the hashes of those of its words that aren't among ``words``, repeated ones each."""
    offsets, hashes = word_hashes(texts)
    known = np.isin(hashes, words)
    return [hashes[a:b][~known[a:b]] for a, b in zip(offsets[:-1], offsets[1:])]


def word_counts(docs: DataFrame) -> DataFrame:
    """How often every word occurs in the rows with a true ``is_target`` and in all rows (columns word, target and background)."""
    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words, seen = np.empty(0, dtype=np.uint64), np.empty((2, 0))

        def rows() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), *(pa.array(n.astype(np.int64)) for n in seen)], ["word", "target", "background"])

        for batch in batches:
            for part in text_slices(batch):
                offsets, new = word_hashes(part["text"])
                chosen = np.repeat(np.asarray(part["is_target"].fill_null(False).to_numpy(zero_copy_only=False), dtype=float), np.diff(offsets))
                new, place = np.unique(new, return_inverse=True)
                added = np.stack((np.bincount(place, chosen, len(new)), np.bincount(place, minlength=len(new))))
                words, place = np.unique(np.concatenate((words, new)), return_inverse=True)
                seen = np.stack([np.bincount(place, n, len(words)) for n in np.concatenate((seen, added), axis=1)])
                if len(words) > _HELD_WORDS:
                    yield rows()
                    words, seen = words[:0], seen[:, :0]
        yield rows()

    return materialise(docs.select("text", "is_target").mapInArrow(counts, "word long, target long, background long")
                       .groupBy("word").agg(F.sum("target").alias("target"), F.sum("background").alias("background")), "word-counts")


def frequent_words(counts: DataFrame, size: int) -> DataFrame:
    """The ``size`` most frequent words of all texts; ties go to the smaller hash."""
    return counts.orderBy(F.desc("background"), "word").limit(size).select("word")


def other_losses(counts: DataFrame, prior: float) -> DataFrame:
    """Losses of all counted words in both models (columns word, target_loss and background_loss).

    The target's counts are pulled to the words' shares in the whole corpus by ``prior`` pseudo-counts.
    """
    target, background = counts.agg(F.coalesce(F.sum("target"), F.lit(0)), F.coalesce(F.sum("background"), F.lit(0))).first()
    share = F.col("background") / F.lit(float(max(background, 1)))
    return counts.select("word", (-F.log((F.col("target") + prior * share) / F.lit(target + prior))).alias("target_loss"), (-F.log(share)).alias("background_loss"))


def _losses(counts: np.ndarray, scale: float, prior: float) -> np.ndarray:
    """Negative log probabilities of each next word, pulled to its overall frequency by ``prior`` pseudo-counts."""
    counts = counts * scale
    single = (counts.sum(axis=0) + 0.5) / (counts.sum() + 0.5 * len(counts))
    return -np.log((counts + prior * single) / (counts.sum(axis=1, keepdims=True) + prior)).astype(np.float32)


def train_bigram_models(docs: DataFrame, vocabulary: int = 2046, prior: float = 50.0) -> BigramModels:
    """Models of the rows with a true ``is_target`` and of all rows of ``docs`` (columns text and is_target).

    ``vocabulary`` words give tables of (vocabulary + 2)² cells, 17 MB each at the default, whatever the corpus.
    Each task adds up its own tables and sends the cells it has seen. A null ``is_target`` counts as false. Without a target
    row the target model is the background's smoothing alone; an empty table gives models without words.
    """
    counted = word_counts(docs)
    frequent = materialise(frequent_words(counted, vocabulary), "frequent-words")
    words = np.sort(np.asarray(frequent.toArrow()["word"], dtype=np.int64).view(np.uint64))
    size = len(words) + 2

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, size * size), dtype=np.int64)
        for batch in batches:
            for part in text_slices(batch):
                starts, pairs = word_pairs(part["text"], words)
                chosen = np.repeat(np.asarray(part["is_target"].fill_null(False).to_numpy(zero_copy_only=False), dtype=bool), np.diff(starts))
                for table, own in zip(total, (pairs[chosen], pairs)):
                    cells, n = np.unique(own, return_counts=True)
                    table[cells] += n
        total[:, _END * size + _END] = 0  # texts without words
        seen = np.flatnonzero(total[1])
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[0, seen]), pa.array(total[1, seen])], ["pair", "target", "background"])

    found = (docs.select("text", "is_target").mapInArrow(counts, "pair long, target long, background long")
             .groupBy("pair").agg(F.sum("target").alias("target"), F.sum("background").alias("background")).toArrow())
    tables = np.zeros((2, size * size))
    for table, name in zip(tables, ("target", "background")):
        table[np.asarray(found["pair"])] = np.asarray(found[name])
    target, background = tables.reshape(2, size, size)
    return BigramModels(words, _losses(target, 1.0, prior), _losses(background, target.sum() / max(background.sum(), 1), prior),
                        other_losses(counted.join(F.broadcast(frequent), "word", "left_anti"), prior))


def score_documents(docs: DataFrame, models: BigramModels) -> DataFrame:
    """doc_id, n_words, target_loss, background_loss and difference for every row of ``docs`` (columns doc_id and text).

    Losses are nats per word, the end of the text included; the lower the difference, the more a text is
    like the target. A text without words, null too, has no losses. Repeated rows each get their score.
    """
    words, tables = models.words, (models.target, models.background)

    def scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in text_slices(batch):
                starts, pairs = word_pairs(part["text"], words)
                losses = [pa.array(np.add.reduceat(table.ravel()[pairs], starts[:-1], dtype=np.float64)) for table in tables]
                found = [np.unique(w, return_counts=True) for w in other_words(part["text"], words)]
                counted = [np.concatenate(column).astype(kind) for column, kind in zip(zip(*found), (np.uint64, np.int32))]
                others = pa.ListArray.from_arrays(pa.array(np.cumsum([0, *(len(w) for w, _ in found)]), pa.int32()), pa.StructArray.from_arrays(
                    [pa.array(counted[0].view(np.int64)), pa.array(counted[1])], ["word", "times"]))
                yield pa.RecordBatch.from_arrays([part["row"], part["doc_id"], pa.array(np.diff(starts) - 1), *losses, others],
                                                 ["row", "doc_id", "n_words", "target", "background", "others"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.col("doc_id").cast("long").alias("doc_id"), "text")
    rows = materialise(rows.mapInArrow(scores, "row long, doc_id long, n_words long, target double, background double, others array<struct<word:long, times:int>>"), "losses")
    # A word that the models have never seen is as likely as the rarest they know.
    unseen = models.others.agg(F.max("target_loss"), F.max("background_loss")).first()
    added = (rows.select("row", F.inline("others")).join(models.others, "word", "left").groupBy("row")
             .agg(*[F.sum(F.col("times") * F.coalesce(c, F.lit(most or 0.0))).alias(c) for c, most in zip(("target_loss", "background_loss"), unseen)]))
    mean = lambda c: F.when(F.col("n_words") > 0, (F.col(c) + F.coalesce(f"{c}_loss", F.lit(0.0))) / (F.col("n_words") + 1)).alias(f"{c}_loss")
    return (rows.drop("others").join(added, "row", "left").select("doc_id", "n_words", mean("target"), mean("background"))
            .withColumn("difference", F.col("target_loss") - F.col("background_loss")))
