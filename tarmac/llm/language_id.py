"""Language identification with averaged embeddings of hashed subwords and a linear softmax.

A text's subwords are the runs of two to four bytes inside its words, word ends included. Each is
hashed to a row of an embedding table; the mean of the rows feeds a softmax over the languages.
Embeddings and weights are trained together by stochastic gradient descent. For prediction they fold
into one table of scores per subword, so a text costs a few look-ups per byte.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, DoubleType, StringType, StructType

from tarmac.llm.words import text_slices

UNDETERMINED = "und"
_BUCKET_BITS = 15
_BUCKETS = 1 << _BUCKET_BITS
_SIZES = (2, 3, 4)
_PREDICTED = ("lang_pred", "score", "rejected")


def letters(text: Column) -> Column:
    """Lower-case words of letters alone, between single spaces; a text without letters gives one space."""
    words = F.btrim(F.lower(F.regexp_replace(text, r"[^\p{L}\p{M}]+", " ")))
    return F.when(text.rlike(r"\p{L}"), F.concat(F.lit(" "), words, F.lit(" "))).otherwise(" ")  # marks alone are no letters


def subword_buckets(data: np.ndarray) -> Iterator[np.ndarray]:
    """For each subword size, the bucket at every byte of texts from ``letters``; ``_BUCKETS`` where none starts."""
    space = np.append(data == 0x20, np.ones(max(_SIZES), dtype=bool))
    padded = np.append(data, np.full(max(_SIZES), 0x20, dtype=np.uint8)).astype(np.uint32)
    hashed, inner = padded[:len(data)].copy(), np.zeros(len(data), dtype=bool)
    for size in range(2, max(_SIZES) + 1):
        hashed = hashed * np.uint32(0x01000193) + padded[size - 1:len(data) + size - 1]
        if size > 2:
            inner |= space[size - 2:len(data) + size - 2]
        if size in _SIZES:
            bucket = ((hashed ^ (hashed >> np.uint32(15))) * np.uint32(0x9E3779B1)) >> np.uint32(32 - _BUCKET_BITS)
            none = inner | (space[:len(data)] & space[1:len(data) + 1])
            yield np.where(none, _BUCKETS, bucket.astype(np.int64))


@dataclass
class LanguageModel:
    """``scores`` has a row per bucket and a column per language; the last row is zero."""

    languages: list[str]
    scores: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    least: float = 0.0

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(index of the best language, or -1 without letters; its calibrated probability) of texts from ``letters``."""
        texts = texts.cast(pa.large_string())
        starts = np.frombuffer(texts.buffers()[1], dtype=np.int64)[texts.offset:texts.offset + len(texts) + 1]
        data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[starts[0]:starts[-1]]
        starts = starts[:-1] - starts[0]
        total, seen = np.zeros((len(texts), len(self.languages))), np.zeros(len(texts))
        for buckets in subword_buckets(data):
            seen += np.add.reduceat((buckets != _BUCKETS).astype(np.float64), starts)
            for k in range(len(self.languages)):
                total[:, k] += np.add.reduceat(np.take(self.scores[:, k], buckets), starts, dtype=np.float64)
        chances = softmax((total / np.maximum(seen, 1)[:, None] + self.bias) / self.temperature)
        return np.where(seen > 0, chances.argmax(axis=1), -1), np.where(seen > 0, chances.max(axis=1), 0.0)


def softmax(x: np.ndarray) -> np.ndarray:
    x = np.exp(x - x.max(axis=-1, keepdims=True))
    return x / x.sum(axis=-1, keepdims=True)


def _examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Bucket shares of each whole text and of three short passages of it, which teach the model short texts."""
    for batch in batches:
        rows = []
        for text, lang in zip(batch["plain"].to_pylist(), batch["lang"].to_pylist()):
            words, rng = text.split(), np.random.default_rng(zlib.crc32(text.encode()))
            spans = [(at := int(rng.integers(len(words))), at + int(size)) for size in rng.integers(1, 30, 3)] if words else []
            for number, part in enumerate([text, *(f" {' '.join(words[a:b])} " for a, b in spans)]):
                buckets, counts = np.unique(np.concatenate(list(subword_buckets(np.frombuffer(part.encode(), dtype=np.uint8)))), return_counts=True)
                inside = buckets != _BUCKETS
                if inside.any():
                    rows.append((lang, number == 0, buckets[inside].astype(np.uint16).tobytes(), counts[inside].astype(np.float32).tobytes()))
        yield pa.RecordBatch.from_arrays(
            [pa.array(x, t) for x, t in zip(list(zip(*rows)) or [()] * 4, (pa.string(), pa.bool_(), pa.binary(), pa.binary()))],
            ["lang", "whole", "buckets", "counts"])


def train_language_model(labelled: DataFrame, documents: int = 2000, dimensions: int = 16, epochs: int = 6,
                         rate: float = 0.5, refused: float = 0.001, seed: int = 7) -> LanguageModel | None:
    """A model of the languages in ``labelled`` (columns doc_id, text and lang), or None without any.

    It is fitted to ``documents`` of them at most, drawn by a hash of the id, with ``dimensions`` numbers per subword. A fifth
    is held back to calibrate probabilities (by a temperature) and rejection: ``refused`` is the
    share of rightly predicted texts that the threshold may reject.
    """
    usable = labelled.where("doc_id IS NOT NULL AND text IS NOT NULL AND lang IS NOT NULL")
    chosen = usable.select("doc_id").orderBy(F.xxhash64("doc_id", F.lit(seed)), "doc_id").limit(documents)
    sample = usable.join(chosen.distinct(), "doc_id", "left_semi").select(letters(F.col("text")).alias("plain"), "lang")
    rows = sample.mapInArrow(_examples, "lang string, whole boolean, buckets binary, counts binary").toArrow().to_pylist()
    rows.sort(key=lambda r: (r["lang"], r["buckets"], r["counts"]))  # reruns see one order
    languages = sorted({r["lang"] for r in rows})
    if not languages:
        return None
    data = []
    for row in rows:
        counts = np.frombuffer(row["counts"], dtype=np.float32)
        data.append((np.frombuffer(row["buckets"], dtype=np.uint16), counts / counts.sum(), languages.index(row["lang"])))
    rng = np.random.default_rng(seed)
    order = rng.permutation(len(data))
    held, used = order[:len(order) // 5], order[len(order) // 5:]
    table = rng.uniform(-1 / dimensions, 1 / dimensions, (_BUCKETS + 1, dimensions)).astype(np.float32)
    weights, bias = np.zeros((dimensions, len(languages)), dtype=np.float32), np.zeros(len(languages), dtype=np.float32)
    steps, done = epochs * len(used), 0
    for _ in range(epochs):
        for k in rng.permutation(used):
            buckets, shares, lang = data[k]
            now = rate * (1 - done / steps)
            done += 1
            mean = shares @ table[buckets]
            error = softmax(mean @ weights + bias)
            error[lang] -= 1
            # An average spreads the step over many rows; the factor gives it back its size.
            table[buckets] -= np.outer(shares * (now * len(shares) ** 0.5), weights @ error)
            weights -= now * np.outer(mean, error)
            bias -= now * error
    table[_BUCKETS] = 0
    model = LanguageModel(languages, (table @ weights).astype(np.float32), bias.astype(np.float64))
    if len(held):
        raw = np.array([data[k][1] @ model.scores[data[k][0]] + bias for k in held], dtype=np.float64)
        truth = np.array([data[k][2] for k in held])
        losses = {t: -np.log(softmax(raw / t)[np.arange(len(held)), truth] + 1e-12).mean() for t in np.geomspace(0.1, 10, 41)}
        model.temperature = float(min(losses, key=losses.get))
        chances = softmax(raw / model.temperature)
        whole = np.array([rows[k]["whole"] for k in held])
        right = chances.max(axis=1)[(chances.argmax(axis=1) == truth) & whole]
        model.least = float(np.quantile(right, refused, method="lower")) if len(right) else 0.0
        model.least = min(model.least, 0.5)  # a language more likely than all others together is never rejected
    return model


def identify_languages(docs: DataFrame, model: LanguageModel | None) -> DataFrame:
    """Add ``lang_pred``, ``score`` (0 to 1) and ``rejected`` to every row of ``docs``, by its column text alone.

    A text that is null or has no letter is ``und`` with score 0 and rejected, and so is every text
    without a model. Columns of these names are replaced; rows, repeated ones too, stay as they are.
    """
    base = docs.drop(*_PREDICTED)
    schema = StructType([*base.schema.fields])
    for name, kind in zip(_PREDICTED, (StringType(), DoubleType(), BooleanType())):
        schema = schema.add(name, kind)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*(model.languages if model else []), UNDETERMINED], dtype=object)
        for batch in batches:
            for part in text_slices(batch, "_letters"):
                best, score = model.predict(part["_letters"]) if model else (np.full(part.num_rows, -1), np.zeros(part.num_rows))
                refused = (best < 0) | (score < (model.least if model else 1))
                kept = part.drop_columns(["_letters"])
                yield pa.RecordBatch.from_arrays(
                    [*kept.columns, pa.array(names[best], pa.string()), pa.array(score), pa.array(refused)],
                    [*kept.schema.names, *_PREDICTED])

    return base.withColumn("_letters", letters(F.col("text"))).mapInArrow(predict, schema)
