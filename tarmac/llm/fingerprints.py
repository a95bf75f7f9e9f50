"""Document fingerprints that add up: a homomorphic hash of the multiset of a text's paragraphs.

Every paragraph is hashed to a wide vector, and a document's fingerprint is the sum of its
paragraphs' vectors, each coordinate modulo a power of two. So the order of paragraphs doesn't
matter, and paragraphs are added to or taken from a fingerprint without reading the rest of the
text. Coordinates are sums of random bits, hence the cosine of two centred fingerprints estimates
how much of their paragraphs two texts share. Long paragraphs are cut at the ends of sentences, which
keeps the effect of a small edit small. Only native DataFrame functions run here.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# A 64-bit hash gives 63 bits; word j of a fingerprint sums the bits j, j + 21 and j + 42 in fields
# of 20 bits, with a free bit above each field that takes the carry.
_SEEDS = 2
_STRIDE = 21
_BITS = sum(1 << (_STRIDE * f) for f in range(3))
_FIELD = (1 << 20) - 1
_FIELDS = _FIELD * _BITS
PARAGRAPH_END = r"\n|(?<=[.!?]) "


def paragraphs(text: Column) -> Column:
    """The non-empty paragraphs and sentences of a text."""
    return F.filter(F.split(F.coalesce(text, F.lit("")), PARAGRAPH_END), lambda p: p != "")


def fingerprint(text: Column) -> Column:
    """The number of paragraphs followed by the summed words, as an array of bigint."""
    def summed(hashes: Column) -> Column:
        words = [F.transform(F.sequence(F.lit(0), F.lit(_STRIDE - 1)), lambda j: _summed_word(hashes, seed, j))
                 for seed in range(_SEEDS)]
        return F.concat(F.array(F.size(hashes).cast("bigint")), *words)

    hashes = F.transform(paragraphs(text), lambda p: F.array(*[F.xxhash64(p, F.lit(seed)) for seed in range(_SEEDS)]))
    return F.element_at(F.transform(F.array(hashes), summed), 1)  # an array of one, so that the text is hashed once


def _summed_word(hashes: Column, seed: int, shift: Column) -> Column:
    def add(total: Column, drawn: Column) -> Column:
        bits = F.call_function("shiftrightunsigned", F.get(drawn, F.lit(seed)), shift).bitwiseAND(F.lit(_BITS))
        return (total + bits).bitwiseAND(F.lit(_FIELDS))

    return F.aggregate(hashes, F.lit(0).cast("bigint"), add)


def add_fingerprints(a: Column, b: Column) -> Column:
    """The fingerprint of all paragraphs of both."""
    return F.concat(F.array(F.element_at(a, 1) + F.element_at(b, 1)),
                    F.zip_with(_words(a), _words(b), lambda x, y: (x + y).bitwiseAND(F.lit(_FIELDS))))


def subtract_fingerprints(a: Column, b: Column) -> Column:
    """The fingerprint of a's paragraphs without b's, which must be among them."""
    free = F.lit(_BITS << 20)  # lent to every field, so that none borrows from the next
    return F.concat(F.array(F.element_at(a, 1) - F.element_at(b, 1)),
                    F.zip_with(_words(a), _words(b), lambda x, y: (x.bitwiseOR(free) - y).bitwiseAND(F.lit(_FIELDS))))


def fingerprint_text(a: Column) -> Column:
    """A fingerprint as hexadecimal text."""
    return F.array_join(F.transform(a, lambda x: F.lower(F.hex(x))), ".")


def likeness(a: Column, b: Column) -> Column:
    """The estimated share of common paragraphs, from 0 to 1; two empty texts are alike."""
    dot = _dot(a, b) / F.sqrt(_dot(a, a) * _dot(b, b))
    empty = (F.element_at(a, 1) == 0) | (F.element_at(b, 1) == 0)
    return F.when(a == b, 1.0).when(empty, 0.0).otherwise(F.greatest(F.lit(0.0), F.least(F.lit(1.0), dot)))


def _words(a: Column) -> Column:
    return F.slice(a, 2, _SEEDS * _STRIDE)


def _dot(a: Column, b: Column) -> Column:
    """The product of two fingerprints whose fields are centred on half the number of paragraphs."""
    def centred(word: Column, f: int, of: Column) -> Column:
        return F.shiftright(word, _STRIDE * f).bitwiseAND(F.lit(_FIELD)) * 2.0 - F.element_at(of, 1)
    products = F.zip_with(_words(a), _words(b), lambda x, y: reduce(
        Column.__add__, [centred(x, f, a) * centred(y, f, b) for f in range(3)]))
    return F.aggregate(products, F.lit(0.0), lambda total, x: total + x) + F.lit(1e-9)


def with_next_text(docs: DataFrame, rows_per_range: int = 5000) -> DataFrame:
    """doc_id, text, its fingerprint (sums), and next_text and next_sums of the following document in ascending doc_id order.

    The last document is followed by the first. Documents are dealt out in ranges of doc_id, each
    sorted on its own, and a range's last document takes the first one of the next range that has any.
    A null text counts as empty; null ids come first, rows with equal ids in a fixed order.
    """
    span = docs.agg(F.min("doc_id"), F.max("doc_id"), F.count("*")).first()
    low, high, rows = (span[0] or 0), (span[1] or 0), span[2]
    width = float(high - low + 1) / max(1, rows // rows_per_range)
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).withColumn(
        "range", F.coalesce(F.floor((F.col("doc_id").cast("double") - low) / width), F.lit(-1)))
    order = F.struct("doc_id", F.xxhash64("text"))
    firsts = texts.groupBy("range").agg(F.min_by("text", order).alias("first_text"))
    ranges = firsts.select("range")
    follows = ranges.select(F.col("range").alias("before"), F.coalesce(
        F.lead("range").over(Window.orderBy("range")),
        F.min("range").over(Window.partitionBy())).alias("range"))  # one row per range
    heads = firsts.join(follows, "range").select(F.col("before").alias("range"), "first_text",
                                                 fingerprint(F.col("first_text")).alias("first_sums"))
    inside = Window.partitionBy("range").orderBy("doc_id", F.xxhash64("text"))
    return (texts.withColumn("sums", fingerprint(F.col("text")))
            .withColumn("next", F.lead(F.struct("text", "sums")).over(inside))
            .join(heads, "range")
            .select("doc_id", "text", "sums", F.coalesce("next.text", "first_text").alias("next_text"),
                    F.coalesce("next.sums", "first_sums").alias("next_sums")))
