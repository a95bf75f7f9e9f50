"""Token ids of a corpus as wavelet matrix files in the order of given columns."""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import islice
from string import punctuation

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tarmac.llm.wavelet import WaveletFile, pack
from tarmac.llm.words import text_slices
from tarmac.session import materialise

SHARD_TOKENS = 2_000_000
END_ID = 0
_REMEMBERED = 300_000
_AT_ONCE = 5_000
# A space next to other white space, or at an end, may share a token with it.
_UNSAFE_SPACE = re.compile(r" (?:\s|$|(?<=\s )|(?<=^ ))")


class TextEncoder:
    """Ids of whole texts from a tokenizer whose splits never reach over a single space between words.

    Each distinct word is encoded once and remembered, up to a bounded number of words; a text with
    other white space around its spaces is encoded in one piece. The ids are those of the whole text.
    """

    def __init__(self, definition: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")  # Spark runs a task per core already
        from tokenizers import Tokenizer
        from tokenizers.pre_tokenizers import ByteLevel

        self._tokenizer = Tokenizer.from_str(definition)
        self._known: dict[str, bytes] = {}
        self._endings: dict[str, bytes] = {}
        # A byte-level splitter never cuts a space and letters, so such a word can go straight to the model.
        told = json.loads(definition)
        splitter = told.get("pre_tokenizer") or {}
        self._letters_whole = (splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True)
                               and not told.get("normalizer"))
        self._bytes = ByteLevel(add_prefix_space=False, use_regex=False)

    def _encode(self, texts: list[str]) -> list[bytes]:
        return [np.array(e.ids, dtype="<u4").tobytes() for at in range(0, len(texts), _AT_ONCE)
                for e in self._tokenizer.encode_batch_fast(texts[at:at + _AT_ONCE], add_special_tokens=False)]

    def _encode_words(self, words: set[str]) -> Iterator[tuple[str, bytes]]:
        """Ids of words that follow a space."""
        space, tokenize = self._bytes.pre_tokenize_str(" ")[0][0], self._tokenizer.model.tokenize
        rest, stems = [], {}
        for word in words:
            stem = word.rstrip(punctuation)  # which is split off letters, too
            if not (self._letters_whole and stem.isalpha()):
                rest.append(word)
                continue
            ids = self._known.get(stem) or stems.get(stem)
            if ids is None:
                plain = space + stem if stem.isascii() else self._bytes.pre_tokenize_str(" " + stem)[0][0]
                ids = stems[stem] = array("I", [token.id for token in tokenize(plain)]).tobytes()
            yield word, ids + self._ending(word[len(stem):]) if len(stem) < len(word) else ids
        yield from zip(rest, self._encode([" " + word for word in rest]))

    def _ending(self, marks: str) -> bytes:
        if marks not in self._endings:
            if len(self._endings) > _REMEMBERED:
                self._endings.clear()
            self._endings[marks] = self._encode([marks])[0]
        return self._endings[marks]

    def encode(self, texts: list[str]) -> list[np.ndarray]:
        split = [[text] if _UNSAFE_SPACE.search(text) else text.split(" ") for text in texts]
        needed = {word for words in split for word in islice(words, 1, None)}
        if len(self._known) > _REMEMBERED:  # frequent words are among those of any run of texts
            self._known = {word: self._known[word] for word in needed & self._known.keys()}
        known = self._known
        known.update(self._encode_words(needed - known.keys()))
        firsts = self._encode([words[0] for words in split])
        return [np.frombuffer(b"".join([first, *map(known.__getitem__, islice(words, 1, None))]), dtype="<u4")
                for first, words in zip(firsts, split)]


@lru_cache(maxsize=1)
def text_encoder(definition: str) -> TextEncoder:
    """The encoder of this worker, whose words outlive a task."""
    return TextEncoder(definition)


def write_token_files(docs: DataFrame, tokenizer: str, path: str, shard_tokens: int = SHARD_TOKENS,
                      order: Sequence[str] = ("doc_id",)) -> None:
    """Write the ids of every text of ``docs`` (columns doc_id and text) to wavelet matrix files below a new ``path``.

    ``tokenizer`` is a tokenizer definition in JSON. Each document's ids are followed by id 0; documents are in
    ascending order of the columns ``order``, nulls first, over all files, and never cut. A null text is an empty one.
    A file holds about ``shard_tokens`` ids. Spark's writer commits the files, so a lost task leaves none
    behind; it ends each with a line break, which readers skip. An empty table gives no file with content.
    """
    def shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, partition = text_encoder(tokenizer), TaskContext.get().partitionId()
        ids, names, held, number = [], [], 0, 0

        def shard() -> pa.RecordBatch:
            data = pack(np.concatenate(ids), np.array(names, dtype=np.int64), np.array([len(x) for x in ids]), (partition, number))
            return pa.RecordBatch.from_arrays([pa.array([data], pa.binary())], ["data"])

        for batch in batches:
            for part in text_slices(batch):
                for name, own in zip(part["doc_id"].to_pylist(), encoder.encode([t or "" for t in part["text"].to_pylist()])):
                    ids.append(np.append(own, np.uint32(END_ID)))
                    names.append(_NO_ID if name is None else name)
                    held += len(own) + 1
                    if held >= shard_tokens:
                        yield shard()
                        ids, names, held, number = [], [], 0, number + 1
        if ids:
            yield shard()

    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", *[c for c in order if c != "doc_id"]).repartitionByRange(*order)
    packed = ordered.sortWithinPartitions(*order, F.xxhash64("text")).mapInArrow(shards, "data binary")
    packed.select(F.col("data").cast("string")).write.option("maxRecordsPerFile", 1).text(path)


_NO_ID = -(1 << 63)


def read_token_files(spark: SparkSession, path: str) -> DataFrame:
    """doc_id, start, n_tokens and ids_crc32 of every document, from the files below ``path``.

    ``start`` counts the ids of all documents before it over all files.
    """
    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch["content"]:
                if content.as_buffer().size <= 1:
                    continue
                file = WaveletFile(content.as_buffer())
                ids, ends = file.ids().astype("<u4"), np.cumsum(file.doc_lengths)
                starts = ends - file.doc_lengths
                checks = [zlib.crc32(ids[a:b]) for a, b in zip(starts, ends)]
                rows = len(ends)
                yield pa.RecordBatch.from_arrays([
                    pa.array(file.doc_ids, mask=file.doc_ids == _NO_ID), pa.array([file.place[0]] * rows, pa.int64()),
                    pa.array([file.place[1]] * rows, pa.int64()), pa.array(starts, pa.int64()),
                    pa.array(file.doc_lengths, pa.int64()), pa.array(checks, pa.int64()),
                ], ["doc_id", "part", "number", "inner", "n_tokens", "ids_crc32"])

    files = spark.read.format("binaryFile").load(path).select("content")
    found = materialise(files.mapInArrow(
        documents, "doc_id long, part long, number long, inner long, n_tokens long, ids_crc32 long"), "token-documents")
    # One row per file: a running sum over the files gives each one's first position.
    sizes = found.groupBy("part", "number").agg(F.sum("n_tokens").alias("size"))
    earlier = Window.orderBy("part", "number").rowsBetween(Window.unboundedPreceding, -1)
    starts = sizes.select("part", "number", F.coalesce(F.sum("size").over(earlier), F.lit(0)).alias("base"))
    return found.join(starts, ["part", "number"]).select(
        "doc_id", (F.col("base") + F.col("inner")).alias("start"), "n_tokens", "ids_crc32")
