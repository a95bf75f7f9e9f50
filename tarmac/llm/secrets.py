"""Finding credentials in texts: known forms, and random strings that a tokenizer encodes badly.

A vocabulary of common pieces covers words and names with few tokens but random strings with many,
so few characters per token expose keys of unknown form. Digests, UUIDs and plain numbers, which
look random but are no secrets, are left out first.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

KINDS = ("assign", "access", "hex", "random")
_ASSIGNED = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII | re.IGNORECASE)
_ACCESS_KEY = re.compile(r"AKIA[A-Z0-9]{16,}")
_HEX = re.compile(r"[0-9a-f]{24,}")
_UNBROKEN = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
_DIGEST = re.compile(r"(?:[0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128})$", re.IGNORECASE)
_UUID = re.compile(r"[0-9a-f]{8}(?:-[0-9a-f]{4}){3}-[0-9a-f]{12}$", re.IGNORECASE)
_NUMBERS = re.compile(r"[0-9/_=+-]+$")
# How the ranked vocabulary expects texts to be split.
_PIECES = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def known_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of assigned credentials, access keys and long hexadecimal strings, in order."""
    found = []
    if "=" in text or ":" in text:
        found += [(m.start(), 0, m.end()) for m in _ASSIGNED.finditer(text) if len(m[2]) >= 6]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS_KEY.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def looks_named(string: str) -> bool:
    """Whether an unbroken string is a digest, a UUID or made of numbers alone."""
    return bool(_DIGEST.match(string) or _UUID.match(string) or _NUMBERS.match(string))


class RandomStrings:
    """Finds unbroken strings with few characters per token under a ranked byte-pair vocabulary."""

    def __init__(self, ranks: bytes, most_per_token: float):
        import tiktoken

        pairs = (line.split() for line in ranks.splitlines() if line)
        self._encoding = tiktoken.Encoding("ranked", pat_str=_PIECES, special_tokens={}, mergeable_ranks={
            base64.b64decode(piece): int(rank) for piece, rank in pairs})
        self._most = most_per_token

    def find(self, text: str, taken: list[tuple[int, int, int]]) -> list[tuple[int, int, int]]:
        """(start, kind, end) of random strings outside the spans already taken."""
        found = []
        for m in _UNBROKEN.finditer(text):
            string = m[0]
            if looks_named(string) or any(a < m.end() and m.start() < b for a, _, b in taken):
                continue
            if len(string) < self._most * len(self._encoding.encode_ordinary(string)):
                found.append((m.start(), 3, m.end()))
        return found


def scan_secrets(docs: DataFrame, ranks: bytes, most_per_token: float = 2.0) -> DataFrame:
    """doc_id, counts per kind and the spans of all secrets for every row of ``docs`` (columns doc_id and text).

    ``ranks`` is the content of a ranked vocabulary file. Spans read ``kind:start:end`` in code points,
    end exclusive, ordered by start and joined by commas; ``base_sha256`` digests those of the known
    forms. A null or empty text has none. Repeated rows each get their result; an empty table gives none.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        random_strings = RandomStrings(ranks, most_per_token)
        for batch in batches:
            counts, digests, spans = [], [], []
            for text in batch["text"]:
                text = text.as_py() or ""
                base = known_secrets(text)
                more = random_strings.find(text, base)
                written = ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in base)
                counts.append([sum(k == kind for _, k, _ in base) for kind in range(3)] + [len(more)])
                digests.append(hashlib.sha256(written.encode()).hexdigest())
                spans.append(",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in sorted(base + more)))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], *[pa.array([c[kind] for c in counts], pa.int64()) for kind in range(3)],
                 pa.array(digests, pa.string()), pa.array(spans, pa.string()), pa.array([c[3] for c in counts], pa.int64())],
                ["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans", "n_random"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        scan, "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string, n_random long")
