"""Made-up texts for tests: words drawn at random, and documents as odd as real ones get."""

from __future__ import annotations

import random

DDL = "doc_id long, text string, source string, lang string, n_chars long"


def words(n: int, seed: int) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 8))) for _ in range(n)]


def text(n: int, seed: int) -> str:
    return " ".join(words(n, seed))


def documents(spark, texts, ddl: str = DDL):
    """A table of texts, numbered from 0 in order; a pair gives its own id."""
    rows = [t if isinstance(t, tuple) else (k, t) for k, t in enumerate(texts)]
    return spark.createDataFrame([(i, t, f"s{(i or 0) % 3}", None, len(t or "")) for i, t in rows], ddl)


# Null, empty, blank, one word, letters outside ASCII and outside the basic plane, line ends of all kinds, a very long text.
ODD_TEXTS = [None, "", "   ", "word", "É ß ñ 🎈 Ω", "\n\n a \r\n\tb\x0b", "x" * 70_000, text(30_000, 5), "same text here for all", "same text here for all"]
