"""Small tables with the odd rows that every corpus operator must take."""

from __future__ import annotations

import random
import re

SPACES = r"[^\x20\x09-\x0D]+"


def words(text: str | None) -> list[str]:
    return re.findall(SPACES, text or "")


def lower(text: str | None) -> str:
    return re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")


def documents(spark, texts, **extra):
    """(doc_id, text, n_words, lang): the last two are there to clash with new columns."""
    rows = [(i, t, "kept", "en") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, n_words string, lang string")


def random_text(rng: random.Random, n: int, vocabulary: int = 500) -> str:
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))
