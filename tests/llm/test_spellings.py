from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from pomona.llm import spellings
from pomona.llm.spellings import letter_runs, spelling_variants

from .rows import documents, lower

LETTERS = "[A-Za-zÀ-ÿ]+"


def one_apart(a: str, b: str) -> bool:
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def by_hand(texts, min_length=7, min_count=2, times=10):
    import re

    counts = Counter(w for t in texts for w in re.findall(LETTERS, lower(t)))
    counts = {w: n for w, n in counts.items() if len(w) >= min_length and n >= min_count}
    found = {}
    for a, n in counts.items():
        near = [b for b in counts if one_apart(a, b)]
        best = min(near, key=lambda b: (-counts[b], b), default=None)
        form = best if best and counts[best] >= times * n else None
        found[a] = [form, a, n, len(near), counts[form] if form else None]
    for a in found:
        while found[found[a][1]][0]:
            found[a][1] = found[found[a][1]][0]
    return {a: tuple(r) for a, r in found.items()}


def misspelled(rng: random.Random, word: str) -> str:
    i, letter = rng.randrange(len(word)), rng.choice("aebéÿ÷")
    return rng.choice([word[:i] + word[i + 1 :], word[:i] + letter + word[i:], word[:i] + letter + word[i + 1 :]])


def some_texts(seed: int) -> list[str | None]:
    rng = random.Random(seed)
    parts = ["an", "be", "ci", "ón", "du", "ea", "aa"]
    bases = ["".join(rng.choices(parts, k=rng.randint(3, 6))) for _ in range(40)]
    words = bases * 3
    for base in bases:
        word = base
        for times in (230, 22, 2):  # misspellings of misspellings
            words += [word] * times
            word = misspelled(rng, word)
        words += [misspelled(rng, base) for _ in range(8)] * 2
    rng.shuffle(words)
    texts = [" ".join(words[i : i + 50]) for i in range(0, len(words), 50)]
    return [*texts, None, "", "1 2", "Ānanbeci,ANANBECI-ananbecí", "x" * 3000 + " " + "x" * 3000, "x" * 2999, "x" * 2999, texts[0].upper()]


@pytest.mark.parametrize("block", [1 << 15, 40])
def test_variants_match_comparing_all_words(spark, monkeypatch, block):
    monkeypatch.setattr(spellings, "BLOCK", block)  # small blocks: words that share an end are split
    texts = some_texts(block)
    rows = spelling_variants(documents(spark, texts).withColumnRenamed("lang", "form")).collect()
    assert len(rows) == len({r["word"] for r in rows})
    found = {r["word"]: (r["form"], r["root"], r["n"], r["n_near"], r["form_n"]) for r in rows}
    expected = by_hand(texts)
    assert found == expected
    assert sum(r[0] is not None for r in expected.values()) > 30
    assert any(r[0] not in (None, r[1]) for r in expected.values())


def test_tables_without_words(spark):
    for texts in ([], [None, "", "short words only"]):
        assert spelling_variants(documents(spark, texts)).count() == 0
    with pytest.raises(ValueError):
        spelling_variants(documents(spark, []), min_length=1)


def test_letter_runs_have_one_byte_for_each_character():
    data, starts, ends, offsets = letter_runs(pa.array(["Ab é日x", None, "ÀB"]))
    runs = [data[a:b].tobytes().decode("latin-1") for a, b in zip(starts, ends, strict=True)]
    assert runs == ["ab", "é", "x", "Àb"]
    assert np.searchsorted(offsets, starts, side="right").tolist() == [1, 1, 1, 3]
