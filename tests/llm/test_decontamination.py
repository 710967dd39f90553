from __future__ import annotations

import random
import re

import numpy as np

from pomona.llm.decontamination import FMIndex, find_benchmark_passages, suffix_order

from .rows import documents, lower


def by_hand(text, items, window):
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    found = re.findall(pattern, lower(text))
    hit, ids = set(), set()
    for item, passage in items:
        wanted = re.findall(pattern, lower(passage))
        size = min(window, len(wanted))
        for k in range(len(wanted) - size + 1 if wanted else 0):
            for i in range(len(found) - size + 1):
                if found[i : i + size] == wanted[k : k + size]:
                    hit.update(range(i, i + size))
                    ids.add(str(item))
    return len(found), len(hit), sorted(ids)


def test_index_finds_every_occurrence():
    rng = np.random.default_rng(4)
    for _ in range(100):
        text = rng.integers(0, 4, rng.integers(1, 60))
        text[-1] = 0
        order = suffix_order(text)
        assert sorted(order.tolist()) == list(range(len(text)))
        index = FMIndex(text, 3)
        phrase = rng.integers(1, 4, rng.integers(1, 4))
        low, high = index.search(np.array([phrase]))
        found = sorted(index.locate(np.arange(low[0], max(low[0], high[0]))).tolist())
        assert found == [i for i in range(len(text)) if text[i : i + len(phrase)].tolist() == phrase.tolist()]


def test_passages_match_a_plain_search(spark):
    rng = random.Random(5)
    make = lambda n: " ".join(rng.choices(["a", "B", "c", "é", "d."], k=n))
    texts = [make(rng.randint(0, 30)) for _ in range(300)] + [None, "", "..."]
    items = [(k % 9, make(rng.randint(1, 9))) for k in range(12)] + [(20, None), (21, "")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = find_benchmark_passages(documents(spark, texts), benchmark, window=5, cut=True).collect()
    assert len(found) == len(texts)
    for row in found:
        text = texts[row["doc_id"]]
        assert (row["n_words"], row["n_hit"], row["items"]) == by_hand(text, items, 5)
        assert sum(s["end"] - s["first"] for s in row["spans"]) == row["n_hit"]
        if not row["n_hit"]:
            assert row["clean_text"] == text
        else:
            assert by_hand(row["clean_text"], [], 5)[0] == row["n_words"] - row["n_hit"]


def test_no_benchmark_and_no_documents(spark):
    nothing = spark.createDataFrame([], "item_id long, text string")
    assert find_benchmark_passages(documents(spark, ["a b"]), nothing).first()["n_hit"] == 0
    assert find_benchmark_passages(documents(spark, []), nothing).count() == 0
