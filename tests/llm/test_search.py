from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from pomona.llm import search
from pomona.llm.search import rank_documents

from .rows import documents, lower, random_text


def terms(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower(text))


def by_hand(texts, queries, k):
    counts = {i: Counter(terms(t)) for i, t in enumerate(texts)}
    n = {i: sum(c.values()) for i, c in counts.items()}
    n_docs, total = sum(x > 0 for x in n.values()), sum(n.values())
    rows = []
    for item, query in queries:
        scores = Counter()
        for term in terms(query):
            df = sum(term in c for c in counts.values())
            weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1)))
            for i, c in counts.items():
                if c[term]:
                    m = 100 - 25 + 25 * n[i] * n_docs // total
                    scores[i] += weight * (1_000_000_000 * c[term] // (1000 * c[term] + 12 * m))
        best = sorted((-s, i) for i, s in scores.items() if s > 0)[:k]
        rows += [(item, rank, i, -s) for rank, (s, i) in enumerate(best, 1)]
    return sorted(rows, key=str)


@pytest.mark.parametrize("bytes_of_index, cells", [(1 << 25, 1 << 21), (300, 50)])
def test_ranks_match_scoring_every_document(spark, monkeypatch, bytes_of_index, cells):
    monkeypatch.setattr(search, "INDEX_BYTES", bytes_of_index)
    monkeypatch.setattr(search, "CELLS", cells)
    monkeypatch.setattr(search, "GATHERED", cells)
    rng = random.Random(3)
    texts = [random_text(rng, rng.randint(1, 60), 90) for _ in range(300)]
    texts += texts[:30]  # equal texts have equal scores
    texts += [None, "", " .,; ", "É É w1", "W1 w1-w2_w3", "w5 " * 20_000]
    queries = [(i, random_text(rng, 12, 90)) for i in range(25)]
    queries += [(7, "w1 w1 w2"), (7, "w1 w1 w2"), (None, "é É w3"), (90, None), (91, ""), (92, "unheard of")]
    items = spark.createDataFrame([(*q, 1) for q in queries], "item_id long, text string, rank int")
    found = [tuple(r) for r in rank_documents(documents(spark, texts).repartition(5), items, k=9).collect()]
    assert sorted(found, key=str) == by_hand(texts, queries, 9)


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    one = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert rank_documents(documents(spark, ["a"]), none).count() == 0
    assert rank_documents(documents(spark, []), one).count() == 0
    assert rank_documents(documents(spark, [None]), one).count() == 0


def test_documents_without_an_id_are_never_listed(spark):
    docs = spark.createDataFrame([(None, "a b"), (3, "a"), (3, "a"), (4, "c")], "doc_id long, text string")
    items = spark.createDataFrame([("q", "a")], "item_id string, text string")
    assert [(r["item_id"], r["rank"], r["doc_id"]) for r in rank_documents(docs, items).collect()] == [("q", 1, 3), ("q", 2, 3)]
