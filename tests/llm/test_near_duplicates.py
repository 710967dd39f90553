from __future__ import annotations

import random

import numpy as np

from pomona.llm.near_duplicates import group_near_duplicates
from pomona.llm.sketches import estimate_jaccard, merge, registers
from pomona.operators.components import connected_components

from .rows import documents, lower, random_text, words


def by_hand(texts, size, threshold=0.8):
    """(set size, smallest linked row) of each text, comparing all pairs."""
    sets = []
    for text in texts:
        w = words(lower(text))
        sets.append({tuple(w[i : i + size]) for i in range(len(w) - size + 1)} or ({tuple(w)} if w else set()))
    root = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if root[i] != root[j] and a and len(a & b) >= threshold * len(a | b):
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return [(len(s), r) for s, r in zip(sets, root)]


def edited(rng, text, n):
    w = text.split()
    for _ in range(n):
        w[rng.randrange(len(w))] = f"new{rng.randrange(10**6)}"
    return " ".join(w)


def test_groups_match_all_pairs(spark):
    rng = random.Random(7)
    base = random_text(rng, 80, 10**6)
    texts = [base] + [edited(rng, base, rng.randint(1, 9)) for _ in range(300)]  # many are linked through others only
    chain = [random_text(rng, 60, 10**6)]
    for _ in range(40):
        chain.append(edited(rng, chain[-1], 2))
    texts += chain + [random_text(rng, 50) for _ in range(100)]
    texts += [None, "", " ", None, "one", "ONE", "one two", base.upper(), "é é"]
    rng.shuffle(texts)
    found = {r["doc_id"]: r for r in group_near_duplicates(documents(spark, texts), shingle=2).collect()}
    assert len(found) == len(texts)
    for i, (size, root) in enumerate(by_hand(texts, 2)):
        assert (found[i]["n_shingles"], found[i]["component_id"], found[i]["kept"]) == (size, root, root == i)


def test_empty_table_and_equal_keys(spark):
    assert group_near_duplicates(documents(spark, [])).count() == 0
    rows = spark.createDataFrame([(4, "a b c d e f"), (4, "a b c d e f"), (2, "a b c d e f"), (None, None)], "doc_id long, text string")
    found = sorted((r["doc_id"] or -1, r["component_id"]) for r in group_near_duplicates(rows).collect())
    assert found == [(-1, None), (2, 2), (4, 2), (4, 2)]


def test_registers_merge_and_estimate():
    rng = np.random.default_rng(8)
    a = np.sort(rng.integers(0, 1 << 63, 900, dtype=np.uint64))
    b = np.sort(np.concatenate([a[:600], rng.integers(0, 1 << 63, 300, dtype=np.uint64)]))
    sketch = registers(np.array([0, 900, 1800]), np.concatenate([a, b]))
    union = np.unique(np.concatenate([a, b]))
    assert np.array_equal(merge(sketch[0], sketch[1]), registers(np.array([0, len(union)]), union)[0])
    size = np.array([900])
    assert abs(estimate_jaccard(sketch[:1], sketch[1:], size, size)[0] - 0.5) < 0.15


def test_components_of_long_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(200)] + [(1000, 1000 + i) for i in range(1, 300)] + [(5, 5), (7, 6)]
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r["node"]: r["root"] for r in found} == {i: 0 for i in range(201)} | {i: 1000 for i in range(1000, 1300)}
    assert len(found) == 501
    assert connected_components(spark.createDataFrame([], "a long, b long")).count() == 0
