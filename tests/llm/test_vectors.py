from __future__ import annotations

import math

import numpy as np
import pytest

from pomona.llm import vectors
from pomona.llm.vectors import group_near_vectors, grow_forest


def by_hand(rows, threshold):
    """(n_links, smallest linked key) of each row, comparing all pairs."""
    units = []
    for _, v in rows:
        good = v and all(x is not None and math.isfinite(x) for x in v) and any(v)
        units.append(np.array(v, float) / np.linalg.norm(v) if good else None)
    root = [key for key, _ in rows]
    n_links = [0] * len(rows)
    for i, a in enumerate(units):
        for j, b in enumerate(units[:i]):
            if a is not None and b is not None and len(a) == len(b) and a @ b >= threshold:
                n_links[i] += 1
                n_links[j] += 1
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    return {key: (n, r, r == key) for (key, _), n, r in zip(rows, n_links, root, strict=True)}


def some_rows(rng, size=24):
    base = rng.standard_normal((500, size))
    crowd = base[0] + 0.12 * rng.standard_normal((260, size))  # near-copies around the threshold
    chain = [base[1]]
    for _ in range(40):
        chain.append(chain[-1] + 0.3 * rng.standard_normal(size))
    table = np.concatenate([base, crowd, chain, base[:60], 3 * base[60:90]]).astype(np.float32)
    rows = [v.tolist() for v in table]
    nan, inf = float("nan"), float("inf")
    rows += [None, None, [], [0.0] * size, [0.0] * size, [nan] * size, [inf, *[1.0] * (size - 1)], [None, *[1.0] * (size - 1)]]
    rows += [[1.0, 2.0], [2.0, 4.0], [1e-30, 2e-30], [1e30, 2e30]]
    order = rng.permutation(len(rows))
    return [(int(key), rows[i]) for key, i in enumerate(order)]


@pytest.mark.parametrize("block", [2048, 64])
def test_groups_match_comparing_all_vectors(spark, monkeypatch, block):
    monkeypatch.setattr(vectors, "BLOCK", block)  # small blocks: deep trees and crowded leaves
    rows = some_rows(np.random.default_rng(block))
    table = spark.createDataFrame([(*r, 1) for r in rows], "vec_id long, embedding array<float>, n_links int")
    found = {r["vec_id"]: (r["n_links"], r["component_id"], r["kept"]) for r in group_near_vectors(table).collect()}
    expected = by_hand(rows, 0.9)
    assert found.keys() == expected.keys()
    links = sum(n for n, _, _ in expected.values())
    assert links > 10_000
    missed = sum(expected[key][0] - found[key][0] for key in expected)
    assert all(found[key][0] <= expected[key][0] for key in expected)  # none that is not there
    assert missed <= 0.002 * links
    assert sum(found[key][1:] != expected[key][1:] for key in expected) <= (0 if block == 2048 else 3)


def test_recall_does_not_fall_with_depth():
    rng = np.random.default_rng(1)
    base = rng.standard_normal((40_000, 64))
    base /= np.linalg.norm(base, axis=1, keepdims=True)
    forest = grow_forest(base, 4_000_000, 0.9)  # leaves of 20 sample vectors
    one = base[:5000]
    aside = rng.standard_normal(one.shape)
    aside -= (aside * one).sum(1, keepdims=True) * one
    other = 0.9 * one + math.sqrt(0.19) * aside / np.linalg.norm(aside, axis=1, keepdims=True)
    met = np.zeros(len(one), bool)
    for tree in range(len(forest.splits)):
        both = [set(zip(*(x.tolist() for x in forest.leaves(tree, v)), strict=True)) for v in (one, other)]
        met[[row for row, _ in both[0] & both[1]]] = True
    assert met.mean() > 0.99


def test_empty_table_and_equal_keys(spark):
    schema = "vec_id long, embedding array<double>"
    assert group_near_vectors(spark.createDataFrame([], schema)).count() == 0
    assert group_near_vectors(spark.createDataFrame([(1, None)], schema)).first()[1:] == (0, 1, True)
    rows = [(4, [1.0, 0.0]), (4, [1.0, 0.0]), (2, [1.0, 0.1]), (None, [0.0, 1.0])]
    found = group_near_vectors(spark.createDataFrame(rows, schema)).collect()
    assert sorted((r["vec_id"] or -1, r["n_links"], r["component_id"]) for r in found) == [
        (-1, 0, None), (2, 2, 2), (4, 2, 2), (4, 2, 2)
    ]
