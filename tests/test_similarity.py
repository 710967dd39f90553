"""Similarity search and class geometry against brute-force NumPy on the same items."""

import hashlib

import numpy as np
import pytest

from pomona.operators import similarity as S
from pomona.plans import similarity as P
from pomona.plans.feature_store_sql import _VALID
from tests.oracle import duck


def _items(tables):
    got = duck(f"SELECT path, label, features FROM image_features WHERE {_VALID}", tables)
    by_path = {}
    for rec in got.itertuples(index=False):
        e = by_path.setdefault(rec.path, [[], []])
        e[0].append(np.asarray(rec.features, dtype=np.float64))
        e[1].append(rec.label)
    paths, labels, vecs = [], [], []
    for p in sorted(by_path, key=lambda s: s.encode()):
        v = np.mean(by_path[p][0], axis=0)
        if np.any(v != 0):
            paths.append(p)
            labels.append(min(by_path[p][1], key=lambda s: s.encode()))
            vecs.append(v)
    return paths, labels, np.array(vecs)


def _brute_knn(paths, vecs, k):
    u = vecs / np.linalg.norm(vecs, axis=1, keepdims=True)
    sims = u @ u.T
    out = {}
    for i, p in enumerate(paths):
        order = sorted((j for j in range(len(paths)) if j != i), key=lambda j: (-sims[i, j], paths[j].encode()))
        out[p] = [(paths[j], sims[i, j]) for j in order[:k]]
    return out, sims


@pytest.fixture(scope="module")
def sf01(data_root):
    return f"{data_root}/sf0.1"


@pytest.mark.parametrize("block_rows,route_dims", [(2048, 64), (16, 64), (16, 8)])
def test_exact_knn_matches_brute_force(spark, sf01, block_rows, route_dims):
    paths, _, vecs = _items(sf01)
    want, _ = _brute_knn(paths, vecs, 5)
    it = S.items(spark.read.parquet(f"{sf01}/image_features.parquet"))
    got = S.knn(it, 5, exact=True, block_rows=block_rows, route_dims=route_dims).collect()
    by_path = {}
    for r in got:
        by_path.setdefault(r["path"], {})[r["rank"]] = (r["neighbor_path"], r["similarity"])
    assert set(by_path) == set(want)
    for p, lst in want.items():
        for rank, (n, s) in enumerate(lst, start=1):
            gn, gs = by_path[p][rank]
            assert abs(gs - s) < 1e-9
            if gn != n:
                assert abs(s - dict(lst).get(gn, -9)) < 1e-9


def test_approx_knn_recall(spark, sf01):
    paths, _, vecs = _items(sf01)
    want, sims = _brute_knn(paths, vecs, 5)
    it = S.items(spark.read.parquet(f"{sf01}/image_features.parquet"))
    got = S.knn(it, 5, exact=False, probes=3, candidates=1, block_rows=16).collect()
    found = {}
    index = {p: i for i, p in enumerate(paths)}
    for r in got:
        assert r["path"] != r["neighbor_path"]
        assert abs(r["similarity"] - sims[index[r["path"]], index[r["neighbor_path"]]]) < 1e-6
        found.setdefault(r["path"], set()).add(r["neighbor_path"])
    recall = np.mean([len(found.get(p, set()) & {n for n, _ in lst}) / len(lst) for p, lst in want.items()])
    assert recall >= 0.9


def test_approx_knn_recall_without_clusters(spark):
    vecs = np.random.default_rng(3).normal(size=(6000, 32))
    rows = [(f"p{i:05}", "x", v.tolist()) for i, v in enumerate(vecs)]
    table = spark.createDataFrame(rows, "path string, label string, features array<float>")
    found = S.knn(S.items(table, dim=32), 5, exact=False).toPandas()
    u = vecs / np.linalg.norm(vecs, axis=1, keepdims=True)
    sims = u @ u.T
    np.fill_diagonal(sims, -np.inf)
    want = {(i, j) for i, row in enumerate(np.argpartition(-sims, 4, axis=1)[:, :5]) for j in row}
    got = set(zip(found["path"].str[1:].astype(int), found["neighbor_path"].str[1:].astype(int)))
    assert len(got) == len(found) and len(got & want) >= 0.9 * len(want)


@pytest.mark.parametrize("block_rows", [2048, 16])
def test_near_duplicates_match_brute_force(spark, sf01, block_rows):
    paths, labels, vecs = _items(sf01)
    _, sims = _brute_knn(paths, vecs, 1)
    want = {
        (paths[i], paths[j])
        for i in range(len(paths))
        for j in range(len(paths))
        if paths[i].encode() < paths[j].encode() and sims[i, j] >= 0.995
    }
    it = S.items(spark.read.parquet(f"{sf01}/image_features.parquet"))
    got = S.pairs_above(it, 0.995, block_rows=block_rows).collect()
    assert {(r["path_a"], r["path_b"]) for r in got} == want
    lab = dict(zip(paths, labels))
    for r in got:
        assert r["same_label"] == (lab[r["path_a"]] == lab[r["path_b"]])


@pytest.mark.parametrize("search", [lambda it: S.knn(it, 2), lambda it: S.pairs_above(it, 0.9)], ids=["nearest", "pairs"])
def test_exact_searches_do_not_shuffle_vectors(spark, search):
    rows = [(f"p{i}", "x", v.tolist()) for i, v in enumerate(np.random.default_rng(5).normal(size=(50, 8)))]
    found = search(S.items(spark.createDataFrame(rows, "path string, label string, features array<float>"), dim=8))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "CartesianProduct" in plan
    assert not [line for line in plan.splitlines() if "Exchange" in line and ("unit" in line or "cell" in line)]


def test_batches_are_assigned_a_few_rows_at_a_time():
    import pandas as pd

    parts = list(S._slices(iter([pd.DataFrame({"vec": range(1200)}), pd.DataFrame({"vec": []})])))
    assert [len(part) for part in parts] == [512, 512, 176]
    assert [v for part in parts for v in part["vec"]] == list(range(1200))


def test_centroid_reports(spark, sf01):
    paths, labels, vecs = _items(sf01)
    names = sorted(set(labels), key=lambda s: s.encode())
    cents = np.array([vecs[[l == n for l in labels]].mean(axis=0) for n in names])
    cu = cents / np.linalg.norm(cents, axis=1, keepdims=True)
    u = vecs / np.linalg.norm(vecs, axis=1, keepdims=True)
    pred = {r["path"]: r for r in P.nearest_centroid_labels(spark, sf01).collect()}
    for i, p in enumerate(paths):
        j = int(np.argmax(cu @ u[i]))
        assert pred[p]["predicted"] == names[j]
        assert abs(pred[p]["similarity"] - float(cu[j] @ u[i])) < 1e-9
    conf = {r["label"]: r for r in P.label_centroid_confusion(spark, sf01).collect()}
    for i, n in enumerate(names):
        s = cu @ cu[i]
        s[i] = -np.inf
        assert conf[n]["nearest_label"] == names[int(np.argmax(s))]
    outl = P.label_outliers(spark, sf01).collect()
    for r in outl:
        i = paths.index(r["path"])
        c = cents[names.index(r["label"])]
        assert abs(r["similarity"] - float(vecs[i] @ c / np.linalg.norm(vecs[i]) / np.linalg.norm(c))) < 1e-9
    per_label = {}
    for r in outl:
        per_label.setdefault(r["label"], []).append(r)
    for n, rows in per_label.items():
        k = sum(1 for l in labels if l == n)
        assert sorted(x["rank"] for x in rows) == list(range(1, min(3, k) + 1))


def test_kmeans_matches_numpy(spark, sf01):
    paths, labels, vecs = _items(sf01)
    names = sorted(set(labels), key=lambda s: s.encode())
    c = np.array([vecs[[l == n for l in labels]].mean(axis=0) for n in names])
    assign = np.full(len(paths), -1)
    for _ in range(20):
        d = ((vecs[:, None, :] - c[None, :, :]) ** 2).sum(axis=2)
        new = np.argmin(d, axis=1)
        changed = np.any(new != assign)
        assign = new
        for j in range(len(names)):
            if np.any(assign == j):
                c[j] = vecs[assign == j].mean(axis=0)
        if not changed:
            break
    got = {r["path"]: r for r in P.kmeans_feature_clusters(spark, sf01).collect()}
    for i, p in enumerate(paths):
        assert got[p]["cluster"] == names[assign[i]]
        assert abs(got[p]["distance"] - np.linalg.norm(vecs[i] - c[assign[i]])) < 1e-6


def test_classifier_beats_centroid_floor(spark, sf01):
    paths, labels, vecs = _items(sf01)
    held = [hashlib.sha256(p.encode()).digest()[0] < 52 for p in paths]
    train = [i for i, h in enumerate(held) if not h]
    names = sorted({labels[i] for i in train}, key=lambda s: s.encode())
    cents = np.array([vecs[[i for i in train if labels[i] == n]].mean(axis=0) for n in names])
    cu = cents / np.linalg.norm(cents, axis=1, keepdims=True)
    floor = 0
    for i, h in enumerate(held):
        if h:
            u = vecs[i] / np.linalg.norm(vecs[i])
            floor += names[int(np.argmax(cu @ u))] == labels[i]
    got = P.image_classifier_train_eval(spark, sf01).collect()
    assert sum(r["n_test"] for r in got) == sum(held)
    assert sum(r["n_correct"] for r in got) >= 0.95 * floor


SQL_CASES = [
    (P.nearest_neighbors_exact, "NEAREST_NEIGHBORS_EXACT_SQL"),
    (P.near_duplicate_feature_pairs, "NEAR_DUPLICATE_FEATURE_PAIRS_SQL"),
    (P.nearest_centroid_labels, "NEAREST_CENTROID_LABELS_SQL"),
    (P.label_centroid_confusion, "LABEL_CENTROID_CONFUSION_SQL"),
    (P.label_outliers, "LABEL_OUTLIERS_SQL"),
]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,name", SQL_CASES, ids=[n for _, n in SQL_CASES])
def test_matches_sql(spark, data_root, which, query, name):
    from pomona.plans import similarity_sql
    from tests.oracle import assert_same

    tables = f"{data_root}/{which}"
    assert_same(query(spark, tables), getattr(similarity_sql, name), tables, digits=8)
