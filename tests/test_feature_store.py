"""Feature-table reports against reference SQL, plus checks for the non-SQL ones."""

import math
import struct

import pandas as pd
import pytest

from pomona.plans import feature_store as FS
from pomona.plans import feature_store_sql as S
from tests.oracle import assert_same, duck

CASES = [
    (FS.validate_feature_table, S.VALIDATE_FEATURE_TABLE_SQL),
    (FS.feature_conflicts, S.FEATURE_CONFLICTS_SQL),
    (FS.feature_dimension_stats, S.FEATURE_DIMENSION_STATS_SQL),
    (FS.label_centroids, S.LABEL_CENTROIDS_SQL),
    (FS.extraction_coverage_by_label, S.EXTRACTION_COVERAGE_BY_LABEL_SQL),
    (FS.pending_extraction, S.PENDING_EXTRACTION_SQL),
    (FS.orphan_features, S.ORPHAN_FEATURES_SQL),
    (FS.collection_health_report, S.COLLECTION_HEALTH_REPORT_SQL),
    (FS.feature_table_round_trip, S.FEATURE_TABLE_ROUND_TRIP_SQL),
    (FS.dedupe_feature_table, S.DEDUPE_FEATURE_TABLE_SQL),
    (FS.feature_drift_by_day, S.FEATURE_DRIFT_BY_DAY_SQL),
]


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, data_root, which, query, sql):
    tables = f"{data_root}/{which}"
    assert_same(query(spark, tables), sql, tables, digits=7)


def test_text_parses_back_exactly(spark, odd):
    got = FS.features_as_text(spark, odd).toPandas()
    src = duck("SELECT path, label, features FROM image_features", odd)
    assert len(got) == len(src)
    by_key = {}
    for rec in src.itertuples(index=False):
        by_key.setdefault((rec.path, rec.label), []).append(rec.features)
    for rec in got.itertuples(index=False):
        candidates = by_key[(rec.path, rec.label)]
        if rec.features_text is None:
            assert any(c is None or c is pd.NA for c in candidates)
            continue
        assert rec.features_text.startswith("[") and " " not in rec.features_text
        body = rec.features_text[1:-1]
        values = [float(x) for x in body.split(",")] if body else []
        assert all("." in x or x in ("NaN", "Infinity", "-Infinity") for x in body.split(",") if body)

        def same(c):
            if c is None or c is pd.NA or len(c) != len(values):
                return False
            for a, b in zip(c, values):
                fa = struct.unpack("f", struct.pack("f", a))[0]
                if not ((math.isnan(fa) and math.isnan(b)) or fa == b):
                    return False
            return True

        assert any(same(c) for c in candidates)


def test_text_formats_like_java():
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    from pomona.functions.vectors import array_to_text

    df = spark.createDataFrame([([0.1, 0.0, 1e-5, 1.2e7, float("nan")],), ([],), (None,)], "a array<float>")
    out = [r[0] for r in df.select(array_to_text("a")).collect()]
    assert out[0] == "[0.10000000149011612,0.0,9.999999747378752E-6,1.2E7,NaN]"
    assert out[1] == "[]"
    assert out[2] is None


def test_vectors_keep_nulls_and_lengths(spark, odd):
    got = FS.features_to_vectors(spark, odd).toPandas()
    src = duck("SELECT path, label, features FROM image_features", odd)
    assert len(got) == len(src)
    got_vectors = [v for v in got["features"] if v is not None]
    src_arrays = [a for a in src["features"] if a is not None and a is not pd.NA]
    assert len(got_vectors) == len(src_arrays)
    assert sorted(v.size for v in got_vectors) == sorted(len(a) for a in src_arrays)


def test_preview_is_first_paths(spark, sf001):
    got = FS.preview_features(spark, sf001).toPandas()
    want = duck("SELECT path, label FROM image_features ORDER BY path LIMIT 5", sf001)
    assert list(got["path"]) == list(want["path"])
    assert list(got["label"]) == list(want["label"])


def test_sample_counts_per_label(spark, odd):
    got = FS.stratified_sample_by_label(spark, odd, per_label=1).toPandas()
    want = duck(
        f"SELECT label, least(1, count(DISTINCT path)) AS n FROM image_features WHERE {S._VALID} GROUP BY label",
        odd,
    )
    assert got["path"].is_unique
    assert dict(got.groupby("label").size()) == dict(zip(want["label"], want["n"]))


def test_norm_quantiles_within_rank_tolerance(spark, sf001):
    got = FS.feature_norm_quantiles_approx(spark, sf001).toPandas()
    norms = duck(
        f"SELECT label, sqrt(list_sum(list_transform(features, lambda x: x::DOUBLE * x))) AS n "
        f"FROM image_features WHERE {S._VALID}",
        sf001,
    )
    for rec in got.itertuples(index=False):
        vals = sorted(norms[norms.label == rec.label]["n"])
        assert rec.n_rows == len(vals)
        for q, v in ((0.5, rec.p50_norm), (0.9, rec.p90_norm)):
            target = math.ceil(q * len(vals))
            ranks = [i + 1 for i, x in enumerate(vals) if abs(x - v) < 1e-9]
            assert ranks and min(abs(r - target) for r in ranks) <= max(1, 0.01 * len(vals))


def test_writer_layouts_and_setting_restored(spark, scratch):
    import os

    import pyarrow.parquet as pq

    from pomona.sources.features import read_features, write_features

    df = spark.createDataFrame(
        [("a", "x", [1.0, float("nan")]), ("a", "x", [1.0, float("nan")]), ("b", "y", None), ("c", "y", [])],
        "path string, label string, features array<float>",
    )
    key = "spark.sql.parquet.writeLegacyFormat"
    before = spark.conf.get(key, None)
    for legacy, marker in ((True, "bag"), (False, "element")):
        out = f"{scratch}/layout-{legacy}"
        write_features(df, out, legacy=legacy)
        write_features(df, out, legacy=legacy)
        part = [f for f in os.listdir(out) if f.endswith(".parquet")][0]
        assert marker in str(pq.ParquetFile(f"{out}/{part}").schema)
        back = read_features(spark, out).collect()
        assert len(back) == 4
        assert spark.conf.get(key, None) == before


def test_daily_drift_on_hand_built_rows(spark):
    """Repeats, re-runs, bad arrays, unlisted paths and an all-zero day, against NumPy."""
    import datetime as dt

    import numpy as np

    from pomona.operators import feature_table as FT

    dim = 4

    def day(d, h=12):
        return dt.datetime(2026, 1, d, h, tzinfo=dt.timezone.utc)

    times = spark.createDataFrame(
        [("a", day(5)), ("b", day(5, 23)), ("c", day(7, 0)), ("d", day(9)), ("e", day(9))],
        "path string, modification_time timestamp",
    )
    rows = [
        ("a", "x", [1.0, 0.0, 0.0, 2.0]),
        ("a", "x", [1.0, 0.0, 0.0, 2.0]),  # exact repeat
        ("b", "x", [3.0, 1.0, 0.0, 0.0]),
        ("b", "x", [3.0, 3.0, 0.0, 0.0]),  # partial re-run, other values
        ("b", "x", [float("nan"), 1.0, 1.0, 1.0]),
        ("c", "y", [0.0, 0.0, 5.0, 1.0]),
        ("c", "y", [1.0, 2.0]),
        ("c", "y", None),
        ("d", "y", [0.0, 0.0, 0.0, 0.0]),
        ("e", "y", [0.0, 0.0, 0.0, 0.0]),
        ("z", "y", [9.0, 9.0, 9.0, 9.0]),  # not listed any more
    ]
    feats = spark.createDataFrame(rows, "path string, label string, features array<float>")
    got = {r["day"]: r for r in FT.daily_drift(feats, times, dim=dim).collect()}

    means = {
        dt.date(2026, 1, 5): np.mean([[1, 0, 0, 2], [3, 2, 0, 0]], axis=0),
        dt.date(2026, 1, 7): np.array([0.0, 0, 5, 1]),
        dt.date(2026, 1, 9): np.zeros(dim),
    }
    counts = {dt.date(2026, 1, 5): 2, dt.date(2026, 1, 7): 1, dt.date(2026, 1, 9): 2}
    assert sorted(got) == sorted(means)
    ordered = sorted(means)
    for i, d in enumerate(ordered):
        r = got[d]
        assert r["n_paths"] == counts[d]
        assert np.allclose(r["mean_features"], means[d])
        if i == 0:
            assert r["previous_day"] is None and r["l2_shift"] is None and r["cosine_shift"] is None
            continue
        prev = means[ordered[i - 1]]
        assert r["previous_day"] == ordered[i - 1]
        assert r["l2_shift"] == pytest.approx(np.linalg.norm(means[d] - prev))
        norms = np.linalg.norm(means[d]) * np.linalg.norm(prev)
        if norms == 0:
            assert r["cosine_shift"] is None
        else:
            assert r["cosine_shift"] == pytest.approx(1 - means[d] @ prev / norms)
