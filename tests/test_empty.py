"""Empty inputs: counts give zeros, per-label reports give no rows, PCA refuses clearly."""

import pytest

from pomona.operators import feature_table as FT
from pomona.operators import listing as L
from pomona.operators import profile as P

ROOT = "file:/data/produce/Test"


@pytest.fixture()
def empty_listing(spark):
    return spark.createDataFrame([], "path string, modification_time timestamp, length bigint, content binary")


@pytest.fixture()
def empty_features(spark):
    return spark.createDataFrame([], "path string, label string, features array<float>")


def test_listing_reports_on_nothing(empty_listing):
    files = L.image_files(empty_listing, ROOT)
    assert [tuple(r) for r in P.count_images(files).collect()] == [(0, 0)]
    assert P.label_balance(files).count() == 0
    assert P.largest_labels(files).count() == 0
    assert P.heavy_labels(files).count() == 0
    assert P.label_variants(files).count() == 0
    assert L.current_rows(empty_listing).count() == 0
    assert L.current_digests(empty_listing).count() == 0
    assert L.rewritten_paths(empty_listing).count() == 0


def test_dimension_stats_on_nothing(empty_features):
    rows = FT.dimension_stats(empty_features).collect()
    assert len(rows) == 1280
    assert all(r["n"] == 0 and r["mean"] is None and r["stddev"] is None for r in rows)
