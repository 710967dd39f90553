from __future__ import annotations

import numpy as np
import pytest
from pomona.operators.moments import Moments, load_moments, moments_of, save_moments


def _table(spark, rows, parts=5):
    return spark.createDataFrame([(r.tolist(),) for r in rows], "features array<double>").repartition(parts)


def test_merged_moments_equal_those_of_all_rows(spark, scratch):
    rows = np.random.default_rng(1).standard_normal((300, 12)) * np.arange(1, 13) + 1000
    first = moments_of(_table(spark, rows[:120]), dim=12, fan_in=2)
    save_moments(spark, first, f"{scratch}/moments")
    merged = load_moments(spark, f"{scratch}/moments").merge(moments_of(_table(spark, rows[120:]), dim=12))
    assert merged.n == 300
    np.testing.assert_allclose(merged.mean, rows.mean(0), rtol=1e-12)
    np.testing.assert_allclose(merged.covariance(), np.cov(rows.T), rtol=1e-9, atol=1e-9)
    assert Moments.none(12).merge(first) is first
    assert moments_of(_table(spark, rows[:0], 1), dim=12).n == 0
    with pytest.raises(ValueError):
        Moments.of(rows[:1]).covariance()


def test_moments_reach_the_driver_merged(spark, monkeypatch):
    rows = np.random.default_rng(4).standard_normal((90, 3))
    table, received = _table(spark, rows, 9), []
    pull = type(table).toLocalIterator
    monkeypatch.setattr(type(table), "toLocalIterator", lambda df: (received.append(r) or r for r in pull(df)))
    assert moments_of(table, dim=3).n == 90
    assert len(received) == 1
