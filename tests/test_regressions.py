"""Cases that once went wrong: model mix-ups, CSV labels, vector tables, look-alike chains."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F


def _pictures(spark, n=12):
    """Made-up pictures of one colour each: picture i has the value 10 * i everywhere."""
    rows = [(f"file:/c/Test/a/{i}.jpg", "a", (4, 4, 3, bytearray([10 * i]) * 48)) for i in range(n)]
    schema = "path string, label string, image struct<height: int, width: int, nChannels: int, data: binary>"
    return spark.createDataFrame(rows, schema).repartition(3)


def test_csv_keeps_labels(spark, scratch):
    from pomona.sources.features import export_csv, read_csv_text

    labels = [" both ", "", "line\nbreak", 'quo"te', None, "a,b", "\\", "\t", "007"]
    rows = spark.createDataFrame(list(enumerate(labels)), "i int, label string")
    export_csv(rows, f"{scratch}/csv")
    assert {int(r["i"]): r["label"] for r in read_csv_text(spark, f"{scratch}/csv").collect()} == dict(enumerate(labels))


def test_null_elements_count_as_a_difference(spark):
    from pomona.operators.feature_table import conflicts

    rows = [("p", "a", [None, 1.0]), ("p", "a", [1.0, None]), ("q", "a", [None, 1.0]), ("q", "a", [None, 1.0])]
    table = spark.createDataFrame(rows, "path string, label string, features array<float>")
    assert [r["path"] for r in conflicts(table, dim=2).collect()] == ["p"]


def test_every_close_hash_is_grouped(spark):
    from pomona.operators.images import perceptual_groups

    rng = random.Random(2)
    signed = lambda h: h - (1 << 64) if h >> 63 else h
    hashes = [rng.getrandbits(64)]
    for _ in range(60):  # a chain: each is 3 bits from the one before
        hashes.append(hashes[-1] ^ sum(1 << b for b in rng.sample(range(64), 3)))
    common = rng.getrandbits(48) << 16
    hashes += [common | rng.getrandbits(16) for _ in range(400)]  # a crowd that agrees in 48 bits
    hashes += [rng.getrandbits(64) for _ in range(100)] + hashes[:5]
    root = list(range(len(hashes)))
    for i, a in enumerate(hashes):
        for j in range(i):
            if root[i] != root[j] and (a ^ hashes[j]).bit_count() <= 3:
                low, high = sorted((root[i], root[j]))
                root = [low if r == high else r for r in root]
    expected = {f"{i:04d}": f"{r:04d}" for i, r in enumerate(root) if root.count(r) > 1}
    rows = spark.createDataFrame([(f"{i:04d}", "a", signed(h)) for i, h in enumerate(hashes)], "path string, label string, dhash long")
    found = perceptual_groups(rows).collect()
    assert {r["path"]: r["group_id"] for r in found} == expected
    assert all(r["group_size"] == root.count(int(r["group_id"])) for r in found)
