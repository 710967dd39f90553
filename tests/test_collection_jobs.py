"""Jobs that store, reduce and import: checked on made-up rows and against NumPy."""

from __future__ import annotations

import hashlib
import struct
import zlib
from datetime import datetime, timezone

import numpy as np
import pytest

LABELS = ["007", "", " both ", "Été", "Été", "a/b%20+", "A", "a", "長い名前" * 30, None]


def test_labels_survive_storage_and_one_label_is_read_alone(spark, scratch):
    from pomona.plans.collection import read_label, store_by_label

    rows = [(f"p{i}-{j}", label, bytearray([j])) for i, label in enumerate(LABELS) for j in range(3)]
    files = spark.createDataFrame(rows, "path string, label string, content binary")
    for _ in range(2):  # storing twice leaves one copy
        store_by_label(files, f"{scratch}/stored")
    stored = spark.read.parquet(f"{scratch}/stored")
    assert sorted((r["path"], r["label"], bytes(r["content"])) for r in stored.collect()) == sorted(
        (p, label, bytes(c)) for p, label, c in rows
    )
    one = read_label(spark, f"{scratch}/stored", "007")
    assert one.count() == 3
    plan = one._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(label_key" in plan


def _features(rng, n=60, dim=6):
    return [(f"p{i:03d}", "ab"[i % 2], [float(x) for x in rng.normal(size=dim) + 2 * (i % 2)]) for i in range(n)]


def test_accuracy_matches_a_plain_classifier(spark):
    from pomona.operators.similarity import component_accuracy, mean_embeddings

    rows = _features(np.random.default_rng(3))
    table = spark.createDataFrame(rows, "path string, label string, features array<float>")
    found = {r["k"]: r for r in component_accuracy(mean_embeddings(table, 6), (1, 3, 6)).collect()}
    held = [hashlib.sha256(p.encode()).digest()[0] < 52 for p, *_ in rows]
    x = np.array([np.float32(f) for *_, f in rows], float)
    train = np.array([not h for h in held])
    values, vectors = np.linalg.eigh(np.cov(x[train].T))
    vectors = vectors[:, ::-1]
    label = np.array([a for _, a, _ in rows])
    for k in (1, 3, 6):
        z = x @ vectors[:, :k]
        means = [z[train & (label == c)].mean(0) for c in "ab"]
        guess = np.array(["ab"[int(np.argmin([((v - m) ** 2).sum() for m in means]))] for v in z])
        assert found[k]["n_test"] == sum(held) > 5
        assert found[k]["n_correct"] == int((guess == label)[~train].sum())
        assert found[k]["accuracy"] == pytest.approx(found[k]["n_correct"] / found[k]["n_test"])


def _png(color: int, size: int = 4, level: int = 6) -> bytes:
    """A made-up grey picture; ``level`` changes the bytes, not the picture."""
    chunk = lambda kind, data: struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data))
    pixels = b"".join(b"\0" + bytes([color]) * size for _ in range(size))
    head = struct.pack(">IIBBBBB", size, size, 8, 0, 0, 0, 0)
    return b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", head) + chunk(b"IDAT", zlib.compress(pixels, level)) + chunk(b"IEND", b"")


def test_uploads_are_imported_once(spark, scratch):
    from pomona.plans.uploads import import_photos

    time = datetime(2026, 1, 1, tzinfo=timezone.utc)
    schema = "path string, modification_time timestamp, length long, content binary"
    table = lambda files: spark.createDataFrame([(p, time, len(c), bytearray(c)) for p, c in files], schema)
    collection = table([("file:/c/Test/a/1.jpg", _png(10)), ("file:/c/Test/a/2.jpg", b"text")])
    uploads = table([
        ("u/s/known", _png(10, level=0)), ("u/s/_b.png", _png(20)), ("u/s/c.png", _png(20, level=0)),
        ("u/s/cut", _png(30)[:-5]), ("u/s/.empty", b""), ("u/s/other size", _png(20, 5)),
    ])
    places = f"{scratch}/added", f"{scratch}/broken"
    found = {r["path"]: (r["status"], r["match_path"]) for r in import_photos(spark, uploads, collection, *places).collect()}
    assert found == {
        "u/s/known": ("known", "file:/c/Test/a/1.jpg"),
        "u/s/_b.png": ("added", None),
        "u/s/c.png": ("repeat", "u/s/_b.png"),
        "u/s/cut": ("broken", None),
        "u/s/.empty": ("broken", None),
        "u/s/other size": ("added", None),
    }
    added = {r["path"]: bytes(r["content"]) for r in spark.read.parquet(places[0]).collect()}
    assert added == {"u/s/_b.png": _png(20), "u/s/other size": _png(20, 5)}
    assert spark.read.parquet(places[1]).count() == 2
    again = import_photos(spark, uploads, collection, *places)
    assert again.where("status = 'added'").count() == 0 and spark.read.parquet(places[0]).count() == 2


def test_files_that_break_off_do_not_decode():
    from pomona.sources.files import is_complete_image

    bmp = b"BM" + struct.pack("<IHHI", 54 + 48, 0, 0, 54) + struct.pack("<IiiHHIIiiII", 40, 4, 4, 1, 24, 0, 0, 0, 0, 0, 0) + b"x" * 48
    thumbnail = b"\xff\xd8\xff\xd9"
    scan = b"\xff\xda\x00\x04ab" + b"pixels\xff\x00more\xff\xd1more"
    jpeg = b"\xff\xd8\xff\xe1\x00\x0bEx" + thumbnail + b"abc" + scan + scan + b"\xff\xff\xd9"
    frame = b"\x21\xf9\x04;;;;\x00" + b"\x2c" + b"\x00" * 8 + b"\x80" + b"rgbrgb" + b"\x02" + b"\x03;;;\x01;\x00"
    gif = b"GIF89a" + b"\x01\x00\x01\x00\x80\x00\x00" + b"rgb;gb" + frame + frame + b";"
    for data in (_png(1), jpeg, gif, bmp):
        assert is_complete_image(data) and is_complete_image(data + b"\x00" * 16 + data[:20])
        assert not any(is_complete_image(data[:end]) for end in range(len(data)))
