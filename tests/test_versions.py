"""Versions, work packages, watched folders and recognition, on made-up photos."""

from __future__ import annotations

import os
import random
import struct
import zlib
from datetime import datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F
from pomona.operators.packages import assign_packages, read_package, store_packages
from pomona.plans import versions
from pomona.sources.snapshots import SnapshotTable
from pomona.streaming.folder import watch_folder
MONDAY = datetime(2026, 1, 5, tzinfo=timezone.utc)


def photo(red: int, green: int = 50, size: int = 4) -> bytes:
    """A PNG of one colour."""
    chunk = lambda kind, data: struct.pack(">I", len(data)) + kind + data + struct.pack(">I", zlib.crc32(kind + data))
    rows = (b"\0" + bytes([red, green, 60]) * size) * size
    header = struct.pack(">IIBBBBB", size, size, 8, 2, 0, 0, 0)
    return b"\x89PNG\r\n\x1a\n" + chunk(b"IHDR", header) + chunk(b"IDAT", zlib.compress(rows)) + chunk(b"IEND", b"")


def listing(spark, rows):
    rows = [(f"r/{path}", MONDAY + timedelta(days=day), len(data), bytearray(data)) for path, day, data in rows]
    return spark.createDataFrame(rows, "path string, modification_time timestamp, length long, content binary")


def test_a_version_appears_only_when_complete(spark, scratch):
    table = SnapshotTable(spark, f"{scratch}/table")
    assert table.version() is None and table.read() is None
    first = table.publish({"rows": [table.write(spark.range(3))]})
    table.write(spark.range(9))  # a run that dies after writing data
    assert table.read().count() == 3
    with open(f"{scratch}/table/versions/half.waiting", "w") as f:  # or while writing its manifest
        f.write("{")
    assert table.numbers() == [first.number] and table.read().count() == 3
    with pytest.raises(ValueError):
        table.read(number=7)


def test_packages_have_about_equal_bytes(spark, scratch):
    rng = random.Random(4)
    sizes = {f"f{i}": rng.choice([1, 10, 1000, 50_000]) for i in range(700)}
    files = spark.createDataFrame(list(sizes.items()), "path string, length long")
    first = {r["path"]: r["package"] for r in assign_packages(files, 20).collect()}
    again = {r["path"]: r["package"] for r in assign_packages(files.orderBy(F.rand(1)).repartition(7), 20).collect()}
    assert first == again and first.keys() == sizes.keys()
    total = [sum(sizes[p] for p in first if first[p] == k) for k in range(1, 21)]
    assert sum(total) == sum(sizes.values()) and max(total) <= sum(total) / 20 + max(sizes.values())
    store_packages(files.withColumn("content", F.col("path").cast("binary")), assign_packages(files, 20), f"{scratch}/p")
    one = read_package(spark, f"{scratch}/p", 3)
    assert {r["path"] for r in one.collect()} == {p for p in first if first[p] == 3}
    assert "PartitionFilters: [isnotnull(package" in one._jdf.queryExecution().executedPlan().toString()
    assert assign_packages(files.limit(0), 20).count() == 0


def test_a_watched_folder_takes_each_photo_once(spark, scratch):
    folder = f"{scratch}/photos"

    def add(name: str, data: bytes) -> None:
        os.makedirs(os.path.dirname(f"{folder}/{name}"), exist_ok=True)
        with open(f"{folder}/{name}", "wb") as f:
            f.write(data)

    def run():
        height = lambda: F.array(F.col("image.height").cast("float"))
        found = watch_folder(spark, folder, f"{scratch}/features", f"{scratch}/broken", f"{scratch}/checkpoint", height, 2)
        return found.seen, found.broken

    add("a b/1.png", photo(1))
    add("a b/cut", photo(2)[:-5])
    add("a b/_hidden=1.png", photo(3))
    add("empty.jpg", b"")
    first = run()
    add("é%20+/2", photo(4, size=6) + b"more bytes")
    add("3.jpg", photo(5))
    assert run() == (2, 0) and run() == (0, 0)
    table = spark.read.parquet(f"{scratch}/features")
    assert sorted((r["path"].split("/photos/")[1], r["label"], r["features"]) for r in table.collect()) == [
        ("3.jpg", "photos", [4.0]), ("a b/1.png", "a b", [4.0]), ("é%20+/2", "é%20+", [6.0])
    ]
    broken = {r["path"].split("/photos/")[1] for r in spark.read.parquet(f"{scratch}/broken").collect()}
    assert broken - {"empty.jpg"} == {"a b/cut"} and first == (1 + len(broken), len(broken))
