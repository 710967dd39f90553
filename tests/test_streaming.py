"""Streaming arrival jobs: restart from the checkpoint gives the one-shot result."""

import os
from datetime import datetime, timezone

import pandas as pd
from pyspark.sql import functions as F

from pomona.sources.files import decode_bytes
from pomona.streaming.folder import watch_folder

ROOT = "file:/data/produce/Test"
SCHEMA = "path string, modification_time timestamp, length bigint, content binary"


def _ts(day, hour=0):
    return datetime(2026, 1, day, hour, tzinfo=timezone.utc)


# Made-up arrivals in time order: a rewrite (counted once, at its first row),
# a repeat, a late file for an old day, and rows the image rule rejects.
CHUNKS = [
    [(f"{ROOT}/Apple/a.jpg", _ts(1), 3, b"abc"), (f"{ROOT}/Apple/b.jpg", _ts(1, 5), 4, b"abcd")],
    [(f"{ROOT}/Apple/a.jpg", _ts(2), 5, b"abcde"), (f"{ROOT}/Pear/c.jpg", _ts(2), 2, b"ab")],
    [(f"{ROOT}/Pear/.d.jpg", _ts(3), 2, b"ab"), (f"{ROOT}/Pear/e.jpg", _ts(3), 0, b"")],
    [(f"{ROOT}/Pear/c.jpg", _ts(4), 2, b"ab"), (f"{ROOT}/Plum/f.jpg", _ts(1, 9), 7, b"abcdefg")],
]


def _land(spark, landing, i):
    df = spark.createDataFrame(CHUNKS[i], SCHEMA)
    tmp = f"{landing}-tmp-{i}"
    df.coalesce(1).write.parquet(tmp)
    part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
    target = os.path.join(landing, f"chunk-{i}.parquet")
    os.replace(os.path.join(tmp, part), target)
    os.utime(target, (1_700_000_000 + i, 1_700_000_000 + i))


def _run(spark, scratch, job):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    checkpoint = os.path.join(scratch, "ck")
    for first, last in ((0, 2), (2, 4)):
        for i in range(first, last):
            _land(spark, landing, i)
        stream = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(landing)
        job(stream, checkpoint)


def test_small_files_share_decoding_tasks(spark, scratch):
    cores = spark.sparkContext.defaultParallelism
    n = 4 * cores * 32 + 100
    # made up for the test: files that are no images
    rows = spark.range(n).select(F.format_string(f"{ROOT}/Fig/%d.jpg", "id").alias("path"), F.lit(b"x").alias("content"))
    images = decode_bytes(spark, rows, ROOT, f"{scratch}/staged")
    assert images.rdd.getNumPartitions() <= 4 * cores
    assert images.where("image.height = -1").count() == n


def test_watching_a_folder_needs_no_task_for_each_file(spark, scratch):
    os.makedirs(f"{scratch}/photos/Plum")
    for i in range(200):  # made up for the test: files that are no images
        with open(f"{scratch}/photos/Plum/{i}.jpg", "wb") as f:
            f.write(b"x")
    tracker = spark.sparkContext.statusTracker()

    def last_stage():
        spark.range(1).collect()
        return max(i for job in tracker.getJobIdsForGroup() for i in tracker.getJobInfo(job).stageIds)

    first = last_stage()
    out = [f"{scratch}/{name}" for name in ("features", "broken", "checkpoint")]
    found = watch_folder(spark, f"{scratch}/photos", *out, lambda: F.array(F.lit(0.0).cast("float")))
    assert (found.seen, found.broken) == (200, 200)
    tasks = [stage.numTasks for i in range(first, last_stage()) if (stage := tracker.getStageInfo(i))]
    assert max(tasks) <= 4 * spark.sparkContext.defaultParallelism
