"""Watch a folder for photos: each is embedded once as it arrives, also after a restart."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from pomona.functions.paths import as_file_uri, has_hidden_part, label_from_path
from pomona.session import fresh_path
from pomona.sources.features import read_features, write_features
from pomona.sources.files import decode_bytes, discard_staged
from pomona.streaming.arrivals import run_until_caught_up


@dataclass
class Arrivals:
    """Photos that one run took in, and how many of them were broken."""

    seen: int = 0
    broken: int = 0


@contextmanager
def _few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Look up a batch's files in a few tasks for each core; by default every file is a task of its own."""
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def watch_folder(
    spark: SparkSession,
    folder: str,
    features_out: str,
    broken_out: str,
    checkpoint: str,
    features: Callable[[], Column],
    files_per_batch: int = 10_000,
) -> Arrivals:
    """Take in all photos that have arrived below ``folder`` since the last run with this ``checkpoint``.

    Appends ``path, label, features`` to ``features_out``; ``features()`` is computed
    from the decoded ``image`` column.  Files that are no whole image go to
    ``broken_out`` with their paths.  Each batch has folders of its own, so a batch
    repeated after a stop replaces what it wrote.  Hidden files, and those in hidden
    folders, are left out.  A file that is written again under its old name is not
    taken in a second time.
    """
    root = as_file_uri(folder)
    stream = (
        spark.readStream.format("binaryFile")
        .schema("path string, modificationTime timestamp, length long, content binary")
        .option("recursiveFileLookup", "true")
        .option("maxFilesPerTrigger", files_per_batch)
        .option("maxFileAge", "36500d")  # old photos may be copied here late
        .load(folder)
    )
    arrived = stream.where(~has_hidden_part("path", root)).select("path", "content")
    counts = Arrivals()

    def take_in(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        staging = fresh_path(session, "arrived")
        images = decode_bytes(session, batch, root, staging).where("image.height > 0")
        done = batch.select("path").join(images.select("path", features().alias("features")), "path", "left")
        both = fresh_path(session, "taken-in")
        seen = Observation()
        counted = done.observe(seen, F.count(F.lit(1)).alias("seen"), F.count_if(F.col("features").isNull()).alias("broken"))
        write_features(counted.withColumn("label", label_from_path("path")), both)
        taken = read_features(session, both)
        write_features(taken.where("features is not null").select("path", "label", "features"), f"{features_out}/batch={batch_id}")
        taken.where("features is null").select("path", "label").write.mode("overwrite").parquet(f"{broken_out}/batch={batch_id}")
        discard_staged(staging)
        counts.seen += seen.get["seen"]
        counts.broken += seen.get["broken"]

    with _few_listing_tasks(spark):
        run_until_caught_up(arrived.writeStream.foreachBatch(take_in), checkpoint)
    return counts
