"""The feature table as versions: what the collection held at a time, and its features.

A version's rows name the content of each image by a digest.  Features are stored
once for each content, whichever and however many paths hold it, and never written
again; files that do not decode are remembered there too, without features.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pomona.functions.paths import label_from_path
from pomona.operators.components import saved
from pomona.operators.listing import content_digest, image_name_rule, utc_week
from pomona.plans.collection import COLLECTION_ROOT
from pomona.plans.extraction import embed_bytes
from pomona.session import collect_bounded, fresh_path
from pomona.sources.snapshots import SnapshotTable, Version
from pomona.sources.tables import read_listing


def file_history(listing: DataFrame, root: str) -> DataFrame:
    """``path, modification_time, digest``: the content that each image path had from each time on.

    Of several contents with one path and time, the greatest (bytewise) counts.  Only
    those rows' bytes are compared; elsewhere digests stand for them.
    """
    named = listing.where(image_name_rule("path", root))
    seen = saved(named.select("path", "modification_time", content_digest().alias("digest")).distinct(), "history")
    ties = seen.groupBy("path", "modification_time").agg(F.count(F.lit(1)).alias("n")).where("n > 1").drop("n")
    greatest = (
        named.join(ties, ["path", "modification_time"], "left_semi")
        .groupBy("path", "modification_time")
        .agg(F.max("content").alias("content"))
        .select("path", "modification_time", content_digest().alias("digest"))
    )
    return seen.join(ties, ["path", "modification_time"], "left_anti").unionByName(greatest)


def publish_features(
    table: SnapshotTable, files: DataFrame, listing: DataFrame, backbone=None, notes: dict | None = None
) -> Version:
    """Publish the features of ``files (path, digest)`` as the next version of ``table``.

    ``listing`` gives the bytes (``content``) of contents that no earlier version
    has met; only those are decoded and embedded, equal ones once.
    """
    spark = files.sparkSession
    last = table.version()
    known = table.read("contents")
    new = files.select("digest").distinct()
    if known is not None:
        new = new.join(known.select("digest"), "digest", "left_anti")
    new = saved(new, "new-contents")
    contents = list(last.parts["contents"]) if last else []
    if not new.isEmpty():
        bytes_of = listing.select(content_digest().alias("digest"), "content").join(new, "digest", "left_semi")
        staged = F.concat(F.lit("/"), F.lower(F.hex("digest")))
        rows = saved(bytes_of.dropDuplicates(["digest"]).select(staged.alias("path"), "content"), "contents")
        out = fresh_path(spark, "embedded-contents")
        embed_bytes(spark, rows, "/", out, None, backbone)
        done = spark.read.parquet(out).select(F.unhex(F.substring("path", 2, 64)).alias("digest"), "features")
        contents.append(table.write(new.join(done, "digest", "left")))
    # a version's rows are light: the features stay where they are
    rows = table.write(files.select("path", label_from_path("path").alias("label"), "digest"))
    return table.publish({"rows": [rows], "contents": contents}, notes)


def read_version(table: SnapshotTable, number: int | None = None) -> DataFrame:
    """``path, label, digest, features`` of one version (the latest by default)."""
    rows, contents = table.read("rows", number), table.read("contents", number)
    if rows is None:
        raise ValueError(f"nothing is published at {table.location}")
    return rows.join(contents.where("features is not null"), "digest").select("path", "label", "digest", "features")


def _compared(table: SnapshotTable, version: Version) -> DataFrame:
    """Row counts of a version against the one before it."""
    keys = lambda number: (
        table.read("rows", number)
        .join(table.read("contents", number).where("features is not null").select("digest"), "digest")
        .select("path", "digest")
    )
    new = keys(version.number).select("path", F.col("digest").alias("new"))
    if version.number > 1:
        old = keys(version.number - 1).select("path", F.col("digest").alias("old"))
    else:
        old = new.limit(0).withColumnRenamed("new", "old")
    return new.join(old, "path", "full").agg(
        F.lit(version.notes["week"]).cast("date").alias("week"),
        F.count("new").alias("n_rows"),
        F.count_if(F.col("old").isNull()).alias("n_added"),
        F.count_if(F.col("new").isNull()).alias("n_removed"),
        F.count_if(F.col("old") != F.col("new")).alias("n_changed"),
    )


def publish_weeks(
    spark: SparkSession, listing: DataFrame, root: str, location: str, backbone=None
) -> DataFrame:
    """Publish one version for each week in which files changed; what each adds, removes and changes.

    Weeks that the table at ``location`` already has are left as they are, so a
    second run publishes nothing new.
    """
    table = SnapshotTable(spark, location)
    weeks = listing.select(utc_week("modification_time").alias("week")).distinct()
    wanted = sorted(row["week"] for row in collect_bounded(weeks.where("week is not null"), 10_000, "weeks"))
    published = {v.notes["week"]: v for v in map(table.version, table.numbers()) if "restored" not in v.notes}
    history = saved(file_history(listing, root), "file-history") if set(map(date.isoformat, wanted)) - set(published) else None
    reports = []
    for week in wanted:
        version = published.get(week.isoformat())
        if version is None:
            current = history.where(utc_week("modification_time") <= F.lit(week)).groupBy("path").agg(
                F.max_by("digest", "modification_time").alias("digest")
            )
            version = publish_features(table, current, listing, backbone, {"week": week.isoformat()})
        reports.append(version)
    report = spark.createDataFrame([], "week date, n_rows long, n_added long, n_removed long, n_changed long")
    for version in reports:
        report = report.unionByName(_compared(table, version))
    return report


def publish_feature_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Publish the listed collection week by week and report what each week changed."""
    return publish_weeks(spark, read_listing(spark, tables_dir), COLLECTION_ROOT, fresh_path(spark, "versions"))
