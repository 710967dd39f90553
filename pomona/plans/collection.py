"""Reports over a stored listing of the image collection.

Each function takes ``(spark, tables_dir)``, reads the listing snapshot
``image_files`` from that folder and returns a lazy DataFrame.  The listing is a
recursive binary-file listing of the collection root ``collection_root``; the
root only matters for deciding which path segments are "below" it when looking
for hidden names.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pomona.functions.paths import label_from_path
from pomona.operators import listing as L
from pomona.operators import profile as P
from pomona.operators.components import saved
from pomona.operators.packages import assign_packages, store_packages
from pomona.session import fresh_path
from pomona.sources.tables import read_listing

#: Root of the listed collection, as written in the listing's paths.
COLLECTION_ROOT = "file:/data/produce/Test"


def _image_files(spark: SparkSession, tables_dir: str, with_content: bool | str = False, root: str = COLLECTION_ROOT) -> DataFrame:
    return L.image_files(read_listing(spark, tables_dir), root, with_content)


def count_images(spark: SparkSession, tables_dir: str, root: str = COLLECTION_ROOT) -> DataFrame:
    """How many image files (and bytes) the extraction job would embed."""
    return P.count_images(_image_files(spark, tables_dir, root=root))


def filter_image_glob(spark: SparkSession, tables_dir: str, root: str = COLLECTION_ROOT) -> DataFrame:
    """Listing rows that pass the scan's name filter, repeats included, undecoded."""
    listing = read_listing(spark, tables_dir)
    return listing.where(L.image_name_rule("path", root) & (F.col("length") > 0))


def label_image_paths(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every listed path with its class label (the folder above the file)."""
    return read_listing(spark, tables_dir).select("path", label_from_path("path").alias("label"))


def label_file_counts(spark: SparkSession, tables_dir: str, root: str = COLLECTION_ROOT) -> DataFrame:
    """Image files per class label."""
    return P.label_counts(_image_files(spark, tables_dir, root=root))


def label_balance_report(spark: SparkSession, tables_dir: str, root: str = COLLECTION_ROOT) -> DataFrame:
    """Image files per label beside the mean over labels."""
    return P.label_balance(_image_files(spark, tables_dir, root=root))


def largest_labels(spark: SparkSession, tables_dir: str, n: int = 10, root: str = COLLECTION_ROOT) -> DataFrame:
    """The ``n`` classes with the most image files."""
    return P.largest_labels(_image_files(spark, tables_dir, root=root), n)


def listing_by_extension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current paths by file-name extension: what the ``*.jpg`` filter drops."""
    return P.extension_profile(L.current_metadata(read_listing(spark, tables_dir)))


def daily_new_files(spark: SparkSession, tables_dir: str, root: str = COLLECTION_ROOT) -> DataFrame:
    """Image files and bytes per UTC day of modification."""
    return P.daily_arrivals(_image_files(spark, tables_dir, root=root))


def current_file_versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One current row per listed path, content included."""
    return L.current_rows(read_listing(spark, tables_dir))


def rewritten_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paths listed with more than one distinct content."""
    return L.rewritten_paths(read_listing(spark, tables_dir))


def files_changed_since(
    spark: SparkSession, tables_dir: str, cutoff: str = "2026-03-01 00:00:00",
    root: str = COLLECTION_ROOT,
) -> DataFrame:
    """Image files whose current modification time is at or after ``cutoff`` (UTC)."""
    files = _image_files(spark, tables_dir, root=root)
    cut = datetime.fromisoformat(cutoff).replace(tzinfo=timezone.utc)
    cut_micros = int(cut.timestamp()) * 1_000_000 + cut.microsecond
    return files.where(F.unix_micros("modification_time") >= F.lit(cut_micros)).select(
        "path", label_from_path("path").alias("label"), "modification_time"
    )


def content_duplicate_groups(spark: SparkSession, tables_dir: str, root: str = COLLECTION_ROOT) -> DataFrame:
    """Identical bytes stored under more than one path."""
    return P.content_duplicates(_image_files(spark, tables_dir, with_content="digest", root=root))


def folder_size_report(spark: SparkSession, tables_dir: str, root: str = COLLECTION_ROOT) -> DataFrame:
    """Image files and bytes per class label."""
    return P.folder_sizes(_image_files(spark, tables_dir, root=root))


def label_name_variants(spark: SparkSession, tables_dir: str, root: str = COLLECTION_ROOT) -> DataFrame:
    """Class folders whose names differ only by case, outer blanks or normalisation."""
    return P.label_variants(_image_files(spark, tables_dir, root=root))


def approx_distinct_contents(spark: SparkSession, tables_dir: str, root: str = COLLECTION_ROOT) -> DataFrame:
    """HyperLogLog estimate of distinct image contents."""
    return P.approx_distinct_contents(_image_files(spark, tables_dir, with_content="digest", root=root))


def heavy_labels_approx(spark: SparkSession, tables_dir: str, min_share: float = 0.05, root: str = COLLECTION_ROOT) -> DataFrame:
    """Labels holding at least ``min_share`` of the image files."""
    return P.heavy_labels(_image_files(spark, tables_dir, root=root), min_share)


def write_content_index(files: DataFrame, out: str) -> DataFrame:
    """Write the per-file SHA-256 index as a Parquet table and return it as read back."""
    P.content_index(files).write.mode("overwrite").parquet(out)
    return files.sparkSession.read.parquet(out)


def content_hash_index(spark: SparkSession, tables_dir: str, out: str | None = None, root: str = COLLECTION_ROOT) -> DataFrame:
    """Index every image file by a SHA-256 of its bytes, stored as Parquet."""
    out = out or fresh_path(spark, "content-index")
    return write_content_index(_image_files(spark, tables_dir, with_content="digest", root=root), out)


def stage_and_scan_image_tree(spark: SparkSession, tables_dir: str, root: str = COLLECTION_ROOT) -> DataFrame:
    """Write each listed path's current bytes as a real folder tree, then scan it.

    The fresh staging folder stands for the collection root (it is named like
    it, so files directly inside get the root's name as label); the scan is the
    extraction job's recursive ``*.jpg`` scan.
    """
    from pomona.plans.extraction import stage_and_scan

    stage = fresh_path(spark, "staged-tree") + "/" + root.rstrip("/").rsplit("/", 1)[-1]
    current = L.current_rows(read_listing(spark, tables_dir))
    return stage_and_scan(spark, current, root, stage)


def label_key(label) -> F.Column:
    """A folder-safe name for a label: equal exactly for labels of equal bytes."""
    return F.coalesce(F.md5(label), F.lit("none"))


def store_by_label(files: DataFrame, out: str) -> None:
    """Write labelled files as one table divided by label, replacing what ``out`` held.

    Folders carry a digest of the label and the label itself stays a column, so
    no label is trimmed, folded or read back as a number.  Rows are spread over
    tasks by label with large labels split, so each stored file holds many images.
    """
    keyed = files.withColumn("label_key", label_key(F.col("label")))
    keyed.hint("rebalance", "label_key").write.mode("overwrite").partitionBy("label_key").parquet(out)


def read_label(spark: SparkSession, stored: str, label: str) -> DataFrame:
    """The files of one label; other labels' files are not read."""
    rows = spark.read.parquet(stored).where(F.col("label_key") == label_key(F.lit(label)))
    return rows.where(F.col("label") == label).drop("label_key")


def store_images_by_label(spark: SparkSession, tables_dir: str, out: str | None = None, root: str = COLLECTION_ROOT) -> DataFrame:
    """Pack the image files into a table divided by class and read it back."""
    out = out or fresh_path(spark, "images-by-label")
    files = _image_files(spark, tables_dir, with_content=True, root=root)
    columns = ["path", "label", "modification_time", "length", "content"]
    store_by_label(files.withColumn("label", label_from_path("path")).select(*columns), out)
    return spark.read.parquet(out).select(*columns)


def split_into_work_packages(
    spark: SparkSession, tables_dir: str, out: str | None = None, n: int = 20, root: str = COLLECTION_ROOT
) -> DataFrame:
    """Divide the image files into ``n`` packages of about equal bytes and store each in a folder of its own."""
    out = out or fresh_path(spark, "work-packages")
    packages = saved(assign_packages(_image_files(spark, tables_dir, root=root), n), "packages")
    store_packages(_image_files(spark, tables_dir, with_content=True, root=root), packages, out)
    return packages.select("path", "length", "package")
