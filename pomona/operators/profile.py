"""Collection profiles: counts, class balance, sizes, arrivals and duplicates.

Inputs are image-file rows (``path, modification_time, length`` and, where a
profile needs the bytes, ``content``) as produced by
:func:`pomona.operators.listing.image_files`.  Every profile is a hash aggregate
with map-side partial aggregation, so a label holding a third of the files costs
one partial row per task, not a hot reducer.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pomona.functions.paths import extension, label_from_path
from pomona.session import ship_package

_MICROS_PER_DAY = 86_400_000_000


def utc_day(ts_col: str) -> F.Column:
    """The UTC calendar date of a timestamp, whatever the session time zone."""
    micros = F.unix_micros(F.col(ts_col))
    days = (micros - F.pmod(micros, F.lit(_MICROS_PER_DAY))) / F.lit(_MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def count_images(files: DataFrame) -> DataFrame:
    """``n_images, n_bytes``: one row, zero counts on an empty collection."""
    return files.agg(
        F.count("*").alias("n_images"),
        F.coalesce(F.sum("length"), F.lit(0)).cast("bigint").alias("n_bytes"),
    )


def label_counts(files: DataFrame) -> DataFrame:
    """``label, n_files``: image files per class label (labels compared bytewise)."""
    return (
        files.select(label_from_path("path").alias("label"))
        .groupBy("label")
        .agg(F.count("*").alias("n_files"))
    )


def label_balance(files: DataFrame) -> DataFrame:
    """``label, n_files, mean_files``: the data behind the class-balance chart.

    One scan: files are counted per label (partial/final hash aggregate), then
    the mean is a window over the per-label rows, whose number is bounded by
    the label vocabulary, not by the files.
    """
    counts = label_counts(files)
    return counts.select("label", "n_files", F.avg("n_files").over(Window.partitionBy()).alias("mean_files"))


def largest_labels(files: DataFrame, n: int = 10) -> DataFrame:
    """``rank, label, n_files`` for the ``n`` largest classes, ties by label.

    ``orderBy().limit()`` plans as a top-k (TakeOrderedAndProject): each task keeps
    ``n`` rows, so no full sort of the label table happens.
    """
    top = label_counts(files).orderBy(F.desc("n_files"), F.asc("label")).limit(n)
    w = Window.orderBy(F.desc("n_files"), F.asc("label"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "label", "n_files")


def extension_profile(current: DataFrame) -> DataFrame:
    """``extension, n_paths, n_bytes, n_empty`` over current rows of every path."""
    return (
        current.select(extension("path").alias("extension"), "length")
        .groupBy("extension")
        .agg(
            F.count("*").alias("n_paths"),
            F.sum("length").cast("bigint").alias("n_bytes"),
            F.sum(F.when(F.col("length") == 0, 1).otherwise(0)).cast("bigint").alias("n_empty"),
        )
    )


def daily_arrivals(files: DataFrame) -> DataFrame:
    """``day, n_files, n_bytes`` per UTC day of the current modification time."""
    return (
        files.select(utc_day("modification_time").alias("day"), "length")
        .groupBy("day")
        .agg(F.count("*").alias("n_files"), F.sum("length").cast("bigint").alias("n_bytes"))
    )


def folder_sizes(files: DataFrame) -> DataFrame:
    """``label, n_files, total_bytes, min_bytes, max_bytes`` per class label."""
    return (
        files.select(label_from_path("path").alias("label"), "length")
        .groupBy("label")
        .agg(
            F.count("*").alias("n_files"),
            F.sum("length").cast("bigint").alias("total_bytes"),
            F.min("length").alias("min_bytes"),
            F.max("length").alias("max_bytes"),
        )
    )


def content_index(files: DataFrame) -> DataFrame:
    """``path, label, length, content_sha256, modification_time`` per image file.

    ``files`` carries ``content_sha256`` (see ``listing.image_files(..., "digest")``).
    """
    return files.select(
        "path", label_from_path("path").alias("label"), "length", "content_sha256", "modification_time"
    )


def content_duplicates(files: DataFrame) -> DataFrame:
    """Contents stored under two or more paths: ``content_sha256, n_paths, labels``.

    Grouping is on the SHA-256 digest, so the shuffle moves 64 hex characters
    and the path per file.  ``labels`` is sorted bytewise.
    """
    keyed = files.select("content_sha256", "path", label_from_path("path").alias("label"))
    return (
        keyed.groupBy("content_sha256")
        .agg(
            F.count_distinct("path").alias("n_paths"),
            F.array_sort(F.collect_set("label")).alias("labels"),
        )
        .where(F.col("n_paths") >= 2)
    )


def approx_distinct_contents(files: DataFrame, rsd: float = 0.005) -> DataFrame:
    """HyperLogLog++ estimate of distinct contents, in fixed memory per task.

    The sketch runs over each file's SHA-256 digest; ``rsd`` is the relative
    standard deviation (0.005 keeps the error well under 2%).
    """
    return files.agg(F.approx_count_distinct("content_sha256", rsd).cast("bigint").alias("n_distinct"))


def heavy_labels(files: DataFrame, min_share: float = 0.05) -> DataFrame:
    """Labels holding at least ``min_share`` of the image files, in one scan.

    The scan feeds a grouped count (map-side partial counts per task, so memory
    per task is bounded by the labels seen, never by the files); the total is a
    window over the per-label rows, and labels above the share are kept.
    """
    counts = label_counts(files).withColumn("_n", F.sum("n_files").over(Window.partitionBy()))
    return counts.where(F.col("n_files") >= F.lit(min_share) * F.col("_n")).select(
        "label",
        F.col("n_files").alias("n_files_approx"),
        (F.col("n_files") / F.col("_n")).alias("share_approx"),
    )


def _simple_lower(text: str) -> str:
    # Unicode simple case mapping, one code point at a time (so no final-sigma
    # context and U+0130 maps to a plain "i").
    return "".join((ch.lower() or ch)[0] for ch in text)


@F.pandas_udf(T.StringType())
def label_key(labels: pd.Series) -> pd.Series:
    """Folding key of a label: NFC, blanks (U+0020) trimmed, simple lower case."""
    return labels.map(
        lambda s: None if s is None else _simple_lower(unicodedata.normalize("NFC", s).strip(" "))
    )


def label_variants(files: DataFrame) -> DataFrame:
    """Folder names equal up to case, outer blanks or Unicode normalisation.

    Files are first counted per label (a hash aggregate), so the Python key
    function runs once per distinct label, never per file.
    """
    ship_package(files.sparkSession)
    counts = label_counts(files)
    keyed = counts.withColumn("label_key", label_key("label"))
    return (
        keyed.groupBy("label_key")
        .agg(
            F.array_sort(F.collect_set("label")).alias("variants"),
            F.sum("n_files").cast("bigint").alias("n_files"),
        )
        .where(F.size("variants") >= 2)
    )
