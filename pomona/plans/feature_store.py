"""Reports and maintenance jobs over the stored feature table.

Each function takes ``(spark, tables_dir)`` and reads ``image_features`` (and,
where it compares with the collection, the listing ``image_files``) from that
folder.  Jobs that write a table put it in a fresh folder below the session's
shared scratch root and return the table as read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pomona.functions.paths import label_from_path
from pomona.functions.vectors import array_to_text, is_valid_embedding
from pomona.operators import feature_table as FT
from pomona.operators import listing as L
from pomona.plans.collection import COLLECTION_ROOT
from pomona.session import fresh_path
from pomona.sources.features import read_features, write_features
from pomona.sources.tables import read_feature_table, read_listing


def validate_feature_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count, column count, vector lengths and bad values over every row."""
    return FT.validate(read_feature_table(spark, tables_dir))


def features_to_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored float arrays as dense double vectors, nulls kept."""
    return FT.as_vectors(read_feature_table(spark, tables_dir))


def features_as_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embeddings rendered as ``[v0,v1,...]`` text for CSV export."""
    return read_feature_table(spark, tables_dir).select(
        "path", "label", array_to_text("features").alias("features_text")
    )


def round_trip(spark: SparkSession, features: DataFrame, out: str) -> DataFrame:
    """Overwrite ``out`` with ``features`` in the legacy list layout and read it back."""
    write_features(features, out, mode="overwrite", legacy=True)
    return read_features(spark, out)


def feature_table_round_trip(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write the feature table to Parquet (legacy layout) and read it back unchanged."""
    out = out or fresh_path(spark, "feature-round-trip")
    return round_trip(spark, read_feature_table(spark, tables_dir), out)


def preview_features(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """The first ``n`` rows by path."""
    return FT.preview(read_feature_table(spark, tables_dir), n)


def feature_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Paths stored with more than one distinct embedding."""
    return FT.conflicts(read_feature_table(spark, tables_dir))


def feature_dimension_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-dimension mean, spread, range and share of zeros."""
    return FT.dimension_stats(read_feature_table(spark, tables_dir))


def label_centroids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean embedding per class label."""
    return FT.label_centroids(read_feature_table(spark, tables_dir))


def feature_norm_quantiles_approx(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of embedding norms per label."""
    return FT.norm_quantiles(read_feature_table(spark, tables_dir))


def stratified_sample_by_label(spark: SparkSession, tables_dir: str, per_label: int = 20) -> DataFrame:
    """A random sample of up to ``per_label`` embedded images per class."""
    return FT.stratified_sample(read_feature_table(spark, tables_dir), per_label)


def dedupe(spark: SparkSession, features: DataFrame, out: str) -> DataFrame:
    """Drop rows written twice (equal path, label and features; NaN equals NaN)."""
    write_features(features.dropDuplicates(["path", "label", "features"]), out, mode="overwrite")
    return read_features(spark, out)


def dedupe_feature_table(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Clean the feature table of exact repeat rows and overwrite it as Parquet."""
    out = out or fresh_path(spark, "features-deduped")
    return dedupe(spark, read_feature_table(spark, tables_dir), out)


def _image_files(spark: SparkSession, tables_dir: str, root: str = COLLECTION_ROOT) -> DataFrame:
    return L.image_files(read_listing(spark, tables_dir), root)


def extraction_coverage_by_label(spark: SparkSession, tables_dir: str, root: str = COLLECTION_ROOT) -> DataFrame:
    """Per label, the share of image files that already have a valid embedding."""
    files = _image_files(spark, tables_dir, root=root).select("path", label_from_path("path").alias("label"))
    done = FT.valid_paths(read_feature_table(spark, tables_dir)).withColumn("_has", F.lit(1))
    return (
        files.join(done, "path", "left")
        .groupBy("label")
        .agg(F.count("*").alias("n_images"), F.count("_has").alias("n_with_features"))
        .withColumn("coverage", F.col("n_with_features") / F.col("n_images"))
    )


def pending_extraction(spark: SparkSession, tables_dir: str, root: str = COLLECTION_ROOT) -> DataFrame:
    """Image files with no valid stored embedding for their exact path."""
    files = _image_files(spark, tables_dir, root=root)
    done = FT.valid_paths(read_feature_table(spark, tables_dir))
    return files.join(done, "path", "left_anti").select(
        "path", label_from_path("path").alias("label"), "modification_time"
    )


def orphan_features(spark: SparkSession, tables_dir: str, root: str = COLLECTION_ROOT) -> DataFrame:
    """Stored feature paths that are no longer image files in the listing."""
    files = _image_files(spark, tables_dir, root=root).select("path")
    stored = read_feature_table(spark, tables_dir).groupBy("path").agg(
        F.min("label").alias("label"), F.count("*").alias("n_rows")
    )
    return stored.join(files, "path", "left_anti")


def feature_drift_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean embedding per UTC day of the files' latest modification, and its shift from the day before.

    Only stored paths still in the listing count; a path's day is that of its
    latest listed version.  The listing is read for ``path, modification_time``
    alone.
    """
    times = read_listing(spark, tables_dir).groupBy("path").agg(
        F.max("modification_time").alias("modification_time")
    )
    return FT.daily_drift(read_feature_table(spark, tables_dir), times)


def collection_health_report(spark: SparkSession, tables_dir: str, root: str = COLLECTION_ROOT) -> DataFrame:
    """One-row summary: what the scan keeps, rejects and has already embedded.

    One pass over the listing: bytes are fingerprinted where they are read and
    a single hash aggregate by path (combined map-side, fixed-width buffers)
    yields each path's row count, whether it holds two contents (minimum and
    maximum fingerprint differ) and its latest time packed with the largest
    length at that time.  Empty bytes sort before any others, so a path's
    current version is empty exactly when that largest length is zero, which is
    all the rejection rule needs.  One full outer join by path with the feature
    table's path summary then feeds a single global aggregate.
    """
    listing = read_listing(spark, tables_dir)
    h1, h2 = L.content_fingerprint("content")
    per_path = (
        listing.select(
            "path",
            L.time_length_key("modification_time", "length").alias("_key"),
            h1.alias("_h1"),
            h2.alias("_h2"),
        )
        .groupBy("path")
        .agg(
            F.count("*").alias("_rows"),
            ((F.min("_h1") != F.max("_h1")) | (F.min("_h2") != F.max("_h2"))).alias("_rewritten"),
            F.max("_key").alias("_key"),
        )
    )
    reason = L.rejection_reason("path", L.key_length(F.col("_key")), root)
    classified = per_path.select(
        "path", "_rows", "_rewritten", reason.alias("reason"), F.lit(True).alias("_listed")
    )
    stored = (
        read_feature_table(spark, tables_dir)
        .groupBy("path")
        .agg(F.max(is_valid_embedding("features")).alias("_valid"))
        .withColumn("_stored", F.lit(True))
    )
    joined = classified.join(stored, "path", "full")
    listed = F.coalesce(F.col("_listed"), F.lit(False))
    image = listed & F.col("reason").isNull()
    return joined.agg(
        F.coalesce(F.sum("_rows"), F.lit(0)).cast("bigint").alias("n_rows"),
        F.count_if(listed).alias("n_paths"),
        F.count_if(image).alias("n_image_files"),
        F.count_if(listed & (F.col("reason") == "name")).alias("n_rejected_name"),
        F.count_if(listed & (F.col("reason") == "hidden")).alias("n_rejected_hidden"),
        F.count_if(listed & (F.col("reason") == "empty")).alias("n_rejected_empty"),
        F.count_if(F.coalesce(F.col("_rewritten"), F.lit(False))).alias("n_rewritten"),
        F.count_if(image & F.coalesce(F.col("_valid"), F.lit(False))).alias("n_embedded"),
        F.count_if(F.coalesce(F.col("_stored"), F.lit(False)) & ~image).alias("n_orphan_paths"),
    )
