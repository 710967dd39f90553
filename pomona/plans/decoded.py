"""Reports and jobs over images that arrive already decoded (``decoded_images``).

The table holds one image-reader struct per file of the sibling ``Training``
collection; its origins are percent-encoded ``file:///`` URIs, turned into plain
``file:/`` paths before labels are taken.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pomona.operators import images as I
from pomona.operators.embedding import PooledProjectionBackbone, embed_column
from pomona.plans import collection
from pomona.session import fresh_path
from pomona.sources.features import read_features, write_features
from pomona.sources.tables import read_decoded_images

log = logging.getLogger(__name__)


def decoded_images_to_rgb(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Plain RGB pixel rows keyed by a normal file path."""
    return I.rgb_rows(read_decoded_images(spark, tables_dir))


def resize_images_224(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every decoded image stretched to 224 x 224 by bicubic interpolation."""
    return I.resized_rows(read_decoded_images(spark, tables_dir))


def normalize_pixel_tensors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded pixels in RGB order scaled to [-1, 1], at their own size."""
    return I.tensor_rows(read_decoded_images(spark, tables_dir))


def image_shape_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded images by size and channel count, failed decodes included."""
    return I.shape_profile(read_decoded_images(spark, tables_dir))


def mean_color_per_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Average red, green and blue of each class over all its pixels."""
    return I.mean_colour(read_decoded_images(spark, tables_dir))


def undecodable_images_by_label(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per class, the files the image decoder could not read."""
    return I.undecodable_by_label(read_decoded_images(spark, tables_dir))


def training_label_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decodable images per label of the Training collection."""
    return I.decodable_label_counts(read_decoded_images(spark, tables_dir))


def split_label_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class sets of the Test listing and the Training collection, side by side."""
    test = collection.label_file_counts(spark, tables_dir).select(
        "label", F.col("n_files").alias("n_test")
    )
    training = training_label_counts(spark, tables_dir).select(
        "label", F.col("n_images").alias("n_training")
    )
    both = test.join(training, "label", "full")
    return both.select(
        "label",
        F.col("n_test").isNotNull().alias("in_test"),
        F.col("n_training").isNotNull().alias("in_training"),
        F.coalesce("n_test", F.lit(0)).cast("bigint").alias("n_test"),
        F.coalesce("n_training", F.lit(0)).cast("bigint").alias("n_training"),
    )


def embed_decoded(
    spark: SparkSession, images: DataFrame, out: str, backbone=None, batch_size: int = 32
) -> tuple[DataFrame, int]:
    """Embed decoded images into a ``path, label, features`` table written at ``out``.

    Failed decodes are left out and counted; exact repeats count once and each
    origin gives one row.  Returns the table as read back and the failure count.
    """
    backbone = backbone or PooledProjectionBackbone()
    keyed = I.with_path(images)
    n_failed = keyed.where(F.col("image.height") <= 0).select("path").distinct().count()
    log.info("%d images failed to decode and were left out", n_failed)
    one_per_origin = (
        keyed.where(F.col("image.height") > 0)
        .withColumn("_d", F.sha2("image.data", 256))
        .dropDuplicates(["path"])
    )
    features = one_per_origin.select(
        "path", "label", embed_column(spark, "image", backbone, batch_size).alias("features")
    )
    write_features(features, out, mode="overwrite")
    return read_features(spark, out), n_failed


def embed_decoded_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Embed the decoded Training images with the stand-in backbone and store them."""
    table, _ = embed_decoded(spark, read_decoded_images(spark, tables_dir), fresh_path(spark, "decoded-features"))
    return table

