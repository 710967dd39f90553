"""Readers for the stored tables the jobs start from.

``tables_dir`` is any Hadoop URI or local folder holding ``<name>.parquet``
datasets: a listing snapshot (``image_files``), a stored feature table
(``image_features``) and image-decoder output (``decoded_images``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table; Parquet gives column pruning and filter pushdown."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_listing(spark: SparkSession, tables_dir: str, name: str = "image_files") -> DataFrame:
    """A stored listing: ``path, modification_time, length, content``."""
    return read_table(spark, tables_dir, name)


def read_feature_table(
    spark: SparkSession, tables_dir: str, name: str = "image_features"
) -> DataFrame:
    """A stored feature table: ``path, label, features array<float>``."""
    return read_table(spark, tables_dir, name)


def read_decoded_images(
    spark: SparkSession, tables_dir: str, name: str = "decoded_images"
) -> DataFrame:
    """Stored image-decoder output: one ``image`` struct per file."""
    return read_table(spark, tables_dir, name)
