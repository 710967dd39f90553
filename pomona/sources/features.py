"""Feature-table sinks and readers: Parquet (legacy list layout) and CSV text.

All take any Hadoop URI (local, HDFS, object store) unchanged.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pomona.functions.vectors import vector_to_text

#: Every text comes back as it was written: nulls are told from empty texts by a mark of their own.
_CSV = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\\N",
    "lineSep": "\n",
}

_LEGACY_KEY = "spark.sql.parquet.writeLegacyFormat"


@contextmanager
def _session_setting(spark: SparkSession, key: str, value: str):
    # The Parquet list layout follows the session setting (a writer option of
    # the same name is ignored), so it is set around the write and restored.
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def write_features(df: DataFrame, path: str, mode: str = "overwrite", legacy: bool = True) -> None:
    """Write a feature table as Snappy Parquet, by default in the legacy list layout.

    The legacy layout (``bag``/``array`` groups) is what older Hive and Impala
    readers expect for ``array<float>`` columns.  ``mode="overwrite"`` replaces
    whatever the folder held; ``"append"`` adds files next to the old ones.
    """
    spark = df.sparkSession
    with _session_setting(spark, _LEGACY_KEY, "true" if legacy else "false"):
        df.write.mode(mode).parquet(path)


def read_features(spark: SparkSession, path: str) -> DataFrame:
    """Read a feature or reduced table written by :func:`write_features`."""
    return spark.read.parquet(path)


def as_text_columns(df: DataFrame, vector_columns: tuple[str, ...]) -> DataFrame:
    """Render the given ML-vector columns as ``[v0,v1,...]`` text, others unchanged."""
    return df.select(
        *[vector_to_text(c).alias(c) if c in vector_columns else F.col(c) for c in df.columns]
    )


def export_csv(df: DataFrame, path: str, vector_columns: tuple[str, ...] = ("features", "pca_features")) -> None:
    """Overwrite a CSV folder with a header line, vectors written as text.

    Fields holding commas (every vector), quotes or line breaks are quoted; blanks
    at the ends of a field stay.
    """
    present = tuple(c for c in vector_columns if c in df.columns)
    as_text_columns(df, present).write.mode("overwrite").options(**_CSV).csv(path)


def read_csv_text(spark: SparkSession, path: str) -> DataFrame:
    """Read an exported CSV folder back, every column as text."""
    return spark.read.options(**_CSV, multiLine="true").csv(path)
