"""Work packages: files dealt into parts of about equal bytes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Running sums are taken within so many groups of files, then over the groups' totals.
GROUPS = 4096

#: Bytes that one task writes of a package.
TASK_BYTES = 1 << 30


def assign_packages(files: DataFrame, n: int) -> DataFrame:
    """``files (path, length)`` with ``package`` (1 to ``n``) and ``slice``, a part of it that fits one task.

    Files stand in a fixed order of their own (by a hash of the path), and each goes to
    the package in whose share of all bytes it begins.  So no package exceeds its
    share by more than one file, and equal files always get equal packages.  Paths
    must differ.
    """
    grouped = files.select("path", "length", F.pmod(F.xxhash64("path"), F.lit(GROUPS)).alias("group"))
    totals = grouped.groupBy("group").agg(F.sum("length").alias("bytes"))
    # one window over at most GROUPS rows
    before = F.sum("bytes").over(Window.partitionBy().orderBy("group")) - F.col("bytes")
    totals = totals.select("group", before.alias("before"), F.sum("bytes").over(Window.partitionBy()).alias("total"))
    within = F.sum("length").over(Window.partitionBy("group").orderBy("path")) - F.col("length")
    begins = grouped.withColumn("within", within).join(F.broadcast(totals), "group").withColumn("at", F.col("before") + F.col("within"))
    package = F.expr(f"cast(at * {n} div total as int) + 1")
    return begins.select("path", "length", package.alias("package"), F.expr(f"at div {TASK_BYTES}").alias("slice"))


def store_packages(files: DataFrame, packages: DataFrame, out: str) -> None:
    """Store ``files`` (with ``path`` and any other columns) in one folder for each package."""
    dealt = files.join(packages.select("path", "package", "slice"), "path")
    dealt.repartition("package", "slice").drop("slice").write.partitionBy("package").parquet(out)


def read_package(spark: SparkSession, out: str, package: int) -> DataFrame:
    """One package; the folders of the others are not read."""
    return spark.read.parquet(out).where(F.col("package") == package)
