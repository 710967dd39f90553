"""Checks and summaries of a stored feature table (``path, label, features``).

Vector statistics use MLlib's ``Summarizer``, a JVM aggregate with per-task
partial buffers of one vector each, so per-label and per-dimension statistics
cost one pass over the table and never materialise ``rows x 1280`` cells.
"""

from __future__ import annotations

from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pomona.functions.vectors import EMBEDDING_DIM, all_finite, is_valid_embedding, l2_norm, to_array, to_vector


def valid_rows(features: DataFrame, dim: int = EMBEDDING_DIM) -> DataFrame:
    """Rows whose embedding is non-null, ``dim`` long and finite; repeats kept."""
    return features.where(is_valid_embedding("features", dim))


def validate(features: DataFrame, dim: int = EMBEDDING_DIM) -> DataFrame:
    """One-row health check over every row of a feature table."""
    f = F.col("features")
    non_null = f.isNotNull()
    return features.agg(
        F.count("*").alias("n_rows"),
        F.lit(len(features.columns)).cast("int").alias("n_columns"),
        F.count_if(~non_null).alias("n_null"),
        F.min(F.when(non_null, F.size(f))).cast("int").alias("min_length"),
        F.max(F.when(non_null, F.size(f))).cast("int").alias("max_length"),
        F.count_if(non_null & (F.size(f) != dim)).alias("n_wrong_length"),
        F.count_if(non_null & ~all_finite(f)).alias("n_non_finite"),
        F.count_if(is_valid_embedding(f, dim)).alias("n_valid"),
        F.count_distinct("path").alias("n_paths"),
    )


def as_vectors(features: DataFrame) -> DataFrame:
    """``path, label, features vector``; nulls stay null, nothing is dropped."""
    return features.select("path", "label", to_vector("features").alias("features"))


def array_digest(col: str = "features") -> F.Column:
    """A 96-bit fingerprint of an array's value (two independent hashes).

    Spark's hashes treat NaN as one value and -0.0 as 0.0, matching equality;
    null and empty arrays differ through the null flag and the size.  The hashes
    skip null elements, so their places are hashed as well.
    """
    c = F.col(col)
    nulls = F.filter(F.transform(c, lambda x, i: F.when(x.isNull(), i)), lambda i: i.isNotNull())
    return F.struct(F.xxhash64(c.isNull(), F.size(c), c, nulls).alias("h1"), F.hash(F.size(c), c, nulls).alias("h2"))


def conflicts(features: DataFrame, dim: int = EMBEDDING_DIM) -> DataFrame:
    """Paths stored with two or more distinct embeddings, and how far apart they are.

    Distinct values are counted on a 96-bit fingerprint computed where the rows
    are read, so the shuffle over the whole table moves ``(path, fingerprint)``
    only.  The arrays themselves are re-read just for the conflicting paths: the
    largest element difference over pairs of valid arrays equals, per position,
    the spread ``max - min`` across them, which a vector max/min summary gives
    without forming pairs.
    """
    keyed = features.select("path", array_digest().alias("_d"))
    per_path = (
        keyed.groupBy("path")
        .agg(F.count("*").alias("n_rows"), F.count_distinct("_d").alias("n_distinct"))
        .where(F.col("n_distinct") >= 2)
    )
    spread = (
        features.join(per_path.select("path"), "path", "left_semi")
        .where(is_valid_embedding("features", dim))
        .withColumn("_d", array_digest())
        .dropDuplicates(["path", "_d"])
        .groupBy("path")
        .agg(
            F.count("*").alias("_k"),
            Summarizer.max(to_vector("features")).alias("_hi"),
            Summarizer.min(to_vector("features")).alias("_lo"),
        )
        .select(
            "path",
            F.when(
                F.col("_k") >= 2,
                F.array_max(F.zip_with(to_array("_hi"), to_array("_lo"), lambda a, b: a - b)),
            ).alias("max_abs_diff"),
        )
    )
    return per_path.join(spread, "path", "left").select("path", "n_rows", "n_distinct", "max_abs_diff")


def dimension_stats(features: DataFrame, dim: int = EMBEDDING_DIM) -> DataFrame:
    """Per-dimension ``n, mean, stddev, min_value, max_value, zero_fraction``.

    One global Summarizer aggregate over the valid rows, then the result vectors
    are unpacked into ``dim`` rows.
    """
    # Grouping on a constant gives no row (instead of an error) on empty input;
    # the dimension list then finds nothing to join and reports n = 0.
    summary = (
        valid_rows(features, dim)
        .groupBy(F.lit(1).alias("_k"))
        .agg(
            Summarizer.metrics("mean", "variance", "min", "max", "numNonZeros", "count")
            .summary(to_vector("features"))
            .alias("s")
        )
        .select(
            "_k",
            F.col("s.count").alias("n"),
            to_array("s.mean").alias("mean"),
            to_array("s.variance").alias("var"),
            to_array("s.min").alias("lo"),
            to_array("s.max").alias("hi"),
            to_array("s.numNonZeros").alias("nz"),
        )
    )
    dims = features.sparkSession.range(0, dim).select(F.col("id").cast("int").alias("dim"), F.lit(1).alias("_k"))
    summary = dims.join(F.broadcast(summary), "_k", "left").withColumn("n", F.coalesce("n", F.lit(0)))
    n = F.col("n")

    def pick(c: str):
        return F.try_element_at(F.col(c), F.col("dim") + 1)

    return summary.select(
        "dim",
        n.cast("bigint").alias("n"),
        F.when(n > 0, pick("mean")).alias("mean"),
        F.when(n >= 2, F.sqrt(pick("var"))).alias("stddev"),
        F.when(n > 0, pick("lo")).alias("min_value"),
        F.when(n > 0, pick("hi")).alias("max_value"),
        F.when(n > 0, (n - pick("nz")) / n).alias("zero_fraction"),
    )


def label_centroids(features: DataFrame, dim: int = EMBEDDING_DIM) -> DataFrame:
    """``label, n_rows, centroid array<double>`` over valid rows, repeats counted."""
    return (
        valid_rows(features, dim)
        .groupBy("label")
        .agg(F.count("*").alias("n_rows"), Summarizer.mean(to_vector("features")).alias("_c"))
        .select("label", "n_rows", to_array("_c").alias("centroid"))
    )


def norm_quantiles(features: DataFrame, dim: int = EMBEDDING_DIM, accuracy: int = 10_000) -> DataFrame:
    """Approximate median and 90th percentile of embedding norms per label.

    ``percentile_approx`` keeps a bounded quantile summary per task and label
    (rank error about ``1/accuracy`` of the label's rows).
    """
    return (
        valid_rows(features, dim)
        .select("label", l2_norm("features").alias("_norm"))
        .groupBy("label")
        .agg(
            F.count("*").alias("n_rows"),
            F.percentile_approx("_norm", [0.5, 0.9], accuracy).alias("_q"),
        )
        .select("label", "n_rows", F.col("_q")[0].alias("p50_norm"), F.col("_q")[1].alias("p90_norm"))
    )


def stratified_sample(
    features: DataFrame, per_label: int = 20, seed: int = 7, dim: int = EMBEDDING_DIM, salt_buckets: int = 64
) -> DataFrame:
    """Up to ``per_label`` distinct valid paths per label, drawn uniformly at random.

    Each path gets a pseudo-random key from a seeded hash; a label's sample is its
    ``per_label`` smallest keys.  The selection runs in two rounds so a huge label
    never lands in one task: first within ``(label, salt)`` buckets, then over the
    at most ``per_label x salt_buckets`` survivors of each label.
    """
    from pyspark.sql import Window

    paths = valid_rows(features, dim).groupBy("path").agg(F.min("label").alias("label"))
    keyed = paths.select(
        "path",
        "label",
        F.xxhash64(F.col("path"), F.lit(seed)).alias("_key"),
        F.pmod(F.xxhash64(F.col("path"), F.lit(seed + 1)), F.lit(salt_buckets)).alias("_salt"),
    )
    w1 = Window.partitionBy("label", "_salt").orderBy("_key", "path")
    first = keyed.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= per_label)
    w2 = Window.partitionBy("label").orderBy("_key", "path")
    return (
        first.withColumn("_r", F.row_number().over(w2))
        .where(F.col("_r") <= per_label)
        .select("path", "label")
    )


def preview(features: DataFrame, n: int = 5) -> DataFrame:
    """The first ``n`` rows by path (a top-k, not a full sort)."""
    return features.orderBy("path").limit(n)


def valid_paths(features: DataFrame, dim: int = EMBEDDING_DIM) -> DataFrame:
    """Distinct paths having at least one valid embedding row."""
    return valid_rows(features, dim).select("path").distinct()


def _sum_over(arr: F.Column, term) -> F.Column:
    return F.aggregate(arr, F.lit(0.0), lambda s, x: s + term(x))


def daily_drift(features: DataFrame, times: DataFrame, dim: int = EMBEDDING_DIM) -> DataFrame:
    """Per UTC day of modification: mean embedding and how far it moved from the day before.

    ``times`` holds ``path, modification_time`` once per path.  A path counts
    once: its valid rows (exact repeats, partial re-runs) are averaged first,
    then a day's mean is the mean over its paths.  ``previous_day`` is the
    latest earlier day that has data; ``l2_shift`` is the Euclidean distance
    between the two means and ``cosine_shift`` one minus their cosine (null
    when either mean is all zeros).  A jump flags a changed camera, export
    setting or backbone.

    The per-path average reuses the join's partitioning by path (no second
    exchange) and the per-day average is a partial aggregate, so a day holding
    a third of all files is summed on every task before one vector per task
    and day is shuffled.  The per-day table (one vector per day) is computed
    once and saved to the shared checkpoint folder; only its dates take part in
    the ordering window, and the vectors meet the previous day's through an
    equi-join on the day's ordinal.
    """
    from pyspark.sql import Window

    from pomona.operators.profile import utc_day
    from pomona.session import cut_lineage

    per_path = (
        valid_rows(features, dim)
        .select("path", "features")
        .join(times.select("path", utc_day("modification_time").alias("day")), "path")
        .groupBy("path", "day")
        .agg(Summarizer.mean(to_vector("features")).alias("_v"))
    )
    per_day = per_path.groupBy("day").agg(
        F.count("*").alias("n_paths"), Summarizer.mean(F.col("_v")).alias("_m")
    ).select("day", "n_paths", to_array("_m").alias("mean_features"))
    per_day = cut_lineage(per_day)
    ordinal = per_day.select("day").withColumn("_ord", F.row_number().over(Window.orderBy("day")))
    days = per_day.join(ordinal, "day")
    previous = days.select(
        (F.col("_ord") + 1).alias("_ord"),
        F.col("day").alias("previous_day"),
        F.col("mean_features").alias("_prev"),
    )
    joined = days.join(previous, "_ord", "left")
    cur, prev = F.col("mean_features"), F.col("_prev")
    diff = F.zip_with(cur, prev, lambda a, b: a - b)
    dot = _sum_over(F.zip_with(cur, prev, lambda a, b: a * b), lambda x: x)
    norms = F.sqrt(_sum_over(cur, lambda x: x * x)) * F.sqrt(_sum_over(prev, lambda x: x * x))
    return joined.select(
        "day",
        "n_paths",
        "mean_features",
        "previous_day",
        F.sqrt(_sum_over(diff, lambda x: x * x)).alias("l2_shift"),
        F.when(norms > 0, F.lit(1.0) - dot / norms).alias("cosine_shift"),
    )
