"""Similar-image search and class geometry over the stored feature table.

Each function takes ``(spark, tables_dir)`` and reads ``image_features``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pomona.operators import similarity as S
from pomona.session import fresh_path
from pomona.sources.tables import read_feature_table


def _items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return S.items(read_feature_table(spark, tables_dir))


def nearest_neighbors_exact(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Each image's ``k`` most similar other images, exactly (cell-pruned search)."""
    return S.knn(_items(spark, tables_dir), k, exact=True)


def nearest_neighbors_approx(spark: SparkSession, tables_dir: str, k: int = 5, probes: int = 3) -> DataFrame:
    """About ``k`` similar images per image, searching only the nearest cells."""
    return S.knn(_items(spark, tables_dir), k, exact=False, probes=probes)


def near_duplicate_feature_pairs(spark: SparkSession, tables_dir: str, threshold: float = 0.995) -> DataFrame:
    """Pairs of images whose embeddings are almost identical."""
    return S.pairs_above(_items(spark, tables_dir), threshold)


def label_outliers(spark: SparkSession, tables_dir: str, m: int = 3) -> DataFrame:
    """Per class, the images least like the class's mean embedding."""
    return S.label_outliers(_items(spark, tables_dir), m)


def nearest_centroid_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label every image by its nearest class centroid; flag disagreements."""
    it = _items(spark, tables_dir)
    return S.nearest_centroid(it, S.label_centroids(it))


def label_centroid_confusion(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For each class, the other class whose centroid is closest."""
    return S.centroid_confusion(S.label_centroids(_items(spark, tables_dir)))


def kmeans_feature_clusters(spark: SparkSession, tables_dir: str, max_rounds: int = 20) -> DataFrame:
    """k-means over embeddings started from the class centroids."""
    return S.kmeans_from_centroids(_items(spark, tables_dir), max_rounds)


def image_classifier_train_eval(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train a nearest-centroid classifier on a fixed split; held-out accuracy per label."""
    return S.classify_eval(_items(spark, tables_dir), fresh_path(spark, "classifier"))
