"""Mergeable moments of embeddings: count, mean and scatter matrix.

Two sets of rows that share none can be summed up apart and merged afterwards, with
the same result as over all rows at once.  Stored moments therefore let a PCA fit
follow a growing table while each run reads the new rows only.
"""

from __future__ import annotations

from dataclasses import dataclass
from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pomona.functions.vectors import EMBEDDING_DIM, is_valid_embedding
from pomona.session import ship_package


@dataclass(frozen=True)
class Moments:
    """``n`` rows with their ``mean`` and ``scatter``, the sum of outer products of centred rows."""

    n: int
    mean: np.ndarray
    scatter: np.ndarray

    @staticmethod
    def none(dim: int = EMBEDDING_DIM) -> Moments:
        return Moments(0, np.zeros(dim), np.zeros((dim, dim)))

    @staticmethod
    def of(rows: np.ndarray) -> Moments:
        mean = rows.mean(axis=0)
        centred = rows - mean
        return Moments(len(rows), mean, centred.T @ centred)

    def merge(self, other: Moments) -> Moments:
        """The moments of both sets of rows together."""
        if not self.n or not other.n:
            return self if self.n else other
        n = self.n + other.n
        apart = other.mean - self.mean
        scatter = self.scatter + other.scatter + np.outer(apart, apart) * (self.n * other.n / n)
        return Moments(n, self.mean + apart * (other.n / n), scatter)

    def covariance(self) -> np.ndarray:
        if self.n < 2:
            raise ValueError(f"a covariance needs at least 2 rows; found {self.n}")
        return self.scatter / (self.n - 1)

    def to_bytes(self) -> bytes:
        upper = self.scatter[np.triu_indices(len(self.mean))]
        return np.concatenate([[float(self.n)], self.mean, upper]).tobytes()

    @staticmethod
    def from_bytes(data: bytes, dim: int) -> Moments:
        numbers = np.frombuffer(data)
        scatter = np.zeros((dim, dim))
        scatter[np.triu_indices(dim)] = numbers[1 + dim :]
        return Moments(int(numbers[0]), numbers[1 : 1 + dim], scatter + np.triu(scatter, 1).T)


def moments_of(features: DataFrame, col: str = "features", dim: int = EMBEDDING_DIM, fan_in: int = 16) -> Moments:
    """Moments of the valid embeddings in one pass.

    Each task folds its rows into one buffer; buffers are merged ``fan_in`` at a
    time down to one, so no task receives more than that many and the driver one.
    """
    ship_package(features.sparkSession)

    def fold(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = Moments.none(dim)
        for part in batches:
            if len(part):
                total = total.merge(Moments.of(np.stack(part["x"].to_numpy())))
        if total.n:
            yield pd.DataFrame({"m": [total.to_bytes()]})

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = Moments.none(dim)
        for part in batches:
            for data in part["m"]:
                total = total.merge(Moments.from_bytes(data, dim))
        if total.n:
            yield pd.DataFrame({"m": [total.to_bytes()]})

    valid = features.where(is_valid_embedding(col, dim)).select(F.col(col).cast("array<double>").alias("x"))
    level = valid.mapInPandas(fold, "m binary")
    parts = level.rdd.getNumPartitions()
    while parts > 1:
        parts = -(-parts // fan_in)
        level = level.repartition(parts).mapInPandas(merge, "m binary")
    total = Moments.none(dim)
    for row in level.toLocalIterator():
        total = total.merge(Moments.from_bytes(row["m"], dim))
    return total


def save_moments(spark: SparkSession, moments: Moments, path: str) -> None:
    """Store moments as a table of one row; ``path`` must be new."""
    row = (len(moments.mean), bytearray(moments.to_bytes()))
    spark.createDataFrame([row], "dim int, moments binary").coalesce(1).write.parquet(path)


def load_moments(spark: SparkSession, path: str) -> Moments:
    row = spark.read.parquet(path).first()
    return Moments.from_bytes(row["moments"], row["dim"])
