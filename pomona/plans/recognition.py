"""Recognise what an image shows: train on one collection, label another with the stored model.

Both collections are embedded by the same backbone.  The model is the mean embedding
of each class; an image gets the class whose mean is nearest.
"""

from __future__ import annotations

from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pomona.operators.embedding import FactoryBackbone, embed_column
from pomona.session import collect_bounded, ship_package

#: Stands in for a pretrained network: mean colours of the middle of the image, by quarters.
CENTRE_COLOURS = FactoryBackbone(
    lambda: lambda x: x[:, 80:144, 80:144].reshape(len(x), 2, 32, 2, 32, 3).mean(axis=(2, 4)), output_dim=12
)

#: Classes in one model, which goes to every task.
MAX_CLASSES = 100_000


def train_recogniser(images: DataFrame, backbone, model_path: str) -> None:
    """Store the mean embedding of each ``label`` over its decoded images at ``model_path`` (a new folder)."""
    spark = images.sparkSession
    embedded = images.select("label", embed_column(spark, "image", backbone).alias("features"))
    values = embedded.where("label is not null").select("label", F.posexplode("features"))
    means = values.groupBy("label", "pos").agg(F.avg("col").alias("mean"))
    in_order = F.transform(F.array_sort(F.collect_list(F.struct("pos", "mean"))), lambda v: v["mean"])
    means.groupBy("label").agg(in_order.alias("mean")).write.parquet(model_path)


def recognise(images: DataFrame, backbone, model_path: str) -> DataFrame:
    """``images`` with ``predicted``, the label of the stored model that fits best; null if the model has none.

    ``image`` is left out of the result.  Equally near classes go by the order of their names' bytes.
    """
    spark = images.sparkSession
    ship_package(spark)
    classes = sorted(collect_bounded(spark.read.parquet(model_path), MAX_CLASSES, "classes"), key=lambda r: r["label"].encode())
    embedded = images.withColumn("features", embed_column(spark, "image", backbone)).drop("image")
    if not classes:
        return embedded.withColumn("predicted", F.lit(None).cast("string")).drop("features")
    model = spark.sparkContext.broadcast(([r["label"] for r in classes], np.array([r["mean"] for r in classes])))

    def nearest(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        labels, means = model.value
        for part in batches:
            found = np.full(len(part), None, object)
            some = np.flatnonzero(part.notna())
            for at in range(0, len(some), 256):
                rows = some[at : at + 256]
                x = np.stack(part.iloc[rows].to_numpy()).astype(float)
                away = (means**2).sum(1) - 2 * x @ means.T
                found[rows] = [labels[i] for i in away.argmin(1)]
            yield pd.Series(found, dtype=object)

    return embedded.withColumn("predicted", F.pandas_udf(nearest, "string")("features")).drop("features")


def share_recognised(spark: SparkSession, recognised: DataFrame) -> float | None:
    """The share of images whose ``predicted`` label is their own; None without images."""
    right = F.coalesce(F.col("predicted") == F.col("label"), F.lit(False)).cast("double")
    return recognised.agg(F.avg(right)).first()[0]
