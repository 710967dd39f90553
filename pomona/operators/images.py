"""Operators over decoded images (an image reader's ``image`` struct column).

``image`` is ``struct<origin, height, width, nChannels, mode, data>``; failed
decodes carry height, width and nChannels -1 and empty data.  Pixel work runs in
Arrow-batched pandas UDFs (NumPy per image); everything else - paths, labels,
de-duplication, counts - stays in JVM expressions.

Counting reports de-duplicate on the image's metadata plus a SHA-256 of its
pixels, so the shuffle carries 32 bytes per image instead of the pixels.
"""

from __future__ import annotations

from itertools import combinations
from typing import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pomona.functions.paths import label_from_path, origin_to_path
from pomona.functions.pixels import MODEL_SIZE, model_input, resize_bicubic, scale_to_unit, to_rgb
from pomona.operators.components import connected_components, saved
from pomona.session import ship_package

IMAGE_FIELDS = ("origin", "height", "width", "nChannels", "mode", "data")


def _pixels_struct(image: str = "image"):
    c = F.col(image)
    return F.struct(
        c["height"].alias("height"), c["width"].alias("width"),
        c["nChannels"].alias("nChannels"), c["data"].alias("data"),
    )


def _rows(part: pd.DataFrame):
    return zip(part["data"].to_numpy(), part["height"].to_numpy(), part["width"].to_numpy(), part["nChannels"].to_numpy())


#: Pixels whose results a worker holds at a time; an image counts as one of the network's input size at least.
SLICE_PIXELS = 1 << 20


def _per_image(compute: Callable[[bytes, int, int, int], object]) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.Series]]:
    """``compute(data, height, width, channels)`` for each image, a few images at a time.

    Results are several times larger than the pixels they come from, so those of a
    whole Arrow batch are never held at once.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        for part in batches:
            pixels = np.maximum(part["height"].to_numpy("int64") * part["width"].to_numpy("int64"), MODEL_SIZE**2)
            cuts = np.flatnonzero(np.diff(np.cumsum(pixels) // SLICE_PIXELS)) + 1
            for start, end in zip([0, *cuts], [*cuts, len(part)]):
                rows = _rows(part.iloc[start:end])
                yield pd.Series([compute(d, int(h), int(w), int(c)) for d, h, w, c in rows], dtype=object)

    return run


_rgb_bytes = _per_image(lambda *image: to_rgb(*image).tobytes())
_resized_bytes = _per_image(lambda *image: resize_bicubic(to_rgb(*image), MODEL_SIZE, MODEL_SIZE).tobytes())
_unit_tensor = _per_image(lambda *image: scale_to_unit(to_rgb(*image)).reshape(-1))
_model_tensor = _per_image(lambda *image: model_input(*image).reshape(-1))


def _channel_sums(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for part in batches:
        sums = [to_rgb(d, int(h), int(w), int(c)).reshape(-1, 3).sum(axis=0, dtype=np.int64) for d, h, w, c in _rows(part)]
        arr = np.array(sums, dtype=np.int64).reshape(-1, 3)
        yield pd.DataFrame({"r": arr[:, 0], "g": arr[:, 1], "b": arr[:, 2]})


rgb_udf = F.pandas_udf(_rgb_bytes, T.BinaryType())
resize_udf = F.pandas_udf(_resized_bytes, T.BinaryType())
tensor_udf = F.pandas_udf(_unit_tensor, T.ArrayType(T.FloatType()))
channel_sums_udf = F.pandas_udf(
    _channel_sums,
    T.StructType([T.StructField(n, T.LongType()) for n in ("r", "g", "b")]),
)


def with_path(images: DataFrame, image: str = "image") -> DataFrame:
    """Add ``path`` (plain ``file:/`` form of the origin) and ``label`` columns."""
    return images.withColumn("path", origin_to_path(F.col(image)["origin"])).withColumn(
        "label", label_from_path("path")
    )


def decoded_only(images: DataFrame, image: str = "image") -> DataFrame:
    """Rows that decoded (positive height), exact repeats removed."""
    return images.where(F.col(image)["height"] > 0).dropDuplicates([image])


def image_keys(images: DataFrame, image: str = "image") -> DataFrame:
    """Distinct images as metadata plus pixel digest (no pixels), with path and label."""
    c = F.col(image)
    keys = images.select(
        c["origin"].alias("origin"), c["height"].alias("height"), c["width"].alias("width"),
        c["nChannels"].alias("nChannels"), c["mode"].alias("mode"),
        F.sha2(c["data"], 256).alias("digest"),
    ).distinct()
    return keys.withColumn("path", origin_to_path("origin")).withColumn("label", label_from_path("path"))


def rgb_rows(images: DataFrame, image: str = "image") -> DataFrame:
    """``path, height, width, rgb`` per distinct decoded image; rgb is R,G,B bytes."""
    ship_package(images.sparkSession)
    dec = decoded_only(images, image)
    return dec.select(
        origin_to_path(F.col(image)["origin"]).alias("path"),
        F.col(image)["height"].alias("height"),
        F.col(image)["width"].alias("width"),
        rgb_udf(_pixels_struct(image)).alias("rgb"),
    )


def resized_rows(images: DataFrame, image: str = "image") -> DataFrame:
    """``path, rgb``: each distinct decoded image stretched to 224 x 224 (bicubic)."""
    ship_package(images.sparkSession)
    dec = decoded_only(images, image)
    return dec.select(
        origin_to_path(F.col(image)["origin"]).alias("path"),
        resize_udf(_pixels_struct(image)).alias("rgb"),
    )


def tensor_rows(images: DataFrame, image: str = "image") -> DataFrame:
    """``path, height, width, tensor``: pixels scaled to [-1, 1] at their own size."""
    ship_package(images.sparkSession)
    dec = decoded_only(images, image)
    return dec.select(
        origin_to_path(F.col(image)["origin"]).alias("path"),
        F.col(image)["height"].alias("height"),
        F.col(image)["width"].alias("width"),
        tensor_udf(_pixels_struct(image)).alias("tensor"),
    )


def shape_profile(images: DataFrame, image: str = "image") -> DataFrame:
    """``height, width, n_channels, n_images`` over distinct rows, failed decodes included."""
    return (
        image_keys(images, image)
        .groupBy("height", "width", "nChannels")
        .agg(F.count("*").alias("n_images"))
        .select("height", "width", F.col("nChannels").alias("n_channels"), "n_images")
    )


def mean_colour(images: DataFrame, image: str = "image") -> DataFrame:
    """``label, n_images, mean_r, mean_g, mean_b`` over every pixel of each label.

    Channel sums are computed where the pixels are read; only four numbers per
    image reach the shuffle.
    """
    ship_package(images.sparkSession)
    c = F.col(image)
    sums = images.where(c["height"] > 0).select(
        c["origin"].alias("origin"), c["height"].alias("height"), c["width"].alias("width"),
        c["nChannels"].alias("nChannels"), c["mode"].alias("mode"),
        F.sha2(c["data"], 256).alias("digest"),
        channel_sums_udf(_pixels_struct(image)).alias("s"),
    ).dropDuplicates(["origin", "height", "width", "nChannels", "mode", "digest"])
    labelled = sums.withColumn("label", label_from_path(origin_to_path("origin")))
    pixels = F.sum(F.col("height").cast("bigint") * F.col("width"))
    return labelled.groupBy("label").agg(
        F.count("*").alias("n_images"),
        (F.sum("s.r") / pixels).alias("mean_r"),
        (F.sum("s.g") / pixels).alias("mean_g"),
        (F.sum("s.b") / pixels).alias("mean_b"),
    )


def undecodable_by_label(images: DataFrame, image: str = "image") -> DataFrame:
    """``label, n_failed, n_total`` for labels with at least one failed decode."""
    return (
        image_keys(images, image)
        .groupBy("label")
        .agg(F.count_if(F.col("height") < 0).alias("n_failed"), F.count("*").alias("n_total"))
        .where(F.col("n_failed") > 0)
    )


def decodable_label_counts(images: DataFrame, image: str = "image") -> DataFrame:
    """``label, n_images``: distinct decodable images per label."""
    return (
        image_keys(images, image)
        .where(F.col("height") > 0)
        .groupBy("label")
        .agg(F.count("*").alias("n_images"))
    )


def pixel_rows(images: DataFrame, image: str = "image") -> DataFrame:
    """``path, height, width, n_channels, rgb`` for each decodable row of an image scan.

    ``images`` carries a ``path`` column (as from ``plans.extraction.labelled_images``).
    """
    ship_package(images.sparkSession)
    c = F.col(image)
    return images.where(c["height"] > 0).select(
        "path",
        c["height"].alias("height"),
        c["width"].alias("width"),
        c["nChannels"].alias("n_channels"),
        rgb_udf(_pixels_struct(image)).alias("rgb"),
    )


model_tensor_udf = F.pandas_udf(_model_tensor, T.ArrayType(T.FloatType()))


def model_input_rows(images: DataFrame, image: str = "image") -> DataFrame:
    """``path, tensor``: RGB, stretched to 224 x 224, scaled to [-1, 1], flattened."""
    ship_package(images.sparkSession)
    return images.where(F.col(image)["height"] > 0).select(
        "path", model_tensor_udf(_pixels_struct(image)).alias("tensor")
    )


def _dhash(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
    from pomona.functions.pixels import resize_weights

    for part in batches:
        out = []
        for d, h, w, c in _rows(part):
            rgb = to_rgb(d, int(h), int(w), int(c)).astype(np.float64)
            grey = rgb @ np.array([0.299, 0.587, 0.114])
            small = resize_weights(int(h), 8) @ grey @ resize_weights(int(w), 9).T
            bits = (small[:, 1:] > small[:, :-1]).reshape(-1)
            value = 0
            for b in bits:
                value = (value << 1) | int(b)
            out.append(value - (1 << 64) if value >= (1 << 63) else value)
        yield pd.Series(out, dtype="int64")


dhash_udf = F.pandas_udf(_dhash, T.LongType())


def difference_hash(images: DataFrame, image: str = "image") -> DataFrame:
    """``path, label, dhash``: a 64-bit difference hash of each decodable image.

    The grey image is shrunk to 9 x 8 and each bit says whether a cell is
    brighter than its left neighbour, so re-encoding, resizing and mild noise
    leave most bits unchanged.
    """
    ship_package(images.sparkSession)
    return images.where(F.col(image)["height"] > 0).select(
        "path", "label", dhash_udf(_pixels_struct(image)).alias("dhash")
    )


def _hamming(a: F.Column, b: F.Column) -> F.Column:
    return F.bit_count(a.bitwiseXOR(b))


def _agreeing_bits(max_distance: int, n_bands: int) -> list[int]:
    """Bit masks, one for each choice of ``n_bands - max_distance`` of ``n_bands`` bands of 64 bits."""
    edges = [64 * i // n_bands for i in range(n_bands + 1)]
    bands = [((1 << b) - 1) ^ ((1 << a) - 1) for a, b in zip(edges, edges[1:])]
    masks = [sum(chosen) for chosen in combinations(bands, n_bands - max_distance)]
    return [m - (1 << 64) if m >> 63 else m for m in masks]


def perceptual_groups(hashes: DataFrame, max_distance: int = 3) -> DataFrame:
    """Group images whose difference hashes are within ``max_distance`` bits, directly or through others.

    Images with equal hashes are one node.  The 64 bits are cut into twice as many
    bands as bits may differ; two hashes that close agree on at least half of the
    bands, so they meet on one of the choices of half the bands (20 keys of about
    32 bits for 3 bits).  Within a key all hashes are compared, and only pairs
    that match leave the join.  Links are followed until nothing changes.
    Returns ``path, label, dhash, group_id, group_size`` for groups of two or
    more; ``group_id`` is the group's first path.
    """
    nodes = saved(hashes.select("path", "label", "dhash"), "difference-hashes")
    distinct = nodes.select("dhash").distinct()
    links = None
    if max_distance > 0:
        masks = _agreeing_bits(max_distance, 2 * max_distance)
        keys = [
            F.struct(F.lit(i).alias("choice"), F.col("dhash").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(masks)
        ]
        keyed = distinct.select("dhash", F.explode(F.array(*keys)).alias("k")).select("dhash", "k.choice", "k.bits")
        a, b = keyed.withColumnRenamed("dhash", "a"), keyed.withColumnRenamed("dhash", "b")
        close = (F.col("a") < F.col("b")) & (_hamming(F.col("a"), F.col("b")) <= max_distance)
        same_key = (a["choice"] == b["choice"]) & (a["bits"] == b["bits"])
        links = connected_components(a.join(b, same_key & close).select("a", "b"))
    root = F.col("dhash")
    if links is not None:
        nodes = nodes.join(links, nodes["dhash"] == links["node"], "left")
        root = F.coalesce("root", "dhash")
    nodes = nodes.select("path", "label", "dhash", root.alias("root"))
    groups = nodes.groupBy("root").agg(F.min("path").alias("group_id"), F.count("*").alias("group_size"))
    return nodes.join(groups.where("group_size > 1"), "root").select("path", "label", "dhash", "group_id", "group_size")


# Column-level forms, for use inside a caller's own select.


def _ship_to_active_session() -> None:
    from pyspark.sql import SparkSession

    active = SparkSession.getActiveSession()
    if active is not None:
        ship_package(active)


def _resize_to(height: int, width: int):
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
        for part in batches:
            yield pd.Series(
                [resize_bicubic(to_rgb(d, int(h), int(w), int(c)), height, width).tobytes() for d, h, w, c in _rows(part)],
                dtype=object,
            )

    return run


def resize_images(image: str = "image", height: int = MODEL_SIZE, width: int = MODEL_SIZE) -> F.Column:
    """RGB bytes of an image-struct column stretched to ``height x width`` (bicubic)."""
    _ship_to_active_session()
    return F.pandas_udf(_resize_to(height, width), T.BinaryType())(_pixels_struct(image))


def _as_float_pixels(batches: Iterator[pd.DataFrame]) -> Iterator[pd.Series]:
    for part in batches:
        yield pd.Series(
            [to_rgb(d, int(h), int(w), int(c)).astype(np.float32).reshape(-1) for d, h, w, c in _rows(part)],
            dtype=object,
        )


image_tensor_udf = F.pandas_udf(_as_float_pixels, T.ArrayType(T.FloatType()))


def image_to_tensor(image: str = "image") -> F.Column:
    """Pixels of an image-struct column as a flat float array, rows from the top, R, G, B."""
    _ship_to_active_session()
    return image_tensor_udf(_pixels_struct(image))


def normalize_pixels(tensor: F.Column | str) -> F.Column:
    """Scale 0..255 pixel values to [-1, 1] (``p / 127.5 - 1``), JVM-side, as float."""
    t = F.col(tensor) if isinstance(tensor, str) else tensor
    return F.transform(t, lambda p: (p.cast("double") / 127.5 - 1.0).cast("float"))


def flatten_tensor(nested: F.Column | str) -> F.Column:
    """Flatten one level of a nested array column, row-major."""
    return F.flatten(F.col(nested) if isinstance(nested, str) else nested)
