"""Decoded-image operators: counting reports against SQL, pixels against NumPy loops."""

import math

import numpy as np
import pandas as pd
import pytest

from pomona.functions.pixels import resize_bicubic, resize_weights
from pomona.operators import images
from pomona.plans import decoded as D
from pomona.plans import decoded_sql as S
from tests.oracle import assert_same, duck

CASES = [
    (D.image_shape_profile, S.IMAGE_SHAPE_PROFILE_SQL),
    (D.undecodable_images_by_label, S.UNDECODABLE_IMAGES_BY_LABEL_SQL),
    (D.training_label_counts, S.TRAINING_LABEL_COUNTS_SQL),
    (D.split_label_overlap, S.SPLIT_LABEL_OVERLAP_SQL),
]


@pytest.mark.parametrize("which", ["sf0.1", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_sql(spark, data_root, which, query, sql):
    tables = f"{data_root}/{which}"
    assert_same(query(spark, tables), sql, tables)


def _decoded(tables):
    rows = duck("SELECT DISTINCT image FROM decoded_images", tables)["image"]
    return [r for r in rows if r["height"] > 0]


def _rgb_by_loop(img):
    h, w, c, data = img["height"], img["width"], img["nChannels"], bytes(img["data"])
    out = bytearray()
    for y in range(h):
        for x in range(w):
            base = (y * w + x) * c
            if c == 1:
                out += bytes([data[base]] * 3)
            else:
                out += bytes([data[base + 2], data[base + 1], data[base]])
    return bytes(out)


def test_rgb_rows_match_byte_loop(spark, data_root):
    tables = f"{data_root}/sf0.1"
    want = {}
    for img in _decoded(tables):
        path = img["origin"].replace("file:///", "file:/")
        want.setdefault(path, set()).add(_rgb_by_loop(img))
    got = D.decoded_images_to_rgb(spark, tables).collect()
    assert len(got) == len(_decoded(tables))
    channels = {img["nChannels"] for img in _decoded(tables)}
    assert channels >= {3}
    for r in got:
        from urllib.parse import unquote

        key = next(k for k in want if unquote(k.replace("+", "%2B")) == r["path"])
        assert bytes(r["rgb"]) in want[key]


def _kernel(t):
    t = abs(t)
    if t < 1:
        return 1.5 * t**3 - 2.5 * t**2 + 1
    if t < 2:
        return -0.5 * t**3 + 2.5 * t**2 - 4 * t + 2
    return 0.0


def _resize_axis_loop(values, out_size):
    n = len(values)
    s = n / out_size
    f = max(s, 1.0)
    res = []
    for o in range(out_size):
        c = (o + 0.5) * s
        lo = max(math.floor(c - 2 * f + 0.5), 0)
        hi = min(math.floor(c + 2 * f + 0.5), n) - 1
        ws = [_kernel((x + 0.5 - c) / f) for x in range(lo, hi + 1)]
        acc = sum(w * values[x] for w, x in zip(ws, range(lo, hi + 1))) / sum(ws)
        res.append(min(255, max(0, math.floor(acc + 0.5))))
    return res


@pytest.mark.parametrize("shape,out", [((9, 7), (5, 12)), ((100, 100), (224, 224)), ((3, 2), (224, 224)), ((1, 1), (4, 4))])
def test_resize_matches_rule_by_loops(shape, out):
    rng = np.random.default_rng(3)
    img = rng.integers(0, 256, size=(*shape, 3), dtype=np.uint8)
    got = resize_bicubic(img, *out)
    if shape == (100, 100):
        img = img[:20, :20]
        got = resize_bicubic(img, 45, 45)
        out = (45, 45)
    rows = np.array([[_resize_axis_loop(list(img[y, :, ch]), out[1]) for ch in range(3)] for y in range(img.shape[0])])
    rows = rows.transpose(0, 2, 1)
    want = np.zeros((out[0], out[1], 3), dtype=int)
    for x in range(out[1]):
        for ch in range(3):
            want[:, x, ch] = _resize_axis_loop(list(rows[:, x, ch]), out[0])
    assert np.abs(got.astype(int) - want).max() <= 1


def test_resize_identity_and_constant():
    img = np.arange(5 * 6 * 3, dtype=np.uint8).reshape(5, 6, 3)
    assert np.array_equal(resize_bicubic(img, 5, 6), img)
    flat = np.full((7, 3, 3), 200, dtype=np.uint8)
    assert np.all(resize_bicubic(flat, 224, 224) == 200)
    assert np.allclose(resize_weights(100, 224).sum(axis=1), 1.0)


def test_tensors_scale_rgb(spark, data_root):
    tables = f"{data_root}/sf0.1"
    got = D.normalize_pixel_tensors(spark, tables).limit(3).collect()
    rgb = {r["path"]: bytes(r["rgb"]) for r in D.decoded_images_to_rgb(spark, tables).collect()}
    for r in got:
        px = np.frombuffer(rgb[r["path"]], dtype=np.uint8).astype(np.float64)
        want = (px / 127.5 - 1.0).astype(np.float32)
        assert len(r["tensor"]) == r["height"] * r["width"] * 3
        assert np.array_equal(np.asarray(r["tensor"], dtype=np.float32), want)


def test_mean_colour_matches_numpy(spark, data_root):
    tables = f"{data_root}/sf0.1"
    sums = {}
    for img in _decoded(tables):
        from urllib.parse import unquote

        path = unquote(img["origin"].replace("+", "%2B")).replace("file:///", "file:/")
        label = path.split("/")[-2]
        px = np.frombuffer(_rgb_by_loop(img), dtype=np.uint8).reshape(-1, 3).astype(np.int64)
        s = sums.setdefault(label, [0, np.zeros(3), 0])
        s[0] += 1
        s[1] = s[1] + px.sum(axis=0)
        s[2] += len(px)
    got = D.mean_color_per_label(spark, tables).collect()
    assert len(got) == len(sums)
    for r in got:
        n, total, pixels = sums[r["label"]]
        assert r["n_images"] == n
        assert np.allclose([r["mean_r"], r["mean_g"], r["mean_b"]], total / pixels)


def F_origin():
    from pyspark.sql import functions as F

    return F.col("image.origin").alias("o")


def test_column_forms(spark, data_root):
    from pyspark.sql import functions as F

    from pomona.operators import images as IM

    tables = f"{data_root}/sf0.1"
    df = spark.read.parquet(f"{tables}/decoded_images.parquet").where("image.height > 0").limit(3)
    rows = df.select(
        IM.resize_images("image", 7, 5).alias("small"),
        IM.normalize_pixels(IM.image_to_tensor("image")).alias("t"),
        IM.tensor_udf(IM._pixels_struct("image")).alias("u"),
        F.col("image.height").alias("h"),
        F.col("image.width").alias("w"),
    ).collect()
    for r in rows:
        assert len(r["small"]) == 7 * 5 * 3
        assert np.allclose(np.asarray(r["t"]), np.asarray(r["u"]))
        assert len(r["t"]) == r["h"] * r["w"] * 3
    nested = spark.createDataFrame([([[1.0, 2.0], [3.0]],)], "a array<array<double>>")
    assert nested.select(IM.flatten_tensor("a")).first()[0] == [1.0, 2.0, 3.0]


def _same_images(n, side=200):
    return pd.DataFrame({"height": side, "width": side, "nChannels": 3, "data": [bytes([i]) * (side * side * 3) for i in range(n)]})


def test_pixel_results_come_a_few_images_at_a_time():
    for compute, values in ((images._unit_tensor, 200 * 200 * 3), (images._rgb_bytes, 200 * 200 * 3), (images._model_tensor, 224 * 224 * 3)):
        parts = list(compute(iter([_same_images(60), _same_images(0)])))
        assert max(map(len, parts)) <= 30
        found = [x for part in parts for x in part]
        assert len(found) == 60 and {len(x) for x in found} == {values}
        assert [x[0] for x in found] == sorted(x[0] for x in found)
