"""Property tests: resize weights, labels from paths and vector text, on generated inputs."""

import math
import struct

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from pomona.functions.pixels import resize_bicubic, resize_weights
from pomona.functions.paths import label_from_path
from pomona.functions.vectors import array_to_text


@given(st.integers(1, 400), st.integers(1, 300))
@settings(max_examples=60, deadline=None)
def test_weights_are_normalised_and_local(n_in, n_out):
    w = resize_weights(n_in, n_out)
    assert w.shape == (n_out, n_in)
    assert np.allclose(w.sum(axis=1), 1.0)
    support = 2.0 * max(n_in / n_out, 1.0)
    for o in range(0, n_out, max(1, n_out // 7)):
        centre = (o + 0.5) * n_in / n_out
        nz = np.nonzero(w[o])[0]
        assert np.all(np.abs(nz + 0.5 - centre) <= support + 1)


@given(st.integers(1, 12), st.integers(1, 12), st.integers(0, 255))
@settings(max_examples=40, deadline=None)
def test_flat_images_stay_flat(h, w, value):
    img = np.full((h, w, 3), value, dtype=np.uint8)
    assert np.all(resize_bicubic(img, 9, 7) == value)


segment = st.text(alphabet=st.characters(blacklist_characters="/", blacklist_categories=("Cs",)), min_size=1, max_size=12)


@given(st.lists(st.lists(segment, min_size=1, max_size=5), min_size=1, max_size=20))
@settings(max_examples=15, deadline=None)
def test_label_is_second_last_segment(spark, parts):
    paths = ["/".join(p) for p in parts]
    rows = spark.createDataFrame([(p,) for p in paths], "path string").select(
        "path", label_from_path("path").alias("label")
    ).collect()
    for r in rows:
        pieces = r["path"].split("/")
        assert r["label"] == (pieces[-2] if len(pieces) >= 2 else None)


finite_floats = st.floats(allow_nan=False, allow_infinity=False, width=32)


@given(st.lists(st.one_of(finite_floats, st.just(float("nan"))), max_size=30))
@settings(max_examples=15, deadline=None)
def test_text_parses_back_to_the_same_doubles(spark, values):
    text = spark.createDataFrame([(values,)], "a array<float>").select(array_to_text("a")).first()[0]
    assert text.startswith("[") and text.endswith("]") and " " not in text
    body = text[1:-1]
    parsed = [float(x) for x in body.split(",")] if body else []
    assert len(parsed) == len(values)
    for got, want in zip(parsed, values):
        w = struct.unpack("f", struct.pack("f", want))[0]
        assert (math.isnan(got) and math.isnan(w)) or got == w
