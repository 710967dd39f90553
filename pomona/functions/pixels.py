"""Vectorised pixel helpers run inside Arrow-batched UDFs (NumPy, one image at a time).

Pixels arrive as an image reader's struct: ``height, width, nChannels`` and
``data`` holding rows from the top, ``width * nChannels`` bytes per row, in
B, G, R (and A) order; a single channel is grey.

The resize is a cubic-convolution stretch (Keys' kernel with ``a = -0.5``) whose
support widens with the shrink factor, applied horizontally and then vertically,
with rounding and clipping to 0..255 after each pass: the classic two-pass
"bicubic" filter of common image libraries.
"""

from __future__ import annotations

import math
from functools import lru_cache

import numpy as np

#: Height and width of the network input.
MODEL_SIZE = 224


def to_rgb(data: bytes, height: int, width: int, channels: int) -> np.ndarray:
    """Decoder bytes to an ``(height, width, 3)`` uint8 RGB array.

    Grey is copied to all three channels; alpha is dropped.
    """
    px = np.frombuffer(data, dtype=np.uint8, count=height * width * channels)
    px = px.reshape(height, width, channels)
    if channels == 1:
        return np.repeat(px, 3, axis=2)
    return px[:, :, 2::-1] if channels >= 3 else np.repeat(px[:, :, :1], 3, axis=2)


def _keys_cubic(t: np.ndarray) -> np.ndarray:
    t = np.abs(t)
    out = np.zeros_like(t)
    near = t < 1.0
    far = (t >= 1.0) & (t < 2.0)
    out[near] = 1.5 * t[near] ** 3 - 2.5 * t[near] ** 2 + 1.0
    out[far] = -0.5 * t[far] ** 3 + 2.5 * t[far] ** 2 - 4.0 * t[far] + 2.0
    return out


@lru_cache(maxsize=256)
def resize_weights(in_size: int, out_size: int) -> np.ndarray:
    """``(out_size, in_size)`` matrix of normalised cubic weights for one axis."""
    scale = in_size / out_size
    f = max(scale, 1.0)
    support = 2.0 * f
    w = np.zeros((out_size, in_size), dtype=np.float64)
    for o in range(out_size):
        c = (o + 0.5) * scale
        lo = max(int(math.floor(c - support + 0.5)), 0)
        hi = min(int(math.floor(c + support + 0.5)), in_size)
        xs = np.arange(lo, hi, dtype=np.float64)
        k = _keys_cubic((xs + 0.5 - c) / f)
        total = k.sum()
        if total != 0.0:
            w[o, lo:hi] = k / total
    w.setflags(write=False)
    return w


def _round_clip(x: np.ndarray) -> np.ndarray:
    return np.clip(np.floor(x + 0.5), 0.0, 255.0)


def resize_bicubic(rgb: np.ndarray, out_h: int = MODEL_SIZE, out_w: int = MODEL_SIZE) -> np.ndarray:
    """Stretch an ``(h, w, 3)`` uint8 image to ``(out_h, out_w, 3)``, aspect ratio not kept."""
    img = rgb.astype(np.float64)
    h, w, _ = img.shape
    if w != out_w:
        img = _round_clip(np.einsum("ow,hwc->hoc", resize_weights(w, out_w), img, optimize=True))
    if h != out_h:
        img = _round_clip(np.einsum("oh,hwc->owc", resize_weights(h, out_h), img, optimize=True))
    return img.astype(np.uint8)


def scale_to_unit(rgb: np.ndarray) -> np.ndarray:
    """Pixel values ``p`` to ``p / 127.5 - 1`` as float32 (the network's input range)."""
    return (rgb.astype(np.float64) / 127.5 - 1.0).astype(np.float32)


def model_input(data: bytes, height: int, width: int, channels: int, size: int = MODEL_SIZE) -> np.ndarray:
    """Decoder bytes to the ``(size, size, 3)`` float32 network input."""
    return scale_to_unit(resize_bicubic(to_rgb(data, height, width, channels), size, size))
