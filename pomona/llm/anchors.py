"""Winnowed anchors: a sparse choice of word k-grams that equal passages share."""

from __future__ import annotations

import numpy as np

from pomona.llm.words import WordBlock, whole_windows, window_hashes


def window_anchors(block: WordBlock, hashes: np.ndarray, size: int, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(windows, anchors, grams): first words of all windows, of the anchor of each, and the hashes of all grams.

    The anchor of ``window`` words is the ``size``-word gram in it with the smallest
    hash, the last of equal ones, so equal windows have the same anchor at the
    same place.
    """
    grams = window_hashes(hashes, size)
    starts = np.flatnonzero(whole_windows(block.first, window))
    if not len(starts):
        return starts, starts, grams
    # minimum of each run of grams by doubling
    span = window - size + 1
    best = np.arange(len(grams))
    width = 1
    while width < span:
        step = min(width, span - width)
        left, right = best[:-step], best[step:]
        best = np.where(grams[left] < grams[right], left, right)
        width += step
    return starts, best[starts], grams


def winnow(block: WordBlock, hashes: np.ndarray, size: int, window: int) -> tuple[np.ndarray, np.ndarray]:
    """(first word, hash) of all anchors; passages of ``window`` equal words share one."""
    _, anchors, grams = window_anchors(block, hashes, size, window)
    chosen = np.unique(anchors)
    return chosen, grams[chosen]
