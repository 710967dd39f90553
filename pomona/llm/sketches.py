"""SetSketch: registers of a set that merge by maximum and agree more often the more two sets overlap.

Register ``i`` of a set is the truncated logarithm of the smallest of exponentially
distributed values, one for each element.  With a base close to 1 two registers
agree with about the Jaccard similarity, and the counts of higher, lower and equal
registers give its maximum-likelihood estimate when the set sizes are known.
"""

from __future__ import annotations

import numpy as np

from pomona.llm.words import WordBlock, mix, window_hashes

BANDS, ROWS = 28, 5
REGISTERS = BANDS * ROWS
BASE = 1.001
_LIMIT = 65534
_RATE = 20.0
_FACTORS = np.random.default_rng(941).integers(1, 1 << 63, REGISTERS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(block: WordBlock, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(first, shingles): the sorted distinct ``size``-word shingles of each text.

    A text with fewer words, but not none, has all of them as its only shingle.
    """
    hashes = block.hashes()
    counts = block.counts()
    owner = block.text_of_word()
    shingle = np.zeros(len(hashes), np.uint64)
    windows = window_hashes(hashes, size)
    shingle[: len(windows)] = windows
    position = np.arange(len(hashes)) - block.first[owner]
    whole = position + size <= counts[owner]
    for row in np.flatnonzero((counts > 0) & (counts < size)):
        start = block.first[row]
        shingle[start] = window_hashes(hashes[start : start + counts[row]], int(counts[row]))[0]
        whole[start] = True
    owner, shingle = owner[whole], shingle[whole]
    order = np.lexsort((shingle, owner))
    owner, shingle = owner[order], shingle[order]
    fresh = np.ones(len(owner), bool)
    fresh[1:] = (owner[1:] != owner[:-1]) | (shingle[1:] != shingle[:-1])
    owner, shingle = owner[fresh], shingle[fresh]
    return np.searchsorted(owner, np.arange(len(counts) + 1)), shingle


def registers(first: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """One row of registers for each set; an empty set has zeros."""
    out = np.zeros((len(first) - 1, REGISTERS), np.uint16)
    some = np.flatnonzero(np.diff(first))
    if not len(some):
        return out
    starts = first[:-1][some]
    for i, factor in enumerate(_FACTORS):
        # a bijection of the hash; its high bits are a uniform value
        uniform = shingles * factor
        uniform ^= uniform >> np.uint64(32)
        uniform *= factor
        lowest = np.minimum.reduceat(uniform, starts)
        value = -np.log1p(-(lowest.astype(float) + 0.5) / 2.0**64) / _RATE
        out[some, i] = np.clip(np.floor(1 - np.log(value) / np.log(BASE)), 0, _LIMIT + 1)
    return out


def merge(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Registers of the union of two sets."""
    return np.maximum(a, b)


def band_keys(sketches: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each sketch."""
    key = np.tile(np.arange(1, BANDS + 1, dtype=np.uint64), (len(sketches), 1))
    parts = sketches.reshape(-1, BANDS, ROWS)
    for row in range(ROWS):
        key = mix(key * np.uint64(0x100000001B3) + parts[:, :, row].astype(np.uint64))
    return key


def estimate_jaccard(a: np.ndarray, b: np.ndarray, size_a: np.ndarray, size_b: np.ndarray) -> np.ndarray:
    """Maximum-likelihood Jaccard similarity of pairs of sketches of sets of known size.

    A register of ``a`` is higher with the share that elements of ``a`` alone have
    in the union (for a base near 1), and likewise for ``b``; the likelihood of the
    three counts is maximised over a grid.
    """
    higher, lower = (a > b).sum(1), (a < b).sum(1)
    equal = a.shape[1] - higher - lower
    u = size_a / (size_a + size_b)
    best = np.full(len(a), -np.inf)
    out = np.zeros(len(a))
    for j in np.linspace(0, 1, 201):
        only_a, only_b = u - (1 - u) * j, (1 - u) - u * j
        fit = sum(n * np.log(np.clip(p, 1e-9, 1)) for n, p in ((higher, only_a), (lower, only_b), (equal, np.full(len(a), j))))
        fit = np.where((only_a < -1e-9) | (only_b < -1e-9), -np.inf, fit)
        out, best = np.where(fit > best, j, out), np.maximum(fit, best)
    return out
