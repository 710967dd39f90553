"""Words of many texts at once: NumPy tokenising and hashing over Arrow buffers.

A ``WordBlock`` holds the UTF-8 bytes of a slice of texts and the place of every
word in them.  Separators are single bytes, so multi-byte characters are never
cut.  Word and window hashes are 64-bit polynomial sums that depend only on the
bytes, not on the slice, so they can be compared across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text handled at once; one longer text makes a slice of its own.
SLICE_BYTES = 1 << 20

#: Word bytes when words are separated by white space (blank, tab to carriage return).
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

#: Word bytes when words are ASCII letters and digits and all non-ASCII characters.
ALPHANUMERIC = np.zeros(256, bool)
ALPHANUMERIC[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = True

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20

_BASE = 0x9E3779B97F4A7C15
_BASE_INVERSE = pow(_BASE, -1, 1 << 64)
BYTE_VALUES = np.random.default_rng(20240229).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_powers: list[np.ndarray] = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first ``n`` powers (at least) of the hash base and of its inverse, modulo 2**64."""
    if len(_powers[0]) < n:
        size = max(n, SLICE_BYTES + 1)
        for k, base in enumerate((_BASE, _BASE_INVERSE)):
            steps = np.full(size, base, np.uint64)
            steps[0] = 1
            _powers[k] = np.multiply.accumulate(steps)
    return _powers[0], _powers[1]


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def range_hashes(values: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash of ``values[start:end]`` for each range, from one running sum."""
    up, down = _power_tables(len(values) + 1)
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * up[: len(values)], out=total[1:])
    return mix((total[ends] - total[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def text_slices(column: pa.Array, max_bytes: int = SLICE_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Cut a string column into runs of rows of about ``max_bytes``: (first row, rows)."""
    sizes = column.offset, np.frombuffer(column.buffers()[1], np.int32 if column.type == pa.string() else np.int64)
    offsets = sizes[1][sizes[0] : sizes[0] + len(column) + 1]
    row = 0
    while row < len(column):
        stop = int(np.searchsorted(offsets, offsets[row] + max_bytes, side="right")) - 1
        stop = min(max(stop, row + 1), len(column))
        yield row, column.slice(row, stop - row)
        row = stop


class WordBlock:
    """The words of a slice of texts; a null text has no words.

    ``first[i]:first[i + 1]`` are the words of text ``i``; ``starts`` and ``ends``
    are byte positions in ``data``; ``offsets`` are the texts' own byte positions.
    """

    def __init__(self, texts: pa.Array, word_bytes: np.ndarray = NOT_SPACE, lower: bool = False):
        if texts.null_count:
            texts = texts.fill_null("")
        buffers = texts.buffers()
        wide = np.int32 if texts.type == pa.string() else np.int64
        offsets = np.frombuffer(buffers[1], wide)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
        raw = np.frombuffer(buffers[2], np.uint8) if buffers[2] is not None else np.zeros(0, np.uint8)
        data = raw[offsets[0] : offsets[-1]]
        self.offsets = offsets - offsets[0]
        self.data = _LOWER[data] if lower else data
        inside = np.zeros(len(data) + 2, bool)
        inside[1:-1] = word_bytes[data]
        change = inside[1:] != inside[:-1]
        # a text may end and the next begin inside a word
        cuts = self.offsets[1:-1]
        cuts = np.unique(cuts[(cuts > 0) & (cuts < len(data))])
        cuts = cuts[inside[cuts] & inside[cuts + 1]]
        edges = np.flatnonzero(change)
        if len(cuts):
            edges = np.sort(np.concatenate([edges, cuts, cuts]))
        self.starts, self.ends = edges[0::2], edges[1::2]
        self.first = np.searchsorted(self.starts, self.offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def counts(self) -> np.ndarray:
        """Words per text."""
        return np.diff(self.first)

    def text_of_word(self) -> np.ndarray:
        """The text (row in the slice) of each word."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word's bytes."""
        return range_hashes(BYTE_VALUES[self.data], self.starts, self.ends)


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each ``size`` consecutive values; window ``i`` starts at value ``i``."""
    n = max(0, len(hashes) - size + 1)
    starts = np.arange(n)
    return range_hashes(hashes, starts, starts + size)


def whole_windows(first: np.ndarray, size: int) -> np.ndarray:
    """True for each window start whose ``size`` words all lie in one text."""
    n = max(0, int(first[-1]) - size + 1)
    good = np.zeros(int(first[-1]) + 1, np.int32)
    begin, end = first[:-1], first[1:] - size + 1
    some = end > begin
    np.add.at(good, begin[some], 1)
    np.add.at(good, end[some], -1)
    return np.cumsum(good)[:n] > 0
