"""Benchmark decontamination with an FM-index over each shard of the training texts.

A shard is a slice of texts of a few megabytes.  Its words are numbered by the
benchmark's vocabulary; a word outside that vocabulary cannot be part of a
benchmark phrase, so it only ends a run.  The runs are indexed by their
Burrows-Wheeler transform in a wavelet matrix.  Every phrase is searched from its
last word to its first, all phrases at once; occurrences are located through
sampled suffix positions and merged to spans of words.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pomona.llm.frames import with_text_columns
from pomona.llm.words import ALPHANUMERIC, WordBlock

#: Every so many positions of an index are stored; others are found by stepping back.
SAMPLE_EVERY = 8

#: Benchmark texts are sent to all tasks, so their total size is limited.
MAX_BENCHMARK_BYTES = 256 << 20


def suffix_order(symbols: np.ndarray) -> np.ndarray:
    """Start of each suffix in sorted order, by prefix doubling.

    0 ends a run; zeros differ from each other and sort by position, so no
    comparison goes beyond a run.  The last symbol must be 0.
    """
    n = len(symbols)
    counts = np.bincount(symbols)
    rank = (np.cumsum(counts) - counts)[symbols]
    ends = np.flatnonzero(symbols == 0)
    rank[ends] = np.arange(len(ends))
    open_ = np.flatnonzero((symbols > 0) & (counts[symbols] > 1))
    known = 1
    while len(open_):
        key = rank[open_] * n + rank[open_ + known]
        order = np.argsort(key, kind="stable")
        open_, key = open_[order], key[order]
        group = key // n
        place = np.arange(len(key))
        new_group = np.concatenate([[True], group[1:] != group[:-1]])
        new_key = np.concatenate([[True], key[1:] != key[:-1]])
        group_start = np.maximum.accumulate(np.where(new_group, place, 0))
        key_start = np.maximum.accumulate(np.where(new_key, place, 0))
        rank[open_] = group + key_start - group_start
        alone = new_key & np.concatenate([new_key[1:], [True]])
        open_ = open_[~alone]
        known *= 2
    order = np.empty(n, np.int64)
    order[rank] = np.arange(n)
    return order


class FMIndex:
    """Counts and locates phrases in a sequence of symbols (see ``suffix_order``)."""

    def __init__(self, symbols: np.ndarray, n_symbols: int):
        order = suffix_order(symbols)
        before = symbols[order - 1]
        keep = (order % SAMPLE_EVERY == 0) | (before == 0)
        self._sampled = keep
        self._sample_place = np.cumsum(keep) - 1
        self._samples = order[keep]
        self.size = len(symbols)

        self._levels: list[tuple[int, np.ndarray, int]] = []
        sequence = before
        for bit in range(max(1, int(n_symbols).bit_length()) - 1, -1, -1):
            one = (sequence >> bit) & 1 == 1
            zeros = np.concatenate([[0], np.cumsum(~one, dtype=np.int32)]).astype(np.int32)
            self._levels.append((bit, zeros, int(zeros[-1])))
            sequence = np.concatenate([sequence[~one], sequence[one]])
        counts = np.bincount(symbols, minlength=n_symbols + 1)
        everything = np.arange(n_symbols + 1)
        self._shift = np.cumsum(counts) - counts - self._descend(everything, np.zeros(n_symbols + 1, np.int64))

    def _descend(self, symbol: np.ndarray, row: np.ndarray) -> np.ndarray:
        for bit, zeros, n_zeros in self._levels:
            left = zeros[row]
            row = np.where((symbol >> bit) & 1 == 1, n_zeros + row - left, left)
        return row

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows ``low`` to ``high`` that begin with each phrase; phrases are padded with 0 in front."""
        low = np.zeros(len(phrases), np.int64)
        high = np.full(len(phrases), self.size, np.int64)
        for column in range(phrases.shape[1] - 1, -1, -1):
            live = np.flatnonzero((high > low) & (phrases[:, column] > 0))
            symbol = phrases[live, column]
            low[live] = self._descend(symbol, low[live]) + self._shift[symbol]
            high[live] = self._descend(symbol, high[live]) + self._shift[symbol]
        return low, high

    def locate(self, row: np.ndarray) -> np.ndarray:
        """Position in the sequence of each row's suffix."""
        found = np.zeros(len(row), np.int64)
        waiting, steps = np.arange(len(row)), 0
        while len(waiting):
            done = self._sampled[row]
            found[waiting[done]] = self._samples[self._sample_place[row[done]]] + steps
            waiting, row = waiting[~done], row[~done]
            symbol = np.zeros(len(row), np.int64)
            for bit, zeros, n_zeros in self._levels:
                left = zeros[row]
                one = zeros[row + 1] == left
                symbol |= one.astype(np.int64) << bit
                row = np.where(one, n_zeros + row - left, left)
            row = row + self._shift[symbol]
            steps += 1
        return found


class Phrases:
    """The benchmark's windows as numbered words, and the items that hold each window."""

    def __init__(self, ids: pa.Array, texts: pa.Array, window: int):
        block = WordBlock(texts, ALPHANUMERIC, lower=True)
        self.vocabulary, numbers = np.unique(block.hashes(), return_inverse=True)
        numbers = numbers + 1
        self.items, item = np.unique(np.array([x or "" for x in ids.to_pylist()], object), return_inverse=True)
        counts = block.counts()
        per_text = np.where(counts > 0, np.maximum(1, counts - window + 1), 0)
        owner = np.repeat(np.arange(len(counts)), per_text)
        start = np.arange(len(owner)) - np.repeat(np.cumsum(per_text) - per_text, per_text) + block.first[owner]
        length = np.minimum(window, counts[owner])
        column = np.arange(window) - (window - length)[:, None]
        rows = np.where(column >= 0, np.append(numbers, 0)[np.where(column >= 0, start[:, None] + column, -1)], 0)
        self.rows, which = np.unique(rows, axis=0, return_inverse=True) if len(rows) else (rows, np.zeros(0, np.int64))
        self.length = (self.rows > 0).sum(1)
        order = np.argsort(which.ravel(), kind="stable")
        self.item_of = item[owner][order]
        self.item_from = np.searchsorted(which.ravel()[order], np.arange(len(self.rows) + 1))

    def occurrences(self, block: WordBlock) -> tuple[np.ndarray, np.ndarray]:
        """First word of every occurrence of a phrase in the block, and which phrase it is."""
        nothing = np.zeros(0, np.int64), np.zeros(0, np.int64)
        if not len(self.rows) or not len(block):
            return nothing
        hashes = block.hashes()
        place = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        symbols = np.where(self.vocabulary[place] == hashes, place + 1, 0)
        # runs of known words within a text, long enough for the shortest phrase
        begins = np.zeros(len(symbols), bool)
        begins[block.first[:-1][block.counts() > 0]] = True
        known = symbols > 0
        run_start = np.flatnonzero(known & (begins | np.concatenate([[True], ~known[:-1]])))
        run_end = np.flatnonzero(known & np.concatenate([begins[1:] | ~known[1:], [True]])) + 1
        long = run_end - run_start >= self.length.min()
        run_start, sizes = run_start[long], (run_end - run_start)[long] + 1
        if not len(sizes):
            return nothing
        ends = np.cumsum(sizes)
        word = np.arange(ends[-1]) + np.repeat(run_start - (ends - sizes), sizes)
        text = symbols[np.minimum(word, len(symbols) - 1)]
        text[ends - 1] = 0
        index = FMIndex(text, len(self.vocabulary))
        low, high = index.search(self.rows)
        times = np.maximum(high - low, 0)
        row = np.arange(times.sum()) + np.repeat(low - (np.cumsum(times) - times), times)
        return word[index.locate(row)], np.repeat(np.arange(len(times)), times)


def _read_phrases(benchmark: DataFrame, item: str, text: str, window: int) -> Phrases:
    size = benchmark.agg(F.sum(F.octet_length(text))).first()[0] or 0
    if size > MAX_BENCHMARK_BYTES:
        raise ValueError(f"benchmark texts of {size} bytes are too large to send to every task; pass them in parts")
    table = benchmark.select(F.col(item).cast("string").alias("id"), F.col(text).alias("text")).toArrow()
    return Phrases(table["id"].combine_chunks(), table["text"].combine_chunks(), window)


def find_benchmark_passages(
    docs: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item: str = "item_id",
    benchmark_text: str = "text",
    window: int = 13,
    cut: bool = False,
) -> DataFrame:
    """``docs`` with the benchmark passages of each whole text.

    Words are runs of ASCII letters (any case), digits and other characters
    beyond ASCII.  A passage is ``window`` consecutive words of a benchmark item,
    or all words of a shorter one.  New columns, which replace columns of the
    same names: ``n_words``, ``n_hit`` (words inside passages), ``items`` (ids of
    the items found, sorted as text) and ``spans`` (merged passages as first and
    one-past-last word).  ``cut`` also gives ``clean_text``, the text without its
    spans.  A null text has no words; a null item id is listed as an empty one.
    """
    shared = docs.sparkSession.sparkContext.broadcast(_read_phrases(benchmark, item, benchmark_text, window))

    def prepare():
        phrases = shared.value

        def find(texts: pa.Array) -> list[pa.Array]:
            block = WordBlock(texts, ALPHANUMERIC, lower=True)
            n = len(texts)
            start, phrase = phrases.occurrences(block)
            cover = np.bincount(start, minlength=len(block) + 1) - np.bincount(
                start + phrases.length[phrase] if len(start) else start, minlength=len(block) + 1
            )
            hit = np.concatenate([[False], np.cumsum(cover[:-1]) > 0, [False]])
            in_text = np.concatenate([[0], np.cumsum(hit[1:-1])])
            n_hit = in_text[block.first[1:]] - in_text[block.first[:-1]]

            # items of each text, in the order of their ids
            owner = np.searchsorted(block.first, start, side="right") - 1
            pairs = np.unique(owner * np.int64(len(phrases.rows) + 1) + phrase)
            owner, phrase = np.divmod(pairs, len(phrases.rows) + 1)
            times = phrases.item_from[phrase + 1] - phrases.item_from[phrase]
            place = np.arange(times.sum()) + np.repeat(phrases.item_from[phrase] - (np.cumsum(times) - times), times)
            found = np.unique(np.repeat(owner, times) * np.int64(len(phrases.items) + 1) + phrases.item_of[place])
            owner, which = np.divmod(found, len(phrases.items) + 1)
            items = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(owner, np.arange(n + 1)), pa.int32()), pa.array(phrases.items[which], pa.string())
            )

            # spans end where a text ends, even if the next one begins with a passage
            borders = np.zeros(len(block) + 1, bool)
            borders[block.first] = True
            begin = np.flatnonzero(hit[1:-1] & (~hit[:-2] | borders[:-1]))
            end = np.flatnonzero(hit[1:-1] & (~hit[2:] | borders[1:])) + 1
            span_from = np.searchsorted(begin, block.first)
            first = np.repeat(block.first[:-1], np.diff(span_from))
            spans = pa.ListArray.from_arrays(
                pa.array(span_from, pa.int32()),
                pa.StructArray.from_arrays(
                    [pa.array(begin - first, pa.int32()), pa.array(end - first, pa.int32())], ["first", "end"]
                ),
            )
            out = [pa.array(block.counts(), pa.int64()), pa.array(n_hit, pa.int64()), items, spans]
            return [*out, _without(texts, block, span_from, begin, end)] if cut else out

        return find

    fields = "n_words long, n_hit long, items array<string>, spans array<struct<first: int, end: int>>"
    return with_text_columns(docs, text, fields + ", clean_text string" * cut, prepare)


def _without(texts: pa.Array, block: WordBlock, span_from: np.ndarray, begin: np.ndarray, end: np.ndarray) -> pa.Array:
    """The texts without the bytes from the first to the last word of each span."""
    if not len(begin):
        return texts
    out = texts.to_pylist()
    for row in np.flatnonzero(np.diff(span_from)):
        spans = slice(span_from[row], span_from[row + 1])
        offset = block.offsets[row]
        raw, at, kept = out[row].encode(), 0, []
        for a, b in zip(block.starts[begin[spans]] - offset, block.ends[end[spans] - 1] - offset, strict=True):
            kept.append(raw[at:a])
            at = b
        out[row] = b"".join([*kept, raw[at:]]).decode()
    return pa.array(out, pa.string())
