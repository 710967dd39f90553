"""Remove passages that repeat anywhere in the corpus: seed with anchors, extend, keep the long ones.

Every text is sampled by winnowing, so equal passages of the minimum length share
an anchor.  Texts meet on anchors that occur more than once; around those, each
window of the minimum length is extended to both sides of its anchor and compared
by hash, and windows that occur more than once together make the maximal repeats.
All of this is counting by hash: no pair of texts is ever formed, so a passage in
a third of all texts costs what it costs to read it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pomona.llm.anchors import window_anchors, winnow
from pomona.llm.words import WordBlock, text_slices, window_hashes
from pomona.session import ship_package

#: Words of an anchor.
ANCHOR = 8


def _find_anchors(texts: DataFrame, window: int) -> DataFrame:
    """``(anchor, fp, pos)`` of every text."""
    size = min(ANCHOR, window)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, part in text_slices(batch.column(1)):
                block = WordBlock(part)
                place, anchor = winnow(block, block.hashes(), size, window)
                owner = np.searchsorted(block.first, place, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(anchor.view(np.int64)),
                        batch.column(0).slice(row, len(part)).take(pa.array(owner)),
                        pa.array((place - block.first[owner]).astype(np.int32)),
                    ],
                    ["anchor", "fp", "pos"],
                )

    return texts.mapInArrow(run, "anchor long, fp long, pos int")


def _flat(lists: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(row, value) of each element of a list column."""
    counts = lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    return np.repeat(np.arange(len(lists)), counts), lists.flatten().to_numpy(zero_copy_only=False).astype(np.int64)


def _extend(seeded: DataFrame, window: int) -> DataFrame:
    """``(window, fp, pos)`` of each window of words whose own anchor another place has too."""
    size = min(ANCHOR, window)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, part in text_slices(batch.column(1)):
                block = WordBlock(part)
                owner, anchor = _flat(batch.column(2).slice(row, len(part)))
                hashes = block.hashes()
                shared = np.zeros(len(block), bool)
                shared[block.first[owner] + anchor] = True
                start, own_anchor, _ = window_anchors(block, hashes, size, window)
                start = start[shared[own_anchor]]
                hashes = window_hashes(hashes, window)
                owner = np.searchsorted(block.first, start, side="right") - 1
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(hashes[start].view(np.int64)),
                        batch.column(0).slice(row, len(part)).take(pa.array(owner)),
                        pa.array((start - block.first[owner]).astype(np.int32)),
                    ],
                    ["window", "fp", "pos"],
                )

    return seeded.mapInArrow(run, "window long, fp long, pos int")


def _remove(marked: DataFrame, window: int, key_type: str) -> DataFrame:
    """Cut the words of the marked windows out of each text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, part in text_slices(batch.column(1)):
                block = WordBlock(part)
                rows = batch.slice(row, len(part))
                owner, start = _flat(rows.column(3))
                cover = np.zeros(len(block) + 1, np.int32)
                np.add.at(cover, block.first[owner] + start, 1)
                np.add.at(cover, block.first[owner] + start + window, -1)
                gone = np.cumsum(cover[:-1]) > 0
                counts = block.counts()
                copied = rows.column(2).fill_null(1).to_numpy(zero_copy_only=False) > 1
                gone |= np.repeat(copied & (counts >= window), counts)
                removed = np.diff(np.concatenate([[0], np.cumsum(gone)])[block.first])
                kept = []
                for i, text in enumerate(part.to_pylist()):
                    words = (text or "").encode().split()
                    if removed[i]:
                        here = gone[block.first[i] : block.first[i + 1]]
                        words = [] if here.all() else [w for w, x in zip(words, here.tolist(), strict=True) if not x]
                    kept.append(b" ".join(words).decode())
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), pa.array(counts, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())],
                    ["key", "n_words", "n_removed", "clean_text"],
                )

    return marked.mapInArrow(run, f"key {key_type}, n_words long, n_removed long, clean_text string")


def remove_repeated_passages(docs: DataFrame, text: str = "text", key: str = "doc_id", window: int = 35) -> DataFrame:
    """One row for each row of ``docs``: its key, ``n_words``, ``n_removed`` and ``clean_text``.

    A word goes if it lies in ``window`` consecutive words (separated by white
    space) that also begin anywhere else, in the same text or another; this is
    judged on the input, so all copies go.  ``clean_text`` joins the words that
    stay by single blanks.  A null text has no words; rows with equal keys are
    texts of their own.
    """
    ship_package(docs.sparkSession)
    key_type = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"), F.xxhash64(text).alias("fp"))
    copies = rows.groupBy("fp").agg(F.count(F.lit(1)).alias("copies"), F.min("key").alias("first_key"))

    # equal texts have equal fingerprints, so their anchors count as one place
    anchors = _find_anchors(rows.select("fp", "text"), window)
    place = F.col("fp").bitwiseXOR(F.col("pos").cast("long"))
    shared = anchors.groupBy("anchor").agg(F.min(place).alias("a"), F.max(place).alias("b")).where("a <> b")
    seeds = anchors.join(shared.select("anchor"), "anchor").groupBy("fp").agg(F.collect_set("pos").alias("anchors"))

    # one of each group of equal texts stands for all of them
    seeds = seeds.join(copies, "fp").select("fp", "first_key", "anchors")
    # not written as key = first_key, which would join on both and shuffle the texts once more than needed
    stands = F.least("key", "first_key").eqNullSafe(F.greatest("key", "first_key"))
    seeded = rows.join(seeds, "fp").where(stands).select("fp", "text", "anchors")
    windows = _extend(seeded, window)
    repeated = windows.groupBy("window").count().where("count > 1").select("window")
    starts = windows.join(repeated, "window").groupBy("fp").agg(F.collect_set("pos").alias("starts"))

    marks = copies.where("copies > 1").select("fp", "copies").join(starts, "fp", "full")
    marked = rows.join(marks, "fp", "left").select("key", "text", "copies", "starts")
    return _remove(marked, window, key_type).withColumnRenamed("key", key)
