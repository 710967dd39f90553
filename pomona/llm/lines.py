"""Line deduplication by aligning documents that share groups of lines.

Each line is known by its hash, and each document by its groups of adjacent lines
that just reach the least size of a block.  Every group that an earlier document
has too names the first one that holds it, and the document is compared with that
one.  The two documents' lines are aligned by patience diff, and aligned blocks are
deleted from the later document, as are blocks that stand in another order in the
two.  A group that a third of all documents share thus leads to one comparison for
each of them, not to one for each pair.
"""

from __future__ import annotations

from bisect import bisect_left
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pomona.llm.frames import with_text_columns
from pomona.llm.words import mix, range_hashes
from pomona.session import fresh_path, ship_package


def _unique_matches(a: list, b: list, a_from: int, a_to: int, b_from: int, b_to: int) -> list[tuple[int, int]]:
    """The longest increasing chain of lines that occur once in either range."""
    in_a, in_b = Counter(a[a_from:a_to]), Counter(b[b_from:b_to])
    place = {b[j]: j for j in range(b_from, b_to) if in_b[b[j]] == 1}
    pairs = [(i, place[a[i]]) for i in range(a_from, a_to) if in_a[a[i]] == 1 and a[i] in place]
    tails: list[int] = []
    ends: list[int] = []
    before = [-1] * len(pairs)
    for k, (_, j) in enumerate(pairs):
        at = bisect_left(tails, j)
        before[k] = ends[at - 1] if at else -1
        tails[at : at + 1] = [j]
        ends[at : at + 1] = [k]
    chain, k = [], ends[-1] if ends else -1
    while k >= 0:
        chain.append(pairs[k])
        k = before[k]
    return chain[::-1]


def patience_matches(a: list, b: list) -> list[tuple[int, int]]:
    """Aligned places (in ``a``, in ``b``) of two lists of lines, in order.

    Equal lines at both ends of a range are matched first, then lines that are
    unique on both sides in their longest common order, then the gaps between
    them in the same way.
    """
    matched: list[tuple[int, int]] = []
    todo = [(0, len(a), 0, len(b))]
    while todo:
        a_from, a_to, b_from, b_to = todo.pop()
        while a_from < a_to and b_from < b_to and a[a_from] == b[b_from]:
            matched.append((a_from, b_from))
            a_from, b_from = a_from + 1, b_from + 1
        while a_from < a_to and b_from < b_to and a[a_to - 1] == b[b_to - 1]:
            a_to, b_to = a_to - 1, b_to - 1
            matched.append((a_to, b_to))
        if a_from == a_to or b_from == b_to:
            continue
        chain = _unique_matches(a, b, a_from, a_to, b_from, b_to)
        matched += chain
        if chain:
            edges = [(a_from - 1, b_from - 1), *chain, (a_to, b_to)]
            todo += [(i + 1, k, j + 1, m) for (i, j), (k, m) in zip(edges, edges[1:])]
    return sorted(matched)


def line_groups(lines: np.ndarray, lengths: np.ndarray, min_chars: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash, start and end of the shortest runs of ``min_chars`` characters from each line on and up to each line.

    Every run of lines with that many characters is made up of such groups, so two
    documents share a run exactly if they share its groups.
    """
    total = np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])
    full = np.flatnonzero(lengths)
    after = np.searchsorted(total, total[full] + min_chars)
    before = np.searchsorted(total, total[full + 1] - min_chars, side="right") - 1
    whole, reached = after < len(total), before >= 0
    starts = np.concatenate([full[whole], before[reached]])
    ends = np.concatenate([after[whole], full[reached] + 1])
    return range_hashes(mix(lines.view(np.uint64)), starts, ends), starts, ends


def _blocks_in_any_order(earlier: list, later: list, lengths: list[int], min_chars: int) -> list[int]:
    """Lines of ``later`` in runs of ``min_chars`` characters that ``earlier`` has anywhere."""
    last = {line: j for j, line in enumerate(later)}
    places = np.array([last.get(line, -1) for line in earlier])
    sizes = np.array([*lengths, 0])
    held, _, _ = line_groups(places, sizes[places], min_chars)
    groups, starts, ends = line_groups(np.array([last[line] for line in later]), sizes[:-1], min_chars)
    shared = np.isin(groups, held)
    cover = np.zeros(len(later) + 1, np.int64)
    np.add.at(cover, starts[shared], 1)
    np.add.at(cover, ends[shared], -1)
    return np.flatnonzero(np.cumsum(cover)).tolist()


def aligned_blocks(earlier: list, later: list, lengths: list[int], min_chars: int) -> list[int]:
    """Lines of ``later`` in runs that both documents have without a gap, of ``min_chars`` characters or more.

    ``lengths`` are the characters of the later document's lines; an empty line
    belongs to a run but does not make one.  An alignment keeps one order, so if it
    leaves lines that both documents have, their runs are looked up in any order.
    """
    gone: list[int] = []
    run: list[int] = []
    last = (-2, -2)
    for i, j in [*patience_matches(earlier, later), (-2, -2)]:
        if (i, j) != (last[0] + 1, last[1] + 1):
            if sum(lengths[k] for k in run) >= min_chars:
                gone += run
            run = []
        run.append(j)
        last = i, j
    left = set(range(len(later))).difference(gone)
    if not {later[j] for j in left if lengths[j]}.isdisjoint(earlier):
        gone = sorted({*gone, *_blocks_in_any_order(earlier, later, lengths, min_chars)})
    return gone


def _groups(hashed: DataFrame, key_type: str, min_chars: int) -> DataFrame:
    """``(key, fp, line_group)``: each document's distinct groups of lines (see ``line_groups``)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, batch.num_rows, 1000):
                part = batch.slice(row, 1000)
                found = [
                    np.unique(line_groups(np.array(lines, np.int64), np.array(chars, np.int64), min_chars)[0])
                    for lines, chars in zip(part.column(2).to_pylist(), part.column(3).to_pylist(), strict=True)
                ]
                owner = pa.array(np.repeat(np.arange(len(found)), list(map(len, found))))
                groups = pa.array(np.concatenate(found).view(np.int64))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(owner), part.column(1).take(owner), groups], ["key", "fp", "line_group"]
                )

    return hashed.select("key", "fp", "lines", "chars").mapInArrow(run, f"key {key_type}, fp long, line_group long")


def _align(pairs: DataFrame, key_type: str, min_chars: int) -> DataFrame:
    """``(key, fp, gone)``: places of the later document's lines that lie in aligned blocks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, batch.num_rows, 1000):
                part = batch.slice(row, 1000)
                gone = [aligned_blocks(*x, min_chars) for x in zip(*(part.column(i).to_pylist() for i in (4, 2, 3)), strict=True)]
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), part.column(1), pa.array(gone, pa.list_(pa.int32()))], ["key", "fp", "gone"]
                )

    columns = pairs.select("key", "fp", "lines", "chars", "earlier")
    return columns.mapInArrow(run, f"key {key_type}, fp long, gone array<int>")


def remove_shared_lines(docs: DataFrame, text: str = "text", key: str = "doc_id", min_chars: int = 40) -> DataFrame:
    """``docs`` without the blocks of lines that an earlier document has too.

    Earlier means a smaller key.  A block is a run of lines that both documents
    have in the same order and without a gap, with at least ``min_chars``
    characters; white space around a line does not count.  The text column holds
    what is left, and ``n_lines`` and ``n_removed`` count lines that are not
    blank.  A text without blocks stays as it is, as do null texts and rows
    without a key; rows with equal keys are not compared with each other.
    """
    spark = docs.sparkSession
    ship_package(spark)
    key_type = docs.schema[key].dataType.simpleString()
    fingerprint = F.xxhash64(text)

    trimmed = F.transform(F.split(F.col(text), "\n"), lambda line: F.trim(F.regexp_replace(line, r"[\t\x0B\f\r]", " ")))
    path = fresh_path(spark, "lines")
    docs.where(F.col(key).isNotNull() & F.col(text).isNotNull()).select(
        F.col(key).alias("key"), fingerprint.alias("fp"), trimmed.alias("trimmed")
    ).select(
        "key",
        "fp",
        F.transform("trimmed", lambda line: F.xxhash64(line)).alias("lines"),
        F.transform("trimmed", lambda line: F.length(line)).alias("chars"),
    ).write.parquet(path)
    hashed = spark.read.parquet(path)

    groups = _groups(hashed, key_type, min_chars)
    holders = groups.groupBy("line_group").agg(F.min("key").alias("partner"), F.max("key").alias("last"))
    partners = (
        groups.join(holders.where("partner <> last").select("line_group", "partner"), "line_group")
        .where("partner < key")
        .select("key", "fp", "partner")
        .distinct()
    )
    earlier = hashed.select(F.col("key").alias("partner"), F.col("lines").alias("earlier"))
    pairs = partners.join(hashed, ["key", "fp"]).join(earlier, "partner")
    gone = (
        _align(pairs, key_type, min_chars)
        .where(F.size("gone") > 0)
        .select("key", "fp", F.explode("gone").alias("gone"))
        .groupBy("key", "fp")
        .agg(F.collect_set("gone").alias("__gone"))
    )
    marked = docs.join(gone, (docs[key] == gone["key"]) & (fingerprint == gone["fp"]), "left").select(
        *[docs[f"`{c}`"] for c in docs.columns], "__gone"
    )

    def prepare():
        def cut(texts: pa.Array, gone: pa.Array) -> list[pa.Array]:
            out, total, removed = texts.to_pylist(), [], []
            for i, places in enumerate(gone.to_pylist()):
                lines = (out[i] or "").split("\n")
                total.append(sum(map(bool, map(str.strip, lines))))
                if places:
                    places = set(places)
                    lines = [line for j, line in enumerate(lines) if j not in places]
                    out[i] = "\n".join(lines)
                removed.append(total[i] - sum(map(bool, map(str.strip, lines))))
            return [pa.array(out, pa.string()), pa.array(total, pa.int64()), pa.array(removed, pa.int64())]

        return cut

    done = with_text_columns(marked, text, f"`{text}` string, n_lines long, n_removed long", prepare, also=("__gone",))
    return done.select(*[c for c in docs.columns if c.lower() not in ("n_lines", "n_removed")], "n_lines", "n_removed")
