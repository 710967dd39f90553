"""Near-duplicate documents: SetSketch bands find candidates, full shingle sets decide.

Texts with equal shingle sets are one node.  Nodes that agree in a band of their
sketch share a bucket.  First every node is compared with one leader of each of
its buckets, which settles most of a group in a number of comparisons that grows
with its size only.  Buckets that then still hold several components are compared
to the end, in blocks of bounded size, so no link of a crowded bucket is lost.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pomona.llm.sketches import REGISTERS, band_keys, estimate_jaccard, registers, shingle_sets
from pomona.llm.words import WordBlock, mix, text_slices
from pomona.operators.components import connected_components, saved
from pomona.session import ship_package

#: Nodes of a crowded bucket that are compared with as many others in one go.
BLOCK = 512

#: How far a sketch's estimate may fall short: four standard deviations with 140 registers.
MARGIN = 0.14


def _fingerprints(first: np.ndarray, shingles: np.ndarray) -> np.ndarray:
    """A 64-bit hash of each set."""
    total = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(shingles), dtype=np.uint64)])
    return mix(total[first[1:]] - total[first[:-1]] + np.diff(first).astype(np.uint64)).view(np.int64)


def _sketch(rows: DataFrame, shingle: int) -> DataFrame:
    """``(key, n, fp, sketch)``: set size, fingerprint of the set (null if empty) and registers."""
    key = rows.schema["key"].dataType.simpleString()

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, part in text_slices(batch.column(1)):
                first, shingles = shingle_sets(WordBlock(part, lower=True), shingle)
                n = np.diff(first)
                sketch = registers(first, shingles)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column(0).slice(row, len(part)),
                        pa.array(n, pa.int64()),
                        pa.array(_fingerprints(first, shingles), mask=n == 0),
                        pa.array([x.tobytes() for x in sketch], pa.binary()),
                    ],
                    ["key", "n", "fp", "sketch"],
                )

    return rows.mapInArrow(run, f"key {key}, n long, fp long, sketch binary")


def _bands(sketches: DataFrame) -> DataFrame:
    """``(band, fp)`` for each band of each sketch."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sketch = np.frombuffer(b"".join(batch.column(1).to_pylist()), np.uint16).reshape(-1, REGISTERS)
            keys = band_keys(sketch)
            owner = np.repeat(np.arange(len(keys)), keys.shape[1])
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys.ravel().view(np.int64)), batch.column(0).take(pa.array(owner))], ["band", "fp"]
            )

    return sketches.select("fp", "sketch").mapInArrow(run, "band long, fp long")


def _full_sets(rows: DataFrame, shingle: int) -> DataFrame:
    """``(fp, sketch, shingles)``: the whole set of each text, as sorted 32-bit hashes.

    Rows whose text does not have the set ``fp`` (another text with the same key) are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, part in text_slices(batch.column(2)):
                first, shingles = shingle_sets(WordBlock(part, lower=True), shingle)
                short = (shingles >> np.uint64(32)).astype(np.uint32)
                sets = [short[a:b].tobytes() for a, b in zip(first[:-1], first[1:], strict=True)]
                fp, sketch = (batch.column(i).slice(row, len(part)) for i in (0, 1))
                found = pa.RecordBatch.from_arrays([fp, sketch, pa.array(sets, pa.binary())], ["fp", "sketch", "shingles"])
                yield found.filter(pa.array(_fingerprints(first, shingles) == fp.to_numpy()))

    return rows.select("fp", "sketch", "text").mapInArrow(run, "fp long, sketch binary, shingles binary")


def _confirm(pairs: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``(a, b)`` whose estimate allows a link and whose full sets have it."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(0, batch.num_rows, 1000):
                a, b, sketch_a, sketch_b, set_a, set_b = (c.to_pylist() for c in batch.slice(row, 1000).columns)
                x, y = (np.frombuffer(b"".join(s), np.uint16).reshape(-1, REGISTERS) for s in (sketch_a, sketch_b))
                size_a, size_b = (np.array([len(s) // 4 for s in sets]) for sets in (set_a, set_b))
                good = []
                for i in np.flatnonzero(estimate_jaccard(x, y, size_a, size_b) >= threshold - MARGIN):
                    both = np.intersect1d(np.frombuffer(set_a[i], np.uint32), np.frombuffer(set_b[i], np.uint32), True)
                    if len(both) >= threshold * (size_a[i] + size_b[i] - len(both)) - 1e-9:
                        good.append(i)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([a[i] for i in good], pa.int64()), pa.array([b[i] for i in good], pa.int64())], ["a", "b"]
                )

    return pairs.mapInArrow(run, "a long, b long")


def _links_in_block(threshold: float):
    """Links that join the components in one block of a bucket (see ``_crowded``), as few as do."""

    def run(group: pa.Table) -> pa.Table:
        sets = [np.frombuffer(s, np.uint32) for s in group["shingles"].to_pylist()]
        fp, root = group["fp"].to_numpy(), group["root"].to_numpy().copy()
        side = group["side"].to_numpy()
        sizes = np.array([len(s) for s in sets])
        _, codes = np.unique(np.concatenate(sets), return_inverse=True)
        starts = np.cumsum(sizes) - sizes
        seen = np.zeros(codes.max() + 1, bool)
        facing = side == 1 if side.any() else side == 0
        found: list[tuple[int, int]] = []
        for i in np.flatnonzero(side == 0):
            other = facing & (root != root[i]) & (sizes >= threshold * sizes[i]) & (sizes * threshold <= sizes[i])
            if other.any():
                mine = codes[starts[i] : starts[i] + sizes[i]]
                seen[mine] = True
                both = np.add.reduceat(seen[codes], starts, dtype=np.int64)
                seen[mine] = False
                linked = np.flatnonzero(other & (both >= threshold * (sizes + sizes[i] - both) - 1e-9))
                # one link joins two components; more between them would say nothing new
                joined, first = np.unique(root[linked], return_index=True)
                found += [(fp[i], fp[j]) for j in linked[first]]
                root[np.isin(root, joined)] = root[i]
        a, b = zip(*found, strict=True) if found else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    return run


def _crowded(bands: DataFrame, roots: DataFrame, sets: DataFrame, threshold: float) -> DataFrame:
    """Links ``(a, b)`` that are left to find in buckets with more than one component.

    Nodes outside a bucket's largest component are compared with each other and
    with that component.  Both parts are dealt into blocks, and each pair of
    blocks is a group of its own.
    """
    member = bands.join(roots, bands["fp"] == roots["node"], "left").select(
        "band", "fp", F.coalesce("root", "fp").alias("root")
    )
    parts = member.groupBy("band", "root").agg(F.count(F.lit(1)).alias("n"))
    mixed = (
        parts.groupBy("band")
        .agg(F.count(F.lit(1)).alias("parts"), F.sum("n").alias("n"), F.max(F.struct("n", "root")).alias("main"))
        .where("parts > 1")
        .select(
            "band",
            F.col("main.root").alias("main"),
            F.ceil(F.col("main.n") / BLOCK).cast("int").alias("main_blocks"),
            F.ceil((F.col("n") - F.col("main.n")) / BLOCK).cast("int").alias("rest_blocks"),
        )
    )
    dealt = member.join(mixed, "band").withColumn("rest", F.col("root") != F.col("main"))
    spread = lambda blocks: F.pmod(F.xxhash64("fp"), F.col(blocks)).cast("int")
    mine = F.when(F.col("rest"), spread("rest_blocks")).otherwise(spread("main_blocks"))
    upto = lambda blocks: F.sequence(F.lit(0), F.col(blocks) - 1)
    # (block of the rest, other block, whether that is of the main component, side in this group)
    place = lambda left, right, main, side: F.struct(
        left.alias("left"), right.alias("right"), F.lit(main).alias("main"), side.alias("side")
    )
    groups = F.when(
        F.col("rest"),
        F.concat(
            F.transform(upto("main_blocks"), lambda j: place(F.col("mine"), j, True, F.lit(0))),
            F.transform(
                upto("rest_blocks"),
                lambda j: place(F.least("mine", j), F.greatest("mine", j), False, F.when(F.col("mine") <= j, 0).otherwise(1)),
            ),
        ),
    ).otherwise(F.transform(upto("rest_blocks"), lambda i: place(i, F.col("mine"), True, F.lit(1))))
    rows = dealt.withColumn("mine", mine).select("band", "fp", "root", F.explode(groups).alias("g"))
    rows = rows.select("band", "fp", "root", "g.*").join(sets.select("fp", "shingles"), "fp")
    return rows.groupBy("band", "left", "right", "main").applyInArrow(_links_in_block(threshold), "a long, b long")


def group_near_duplicates(
    docs: DataFrame, text: str = "text", key: str = "doc_id", shingle: int = 5, threshold: float = 0.8
) -> DataFrame:
    """One row for each row of ``docs``: its key, ``n_shingles``, ``component_id`` and ``kept``.

    Two texts are linked when the Jaccard similarity of their sets of
    ``shingle``-word shingles (lower case, words separated by white space) is at
    least ``threshold``.  ``component_id`` is the smallest key that links lead to,
    and the row with that key is ``kept``.  A text without words is linked with
    nothing and kept.  Of rows with equal keys none is told apart.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    sketched = saved(_sketch(rows, shingle), "sketches")

    # one node for each distinct set; its sketch is the same whichever text it comes from
    nodes = sketched.where("fp is not null").groupBy("fp").agg(F.min("key").alias("first_key"), F.max("sketch").alias("sketch"))
    nodes = saved(nodes, "nodes")
    bands = _bands(nodes)
    leaders = bands.groupBy("band").agg(F.min("fp").alias("leader"), F.max("fp").alias("last")).where("leader <> last")
    shared = saved(bands.join(leaders.select("band", "leader"), "band"), "buckets")
    pairs = shared.where("fp <> leader").select(F.col("leader").alias("a"), F.col("fp").alias("b")).distinct()

    involved = shared.select("fp").distinct().join(nodes, "fp")
    chosen = rows.join(involved, F.col("key").eqNullSafe(F.col("first_key")))
    sets = saved(_full_sets(chosen, shingle).dropDuplicates(["fp"]), "sets")
    side = lambda name: sets.select(
        F.col("fp").alias(name), F.col("sketch").alias(f"sketch_{name}"), F.col("shingles").alias(f"set_{name}")
    )
    compared = pairs.join(side("b"), "b").join(side("a"), "a")
    links = _confirm(compared.select("a", "b", "sketch_a", "sketch_b", "set_a", "set_b"), threshold)
    roots = connected_components(links)
    more = _crowded(shared.select("band", "fp"), roots, sets, threshold)
    roots = connected_components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(more))

    named = nodes.select("fp", "first_key").join(roots, F.col("fp") == F.col("node"), "left")
    named = named.select("fp", "first_key", F.coalesce("root", "fp").alias("root"))
    smallest = named.groupBy("root").agg(F.min("first_key").alias("smallest"))
    component = named.join(smallest, "root").select("fp", "smallest")
    found = sketched.select("key", "n", "fp").join(component, "fp", "left")
    component_id = F.coalesce("smallest", "key")
    return found.select(
        F.col("key").alias(key),
        F.col("n").alias("n_shingles"),
        component_id.alias("component_id"),
        F.col("key").eqNullSafe(component_id).alias("kept"),
    )
