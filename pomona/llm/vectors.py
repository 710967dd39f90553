"""Near-duplicate vectors by a forest of random-projection trees.

Each tree halves the vectors again and again by their projection on a random
direction.  A split is put where few vectors lie near it, and those that do go to
both sides.  Vectors are compared only within the leaves, by exact cosine, and a
pair that meets in several leaves counts in the first.  Trees are added until made-up
pairs at the threshold nearly always share a leaf.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pomona.operators.components import connected_components, saved
from pomona.session import ship_package

#: Vectors compared with each other at once; a leaf with more is compared in blocks.
BLOCK = 2048

#: Numbers in the sample of vectors that the trees are fitted on (64 MB).
SAMPLE_NUMBERS = 1 << 23


@dataclass(frozen=True)
class Forest:
    """``splits[t][d][i]``: where node ``i`` at depth ``d`` of tree ``t`` is split; NaN makes it a leaf.

    ``directions[t][:, d]`` is the direction of all splits at one depth.  Vectors
    within ``overlap`` of a split go to both sides.
    """

    directions: list[np.ndarray]
    splits: list[list[np.ndarray]]
    overlap: float

    def leaves(self, tree: int, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(row, leaf)`` of each vector in one tree; a vector can be in several leaves."""
        along = vectors @ self.directions[tree]
        row, node = np.arange(len(vectors)), np.zeros(len(vectors), np.int64)
        rows, leaves = [], []
        for depth, split in enumerate([*self.splits[tree], np.full(1 << len(self.splits[tree]), np.nan)]):
            at = split[node]
            ends = np.isnan(at)
            rows.append(row[ends])
            leaves.append(node[ends] + (1 << depth))
            if ends.all():
                break
            row, node, at = row[~ends], node[~ends], at[~ends]
            place = along[row, depth]
            left, right = place <= at + self.overlap, place > at - self.overlap
            row, node = np.concatenate([row[left], row[right]]), np.concatenate([2 * node[left], 2 * node[right] + 1])
        return np.concatenate(rows), np.concatenate(leaves)


def _grow_tree(sample: np.ndarray, smallest: int, overlap: float, rng: np.random.Generator) -> tuple[np.ndarray, list]:
    """Directions and splits of one tree; nodes with up to ``smallest`` sample vectors are leaves."""
    depth = max(0, int(np.ceil(np.log2(max(len(sample), 1) / smallest))) + 2)
    size = sample.shape[1]
    directions = np.linalg.qr(rng.standard_normal((size, min(size, max(depth, 1)))))[0]
    directions = directions[:, np.arange(depth) % size]
    along = sample @ directions
    members, splits = {0: np.arange(len(sample))}, []
    for level in range(depth):
        split = np.full(1 << level, np.nan)
        below = {}
        for node, rows in members.items():
            if len(rows) <= smallest:
                continue
            place = np.sort(along[rows, level])
            options = place[(len(place) * np.linspace(0.3, 0.7, 17)).astype(int)]
            doubled = np.searchsorted(place, options + overlap, "right") - np.searchsorted(place, options - overlap)
            best = doubled.argmin()
            if doubled[best] > len(rows) // 2:  # a crowd of near-copies is not worth cutting
                continue
            split[node] = options[best]
            place = along[rows, level]
            below[2 * node] = rows[place <= options[best] + overlap]
            below[2 * node + 1] = rows[place > options[best] - overlap]
        splits.append(split)
        members = below
    return directions, splits


def grow_forest(
    sample: np.ndarray, n_vectors: int, threshold: float, missed: float = 0.001, most_trees: int = 200, seed: int = 5
) -> Forest:
    """Trees for ``n_vectors`` unit vectors like those of ``sample``.

    Trees are added until at most a share ``missed`` of pairs with a cosine of
    exactly ``threshold``, made up from the sample, have no common leaf.
    """
    rng = np.random.default_rng(seed)
    size = sample.shape[1]
    overlap = np.sqrt(max(2 - 2 * threshold, 0) / size) / 4
    smallest = max(8, int(BLOCK * len(sample) / max(n_vectors, 1)))
    one = sample[rng.integers(0, len(sample), 4000)]
    aside = rng.standard_normal(one.shape)
    aside -= (aside * one).sum(1, keepdims=True) * one
    aside /= np.maximum(np.linalg.norm(aside, axis=1, keepdims=True), 1e-12)
    other = threshold * one + np.sqrt(max(1 - threshold**2, 0)) * aside
    forest, apart = Forest([], [], overlap), np.arange(len(one))
    while len(apart) > missed * len(one) and len(forest.splits) < most_trees:
        directions, splits = _grow_tree(sample, smallest, overlap, rng)
        forest.directions.append(directions)
        forest.splits.append(splits)
        (row, leaf), (row2, leaf2) = (forest.leaves(len(forest.splits) - 1, v[apart]) for v in (one, other))
        width = 1 << (len(splits) + 1)
        met = np.intersect1d(row * width + leaf, row2 * width + leaf2) // width
        apart = np.delete(apart, np.unique(met))
    return forest


def unit_vectors(column: pa.Array, size: int) -> np.ndarray:
    """Rows of length 1, padded with zeros to ``size`` numbers."""
    lengths = np.diff(column.offsets.to_numpy())
    values = column.flatten().to_numpy(zero_copy_only=False).astype(float)
    found = np.zeros((len(column), size))
    found[np.repeat(np.arange(len(column)), lengths), np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)] = values
    found /= np.abs(found).max(1, keepdims=True)  # squares of very large or small numbers would not fit
    return found / np.linalg.norm(found, axis=1, keepdims=True)


def _placed(nodes: DataFrame, forest, size: int, vectors: bool) -> DataFrame:
    """``nodes`` once for each of their leaves, with all ``leaves`` and the ``vector`` if wanted."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = forest.value
        for batch in batches:
            for at in range(0, batch.num_rows, 4096):
                part = batch.slice(at, 4096)
                unit = unit_vectors(part.column(3), size)
                found = [trees.leaves(t, unit) for t in range(len(trees.splits))]
                row = np.concatenate([r for r, _ in found])
                leaf = np.concatenate([(t << 40) + leaf for t, (_, leaf) in enumerate(found)])
                order = np.lexsort((leaf, row))
                row, leaf = row[order], leaf[order]
                columns = {"leaf": pa.array(leaf)}
                if vectors:
                    first = np.searchsorted(row, np.arange(len(part) + 1))
                    lists = pa.ListArray.from_arrays(pa.array(first, pa.int32()), pa.array(leaf))
                    take = pa.array(row)
                    columns |= {"node": part.column(0).take(take), "n": part.column(1).take(take)}
                    columns |= {"size": part.column(2).take(take), "leaves": lists.take(take), "vector": part.column(3).take(take)}
                yield pa.RecordBatch.from_pydict(columns)

    kind = nodes.schema["vector"].dataType.simpleString()
    more = f", node long, n long, size int, leaves array<long>, vector {kind}" if vectors else ""
    return nodes.select("node", "n", "size", "vector").mapInArrow(run, f"leaf long{more}")


def _compare(threshold: float, size: int):
    """Links within one leaf, or between two blocks of it.

    Rows ``(a, b, n)``: ``n`` vectors linked with ``a`` that no earlier leaf has
    shown (``b`` null), or a link (``n`` null), as few as join the same vectors.
    """

    def run(group: pa.Table) -> pa.Table:
        group = group.combine_chunks()
        node, weight = group["node"].to_numpy(), group["n"].to_numpy().astype(float)
        length, side = group["size"].to_numpy(), group["side"].to_numpy()
        unit = unit_vectors(group["vector"].chunk(0), size)
        left = np.flatnonzero(side == 0)
        whole = group["left"][0] == group["right"][0]
        right = left if whole else np.flatnonzero(side == 1)
        linked = unit[left] @ unit[right].T >= threshold
        linked &= (length[left][:, None] == length[right]) & (node[left][:, None] != node[right])
        i, j = np.flatnonzero(linked.any(1)), np.flatnonzero(linked.any(0))
        linked, left, right = linked[np.ix_(i, j)], left[i], right[j]
        if not len(left):
            return pa.table({c: pa.array([], pa.int64()) for c in "abn"})

        # which vectors share an earlier leaf
        leaves = group["leaves"].chunk(0)
        owner = np.repeat(np.arange(len(leaves)), np.diff(leaves.offsets.to_numpy()))
        leaf = leaves.flatten().to_numpy()
        some = np.zeros(len(leaves), bool)
        some[left] = some[right] = True
        earlier = (leaf < group["leaf"][0].as_py()) & some[owner]
        known, code = np.unique(leaf[earlier], return_inverse=True)
        inside = np.zeros((len(leaves), len(known)), np.float32)
        inside[owner[earlier], code] = 1
        new = linked & (inside[left] @ inside[right].T == 0)
        ends = [(left, new @ weight[right])] + ([] if whole else [(right, weight[left] @ new)])
        a = np.concatenate([node[rows] for rows, _ in ends])
        n = np.concatenate([total for _, total in ends]).astype(np.int64)

        root = np.arange(len(node))
        links: list[tuple[int, int]] = []
        for x, row in zip(left, new, strict=True):
            # one link joins two parts; more between them would say nothing new
            near = right[row]
            near = near[root[near] != root[x]]
            joined, first = np.unique(root[near], return_index=True)
            if len(joined):
                links += [(node[x], node[y]) for y in near[first]]
                root[np.isin(root, joined)] = root[x]
        a, b = np.concatenate([a, [x for x, _ in links]]), np.array([y for _, y in links], np.int64)
        return pa.table(
            {
                "a": pa.array(a.astype(np.int64)),
                "b": pa.concat_arrays([pa.nulls(len(n), pa.int64()), pa.array(b)]),
                "n": pa.concat_arrays([pa.array(n), pa.nulls(len(b), pa.int64())]),
            }
        )

    return run


def group_near_vectors(
    vectors: DataFrame, vector: str = "embedding", key: str = "vec_id", threshold: float = 0.9
) -> DataFrame:
    """One row for each row of ``vectors``: its key, ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked when their cosine is at least ``threshold``; see
    ``grow_forest`` for the share of links that may be missed.  ``n_links`` counts the
    other rows linked with a row, ``component_id`` is the smallest key that links
    lead to, and the row with that key is ``kept``.  Vectors that are null, empty or
    zero, or hold a null, NaN or infinity, are linked with nothing and kept, and
    vectors of different lengths are not linked.  Equal vectors are compared once.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    numbers = F.col("vector")
    bad = F.exists(numbers, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    good = F.coalesce(~bad & F.exists(numbers, lambda x: x != 0), F.lit(False))
    rows = vectors.select(F.col(key).alias("key"), F.col(vector).alias("vector"))
    rows = rows.select("key", "vector", F.when(good, F.xxhash64("vector")).alias("node"))
    nodes = saved(
        rows.where("node is not null")
        .groupBy("node")
        .agg(F.count(F.lit(1)).alias("n"), F.min("key").alias("first_key"), F.any_value("vector").alias("vector"))
        .withColumn("size", F.size("vector")),
        "vectors",
    )
    n_nodes, size = nodes.agg(F.count(F.lit(1)), F.coalesce(F.max("size"), F.lit(1))).first()
    # a sample that depends on the vectors alone; all of them if there are few
    drawn = nodes.where(F.pmod("node", F.lit(max(n_nodes, 1))) < max(1, SAMPLE_NUMBERS // size)).select("vector").toArrow()
    found = [unit_vectors(chunk, size) for chunk in drawn["vector"].chunks]
    sample = np.concatenate([*found, np.eye(1, size)])
    forest = spark.sparkContext.broadcast(grow_forest(sample, n_nodes, threshold))

    blocks = F.ceil(F.count(F.lit(1)) / BLOCK).cast("int")
    # one row for every BLOCK vectors at most, so this side is small
    large = _placed(nodes, forest, size, False).groupBy("leaf").agg(blocks.alias("blocks")).where("blocks > 1")
    placed = _placed(nodes, forest, size, True).join(F.broadcast(large), "leaf", "left")
    mine = F.pmod(F.xxhash64("node", "leaf"), F.coalesce("blocks", F.lit(1))).cast("int")
    pairs = F.transform(
        F.sequence(F.lit(0), F.coalesce("blocks", F.lit(1)) - 1),
        lambda other: F.struct(
            F.least("mine", other).alias("left"),
            F.greatest("mine", other).alias("right"),
            F.when(F.col("mine") <= other, 0).otherwise(1).alias("side"),
        ),
    )
    dealt = placed.withColumn("mine", mine).withColumn("p", F.explode(pairs)).select("*", "p.*").drop("p", "mine", "blocks")
    links = saved(dealt.groupBy("leaf", "left", "right").applyInArrow(_compare(threshold, size), "a long, b long, n long"), "links")

    roots = connected_components(links.where("b is not null").select("a", "b"))
    counts = links.where("n > 0").groupBy(F.col("a").alias("node")).agg(F.sum("n").alias("others"))
    named = nodes.select("node", "n", "first_key").join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
    smallest = named.groupBy("root").agg(F.min("first_key").alias("smallest"))
    named = named.join(smallest, "root").join(counts, "node", "left")
    named = named.select("node", "smallest", (F.col("n") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"))
    component_id = F.coalesce("smallest", "key")
    return (
        rows.select("key", "node")
        .join(named, "node", "left")
        .select(
            F.col("key").alias(key),
            F.coalesce("n_links", F.lit(0)).alias("n_links"),
            component_id.alias("component_id"),
            F.col("key").eqNullSafe(component_id).alias("kept"),
        )
    )
