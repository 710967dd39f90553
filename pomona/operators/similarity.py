"""Similarity search and class-level geometry over embeddings.

*Items* are paths with at least one valid embedding; an item's vector is the
element-wise mean of its valid rows and its label the least of their labels.
Items whose vector is all zeros are left out.  Similarity is cosine.

Nearest-neighbour search never materialises pairs as rows.  Items are put in
*cells* (k-means over unit vectors), each cell keeps its centre and radius, and
a search compares a block of queries with a block of a cell's members as one
matrix product inside an Arrow batch, emitting only each query's best
``k`` (or the pairs above a threshold).  Blocks are capped at ``block_rows``
members and queries, so a cell holding a third of all items is split across
many tasks instead of landing in one.

* exact search: cells are stored as packed blocks, and each item's k-th distance
  within its own block bounds which other cells can still hold a closer item
  (triangle inequality on centre distance minus radius); blocks of such cells are
  compared, read from storage rather than shuffled;
* threshold search (near duplicates): the same over cells within the distance threshold;
* approximate search: each query searches its ``probes`` nearest cells.

Class-level operators (centroids, nearest centroid, k-means from centroids)
hold one vector per label on the driver; the label count is checked against
``max_labels`` before anything is collected or broadcast.
"""

from __future__ import annotations

import math
from typing import Iterator

import numpy as np
import pandas as pd
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pomona.functions.vectors import EMBEDDING_DIM, is_valid_embedding, to_vector
from pomona.session import collect_bounded, cut_lineage, ship_package

#: Largest label set held on the driver and broadcast (labels x dim doubles).
MAX_LABELS = 8192


def mean_embeddings(features: DataFrame, dim: int = EMBEDDING_DIM) -> DataFrame:
    """``path, label, vec``: mean of each path's valid rows, with the least of their labels."""
    valid = features.where(is_valid_embedding("features", dim)).select("path", "label", to_vector("features").alias("v"))
    mean = valid.groupBy("path").agg(F.min("label").alias("label"), Summarizer.mean(F.col("v")).alias("m"))
    return mean.select("path", "label", vector_to_array("m").alias("vec"))


def items(features: DataFrame, dim: int = EMBEDDING_DIM) -> DataFrame:
    """``path, label, vec, unit``: one row per item (mean of its valid rows).

    The unit vector comes from MLlib's ``Normalizer`` (one JVM pass per row).
    """
    from pyspark.ml.feature import Normalizer

    valid = features.where(is_valid_embedding("features", dim)).select(
        "path", "label", to_vector("features").alias("v")
    )
    per_path = valid.groupBy("path").agg(F.min("label").alias("label"), Summarizer.mean(F.col("v")).alias("m"))
    normed = Normalizer(p=2.0, inputCol="m", outputCol="u").transform(per_path)
    return normed.select(
        "path", "label", vector_to_array("m").alias("vec"), vector_to_array("u").alias("unit")
    ).where(F.exists("unit", lambda x: x != 0))


def top_per_group(df: DataFrame, group: list[str], order: list, k: int, salt_on: str, buckets: int = 64) -> DataFrame:
    """The first ``k`` rows of each group by ``order``, plus a ``rank`` column.

    Two rounds: first within ``(group, salt)`` buckets (salt from a hash of
    ``salt_on``), then over the at most ``k x buckets`` survivors of each group,
    so one huge group is ranked by many tasks.
    """
    salted = df.withColumn("_salt", F.pmod(F.xxhash64(F.col(salt_on)), F.lit(buckets)))
    w1 = Window.partitionBy(*group, "_salt").orderBy(*order)
    first = salted.withColumn("_r", F.row_number().over(w1)).where(F.col("_r") <= k).drop("_r", "_salt")
    w2 = Window.partitionBy(*group).orderBy(*order)
    return first.withColumn("rank", F.row_number().over(w2).cast("int")).where(F.col("rank") <= k)


def _cosine(a: str, b: str) -> F.Column:
    dot = F.aggregate(F.zip_with(F.col(a), F.col(b), lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    na = F.sqrt(F.aggregate(F.col(a), F.lit(0.0), lambda s, x: s + x * x))
    nb = F.sqrt(F.aggregate(F.col(b), F.lit(0.0), lambda s, x: s + x * x))
    return dot / (na * nb)


def label_centroids(item_df: DataFrame) -> DataFrame:
    """``label, n_items, centroid``: element-wise mean of each label's item vectors."""
    return item_df.groupBy("label").agg(
        F.count("*").alias("n_items"), Summarizer.mean(array_to_vector("vec")).alias("_c")
    ).select("label", "n_items", vector_to_array("_c").alias("centroid"))


def _centroid_matrix(centroids: DataFrame) -> tuple[list[str], np.ndarray]:
    rows = collect_bounded(centroids.select("label", "centroid"), MAX_LABELS, "label centroids")
    rows = sorted(rows, key=lambda r: r["label"].encode("utf-8"))
    labels = [r["label"] for r in rows]
    mat = np.array([np.asarray(r["centroid"], dtype=np.float64) for r in rows])
    return labels, mat


def _unit_rows(mat: np.ndarray) -> np.ndarray:
    norms = np.linalg.norm(mat, axis=1, keepdims=True)
    with np.errstate(invalid="ignore", divide="ignore"):
        return np.where(norms > 0, mat / norms, 0.0)


def nearest_centroid(item_df: DataFrame, centroids: DataFrame) -> DataFrame:
    """``path, label, predicted, similarity, agrees`` by cosine to every centroid.

    Ties go to the least label bytewise.  Centroids travel by broadcast after a
    size check (at most ``MAX_LABELS`` rows).
    """
    spark = item_df.sparkSession
    ship_package(spark)
    labels, mat = _centroid_matrix(centroids)
    bc = spark.sparkContext.broadcast((labels, _unit_rows(mat)))

    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        names, cu = bc.value
        for units in batches:
            if len(units) == 0:
                yield pd.DataFrame({"predicted": [], "similarity": []})
                continue
            x = np.stack(units.to_numpy())
            sims = x @ cu.T
            best = np.argmax(sims, axis=1)
            yield pd.DataFrame({"predicted": [names[i] for i in best], "similarity": sims[np.arange(len(x)), best]})

    schema = T.StructType([T.StructField("predicted", T.StringType()), T.StructField("similarity", T.DoubleType())])
    udf = F.pandas_udf(predict, schema)
    out = item_df.withColumn("_p", udf("unit"))
    return out.select(
        "path", "label", F.col("_p.predicted").alias("predicted"), F.col("_p.similarity").alias("similarity"),
        (F.col("_p.predicted") == F.col("label")).alias("agrees"),
    )


def centroid_confusion(centroids: DataFrame) -> DataFrame:
    """``label, nearest_label, similarity``: the closest other centroid by cosine."""
    spark = centroids.sparkSession
    ship_package(spark)
    labels, mat = _centroid_matrix(centroids)
    bc = spark.sparkContext.broadcast((labels, _unit_rows(mat)))

    def nearest(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, cu = bc.value
        index = {n: i for i, n in enumerate(names)}
        for part in batches:
            out_l, out_s = [], []
            for lab in part["label"]:
                i = index[lab]
                sims = cu @ cu[i]
                sims[i] = -np.inf
                j = int(np.argmax(sims))
                out_l.append(names[j])
                out_s.append(float(sims[j]))
            yield pd.DataFrame({"label": part["label"].to_numpy(), "nearest_label": out_l, "similarity": out_s})

    if len(labels) < 2:
        return spark.createDataFrame([], "label string, nearest_label string, similarity double")
    return centroids.select("label").mapInPandas(nearest, "label string, nearest_label string, similarity double")


def label_outliers(item_df: DataFrame, m: int = 3) -> DataFrame:
    """Per label, the ``m`` items least similar to the label's centroid."""
    labels, means = _centroid_matrix(label_centroids(item_df))  # of checked size, so it can be broadcast
    rows = [(label, mean.tolist()) for label, mean in zip(labels, means)]
    cents = item_df.sparkSession.createDataFrame(rows, "label string, centroid array<double>")
    scored = item_df.join(F.broadcast(cents), "label").select("label", "path", _cosine("vec", "centroid").alias("similarity"))
    ranked = top_per_group(scored, ["label"], [F.asc("similarity"), F.asc("path")], m, "path")
    return ranked.select("label", "rank", "path", "similarity")


def _slices(batches: Iterator[pd.DataFrame], rows: int = 512) -> Iterator[pd.DataFrame]:
    """The rows of Arrow batches, at most ``rows`` at a time."""
    for part in batches:
        for start in range(0, len(part), rows):
            yield part.iloc[start : start + rows]


def kmeans_from_centroids(item_df: DataFrame, max_rounds: int = 20, checkpoint_every: int = 4) -> DataFrame:
    """k-means started with one centre per label at its centroid.

    Each round assigns items to the nearest centre (Euclidean, ties to the least
    label), then moves centres to their items' means (a centre with no items
    stays).  Stops when no assignment changes or after ``max_rounds``.
    Assignments are checkpointed every ``checkpoint_every`` rounds (cached in
    between), so lineage stays a few rounds deep.
    Returns ``path, cluster, distance``.
    """
    spark = item_df.sparkSession
    ship_package(spark)
    labels, centres = _centroid_matrix(label_centroids(item_df))
    index = {n: i for i, n in enumerate(labels)}
    schema = "path string, vec array<double>, cluster int, distance double, changed boolean"

    def assign_with(bc_centres):
        def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            c = bc_centres.value
            c2 = (c * c).sum(axis=1)
            # a few rows at a time, so that vectors and distances of a whole Arrow batch are never held twice
            for part in _slices(batches):
                x = np.stack(part["vec"].to_numpy())
                d2 = (x * x).sum(axis=1)[:, None] - 2.0 * x @ c.T + c2[None, :]
                best = np.argmin(d2, axis=1)
                dist = np.linalg.norm(x - c[best], axis=1)
                prev = part["cluster"].to_numpy()
                yield pd.DataFrame({
                    "path": part["path"].to_numpy(), "vec": pd.Series(list(x), dtype=object),
                    "cluster": best.astype(np.int32),
                    "distance": dist, "changed": best != prev,
                })
        return run

    state = item_df.select("path", "vec", F.lit(-1).alias("cluster"))
    assigned = None
    kept = None
    for round_no in range(max_rounds):
        bc = spark.sparkContext.broadcast(centres)
        step = state.mapInPandas(assign_with(bc), schema)
        # every few rounds the assignment is checkpointed to shared storage, so a
        # lost executor replays at most that many rounds; in between it is cached
        if round_no % checkpoint_every == 0:
            assigned = cut_lineage(step)
        else:
            assigned = step.persist()
        stats = assigned.groupBy("cluster").agg(
            Summarizer.mean(array_to_vector("vec")).alias("_m"), F.count_if("changed").alias("_changed")
        )
        rows = collect_bounded(stats, MAX_LABELS, "k-means centres")
        # this round is materialised now, so the previous round's cache can go
        if kept is not None:
            kept.unpersist()
        kept = assigned if round_no % checkpoint_every else None
        changed = sum(r["_changed"] for r in rows)
        for r in rows:
            centres[r["cluster"]] = r["_m"].toArray()
        state = assigned.select("path", "vec", "cluster")
        if changed == 0:
            break
    # distances to the final centres (they moved once more after the last assignment)
    bc = spark.sparkContext.broadcast(centres)

    def to_final(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        c = bc.value
        for part in _slices(batches):
            x = np.stack(part["vec"].to_numpy())
            cl = part["cluster"].to_numpy()
            yield pd.DataFrame({"path": part["path"].to_numpy(), "cluster": cl,
                                "distance": np.linalg.norm(x - c[cl], axis=1)})

    final = state.mapInPandas(to_final, "path string, cluster int, distance double")
    names = spark.createDataFrame([(i, n) for n, i in index.items()], "cluster int, cluster_label string")
    return final.join(F.broadcast(names), "cluster").select(
        "path", F.col("cluster_label").alias("cluster"), "distance"
    )


# ---------------------------------------------------------------------------
# Cell-pruned block search


#: Distances held at once while items are compared with cell centres.
_ROUTE_VALUES = 1 << 22


def _distances(x: np.ndarray, centres: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """Distances of rows to all centres, a few rows at a time: (first row, rows x centres)."""
    c2 = (centres * centres).sum(axis=1)
    step = max(1, _ROUTE_VALUES // len(centres))
    for start in range(0, len(x), step):
        part = x[start : start + step]
        d2 = (part * part).sum(axis=1)[:, None] - 2 * part @ centres.T + c2[None, :]
        yield start, np.sqrt(np.clip(d2, 0, None))


#: Items that cell centres are trained on, at most.
MAX_TRAINING_ROWS = 200_000


#: Items that the routing projection is found from, at most; any projection keeps the search exact.
BASIS_ROWS = 4096


def _leading_directions(x: np.ndarray, k: int, seed: int, rounds: int = 3) -> np.ndarray:
    """``k`` orthonormal columns close to the leading principal directions, by subspace iteration."""
    x = x - x.mean(axis=0) if len(x) else x
    basis = np.linalg.qr(np.random.default_rng(seed).normal(size=(x.shape[1], k)))[0]
    for _ in range(rounds):
        step = x.T @ (x @ basis)
        basis = np.linalg.qr(step + 1e-9 * basis)[0]
    return basis


def _centres(x: np.ndarray, k: int, rounds: int = 5) -> np.ndarray:
    """k-means centres of a sample, started at rows spread over it; empty ones are left out."""
    centres = x[np.linspace(0, len(x) - 1, min(k, len(x))).astype(int)]
    for _ in range(rounds):
        nearest = np.concatenate([d.argmin(axis=1) for _, d in _distances(x, centres)])
        order = np.argsort(nearest, kind="stable")
        starts = np.flatnonzero(np.diff(nearest[order], prepend=-1))
        centres = np.add.reduceat(x[order], starts) / np.diff(np.append(starts, len(x)))[:, None]
    return centres


def build_cells(
    item_df: DataFrame,
    seed: int = 11,
    train_per_cell: int = 64,
    route_dims: int = 64,
):
    """Assign items to cells: ``(cells_df, centres, radii, sizes)``.

    Routing happens in a ``route_dims``-dimensional orthonormal projection of
    the unit vectors (their leading principal directions).  A projection never
    lengthens a distance, so a lower bound computed there is a valid lower bound
    in the full space and exact search stays exact; meanwhile the broadcast
    centres are ``cells x route_dims`` instead of ``cells x d``.  The number of
    cells grows with the square root of the item count, by one rule at every size.  ``cells_df`` is ``path, label, unit, proj,
    cell, centre_dist``; centres and radii are in the projected space.
    """
    spark = item_df.sparkSession
    item_df = cut_lineage(item_df.select("path", "label", "unit"))  # read several times below
    n = item_df.count()
    first = item_df.select(F.size("unit").alias("d")).first()
    dim = int(first["d"]) if first else 1
    r = min(route_dims, dim)
    n_cells = math.ceil(math.sqrt(n) / 4)
    single = n < 3  # too few for a projection
    basis = None
    if not single:
        share = min(1.0, 1.2 * BASIS_ROWS / n)
        sample = item_df.select("unit").sample(share, seed).limit(BASIS_ROWS).toPandas()["unit"]
        basis = _leading_directions(np.array(sample.tolist()).reshape(-1, dim), r, seed)
    bc_basis = spark.sparkContext.broadcast(basis)

    def project(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        b = bc_basis.value
        for units in batches:
            if len(units) == 0:
                yield pd.Series([], dtype=object)
                continue
            yield pd.Series(list(np.stack(units.to_numpy()) @ b), dtype=object)

    if single:
        # one cell: every query searches it, so routing needs no projection
        projected = item_df.withColumn("proj", F.col("unit"))
    else:
        projected = item_df.withColumn("proj", F.pandas_udf(project, T.ArrayType(T.DoubleType()))("unit"))
    if single:
        mean = projected.withColumn("_v", array_to_vector("proj")).groupBy(F.lit(1)).agg(Summarizer.mean(F.col("_v")).alias("m")).first()
        centres = np.asarray(mean["m"].toArray())[None, :] if mean is not None else np.zeros((1, dim))
    else:
        # Cells only partition the search (results never depend on them), so the
        # centres are trained on a bounded sample.
        wanted = min(MAX_TRAINING_ROWS, train_per_cell * n_cells)
        drawn = projected.select("proj").sample(min(1.0, 1.2 * wanted / n), seed).limit(wanted).toPandas()["proj"]
        centres = _centres(np.stack(drawn.to_numpy()), n_cells) if len(drawn) else np.zeros((1, r))
    bc = spark.sparkContext.broadcast(centres)

    def nearest_cell(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            if len(rows) == 0:
                yield pd.DataFrame({"cell": [], "centre_dist": []})
                continue
            near = [(d.argmin(axis=1), d.min(axis=1)) for _, d in _distances(np.stack(rows.to_numpy()), bc.value)]
            best, distance = (np.concatenate(part) for part in zip(*near))
            yield pd.DataFrame({"cell": best.astype(np.int32), "centre_dist": distance})

    schema = T.StructType([T.StructField("cell", T.IntegerType()), T.StructField("centre_dist", T.DoubleType())])
    cells = cut_lineage(
        projected.withColumn("_c", F.pandas_udf(nearest_cell, schema)("proj")).select(
            "path", "label", "unit", "proj",
            F.col("_c.cell").alias("cell"), F.col("_c.centre_dist").alias("centre_dist"),
        )
    )
    stats = collect_bounded(
        cells.groupBy("cell").agg(F.max("centre_dist").alias("r"), F.count("*").alias("n")), len(centres), "cells"
    )
    radii = np.zeros(len(centres))
    sizes = np.zeros(len(centres), dtype=np.int64)
    for row in stats:
        radii[row["cell"]] = row["r"]
        sizes[row["cell"]] = row["n"]
    return cells, centres, radii, sizes


def _best_rows(sims: np.ndarray, qid: np.ndarray, mid: np.ndarray, k: int, floor: np.ndarray) -> pd.DataFrame:
    """Each query's best ``k`` members with at least its ``floor`` of similarity, ties by path."""
    rank_pos = np.empty(len(mid), dtype=np.int64)
    rank_pos[np.argsort(mid.astype(str), kind="stable")] = np.arange(len(mid))
    out_q, out_n, out_s = [], [], []
    for i in np.flatnonzero(sims.max(axis=1) >= floor):
        row = sims[i]
        cut = max(floor[i], np.partition(row, -k)[-k]) if k < len(row) else floor[i]
        cand = np.flatnonzero((row >= cut) & np.isfinite(row))
        best = cand[np.lexsort((rank_pos[cand], -row[cand]))][:k]
        out_q.extend([qid[i]] * len(best))
        out_n.extend(mid[best])
        out_s.extend(row[best])
    return _found(out_q, out_n, out_s)


def _found(queries, neighbours, similarities) -> pd.DataFrame:
    return pd.DataFrame({
        "qpath": pd.Series(queries, dtype=object), "npath": pd.Series(neighbours, dtype=object),
        "similarity": pd.Series(similarities, dtype=float),
    })


def _blocks(cells: DataFrame, centres: np.ndarray, radii: np.ndarray, sizes: np.ndarray, k: int | None,
            radius: float, block_rows: int) -> DataFrame:
    """Cells packed into rows of about ``block_rows`` items, each with its vectors as one matrix.

    ``near`` lists the cells that can hold an item within ``radius`` or, with ``k``,
    one closer than the ``k``-th nearest of the block itself; ``floors`` keeps the
    similarity that this one has.  Distances to centres are taken in the projected
    space, where they are never longer.
    """
    spark = cells.sparkSession
    bc = spark.sparkContext.broadcast((centres, radii))
    counts = [(i, max(1, math.ceil(n / block_rows))) for i, n in enumerate(sizes.tolist())]
    layout = F.broadcast(spark.createDataFrame(counts, "cell int, parts int"))

    def pack(part: pd.DataFrame) -> pd.DataFrame:
        c, r = bc.value
        x = np.stack(part["unit"].to_numpy())
        floor, limit = np.full(len(x), -np.inf), np.full(len(x), radius)
        if k is not None and len(x) > k:
            sims = x @ x.T
            np.fill_diagonal(sims, -np.inf)
            floor = np.partition(sims, -k, axis=1)[:, -k] - 1e-9
            limit = np.sqrt(np.maximum(0.0, 2.0 - 2.0 * floor))
        near = np.zeros(len(c), dtype=bool)
        for start, d in _distances(np.stack(part["proj"].to_numpy()), c):
            near |= (d - r <= limit[start : start + len(d), None] + 1e-9).any(axis=0)
        return pd.DataFrame({
            "block": [part["block"].iloc[0]], "cell": [part["cell"].iloc[0]], "near": [np.flatnonzero(near)],
            "paths": [part["path"].to_numpy()], "units": [x.tobytes()], "floors": [floor],
        })

    block = F.col("cell").cast("long") * (1 << 32) + F.pmod(F.xxhash64("path"), F.col("parts"))
    placed = cells.join(layout, "cell").select(block.alias("block"), "cell", "path", "unit", "proj")
    schema = "block long, cell int, near array<int>, paths array<string>, units binary, floors array<double>"
    return cut_lineage(placed.groupBy("block").applyInPandas(pack, schema))


def _compare_blocks(blocks: DataFrame, k: int | None, threshold: float | None) -> DataFrame:
    """``qpath, npath, similarity``: each item's best ``k`` per block, or every pair from ``threshold`` once.

    Each two blocks near each other meet once, as one matrix product.  Their vectors
    are read from the stored blocks by every task that needs them, so they are not
    shuffled again however many cells an item has to be compared with.
    """
    a, b = (blocks.select([F.col(c).alias(side + c) for c in blocks.columns]) for side in "ab")
    near = F.array_contains("anear", F.col("bcell")) | F.array_contains("bnear", F.col("acell"))
    pairs = a.join(b.hint("shuffle_replicate_nl"), (F.col("ablock") <= F.col("bblock")) & near)

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            for row in part.itertuples(index=False):
                x, y = (np.frombuffer(u).reshape(len(p), -1) for u, p in ((row.aunits, row.apaths), (row.bunits, row.bpaths)))
                sims, same = x @ y.T, row.ablock == row.bblock
                if threshold is not None:
                    i, j = np.nonzero(np.triu(sims >= threshold, 1) if same else sims >= threshold)
                    yield _found(row.apaths[i], row.bpaths[j], sims[i, j])
                    continue
                if same:
                    np.fill_diagonal(sims, -np.inf)
                yield _best_rows(sims, row.apaths, row.bpaths, k, row.afloors)
                if not same:
                    yield _best_rows(sims.T, row.bpaths, row.apaths, k, row.bfloors)

    columns = [side + c for side in "ab" for c in ("block", "paths", "units", "floors")]
    return pairs.select(*columns).mapInPandas(search, "qpath string, npath string, similarity double")


def _block_search(queries: DataFrame, members: DataFrame, k: int, block_rows: int) -> DataFrame:
    """Compare routed queries (``qpath, qunit, cell``) with the members of each cell.

    Returns ``qpath, npath, similarity`` rows: each query's best ``k`` per block
    (ties by path).  Each cell's members
    and queries are split into blocks of about ``block_rows``; every member
    block meets every query block of its cell in one grouped task.
    """
    m_counts = members.groupBy("cell").agg(F.count("*").alias("_nm"))
    q_counts = queries.groupBy("cell").agg(F.count("*").alias("_nq"))
    # one small row per cell (the square root of the item count), so it is broadcast
    layout = F.broadcast(
        m_counts.join(q_counts, "cell").select(
            "cell",
            F.greatest(F.lit(1), F.ceil(F.col("_nm") / F.lit(block_rows))).cast("int").alias("n_m"),
            F.greatest(F.lit(1), F.ceil(F.col("_nq") / F.lit(block_rows))).cast("int").alias("n_q"),
        )
    )
    m = members.join(layout, "cell").select(
        "cell", F.pmod(F.xxhash64("npath"), F.col("n_m")).cast("int").alias("mb"),
        F.explode(F.sequence(F.lit(0), F.col("n_q") - 1)).alias("qb"),
        F.lit("m").alias("role"), F.col("npath").alias("id"), F.col("nunit").alias("u"),
    )
    q = queries.join(layout, "cell").select(
        "cell", F.explode(F.sequence(F.lit(0), F.col("n_m") - 1)).alias("mb"),
        F.pmod(F.xxhash64("qpath"), F.col("n_q")).cast("int").alias("qb"),
        F.lit("q").alias("role"), F.col("qpath").alias("id"), F.col("qunit").alias("u"),
    )
    both = m.unionByName(q)

    def search(part: pd.DataFrame) -> pd.DataFrame:
        qs = part[part["role"] == "q"]
        ms = part[part["role"] == "m"]
        empty = pd.DataFrame({"qpath": [], "npath": [], "similarity": []})
        if len(qs) == 0 or len(ms) == 0:
            return empty
        qx = np.stack(qs["u"].to_numpy())
        mx = np.stack(ms["u"].to_numpy())
        qid = qs["id"].to_numpy()
        mid = ms["id"].to_numpy()
        sims = qx @ mx.T
        sims[qid[:, None] == mid[None, :]] = -np.inf
        out_q, out_n, out_s = [], [], []
        return _best_rows(sims, qid, mid, k, np.full(len(qid), -np.inf))

    return both.groupBy("cell", "mb", "qb").applyInPandas(search, "qpath string, npath string, similarity double")


def _route_cells(cells: DataFrame, centres: np.ndarray, sizes: np.ndarray, probes: tuple[int, int]) -> DataFrame:
    """For each query, the nearest cells, which it searches: ``qpath, qunit, cell``.

    At least ``probes[0]`` cells, holding at least ``probes[1]`` items.  Only paths
    and cells leave the routing; vectors are joined afterwards.
    """
    spark = cells.sparkSession
    bc = spark.sparkContext.broadcast((centres, sizes))

    def route(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        c, n = bc.value
        for part in batches:
            if len(part) == 0:
                continue
            for start, d in _distances(np.stack(part["proj"].to_numpy()), c):
                chosen = []
                for row in d:
                    order = np.argsort(row, kind="stable")
                    enough = int(np.searchsorted(np.cumsum(n[order]), probes[1])) + 1
                    chosen.append(order[: max(probes[0], enough)])
                paths = part["path"].to_numpy()[start : start + len(d)]
                yield pd.DataFrame({
                    "qpath": np.repeat(paths, [len(x) for x in chosen]),
                    "cell": np.concatenate(chosen).astype(np.int32),
                })

    routed = cells.select("path", "proj").mapInPandas(route, "qpath string, cell int")
    return routed.join(cells.select(F.col("path").alias("qpath"), F.col("unit").alias("qunit")), "qpath")


def _best_k(pairs: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("qpath").orderBy(F.desc("similarity"), F.asc("npath"))
    return pairs.dropDuplicates(["qpath", "npath"]).withColumn("rank", F.row_number().over(w).cast("int")).where(
        F.col("rank") <= k
    )


#: Items whose exact neighbours show how many cells an approximate search needs.
PROBE_QUERIES = 256


def _probes_for_recall(cells: DataFrame, centres: np.ndarray, k: int, recall: float) -> int:
    """How many nearest cells hold the share ``recall`` of true neighbours, measured on ``PROBE_QUERIES`` items.

    Those items are compared with all others in one pass; each task keeps the best ``k`` of each.
    """
    sample = cells.select("path", "unit", "proj").orderBy(F.xxhash64("path")).limit(PROBE_QUERIES).toPandas()
    if len(sample) < 2:
        return 1
    bc = cells.sparkSession.sparkContext.broadcast((sample["path"].to_numpy(), np.stack(sample["unit"].to_numpy())))

    def best(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        names, queries = bc.value
        kept = np.full((len(names), k), -np.inf), np.full((len(names), k), -1)
        for part in batches:
            if len(part) == 0:
                continue
            sims = queries @ np.stack(part["unit"].to_numpy()).T
            sims[names[:, None] == part["path"].to_numpy()[None, :]] = -np.inf
            cell = np.broadcast_to(part["cell"].to_numpy(), sims.shape)
            sims, cell = np.hstack([kept[0], sims]), np.hstack([kept[1], cell])
            top = np.argpartition(-sims, k - 1, axis=1)[:, :k]
            kept = np.take_along_axis(sims, top, 1), np.take_along_axis(cell, top, 1)
        row, place = np.nonzero(np.isfinite(kept[0]))
        yield pd.DataFrame({"query": row, "similarity": kept[0][row, place], "cell": kept[1][row, place]})

    found = cells.select("path", "unit", "cell").mapInPandas(best, "query int, similarity double, cell int")
    order = Window.partitionBy("query").orderBy(F.desc("similarity"))
    true = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query", "cell").toPandas()
    distances = np.concatenate([d for _, d in _distances(np.stack(sample["proj"].to_numpy()), centres)])
    own = distances[true["query"], true["cell"]]
    needed = np.sort((distances[true["query"]] < own[:, None]).sum(axis=1) + 1)
    return int(needed[math.ceil(recall * len(needed)) - 1])


def knn(item_df: DataFrame, k: int = 5, exact: bool = True, probes: int = 3, candidates: int = 4096,
        block_rows: int = 2048, route_dims: int = 64, recall: float = 0.95) -> DataFrame:
    """Each item's ``k`` most similar other items: ``path, rank, neighbor_path, similarity``.

    The approximate search compares an item with its ``probes`` nearest cells,
    and with more of them until ``candidates`` items have been seen and, as measured
    on some items, the share ``recall`` of the true neighbours is found.
    """
    ship_package(item_df.sparkSession)
    cells, centres, radii, sizes = build_cells(item_df, route_dims=route_dims)
    if not exact:
        members = cells.select("cell", F.col("path").alias("npath"), F.col("unit").alias("nunit"))
        if sizes.sum() > candidates:  # otherwise all cells are searched
            probes = max(probes, _probes_for_recall(cells, centres, k, recall))
        routed = _route_cells(cells, centres, sizes, (probes, candidates))
        found = _best_k(_block_search(routed, members, k, block_rows), k)
    else:
        blocks = _blocks(cells, centres, radii, sizes, k, 2.0, block_rows)
        found = _best_k(_compare_blocks(blocks, k, None), k)
    return found.select(F.col("qpath").alias("path"), "rank", F.col("npath").alias("neighbor_path"), "similarity")


def pairs_above(item_df: DataFrame, threshold: float, block_rows: int = 2048) -> DataFrame:
    """Every unordered pair of items with cosine at least ``threshold``.

    ``path_a < path_b``, ``similarity``, ``same_label``.
    """
    ship_package(item_df.sparkSession)
    cells, centres, radii, sizes = build_cells(item_df)
    radius = math.sqrt(max(0.0, 2.0 - 2.0 * threshold))
    found = _compare_blocks(_blocks(cells, centres, radii, sizes, None, radius, block_rows), None, threshold - 1e-12)
    ordered = found.select(F.least("qpath", "npath").alias("qpath"), F.greatest("qpath", "npath").alias("npath"), "similarity")
    labels = cells.select("path", "label")
    return (
        ordered.join(labels.withColumnRenamed("path", "qpath").withColumnRenamed("label", "la"), "qpath")
        .join(labels.withColumnRenamed("path", "npath").withColumnRenamed("label", "lb"), "npath")
        .select(
            F.col("qpath").alias("path_a"), F.col("npath").alias("path_b"), "similarity",
            (F.col("la") == F.col("lb")).alias("same_label"),
        )
    )


def held_out(path: str = "path", cutoff: int = 52) -> F.Column:
    """Deterministic split: held out when the first SHA-256 byte of the path is below ``cutoff``."""
    first_byte = F.conv(F.substring(F.sha2(F.col(path), 256), 1, 2), 16, 10).cast("int")
    return first_byte < cutoff


def train_nearest_centroid(train_items: DataFrame, model_path: str) -> DataFrame:
    """Fit a nearest-centroid (cosine) classifier and save it as a Parquet table."""
    label_centroids(train_items).write.mode("overwrite").parquet(model_path)
    return train_items.sparkSession.read.parquet(model_path)


def classify_eval(item_df: DataFrame, model_path: str) -> DataFrame:
    """Train on the training split, score the held-out split: ``label, n_test, n_correct``."""
    train = item_df.where(~held_out())
    test = item_df.where(held_out())
    model = train_nearest_centroid(train, model_path)
    scored = nearest_centroid(test, model)
    return scored.groupBy("label").agg(
        F.count("*").alias("n_test"), F.count_if("agrees").alias("n_correct")
    )


def component_accuracy(item_df: DataFrame, counts: tuple[int, ...]) -> DataFrame:
    """``k, n_test, n_correct, accuracy`` of a nearest-mean classifier on ``k`` leading components.

    One pass over the held-out items: coordinates in the components' full basis
    are squared and summed up once, and read off at each ``k``.  Ties go to the
    least label bytewise; ``accuracy`` is null without held-out items.
    """
    from pomona.operators import pca

    spark = item_df.sparkSession
    ship_package(spark)
    train, test = item_df.where(~held_out()), item_df.where(held_out())
    first = train.select(F.size("vec").alias("d")).first()
    schema = "k int, n_test long, n_correct long"
    model = None
    if first is not None:
        dim = first["d"]
        labels, means = _centroid_matrix(label_centroids(train))
        try:
            basis = pca.fit(train, dim, col="vec", dim=dim).loadings
        except ValueError:  # a single training item: every basis serves
            basis = np.eye(dim)
        model = spark.sparkContext.broadcast((labels, means @ basis, basis))

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        labels, means, basis = model.value if model else ([], None, None)
        for part in batches:
            correct = dict.fromkeys(counts, 0)
            for vec, label in zip(part["vec"], part["label"]):
                if labels:
                    distance = np.cumsum((means - np.asarray(vec) @ basis) ** 2, axis=1)
                    for k in counts:
                        correct[k] += labels[int(np.argmin(distance[:, min(k, len(basis)) - 1]))] == label
            yield pd.DataFrame({"k": list(counts), "n_test": len(part), "n_correct": [int(correct[k]) for k in counts]})

    scored = test.select("vec", "label").mapInPandas(score, schema)
    every = spark.createDataFrame([(k, 0, 0) for k in counts], schema)
    total = scored.unionByName(every).groupBy("k").agg(F.sum("n_test").alias("n_test"), F.sum("n_correct").alias("n_correct"))
    return total.withColumn("accuracy", F.when(F.col("n_test") > 0, F.col("n_correct") / F.col("n_test")))


__all__ = [
    "centroid_confusion",
    "classify_eval",
    "component_accuracy",
    "held_out",
    "items",
    "kmeans_from_centroids",
    "knn",
    "label_centroids",
    "label_outliers",
    "mean_embeddings",
    "nearest_centroid",
    "pairs_above",
    "top_per_group",
]
