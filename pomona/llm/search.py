"""Ranked search turned round: the queries are indexed, and the documents stream past them.

Each distinct term of the queries has a posting list of the queries that use it.
This index is small and goes to every task.  A task reads the term counts of its
documents, adds up their scores through the posting lists, and keeps only the best
few documents of each query; the tasks' lists are merged at the end.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pomona.llm.frames import with_text_columns
from pomona.llm.words import ALPHANUMERIC, WordBlock
from pomona.operators.components import saved
from pomona.session import ship_package

#: Text of the queries in one index; more queries are searched in several passes.
INDEX_BYTES = 32 << 20

#: Scores (documents times queries) added up at once.
CELLS = 1 << 21

#: Terms of documents times queries that use them, gathered at once.
GATHERED = 1 << 22


class QueryIndex:
    """Posting lists: ``queries[first[t]:first[t + 1]]`` use term ``t`` (repeats included)."""

    def __init__(self, texts: pa.Array):
        block = WordBlock(texts, ALPHANUMERIC, lower=True)
        self.terms, term = np.unique(block.hashes(), return_inverse=True)
        order = np.argsort(term, kind="stable")
        self.queries = block.text_of_word()[order].astype(np.int32)
        self.first = np.searchsorted(term[order], np.arange(len(self.terms) + 1))
        self.size = len(texts)


def _term_counts(docs: DataFrame, doc: str, text: str, terms) -> DataFrame:
    """``(doc, n, terms, times)``: all terms of each text, and how often it has each indexed one."""

    def prepare():
        known = terms.value

        def count(texts: pa.Array) -> list[pa.Array]:
            block = WordBlock(texts, ALPHANUMERIC, lower=True)
            hashes = block.hashes()
            place = np.minimum(np.searchsorted(known, hashes), max(len(known) - 1, 0))
            hit = known[place] == hashes if len(known) else np.zeros(len(hashes), bool)
            keys, times = np.unique(block.text_of_word()[hit] * len(known) + place[hit], return_counts=True)
            offsets = pa.array(np.searchsorted(keys, np.arange(len(texts) + 1) * len(known)), pa.int32())
            lists = [pa.ListArray.from_arrays(offsets, pa.array(v.astype(np.int32))) for v in (keys % max(len(known), 1), times)]
            return [pa.array(block.counts(), pa.int64()), *lists]

        return count

    rows = docs.select(F.col(doc).cast("long").alias("doc"), F.col(text).alias("text"))
    return with_text_columns(rows, "text", "n long, terms array<int>, times array<int>", prepare).drop("text")


def _frequencies(counted: DataFrame, n_terms: int) -> np.ndarray:
    """How many texts hold each term."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(n_terms, np.int64)
        for batch in batches:
            total += np.bincount(batch.column(0).flatten().to_numpy(), minlength=n_terms)
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["term", "df"])

    parts = counted.select("terms").mapInArrow(run, "term long, df long")
    table = parts.groupBy("term").agg(F.sum("df").alias("df")).toArrow()
    found = np.zeros(n_terms, np.int64)
    found[table["term"].to_numpy()] = table["df"].to_numpy()
    return found


class BestDocuments:
    """The ``k`` best documents of each query so far, as rows sorted by query, score and document."""

    def __init__(self, n_queries: int, k: int):
        self.k = k
        self.least = np.ones(n_queries, np.int64)
        self.query = self.score = self.doc = np.zeros(0, np.int64)

    def add(self, query: np.ndarray, score: np.ndarray, doc: np.ndarray) -> None:
        query, score, doc = (np.concatenate(c) for c in ((self.query, query), (self.score, score), (self.doc, doc)))
        order = np.lexsort((doc, -score, query))
        query = query[order]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        best = order[rank < self.k]
        self.query, self.score, self.doc = query[rank < self.k], score[best], doc[best]
        full = rank == self.k - 1
        self.least[query[full]] = score[order[full]]


def _search(counted: DataFrame, index, weights: np.ndarray, n_docs: int, n_terms: int, k: int) -> DataFrame:
    """``(query, doc, score)``: the ``k`` best documents of each query within each task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        queries = index.value
        postings = np.diff(queries.first)
        best = BestDocuments(queries.size, k)
        for batch in batches:
            doc, n = batch.column(0).to_numpy(), batch.column(1).to_numpy()
            lengths = np.diff(batch.column(2).offsets.to_numpy())
            owner = np.repeat(np.arange(len(doc)), lengths)
            term, times = (batch.column(i).flatten().to_numpy().astype(np.int64) for i in (2, 3))
            norm = 75 + 25 * n * n_docs // n_terms
            value = weights[term] * (1_000_000_000 * times // (1000 * times + 12 * norm[owner]))
            # documents are taken in runs that keep both the scores and the gathered postings small
            gathered = np.concatenate([[0], np.cumsum(postings[term])])[np.concatenate([[0], np.cumsum(lengths)])]
            at = 0
            while at < len(doc):
                stop = int(np.searchsorted(gathered, gathered[at] + GATHERED, side="right")) - 1
                stop = min(max(stop, at + 1), at + max(1, CELLS // queries.size), len(doc))
                a, b = np.searchsorted(owner, (at, stop))
                size = postings[term[a:b]]
                place = np.arange(size.sum()) + np.repeat(queries.first[term[a:b]] - (np.cumsum(size) - size), size)
                cell = np.repeat((owner[a:b] - at) * queries.size, size) + queries.queries[place]
                # sums of whole numbers below 2**53 are exact in doubles
                scores = np.bincount(cell, np.repeat(value[a:b], size), (stop - at) * queries.size).astype(np.int64)
                scores = scores.reshape(-1, queries.size)
                row, query = np.nonzero(scores >= best.least)
                best.add(query, scores[row, query], doc[at + row])
                at = stop
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in (best.query, best.doc, best.score)], ["query", "doc", "score"])

    return counted.where("doc is not null and size(terms) > 0").mapInArrow(run, "query long, doc long, score long")


def rank_documents(
    docs: DataFrame,
    items: DataFrame,
    k: int = 20,
    text: str = "text",
    doc: str = "doc_id",
    item: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """The ``k`` best documents for each row of ``items``: its id, ``rank`` (from 1), the document and ``score``.

    Terms are runs of ASCII letters, digits and non-ASCII characters, with A-Z in
    lower case.  A rare term weighs more, repeats in a document count less and less,
    and long documents are damped (BM25 with k1 = 1.2 and b = 0.25, in whole
    numbers, so that ranks are the same everywhere).  Equal scores rank by document
    id, a whole number.  Documents without an id count in the statistics but are
    never listed.  Null and empty texts have no terms; a query without a match has
    no rows; equal queries each have their own.
    """
    spark = docs.sparkSession
    ship_package(spark)
    queries = saved(items.select(F.col(item).alias("item"), F.col(item_text).alias("text")), "queries")
    parts = 1 + (queries.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // INDEX_BYTES
    ranked = None
    for part in range(parts):
        mine = queries if parts == 1 else queries.where(F.pmod(F.xxhash64("item", "text"), F.lit(parts)) == part)
        table = mine.toArrow().combine_chunks()
        index = QueryIndex(pa.concat_arrays(table["text"].chunks) if table.num_rows else pa.array([], pa.string()))
        counted = saved(_term_counts(docs, doc, text, spark.sparkContext.broadcast(index.terms)), "terms")
        n_docs, n_terms = counted.where("n > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("n"), F.lit(0))).first()
        held = _frequencies(counted, len(index.terms))
        weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * df + 1))) for df in held.tolist()], np.int64)
        found = _search(counted, spark.sparkContext.broadcast(index), weights, n_docs, max(n_terms, 1), k)
        order = Window.partitionBy("query").orderBy(F.desc("score"), "doc")
        top = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
        names = spark.createDataFrame(
            table.select(["item"]).append_column("query", pa.array(np.arange(table.num_rows))),
        )
        named = top.join(F.broadcast(names), "query").select(F.col("item").alias(item), "rank", F.col("doc").alias(doc), "score")
        ranked = named if ranked is None else ranked.unionByName(named)
    return ranked
