from __future__ import annotations

import os

import pytest

import corpus_pipeline

pytestmark = pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="TOKENIZER_DIR is not set")


def test_each_stage_keeps_the_columns_and_clean_texts(spark, scratch, sf001):
    # made up: distinct prose, one copy, one near-copy, one benchmark passage and one poor text
    import random

    rng = random.Random(12)
    vocabulary = [a + b for a in "river stone green cloud paper table light house small quick".split() for b in ("", "s", "ing", "er", "ly")]
    prose = [" ".join(rng.choices(vocabulary, k=120)) for _ in range(20)]
    passage = " ".join(rng.choices(vocabulary, k=30))
    near = prose[1].split()
    near[60] = "changed"
    texts = [*prose, prose[0], " ".join(near), f"{prose[2][:400]} {passage}", "poor", None]
    rows = [(i, t, "en", None, 0 if t is None else len(t)) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long")
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(f"{scratch}/benchmark.parquet")
    docs.write.parquet(f"{scratch}/documents.parquet")
    columns = docs.columns
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, scratch)
        if name != corpus_pipeline.STAGES[-1][0]:
            assert docs.columns == columns
            docs.write.parquet(f"{scratch}/{name}")
            docs = spark.read.parquet(f"{scratch}/{name}")
    found = docs.collect()
    assert sorted(r["doc_id"] for r in found) == list(range(20))
    assert all(r["round_trip"] and r["n_tokens"] == len(r["ids"]) for r in found)
    assert corpus_pipeline.run(spark, scratch).count() == 20


def test_near_duplicates_without_an_id_or_with_the_same(spark):
    # made up: (id, text) of copies, and of different texts under one id
    a, b, c, d = (" ".join(f"{x}{i}" for i in range(40)) for x in "abcd")
    rows = [(None, a), (None, a), (7, a), (None, b), (1, c), (1, c), (1, d), (2, d), (3, b)]
    docs = spark.createDataFrame([(i, t, "en") for i, t in rows], "doc_id long, text string, lang string")
    found = corpus_pipeline.drop_near_duplicates(spark, docs, "")
    assert found.columns == docs.columns
    assert sorted((r["doc_id"] or 0, r["text"]) for r in found.collect()) == [(0, a), (0, b), (1, c), (1, d)]
