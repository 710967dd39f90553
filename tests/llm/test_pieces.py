from __future__ import annotations

import os
import random

import pytest

from pomona.llm.pieces import ChunkTable, decode_pieces, encode_pieces, read_model

from .rows import documents

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")
pytestmark = pytest.mark.skipif(not os.path.exists(MODEL), reason="TOKENIZER_DIR is not set")


def test_ids_and_texts_are_those_of_the_library(spark):
    rng = random.Random(1)
    parts = ["a", "the", " ", "  ", "\n", "▁", "é", "　", "ﬁ", "\t", "!", "😀", "\0", "<s>", "<0x41>", "42"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 12))) for _ in range(2000)]
    texts += ["", None, " ", "  ", "a ", "word " * 50_000]
    library = ChunkTable(read_model(MODEL)).processor
    encoded = encode_pieces(documents(spark, texts), MODEL)
    rows = {r["doc_id"]: r for r in decode_pieces(encoded, MODEL).collect()}
    for i, text in enumerate(texts):
        ids = library.encode(text or "")
        assert rows[i]["ids"] == ids and rows[i]["decoded"] == library.decode(ids)
        assert rows[i]["n_words"] == "kept"


def test_empty_table_and_null_ids(spark):
    assert encode_pieces(documents(spark, []), MODEL).count() == 0
    nulls = spark.createDataFrame([(1, None), (2, [])], "doc_id long, ids array<int>")
    assert {r["doc_id"]: r["decoded"] for r in decode_pieces(nulls, MODEL).collect()} == {1: None, 2: ""}


def test_an_unused_table_is_let_go(monkeypatch):
    import time

    from pomona.llm import pieces

    monkeypatch.setattr(pieces, "IDLE_SECONDS", 0.5)
    table = pieces.chunk_table(read_model(MODEL))
    assert pieces.chunk_table(read_model(MODEL)) is table
    time.sleep(3)
    assert not pieces._tables
    assert pieces.chunk_table(read_model(MODEL)) is not table
