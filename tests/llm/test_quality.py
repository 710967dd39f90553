from __future__ import annotations

import base64
import os
import random
import re
from collections import Counter

import pyarrow as pa
import pytest

from pomona.llm.pieces import read_model
from pomona.llm.quality import _SPLIT, SCRIPTS, FitTable, base_counts, dominant_script, quality_rules

from .rows import documents, words

MODEL = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "piece_bpe_32k.model")


def by_hand(text):
    found = words(text)
    triples = list(zip(found, found[1:], found[2:]))
    times = Counter(triples)
    repeated = {i + k for i, t in enumerate(triples) if times[t] > 1 for k in range(3)}
    lines = [x for x in (text or "").split("\n") if words(x)]
    return [len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated)]


def test_counts_match_a_plain_count():
    rng = random.Random(2)
    texts = ["".join(rng.choices(["a", "é", " ", "\n", "#", "b "], k=rng.randint(0, 25))) for _ in range(3000)]
    texts += [None, "", "\n", "x\nx\n\nx\n \n", "a a a a", "[*|*] <b>"]
    counts = base_counts(pa.array(texts, pa.string()))
    assert [[int(v[i]) for v in counts.values()] for i in range(len(texts))] == [by_hand(t) for t in texts]


def test_scripts():
    texts = ["hello été", "привет мир", "γειά σου", "こんにちは", "", None, "12 !"]
    names = [SCRIPTS[k] for k in dominant_script(pa.array(texts, pa.string()))]
    assert names == ["latin", "cyrillic", "greek", "east_asian", "other", "other", "other"]


@pytest.mark.skipif(not os.path.exists(MODEL), reason="TOKENIZER_DIR is not set")
def test_verdicts(spark):
    rng = random.Random(3)
    vocabulary = "the people of this town went to see their old friends near a river and spoke about many good things".split()
    prose = [" ".join(rng.choices(vocabulary, k=80)) for _ in range(300)]
    shouted = " ".join(f"{w.upper()}!!" for w in rng.choices(vocabulary, k=80))
    texts = [*prose, shouted, "too short", None, "", "again and " * 60]
    rows = {r["doc_id"]: r for r in quality_rules(documents(spark, texts), MODEL).collect()}
    assert len(rows) == len(texts)
    assert sum(rows[i]["kept"] for i in range(300)) >= 297
    assert not rows[300]["kept"] and not rows[300]["base_failed"]
    assert all(rows[i]["base_failed"] and not rows[i]["kept"] for i in range(301, 305))
    assert rows[0]["n_words"] == 80  # replaces the column of that name
    assert quality_rules(documents(spark, []), MODEL).count() == 0


@pytest.mark.skipif(not os.path.exists(MODEL), reason="TOKENIZER_DIR is not set")
def test_random_letters_are_rejected(spark, sf001):
    rng = random.Random(5)
    # made up: words of random letters
    garbled = [" ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=rng.randint(2, 10))) for _ in range(150)) for _ in range(20)]
    docs = spark.read.parquet(f"{sf001}/documents.parquet").where("lang = 'en'").select("doc_id", "text", "lang")
    made = spark.createDataFrame([(-1 - i, t, "en") for i, t in enumerate(garbled)], docs.schema)
    others = [os.path.join(os.path.dirname(MODEL), x) for x in ("byte_bpe_multi_50k.tiktoken", "word_bpe_49k.json")]
    judged = quality_rules(docs.unionByName(made), MODEL, vocabularies=others)
    assert judged.where("doc_id < 0 AND NOT base_failed AND NOT kept").count() == 20


@pytest.mark.skipif(not os.path.exists(MODEL), reason="TOKENIZER_DIR is not set")
@pytest.mark.parametrize("n", [5, 20])
def test_few_texts_are_judged_too(spark, n):
    rng = random.Random(n)
    vocabulary = "the people of this town went to see their old friends near a river and spoke about many good things".split()
    texts = [" ".join(rng.choices(vocabulary, k=80)) for _ in range(n - 2)]
    # made up: shouted words with symbols, and words of random letters
    texts.append(" ".join(f"{w.upper()}#*" for w in rng.choices(vocabulary, k=80)))
    texts.append(" ".join("".join(rng.choices("bcdfghjklmnpqrstvwxz", k=7)) for _ in range(80)))
    kept = {r["doc_id"] for r in quality_rules(documents(spark, texts), MODEL).where("kept").collect()}
    assert kept == set(range(n - 2))


@pytest.mark.skipif(not os.path.exists(MODEL), reason="TOKENIZER_DIR is not set")
def test_words_are_counted_as_alone():
    """Tokens of words that were encoded together, against each word encoded by itself."""
    import tiktoken
    from tokenizers import Tokenizer

    folder = os.path.dirname(MODEL)
    names = ["byte_bpe_50k.tiktoken", "word_bpe_49k.json"]
    table = FitTable(read_model(MODEL), [(name, read_model(os.path.join(folder, name))) for name in names])
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, read_model(os.path.join(folder, names[0])).splitlines())}
    encoding = tiktoken.Encoding("own", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
    tokenizer = Tokenizer.from_file(os.path.join(folder, names[1]))
    rng = random.Random(6)
    parts = ["It's", "é", "日本", "\n", " ", "  ", "42", "#!", "İ", "word", "Straße", "\t", "", "ﬁ"]
    texts = [" ".join(rng.choices(parts, k=rng.randint(0, 8))) for _ in range(400)] + [None]
    found = table.other_tokens(*table.codes(pa.array(texts, pa.string())))
    for text, (by_rank, by_word) in zip(texts, found.tolist(), strict=True):
        words = (text or "").split()
        assert by_rank == sum(len(encoding.encode_ordinary(f" {w}")) for w in words)
        assert by_word == sum(len(tokenizer.encode(w, add_special_tokens=False)) for w in words)
