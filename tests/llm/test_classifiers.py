"""Language and toxicity on invented languages, judged on rows that were not learned from."""

from __future__ import annotations

import random

from pomona.llm.language import identify_languages
from pomona.llm.toxicity import score_toxicity

SYLLABLES = {"xa": "ka to ri mu ne sa lo".split(), "xb": "sch pfe gru ung ost ein zwi".split(), "xc": "é oui ça eau ère ment què".split()}


def sentence(rng: random.Random, lang: str, n: int) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(n))


def test_languages_and_mixtures(spark):
    rng = random.Random(10)
    rows = [(i, sentence(rng, lang, rng.randint(5, 60)), lang) for i, lang in enumerate(rng.choices(list(SYLLABLES), k=600))]
    table = spark.createDataFrame([*rows, (900, None, "xa"), (901, "some text", None)], "doc_id long, text string, lang string")
    mixed = sentence(rng, "xa", 60) + " " + sentence(rng, "xb", 40)
    odd = [(1000, None), (1001, ""), (1002, "12 — 🙂"), (1003, mixed), (1004, sentence(rng, "xc", 40_000))]
    docs = spark.createDataFrame([(i, t) for i, t, _ in rows[300:]] + odd, "doc_id long, text string")
    found = {r["doc_id"]: r for r in identify_languages(docs, table.where("doc_id < 300 OR doc_id >= 900")).collect()}
    assert sum(found[i]["lang_pred"] == lang for i, _, lang in rows[300:]) >= 297
    assert all(found[i]["lang_pred"] == "und" and found[i]["score"] == 0 and not found[i]["languages"] for i in (1000, 1001, 1002))
    shares = {x["lang"]: x["share"] for x in found[1003]["languages"]}
    assert set(shares) == {"xa", "xb"} and abs(shares["xa"] - 0.6) < 0.1
    assert found[1004]["lang_pred"] == "xc" and len(found[1004]["languages"]) == 1
    assert identify_languages(docs.limit(0), table).count() == 0


def test_toxicity_of_unseen_texts(spark):
    # "zorgle", with any ending, is made up as the only insult
    rng = random.Random(11)
    texts, labels = [], []
    for i in range(800):
        words = sentence(rng, "xa", rng.randint(1, 120)).split()
        labels.append(int(rng.random() < 0.3))
        for _ in range(labels[-1] * rng.randint(2, 4)):
            words.insert(rng.randint(0, len(words)), "zorgle" + rng.choice(["", "n", "st", "ka"]))
        texts.append(" ".join(words))
    rows = list(enumerate(texts)) + [(900, None), (901, ""), (902, "ka " * 100_000 + "Zorgle zorglen")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    known = spark.createDataFrame([(i, x) for i, x in enumerate(labels[:500])] + [(900, None)], "doc_id long, toxic int")
    found = {r["doc_id"]: r for r in score_toxicity(docs, known).collect()}
    assert len(found) == len(rows) and all(0 <= r["score"] <= 1 for r in found.values())
    assert sum(found[i]["predicted"] == labels[i] for i in range(500, 800)) >= 290
    assert found[900]["predicted"] == found[901]["predicted"] == 0
    assert found[902]["predicted"] == 1  # near the end of a long text


def test_without_labels_every_text_gets_the_defined_answer(spark):
    docs = spark.createDataFrame([(1, "some text", "x"), (2, None, "x")], "doc_id long, text string, Score string")
    labels = spark.createDataFrame([(1, None)], "doc_id long, toxic int")
    assert [(r["score"], r["predicted"]) for r in score_toxicity(docs, labels).collect()] == [(0.0, 0)] * 2
    assert score_toxicity(docs.limit(0), labels.limit(0)).count() == 0
    known = spark.createDataFrame([], "doc_id long, text string, lang string")
    found = identify_languages(docs, known).collect()
    assert [(r["lang_pred"], r["score"], r["languages"]) for r in found] == [("und", 0.0, [])] * 2
