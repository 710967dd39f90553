from __future__ import annotations

import random
from collections import Counter

from pomona.llm.passages import remove_repeated_passages

from .rows import documents, random_text, words


def test_same_words_go_as_in_a_plain_count(spark):
    rng = random.Random(6)
    shared = [random_text(rng, n) for n in (9, 10, 11, 25)]
    texts = [None, "", None, "few words", "few words"]
    for _ in range(150):
        parts = [random_text(rng, rng.randint(0, 20)), rng.choice(shared), random_text(rng, rng.randint(0, 20))]
        texts.append("\n".join(parts[: rng.randint(1, 3)]))
    texts += [texts[20]] * 30 + ["same " * 40, random_text(rng, 12)]
    size = 10
    split = [words(t) for t in texts]
    times = Counter(tuple(w[i : i + size]) for w in split for i in range(len(w) - size + 1))
    found = remove_repeated_passages(documents(spark, texts), window=size).collect()
    assert len(found) == len(texts)
    for row in found:
        own = split[row["doc_id"]]
        gone = set()
        for i in range(len(own) - size + 1):
            if times[tuple(own[i : i + size])] > 1:
                gone.update(range(i, i + size))
        kept = " ".join(w for i, w in enumerate(own) if i not in gone)
        assert (row["n_words"], row["n_removed"], row["clean_text"]) == (len(own), len(gone), kept)


def test_empty_table_and_equal_keys(spark):
    assert remove_repeated_passages(documents(spark, [])).count() == 0
    text = " ".join(f"w{i}" for i in range(40))
    rows = spark.createDataFrame([(1, text), (1, text), (None, "other")], "doc_id long, text string")
    found = {(r["doc_id"], r["n_removed"]) for r in remove_repeated_passages(rows).collect()}
    assert found == {(1, 40), (None, 0)}
