from __future__ import annotations

import random

from pomona.llm.lines import aligned_blocks, patience_matches, remove_shared_lines

from .rows import documents


def test_alignment_is_ordered_and_equal():
    rng = random.Random(9)
    for _ in range(300):
        a, b = (rng.choices("abcdefgh", k=rng.randint(0, 12)) for _ in range(2))
        found = patience_matches(a, b)
        assert all(a[i] == b[j] for i, j in found)
        assert all(i < k and j < m for (i, j), (k, m) in zip(found, found[1:]))
        assert patience_matches(a, a) == [(i, i) for i in range(len(a))]


def test_blocks_need_enough_characters():
    assert aligned_blocks(["a", "b", "x", "c"], ["a", "b", "y", "c"], [10, 10, 10, 10], 20) == [0, 1]


def test_blocks_in_another_order():
    assert aligned_blocks([*"Labc"], [*"abcL"], [5, 5, 5, 40], 40) == [3]
    rng = random.Random(4)
    size = dict(zip("abcdef", (0, 3, 5, 8, 13, 21)))
    for _ in range(500):
        a, b = (rng.choices("abcdef", k=rng.randint(1, 14)) for _ in range(2))
        runs = {(*a[i:k],) for i in range(len(a)) for k in range(i + 1, len(a) + 1)}
        expected = {
            x for i in range(len(b)) for k in range(i + 1, len(b) + 1)
            if (*b[i:k],) in runs and sum(size[y] for y in b[i:k]) >= 20 for x in range(i, k)
        }
        found = aligned_blocks(a, b, [size[x] for x in b], 20)
        assert {x for x in found if size[b[x]]} == {x for x in expected if size[b[x]]}


def test_later_documents_lose_shared_blocks(spark):
    line = [f"This is sentence number {i} of the made-up article here." for i in range(12)]
    texts = [
        "\n".join(line[:6]),
        "\n".join(["A new beginning that nobody else has written so far.", *line[2:5], "An end of its own, quite long enough."]),
        "\n".join(line[:6]),  # a whole copy
        "short\n" + line[9],
        "short\n" + line[10],  # too short to count
        None,
        "",
        f"  {line[9]}\t\nrest",
    ] + [line[11]] * 50
    rows = {r["doc_id"]: r for r in remove_shared_lines(documents(spark, texts)).collect()}
    assert len(rows) == len(texts)
    assert rows[0]["text"] == texts[0] and rows[0]["n_removed"] == 0
    assert rows[1]["text"].split("\n") == [texts[1].split("\n")[0], texts[1].split("\n")[-1]]
    assert rows[2]["text"] == "" and rows[2]["n_removed"] == rows[2]["n_lines"] == 6
    assert [rows[i]["text"] for i in range(3, 8)] == [texts[3], texts[4], None, "", "rest"]
    assert rows[8]["n_removed"] == 0 and all(rows[i]["text"] == "" for i in range(9, 58))
    assert rows[1]["n_words"] == "kept"


def test_block_of_short_lines_that_no_first_holder_has(spark):
    # made up: each line alone stands in an earlier document than the whole block does
    block = ["roses are red,", "violets are blue,", "sugar is sweet,"]
    texts = [*block, "\n".join(block), "\n".join(["A line of its own.", *block])]
    rows = {r["doc_id"]: r["text"] for r in remove_shared_lines(documents(spark, texts)).collect()}
    assert rows == {**dict(enumerate(texts)), 4: "A line of its own."}


def test_empty_table_and_rows_without_a_key(spark):
    assert remove_shared_lines(documents(spark, [])).count() == 0
    text = "One line that is long enough to be found again."
    rows = spark.createDataFrame([(3, text), (3, text), (None, text), (5, text)], "doc_id long, text string")
    found = sorted((r["doc_id"] or 0, r["text"]) for r in remove_shared_lines(rows).collect())
    assert found == [(0, text), (3, text), (3, text), (5, "")]
