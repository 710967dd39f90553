from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from pomona.llm.anchors import winnow
from pomona.llm.words import ALPHANUMERIC, WordBlock, text_slices, whole_windows, window_hashes

from .rows import lower, words

texts = st.lists(st.none() | st.text(alphabet="aB1é \n\t\x0b-　", max_size=12), min_size=1, max_size=6)


@settings(max_examples=200, deadline=None)
@given(texts)
def test_words_match_the_patterns(rows):
    for table, lowered, expected in (
        (None, False, [w for t in rows for w in words(t)]),
        (ALPHANUMERIC, True, [w for t in rows for w in re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lower(t))]),
    ):
        block = WordBlock(pa.array(rows, pa.string()), *([] if table is None else [table, lowered]))
        assert [bytes(block.data[a:b]).decode() for a, b in zip(block.starts, block.ends)] == expected
        same = {}
        for word, value in zip(expected, block.hashes().tolist()):
            assert same.setdefault(word, value) == value
        assert len(set(same.values())) == len(same)


def test_slices_cover_all_rows_and_hashes_do_not_depend_on_them():
    column = pa.array(["a bb ccc"] * 5 + [None, "", "x" * 50, "a bb ccc"])
    parts = list(text_slices(column, 20))
    assert sum(len(p) for _, p in parts) == len(column) and len(parts) > 3
    apart = np.concatenate([WordBlock(p).hashes() for _, p in parts])
    assert np.array_equal(apart, WordBlock(column).hashes())


def test_equal_passages_share_an_anchor():
    rng = np.random.default_rng(5)
    shared = [f"s{i}" for i in range(12)]
    for _ in range(50):
        sides = [[f"{k}{x}" for x in rng.integers(0, 9, rng.integers(0, 15))] for k in "abcd"]
        block = WordBlock(pa.array([" ".join(sides[0] + shared + sides[1]), " ".join(sides[2] + shared + sides[3])]))
        place, anchor = winnow(block, block.hashes(), 4, 12)
        first = set(anchor[place < block.first[1]].tolist())
        assert first & set(anchor[place >= block.first[1]].tolist())


def test_windows_stay_inside_texts():
    block = WordBlock(pa.array(["a b c", "d", None, "e f"]))
    assert len(window_hashes(block.hashes(), 2)) == 5
    assert whole_windows(block.first, 2).tolist() == [True, True, False, False, True]
