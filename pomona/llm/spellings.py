"""Spelling variants: words one letter away from a much more frequent word.

The vocabulary is indexed by its Burrows-Wheeler transform, once as it reads and
once with every word reversed, with a delimiter around each word.  A word with one
error has one half without any, so a search matches a half exactly, from the outer
delimiter inwards, and extends the match across the other half allowing one letter
more, less or changed.  Words that can match share the first or the last letters,
so the vocabulary is dealt by these to many independent indexes.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pomona.llm.decontamination import suffix_order
from pomona.llm.words import BYTE_VALUES, range_hashes, text_slices
from pomona.operators.components import saved
from pomona.session import ship_package

#: Words of one index, and words searched in it by one task.
BLOCK = 1 << 14

#: Words searched at once.
QUERIES = 1 << 11

_LETTER = np.zeros(256, bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B), *range(0xC0, 0x100)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 0x20


def letter_runs(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(data, starts, ends, offsets)`` of the maximal runs of ``A-Z a-z`` and ``U+00C0`` to ``U+00FF``.

    ``data`` has one byte for each character (its Latin-1 code, A-Z lower-cased);
    text ``i`` begins at ``offsets[i]``.  A null text has no runs.
    """
    parts = [(text or "").encode("latin-1", "replace") for text in texts.to_pylist()]
    offsets = np.concatenate([[0], np.cumsum([len(p) + 1 for p in parts])]).astype(np.int64)
    data = _LOWER[np.frombuffer(b"\n".join([*parts, b""]), np.uint8)]
    inside = np.concatenate([[False], _LETTER[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    return data, edges[0::2], edges[1::2], offsets


def count_words(docs: DataFrame, text: str = "text", min_length: int = 1) -> DataFrame:
    """``(word, n)``: how often each run of at least ``min_length`` letters occurs in all texts."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, part in text_slices(batch.column(0)):
                data, starts, ends, _ = letter_runs(part)
                long = ends - starts >= min_length
                starts, ends = starts[long], ends[long]
                _, first, n = np.unique(
                    range_hashes(BYTE_VALUES[data], starts, ends), return_index=True, return_counts=True
                )
                raw = data.tobytes().decode("latin-1")
                words = [raw[a:b] for a, b in zip(starts[first].tolist(), ends[first].tolist(), strict=True)]
                yield pa.RecordBatch.from_arrays([pa.array(words, pa.string()), pa.array(n, pa.int64())], ["word", "n"])

    return docs.select(text).mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


class WordIndex:
    """FM-index of distinct words, each between two delimiters.  A row stands for a sorted suffix."""

    def __init__(self, words: list[bytes]):
        symbols = np.frombuffer(b"\0".join([*words, b""]), np.uint8).astype(np.int64)
        self.size, self.n_words = len(symbols), len(words)
        order = suffix_order(symbols)
        self.before = symbols[order - 1]
        # sorted by letter, then row: the place of (letter, row) is the row that a step to the left leads to
        self._places = np.sort(self.before * self.size + np.arange(self.size))
        self._alphabet = np.unique(self.before)
        self._first = np.flatnonzero(self.before == 0)
        self._word = np.searchsorted(np.flatnonzero(symbols == 0), order[self._first])

    def extend(self, letter: np.ndarray, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Rows that begin with ``letter`` followed by what the rows ``low`` to ``high`` begin with."""
        at = letter * self.size
        return np.searchsorted(self._places, at + low), np.searchsorted(self._places, at + high)

    def letters(self, low: np.ndarray, high: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """``(i, letter)`` for every letter that stands before some row of interval ``i``."""
        wide = high - low > len(self._alphabet)
        i = np.flatnonzero(~wide)
        size = (high - low)[i]
        row = np.arange(size.sum()) + np.repeat(low[i] - (np.cumsum(size) - size), size)
        found = np.unique(np.repeat(i, size) * 256 + self.before[row])
        found = np.concatenate([found, (np.flatnonzero(wide)[:, None] * 256 + self._alphabet).ravel()])
        found = found[found % 256 > 0]
        return found // 256, found % 256

    def whole(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """The word that lies between delimiters in each interval, -1 if there is none."""
        place = np.searchsorted(self._first, low)
        inside = np.append(self._first, self.size)[place] < high
        return np.where(inside, np.append(self._word, -1)[place], -1)


def one_error(index: WordIndex, words: list[bytes], exact: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``(i, word)``: indexed words that end like ``words[i]`` in ``exact[i]`` letters and differ by one error before."""
    data = np.frombuffer(b"".join(words), np.uint8).astype(np.int64)
    size = np.fromiter(map(len, words), np.int64, len(words))
    start = np.cumsum(size) - size
    left = size.copy()
    low, high = np.zeros(len(words), np.int64), np.full(len(words), index.n_words)
    live = np.arange(len(words))
    while len(live := live[(left[live] > (size - exact)[live]) & (high[live] > low[live])]):
        left[live] -= 1
        low[live], high[live] = index.extend(data[start[live] + left[live]], low[live], high[live])

    q = np.flatnonzero(high > low)
    left, low, high = left[q], low[q], high[q]
    changed = []
    while len(q):
        i, letter = index.letters(low, high)
        more = *index.extend(letter, low[i], high[i]), i
        own = data[np.maximum(start[q] + left - 1, 0)]
        inner = left > 0
        other = inner[i] & (letter != own[i])
        changed.append((q[i], left[i], more[0], more[1]))  # one letter more
        changed.append((q[i][other], left[i][other] - 1, more[0][other], more[1][other]))  # another letter
        changed.append((q[inner], left[inner] - 1, low[inner], high[inner]))  # one letter less
        low, high = index.extend(own[inner], low[inner], high[inner])
        q, left = q[inner], left[inner] - 1
        alive = high > low
        q, left, low, high = q[alive], left[alive], low[alive], high[alive]
    if not changed:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    q, left, low, high = (np.concatenate(c) for c in zip(*changed, strict=True))
    found = []
    while len(q):
        done = left == 0
        word = index.whole(low[done], high[done])
        found.append((q[done] * index.n_words + word)[word >= 0])
        q, left, low, high = q[~done], left[~done] - 1, low[~done], high[~done]
        low, high = index.extend(data[start[q] + left], low, high)
        alive = high > low
        q, left, low, high = q[alive], left[alive], low[alive], high[alive]
    pairs = np.unique(np.concatenate(found))
    return pairs // index.n_words, pairs % index.n_words


def _near_words(group: pa.Table) -> pa.Table:
    """``(word, n_near, form, form_n)`` for the searched words of a group that have near words in it."""
    front = group["front"][0].as_py()
    words = [w.encode("latin-1") for w in group["word"].to_pylist()]
    counts = group["n"].to_numpy()
    entry, query = (np.flatnonzero(group[c].to_numpy(zero_copy_only=False)) for c in ("entry", "query"))
    entry = np.array(sorted(entry.tolist(), key=words.__getitem__), np.int64)
    turn = slice(None, None, -1 if front else 1)
    index = WordIndex([words[i][turn] for i in entry]) if len(entry) else None
    rows: list[tuple[np.ndarray, ...]] = []
    for at in range(0, len(query) if index else 0, QUERIES):
        asked = query[at : at + QUERIES]
        size = np.array([len(words[i]) for i in asked])
        a, b = one_error(index, [words[i][turn] for i in asked], size // 2 if front else size - size // 2)
        a, b = asked[a], entry[b]
        if not front:  # the other search finds words that also begin with the whole first half
            new = [not words[y].startswith(words[x][: len(words[x]) // 2]) for x, y in zip(a.tolist(), b.tolist(), strict=True)]
            a, b = a[np.array(new, bool)], b[np.array(new, bool)]
        # ``b`` rises in code-point order within ``a``, so the first of the largest is the wanted one
        order = np.lexsort((-counts[b], a))
        a, b = a[order], b[order]
        first = np.flatnonzero(np.concatenate([[True], a[1:] != a[:-1]])) if len(a) else np.zeros(0, np.int64)
        rows.append((a[first], np.diff(np.append(first, len(a))), b[first]))
    a, n_near, b = (np.concatenate(c) for c in zip(*rows, strict=True)) if rows else (np.zeros(0, np.int64),) * 3
    return pa.table(
        {
            "word": group["word"].take(pa.array(a)),
            "n_near": pa.array(n_near, pa.int64()),
            "form": group["word"].take(pa.array(b)),
            "form_n": group["n"].take(pa.array(b)),
        }
    )


def near_words(vocabulary: DataFrame, min_length: int) -> DataFrame:
    """``(word, n_near, form, form_n)`` for each word of ``vocabulary (word, n)`` that has near words.

    Near words differ by one letter more, less or changed.  ``form`` is the one with
    the largest ``n`` (the first in code-point order among equals).  Words need at
    least ``min_length`` letters.  Groups are bounded: where many words share their
    first or last letters, these words are dealt into blocks, and each pair of
    blocks is a group.
    """
    ends = vocabulary.select(
        "word",
        "n",
        F.explode(
            F.array(
                F.struct(F.lit(True).alias("front"), F.substring("word", 1, min_length // 2).alias("end")),
                F.struct(F.lit(False).alias("front"), F.substring("word", -(min_length // 2), min_length // 2).alias("end")),
            )
        ).alias("e"),
    ).select("word", "n", "e.*")
    crowded = ends.groupBy("front", "end").agg(F.ceil(F.count(F.lit(1)) / BLOCK).cast("int").alias("blocks")).where("blocks > 1")
    shards = max(1, -(-vocabulary.count() // BLOCK))
    # at most one row for every BLOCK words, so this side is small
    dealt = ends.join(F.broadcast(crowded), ["front", "end"], "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    mine = F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int")
    part = lambda left, right, entry, query: F.struct(
        left.alias("left"), right.alias("right"), entry.alias("entry"), query.alias("query")
    )
    everywhere = F.sequence(F.lit(0), F.col("blocks") - 1)
    parts = F.concat(
        F.transform(everywhere, lambda j: part(F.col("mine"), j, F.lit(True), j == F.col("mine"))),
        F.transform(
            F.filter(everywhere, lambda i: i != F.col("mine")), lambda i: part(i, F.col("mine"), F.lit(False), F.lit(True))
        ),
    )
    own = F.concat_ws("/", "end", "p.left", "p.right")
    shared = F.pmod(F.xxhash64("end"), F.lit(shards)).cast("string")
    rows = dealt.withColumn("mine", mine).withColumn("p", F.explode(parts))
    rows = rows.select("word", "n", "front", "p.entry", "p.query", F.when(F.col("blocks") > 1, own).otherwise(shared).alias("shard"))
    found = rows.groupBy("front", "shard").applyInArrow(_near_words, "word string, n_near long, form string, form_n long")
    best = F.min(F.struct((-F.col("form_n")).alias("n"), F.col("form").alias("form")))
    return (
        found.groupBy("word")
        .agg(F.sum("n_near").alias("n_near"), best.alias("best"))
        .select("word", "n_near", F.col("best.form").alias("form"), (-F.col("best.n")).alias("form_n"))
    )


def _roots(forms: DataFrame) -> DataFrame:
    """``(word, root)``: where following ``forms (word, form)`` ends.  Each round doubles the steps taken."""
    reached = saved(forms.select("word", F.col("form").alias("root")), "roots")
    while True:
        onward = reached.select(F.col("word").alias("root"), F.col("root").alias("next"))
        joined = reached.join(onward, "root", "left")
        reached = saved(joined.select("word", F.coalesce("next", "root").alias("root"), F.isnotnull("next").alias("moved")), "roots")
        if reached.where("moved").isEmpty():
            return reached.select("word", "root")


def spelling_variants(
    docs: DataFrame, text: str = "text", min_length: int = 7, min_count: int = 2, times: int = 10
) -> DataFrame:
    """Words of all texts with the more frequent word that each may be a misspelling of.

    Words are runs of ``A-Z a-z`` and ``U+00C0`` to ``U+00FF``, with A-Z in lower
    case, of at least ``min_length`` letters (two or more) that occur ``min_count`` times or more.
    Returns ``word``, ``form`` (the near word that occurs most, if it occurs
    ``times`` as often), ``root`` (where following the forms ends, the word itself
    without a form), ``n``, ``n_near`` (its near words) and ``form_n``.  Null and
    empty texts have no words, equal rows count each, and other columns are ignored.
    """
    if min_length < 2:
        raise ValueError("words of one letter have no half to match")
    vocabulary = saved(count_words(docs, text, min_length).where(F.col("n") >= min_count), "vocabulary")
    near = near_words(vocabulary, min_length)
    has_form = F.col("form_n") >= times * F.col("n")
    judged = saved(
        vocabulary.join(near, "word", "left").select(
            "word",
            F.when(has_form, F.col("form")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(has_form, F.col("form_n")).alias("form_n"),
        ),
        "spellings",
    )
    roots = _roots(judged.where("form is not null"))
    return judged.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n"
    )
