"""Quality rules: repetition and length first, then how well a public vocabulary fits the text.

A tokeniser trained on ordinary text spends few tokens on text like its own.  Text
that is shouted, garbled, symbol-ridden or in a broken encoding needs more tokens
for as many characters, falls back to single bytes, or repeats a handful of
tokens.  Each script has its own band of accepted values.
"""

from __future__ import annotations

import base64
import os
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pomona.llm.frames import with_text_columns
from pomona.llm.pieces import ENCODED_BYTES, ChunkTable, kept_table, read_model
from pomona.llm.words import BYTE_VALUES, NOT_SPACE, WordBlock, mix, range_hashes, whole_windows, window_hashes
from pomona.session import collect_bounded, fresh_path

#: Scripts told apart by the lead bytes of their UTF-8 letters.
SCRIPTS = ("latin", "greek", "cyrillic", "hebrew", "arabic", "indic", "east_asian", "other")


@dataclass(frozen=True)
class Bands:
    """How far a text may lie from the others of its language.

    Distances count in spreads (the quartile range of the language, scaled to a
    standard deviation) below the language's median.  Shouted or symbol-ridden
    text is low in both measures; text with some words of another language is low
    in characters per token only, and stays.  Random letters are low in characters
    per token and lie ``high_entropy`` spreads above the median in entropy, or are
    ``chars_alone`` spreads low in the first under every vocabulary.  A language, or
    script where the language is not given, needs ``min_texts`` texts for a band; a
    text without one is held against ``LEAST_CHARS_PER_TOKEN``.
    """

    chars_per_token: float = 2.5
    token_entropy: float = 1.0
    byte_share: float = 0.25
    high_entropy: float = 3.0
    chars_alone: float = 10.0
    min_texts: int = 20


#: Quartiles of so many texts are uncertain, so all distances are doubled; with more texts the surplus shrinks.
FEW_TEXTS = 20

#: Least characters per token in a script without a band.  A vocabulary may not know a script other than the
#: Latin one, and then takes up to four bytes for each letter.
LEAST_CHARS_PER_TOKEN = {"latin": 1.7}
LEAST_ELSEWHERE = 0.24

#: Longer texts use more different tokens: bits gained for each doubling of the tokens.
ENTROPY_GROWTH = 0.35

_SYMBOL = np.zeros(256, bool)
_SYMBOL[list(b"#*$%&|<>")] = True


def _lead_bytes() -> np.ndarray:
    script = np.full(256, -1, np.int8)
    for name, low, high in (
        ("latin", 0x41, 0x5A), ("latin", 0x61, 0x7A), ("latin", 0xC3, 0xC9), ("greek", 0xCE, 0xCF),
        ("cyrillic", 0xD0, 0xD4), ("hebrew", 0xD7, 0xD7), ("arabic", 0xD8, 0xDB), ("indic", 0xE0, 0xE0),
        ("east_asian", 0xE3, 0xED), ("other", 0xE1, 0xE1), ("other", 0xF0, 0xF4),
    ):
        script[low : high + 1] = SCRIPTS.index(name)
    return script


_SCRIPT_OF_BYTE = _lead_bytes()


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """How many flags are set between each two offsets."""
    total = np.concatenate([[0], np.cumsum(flags, dtype=np.int64)])
    return total[offsets[1:]] - total[offsets[:-1]]


def _repeated(keys: np.ndarray) -> np.ndarray:
    """True for each key that occurs more than once."""
    ordered = np.sort(keys)
    twice = np.unique(ordered[1:][ordered[1:] == ordered[:-1]])
    if not len(twice):
        return np.zeros(len(keys), bool)
    place = np.minimum(np.searchsorted(twice, keys), len(twice) - 1)
    return twice[place] == keys


def base_counts(texts: pa.Array, window: int = 3) -> dict[str, np.ndarray]:
    """Word, symbol and repetition counts of each text; null counts as empty."""
    block = WordBlock(texts)
    data, offsets, first = block.data, block.offsets, block.first
    n = len(texts)
    salt = mix(np.arange(n, dtype=np.uint64) + np.uint64(1))

    characters = NOT_SPACE[data] & ((data & 0xC0) != 0x80)

    # words inside any window of three words that the same text holds twice
    keys = window_hashes(block.hashes(), window)
    starts = np.flatnonzero(whole_windows(first, window))
    keys = keys[starts] ^ salt[block.text_of_word()[starts]]
    again = starts[_repeated(keys)]
    cover = np.zeros(len(block) + 1, np.int32)
    np.add.at(cover, again, 1)
    np.add.at(cover, again + window, -1)

    # lines: cut at line feeds and between texts
    breaks = np.flatnonzero(data == 0x0A)
    row_of_break = np.searchsorted(offsets, breaks, side="right") - 1
    begin = np.sort(np.concatenate([offsets[:-1], breaks + 1]))
    end = np.sort(np.concatenate([offsets[1:], breaks]))
    row = np.sort(np.concatenate([np.arange(n), row_of_break]))
    has_word = np.searchsorted(block.starts, end) > np.searchsorted(block.starts, begin)
    row = row[has_word]
    lines = range_hashes(BYTE_VALUES[data], begin[has_word], end[has_word]) ^ salt[row]
    distinct = row[np.unique(lines, return_index=True)[1]]
    return {
        "n_words": block.counts(),
        "word_chars": _per_text(characters, offsets),
        "n_symbols": _per_text(_SYMBOL[data], offsets),
        "n_dup_lines": np.bincount(row, minlength=n) - np.bincount(distinct, minlength=n),
        "n_repeat_words": _per_text(np.cumsum(cover[:-1]) > 0, first),
    }


def dominant_script(texts: pa.Array) -> np.ndarray:
    """The script (place in ``SCRIPTS``) with the most letters in each text; none counts as other."""
    block = WordBlock(texts)
    script = _SCRIPT_OF_BYTE[block.data]
    counts = np.stack([_per_text(script == k, block.offsets) for k in range(len(SCRIPTS))])
    return np.where(counts.max(0) > 0, counts.argmax(0), len(SCRIPTS) - 1)


def fertility(table: ChunkTable, offsets: np.ndarray, ids: np.ndarray) -> dict[str, np.ndarray]:
    """Tokens, byte-fallback share and token entropy of each text, from its ids under one vocabulary."""
    n = len(offsets) - 1
    sizes = np.diff(offsets)
    newline = table.processor.encode("\n")[-1]
    fallback = _per_text(table.is_byte[ids] & (ids != newline), offsets)
    keys = np.sort((np.repeat(np.arange(n, dtype=np.int64), sizes) << 32) | ids)
    edge = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    runs = np.diff(np.concatenate([edge, [len(keys)]])).astype(float)
    owner = keys[edge] >> 32
    weighted = np.bincount(owner, runs * np.log2(runs), n) if len(edge) else np.zeros(n)
    some = np.maximum(sizes, 1)
    return {
        "n_tokens": sizes,
        "byte_share": fallback / some,
        "token_entropy": np.maximum(0.0, np.log2(some) - weighted / some),
    }


#: How texts are split for vocabularies in rank files.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def _token_starts(name: str, data: bytes) -> Callable[[str], np.ndarray]:
    """Where each token of a text begins, in bytes, under a rank file (``.tiktoken``) or ``tokenizers`` file (``.json``)."""
    if name.endswith(".tiktoken"):
        import tiktoken

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}
        encoding = tiktoken.Encoding(name, pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        sizes = np.zeros(max(ranks.values()) + 1, np.int64)
        sizes[list(ranks.values())] = list(map(len, ranks))

        def starts(text: str) -> np.ndarray:
            size = sizes[encoding.encode_to_numpy(text)]
            return np.cumsum(size) - size

        return starts
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(data.decode())
    tokenizer.encode_special_tokens = True

    def starts_by_character(text: str) -> np.ndarray:
        characters = np.array([a for a, _ in tokenizer.encode(text, add_special_tokens=False).offsets], np.int64)
        lead = (np.frombuffer(text.encode(), np.uint8) & 0xC0) != 0x80
        return np.flatnonzero(lead)[characters]

    return starts_by_character


class FitTable(ChunkTable):
    """A chunk table that also holds the tokens of each chunk's words under other vocabularies."""

    def __init__(self, model: bytes, others: list[tuple[str, bytes]]):
        self.others = [_token_starts(*file) for file in others]
        super().__init__(model)

    def _empty(self) -> None:
        super()._empty()
        self._counts = np.zeros((0, len(self.others)), np.int32)

    def _segment_new(self) -> None:
        super()._segment_new()
        # words never share a token, so all new ones are encoded as one text
        words = [" " + " ".join(chunk.split()) for chunk in self._new]
        text = "".join(word for word in words if word != " ")
        ends = np.cumsum([len(word.encode()) if word != " " else 0 for word in words])
        counts = np.zeros((len(words), len(self.others)), np.int32)
        for column, starts in enumerate(self.others):
            counts[:, column] = np.diff(np.searchsorted(starts(text), np.concatenate([[0], ends])))
        self._counts = np.concatenate([self._counts, counts])

    def other_tokens(self, first: np.ndarray, codes: np.ndarray) -> np.ndarray:
        """Tokens of each text's words, with a column for each other vocabulary."""
        total = np.concatenate([np.zeros((1, len(self.others)), np.int64), np.cumsum(self._counts[codes], 0, np.int64)])
        return total[first[1:]] - total[first[:-1]]


def measure_quality(docs: DataFrame, model_path: str, text: str = "text", vocabularies: Sequence[str] = ()) -> DataFrame:
    """``docs`` with counts, fertility and main script of each whole text (null counts as empty).

    ``other_fits`` has the characters per token of the text's words under each of ``vocabularies``.
    """
    model = docs.sparkSession.sparkContext.broadcast(read_model(model_path))
    others = docs.sparkSession.sparkContext.broadcast([(os.path.basename(path), read_model(path)) for path in vocabularies])
    paths = (model_path, *vocabularies)

    def prepare():
        table = kept_table(paths, lambda: FitTable(model.value, others.value))

        def measure(texts: pa.Array) -> list[pa.Array]:
            chunks = table.codes(texts)
            base, fit = base_counts(texts), fertility(table, *table.ids(*chunks))
            per_token = base["word_chars"] / np.maximum(fit["n_tokens"], 1)
            whole = [pa.array(v, pa.int64()) for v in (*base.values(), fit["n_tokens"])]
            real = [pa.array(v, pa.float64()) for v in (per_token, fit["byte_share"], fit["token_entropy"])]
            fits = base["word_chars"][:, None] / np.maximum(table.other_tokens(*chunks), 1)
            script = pa.array(np.array(SCRIPTS, object)[dominant_script(texts)], pa.string())
            return [*whole, *real, script, pa.array(fits.tolist(), pa.list_(pa.float64()))]

        return measure

    return with_text_columns(
        docs,
        text,
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_tokens long,"
        " chars_per_token double, byte_share double, token_entropy double, script string,"
        " other_fits array<double>",
        prepare,
        ENCODED_BYTES,
    )


def quality_rules(
    docs: DataFrame,
    model_path: str,
    text: str = "text",
    lang: str | None = "lang",
    min_words: int = 50,
    max_repeat_share: float = 0.5,
    bands: Bands = Bands(),
    keep_text: bool = True,
    vocabularies: Sequence[str] = (),
) -> DataFrame:
    """``docs`` with quality measures, ``base_failed`` and the verdict ``kept``.

    A text fails the base rules with fewer than ``min_words`` words, or when more
    than ``max_repeat_share`` of its words lie in three-word windows that the text
    repeats.  Null and empty texts have no words, so they fail.  The others are
    kept unless the vocabulary fits them much worse than other texts of their
    language (see ``Bands``).  Measures are written once to the shared scratch
    folder; the bands come from all texts that pass the base rules.  New columns
    replace columns of the same names.  Without ``keep_text`` the text is left
    out of the result, and so out of that folder.
    """
    spark = docs.sparkSession
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeat_share * F.col("n_words"))
    path = fresh_path(spark, "quality")
    measured = measure_quality(docs, model_path, text, vocabularies).withColumn("base_failed", failed)
    (measured if keep_text else measured.drop(text)).write.parquet(path)
    measured = spark.read.parquet(path)

    variety = F.col("token_entropy") - ENTROPY_GROWTH * F.log2(F.greatest("n_tokens", F.lit(1)))
    tongue = F.col(lang).cast("string") if lang else F.lit(None).cast("string")
    others = {f"fit_{i}": F.element_at("other_fits", i + 1) for i in range(len(vocabularies))}
    groups = (
        measured.where(~F.col("base_failed"))
        .select("script", tongue.alias("tongue"), "chars_per_token", variety.alias("variety"), "byte_share",
                *[fit.alias(name) for name, fit in others.items()])
        .groupingSets([["tongue"], ["script"]], "tongue", "script")
        .agg(
            F.count(F.lit(1)).alias("n"),
            *[
                F.percentile_approx(c, F.array(*map(F.lit, (0.25, 0.5, 0.75))), 10_000).alias(c)
                for c in ("chars_per_token", "variety", "byte_share", *others)
            ],
        )
        .where(F.col("n") >= bands.min_texts)
    )
    lowest: dict[tuple[str, str], tuple[float, ...]] = {}
    for row in collect_bounded(groups, 10_000, "languages and scripts"):
        kind = "tongue" if row["tongue"] is not None else "script"
        if row[kind] is not None:
            few = 1 + FEW_TEXTS / row["n"]
            below = lambda low, middle, high, times: middle - few * times * max((high - low) / 1.349, abs(middle) / 50)
            lowest[kind, row[kind]] = (
                below(*row["chars_per_token"], bands.chars_per_token),
                below(*row["variety"], bands.token_entropy),
                row["byte_share"][1] + bands.byte_share,
                below(*row["variety"], -bands.high_entropy),
                *[below(*row[c], bands.chars_alone) for c in ("chars_per_token", *others)],
            )

    def limit(place: int):
        """The limit of a text's language, else that of its script, else none."""
        found = []
        for kind, column in (("tongue", tongue), ("script", F.col("script"))):
            known = [x for k, value in lowest if k == kind for x in (F.lit(value), F.lit(lowest[k, value][place]))]
            if known:
                found.append(F.element_at(F.create_map(*known), F.coalesce(column, F.lit(""))))
        return F.coalesce(*found, F.lit(None).cast("double"))

    alone = F.col("chars_per_token") < limit(4)
    for place, fit in enumerate(others.values(), 5):
        alone &= fit < limit(place)
    odd = (variety < limit(1)) | (variety > limit(3))
    misfit = (F.col("chars_per_token") < limit(0)) & odd | (F.col("byte_share") > limit(2)) | alone
    least = F.lit(LEAST_ELSEWHERE)
    for script, characters in LEAST_CHARS_PER_TOKEN.items():
        least = F.when(F.col("script") == script, characters).otherwise(least)
    misfit = F.when(limit(0).isNull(), F.col("chars_per_token") < least).otherwise(misfit)
    return measured.withColumn("kept", ~F.col("base_failed") & ~F.coalesce(misfit, F.lit(False)))
