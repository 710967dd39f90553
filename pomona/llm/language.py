"""Language identification that allows for several languages in one text.

A text is a mixture: each of its words was drawn from one of the languages, with
likelihoods from character trigrams.  Expectation-maximisation estimates the
proportions, and a penalised likelihood (BIC) decides how many languages the text
really needs, so a few foreign words do not add a language.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pomona.llm.frames import with_text_columns
from pomona.llm.training import sample_per_class
from pomona.llm.words import ALPHANUMERIC, WordBlock
from pomona.session import ship_package

#: Trigrams are hashed into this many counters; the last stands for no letter.
BUCKETS = 1 << 16

_LETTER = ALPHANUMERIC.copy()
_LETTER[0x30:0x3A] = False
_STEPS = 12


def _trigrams(texts: pa.Array) -> tuple[WordBlock, np.ndarray]:
    """Words (letter runs) of the texts and the trigram around each of their bytes."""
    block = WordBlock(texts, _LETTER, lower=True)
    data = np.where(_LETTER[block.data], block.data, 0x20).astype(np.uint8)
    before = np.concatenate([[0x20], data[:-1]]).astype(np.uint8) if len(data) else data
    # capital letters of the Latin-1 supplement have their small ones 32 places on
    data = data + np.uint8(0x20) * ((before == 0xC3) & (data >= 0x80) & (data <= 0x9E))
    before = np.concatenate([[0x20], data[:-1]]) if len(data) else data
    after = np.concatenate([data[1:], [0x20]]) if len(data) else data
    inner = block.offsets[1:-1]
    inner = inner[(inner > 0) & (inner < len(data))]
    before[inner] = 0x20
    after[inner - 1] = 0x20
    packed = (before.astype(np.uint32) << 16) | (data.astype(np.uint32) << 8) | after.astype(np.uint32)
    bucket = (packed * np.uint32(2654435761)) >> np.uint32(16)
    bucket = np.minimum(bucket, BUCKETS - 2).astype(np.int32)
    bucket[data == 0x20] = BUCKETS - 1
    return block, bucket


def train_profiles(labelled: DataFrame, text: str, lang: str) -> tuple[list[str], np.ndarray]:
    """Languages and their trigram log-probabilities (one column for each language).

    Tasks count the trigrams of their rows; only one row of counters for each
    task and language is sent on and added up.
    """
    ship_package(labelled.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts: dict[str, np.ndarray] = {}
        for batch in batches:
            for value in batch.column(1).unique():
                block, bucket = _trigrams(batch.column(0).filter(pc.equal(batch.column(1), value)))
                total = counts.setdefault(value.as_py(), np.zeros(BUCKETS, np.int64))
                total += np.bincount(bucket, minlength=BUCKETS)
        for value, total in counts.items():
            seen = np.flatnonzero(total)
            yield pa.RecordBatch.from_arrays(
                [pa.array([value] * len(seen), pa.string()), pa.array(seen, pa.int64()), pa.array(total[seen])],
                ["lang", "bucket", "n"],
            )

    parts = labelled.select(F.col(text), F.col(lang).cast("string")).mapInArrow(count, "lang string, bucket long, n long")
    table = parts.groupBy("lang", "bucket").agg(F.sum("n").alias("n")).toPandas()
    languages = sorted(table["lang"].unique())
    counts = np.zeros((BUCKETS, len(languages)))
    counts[table["bucket"], [languages.index(x) for x in table["lang"]]] = table["n"]
    counts[-1] = 0
    smoothed = counts + 0.5
    profiles = np.log(smoothed / smoothed.sum(0))
    profiles[-1] = 0
    return languages, profiles.astype(np.float32)


def _mixture(likelihood: np.ndarray, scale: np.ndarray, first: np.ndarray, allowed: np.ndarray):
    """EM for the proportions of the allowed languages in each text: (proportions, log-likelihood).

    ``likelihood`` has a row for each word, ``scale`` its logarithmic factor.
    """
    n = np.diff(first)
    share = allowed / allowed.sum(1, keepdims=True)
    some = np.flatnonzero(n)
    starts = first[:-1][some]
    for step in range(_STEPS):
        joint = likelihood * np.repeat(share, n, axis=0)
        total = joint.sum(1, keepdims=True)
        if step == _STEPS - 1:
            break
        joint /= total
        share[some] = np.add.reduceat(joint, starts, axis=0) / n[some, None]
    fit = np.zeros(len(n))
    fit[some] = np.add.reduceat(np.log(total[:, 0]) + scale, starts)
    return share, fit


def infer_mixture(texts: pa.Array, profiles: np.ndarray) -> np.ndarray:
    """Language proportions of each text; all zero for a text without a letter byte."""
    block, bucket = _trigrams(texts)
    first, n = block.first, block.counts()
    proportions = np.zeros((len(texts), profiles.shape[1]), np.float32)
    if not len(block):
        return proportions
    words = np.add.reduceat(profiles[bucket], block.starts, axis=0)
    scale = words.max(1)
    likelihood = np.maximum(np.exp(words - scale[:, None]), np.float32(1e-12))
    everything = np.ones((len(texts), profiles.shape[1]), np.float32)
    share, _ = _mixture(likelihood, scale, first, everything)
    order = np.argsort(-share, axis=1, kind="stable")
    rank = np.argsort(order, axis=1, kind="stable")
    best = np.full(len(texts), np.inf)
    for size in range(1, profiles.shape[1] + 1):
        chosen, fit = _mixture(likelihood, scale, first, (rank < size).astype(np.float32))
        cost = (size - 1) * np.log(np.maximum(n, 2)) - 2 * fit
        better = cost < best
        if not better[n > 0].any():
            break
        best[better] = cost[better]
        proportions[better] = chosen[better]
    proportions[n == 0] = 0
    return proportions


def identify_languages(
    docs: DataFrame,
    labelled: DataFrame,
    text: str = "text",
    lang: str = "lang",
    key: str = "doc_id",
    max_rows_per_language: int = 5_000,
) -> DataFrame:
    """``docs`` with ``lang_pred``, its ``score`` and all ``languages`` of each whole text.

    ``labelled`` holds the rows to learn from; at most about
    ``max_rows_per_language`` of each language are used.  ``languages`` lists the
    languages that the text needs with their shares, the largest first, and
    ``score`` is the share of ``lang_pred``.  A null text or one without a letter
    gets ``und``, no languages and score 0, and so do all without rows to learn
    from.  New columns replace columns of the same names.
    """
    names, profiles = train_profiles(sample_per_class(labelled, lang, key, max_rows_per_language), text, lang)
    fields = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"
    if not names:
        plain = docs.select(*[docs[f"`{c}`"] for c in docs.columns if c.lower() not in ("lang_pred", "score", "languages")])
        nothing = F.array().cast("array<struct<lang: string, share: double>>")
        return plain.withColumns({"lang_pred": F.lit("und"), "score": F.lit(0.0), "languages": nothing})
    shared = docs.sparkSession.sparkContext.broadcast((np.array(names, object), profiles))

    def prepare():
        names, profiles = shared.value

        def predict(texts: pa.Array) -> list[pa.Array]:
            share = infer_mixture(texts, profiles).astype(float)
            ascii_letters = pc.match_substring_regex(texts, "[A-Za-z]").fill_null(False)
            for row in np.flatnonzero(~ascii_letters.to_numpy(zero_copy_only=False)):
                if not any(map(str.isalpha, texts[row].as_py() or "")):
                    share[row] = 0
            order = np.argsort(-share, axis=1, kind="stable")
            top = order[:, 0]
            score = np.clip(share[np.arange(len(top)), top], 0, 1)
            rows, places = np.nonzero(np.take_along_axis(share, order, 1) > 0)
            found = order[rows, places]
            parts = pa.StructArray.from_arrays(
                [pa.array(names[found], pa.string()), pa.array(share[rows, found])], ["lang", "share"]
            )
            ends = np.concatenate([[0], np.cumsum(np.bincount(rows, minlength=len(top)))])
            return [
                pa.array(np.where(score > 0, names[top], "und"), pa.string()),
                pa.array(score),
                pa.ListArray.from_arrays(pa.array(ends, pa.int32()), parts),
            ]

        return predict

    return with_text_columns(docs, text, fields, prepare, slice_bytes=max(1 << 16, (8 << 20) // len(names)))
