"""From raw documents to token ids: filter, deduplicate, decontaminate and encode a corpus.

    spark-submit --py-files pomona.zip corpus_pipeline.py TABLES_DIR

``STAGES`` lists the steps in order.  Each takes ``(spark, docs, tables_dir)``; its
result is written as Parquet to the shared scratch folder and read again as the
next step's ``docs``, so a lost executor never repeats more than one step.
"""

from __future__ import annotations

import os
import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pomona.llm.decontamination import find_benchmark_passages
from pomona.llm.lines import remove_shared_lines
from pomona.llm.near_duplicates import group_near_duplicates
from pomona.llm.pieces import decode_pieces, encode_pieces
from pomona.llm.quality import quality_rules
from pomona.session import fresh_path


def _piece_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _other_vocabularies() -> list[str]:
    names = "byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken", "word_bpe_49k.json"
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in names]


def _like(done: DataFrame, docs: DataFrame) -> DataFrame:
    """``done`` with the columns of ``docs``, and the length of texts that may have changed."""
    length = F.coalesce(F.length("text").cast("long"), F.col("n_chars")) if "n_chars" in docs.columns else None
    return done.select(*[length.alias(c) if c == "n_chars" else F.col(f"`{c}`") for c in docs.columns])


def drop_poor_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    judged = quality_rules(docs, _piece_model(), vocabularies=_other_vocabularies())
    return judged.where("kept").select(*[F.col(f"`{c}`") for c in docs.columns])


def drop_shared_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without the blocks of lines of earlier ones; those with nothing else go."""
    done = remove_shared_lines(docs).where("n_removed = 0 OR n_removed < n_lines")
    return _like(done, docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """The first document of each group of near-duplicates.

    Ids may be missing or given twice, so a row is known by its id and a hash of its
    text; of rows that have both in common one stays.
    """
    known = docs.select("*", F.xxhash64("doc_id").alias("__id"), F.xxhash64("text").alias("__text"))
    judged = group_near_duplicates(known.withColumn("__row", F.struct("doc_id", "__id", "__text")), key="__row")
    kept = judged.where("kept").select("__row.__id", "__row.__text").distinct()
    return known.join(kept, ["__id", "__text"], "left_semi").dropDuplicates(["__id", "__text"]).select(*docs.columns)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents without benchmark passages; those with a twentieth of their words in passages go whole."""
    found = find_benchmark_passages(docs, spark.read.parquet(f"{tables_dir}/benchmark.parquet"), cut=True)
    clean = found.where("n_hit = 0 OR 20 * n_hit < n_words")
    return _like(clean.withColumn("text", F.col("clean_text")), docs)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document, and whether they decode to its text again."""
    encoded = decode_pieces(encode_pieces(docs, _piece_model()), _piece_model())
    return encoded.select(
        "doc_id",
        "lang",
        "source",
        "ids",
        F.size("ids").cast("long").alias("n_tokens"),
        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("round_trip"),
    )


STAGES = [
    ("quality rules", drop_poor_texts),
    ("line dedup", drop_shared_lines),
    ("near-duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over the ``documents`` table below ``tables_dir``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_path(spark, name.replace(" ", "-"))
        stage(spark, docs, tables_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs


if __name__ == "__main__":
    print(run(SparkSession.builder.getOrCreate(), sys.argv[1]).count(), "documents encoded")
