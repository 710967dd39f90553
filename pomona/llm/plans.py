"""Named corpus jobs: each is a function of ``(spark, tables_dir)``.

They read ``documents``, ``pages``, ``benchmark``, ``embeddings`` and ``labels`` below
``tables_dir``, apply one operator with its production settings to the whole
table, and reduce the operator's texts, spans and ids to counts and digests that
are easy to compare between runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pomona.llm.decontamination import find_benchmark_passages
from pomona.llm.html import extract_main_text
from pomona.llm.language import identify_languages
from pomona.llm.lines import remove_shared_lines
from pomona.llm.near_duplicates import group_near_duplicates
from pomona.llm.passages import remove_repeated_passages
from pomona.llm.pieces import decode_pieces, encode_pieces
from pomona.llm.quality import quality_rules
from pomona.llm.search import rank_documents
from pomona.llm.toxicity import score_toxicity
from pomona.llm.vectors import group_near_vectors


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def _piece_model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def _other_vocabularies() -> list[str]:
    names = "byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken", "word_bpe_49k.json"
    return [os.path.join(os.environ["TOKENIZER_DIR"], name) for name in names]


def piece_digests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode every document with the SentencePiece vocabulary and decode it again.

    One row per document: the number of ids, a SHA-256 of the ids and one of the
    decoded text.  Equal digests between two runs mean equal token streams.
    """
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    encoded = encode_pieces(docs, _piece_model()).select("doc_id", "ids")
    decoded = decode_pieces(encoded, _piece_model())
    return decoded.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def _remainder(divisor: int):
    """Fixed split of documents into folds, by a checksum of the id."""
    return F.crc32(F.col("doc_id").cast("string")) % divisor


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality counts, tokeniser fertility and the verdict of every document."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    judged = quality_rules(docs, _piece_model(), keep_text=False, vocabularies=_other_vocabularies())
    return judged.select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_tokens", "chars_per_token", "byte_share", "token_entropy", "script",
    )


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from three of four folds of the labelled ones."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = _table(spark, tables_dir, "labels").select("doc_id", "toxic")
    held_out = _remainder(4) == 2
    scored = score_toxicity(docs, labels.where(~held_out))
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of every document, learned from two of three folds of those with a known language."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang")
    held_out = _remainder(3) == 1
    found = identify_languages(docs.select("doc_id", "text"), docs.where(~held_out & F.col("lang").isNotNull()))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "languages")


def contaminated_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document; a document is contaminated from a twentieth of its words on."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_benchmark_passages(docs, _table(spark, tables_dir, "benchmark"))
    return found.select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", "items"), 256).alias("items_sha256"),
        ((F.col("n_hit") > 0) & (20 * F.col("n_hit") >= F.col("n_words"))).alias("contaminated"),
    )


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page."""
    pages = _table(spark, tables_dir, "pages").select("page_id", "url", "html")
    return extract_main_text(pages).select("page_id", "url", "text", "n_chars")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the passages of 35 words or more that occur elsewhere too."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", F.sha2("clean_text", 256).alias("kept_sha256")
    )


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of near-copies of every document, by its sets of two-word shingles."""
    return group_near_duplicates(_table(spark, tables_dir, "documents").select("doc_id", "text"), shingle=2)


def shared_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document without the blocks of lines that an earlier document has, as counts and a digest."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return remove_shared_lines(docs).select("doc_id", "n_lines", "n_removed", F.sha2("text", 256).alias("text_sha256"))


def near_vector_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Links and group of every embedding among all others, by cosine."""
    return group_near_vectors(_table(spark, tables_dir, "embeddings").select("vec_id", "embedding"))


def documents_for_benchmark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 documents that match each benchmark item best."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return rank_documents(docs, _table(spark, tables_dir, "benchmark"), k=20)
