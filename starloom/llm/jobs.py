"""The operators applied to whole tables of a folder, with production parameters."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.llm import (
    divergence,
    exact_dedup,
    fingerprints,
    html_extraction,
    line_dedup,
    mixing,
    ngram_join,
    packing,
    quality_crf,
    token_files,
    tokens,
    toxicity,
)
from starloom.operators.staging import Scratch


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(doc_id: Column, folds: int) -> Column:
    """A fixed fold for each id, for holding labels out."""
    return F.coalesce(F.pmod(F.crc32(doc_id.cast("string").cast("binary")), F.lit(folds)), F.lit(-1))


def mix_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words each document gives to a mix in which sources weigh 5, 2 and 1."""
    return mixing.mix_sources(_table(spark, folder, "documents"))


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share nine tenths of their three-word shingles."""
    return ngram_join.similar_documents(_table(spark, folder, "documents"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document, learned from two thirds of the labels."""
    docs = _table(spark, folder, "documents")
    held_out = _fold(F.col("doc_id"), 3) == 1
    field = quality_crf.train(docs, _table(spark, folder, "labels").where(~held_out))
    scored = quality_crf.score_quality(docs.select("doc_id", "text"), field)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def document_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints of all documents, and how near they are to an edited copy and to the next document."""
    return fingerprints.compare_with_edits(_table(spark, folder, "documents"))


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document, learned from four fifths of the labels."""
    docs = _table(spark, folder, "documents")
    held_out = _fold(F.col("doc_id"), 5) == 0
    grammar = toxicity.train(docs, _table(spark, folder, "labels").where(~held_out))
    scored = toxicity.score_toxicity(docs.select("doc_id", "text"), grammar)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents to keep of those that are equal but for white space."""
    return exact_dedup.exact_duplicates(_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages, of several lines or one long one, that an earlier document has."""
    return line_dedup.dedup_passages(_table(spark, folder, "documents"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Tokens of every document, and whether they exceed a context of 4096."""
    return tokens.count_tokens(_table(spark, folder, "documents"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """The main text of every web page."""
    pages = _table(spark, folder, "pages")
    return html_extraction.extract_text(pages, html_extraction.train(pages))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into training sequences of 1024 tokens."""
    return packing.pack_documents(_table(spark, folder, "documents"))


def source_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """How the sources of each language differ in their words."""
    return divergence.source_divergence(_table(spark, folder, "documents"))


def token_files_read_back(spark: SparkSession, folder: str) -> DataFrame:
    """Place, size and checksum of every document's token ids, from files written for the corpus."""
    path = f"{Scratch(spark, name='token-ids').root}/ids"
    token_files.write_token_ids(_table(spark, folder, "documents"), path)
    return token_files.token_checksums(token_files.read_token_ids(spark, path))
