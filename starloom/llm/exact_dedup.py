"""Exact deduplication of texts that differ at most in white space."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.staging import Scratch, Staging


def without_white_space(text: Column) -> Column:
    """The text without ASCII white space; null becomes empty."""
    text = F.coalesce(text, F.lit(""))
    for c in " \t\n\x0b\f\r":
        text = F.replace(text, F.lit(c), F.lit(""))
    return text


def exact_duplicates(docs: DataFrame) -> DataFrame:
    """Group documents whose texts are equal without white space and choose the one to keep.

    Rows are grouped by the 128-bit hash of their text. Of each group the longest
    original text stays, then the smallest doc_id (a null id comes last). Returns
    one row per document: doc_id, keep_id, group_size, kept and text_sha256.

    Groups are then checked byte by byte: the texts of repeated hashes are
    grouped by their bytes, which each task first does for its own rows, so
    thousands of copies move as one. Should texts share a hash, each gets a group
    of its own.

    Null texts count as empty, and all empty texts are one group. Where whole
    rows are repeated, or an id is, exactly one of the rows has ``kept`` set. An
    empty table gives no rows. Other columns are ignored.
    """
    staging = Staging(Scratch(docs.sparkSession, name="exact-dedup").root)
    bare = docs.select(
        "doc_id",
        F.length(F.coalesce("text", F.lit(""))).alias("n_chars"),
        without_white_space(F.col("text")).alias("bare"),
    )
    rows = staging.stage(
        bare.select(
            "doc_id",
            "n_chars",
            F.unhex(F.md5("bare")).alias("hash"),
            F.unhex(F.sha2("bare", 256)).alias("digest"),
            F.monotonically_increasing_id().alias("row"),
        ),
        "hashes",
    )
    repeated = rows.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash")
    texts = (
        bare.select(F.unhex(F.md5("bare")).alias("hash"), "bare")
        .join(repeated, "hash", "left_semi")
        .groupBy("hash", "bare")
        .count()
        .select("hash", F.unhex(F.sha2("bare", 256)).alias("digest"))
    )
    # Equal in both hashes and yet different bytes would be two rows here.
    compared = texts.groupBy("hash", "digest").agg(F.count("*").alias("texts"))
    order = F.struct((-F.col("n_chars")).alias("a"), F.col("doc_id").isNull().alias("b"), F.col("doc_id").alias("c"), F.col("row").alias("d"))
    groups = (
        rows.groupBy("hash", "digest")
        .agg(F.count("*").alias("group_size"), F.min(order).alias("first"))
        .where("group_size > 1")
        .join(compared, ["hash", "digest"], "left")
        .withColumn("same", F.when(F.col("texts") == 1, True).otherwise(F.raise_error(F.lit("different texts share both hashes")).cast("boolean")))
        .where("same")
        .select("hash", "digest", "group_size", F.col("first.c").alias("keep_id"), F.col("first.d").alias("keep_row"))
    )
    single = F.col("group_size").isNull()
    return rows.join(groups, ["hash", "digest"], "left").select(
        "doc_id",
        F.when(single, F.col("doc_id")).otherwise(F.col("keep_id")).alias("keep_id"),
        F.coalesce("group_size", F.lit(1)).cast("long").alias("group_size"),
        (single | (F.col("row") == F.col("keep_row"))).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
