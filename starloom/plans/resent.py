"""Finding export files that were sent again under another name.

A file's fingerprint adds up the hashes of its records, so it needs no order and
is summed where the records are read. Only files with equal fingerprints are
compared record by record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import is_csv_name
from starloom.operators.staging import Staging
from starloom.schema import EXPORT_COLUMNS


def file_fingerprints(records: DataFrame) -> DataFrame:
    """One row per file: file_name, record_count and its fingerprint.

    The hash of a record takes in which fields are NULL, so NULL and '' differ.
    """
    nulls = F.concat(*[F.when(F.col(c).isNull(), "0").otherwise("1") for c in EXPORT_COLUMNS])
    row = F.xxhash64("record_no", nulls, *EXPORT_COLUMNS)
    return records.groupBy("file_name").agg(
        F.count("*").alias("record_count"),
        F.struct(F.sum(row.cast("decimal(20,0)")).alias("total"), F.bit_xor(row).alias("parity")).alias("fingerprint"),
    )


def resent_files(records: DataFrame, files: DataFrame, staging: Staging) -> DataFrame:
    """CSV files whose records all equal those of a file received before: source_file, original_file, record_count.

    Two files are copies if they have the same record numbers and equal values in
    all 50 columns at each; NULL equals NULL but not ''. The original is the copy
    received first, ties going to the lower name; a file that the listing lacks
    counts as received last. Files without records are absent.
    """
    rows = records.where(is_csv_name("file_name"))
    known = files.groupBy("file_name").agg(F.min("received_at").alias("received_at"))
    prints = staging.stage(file_fingerprints(rows).join(known, "file_name", "left"), "fingerprints")
    same = ["record_count", "fingerprint"]
    waiting = staging.stage(prints.join(prints.groupBy(same).count().where("count > 1").select(same), same), "alike")
    arrival = F.struct(F.col("received_at").isNull().alias("unlisted"), "received_at", "file_name")
    found = None
    # One pass finds all copies unless different files share a fingerprint, which chance all but rules out.
    while not waiting.isEmpty():
        first = waiting.groupBy(same).agg(F.min(arrival)["file_name"].alias("original_file"))
        later = waiting.join(first, same).where("file_name <> original_file")
        value = F.struct(*EXPORT_COLUMNS)
        own = rows.join(later.select("file_name", "original_file"), "file_name").select("file_name", "original_file", "record_no", value.alias("own"))
        original = rows.join(first.select(F.col("original_file").alias("file_name")), "file_name").select(
            F.col("file_name").alias("original_file"), "record_no", value.alias("theirs")
        )
        differing = own.distinct().join(original.distinct(), ["original_file", "record_no"], "left").where(~F.col("own").eqNullSafe(F.col("theirs")))
        compared = staging.stage(later.join(differing.select("file_name", F.lit(True).alias("differs")).distinct(), "file_name", "left"), "compared")
        copies = compared.where("differs is null").select(F.col("file_name").alias("source_file"), "original_file", "record_count")
        found = copies if found is None else found.union(copies)
        waiting = compared.where("differs").select(waiting.columns)
    return found if found is not None else waiting.select(F.col("file_name").alias("source_file"), F.col("file_name").alias("original_file"), "record_count")
