"""Staging: export records to the raw table (file selection, lineage, blanks).

The raw table has four lineage columns before the 50 export columns:
``raw_row_id`` (global load order: file name in binary order, then record),
``source_file``, ``source_row_number`` (1-based record position in the file)
and ``imported_at`` (one timestamp for the whole run).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.text import blank_to_null, is_csv_name
from starloom.operators.keys import bucketed_keys, id_bucket
from starloom.schema import BLANK_TO_NULL_COLUMNS, EXPORT_COLUMNS, RAW_COLUMNS

# Raw load order: file name in binary code-point order, then record position.
RAW_ORDER: tuple[str, str] = ("source_file", "source_row_number")


def run_timestamp() -> dt.datetime:
    """The moment a run starts, with its zone, so that it holds whatever zone the machine is in."""
    return dt.datetime.now(dt.timezone.utc)


def blank_numeric_to_null(df: DataFrame) -> DataFrame:
    """'' becomes NULL on the eleven numeric export columns only."""
    return blank_to_null(df, BLANK_TO_NULL_COLUMNS)


def raw_rows(records: DataFrame) -> DataFrame:
    """Records of files named '*.csv' (any case), renamed to lineage columns, blanks nulled.

    ``records`` has file_name, record_no and the 50 export columns. The
    result has source_file, source_row_number and the 50 columns, without
    the global ``raw_row_id``; its raw order is ``RAW_ORDER``.
    """
    kept = records.where(is_csv_name("file_name")).select(
        F.col("file_name").alias("source_file"),
        F.col("record_no").cast("int").alias("source_row_number"),
        *EXPORT_COLUMNS,
    )
    return blank_numeric_to_null(kept)


def number_raw_rows(rows: DataFrame, group_col: str | None = None) -> DataFrame:
    """Add ``raw_row_id`` 1..N in (source_file, source_row_number) order.

    With ``group_col`` (a folder) the numbering restarts at 1 in each group.
    Record numbers are bucketed by their high bits, so one very large file
    is numbered by many tasks; where a file's record numbers run without gaps
    or repeats (the usual case) each id is computed in place with no shuffle.
    Repeated copies of a record get consecutive ids.
    """
    groups = [group_col] if group_col else []
    keyed = bucketed_keys(
        rows,
        ["source_row_number"],
        id_bucket("source_row_number"),
        "raw_row_id",
        key_type="long",
        group_cols=[*groups, "source_file"],
        restart_cols=groups,
        positional=True,
    )
    return keyed.df


def stage_raw(records: DataFrame, imported_at: dt.datetime | None = None) -> DataFrame:
    """The raw table from parsed export records, in raw table column order."""
    ts = imported_at or run_timestamp()
    numbered = number_raw_rows(raw_rows(records))
    return numbered.withColumn("imported_at", F.lit(ts).cast("timestamp")).select(*RAW_COLUMNS)
