"""Column expressions on export text: blanks, file names and content hashes."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_blank(col: str | Column) -> Column:
    """True when the value is NULL or exactly ''. White space is not blank."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNull() | (c == F.lit(""))


def not_blank(col: str | Column) -> Column:
    """True when the value is neither NULL nor ''.

    Written as a plain comparison so that Catalyst can push it to a Parquet
    scan: ``c != ''`` is NULL, hence false, for a NULL value.
    """
    c = F.col(col) if isinstance(col, str) else col
    return c != F.lit("")


def is_csv_name(col: str | Column) -> Column:
    """True when a file name ends in '.csv' in any letter case."""
    c = F.col(col) if isinstance(col, str) else col
    return F.lower(c).endswith(".csv")


def blank_to_null(df: DataFrame, columns: Iterable[str]) -> DataFrame:
    """Replace '' by NULL on exactly the given columns; everything else is kept."""
    return df.withColumns({c: F.nullif(F.col(c), F.lit("")) for c in columns})


def content_hash(columns: Iterable[str]) -> Column:
    """Lower-case hex MD5 of the fields joined by '|', each NULL read as ''.

    NULL and '' hash alike and the separator is not escaped, so values that
    contain '|' may collide. Nothing is trimmed or case-folded.
    """
    parts = [F.coalesce(F.col(c), F.lit("")) for c in columns]
    return F.md5(F.concat_ws("|", *parts))
