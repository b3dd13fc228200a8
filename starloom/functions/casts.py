"""Strict text-to-type parsing of export values.

Spark's own casts trim white space and accept forms such as '1e3' for
decimals, which the warehouse must reject. Each parser therefore pairs a
pattern test with ``try_cast``: a value is valid when it matches the pattern
and the cast succeeds (fits 32 bits, fits the decimal precision after
rounding half away from zero, or names a real calendar date).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from starloom.functions.text import is_blank

# \z, as $ would also match before a final line break.
INTEGER_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
DATE_FORMAT = "M/d/yyyy"


def _col(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_int(col: str | Column) -> Column:
    """32-bit integer, or NULL when blank or malformed."""
    c = _col(col)
    return F.when(c.rlike(INTEGER_PATTERN), c.try_cast("int"))


def parse_decimal(col: str | Column, precision: int, scale: int) -> Column:
    """decimal(precision, scale) rounded half away from zero, or NULL."""
    c = _col(col)
    return F.when(c.rlike(DECIMAL_PATTERN), c.try_cast(f"decimal({precision},{scale})"))


def parse_date(col: str | Column) -> Column:
    """Month/day/year date with optional zero padding, or NULL."""
    c = _col(col)
    return F.when(c.rlike(DATE_PATTERN), F.try_to_date(c, DATE_FORMAT))


def _bad(col: str | Column, parsed: Column) -> Column:
    c = _col(col)
    return ~is_blank(c) & parsed.isNull()


def bad_int(col: str | Column) -> Column:
    """True for a value that is not blank yet is no 32-bit integer."""
    return _bad(col, parse_int(col))


def bad_decimal(col: str | Column, precision: int, scale: int) -> Column:
    """True for a value that is not blank yet does not fit decimal(p, s)."""
    return _bad(col, parse_decimal(col, precision, scale))


def bad_date(col: str | Column) -> Column:
    """True for a value that is not blank yet is no real month/day/year date."""
    return _bad(col, parse_date(col))
