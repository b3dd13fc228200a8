"""Calendar expressions for the date dimension."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(col: str | Column) -> Column:
    return F.col(col) if isinstance(col, str) else col


def date_key(col: str | Column) -> Column:
    """The date as the integer yyyymmdd."""
    d = _col(col)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def iso_weekday(col: str | Column) -> Column:
    """ISO day of week: Monday 1 to Sunday 7 (``weekday`` counts Monday as 0)."""
    return (F.weekday(_col(col)) + 1).cast("smallint")


def calendar_parts(col: str | Column) -> dict[str, Column]:
    """year, quarter, month, day and ISO day_of_week, each as smallint."""
    d = _col(col)
    return {
        "year": F.year(d).cast("smallint"),
        "quarter": F.quarter(d).cast("smallint"),
        "month": F.month(d).cast("smallint"),
        "day": F.dayofmonth(d).cast("smallint"),
        "day_of_week": iso_weekday(d),
    }
