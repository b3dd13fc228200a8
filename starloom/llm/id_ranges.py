"""Cutting a table into ranges of ids of about equal size, found from the ids alone."""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def id_ranges(docs: DataFrame, count: int) -> tuple[list[tuple[Any, Any]], bool]:
    """The lowest and highest doc_id of up to ``count`` ranges in ascending order, and whether any id is null.

    Equal ids share a range. No other column is moved, and one row per range
    reaches the driver.
    """
    ids = docs.select("doc_id").repartitionByRange(count, "doc_id")
    found = ids.groupBy(F.spark_partition_id()).agg(
        F.min("doc_id").alias("low"), F.max("doc_id").alias("high"), F.count_if(F.col("doc_id").isNull()).alias("nulls")
    )
    rows = found.collect()
    return sorted((r.low, r.high) for r in rows if r.low is not None), any(r.nulls for r in rows)
