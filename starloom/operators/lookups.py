"""Key lookups: attach a dimension's surrogate key to rows by an equi-join, or leave out rows without a match."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def lookup_key(
    rows: DataFrame,
    dim: DataFrame,
    on: Sequence[tuple[str | Column, str]],
    key_col: str,
    how: str = "inner",
) -> DataFrame:
    """Add ``key_col`` from ``dim`` where row expressions equal dim columns.

    ``on`` pairs an expression on ``rows`` with a column of ``dim``. With
    ``how='inner'`` rows without a match are dropped, as a star-schema load
    with no unknown member does.

    The dimension is projected to its join columns and key before the join.
    No broadcast is forced: the planner broadcasts a side whose measured size
    is under ``spark.sql.autoBroadcastJoinThreshold`` (adaptive execution
    measures it at run time), and otherwise both sides shuffle on the key,
    with adaptive skew handling splitting the partitions of hot keys.
    """
    names = [f"__lk{i}" for i in range(len(on))]
    side = dim.select(*[F.col(d).alias(n) for (_, d), n in zip(on, names)], F.col(key_col))
    cond = None
    for (expr, _), n in zip(on, names):
        left = F.col(expr) if isinstance(expr, str) else expr
        c = left == side[n]
        cond = c if cond is None else cond & c
    return rows.join(side, cond, how).drop(*names)


BITS_PER_KEY = 32  # so that about one row in 32 without a match stays


def likely_matches(rows: DataFrame, wanted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``rows`` without most of those whose ``keys`` equal none in ``wanted``; those that do all stay.

    For use before a join that takes few of many wide rows: it would shuffle all of
    them. Here each wanted key is a bit at the place of its hash, and only these bits,
    four bytes a key, are broadcast. ``wanted`` is read twice.
    """
    size = BITS_PER_KEY * max(wanted.count(), 1)
    place = F.pmod(F.xxhash64(*keys), F.lit(size)) + 1
    bucket, position = F.bitmap_bucket_number("__place"), F.bitmap_bit_position("__place")
    bits = wanted.select(place.alias("__place")).groupBy(bucket.alias("__bucket")).agg(F.bitmap_construct_agg(position).alias("__bits"))
    byte = F.conv(F.hex(F.substring("__bits", (F.shiftright(position, 3) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    found = rows.withColumn("__place", place).join(F.broadcast(bits), bucket == F.col("__bucket"))
    return found.where(F.getbit(byte, (position % 8).cast("int")) == 1).select(*rows.columns)
