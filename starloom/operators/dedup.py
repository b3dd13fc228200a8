"""First row wins: keep, per business key, the whole earliest row."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_WINNER = "__winner"


def first_per_key(
    df: DataFrame,
    keys: Sequence[str | Column],
    order_col: str,
    attributes: Mapping[str, str | Column],
    extra_aggs: Mapping[str, Column] | None = None,
) -> DataFrame:
    """One row per key, every attribute taken from its row with the lowest ``order_col``.

    ``keys`` are column names or named expressions; ``attributes`` maps output
    names to columns or expressions on the input. NULLs of the winning row are
    kept. ``order_col`` must be unique so that the winner is well defined.
    ``extra_aggs`` are further aggregates over all rows of each key, computed
    in the same pass (for example counters of malformed values).

    Written as ``min(struct(order_col, attributes...))`` grouped by the key:
    the aggregate runs partially before the shuffle, so a key that holds a
    large share of the rows is reduced to one row per map task first instead
    of sending all its rows to one task as a window would.
    """
    key_cols = [F.col(k) if isinstance(k, str) else k for k in keys]
    fields = [F.col(order_col).alias(order_col)] + [
        (F.col(v) if isinstance(v, str) else v).alias(name)
        for name, v in attributes.items()
    ]
    extras = dict(extra_aggs or {})
    grouped = df.groupBy(*key_cols).agg(
        F.min(F.struct(*fields)).alias(_WINNER), *[agg.alias(name) for name, agg in extras.items()]
    )
    key_names = [c for c in grouped.columns if c != _WINNER and c not in extras]
    return grouped.select(
        *key_names,
        F.col(f"{_WINNER}.{order_col}").alias(order_col),
        *[F.col(f"{_WINNER}.{name}").alias(name) for name in attributes],
        *extras,
    )
