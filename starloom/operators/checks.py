"""Counters shared by the quality report and the schema validation jobs.

Each returns a one-row or small DataFrame; none collects data to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def repeated_key_count(df: DataFrame, keys: Sequence[str], skip_null: bool = False) -> DataFrame:
    """One row, ``n``: the number of distinct key values held by more than one row.

    With ``skip_null`` rows having a NULL in any key column are ignored.
    The grouped count runs partially before the shuffle, so hot keys are
    combined map-side.
    """
    if skip_null:
        cond = None
        for k in keys:
            c = F.col(k).isNotNull()
            cond = c if cond is None else cond & c
        df = df.where(cond)
    repeated = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("c")).where(F.col("c") > 1)
    return repeated.agg(F.count(F.lit(1)).alias("n"))


def orphan_count(child: DataFrame, parent: DataFrame, key: str, null_is_orphan: bool = True) -> DataFrame:
    """One row, ``n``: child rows whose ``key`` equals no parent ``key``.

    A left anti join: a child row counts once however often the parent
    repeats its key. A NULL child key matches nothing and so counts as an
    orphan unless ``null_is_orphan`` is false. The parent side is reduced to
    its distinct keys first.
    """
    c = child.select(key)
    if not null_is_orphan:
        c = c.where(F.col(key).isNotNull())
    parents = parent.select(key).where(F.col(key).isNotNull()).distinct()
    return c.join(parents, key, "left_anti").agg(F.count(F.lit(1)).alias("n"))


def check_row(name: str, counted: DataFrame, label: str) -> DataFrame:
    """Turn a one-row count ``n`` into (check_name, status, details).

    PASS when the count is 0; details read '<label>=<n>' in plain digits.
    """
    n = F.col("n")
    return counted.select(
        F.lit(name).alias("check_name"),
        F.when(n == 0, F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"),
        F.format_string(f"{label}=%d", n).alias("details"),
    )


def count_if_all(df: DataFrame, conditions: Sequence[tuple[str, Column]]) -> DataFrame:
    """One row with a column per named condition, counting the rows where it holds."""
    return df.agg(*[F.count_if(cond).cast("long").alias(name) for name, cond in conditions])


def unpivot_counts(
    counts: DataFrame, labels: Sequence[tuple[str, ...]], label_names: Sequence[str], value_name: str
) -> DataFrame:
    """Turn a one-row DataFrame of counts into one row per count.

    ``labels[i]`` gives the label values for the i-th column of ``counts``.
    """
    structs = [
        F.struct(
            *[F.lit(v).alias(n) for n, v in zip(label_names, lab)],
            F.col(col).cast("long").alias(value_name),
        )
        for col, lab in zip(counts.columns, labels)
    ]
    return counts.select(F.explode(F.array(*structs)).alias("r")).select("r.*")


class LoadRejected(RuntimeError):
    """A load broke a rule of the warehouse schema; nothing was written."""

    def __init__(self, load: str, violations: dict[str, int]):
        self.load = load
        self.violations = violations
        detail = ", ".join(f"{k}={v}" for k, v in violations.items())
        super().__init__(f"{load} rejected: {detail}")


def require_none(df: DataFrame, conditions: Sequence[tuple[str, Column]], load: str) -> None:
    """Raise ``LoadRejected`` when any named condition holds on some row.

    One aggregate job; only the one-row counts reach the driver.
    """
    if not conditions:
        return
    counts = count_if_all(df, conditions).first().asDict()
    bad = {k: int(v) for k, v in counts.items() if v}
    if bad:
        raise LoadRejected(load, bad)
