"""Dense surrogate keys over a global order, at scale and without sampling.

A window with ``orderBy`` and no ``partitionBy`` moves every row into one
task. Instead each row gets a *bucket*: a value that never decreases along
the order, such as ``id >> 18`` for an integer id or the first characters of
a string. Then

1. one aggregate job counts the rows per (group, bucket) and writes the counts
   in key order, range by range; a window within each range gives running
   offsets, and only the totals per range reach the driver;
2. the key of a row is its bucket's offset plus its ``row_number`` within
   the bucket, a window partitioned by (group, bucket).

Buckets bound the work of each window partition (an integer bucket holds at
most 2**18 distinct ids) and spread one huge group, such as a file that holds
a third of all rows, over many tasks. The key is a pure function of the data,
so a lost executor recomputes the same keys and nothing needs to be staged.
Rows tied in the order get distinct keys; for identical copies any
assignment yields the same rows.

The same count job can evaluate extra aggregates (validation counters), so a
load is keyed and checked in one pass.

When the order within a group is one integer column (record numbers, say),
the count job also checks each bucket for contiguous, unique values. In such
a bucket the position of a row is its value minus the bucket's minimum, so
its key is computed in place with no shuffle; only irregular buckets go
through the window. For a raw table whose record numbers run 1..n per file
this keys every row without moving it.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from starloom.operators.staging import Scratch, Staging

INT_MAX = 2**31 - 1

# Integer ids share a bucket when they agree above their low 18 bits.
ID_BUCKET_BITS = 18

# The offset table (one row per bucket, about 100 bytes) is broadcast up to this
# many rows; a larger one is joined by a shuffle.
OFFSET_BROADCAST_ROWS = 1_000_000

_BUCKET = "__bucket"
_OFFSET = "__offset"
_LOW = "__low"
_DENSE = "__dense"
_ROWS = "__n"
_RANGE = "__range"


def id_bucket(col: str | Column) -> Column:
    """Monotone bucket of an integer column: ids that agree above the low 18 bits."""
    c = F.col(col) if isinstance(col, str) else col
    return F.shiftright(c.cast("long"), ID_BUCKET_BITS)


def prefix_bucket(col: str | Column, length: int) -> Column:
    """Monotone bucket of a string column: its first ``length`` characters.

    Binary (code point) order of strings is consistent with the order of
    their prefixes, so the bucket never decreases along the order.
    """
    c = F.col(col) if isinstance(col, str) else col
    return F.substring(c, 1, length)


@dataclass
class Keyed:
    """A keyed DataFrame plus the totals the counting job computed.

    ``scope_totals`` holds the same totals per value of the restart columns.
    """

    df: DataFrame
    rows: int
    totals: dict[str, int] = field(default_factory=dict)
    scope_totals: dict[tuple, dict[str, int]] = field(default_factory=dict)


def bucketed_keys(
    df: DataFrame,
    order_cols: Sequence[str],
    bucket: Column,
    key_col: str,
    key_type: str = "int",
    group_cols: Sequence[str] = (),
    extra_aggs: Mapping[str, Column] | None = None,
    restart_cols: Sequence[str] = (),
    positional: bool = False,
    staging=None,
    unique_order: bool = False,
) -> Keyed:
    """Number the rows 1..N in (group_cols, order_cols) order as ``key_col``.

    ``bucket`` must never decrease along ``order_cols`` within a group.
    ``restart_cols``, a leading part of ``group_cols``, restart the numbering
    at 1 for each of their values (one warehouse per folder, say).
    ``positional`` says that ``order_cols`` is one integer column whose
    contiguous, unique buckets may be keyed in place; ``unique_order`` says
    the values are already unique (grouped members), so only contiguity is
    checked. With ``staging`` (a
    ``starloom.operators.staging.Staging``) the input is written once and
    both the counting job and the keyed result read it back.
    ``extra_aggs`` are evaluated in the counting job and summed over all
    buckets into ``Keyed.totals``. The key column comes first in the result.
    """
    groups = list(group_cols)
    with_bucket = df.withColumn(_BUCKET, bucket)
    if staging is not None:
        with_bucket = staging.stage(with_bucket, key_col)
    extras = dict(extra_aggs or {})
    part_keys, restart = [*groups, _BUCKET], list(restart_cols)
    low, dense = F.lit(None).cast("long"), F.lit(False)
    if positional:
        (order,) = order_cols
        distinct = F.count(order) if unique_order else F.count_distinct(order)
        low = F.min(order).cast("long")
        span = F.max(order).cast("long") - low + 1
        dense = F.coalesce((F.count(F.lit(1)) == distinct) & (distinct == span), F.lit(False))
    counts = with_bucket.groupBy(*part_keys).agg(
        F.count(F.lit(1)).alias(_ROWS), low.alias(_LOW), dense.alias(_DENSE), *[agg.alias(name) for name, agg in extras.items()]
    )
    # Written once, so that every later read sees the same ranges.
    work = staging or Staging(Scratch(df.sparkSession, name="keys").root)
    counts = work.stage(counts.repartitionByRange(*part_keys).withColumn(_RANGE, F.spark_partition_id()), f"{key_col}-buckets")
    ranges = (
        counts.groupBy(_RANGE, *restart)
        .agg(
            F.sum(_ROWS).alias(_ROWS),
            F.count(F.lit(1)).alias("__buckets"),
            F.count_if(_DENSE).alias(_DENSE),
            *[F.sum(name).alias(name) for name in extras],
        )
        .collect()
    )
    bases, running = [], {}
    totals = {name: 0 for name in extras}
    scope_totals: dict[tuple, dict[str, int]] = {}
    for row in sorted(ranges, key=lambda r: r[_RANGE]):
        scope = tuple(row[k] for k in restart)
        bases.append((row[_RANGE], *scope, running.get(scope, 0)))
        running[scope] = running.get(scope, 0) + row[_ROWS]
        per_scope = scope_totals.setdefault(scope, {name: 0 for name in extras})
        for name in extras:
            totals[name] += int(row[name] or 0)
            per_scope[name] += int(row[name] or 0)
    largest = max(running.values(), default=0)
    if key_type == "int" and largest > INT_MAX:
        raise OverflowError(f"{largest} rows do not fit an int key {key_col}; use bigint")
    schema = T.StructType([*counts.select(_RANGE, *restart).schema.fields, T.StructField("__base", T.LongType())])
    before = Window.partitionBy(_RANGE, *restart).orderBy(*part_keys).rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        counts.withColumn("__before", F.coalesce(F.sum(_ROWS).over(before), F.lit(0)))
        .join(df.sparkSession.createDataFrame(bases, schema), [_RANGE, *restart])
        .select(*part_keys, (F.col("__base") + F.col("__before")).alias(_OFFSET), _LOW, _DENSE)
    )
    buckets = sum(r["__buckets"] for r in ranges)
    if buckets <= OFFSET_BROADCAST_ROWS:
        offsets = F.broadcast(offsets)
    joined = with_bucket.join(offsets, part_keys, "inner")
    within = Window.partitionBy(*part_keys).orderBy(*order_cols)
    ranked = (F.col(_OFFSET) + F.row_number().over(within)).cast(key_type).alias(key_col)
    total_rows = sum(running.values())
    dense_buckets = sum(r[_DENSE] for r in ranges)
    if not dense_buckets:
        return Keyed(joined.select(ranked, *df.columns), total_rows, totals, scope_totals)
    (order,) = order_cols
    in_place = (F.col(_OFFSET) + F.col(order).cast("long") - F.col(_LOW) + 1).cast(key_type).alias(key_col)
    keyed = joined.where(F.col(_DENSE)).select(in_place, *df.columns)
    if dense_buckets < buckets:
        keyed = keyed.unionByName(joined.where(~F.col(_DENSE)).select(ranked, *df.columns))
    return Keyed(keyed, total_rows, totals, scope_totals)


def member_keys(
    members: DataFrame,
    id_col: str,
    key_col: str,
    group_cols: Sequence[str],
    extra_aggs: Mapping[str, Column],
    restart_cols: Sequence[str] = (),
    staging=None,
) -> Keyed:
    """Number members, grouped by (group_cols, id_col), 1..N in that order as ``key_col``.

    As ``bucketed_keys``, but only the ids are moved to be numbered. The keys then
    join the members where these were grouped, so wide rows are shuffled once.
    """
    by = [*group_cols, id_col]
    ids = bucketed_keys(
        members.select(*by), [id_col], id_bucket(id_col), key_col, group_cols=group_cols,
        restart_cols=restart_cols, positional=True, staging=staging, unique_order=True,
    )
    # Members whose id is null get no key, but are counted.
    keyed = members.join(ids.df, by, "left").select(key_col, *members.columns)
    if staging is not None:
        keyed = staging.stage(keyed, f"{key_col}-members")
    restart = list(restart_cols)
    counted = keyed.groupBy(*restart).agg(*[F.coalesce(agg, F.lit(0)).cast("long").alias(name) for name, agg in extra_aggs.items()])
    scope_totals = {tuple(r[c] for c in restart): {name: r[name] for name in extra_aggs} for r in counted.collect()}
    totals = {name: sum(t[name] for t in scope_totals.values()) for name in extra_aggs}
    return Keyed(keyed.where(F.col(key_col).isNotNull()), ids.rows, totals, scope_totals)
