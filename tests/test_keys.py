"""Dense keys from bucket counts equal a global row_number, whatever the layout."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from starloom.operators.dedup import first_per_key
from starloom.operators.keys import bucketed_keys, id_bucket, prefix_bucket


def _data(n: int, seed: int):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        # One hot group holding about a third of the rows, ids far apart so
        # they spread over several buckets, and a few negative ids.
        group = "hot" if rng.random() < 0.34 else rng.choice(["a", "b", "c", "d"])
        rows.append((group, rng.randint(-5, 3_000_000), rng.random()))
    return rows


@pytest.mark.parametrize("partitions", [1, 3, 17])
def test_keys_equal_global_row_number(spark, partitions):
    df = spark.createDataFrame(_data(3000, partitions), "g string, id long, v double").distinct()
    df = df.repartition(partitions)
    keyed = bucketed_keys(df, ["id", "v"], id_bucket("id"), "k", key_type="long", group_cols=["g"]).df
    expected = df.withColumn("k", F.row_number().over(Window.orderBy("g", "id", "v")))
    assert sorted(map(tuple, keyed.select("k", "g", "id", "v").collect())) == sorted(
        map(tuple, expected.select("k", "g", "id", "v").collect())
    )


def test_keys_restart_per_scope(spark):
    df = spark.createDataFrame([("x", "b"), ("x", "a"), ("y", "c"), ("y", "a")], "s string, name string")
    keyed = bucketed_keys(df, ["name"], prefix_bucket("name", 1), "k", group_cols=["s"], restart_cols=["s"])
    assert sorted(map(tuple, keyed.df.collect())) == [(1, "x", "a"), (1, "y", "a"), (2, "x", "b"), (2, "y", "c")]


def test_copies_get_distinct_consecutive_keys(spark):
    df = spark.createDataFrame([("f", 1), ("f", 1), ("f", 2)], "f string, n int")
    keyed = bucketed_keys(df, ["n"], id_bucket("n"), "k", key_type="long", group_cols=["f"]).df
    assert sorted((r.k, r.n) for r in keyed.collect()) == [(1, 1), (2, 1), (3, 2)]


def test_extra_aggregates_are_totalled(spark):
    df = spark.createDataFrame([(i, i % 3 == 0) for i in range(10)], "id int, bad boolean")
    keyed = bucketed_keys(df, ["id"], id_bucket("id"), "k", extra_aggs={"bad": F.count_if("bad")})
    assert keyed.totals == {"bad": 4} and keyed.rows == 10


def test_first_per_key_keeps_the_whole_earliest_row(spark):
    rows = [("k", 3, "late", "x"), ("k", 1, "early", None), ("j", 2, "only", "y")]
    df = spark.createDataFrame(rows, "key string, ord int, a string, b string")
    got = first_per_key(df, ["key"], "ord", {"a": "a", "b": "b"}).orderBy("key").collect()
    assert [tuple(r) for r in got] == [("j", 2, "only", "y"), ("k", 1, "early", None)]


@pytest.mark.parametrize("gaps", [False, True])
def test_positional_keys_equal_global_row_number(spark, gaps):
    # Contiguous record numbers per file are keyed in place; a gap or a
    # repeated number sends that bucket through the window instead.
    rows = [(f, n) for f in ("a", "b", "hot") for n in range(1, (700_000 if f == "hot" else 50))]
    if gaps:
        rows = [r for r in rows if r[1] != 7] + [("b", 3)]
    df = spark.createDataFrame(rows, "f string, n int")
    keyed = bucketed_keys(df, ["n"], id_bucket("n"), "k", key_type="long", group_cols=["f"], positional=True).df
    got = sorted((r.f, r.n, r.k) for r in keyed.collect())
    ordered = sorted(rows)
    assert [k for _, _, k in got] == list(range(1, len(rows) + 1))
    assert [(f, n) for f, n, _ in got] == ordered
