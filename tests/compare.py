"""Order-insensitive comparison of Spark results with DuckDB queries."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import os

import duckdb
from pyspark.sql import DataFrame


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every Parquet table of ``folder`` as a view."""
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(folder, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def canon(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return format(v.normalize(), "f") if v == v.to_integral() else format(v, "f").rstrip("0")
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        return round(v, 9)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def spark_rows(df: DataFrame) -> list[tuple]:
    return [tuple(canon(v) for v in r) for r in df.collect()]


def duck_rows(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(canon(v) for v in r) for r in cur.fetchall()]


def assert_same(df: DataFrame, con, sql: str, ignore: tuple[str, ...] = ()) -> None:
    cols, expected = duck_rows(con, sql)
    keep = [c for c in df.columns if c not in ignore]
    assert keep == [c for c in cols if c not in ignore], (df.columns, cols)
    idx = [cols.index(c) for c in keep]
    got = sorted(spark_rows(df.select(*keep)), key=_key)
    exp = sorted([tuple(r[i] for i in idx) for r in expected], key=_key)
    assert len(got) == len(exp), (len(got), len(exp))
    for g, e in zip(got, exp):
        assert g == e, (g, e)
