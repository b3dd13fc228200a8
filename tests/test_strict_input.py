"""Input that must load exactly or be refused: odd quotes, lone carriage returns, late files, line ends in numbers."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import functions as F

from starloom.functions.casts import parse_date, parse_decimal, parse_int
from starloom.plans.staging import run_timestamp
from starloom.schema import EXPORT_COLUMNS

HEADER = ",".join(EXPORT_COLUMNS)
REST = ",x" * (len(EXPORT_COLUMNS) - 2)


def test_numbers_and_dates_with_a_line_end_are_malformed(spark):
    df = spark.createDataFrame([("12\n", "1.5\r\n", "1/2/2024\n"), ("12", "1.5", "1/2/2024")], "i string, d string, t string")
    rows = df.select(parse_int("i").isNotNull(), parse_decimal("d", 12, 2).isNotNull(), parse_date("t").isNotNull()).collect()
    assert [tuple(r) for r in rows] == [(False,) * 3, (True,) * 3]


def test_run_timestamp_is_now_in_any_machine_zone(spark, monkeypatch):
    monkeypatch.setenv("TZ", "America/New_York")
    time.tzset()
    try:
        seconds = spark.range(1).select(F.unix_timestamp(F.lit(run_timestamp()))).first()[0]
    finally:
        monkeypatch.undo()
        time.tzset()
    assert abs(seconds - time.time()) < 60
