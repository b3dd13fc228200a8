"""Publishing: full refresh, rejected loads keep the old tables, reruns after a stop."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from starloom.operators.checks import LoadRejected
from starloom.plans import publish
from starloom.plans.staging import raw_rows
from starloom.plans.warehouse import build_warehouse
from starloom.sources.export import export_files, export_records
from tests.records import records

TS = dt.datetime(2024, 1, 1)


class Stop(Exception):
    """Raised by a progress hook to stop a build part way."""


def _counts(spark, done):
    return {r.table_name: r.row_count for r in publish.published_row_counts(spark, done).collect()}


def _tables(spark, done):
    out = {}
    for name, path in done.tables.items():
        df = spark.read.parquet(path)
        cols = [c for c in df.columns if c != "imported_at"]
        out[name] = sorted(map(tuple, df.select(cols).collect()), key=lambda r: tuple(map(str, r)))
    return out


def test_build_publishes_ten_tables_and_views(spark, sf_small, scratch_dir):
    done = publish.build_and_publish(spark, export_records(spark, sf_small), root=scratch_dir, imported_at=TS)
    counts = _counts(spark, done)
    assert list(counts) == [
        "raw.mock_data", "dw.dim_date", "dw.dim_product_category", "dw.dim_pet_category", "dw.dim_customer",
        "dw.dim_seller", "dw.dim_store", "dw.dim_supplier", "dw.dim_product", "dw.fact_sales",
    ]
    assert publish.latest_published(spark, scratch_dir).run_id == done.run_id
    months = spark.sql("SELECT sum(sales_count) AS n FROM mart.sales_by_month").first().n
    assert months == counts["dw.fact_sales"]
    assert spark.table("mart.quality_report").count() == 14


def test_rejected_load_keeps_the_published_run(spark, sf_small, scratch_dir):
    good = publish.build_and_publish(spark, export_records(spark, sf_small), root=scratch_dir, register=False)
    bad = records(spark, [dict(file_name="a.csv", record_no=1, sale_date="")])
    with pytest.raises(LoadRejected):
        publish.build_and_publish(spark, bad, root=scratch_dir, register=False)
    assert publish.latest_published(spark, scratch_dir).run_id == good.run_id


@pytest.mark.parametrize("stop_after", ["dw.dim_customer", "mart.quality_report"])
def test_rerun_after_a_stop_equals_an_uninterrupted_run(spark, sf_small, scratch_dir, stop_after):
    recs = export_records(spark, sf_small)
    clean = publish.build_and_publish(spark, recs, root=os.path.join(scratch_dir, "clean"), register=False)
    root = os.path.join(scratch_dir, "stopped")
    first = publish.build_and_publish(spark, recs, root=root, register=False)

    def hook(name):
        if name == stop_after:
            raise Stop(name)

    with pytest.raises(Stop):
        publish.build_and_publish(spark, recs, root=root, on_stage=hook, register=False)
    assert publish.latest_published(spark, root).run_id == first.run_id
    again = publish.build_and_publish(spark, recs, root=root, register=False)
    assert _tables(spark, again) == _tables(spark, clean)


def test_nightly_cutoff_takes_files_received_by_then(spark, sf_small, scratch_dir):
    recs, files = export_records(spark, sf_small), export_files(spark, sf_small)
    times = sorted(r.received_at for r in files.collect())
    everything = publish.records_received_by(recs, files, times[-1])
    assert everything.count() == recs.count()
    some = publish.records_received_by(recs, files, times[len(times) // 2])
    names = {r.file_name for r in files.where(files.received_at <= times[len(times) // 2]).collect()}
    assert {r.file_name for r in some.select("file_name").distinct().collect()} <= names


def test_readers_resolve_the_latest_published_tables(spark, sf_small, scratch_dir):
    done = publish.build_and_publish(spark, export_records(spark, sf_small), root=scratch_dir, register=False)
    facts = publish.read_published(spark, "dw.fact_sales", root=scratch_dir)
    assert facts.count() == spark.read.parquet(done.tables["dw.fact_sales"]).count()


def test_per_folder_tables_are_replaced_by_a_rerun(spark, scratch_dir):
    first = spark.createDataFrame([("x", 1), ("y", 2)], "folder string, v int")
    publish.publish_per_partition(first, scratch_dir, "folder")
    again = spark.createDataFrame([("x", 3)], "folder string, v int")
    publish.publish_per_partition(again, scratch_dir, "folder")
    assert [r.v for r in publish.current_partition_table(spark, scratch_dir, "x").collect()] == [3]
    assert [r.v for r in publish.current_partition_table(spark, scratch_dir, "y").collect()] == [2]
    assert publish.current_partition_table(spark, scratch_dir, "z") is None


def test_written_tables_equal_a_build_without_staging(spark, sf_small, scratch_dir):
    recs = export_records(spark, sf_small)
    done = publish.build_and_publish(spark, recs, root=scratch_dir, register=False)
    written = _tables(spark, done)
    for name, df in build_warehouse(raw_rows(recs)).items():
        assert written[f"dw.{name}"] == sorted(map(tuple, df.collect()), key=lambda r: tuple(map(str, r))), name


def test_a_raw_table_is_replaced_by_the_next_run(spark, scratch_dir):
    publish.publish_raw(spark, records(spark, [dict(file_name="a.csv", record_no=n) for n in (1, 2)]), scratch_dir)
    again = publish.publish_raw(spark, records(spark, [dict(file_name="b.csv", record_no=1)]), scratch_dir)
    current = publish.read_published(spark, "raw.mock_data", scratch_dir)
    assert [r.source_file for r in again.collect()] == [r.source_file for r in current.collect()] == ["b.csv"]


def test_fact_files_hold_narrow_date_ranges(spark, scratch_dir):
    facts = spark.range(4000).selectExpr("id % 400 as date_key", "id % 7 as customer_key", "id % 11 as product_key")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        publish.by_date(facts).write.parquet(f"{scratch_dir}/facts")
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    files = spark.read.parquet(f"{scratch_dir}/facts").groupBy("_metadata.file_name").agg(F.min("date_key").alias("a"), F.max("date_key").alias("b"))
    ranges = sorted((r.a, r.b) for r in files.collect())
    assert len(ranges) > 4 and all(low[1] <= high[0] for low, high in zip(ranges, ranges[1:]))
