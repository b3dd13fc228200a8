"""Wide rows stay where they are read: what loads shuffle doesn't grow with things that are few."""

from __future__ import annotations

import glob
import os
import tempfile

import pytest

from starloom.llm import ngram_join
from starloom.operators.lookups import likely_matches
from starloom.operators.staging import Staging
from starloom.plans import incremental, jobs, publish
from starloom.plans.dimensions import Rejections, dim_customer
from starloom.plans.staging import raw_rows
from starloom.schema import EXPORT_COLUMNS
from tests.records import records


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_products_are_not_dealt_out_by_category(spark, sf_small):
    assert "hashpartitioning(product_category" not in plan(jobs.dim_product(spark, sf_small))


@pytest.fixture
def no_size_known(spark):
    """Spark broadcasts only what it is told to."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)


def test_a_days_rows_are_not_gathered_to_number_them(spark, no_size_known):
    rows = spark.createDataFrame([("d1", 1), ("d1", 2), ("d2", 1)], f"{incremental.DAY} string, k int")
    sizes = rows.groupBy(incremental.DAY).agg({"k": "max"}).withColumnRenamed("max(k)", "size")
    numbered = incremental._continue_keys(rows, "k", sizes, 10)
    assert "BroadcastHashJoin" in plan(numbered)
    assert sorted(r.k for r in numbered.collect()) == [11, 12, 13]


def test_files_held_as_text_are_parsed_once(spark):
    # A made-up file of one record.
    body = ",".join(EXPORT_COLUMNS) + "\n7" + "," * 49 + "\n"
    blobs = spark.createDataFrame([(1, "f", "a.csv", body)], "blob_id long, folder string, file_name string, body string")
    staged = jobs.stage_folder_raw(blobs)
    assert "regexp_extract_all" not in plan(staged)
    assert [(r.folder, r.raw_row_id, r.id) for r in staged.collect()] == [("f", 1, "7")]


def test_members_are_numbered_without_their_details(spark):
    raw = raw_rows(records(spark, [dict(file_name="a.csv", record_no=n, sale_customer_id=str(9 * n)) for n in (1, 2)]))
    built = dim_customer(raw)
    numbering = [line for line in plan(built).splitlines() if "_we0" in line]
    assert numbering and not any("last_name" in line for line in numbering)
    assert sorted((r.customer_key, r.source_customer_id) for r in built.collect()) == [(1, 9), (2, 18)]


def test_raw_records_are_not_sorted_to_be_written(spark, scratch_dir):
    rows = spark.createDataFrame([("b", 1), ("a", 1)], "source_file string, source_row_number int").coalesce(1)
    assert [r.source_file for r in publish.write_raw(rows, f"{scratch_dir}/raw").collect()] == ["b", "a"]


def test_a_folders_rows_are_written_together(spark, scratch_dir):
    rows = raw_rows(records(spark, [dict(file_name="a.csv", record_no=n, id=str(n)) for n in range(1, 9)]))
    raw = rows.selectExpr("'f' as folder", "*").repartition(4)
    publish.build_per_scope(spark, raw, "folder", scratch_dir, Rejections("folder"))
    assert len(glob.glob(f"{scratch_dir}/runs/*/mock_data/folder=f/*.parquet")) == 1


def test_rows_without_a_match_are_left_out_unmoved(spark, no_size_known):
    rows = spark.sql("select if(id = 7, null, id) as k, id % 3 as v, 'wide' as t from range(20000)")
    wanted = rows.where("k % 100 = 5 or k is null").select("k", "v")
    found = likely_matches(rows, wanted, ["k", "v"])
    assert "hashpartitioning(k" not in plan(found) and found.columns == rows.columns
    kept = {(r.k, r.v) for r in found.collect()}
    assert {(r.k, r.v) for r in wanted.collect()} <= kept and len(kept) < 2000
    assert likely_matches(rows, wanted.limit(0), ["k", "v"]).isEmpty()


def test_texts_in_no_pair_are_not_shuffled(spark, no_size_known, monkeypatch):
    # Made-up texts; only the first two are alike.
    words = " ".join(f"w{n}" for n in range(80))
    docs = spark.createDataFrame([(1, words), (2, words + " end"), (3, "something else")], "doc_id long, text string")
    plans, stage = {}, Staging.stage
    monkeypatch.setattr(Staging, "stage", lambda staging, df, label: plans.setdefault(label, plan(df)) and stage(staging, df, label))
    found = ngram_join.similar_documents(docs).select("doc_id", "component_id").collect()
    assert sorted(map(tuple, found)) == [(1, 1), (2, 1), (3, 3)]
    assert "BroadcastHashJoin" in plans["sets"]
