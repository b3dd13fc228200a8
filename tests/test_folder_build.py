"""One warehouse per drop folder, built in one pass, equals building each folder alone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from starloom.plans import publish
from starloom.plans.dimensions import Rejections
from starloom.plans.jobs import stage_folder_raw
from starloom.plans.quality import quality_report_per_scope
from starloom.plans.warehouse import build_warehouse
from starloom.sources.export import export_blobs


def _rows(df):
    return sorted(map(tuple, df.collect()), key=lambda r: tuple(map(str, r)))


@pytest.mark.parametrize("scale", ["sf_small", "sf_medium"])
def test_scoped_build_equals_per_folder_builds(spark, request, scratch_dir, scale):
    blobs = export_blobs(spark, request.getfixturevalue(scale))
    rejections = Rejections("folder")
    staged = stage_folder_raw(blobs, rejections=rejections)
    built = publish.build_per_scope(spark, staged, "folder", scratch_dir, rejections)
    folders = sorted(r.folder for r in staged.select("folder").distinct().collect())
    assert folders and not rejections.failed
    for folder in folders:
        alone = build_warehouse(staged.where(F.col("folder") == folder).drop("folder"))
        for name, df in alone.items():
            scoped = built[f"dw.{name}"].where(F.col("folder") == folder).drop("folder")
            assert _rows(scoped.select(*df.columns)) == _rows(df), (folder, name)


def test_failing_folder_is_left_out(spark, scratch_dir):
    # Two made-up folders: one valid file, and one whose record has 49 fields.
    header = "id," + ",".join(f"c{i}" for i in range(49))
    good = header + "\n" + ",".join(["1"] + ["x"] * 49) + "\n"
    bad = header + "\n" + ",".join(["1"] * 49) + "\n"
    blobs = spark.createDataFrame(
        [(1, "ok", "a.csv", good), (2, "broken", "a.csv", bad)],
        "blob_id long, folder string, file_name string, body string",
    )
    rejections = Rejections("folder")
    staged = stage_folder_raw(blobs, rejections=rejections)
    assert list(rejections.failed) == ["broken"]
    assert {r.folder for r in staged.collect()} == {"ok"}


def test_report_counts_within_each_folder(spark):
    # Made-up tables: folder "a" breaks several rules, "b" none, "c" has no rows.
    def table(columns, rows):
        return spark.createDataFrame(rows, "folder string, " + columns)

    links = "source_file string, source_sale_id int, date_key int, customer_key int, seller_key int, product_key int, store_key int"
    wh = {
        "fact_sales": table(links, [("a", "f", 1, 1, 1, 1, 1, 1), ("a", "f", 1, 2, None, 1, 1, 1), ("b", "f", 1, 1, 1, 1, 1, 1)]),
        "dim_date": table("date_key int", [("a", 1), ("b", 1), ("b", 2)]),
        "dim_product_category": table("category_name string", [("a", "x"), ("a", "x"), ("b", "x")]),
        "dim_pet_category": table("category_name string", [("a", "y"), ("a", "y"), ("b", "x")]),
        "dim_customer": table("source_file string, source_customer_id int, customer_key int", [("a", "f", 1, 1), ("b", "f", 1, 1)]),
        "dim_seller": table("source_file string, source_seller_id int, seller_key int", [("a", "f", 1, 1), ("b", "f", 1, 1)]),
        "dim_product": table("source_file string, source_product_id int, product_key int", [("a", "f", 1, 1), ("b", "f", 1, 1)]),
        "dim_store": table("store_natural_key string, store_key int", [("a", "s", 1), ("a", "s", 2), ("b", "s", 1)]),
        "dim_supplier": table("supplier_natural_key string", [("a", "s"), ("b", "s")]),
    }
    raw = table("n int", [("a", 1), ("a", 2), ("a", 3), ("b", 1)])
    scopes = spark.createDataFrame([("a",), ("b",), ("c",)], "folder string")
    report = quality_report_per_scope(raw, wh, scopes, "folder").collect()
    assert len(report) == len({(r.folder, r.check_name) for r in report}) == 3 * 14
    assert {(r.folder, r.check_name): r.details for r in report if r.status == "FAIL"} == {
        ("a", "raw_to_fact_row_count"): "raw=3, fact=2",
        ("a", "fact_business_key_duplicates"): "duplicate_keys=1",
        ("a", "fact_required_links_are_not_null"): "bad_rows=1",
        ("a", "fact_orphan_date_keys"): "orphans=1",
        ("a", "fact_orphan_customer_keys"): "orphans=1",
        ("a", "dim_store_business_key_duplicates"): "duplicate_keys=1",
        ("a", "dim_category_duplicates"): "duplicate_keys=2",
    }
    assert ("c", "raw_to_fact_row_count", "PASS", "raw=0, fact=0") in [tuple(r) for r in report]
