"""Small reports against rows worked out by hand."""

from __future__ import annotations

from decimal import Decimal

from starloom.plans import marts, validation
from starloom.plans.facts import dropped_sales, dropped_sales_by_reason
from starloom.plans.staging import number_raw_rows, raw_rows
from tests.records import records


def test_categories_in_order_of_revenue(spark):
    rows = [("Toy", "Dogs", "5.00"), ("Food", "Cats", "9.00"), ("Toy", "Cats", "5.00"), ("Bed", "Cats", "10.00"), ("Cage", "Birds", "1.00")]
    mart = spark.createDataFrame([(a, b, Decimal(c)) for a, b, c in rows], "product_category string, pet_category string, total_sales_amount decimal(22,2)")
    assert [r.total_sales_amount for r in marts.categories_by_revenue(mart).collect()] == [10, 9, 5, 5, 1]
    top = [(r.product_category, r.pet_category) for r in marts.top_categories(mart, 4).collect()]
    assert top == [("Bed", "Cats"), ("Food", "Cats"), ("Toy", "Cats"), ("Toy", "Dogs")]


def test_row_counts(spark):
    raw = spark.createDataFrame([("b.csv",), ("B.csv",), ("b.csv",), ("a.csv",)], "source_file string")
    assert [tuple(r) for r in marts.rows_per_file(raw).collect()] == [("B.csv", 1), ("a.csv", 1), ("b.csv", 2)]
    assert {tuple(r) for r in marts.table_row_counts(raw, raw.limit(0)).collect()} == {("raw.mock_data", 4), ("dw.fact_sales", 0)}


def test_dropped_sales_have_their_first_reason(spark):
    blanks = [{}, {"id": "", "sale_customer_id": ""}, {"sale_customer_id": None, "sale_product_id": ""}, {"sale_seller_id": ""}, {"sale_product_id": ""}, {"sale_product_id": "2"}]
    rows = records(spark, [{"file_name": "a.csv", "record_no": n, **r} for n, r in enumerate(blanks, 1)])
    products = spark.createDataFrame([("a.csv", 1), ("b.csv", 2)], "source_file string, source_product_id int")
    dropped = dropped_sales(number_raw_rows(raw_rows(rows)), products)
    reasons = {2: "blank_sale_id", 3: "blank_customer_id", 4: "blank_seller_id", 5: "blank_product_id", 6: "product_not_loaded"}
    assert {r.raw_row_id: r.reason for r in dropped.collect()} == reasons
    assert [tuple(r) for r in dropped_sales_by_reason(dropped).collect()] == [("a.csv", reason, 1) for reason in sorted(reasons.values())]


def test_raw_lineage_is_complete_and_unique(spark):
    rows = [(1, "a", 1), (2, "a", 2), (2, "a", 3), (2, None, 4), (40_000, "b", None), (None, "b", 2)]
    raw = spark.createDataFrame(rows, "raw_row_id long, source_file string, source_row_number int").selectExpr("*", "current_timestamp() AS imported_at")
    found = {r.column_name: r.violations for r in validation.validate_raw(raw).collect()}
    assert found == {"raw_row_id": 1, "source_file": 1, "source_row_number": 1, "imported_at": 0, "raw_row_id (repeated)": 2}
    assert {r.violations for r in validation.validate_raw(raw.limit(0)).collect()} == {0}
