"""A six-row export whose warehouse was worked out by hand.

Covers scoped ids ('01' equals '1'), the first row winning with its NULLs,
padded and unpadded dates, a product whose first row lacks a category, a
sale dropped for a blank customer id, rounding of a three-decimal price,
NULL and '' hashing alike, and the report failing only on the row counts.
"""

from __future__ import annotations

from decimal import Decimal

import pytest

from starloom.plans import marts, quality
from starloom.plans.staging import raw_rows
from starloom.plans.warehouse import build_warehouse
from tests.records import records

D = Decimal

ROWS = [
    dict(file_name="a.csv", record_no=1, id="1", sale_customer_id="1", customer_first_name="Ann", sale_seller_id="1",
         sale_product_id="1", sale_date="1/3/2021", product_category="Food", pet_category="Cats",
         product_price="10.00", sale_quantity="2", sale_total_price="25.00", store_state=None),
    dict(file_name="a.csv", record_no=2, id="2", sale_customer_id="01", customer_first_name="Bob", sale_seller_id="1",
         sale_product_id="1", sale_date="01/03/2021", product_category="Toy", pet_category="Dogs",
         product_price="11.005", sale_quantity="1", sale_total_price="5.50", store_state=""),
    dict(file_name="a.csv", record_no=3, id="3", sale_customer_id="2", customer_first_name="Cy", sale_seller_id="2",
         sale_product_id="2", sale_date="2/28/2021", product_category=None, pet_category="Cats",
         product_price="7.00", sale_quantity="3", sale_total_price="30.00", store_state=None),
    dict(file_name="a.csv", record_no=4, id="4", sale_customer_id="2", customer_first_name="Di", sale_seller_id="2",
         sale_product_id="2", sale_date="2/28/2021", product_category="Cage", pet_category="Fish",
         product_price="8.00", sale_quantity="4", sale_total_price="40.00", store_state="TX"),
    dict(file_name="a.csv", record_no=5, id="5", sale_customer_id=None, customer_first_name="Ed", sale_seller_id="2",
         sale_product_id="2", sale_date="3/1/2021", product_category="Cage", pet_category="Fish",
         product_price="8.00", sale_quantity="5", sale_total_price="50.00", store_state="TX"),
    dict(file_name="b.csv", record_no=1, id="1", sale_customer_id="1", customer_first_name="Flo", sale_seller_id="1",
         sale_product_id="1", sale_date="1/4/2021", product_category="Food", pet_category="Cats",
         product_price="9.00", sale_quantity="6", sale_total_price="60.00", store_state=None),
]


@pytest.fixture(scope="module")
def built(spark):
    raw = raw_rows(records(spark, ROWS))
    return raw, build_warehouse(raw)


def test_calendar(built):
    _, wh = built
    got = sorted((r.date_key, r.day_of_week) for r in wh["dim_date"].collect())
    assert got == [(20210103, 7), (20210104, 1), (20210228, 7), (20210301, 1)]


def test_categories(built):
    _, wh = built
    pc = sorted((r.product_category_key, r.category_name) for r in wh["dim_product_category"].collect())
    pet = sorted((r.pet_category_key, r.category_name) for r in wh["dim_pet_category"].collect())
    assert pc == [(1, "Cage"), (2, "Food"), (3, "Toy")]
    assert pet == [(1, "Cats"), (2, "Dogs"), (3, "Fish")]


def test_customers_first_row_wins(built):
    _, wh = built
    got = sorted((r.customer_key, r.source_file, r.source_customer_id, r.first_name) for r in wh["dim_customer"].collect())
    assert got == [(1, "a.csv", 1, "Ann"), (2, "a.csv", 2, "Cy"), (3, "b.csv", 1, "Flo")]


def test_small_dimensions(built):
    _, wh = built
    assert wh["dim_seller"].count() == 3
    assert wh["dim_supplier"].count() == 1
    states = sorted((r.state is None, r.state) for r in wh["dim_store"].collect())
    assert states == [(False, "TX"), (True, None)]


def test_products_need_both_categories(built):
    _, wh = built
    names = {r.product_category_key: r.category_name for r in wh["dim_product_category"].collect()}
    pets = {r.pet_category_key: r.category_name for r in wh["dim_pet_category"].collect()}
    got = sorted(
        (r.product_key, r.source_file, r.source_product_id, names[r.product_category_key], pets[r.pet_category_key], r.price)
        for r in wh["dim_product"].collect()
    )
    assert got == [
        (1, "a.csv", 1, "Food", "Cats", D("10.00")),
        (2, "a.csv", 2, "Cage", "Fish", D("8.00")),
        (3, "b.csv", 1, "Food", "Cats", D("9.00")),
    ]


def test_facts(built):
    _, wh = built
    facts = {(r.source_file, r.source_sale_id): r for r in wh["fact_sales"].collect()}
    assert sorted(facts) == [("a.csv", 1), ("a.csv", 2), ("a.csv", 3), ("a.csv", 4), ("b.csv", 1)]
    assert facts[("a.csv", 2)].unit_price == D("11.01")
    assert facts[("a.csv", 3)].unit_price == D("7.00")
    assert sorted(r.sale_key for r in facts.values()) == [1, 2, 3, 4, 5]


def test_marts(built):
    _, wh = built
    month = [tuple(r) for r in marts.sales_by_month(wh["fact_sales"], wh["dim_date"]).collect()]
    assert month == [(2021, 1, 3, 9, D("90.50")), (2021, 2, 2, 7, D("70.00"))]
    cat = marts.sales_by_category(wh["fact_sales"], wh["dim_product"], wh["dim_product_category"], wh["dim_pet_category"])
    assert [tuple(r) for r in cat.collect()] == [("Cage", "Fish", 2, 7, D("70.00")), ("Food", "Cats", 3, 9, D("90.50"))]


def test_quality_report(built):
    raw, wh = built
    rows = [tuple(r) for r in quality.quality_report(raw, wh).collect()]
    assert len(rows) == 14
    assert [r[0] for r in rows] == sorted(r[0] for r in rows)
    failed = [r for r in rows if r[1] == "FAIL"]
    assert failed == [("raw_to_fact_row_count", "FAIL", "raw=6, fact=5")]
