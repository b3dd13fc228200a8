"""Monthly sales per store, against rows worked out by hand."""

from __future__ import annotations

from decimal import Decimal

from starloom.plans import marts


def test_stores_under_several_keys_are_one_store(spark):
    dates = spark.createDataFrame([(20240105, 2024, 1), (20240201, 2024, 2)], "date_key long, year short, month short")
    stores = spark.createDataFrame(
        [(2, "a", "Later name"), (1, "a", "First name"), (3, "b", None)], "store_key long, store_natural_key string, store_name string"
    )
    sales = [
        (1, 20240105, 2, "10.00"),
        (1, 20240105, 2, "10.00"),
        (2, 20240105, 1, "-1.50"),
        (2, 20240201, None, "4.00"),
        (3, 20240201, 5, "7.25"),
        (None, 20240201, 1, "1.00"),
        (9, 20240201, 1, "1.00"),
        (1, 20991231, 1, "1.00"),
        (1, None, 1, "1.00"),
    ]
    fact = spark.createDataFrame(
        [(s, d, q, Decimal(a)) for s, d, q, a in sales],
        "store_key long, date_key long, sale_quantity int, sale_total_amount decimal(12,2)",
    )
    found = {tuple(r) for r in marts.sales_by_store_month(fact, stores, dates).collect()}
    assert found == {
        ("a", "First name", 2024, 1, 3, 5, Decimal("18.50")),
        ("a", "First name", 2024, 2, 1, None, Decimal("4.00")),
        ("b", None, 2024, 2, 1, 5, Decimal("7.25")),
    }
