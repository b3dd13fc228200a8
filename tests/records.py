"""Builders of small export record sets for tests.

Every column not given holds one valid value, the same in all rows, so a test
states only what it is about. All names and values are made up.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from starloom.schema import EXPORT_COLUMNS

DEFAULTS = {
    "id": "1",
    "customer_first_name": "Ann",
    "customer_last_name": "Lee",
    "customer_age": "30",
    "customer_email": "ann@example.test",
    "customer_country": "Chile",
    "customer_postal_code": "12345",
    "customer_pet_type": "cat",
    "customer_pet_name": "Tom",
    "customer_pet_breed": "tabby",
    "seller_first_name": "Sam",
    "seller_last_name": "Roe",
    "seller_email": "sam@example.test",
    "seller_country": "Peru",
    "seller_postal_code": "54321",
    "product_name": "Ball",
    "product_category": "Toy",
    "product_price": "10.00",
    "product_quantity": "5",
    "sale_date": "1/3/2021",
    "sale_customer_id": "1",
    "sale_seller_id": "1",
    "sale_product_id": "1",
    "sale_quantity": "1",
    "sale_total_price": "10.00",
    "store_name": "Main",
    "store_location": "1 Road",
    "store_city": "Lima",
    "store_state": "LI",
    "store_country": "Peru",
    "store_phone": "555-1",
    "store_email": "main@example.test",
    "pet_category": "Cats",
    "product_weight": "1.50",
    "product_color": "Red",
    "product_size": "Small",
    "product_brand": "Acme",
    "product_material": "Rubber",
    "product_description": "A ball",
    "product_rating": "4.0",
    "product_reviews": "10",
    "product_release_date": "1/1/2020",
    "product_expiry_date": "12/31/2030",
    "supplier_name": "Supply Co",
    "supplier_contact": "Kim",
    "supplier_email": "kim@example.test",
    "supplier_phone": "555-2",
    "supplier_address": "2 Road",
    "supplier_city": "Lima",
    "supplier_country": "Peru",
}

SCHEMA = T.StructType(
    [T.StructField("file_name", T.StringType()), T.StructField("record_no", T.IntegerType())]
    + [T.StructField(c, T.StringType()) for c in EXPORT_COLUMNS]
)

_MISSING = object()


def records(spark: SparkSession, rows: list[dict]) -> DataFrame:
    """Export records; each dict needs file_name and record_no and may override columns.

    A value of None in a dict is a NULL field.
    """
    out = []
    for r in rows:
        values = [r["file_name"], r["record_no"]]
        for c in EXPORT_COLUMNS:
            v = r.get(c, _MISSING)
            values.append(DEFAULTS[c] if v is _MISSING else v)
        out.append(tuple(values))
    return spark.createDataFrame(out, SCHEMA)
