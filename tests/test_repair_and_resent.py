"""Repairing a stored warehouse, and files that were sent twice, on rows made up here."""

from __future__ import annotations

import datetime as dt

import pytest

from starloom.operators.staging import Staging
from starloom.plans import repair, resent
from starloom.sources.export import stored_warehouse
from tests.records import records


def rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=str)


@pytest.fixture(scope="module")
def repaired(spark, sf_small, tmp_path_factory):
    stored = stored_warehouse(spark, sf_small)
    return stored, repair.repair_warehouse(stored, str(tmp_path_factory.mktemp("repaired")))


def test_every_stored_sale_stays_or_is_set_aside(repaired):
    stored, done = repaired
    kept, aside = done.tables["fact_sales"], done.set_aside
    assert kept.count() + aside.count() == stored["fact_sales"].count()
    assert {r.reason for r in aside.select("reason").distinct().collect()} >= {"repeated sale", "unknown date"}
    assert {r.status for r in done.audit.collect()} == {"PASS"} and done.audit.count() == 13
    assert done.tables["fact_sales"].columns == stored["fact_sales"].columns


def test_a_second_repair_changes_nothing(repaired, scratch_dir):
    _, done = repaired
    again = repair.repair_warehouse(done.tables, scratch_dir)
    assert again.set_aside.count() == 0
    for name, table in done.tables.items():
        assert rows(table) == rows(again.tables[name]), name


def test_references_move_to_the_member_with_the_lowest_key(spark, sf_small, scratch_dir):
    stored = stored_warehouse(spark, sf_small)
    product = stored["dim_product"].limit(1)
    p = product.first()
    sale = stored["fact_sales"].limit(1).drop("product_key", "date_key", "customer_key", "seller_key", "store_key", "sale_key", "source_sale_id")
    links = spark.createDataFrame(
        [
            (1, 1, 20240101, 5, 1, p.product_key, 1),  # repeats sale 2 of the file under a lower key
            (9, 1, 20240101, 3, 1, p.product_key, 1),
            (2, 2, 20240101, 4, 1, p.product_key, 1),  # customer 4 doesn't exist
            (3, 3, None, 3, 1, p.product_key, 1),
            (4, 4, 20240101, 3, 1, p.product_key, None),
        ],
        "sale_key long, source_sale_id int, date_key long, customer_key long, seller_key long, product_key long, store_key long",
    )

    def one(name: str, key: str, *keys: int):
        members = stored[name].limit(1).drop(key)
        return spark.createDataFrame([(k,) for k in keys], f"{key} long").crossJoin(members).select(stored[name].columns)

    small = stored | {
        "dim_date": one("dim_date", "date_key", 20240101),
        "dim_customer": one("dim_customer", "customer_key", 3, 5),
        "dim_seller": one("dim_seller", "seller_key", 1),
        "dim_store": one("dim_store", "store_key", 1, 8),
        "dim_supplier": one("dim_supplier", "supplier_key", p.supplier_key, p.supplier_key - 1000),
        "dim_product": product,
        "fact_sales": links.crossJoin(sale).select(stored["fact_sales"].columns),
    }
    done = repair.repair_warehouse(small, scratch_dir)
    assert [(r.sale_key, r.customer_key) for r in done.tables["fact_sales"].collect()] == [(1, 3)]
    assert {r.sale_key: r.reason for r in done.set_aside.collect()} == {9: "repeated sale", 2: "unknown customer", 3: "no date", 4: "no store"}
    assert [r.supplier_key for r in done.tables["dim_product"].collect()] == [p.supplier_key - 1000]


def drop(spark):
    def file(name: str, *changes: dict) -> list[dict]:
        return [dict(file_name=name, record_no=n, id=str(n), **change) for n, change in enumerate(changes, 1)]

    return records(
        spark,
        file("first.csv", {}, {"store_state": None}, {"store_state": ""})
        + file("later.csv", {}, {"store_state": None}, {"store_state": ""})
        + file("Unlisted.CSV", {}, {"store_state": None}, {"store_state": ""})
        + file("null for blank.csv", {}, {"store_state": None}, {"store_state": None})
        + file("other order.csv", {"store_state": None}, {}, {"store_state": ""})
        + file("shorter.csv", {}, {"store_state": None})
        + file("copy.txt", {}, {"store_state": None}, {"store_state": ""}),
    ).repartition(5)


def listing(spark):
    day = dt.datetime(2024, 5, 1)
    return spark.createDataFrame([("later.csv", day + dt.timedelta(1)), ("first.csv", day), ("shorter.csv", day)], "file_name string, received_at timestamp")


def test_only_whole_copies_are_found(spark, scratch_dir):
    found = resent.resent_files(drop(spark), listing(spark), Staging(scratch_dir))
    assert rows(found) == [("Unlisted.CSV", "first.csv", 3), ("later.csv", "first.csv", 3)]


def test_files_with_equal_fingerprints_are_still_compared(spark, scratch_dir, monkeypatch):
    whole = resent.file_fingerprints
    monkeypatch.setattr(resent, "file_fingerprints", lambda r: whole(r).selectExpr("file_name", "record_count", "named_struct('same', 1) as fingerprint"))
    found = resent.resent_files(drop(spark), listing(spark), Staging(scratch_dir))
    assert rows(found) == [("Unlisted.CSV", "first.csv", 3), ("later.csv", "first.csv", 3)]


def test_no_copies_among_no_files(spark, scratch_dir):
    assert resent.resent_files(drop(spark).limit(0), listing(spark), Staging(scratch_dir)).count() == 0
