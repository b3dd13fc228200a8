"""Daily loads of new files: the same sales as one full build, stable keys, and days that are refused."""

from __future__ import annotations

import datetime as dt

import pytest

from starloom.operators.checks import LoadRejected
from starloom.plans import incremental, publish
from tests.records import records

DAY = dt.datetime(2024, 3, 1, 9)


def listing(spark, days: dict[str, int]):
    """Files by the number of days after the first of March on which they arrived."""
    return spark.createDataFrame([(name, DAY + dt.timedelta(days=n), None) for name, n in days.items()], "file_name string, received_at timestamp, sender string")


def drop(spark, **changes):
    """Three files made up for the test, with a store, a supplier and categories in common."""
    rows = [
        dict(file_name="b.csv", record_no=1, id="7", product_category="Food", store_name="Harbour"),
        dict(file_name="b.csv", record_no=2, id="8", sale_customer_id="2", customer_first_name="Bo"),
        dict(file_name="a.CSV", record_no=1, id="1", store_name="Harbour", sale_date="2/28/2021"),
        dict(file_name="a.CSV", record_no=2, id="2", sale_product_id="", store_name="Nowhere"),
        dict(file_name="c.csv", record_no=1, id="07", product_category="Food", supplier_name="Other", **changes),
        dict(file_name="c.csv", record_no=2, id="9", sale_customer_id="2", pet_category="Dogs", store_name="Harbour"),
        dict(file_name="notes.txt", record_no=1, id="1"),
        dict(file_name="unlisted.csv", record_no=1, id="1"),
    ]
    return records(spark, rows)


def sales(spark, published) -> list[tuple]:
    return sorted(map(tuple, incremental.described_sales(spark, published).collect()))


def table(spark, published, name: str) -> set[tuple]:
    return set(map(tuple, published.read(spark, name).collect()))


@pytest.fixture(scope="module")
def full(spark, tmp_path_factory):
    listed = drop(spark).where("file_name <> 'unlisted.csv'")
    return publish.build_and_publish(spark, listed, root=str(tmp_path_factory.mktemp("full")), register=False)


@pytest.mark.parametrize("days", [dict(a=0, b=0, c=0), dict(a=0, b=1, c=2), dict(a=4, b=4, c=1)])
def test_days_add_up_to_one_full_build(spark, scratch_dir, full, days):
    files = listing(spark, {"a.CSV": days["a"], "b.csv": days["b"], "c.csv": days["c"], "notes.txt": 0, "empty.csv": 1})
    done = incremental.load_new_files(spark, drop(spark), files, scratch_dir)
    assert sales(spark, done) == sales(spark, full) and len(sales(spark, done)) == 5
    for name, kept in (("dw.dim_store", "store_natural_key"), ("dw.dim_supplier", "supplier_natural_key"), ("dw.dim_date", "date_key"), ("dw.dim_pet_category", "category_name")):
        rows = [r[0] for r in done.read(spark, name).select(kept).collect()]
        assert len(rows) == len(set(rows)) and set(rows) == {r[0] for r in full.read(spark, name).select(kept).collect()}
    assert not publish.constraint_violations({name.removeprefix("dw."): done.read(spark, name) for name in done.tables if name.startswith("dw.")})
    ids = [r[0] for r in done.read(spark, "raw.mock_data").select("raw_row_id").collect()]
    assert sorted(ids) == [1, 2, 3, 4, 5, 6]
    assert {r.source_file: r.records for r in done.read(spark, incremental.LEDGER).collect()} == {"a.CSV": 2, "b.csv": 2, "c.csv": 2, "empty.csv": 0}


def test_later_loads_leave_published_rows_as_they_are(spark, scratch_dir):
    first = incremental.load_new_files(spark, drop(spark), listing(spark, {"a.CSV": 0, "b.csv": 1}), scratch_dir)
    before = {name: table(spark, first, name) for name in first.tables}
    again = incremental.load_new_files(spark, drop(spark), listing(spark, {"a.CSV": 0, "b.csv": 1}), scratch_dir)
    assert again == first
    later = incremental.load_new_files(spark, drop(spark), listing(spark, {"a.CSV": 0, "b.csv": 1, "c.csv": 0}), scratch_dir)
    for name, rows in before.items():
        assert rows <= table(spark, later, name), name
    assert len(table(spark, later, "dw.fact_sales")) == len(before["dw.fact_sales"]) + 2


def test_a_refused_day_adds_nothing_and_earlier_days_stay(spark, scratch_dir):
    files = listing(spark, {"b.csv": 0, "c.csv": 1, "a.CSV": 2})
    with pytest.raises(LoadRejected, match="2024-03-02.*negative_age"):
        incremental.load_new_files(spark, drop(spark, customer_age="-1"), files, scratch_dir)
    kept = publish.latest_published(spark, scratch_dir)
    assert {r[0] for r in sales(spark, kept)} == {"b.csv"} and table(spark, kept, incremental.LEDGER) == {("b.csv", DAY, 2)}
    mended = incremental.load_new_files(spark, drop(spark), files, scratch_dir)
    assert {r[0] for r in sales(spark, mended)} == {"a.CSV", "b.csv", "c.csv"}


def test_a_load_that_stops_part_way_is_not_published(spark, scratch_dir, monkeypatch):
    files = listing(spark, {"a.CSV": 0, "b.csv": 1})

    def stop(*args):
        raise KeyboardInterrupt

    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(publish, "by_date", stop)
        incremental.load_new_files(spark, drop(spark), files, scratch_dir)
    assert publish.latest_published(spark, scratch_dir) is None  # nothing half done
    assert len(sales(spark, incremental.load_new_files(spark, drop(spark), files, scratch_dir))) == 3


def test_files_are_added_to_a_warehouse_built_in_one_go(spark, scratch_dir, full):
    built = publish.build_and_publish(spark, drop(spark).where("file_name in ('a.CSV', 'b.csv')"), root=scratch_dir, register=False)
    files = listing(spark, {"a.CSV": 0, "b.csv": 1, "c.csv": 1})
    done = incremental.load_new_files(spark, drop(spark), files, scratch_dir)
    assert sales(spark, done) == sales(spark, full)
    assert table(spark, built, "dw.dim_store") <= table(spark, done, "dw.dim_store")
    assert incremental.load_new_files(spark, drop(spark), files, scratch_dir) == done


def test_files_without_sales_begin_a_warehouse(spark, scratch_dir):
    done = incremental.load_new_files(spark, drop(spark), listing(spark, {"empty.csv": 0}), scratch_dir)
    assert sales(spark, done) == [] and done.read(spark, incremental.LEDGER).count() == 1
    assert len(sales(spark, incremental.load_new_files(spark, drop(spark), listing(spark, {"empty.csv": 0, "b.csv": 0}), scratch_dir))) == 2
