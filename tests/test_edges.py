"""One change at a time to a valid export, and what the loads must do with it."""

from __future__ import annotations

from decimal import Decimal

import pytest

from starloom.operators.checks import LoadRejected
from starloom.plans import dimensions as Dm
from starloom.plans import quality
from starloom.plans.staging import raw_rows
from starloom.plans.warehouse import build_warehouse
from tests.records import records


def base(**over) -> dict:
    row = dict(file_name="a.csv", record_no=1)
    row.update(over)
    return row


def build(spark, rows):
    raw = raw_rows(records(spark, rows))
    return raw, build_warehouse(raw)


def test_empty_input_gives_empty_tables_and_passing_report(spark):
    raw, wh = build(spark, [])
    assert all(df.count() == 0 for df in wh.values())
    report = quality.quality_report(raw, wh).collect()
    assert len(report) == 14 and all(r.status == "PASS" for r in report)
    assert [r.details for r in report if r.check_name == "raw_to_fact_row_count"] == ["raw=0, fact=0"]


def test_all_blank_store_has_the_hash_of_six_separators(spark):
    blank = {c: None for c in ("store_name", "store_location", "store_city", "store_state",
                               "store_country", "store_phone", "store_email")}
    blank["store_name"] = ""
    raw = raw_rows(records(spark, [base(**blank)]))
    stores = Dm.dim_store(raw).collect()
    assert [s.store_natural_key for s in stores] == ["5df8f318172fe136b55d0ad06d2d1ada"]


def test_separator_in_values_collides_and_first_row_wins(spark):
    rows = [
        base(record_no=1, id="1", store_name="a|b", store_location="c"),
        base(record_no=2, id="2", store_name="a", store_location="b|c"),
    ]
    raw = raw_rows(records(spark, rows))
    stores = Dm.dim_store(raw).collect()
    assert len(stores) == 1 and stores[0].store_name == "a|b"


@pytest.mark.parametrize("column", ["id", "sale_customer_id", "sale_seller_id", "sale_product_id"])
def test_blank_id_drops_the_sale(spark, column):
    second = {"id": "2", column: ""}
    rows = [base(record_no=1, id="1"), base(record_no=2, **second)]
    raw, wh = build(spark, rows)
    assert wh["fact_sales"].count() == 1
    q1 = quality.raw_to_fact_row_count(raw, wh["fact_sales"]).first()
    assert (q1.status, q1.details) == ("FAIL", "raw=2, fact=1")


def test_product_without_categories_is_not_loaded(spark):
    raw, wh = build(spark, [base(product_category="")])
    assert wh["dim_product"].count() == 0
    assert wh["fact_sales"].count() == 0


def test_blank_price_loads_as_null(spark):
    _, wh = build(spark, [base(product_price="")])
    assert wh["dim_product"].first().price is None
    assert wh["fact_sales"].first().unit_price is None


@pytest.mark.parametrize(
    "change",
    [
        {"sale_date": ""},
        {"sale_quantity": ""},
        {"sale_total_price": None},
        {"sale_quantity": "1.5"},
        {"sale_date": "2/30/2021"},
        {"sale_quantity": "-1"},
        {"sale_total_price": "-3.00"},
    ],
)
def test_bad_kept_sale_rejects_the_load(spark, change):
    with pytest.raises(LoadRejected):
        build(spark, [base(**change)])


def test_repeated_sale_id_in_a_file_rejects_the_load(spark):
    with pytest.raises(LoadRejected, match="repeated_source_sale_id"):
        build(spark, [base(record_no=1, id="7"), base(record_no=2, id="07")])


def test_same_id_in_two_files_is_two_sales(spark):
    _, wh = build(spark, [base(file_name="a.csv", id="7"), base(file_name="b.csv", id="7")])
    assert sorted(r.sale_key for r in wh["fact_sales"].collect()) == [1, 2]


def test_rating_rounds_half_away_from_zero(spark):
    _, wh = build(spark, [base(product_rating="5.04")])
    assert wh["dim_product"].first().rating == Decimal("5.0")
    with pytest.raises(LoadRejected, match="rating_out_of_range"):
        build(spark, [base(product_rating="5.05")])
    with pytest.raises(LoadRejected, match="bad_rating"):
        build(spark, [base(product_rating="100")])


def test_negative_age_matters_only_on_the_winning_row(spark):
    with pytest.raises(LoadRejected, match="negative_age"):
        Dm.dim_customer(raw_rows(records(spark, [base(customer_age="-1")])))
    rows = [base(record_no=1, id="1"), base(record_no=2, id="2", customer_age="-1")]
    got = Dm.dim_customer(raw_rows(records(spark, rows))).collect()
    assert [r.age for r in got] == [30]


def test_malformed_age_on_any_candidate_rejects(spark):
    rows = [base(record_no=1, id="1"), base(record_no=2, id="2", customer_age="3 0")]
    with pytest.raises(LoadRejected, match="bad_customer_age"):
        Dm.dim_customer(raw_rows(records(spark, rows)))


def test_malformed_sale_date_anywhere_rejects_the_calendar(spark):
    rows = [base(record_no=1), base(record_no=2, id="", sale_date="2023-03-07")]
    with pytest.raises(LoadRejected):
        Dm.dim_date(raw_rows(records(spark, rows)))


def test_quoted_empty_and_null_stay_apart_outside_numeric_columns(spark):
    raw = raw_rows(records(spark, [base(customer_first_name="", customer_age="", customer_last_name=None)]))
    row = raw.first()
    assert row.customer_first_name == "" and row.customer_age is None and row.customer_last_name is None


def test_non_csv_files_are_not_staged(spark):
    rows = [base(file_name="U.CSV"), base(file_name="x.csv.bak"), base(file_name="n.txt"), base(file_name="a+b (1).Csv")]
    raw = raw_rows(records(spark, rows))
    assert sorted(r.source_file for r in raw.collect()) == ["U.CSV", "a+b (1).Csv"]
