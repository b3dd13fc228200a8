"""Customer versions against a plain walk through each customer's dates."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict
from decimal import Decimal

import pytest

from starloom.operators.checks import LoadRejected
from starloom.plans.history import write_customer_history
from starloom.plans.staging import raw_rows
from tests.records import records

FIRST = dt.date(2021, 1, 1)


def walk(rows):
    """Versions as (file, customer, from, to, age, pet name, sales, amount)."""
    days = defaultdict(dict)
    for r in sorted(rows, key=lambda r: r["record_no"]):
        if r["file_name"].endswith(".csv") and r["sale_customer_id"] and r["sale_date"]:
            month, day, year = map(int, r["sale_date"].split("/"))
            seen = days[r["file_name"], int(r["sale_customer_id"])].setdefault(dt.date(year, month, day), [None, 0, Decimal(0)])
            seen[0] = (int(r["customer_age"]) if r["customer_age"] else None, r["customer_pet_name"])
            if r["id"]:
                seen[1] += 1
                seen[2] += Decimal(r["sale_total_price"] or 0)
    found = []
    for customer, dates in days.items():
        own = []
        for date, (details, n, amount) in sorted(dates.items()):
            if own and own[-1][4:6] == list(details):
                own[-1][6] += n
                own[-1][7] += amount
            else:
                if own:
                    own[-1][3] = date - dt.timedelta(1)
                own.append([*customer, date, None, *details, n, amount])
        found += map(tuple, own)
    return found


def test_versions_and_their_sales(spark, scratch_dir):
    rng = random.Random(5)
    rows = []
    for n in range(1, 400):
        date = FIRST + dt.timedelta(rng.randrange(40))
        rows.append(
            {
                "file_name": rng.choice(["a.csv", "a.csv", "a.csv", "b.csv", "notes.txt"]),
                "record_no": n,
                "id": rng.choice([str(n), str(n), str(n), ""]),
                # A third of all rows belong to one customer; 007 is the same as 7.
                "sale_customer_id": rng.choice(["7", "007", "1", "2", "3", None, ""]),
                "sale_date": rng.choice([f"{date.month}/{date.day}/{date.year}", f"{date.month:02}/{date.day:02}/{date.year}", ""]),
                "customer_age": rng.choice(["30", "30", "30", "30", "", None]),
                "customer_pet_name": rng.choice(["Tom"] * 6 + ["", None]),
                "sale_total_price": rng.choice(["1.10", "20.05", "", None]),
            }
        )
    tables = write_customer_history(raw_rows(records(spark, rows)), scratch_dir)
    columns = ["source_file", "source_customer_id", "valid_from", "valid_to", "age", "pet_name", "sales_count", "total_sales_amount"]
    versions = [tuple(r) for r in tables["customer_versions"].select(*columns).collect()]
    assert sorted(versions, key=repr) == sorted(walk(rows), key=repr)

    linked = defaultdict(int)
    for r in tables["customer_sales"].collect():
        linked[r.source_file, r.source_customer_id, r.valid_from] += 1
        (version,) = [v for v in versions if v[:2] == (r.source_file, r.source_customer_id) and v[2] <= r.sold_on <= (v[3] or dt.date.max)]
        assert version[2] == r.valid_from
    assert linked == {v[:3]: v[6] for v in versions if v[6]}


def test_values_that_do_not_parse_fail(spark, scratch_dir):
    rows = [{"file_name": "a.csv", "record_no": 1, "sale_date": "2/30/2021"}, {"file_name": "a.csv", "record_no": 2, "customer_age": "x"}]
    with pytest.raises(LoadRejected) as err:
        write_customer_history(raw_rows(records(spark, rows)), scratch_dir)
    assert err.value.violations == {"bad_sale_date": 1, "bad_customer_age": 1}
