"""Plan shape: built-in expressions only, pruned scans, partial aggregation."""

from __future__ import annotations

from starloom.plans import jobs, marts
from starloom.plans.staging import raw_rows
from starloom.plans.dimensions import dim_customer
from starloom.sources.export import export_records, stored_warehouse


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_the_warehouse_plans(spark, sf_small):
    for name in ("built_sales_by_month", "quality_report", "dropped_sales", "csv_scan", "validate_types"):
        plan = _plan(getattr(jobs, name)(spark, sf_small))
        assert "Python" not in plan, name


def test_calendar_reads_only_the_columns_it_needs(spark, sf_small):
    df = jobs.dim_date(spark, sf_small)
    plan = df._jdf.queryExecution().executedPlan().toString()
    schema = plan[plan.index("ReadSchema: struct<") :].split(">", 1)[0]
    assert "sale_date" in schema and "customer_email" not in schema


def test_first_row_wins_aggregates_before_the_shuffle(spark, sf_small):
    plan = _plan(dim_customer(raw_rows(export_records(spark, sf_small))))
    assert "partial_min" in plan


def test_marts_aggregate_facts_before_joining(spark, sf_small):
    wh = stored_warehouse(spark, sf_small)
    plan = _plan(marts.sales_by_month(wh["fact_sales"], wh["dim_date"]))
    assert plan.count("partial_sum") >= 2
