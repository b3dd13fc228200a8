"""Every version of a customer's details, and the sales of its time.

Exports repeat a customer's details on each sale, so a change shows as a sale date
from which other details hold. All records are first reduced to one row per customer
and sale date, where they are read; versions are then found among those days, and each
sale meets its version by an equi-join on its own date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starloom.functions.casts import bad_date, bad_decimal, bad_int, parse_date, parse_decimal, parse_int
from starloom.functions.text import not_blank
from starloom.operators.checks import LoadRejected
from starloom.operators.staging import Staging
from starloom.plans.dimensions import CUSTOMER_ATTRIBUTES

CUSTOMER = ("source_file", "source_customer_id")
_PRICE = ("sale_total_price", 12, 2)


def _rules() -> dict[str, Column]:
    """What makes a record's values invalid."""
    return {
        "bad_customer_id": bad_int("sale_customer_id"),
        "bad_sale_date": bad_date("sale_date"),
        "bad_customer_age": bad_int("customer_age"),
        "bad_sale_id": bad_int("id"),
        "bad_sale_total": bad_decimal(*_PRICE),
    }


def _dated(raw: DataFrame) -> DataFrame:
    """Records that name a customer and a date, with both typed."""
    return raw.where(not_blank("sale_customer_id") & not_blank("sale_date")).withColumns(
        {
            "source_customer_id": parse_int("sale_customer_id"),
            "sold_on": parse_date("sale_date"),
            "amount": F.coalesce(parse_decimal(*_PRICE), F.lit(0)).cast("decimal(12,2)"),
        }
    )


def customer_days(raw: DataFrame, staging: Staging) -> DataFrame:
    """One row per customer and sale date: the details that held, sales and amount, and the version's first date.

    The details of a date are those of its last record. Raises ``LoadRejected`` when an
    id, date, age or total is neither blank nor valid.
    """
    attributes = {name: F.col(column) for name, column in CUSTOMER_ATTRIBUTES.items()} | {"age": parse_int("customer_age")}
    details = F.struct(*[column.alias(name) for name, column in attributes.items()])
    is_sale = not_blank("id")
    rules = _rules()
    days = staging.stage(
        _dated(raw)
        .groupBy(*CUSTOMER, "sold_on")
        .agg(
            F.max(F.struct("source_row_number", details.alias("details")))["details"].alias("details"),
            F.count_if(is_sale).alias("sales"),
            F.sum(F.when(is_sale, F.col("amount"))).alias("amount"),
            *[F.count_if(rule).alias(name) for name, rule in rules.items()],
        ),
        "customer-days",
    )
    broken = {name: n for name, n in days.agg(*[F.sum(name).alias(name) for name in rules]).first().asDict().items() if n}
    if broken:
        raise LoadRejected("customer_history", broken)
    by_date = Window.partitionBy(*CUSTOMER).orderBy("sold_on")
    changed = ~F.col("details").eqNullSafe(F.lag("details").over(by_date))
    return (
        days.drop(*rules)
        .withColumn("changed_on", F.when(changed, F.col("sold_on")))
        .withColumn("valid_from", F.max("changed_on").over(by_date))
        .drop("changed_on")
    )


def customer_versions(days: DataFrame) -> DataFrame:
    """One row per version: its details, validity, sales and amount; the last one has no ``valid_to``."""
    versions = days.groupBy(*CUSTOMER, "valid_from").agg(
        F.first("details").alias("details"),
        F.sum("sales").alias("sales_count"),
        F.coalesce(F.sum("amount"), F.lit(0)).cast("decimal(22,2)").alias("total_sales_amount"),
    )
    following = F.lead("valid_from").over(Window.partitionBy(*CUSTOMER).orderBy("valid_from"))
    return versions.select(*CUSTOMER, "valid_from", F.date_sub(following, 1).alias("valid_to"), "details.*", "sales_count", "total_sales_amount")


def linked_sales(raw: DataFrame, days: DataFrame) -> DataFrame:
    """Every dated sale with the first date of the customer version that held then."""
    sales = _dated(raw).where(not_blank("id"))
    sales = sales.select(*CUSTOMER, "sold_on", parse_int("id").alias("source_sale_id"), F.col("amount").alias("sale_total_amount"))
    return sales.join(days.select(*CUSTOMER, "sold_on", "valid_from"), [*CUSTOMER, "sold_on"])


def write_customer_history(raw: DataFrame, root: str) -> dict[str, DataFrame]:
    """Write ``customer_versions`` and ``customer_sales`` to new folders under ``root`` and read them back."""
    staging = Staging(root)
    days = staging.stage(customer_days(raw, staging), "versioned-days")
    return {
        "customer_versions": staging.stage(customer_versions(days), "customer_versions"),
        "customer_sales": staging.stage(linked_sales(raw, days), "customer_sales"),
    }
