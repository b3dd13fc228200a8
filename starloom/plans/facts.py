"""The sales fact load and the list of sales it leaves out."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.casts import bad_date, bad_decimal, bad_int, parse_date, parse_decimal, parse_int
from starloom.functions.dates import date_key
from starloom.functions.text import is_blank, not_blank
from starloom.operators.keys import bucketed_keys, id_bucket
from starloom.operators.lookups import lookup_key
from starloom.plans.dimensions import Rejections, reject_if_any, store_natural_key

def resolved_sales(
    raw: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    scope: str | None = None,
) -> DataFrame:
    """Raw sales with a non-blank id joined to their four dimension keys, typed.

    The text of the typed columns is kept for validation.
    """
    sc = [scope] if scope else []
    on_scope = [(c, c) for c in sc]
    sales = raw.where(not_blank("id")).select(
        *sc,
        "source_file",
        "id",
        "sale_date",
        "sale_quantity",
        "product_price",
        "sale_total_price",
        parse_int("sale_customer_id").alias("cust_id"),
        parse_int("sale_seller_id").alias("sell_id"),
        parse_int("sale_product_id").alias("prod_id"),
        store_natural_key().alias("store_hash"),
    )
    # Stores come first: they are few, and their long hashes needn't move with the sales after that.
    sales = lookup_key(sales, stores, [*on_scope, ("store_hash", "store_natural_key")], "store_key").drop("store_hash")
    scoped_file = [*on_scope, ("source_file", "source_file")]
    sales = lookup_key(sales, customers, [*scoped_file, ("cust_id", "source_customer_id")], "customer_key")
    sales = lookup_key(sales, sellers, [*scoped_file, ("sell_id", "source_seller_id")], "seller_key")
    sales = lookup_key(sales, products, [*scoped_file, ("prod_id", "source_product_id")], "product_key")
    return sales.select(
        "*",
        parse_int("id").alias("source_sale_id"),
        date_key(parse_date("sale_date")).alias("date_key"),
        parse_int("sale_quantity").alias("qty"),
        parse_decimal("product_price", 12, 2).alias("unit_price"),
        parse_decimal("sale_total_price", 12, 2).alias("sale_total_amount"),
    )


def _fact_rules() -> dict[str, F.Column]:
    def bad(cond: F.Column) -> F.Column:
        return F.count_if(cond).cast("long")

    return {
        "bad_sale_id": bad(bad_int("id")),
        "bad_sale_date": bad(is_blank("sale_date") | bad_date("sale_date")),
        "bad_quantity": bad(is_blank("sale_quantity") | bad_int("sale_quantity")),
        "bad_total": bad(is_blank("sale_total_price") | bad_decimal("sale_total_price", 12, 2)),
        "bad_price": bad(bad_decimal("product_price", 12, 2)),
        "negative_quantity": bad(F.col("qty") < 0),
        "negative_price": bad(F.col("unit_price") < 0),
        "negative_total": bad(F.col("sale_total_amount") < 0),
        "__rows": F.count(F.lit(1)).cast("long"),
        "__distinct_ids": F.count_distinct("source_sale_id").cast("long"),
    }


def _repeats(counters: dict[str, int]) -> dict[str, int]:
    """Replace the row and distinct-id counts by the number of repeated ids."""
    rows = counters.pop("__rows")
    distinct = counters.pop("__distinct_ids")
    counters["repeated_source_sale_id"] = rows - distinct - counters["bad_sale_id"]
    return counters


def fact_sales(
    raw: DataFrame,
    customers: DataFrame,
    sellers: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    scope: str | None = None,
    rejections: Rejections | None = None,
    staging=None,
) -> DataFrame:
    """One fact row per raw sale that resolves its customer, seller, product and store.

    Rows with a blank id, or whose scoped ids find no member, are dropped
    silently; there is no unknown member. ``unit_price`` is the row's own
    price and the total is copied, never recomputed. ``sale_key`` numbers
    the facts by (source_file, source_sale_id).

    Rejects the load when a kept row has a malformed id, a blank or invalid
    date, quantity or total, an invalid price, a negative quantity, price or
    total, or when (source_file, source_sale_id) repeats. All of it is counted
    in the job that counts the key buckets: an id always falls in the same
    bucket, so distinct ids per bucket add up to the distinct keys.
    """
    sc = [scope] if scope else []
    typed = resolved_sales(raw, customers, sellers, products, stores, scope)
    keyed = bucketed_keys(
        typed,
        ["source_sale_id"],
        id_bucket("source_sale_id"),
        "sale_key",
        key_type="long",
        group_cols=[*sc, "source_file"],
        extra_aggs=_fact_rules(),
        restart_cols=sc,
        positional=True,
        staging=staging,
    )
    keyed.totals = _repeats(keyed.totals)
    keyed.scope_totals = {k: _repeats(v) for k, v in keyed.scope_totals.items()}
    facts = reject_if_any(keyed, "fact_sales", rejections)
    return facts.select(
        *sc,
        "sale_key",
        "source_file",
        "source_sale_id",
        "date_key",
        "customer_key",
        "seller_key",
        "product_key",
        "store_key",
        F.col("qty").alias("sale_quantity"),
        "unit_price",
        "sale_total_amount",
    )


def dropped_sales(raw_numbered: DataFrame, products: DataFrame) -> DataFrame:
    """Raw rows the fact load leaves out, with the first reason that applies.

    ``raw_numbered`` carries ``raw_row_id``. Reasons, in order: blank_sale_id,
    blank_customer_id, blank_seller_id, blank_product_id and
    product_not_loaded (no product member for the file and id). Every
    non-blank scoped customer or seller id is a member and every store hash
    is a store, so these reasons cover all dropped rows.
    """
    loaded = products.select(
        F.col("source_file").alias("__pf"),
        F.col("source_product_id").alias("__pid"),
        F.lit(True).alias("__loaded"),
    )
    rows = raw_numbered.select(
        "raw_row_id", "source_file", "source_row_number", "id",
        "sale_customer_id", "sale_seller_id", "sale_product_id",
    )
    joined = rows.join(
        loaded,
        (rows["source_file"] == loaded["__pf"]) & (parse_int(rows["sale_product_id"]) == loaded["__pid"]),
        "left",
    )
    reason = (
        F.when(is_blank("id"), F.lit("blank_sale_id"))
        .when(is_blank("sale_customer_id"), F.lit("blank_customer_id"))
        .when(is_blank("sale_seller_id"), F.lit("blank_seller_id"))
        .when(is_blank("sale_product_id"), F.lit("blank_product_id"))
        .when(F.col("__loaded").isNull(), F.lit("product_not_loaded"))
    )
    return (
        joined.select("raw_row_id", "source_file", "source_row_number", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )


def dropped_sales_by_reason(dropped: DataFrame) -> DataFrame:
    """(source_file, reason, dropped): how many sales each file loses and why.

    A partial aggregate over the dropped rows; ordered by file, then reason.
    """
    return (
        dropped.groupBy("source_file", "reason")
        .agg(F.count(F.lit(1)).alias("dropped"))
        .orderBy("source_file", "reason")
    )
