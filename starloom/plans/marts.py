"""Aggregate sales marts over a star schema.

The fact side is aggregated on its join key before it meets a dimension, so
each join sees at most one row per key rather than one per sale, and hot
products or dates are combined map-side by the partial aggregate. Sums of
sums are exact: counts and units are integers and amounts are decimals.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _per_key(fact: DataFrame, *keys: str) -> DataFrame:
    return (
        fact.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.sum("sale_quantity").alias("units"),
            F.sum("sale_total_amount").alias("amount"),
        )
    )


def _totals() -> list:
    return [
        F.sum("n").cast("long").alias("sales_count"),
        F.sum("units").cast("long").alias("units_sold"),
        F.sum("amount").cast("decimal(22,2)").alias("total_sales_amount"),
    ]


def sales_by_month(fact: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Count, units and amount per (year, month) of the sales' calendar rows, in date order.

    Inner join on date_key: facts without a calendar row are left out and a
    calendar date stored twice counts its sales twice. Months without sales
    are absent.
    """
    daily = _per_key(fact, "date_key")
    calendar = dim_date.select("date_key", "year", "month")
    joined = daily.join(calendar, "date_key")
    out = joined.groupBy("year", "month").agg(*_totals())
    return out.select(
        F.col("year").cast("smallint").alias("year"),
        F.col("month").cast("smallint").alias("month"),
        "sales_count",
        "units_sold",
        "total_sales_amount",
    ).orderBy("year", "month")


def sales_by_store_month(fact: DataFrame, dim_store: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Count, units and amount per store and month, for comparing stores over time.

    A store is a natural key; members that repeat it under other surrogate keys
    count as one store, named as its lowest surrogate key is. Sales without a
    stored store or calendar row are left out.
    """
    names = dim_store.groupBy("store_natural_key").agg(F.min_by("store_name", "store_key").alias("store_name"))
    joined = (
        _per_key(fact, "store_key", "date_key")
        .join(dim_date.select("date_key", "year", "month"), "date_key")
        .join(dim_store.select("store_key", "store_natural_key"), "store_key")
    )
    out = joined.groupBy("store_natural_key", "year", "month").agg(*_totals())
    return out.join(names, out["store_natural_key"].eqNullSafe(names["store_natural_key"])).select(
        out["store_natural_key"],
        "store_name",
        F.col("year").cast("smallint").alias("year"),
        F.col("month").cast("smallint").alias("month"),
        "sales_count",
        "units_sold",
        "total_sales_amount",
    )


def sales_by_category(
    fact: DataFrame,
    dim_product: DataFrame,
    dim_product_category: DataFrame,
    dim_pet_category: DataFrame,
) -> DataFrame:
    """Totals per (product category, pet category) name pair of the sold product.

    The names are those of the product's own category keys, not the sale's
    row. Keys with equal names form one group; rows are in binary name order.
    """
    per_product = _per_key(fact, "product_key")
    products = dim_product.select("product_key", "product_category_key", "pet_category_key")
    pc = dim_product_category.select("product_category_key", F.col("category_name").alias("product_category"))
    pet = dim_pet_category.select("pet_category_key", F.col("category_name").alias("pet_category"))
    joined = (
        per_product.join(products, "product_key")
        .join(pc, "product_category_key")
        .join(pet, "pet_category_key")
    )
    out = joined.groupBy("product_category", "pet_category").agg(*_totals())
    return out.orderBy("product_category", "pet_category")


def categories_by_revenue(category_mart: DataFrame) -> DataFrame:
    """All category pairs, highest total sales amount first; ties in no fixed order."""
    return category_mart.orderBy(F.desc("total_sales_amount"))


def top_categories(category_mart: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` pairs with the highest amount, ties broken by both names ascending."""
    return category_mart.orderBy(
        F.desc("total_sales_amount"), F.asc("product_category"), F.asc("pet_category")
    ).limit(k)


def table_row_counts(raw: DataFrame, fact: DataFrame) -> DataFrame:
    """Two labelled counts: the raw table and the fact table; 0 for an empty table."""
    raw_n = raw.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("raw.mock_data").alias("table_name"), "row_count")
    fact_n = fact.agg(F.count(F.lit(1)).alias("row_count")).select(F.lit("dw.fact_sales").alias("table_name"), "row_count")
    return raw_n.unionByName(fact_n)


def rows_per_file(raw: DataFrame) -> DataFrame:
    """Raw rows loaded per source file, in binary file name order."""
    return (
        raw.groupBy("source_file")
        .agg(F.count(F.lit(1)).alias("rows_loaded"))
        .orderBy("source_file")
    )


# Labels of the dimension size report, paired with the dimension each counts.
DIMENSION_LABELS = (
    ("customers", "dim_customer"),
    ("sellers", "dim_seller"),
    ("products", "dim_product"),
    ("stores", "dim_store"),
    ("suppliers", "dim_supplier"),
    ("product_categories", "dim_product_category"),
    ("pet_categories", "dim_pet_category"),
)


def dimension_sizes(dims: dict[str, DataFrame]) -> DataFrame:
    """Seven labelled dimension row counts (the calendar is not listed)."""
    parts = [
        dims[table].agg(F.count(F.lit(1)).alias("count")).select(F.lit(label).alias("object_name"), "count")
        for label, table in DIMENSION_LABELS
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def sales_per_file(raw: DataFrame, fact: DataFrame) -> DataFrame:
    """Per source file of the raw table: its rows, facts, units and amount; 0 without facts."""
    rows = raw.groupBy("source_file").agg(F.count(F.lit(1)).alias("raw_rows"))
    sold = fact.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("fact_rows"),
        F.sum("sale_quantity").alias("units_sold"),
        F.sum("sale_total_amount").cast("decimal(22,2)").alias("total_sales_amount"),
    )
    return rows.join(sold, "source_file", "left").na.fill(0, ["fact_rows", "units_sold"]).withColumn(
        "total_sales_amount", F.coalesce("total_sales_amount", F.lit(0)).cast("decimal(22,2)")
    )
