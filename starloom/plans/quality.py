"""The post-load quality report: fourteen (check_name, status, details) rows.

A check that fails yields a FAIL row and raises nothing. The checks take a
warehouse as a mapping from table name (``dim_date`` ... ``fact_sales``) to
DataFrame, so they run alike on a fresh build or on stored tables.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.operators.checks import check_row, orphan_count, repeated_key_count

# Business keys whose repeats the report counts, per dimension.
BUSINESS_KEYS = {
    "dim_customer": ("source_file", "source_customer_id"),
    "dim_seller": ("source_file", "source_seller_id"),
    "dim_product": ("source_file", "source_product_id"),
    "dim_store": ("store_natural_key",),
    "dim_supplier": ("supplier_natural_key",),
}

# Fact links checked for orphans: (fact column and dimension key, dimension).
FACT_LINKS = (
    ("date_key", "dim_date"),
    ("customer_key", "dim_customer"),
    ("seller_key", "dim_seller"),
    ("product_key", "dim_product"),
    ("store_key", "dim_store"),
)


def raw_to_fact_row_count(raw: DataFrame, fact: DataFrame) -> DataFrame:
    """PASS when the raw and fact tables have equal row counts; details 'raw=N, fact=M'."""
    n = raw.agg(F.count(F.lit(1)).alias("raw_n"))
    m = fact.agg(F.count(F.lit(1)).alias("fact_n"))
    both = n.crossJoin(m)
    return both.select(
        F.lit("raw_to_fact_row_count").alias("check_name"),
        F.when(F.col("raw_n") == F.col("fact_n"), F.lit("PASS")).otherwise(F.lit("FAIL")).alias("status"),
        F.format_string("raw=%d, fact=%d", F.col("raw_n"), F.col("fact_n")).alias("details"),
    )


def fact_business_key_duplicates(fact: DataFrame) -> DataFrame:
    """Distinct (source_file, source_sale_id) values held by more than one fact row."""
    return check_row(
        "fact_business_key_duplicates",
        repeated_key_count(fact, ["source_file", "source_sale_id"]),
        "duplicate_keys",
    )


def fact_required_links_are_not_null(fact: DataFrame) -> DataFrame:
    """Fact rows with at least one of the five dimension keys NULL."""
    any_null = None
    for key, _ in FACT_LINKS:
        c = F.col(key).isNull()
        any_null = c if any_null is None else any_null | c
    counted = fact.agg(F.count_if(any_null).cast("long").alias("n"))
    return check_row("fact_required_links_are_not_null", counted, "bad_rows")


def fact_orphan_keys(fact: DataFrame, dim: DataFrame, key: str, dim_name: str) -> DataFrame:
    """Fact rows whose ``key`` is NULL or found in no row of the dimension."""
    name = f"fact_orphan_{key[:-4]}_keys"
    return check_row(name, orphan_count(fact, dim, key), "orphans")


def dim_business_key_duplicates(dim: DataFrame, dim_name: str) -> DataFrame:
    """Distinct business key values held by more than one dimension row."""
    return check_row(
        f"{dim_name}_business_key_duplicates",
        repeated_key_count(dim, list(BUSINESS_KEYS[dim_name])),
        "duplicate_keys",
    )


def dim_category_duplicates(product_categories: DataFrame, pet_categories: DataFrame) -> DataFrame:
    """Names repeated within either category table, summed; a name in both is fine."""
    a = repeated_key_count(product_categories, ["category_name"]).withColumnRenamed("n", "a")
    b = repeated_key_count(pet_categories, ["category_name"]).withColumnRenamed("n", "b")
    counted = a.crossJoin(b).select((F.col("a") + F.col("b")).alias("n"))
    return check_row("dim_category_duplicates", counted, "duplicate_keys")


def structural_checks(wh: Mapping[str, DataFrame]) -> list[DataFrame]:
    """The thirteen checks that read only warehouse tables."""
    fact = wh["fact_sales"]
    checks = [
        fact_business_key_duplicates(fact),
        fact_required_links_are_not_null(fact),
    ]
    checks += [fact_orphan_keys(fact, wh[dim], key, dim) for key, dim in FACT_LINKS]
    checks += [dim_business_key_duplicates(wh[dim], dim) for dim in BUSINESS_KEYS]
    checks.append(dim_category_duplicates(wh["dim_product_category"], wh["dim_pet_category"]))
    return checks


def _report(checks: list[DataFrame]) -> DataFrame:
    out = checks[0]
    for c in checks[1:]:
        out = out.unionByName(c)
    return out.orderBy("check_name")


def quality_report(raw: DataFrame, wh: Mapping[str, DataFrame]) -> DataFrame:
    """All fourteen checks, ordered by check_name."""
    return _report([raw_to_fact_row_count(raw, wh["fact_sales"])] + structural_checks(wh))


def warehouse_audit(wh: Mapping[str, DataFrame]) -> DataFrame:
    """The thirteen structural checks, ordered by check_name."""
    return _report(structural_checks(wh))


def quality_report_per_scope(raw: DataFrame, wh: Mapping[str, DataFrame], scopes: DataFrame, scope: str) -> DataFrame:
    """All fourteen checks for each value of ``scope`` (a folder, say), within its own rows.

    ``scopes`` lists the values to report, also those without rows.
    """
    fact = wh["fact_sales"]
    n = F.count(F.lit(1)).alias("n")

    def repeats(table: DataFrame, keys: tuple[str, ...]) -> DataFrame:
        return table.groupBy(scope, *keys).agg(n).where(F.col("n") > 1).groupBy(scope).agg(n)

    def orphans(key: str, dim: str) -> DataFrame:
        return fact.select(scope, key).join(wh[dim].select(scope, key).distinct(), [scope, key], "left_anti").groupBy(scope).agg(n)

    unlinked = " or ".join(f"{key} is null" for key, _ in FACT_LINKS)
    counted = [
        ("fact_business_key_duplicates", "duplicate_keys", repeats(fact, ("source_file", "source_sale_id"))),
        ("fact_required_links_are_not_null", "bad_rows", fact.where(unlinked).groupBy(scope).agg(n)),
        ("dim_category_duplicates", "duplicate_keys", repeats(wh["dim_product_category"], ("category_name",))),
        ("dim_category_duplicates", "duplicate_keys", repeats(wh["dim_pet_category"], ("category_name",))),
    ]
    counted += [(f"fact_orphan_{key[:-4]}_keys", "orphans", orphans(key, dim)) for key, dim in FACT_LINKS]
    counted += [(f"{dim}_business_key_duplicates", "duplicate_keys", repeats(wh[dim], keys)) for dim, keys in BUSINESS_KEYS.items()]

    # A zero for every value and check, so that checks without findings have their row.
    zeros = F.array(*[F.struct(F.lit(name).alias("check_name"), F.lit(label).alias("label")) for name, label in {c[:2]: 0 for c in counted}])
    found = scopes.select(scope, F.explode(zeros).alias("check")).select(scope, "check.*", F.lit(0).cast("long").alias("n"))
    for name, label, part in counted:
        found = found.unionByName(part.select(scope, F.lit(name).alias("check_name"), F.lit(label).alias("label"), "n"))
    checks = found.join(scopes, scope, "left_semi").groupBy(scope, "check_name", "label").agg(F.sum("n").alias("n"))
    bad = checks.select(scope, "check_name", (F.col("n") == 0).alias("passed"), F.format_string("%s=%d", "label", "n").alias("details"))

    rows = scopes.select(scope, F.lit(0).alias("r"), F.lit(0).alias("f"))
    rows = rows.unionByName(raw.select(scope, F.lit(1).alias("r"), F.lit(0).alias("f")))
    rows = rows.unionByName(fact.select(scope, F.lit(0).alias("r"), F.lit(1).alias("f")))
    totals = rows.join(scopes, scope, "left_semi").groupBy(scope).agg(F.sum("r").alias("r"), F.sum("f").alias("f"))
    equal = totals.select(
        scope,
        F.lit("raw_to_fact_row_count").alias("check_name"),
        (F.col("r") == F.col("f")).alias("passed"),
        F.format_string("raw=%d, fact=%d", "r", "f").alias("details"),
    )
    status = F.when(F.col("passed"), "PASS").otherwise("FAIL").alias("status")
    return equal.unionByName(bad).select(scope, "check_name", status, "details").orderBy(scope, "check_name")
