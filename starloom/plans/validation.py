"""Schema constraints as validation jobs: not-null, unique, range, foreign key, types.

Parquet tables cannot enforce NOT NULL, keys or CHECK rules, so each rule is
a counter. Every job returns one row per rule, also when nothing breaks it,
and reads each table once: all rules on a table share one aggregate.
Tables are given as a mapping from table name to DataFrame.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.casts import bad_date, bad_decimal, bad_int
from starloom.operators.checks import count_if_all, unpivot_counts
from starloom.schema import DATE_COLUMNS, DECIMAL_COLUMNS, INTEGER_COLUMNS, LINEAGE_COLUMNS

# Business-key and source columns that are required wherever they occur.
_REQUIRED_NAMES = (
    "source_file",
    "source_customer_id",
    "source_seller_id",
    "source_product_id",
    "source_sale_id",
    "store_natural_key",
    "supplier_natural_key",
    "category_name",
)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def required_columns(table: str, columns: list[str]) -> list[str]:
    """Columns a table declares non-null: all of a calendar; keys and business keys elsewhere."""
    if table.endswith("dim_date"):
        return list(columns)
    req = [c for c in columns if c.endswith("_key") or c in _REQUIRED_NAMES]
    if table.endswith("fact_sales"):
        req += [c for c in ("sale_quantity", "sale_total_amount") if c in columns]
    return req


def validate_not_null(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, violations): NULL count of every required column."""
    parts = []
    for name, df in tables.items():
        cols = required_columns(name, df.columns)
        counts = count_if_all(df, [(f"c{i}", F.col(c).isNull()) for i, c in enumerate(cols)])
        parts.append(unpivot_counts(counts, [(name, c) for c in cols], ["table_name", "column_name"], "violations"))
    return _union(parts)


def business_key(table: str, columns: list[str]) -> tuple[str, ...]:
    """The business key of a warehouse table, from its columns."""
    if table.endswith("dim_date"):
        return ("full_date",)
    if "category_name" in columns:
        return ("category_name",)
    for nk in ("store_natural_key", "supplier_natural_key"):
        if nk in columns:
            return (nk,)
    for sid in ("source_customer_id", "source_seller_id", "source_product_id", "source_sale_id"):
        if sid in columns:
            return ("source_file", sid)
    raise ValueError(f"no business key known for {table}")


def _repeated(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    cond = None
    for k in keys:
        c = F.col(k).isNotNull()
        cond = c if cond is None else cond & c
    return (
        df.where(cond)
        .groupBy(*keys)
        .agg(F.count(F.lit(1)).alias("c"))
        .agg(F.count_if(F.col("c") > 1).cast("long").alias("violations"))
    )


def validate_unique(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, key_columns, violations): repeated primary and business keys, NULL keys ignored."""
    parts = []
    for name, df in tables.items():
        for keys in ((df.columns[0],), business_key(name, df.columns)):
            parts.append(
                _repeated(df, keys).select(
                    F.lit(name).alias("table_name"), F.lit(",".join(keys)).alias("key_columns"), "violations"
                )
            )
    return _union(parts)


def validate_raw(raw: DataFrame) -> DataFrame:
    """(column_name, violations): NULLs in the raw table's lineage columns, and rows that repeat a raw_row_id.

    Distinct ids are counted as bits of one bitmap per range of ids, which each task
    fills for its own rows first: no row is moved.
    """
    counts = count_if_all(raw, [(f"c{i}", F.col(c).isNull()) for i, c in enumerate(LINEAGE_COLUMNS)])
    nulls = unpivot_counts(counts, [(c,) for c in LINEAGE_COLUMNS], ["column_name"], "violations")
    ids = raw.where("raw_row_id is not null").groupBy(F.bitmap_bucket_number("raw_row_id"))
    ranges = ids.agg(F.count("*").alias("n"), F.bitmap_count(F.bitmap_construct_agg(F.bitmap_bit_position("raw_row_id"))).alias("ids"))
    repeated = ranges.agg(F.coalesce(F.sum(F.col("n") - F.col("ids")), F.lit(0)).cast("long").alias("violations"))
    return nulls.unionByName(repeated.select(F.lit("raw_row_id (repeated)").alias("column_name"), "violations"))


# Range rules: table suffix -> (column, predicate that a non-NULL value must meet).
RANGE_RULES = {
    "dim_date": (
        ("quarter", lambda c: c.between(1, 4)),
        ("month", lambda c: c.between(1, 12)),
        ("day", lambda c: c.between(1, 31)),
        ("day_of_week", lambda c: c.between(1, 7)),
    ),
    "dim_customer": (("age", lambda c: c >= 0),),
    "dim_product": (
        ("price", lambda c: c >= 0),
        ("stock_quantity", lambda c: c >= 0),
        ("weight", lambda c: c >= 0),
        ("reviews", lambda c: c >= 0),
        ("rating", lambda c: c.between(0, 5)),
    ),
    "fact_sales": (
        ("sale_quantity", lambda c: c >= 0),
        ("unit_price", lambda c: c >= 0),
        ("sale_total_amount", lambda c: c >= 0),
    ),
}


def validate_check(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(table_name, column_name, violations): rows outside each range rule; NULL passes."""
    parts = []
    for name, df in tables.items():
        rules = next((r for suffix, r in RANGE_RULES.items() if name.endswith(suffix)), None)
        if not rules:
            continue
        conds = [(f"c{i}", F.col(col).isNotNull() & ~pred(F.col(col))) for i, (col, pred) in enumerate(rules)]
        counts = count_if_all(df, conds)
        parts.append(
            unpivot_counts(counts, [(name, col) for col, _ in rules], ["table_name", "column_name"], "violations")
        )
    return _union(parts)


# References: (child table suffix, column, parent table suffix); the parent column has the same name.
FOREIGN_KEYS = (
    ("dim_product", "product_category_key", "dim_product_category"),
    ("dim_product", "pet_category_key", "dim_pet_category"),
    ("dim_product", "supplier_key", "dim_supplier"),
    ("fact_sales", "date_key", "dim_date"),
    ("fact_sales", "customer_key", "dim_customer"),
    ("fact_sales", "seller_key", "dim_seller"),
    ("fact_sales", "product_key", "dim_product"),
    ("fact_sales", "store_key", "dim_store"),
)


def _find(tables: Mapping[str, DataFrame], suffix: str) -> str:
    return next(n for n in tables if n.endswith(suffix))


def validate_foreign_key(tables: Mapping[str, DataFrame]) -> DataFrame:
    """(child_table, child_column, parent_table, violations): non-NULL references to no parent row."""
    parts = []
    for child_s, col, parent_s in FOREIGN_KEYS:
        child, parent = _find(tables, child_s), _find(tables, parent_s)
        refs = tables[child].select(col).where(F.col(col).isNotNull())
        keys = tables[parent].select(col).where(F.col(col).isNotNull()).distinct()
        counted = refs.join(keys, col, "left_anti").agg(F.count(F.lit(1)).alias("violations"))
        parts.append(
            counted.select(
                F.lit(child).alias("child_table"),
                F.lit(col).alias("child_column"),
                F.lit(parent).alias("parent_table"),
                "violations",
            )
        )
    return _union(parts)


def type_rules() -> list[tuple[str, F.Column]]:
    """Per typed export column, the test for a value that is not blank yet does not parse."""
    rules = [(c, bad_int(c)) for c in INTEGER_COLUMNS]
    rules += [(c, bad_decimal(c, p, s)) for c, (p, s) in DECIMAL_COLUMNS.items()]
    rules += [(c, bad_date(c)) for c in DATE_COLUMNS]
    return rules


def validate_types(raw: DataFrame) -> DataFrame:
    """(column_name, bad_values) for the fifteen typed export columns, in one pass."""
    rules = type_rules()
    counts = count_if_all(raw, [(f"c{i}", cond) for i, (_, cond) in enumerate(rules)])
    return unpivot_counts(counts, [(c,) for c, _ in rules], ["column_name"], "bad_values")
