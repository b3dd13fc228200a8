"""Dimension loads of the pet-store warehouse.

Every builder takes raw rows (``source_file``, ``source_row_number`` and the
50 export columns, blanks already nulled on the numeric columns) and returns
the dimension in its published column order. Four key families occur:

* calendar: ``date_key`` is computed from the date (yyyymmdd);
* global value: one member per distinct non-blank value, keyed in value order;
* file-scoped id: one member per (source_file, integer id), first raw row wins;
* content hash: one member per MD5 of seven fields across files, first raw row wins.

A builder raises ``LoadRejected``, before anything is written, when a value
it must type does not parse or a member breaks a range rule.

Every builder also takes an optional ``scope`` column (a drop folder, say):
the warehouse is then built for each scope value at once, keys restart at 1
in each, and with a ``Rejections`` collector a scope that breaks a rule is
recorded and left out instead of failing the others.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starloom.functions.casts import bad_date, bad_decimal, bad_int, parse_date, parse_decimal, parse_int
from starloom.functions.dates import calendar_parts, date_key
from starloom.functions.text import content_hash, not_blank
from starloom.operators.checks import LoadRejected, require_none
from starloom.operators.dedup import first_per_key
from starloom.operators.keys import Keyed, bucketed_keys, member_keys, prefix_bucket
from starloom.operators.lookups import lookup_key
from starloom.plans.staging import RAW_ORDER
from starloom.schema import STORE_HASH_COLUMNS, SUPPLIER_HASH_COLUMNS

_ORDER = "__raw_order"

# Bucket widths of the key assignment: content hashes by their first three
# hex digits, category names by their first two characters.
HASH_BUCKET_CHARS = 3
NAME_BUCKET_CHARS = 2


def _raw_order() -> F.Column:
    """Raw load order as one comparable value."""
    return F.struct(*[F.col(c) for c in RAW_ORDER])


@dataclass
class Rejections:
    """Scope values whose loads broke a rule, with the broken counters."""

    scope: str
    failed: dict = field(default_factory=dict)

    def record(self, load: str, per_scope: dict) -> None:
        for value, counters in per_scope.items():
            bad = {f"{load}.{k}": v for k, v in counters.items() if v}
            if bad:
                self.failed.setdefault(value, {}).update(bad)

    def keep(self, df: DataFrame) -> DataFrame:
        """``df`` without the rows of failed scope values."""
        if not self.failed:
            return df
        return df.where(~F.col(self.scope).isin(list(self.failed)))


def _scope_cols(scope: str | None) -> list[str]:
    return [scope] if scope else []


def reject_if_any(keyed: Keyed, load: str, rejections: Rejections | None = None) -> DataFrame:
    """The keyed DataFrame, or ``LoadRejected`` when a counter of its pass is non-zero.

    With ``rejections`` the failing scope values are recorded and their rows
    dropped instead.
    """
    if rejections is not None:
        rejections.record(load, {k[0]: v for k, v in keyed.scope_totals.items()})
        return rejections.keep(keyed.df)
    bad = {k: v for k, v in keyed.totals.items() if v}
    if bad:
        raise LoadRejected(load, bad)
    return keyed.df


def _count_bad(cond: F.Column) -> F.Column:
    return F.count_if(cond).cast("long")


def dim_date(
    raw: DataFrame, scope: str | None = None, rejections: Rejections | None = None, staging=None
) -> DataFrame:
    """Distinct non-blank sale dates with key and calendar parts.

    Only observed dates: no gaps are filled and product dates are not used.
    Distinct texts are found first, so each spelling is parsed once.
    """
    sc = _scope_cols(scope)
    texts = raw.where(not_blank("sale_date")).select(*sc, "sale_date").distinct()
    if rejections is not None and scope:
        bad = texts.groupBy(scope).agg(_count_bad(bad_date("sale_date")).alias("bad_sale_date")).collect()
        rejections.record("dim_date", {r[scope]: {"bad_sale_date": r["bad_sale_date"]} for r in bad})
        texts = rejections.keep(texts)
    else:
        require_none(texts, [("sale_date", bad_date("sale_date"))], "dim_date")
    dates = texts.select(*sc, parse_date("sale_date").alias("full_date")).distinct()
    parts = calendar_parts("full_date")
    return dates.select(
        *sc,
        date_key("full_date").alias("date_key"),
        "full_date",
        *[parts[p].alias(p) for p in ("year", "quarter", "month", "day", "day_of_week")],
    )


def _value_dimension(raw: DataFrame, column: str, key_col: str, scope: str | None, staging=None) -> DataFrame:
    sc = _scope_cols(scope)
    values = raw.where(not_blank(column)).select(*sc, F.col(column).alias("category_name")).distinct()
    keyed = bucketed_keys(
        values,
        ["category_name"],
        prefix_bucket("category_name", NAME_BUCKET_CHARS),
        key_col,
        group_cols=sc,
        restart_cols=sc,
        staging=staging,
    )
    return keyed.df.select(*sc, key_col, "category_name")


def dim_product_category(
    raw: DataFrame, scope: str | None = None, rejections: Rejections | None = None, staging=None
) -> DataFrame:
    """One member per distinct non-blank product_category, keyed in binary name order."""
    return _value_dimension(raw, "product_category", "product_category_key", scope, staging)


def dim_pet_category(
    raw: DataFrame, scope: str | None = None, rejections: Rejections | None = None, staging=None
) -> DataFrame:
    """One member per distinct non-blank pet_category, keyed in binary name order."""
    return _value_dimension(raw, "pet_category", "pet_category_key", scope, staging)


CUSTOMER_ATTRIBUTES = {
    "first_name": "customer_first_name",
    "last_name": "customer_last_name",
    "age": "customer_age",
    "email": "customer_email",
    "country": "customer_country",
    "postal_code": "customer_postal_code",
    "pet_type": "customer_pet_type",
    "pet_name": "customer_pet_name",
    "pet_breed": "customer_pet_breed",
}

SELLER_ATTRIBUTES = {
    "first_name": "seller_first_name",
    "last_name": "seller_last_name",
    "email": "seller_email",
    "country": "seller_country",
    "postal_code": "seller_postal_code",
}


def _scoped_dimension(
    raw: DataFrame,
    id_column: str,
    id_name: str,
    key_col: str,
    attrs: dict,
    candidate_rules: dict[str, F.Column],
    member_rules: dict[str, F.Column],
    load: str,
    scope: str | None = None,
    rejections: Rejections | None = None,
    staging=None,
) -> DataFrame:
    """First raw row per (source_file, integer id), keyed by file then id.

    Malformed candidate values are counted in the deduplicating aggregate and
    member rules in the key-counting job, so the load takes two passes.
    """
    sc = _scope_cols(scope)
    cand = raw.where(not_blank(id_column)).withColumn(_ORDER, _raw_order())
    members = first_per_key(
        cand,
        [*sc, "source_file", parse_int(id_column).alias(id_name)],
        _ORDER,
        attrs,
        extra_aggs={name: _count_bad(rule) for name, rule in candidate_rules.items()},
    ).drop(_ORDER)
    checks = {name: F.sum(name) for name in candidate_rules}
    checks.update({name: _count_bad(rule) for name, rule in member_rules.items()})
    keyed = member_keys(members, id_name, key_col, [*sc, "source_file"], checks, sc, staging)
    return reject_if_any(keyed, load, rejections).select(*sc, key_col, "source_file", id_name, *attrs)


def dim_customer(
    raw: DataFrame, scope: str | None = None, rejections: Rejections | None = None, staging=None
) -> DataFrame:
    """First raw row per (source_file, integer sale_customer_id).

    Rejects a candidate whose id or age is not an integer, and a member whose
    age is negative.
    """
    attrs = dict(CUSTOMER_ATTRIBUTES)
    attrs["age"] = parse_int("customer_age")
    return _scoped_dimension(
        raw,
        "sale_customer_id",
        "source_customer_id",
        "customer_key",
        attrs,
        {"bad_customer_id": bad_int("sale_customer_id"), "bad_customer_age": bad_int("customer_age")},
        {"negative_age": F.col("age") < 0},
        "dim_customer",
        scope,
        rejections,
        staging,
    )


def dim_seller(
    raw: DataFrame, scope: str | None = None, rejections: Rejections | None = None, staging=None
) -> DataFrame:
    """First raw row per (source_file, integer sale_seller_id)."""
    return _scoped_dimension(
        raw,
        "sale_seller_id",
        "source_seller_id",
        "seller_key",
        dict(SELLER_ATTRIBUTES),
        {"bad_seller_id": bad_int("sale_seller_id")},
        {},
        "dim_seller",
        scope,
        rejections,
        staging,
    )


STORE_ATTRIBUTES = dict(
    zip(("store_name", "location", "city", "state", "country", "phone", "email"), STORE_HASH_COLUMNS)
)
SUPPLIER_ATTRIBUTES = dict(
    zip(("supplier_name", "contact_name", "email", "phone", "address", "city", "country"), SUPPLIER_HASH_COLUMNS)
)


def store_natural_key() -> F.Column:
    """Content hash of the seven store fields of a raw row."""
    return content_hash(STORE_HASH_COLUMNS)


def supplier_natural_key() -> F.Column:
    """Content hash of the seven supplier fields of a raw row."""
    return content_hash(SUPPLIER_HASH_COLUMNS)


def _hash_dimension(
    raw: DataFrame, hash_expr: F.Column, key_name: str, key_col: str, attrs: dict, scope: str | None, staging=None
) -> DataFrame:
    sc = _scope_cols(scope)
    members = first_per_key(
        raw.withColumn(_ORDER, _raw_order()),
        [*sc, hash_expr.alias(key_name)],
        _ORDER,
        attrs,
    ).drop(_ORDER)
    keyed = bucketed_keys(
        members,
        [key_name],
        prefix_bucket(key_name, HASH_BUCKET_CHARS),
        key_col,
        group_cols=sc,
        restart_cols=sc,
        staging=staging,
    )
    return keyed.df.select(*sc, key_col, key_name, *attrs)


def dim_store(
    raw: DataFrame, scope: str | None = None, rejections: Rejections | None = None, staging=None
) -> DataFrame:
    """One member per distinct store hash across files, from its first raw row."""
    return _hash_dimension(
        raw, store_natural_key(), "store_natural_key", "store_key", STORE_ATTRIBUTES, scope, staging
    )


def dim_supplier(
    raw: DataFrame, scope: str | None = None, rejections: Rejections | None = None, staging=None
) -> DataFrame:
    """One member per distinct supplier hash across files, from its first raw row."""
    return _hash_dimension(
        raw, supplier_natural_key(), "supplier_natural_key", "supplier_key", SUPPLIER_ATTRIBUTES, scope, staging
    )


PRODUCT_COLUMNS = (
    "product_key",
    "source_file",
    "source_product_id",
    "product_name",
    "product_category_key",
    "pet_category_key",
    "supplier_key",
    "price",
    "stock_quantity",
    "weight",
    "color",
    "size",
    "brand",
    "material",
    "description",
    "rating",
    "reviews",
    "release_date",
    "expiry_date",
)

# Malformed values that reject a product candidate.
PRODUCT_CANDIDATE_RULES = {
    "bad_product_id": lambda: bad_int("sale_product_id"),
    "bad_price": lambda: bad_decimal("product_price", 12, 2),
    "bad_stock": lambda: bad_int("product_quantity"),
    "bad_weight": lambda: bad_decimal("product_weight", 10, 2),
    "bad_rating": lambda: bad_decimal("product_rating", 3, 1),
    "bad_reviews": lambda: bad_int("product_reviews"),
    "bad_release_date": lambda: bad_date("product_release_date"),
    "bad_expiry_date": lambda: bad_date("product_expiry_date"),
}

# Range rules that reject a product member.
PRODUCT_MEMBER_RULES = {
    "rating_out_of_range": lambda: (F.col("rating") < 0) | (F.col("rating") > 5),
    "negative_price": lambda: F.col("price") < 0,
    "negative_stock": lambda: F.col("stock_quantity") < 0,
    "negative_weight": lambda: F.col("weight") < 0,
    "negative_reviews": lambda: F.col("reviews") < 0,
}


def product_candidates(
    raw: DataFrame, product_categories: DataFrame, pet_categories: DataFrame, scope: str | None = None
) -> DataFrame:
    """Raw rows that may define a product: a non-blank id and two member categories.

    A category is a member exactly when it equals a category_name of the
    dimension; the semi joins run against the small category dimensions,
    which adaptive execution broadcasts.
    """
    sc = _scope_cols(scope)
    cand = raw.where(not_blank("sale_product_id"))
    pc = product_categories.select(*sc, F.col("category_name").alias("product_category"))
    pet = pet_categories.select(*sc, F.col("category_name").alias("pet_category"))
    cand = cand.join(pc, [*sc, "product_category"], "left_semi")
    return cand.join(pet, [*sc, "pet_category"], "left_semi")


def dim_product(
    raw: DataFrame,
    product_categories: DataFrame,
    pet_categories: DataFrame,
    suppliers: DataFrame,
    scope: str | None = None,
    rejections: Rejections | None = None,
    staging=None,
) -> DataFrame:
    """First candidate row per (source_file, integer sale_product_id), typed.

    Candidates carry both categories, so the winner is the first row that
    has both. Category and supplier keys are looked up for the winners only;
    every raw row's supplier hash is a supplier member, so that lookup drops
    nothing. Rejects candidates whose typed values do not parse, and members
    with a rating outside 0..5 or a negative price, stock, weight or reviews.
    """
    sc = _scope_cols(scope)
    cand = product_candidates(raw, product_categories, pet_categories, scope).withColumn(_ORDER, _raw_order())
    attrs = {
        "product_name": "product_name",
        "product_category": "product_category",
        "pet_category": "pet_category",
        "supplier_natural_key": supplier_natural_key(),
        "price": parse_decimal("product_price", 12, 2),
        "stock_quantity": parse_int("product_quantity"),
        "weight": parse_decimal("product_weight", 10, 2),
        "color": "product_color",
        "size": "product_size",
        "brand": "product_brand",
        "material": "product_material",
        "description": "product_description",
        "rating": parse_decimal("product_rating", 3, 1),
        "reviews": parse_int("product_reviews"),
        "release_date": parse_date("product_release_date"),
        "expiry_date": parse_date("product_expiry_date"),
    }
    members = first_per_key(
        cand,
        [*sc, "source_file", parse_int("sale_product_id").alias("source_product_id")],
        _ORDER,
        attrs,
        extra_aggs={name: _count_bad(rule()) for name, rule in PRODUCT_CANDIDATE_RULES.items()},
    ).drop(_ORDER)
    checks = {name: F.sum(name) for name in PRODUCT_CANDIDATE_RULES}
    checks.update({name: _count_bad(rule()) for name, rule in PRODUCT_MEMBER_RULES.items()})
    keyed = member_keys(members, "source_product_id", "product_key", [*sc, "source_file"], checks, sc, staging)
    products = reject_if_any(keyed, "dim_product", rejections)
    on_scope = [(c, c) for c in sc]
    products = lookup_key(
        products, product_categories, [*on_scope, ("product_category", "category_name")], "product_category_key"
    )
    products = lookup_key(products, pet_categories, [*on_scope, ("pet_category", "category_name")], "pet_category_key")
    products = lookup_key(
        products, suppliers, [*on_scope, ("supplier_natural_key", "supplier_natural_key")], "supplier_key"
    )
    return products.select(*sc, *PRODUCT_COLUMNS)
