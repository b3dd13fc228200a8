"""Column layouts of the sales export, the raw table and the warehouse.

Every other module takes column names from here, so the pet-store layout is
stated once.
"""

from __future__ import annotations

from pyspark.sql import types as T

# The 50 export columns, in the fixed positional order of every CSV export.
EXPORT_COLUMNS: tuple[str, ...] = (
    "id",
    "customer_first_name",
    "customer_last_name",
    "customer_age",
    "customer_email",
    "customer_country",
    "customer_postal_code",
    "customer_pet_type",
    "customer_pet_name",
    "customer_pet_breed",
    "seller_first_name",
    "seller_last_name",
    "seller_email",
    "seller_country",
    "seller_postal_code",
    "product_name",
    "product_category",
    "product_price",
    "product_quantity",
    "sale_date",
    "sale_customer_id",
    "sale_seller_id",
    "sale_product_id",
    "sale_quantity",
    "sale_total_price",
    "store_name",
    "store_location",
    "store_city",
    "store_state",
    "store_country",
    "store_phone",
    "store_email",
    "pet_category",
    "product_weight",
    "product_color",
    "product_size",
    "product_brand",
    "product_material",
    "product_description",
    "product_rating",
    "product_reviews",
    "product_release_date",
    "product_expiry_date",
    "supplier_name",
    "supplier_contact",
    "supplier_email",
    "supplier_phone",
    "supplier_address",
    "supplier_city",
    "supplier_country",
)

# The eleven numeric export columns on which staging turns '' into NULL.
BLANK_TO_NULL_COLUMNS: tuple[str, ...] = (
    "customer_age",
    "product_price",
    "product_quantity",
    "sale_customer_id",
    "sale_seller_id",
    "sale_product_id",
    "sale_quantity",
    "sale_total_price",
    "product_weight",
    "product_rating",
    "product_reviews",
)

# The seven store fields hashed, in this order, into store_natural_key.
STORE_HASH_COLUMNS: tuple[str, ...] = (
    "store_name",
    "store_location",
    "store_city",
    "store_state",
    "store_country",
    "store_phone",
    "store_email",
)

# The seven supplier fields hashed, in this order, into supplier_natural_key.
SUPPLIER_HASH_COLUMNS: tuple[str, ...] = (
    "supplier_name",
    "supplier_contact",
    "supplier_email",
    "supplier_phone",
    "supplier_address",
    "supplier_city",
    "supplier_country",
)

# Export columns that load as 32-bit integers.
INTEGER_COLUMNS: tuple[str, ...] = (
    "id",
    "customer_age",
    "product_quantity",
    "sale_customer_id",
    "sale_seller_id",
    "sale_product_id",
    "sale_quantity",
    "product_reviews",
)

# Export columns that load as decimals, with (precision, scale).
DECIMAL_COLUMNS: dict[str, tuple[int, int]] = {
    "product_price": (12, 2),
    "sale_total_price": (12, 2),
    "product_weight": (10, 2),
    "product_rating": (3, 1),
}

# Export columns that hold month/day/year dates.
DATE_COLUMNS: tuple[str, ...] = (
    "sale_date",
    "product_release_date",
    "product_expiry_date",
)

LINEAGE_COLUMNS: tuple[str, ...] = (
    "raw_row_id",
    "source_file",
    "source_row_number",
    "imported_at",
)

RAW_COLUMNS: tuple[str, ...] = LINEAGE_COLUMNS + EXPORT_COLUMNS

EXPORT_TEXT_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType(), True) for c in EXPORT_COLUMNS]
)

RAW_SCHEMA = T.StructType(
    [
        T.StructField("raw_row_id", T.LongType(), False),
        T.StructField("source_file", T.StringType(), False),
        T.StructField("source_row_number", T.IntegerType(), False),
        T.StructField("imported_at", T.TimestampType(), False),
    ]
    + list(EXPORT_TEXT_SCHEMA.fields)
)

# Table names of the published warehouse, in load order.
RAW_TABLE = "raw.mock_data"
WAREHOUSE_TABLES: tuple[str, ...] = (
    "dw.dim_date",
    "dw.dim_product_category",
    "dw.dim_pet_category",
    "dw.dim_customer",
    "dw.dim_seller",
    "dw.dim_store",
    "dw.dim_supplier",
    "dw.dim_product",
    "dw.fact_sales",
)
PUBLISHED_TABLES: tuple[str, ...] = (RAW_TABLE,) + WAREHOUSE_TABLES
