"""Readers for the export drop and the stored warehouse snapshot.

A source folder holds one Parquet table per name (``<folder>/<name>.parquet``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from starloom.schema import EXPORT_COLUMNS

STORED_WAREHOUSE_TABLES: tuple[str, ...] = (
    "wh_dim_date",
    "wh_dim_product_category",
    "wh_dim_pet_category",
    "wh_dim_customer",
    "wh_dim_seller",
    "wh_dim_store",
    "wh_dim_supplier",
    "wh_dim_product",
    "wh_fact_sales",
)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one stored table of a source folder."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def export_records(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed export records: file_name, record_no and the 50 text columns."""
    return read_table(spark, folder, "export_rows").select("file_name", "record_no", *EXPORT_COLUMNS)


def export_files(spark: SparkSession, folder: str) -> DataFrame:
    """The drop folder listing: file_name, received_at, sender."""
    return read_table(spark, folder, "export_files")


def export_blobs(spark: SparkSession, folder: str) -> DataFrame:
    """Whole CSV files of small drop folders: blob_id, folder, file_name, body."""
    return read_table(spark, folder, "export_blobs")


def stored_warehouse(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The stored warehouse tables, keyed by their names without the ``wh_`` prefix."""
    return {name[3:]: read_table(spark, folder, name) for name in STORED_WAREHOUSE_TABLES}
