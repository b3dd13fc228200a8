"""Runnable jobs: each takes a SparkSession and a source folder and returns a DataFrame.

The source folder holds the export drop (``export_rows``, ``export_files``,
``export_blobs``) and, for the audit jobs, a stored warehouse snapshot
(``wh_*``), one Parquet table per name. Jobs that number rows stage them in
the shared checkpoint folder (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.plans import dimensions as D
from starloom.plans.dimensions import Rejections
from starloom.plans import history, incremental, marts, quality, repair, resent, validation
from starloom.plans.facts import dropped_sales as _dropped_sales
from starloom.plans.facts import dropped_sales_by_reason as _dropped_by_reason
from starloom.plans.facts import fact_sales as _fact_sales
from starloom.plans.staging import blank_numeric_to_null, number_raw_rows, raw_rows, run_timestamp
from starloom.operators.staging import Scratch, Staging
from starloom.plans.warehouse import INDEPENDENT_LOADS, build_dimensions, parquet_stage, stage_warehouse
from starloom.plans import publish
from starloom.sources import csv_text
from starloom.sources.export import export_blobs, export_files, export_records, stored_warehouse
from starloom.functions.text import content_hash
from starloom.schema import RAW_COLUMNS, STORE_HASH_COLUMNS, SUPPLIER_HASH_COLUMNS


def _raw(spark: SparkSession, folder: str) -> DataFrame:
    return raw_rows(export_records(spark, folder))


def _run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder under the shared scratch root for one job's staged tables."""
    return Scratch(spark, name=name).root


def _drop_records(spark: SparkSession, drop: str) -> DataFrame:
    """The records of a folder of CSV files, parsed once."""
    return csv_text.read_folder(spark, drop, Staging(_run_dir(spark, "csv-drop")))


# --- staging -----------------------------------------------------------------


def raw_stage(spark: SparkSession, drop: str) -> DataFrame:
    """Stage a folder of CSV files into the raw table: lineage, load order, blanks nulled.

    The table is published under ``<warehouse root>/raw_stage``; each run
    replaces it. The result is read back from what was written.
    """
    return publish.publish_raw(spark, _drop_records(spark, drop), f"{publish.warehouse_root(spark)}/raw_stage")


def blank_to_null(spark: SparkSession, folder: str) -> DataFrame:
    """Every export record with '' turned into NULL on the eleven numeric columns."""
    return blank_numeric_to_null(export_records(spark, folder))


def natural_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Store and supplier content-hash keys of every raw row, by raw_row_id."""
    rows = number_raw_rows(_raw(spark, folder))
    return rows.select(
        "raw_row_id",
        content_hash(STORE_HASH_COLUMNS).alias("store_natural_key"),
        content_hash(SUPPLIER_HASH_COLUMNS).alias("supplier_natural_key"),
    )


def csv_discover(spark: SparkSession, folder: str) -> DataFrame:
    """The CSV files each blob drop folder takes, with their load position."""
    return csv_text.discover(export_blobs(spark, folder))


def csv_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Every taken CSV blob parsed into positional text records."""
    return csv_text.scan(export_blobs(spark, folder))


def stage_folder_raw(blobs: DataFrame, imported_at=None, rejections=None) -> DataFrame:
    """Raw rows of each blob folder: numbering restarts per folder, blanks nulled."""
    ts = imported_at or run_timestamp()
    staging = Staging(_run_dir(blobs.sparkSession, "folder-csv"))
    rows = blank_numeric_to_null(csv_text.scan(blobs, rejections=rejections, staging=staging))
    numbered = number_raw_rows(rows, group_col="folder")
    return numbered.withColumn("imported_at", F.lit(ts).cast("timestamp")).select("folder", *RAW_COLUMNS)


def raw_stage_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Stage each blob folder's CSV files into its own raw table.

    The tables are published under ``<warehouse root>/raw_by_folder``, one
    per folder; a rerun replaces exactly the folders it stages. The result
    is read back from what was written.
    """
    staged = stage_folder_raw(export_blobs(spark, folder))
    target = f"{publish.warehouse_root(spark)}/raw_by_folder"
    return publish.publish_per_partition(staged, target, "folder")


# --- whole warehouse builds -----------------------------------------------------


def folder_warehouse_build(spark: SparkSession, folder: str) -> DataFrame:
    """Build one warehouse per blob drop folder, all folders in one pass.

    Every load is scoped by folder, so keys restart in each folder's
    warehouse; a folder whose load breaks a rule is left out while the others
    publish. Output: (folder, table_name, row_count) for the ten tables.
    """
    blobs = export_blobs(spark, folder)
    rejections = Rejections("folder")
    root = f"{publish.warehouse_root(spark)}/folder_warehouses"
    built = publish.build_per_scope(spark, stage_folder_raw(blobs, rejections=rejections), "folder", root, rejections)
    folders = csv_text.discover(blobs).select("folder").distinct()
    return publish.scoped_row_counts(built, folders, "folder", rejections)


def folder_quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The fourteen quality checks on each blob folder's own warehouse.

    A folder whose load breaks a rule has no warehouse and so no rows.
    """
    blobs = export_blobs(spark, folder)
    rejections = Rejections("folder")
    root = f"{publish.warehouse_root(spark)}/folder_warehouses"
    built = publish.build_per_scope(spark, stage_folder_raw(blobs, rejections=rejections), "folder", root, rejections)
    wh = {name.removeprefix("dw."): table for name, table in built.items()}
    folders = rejections.keep(blobs.select("folder").distinct())
    return quality.quality_report_per_scope(built[publish.RAW_TABLE], wh, folders, "folder")


def csv_warehouse_build(spark: SparkSession, drop: str) -> DataFrame:
    """Build and publish the warehouse from a folder of CSV files; what each file contributed."""
    done = publish.build_and_publish(spark, _drop_records(spark, drop))
    raw, facts = (spark.read.parquet(done.tables[name]) for name in (publish.RAW_TABLE, "dw.fact_sales"))
    return marts.sales_per_file(raw, facts)


def warehouse_build(spark: SparkSession, drop: str, on_stage: Callable[[str], None] | None = None) -> DataFrame:
    """Build and publish the whole warehouse from a folder of CSV files; ten row counts.

    A run that stopped is simply started again: its folder is named by no manifest, so
    readers keep the previous tables until the new run is complete. ``on_stage`` is
    told the name of each table once it is written.
    """
    done = publish.build_and_publish(spark, _drop_records(spark, drop), on_stage=on_stage)
    return publish.published_row_counts(spark, done)


def nightly_full_refresh(spark: SparkSession, drop: str, files: DataFrame, cutoff: dt.datetime | None = None) -> DataFrame:
    """Rebuild the warehouse from every CSV file received up to ``cutoff`` (default: now).

    ``files`` lists file_name and received_at; files that it lacks are left out.
    """
    records = publish.records_received_by(_drop_records(spark, drop), files, cutoff or run_timestamp())
    done = publish.build_and_publish(spark, records)
    return publish.published_row_counts(spark, done)


def warehouse_incremental_load(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Load the drop's files day by day as they were received; every sale published so far.

    ``root`` names the warehouse to add to; by default a new one is begun.
    """
    root = root or f"{publish.warehouse_root(spark)}/incremental/{publish.new_run_id()}"
    done = incremental.load_new_files(spark, export_records(spark, folder), export_files(spark, folder), root)
    return incremental.described_sales(spark, done)


def resent_files(spark: SparkSession, folder: str) -> DataFrame:
    """Export files that were sent again under another name, with the file that came first."""
    staging = Staging(_run_dir(spark, "resent-files"))
    return resent.resent_files(export_records(spark, folder), export_files(spark, folder), staging)


def warehouse_repair(spark: SparkSession, folder: str) -> DataFrame:
    """Repair the stored warehouse into new tables under ``<warehouse root>/repaired``; the sales that stay."""
    root = f"{publish.warehouse_root(spark)}/repaired/{publish.new_run_id()}"
    return repair.repair_warehouse(stored_warehouse(spark, folder), root).tables["fact_sales"]


def customer_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each customer's details with its dates and sales.

    Written under ``<warehouse root>/customer_history``, with all sales linked to their versions.
    """
    root = f"{publish.warehouse_root(spark)}/customer_history/{publish.new_run_id()}"
    return history.write_customer_history(_raw(spark, folder), root)["customer_versions"]


# --- dimensions and facts ----------------------------------------------------


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """The calendar of observed sale dates."""
    return D.dim_date(_raw(spark, folder))


def dim_product_category(spark: SparkSession, folder: str) -> DataFrame:
    """Product category members keyed in name order."""
    return D.dim_product_category(_raw(spark, folder))


def dim_pet_category(spark: SparkSession, folder: str) -> DataFrame:
    """Pet category members keyed in name order."""
    return D.dim_pet_category(_raw(spark, folder))


def dim_customer(spark: SparkSession, folder: str) -> DataFrame:
    """Customers: first raw row per file-scoped customer id."""
    return D.dim_customer(_raw(spark, folder))


def dim_seller(spark: SparkSession, folder: str) -> DataFrame:
    """Sellers: first raw row per file-scoped seller id."""
    return D.dim_seller(_raw(spark, folder))


def dim_store(spark: SparkSession, folder: str) -> DataFrame:
    """Stores: first raw row per content hash, across files."""
    return D.dim_store(_raw(spark, folder))


def dim_supplier(spark: SparkSession, folder: str) -> DataFrame:
    """Suppliers: first raw row per content hash, across files."""
    return D.dim_supplier(_raw(spark, folder))


def dim_product(spark: SparkSession, folder: str) -> DataFrame:
    """Products: first raw row with both categories per file-scoped product id."""
    raw = _raw(spark, folder)
    run = _run_dir(spark, "dim-product")
    return D.dim_product(raw, *_product_lookups(raw, run), staging=Staging(f"{run}/_work"))


def fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """The sales fact of a fresh build."""
    raw = _raw(spark, folder)
    run = _run_dir(spark, "fact-sales")
    staging = Staging(f"{run}/_work")
    wh = build_dimensions(raw, parquet_stage(run), staging=staging)
    return _fact_sales(
        raw, wh["dim_customer"], wh["dim_seller"], wh["dim_product"], wh["dim_store"], staging=staging
    )


def _product_lookups(raw: DataFrame, run: str) -> list[DataFrame]:
    """The three dimensions that products refer to, written, so that Spark knows how small they are.

    Raw rows would otherwise be dealt out by their category, of which there are few.
    """
    stage = parquet_stage(run)
    return [stage(name, INDEPENDENT_LOADS[name](raw)) for name in ("dim_product_category", "dim_pet_category", "dim_supplier")]


def _loaded_products(raw: DataFrame, run: str) -> DataFrame:
    """The product dimension of a fresh build, with only the tables that it needs."""
    return parquet_stage(run)("dim_product", D.dim_product(raw, *_product_lookups(raw, run)))


def dropped_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Raw sales the fact load leaves out, with the first reason that applies."""
    raw = _raw(spark, folder)
    return _dropped_sales(number_raw_rows(raw), _loaded_products(raw, _run_dir(spark, "dropped-sales")))


def dropped_sales_by_reason(spark: SparkSession, folder: str) -> DataFrame:
    """Per source file and reason, the number of raw sales the fact load leaves out."""
    raw = _raw(spark, folder)
    products = _loaded_products(raw, _run_dir(spark, "dropped-by-reason"))
    return _dropped_by_reason(_dropped_sales(number_raw_rows(raw), products))


# --- marts and reports of a fresh build ---------------------------------------


def _built(spark: SparkSession, folder: str, name: str) -> tuple[DataFrame, dict[str, DataFrame]]:
    raw = _raw(spark, folder)
    run = _run_dir(spark, name)
    return raw, stage_warehouse(raw, run, Staging(f"{run}/_work"))


def _category_mart(wh: dict[str, DataFrame]) -> DataFrame:
    return marts.sales_by_category(
        wh["fact_sales"], wh["dim_product"], wh["dim_product_category"], wh["dim_pet_category"]
    )


def built_sales_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales of a freshly built warehouse."""
    _, wh = _built(spark, folder, "built-sales-by-month")
    return marts.sales_by_month(wh["fact_sales"], wh["dim_date"])


def built_sales_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Category pair totals of a freshly built warehouse."""
    _, wh = _built(spark, folder, "built-sales-by-category")
    return _category_mart(wh)


def built_top_categories(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest-revenue category pairs of a freshly built warehouse."""
    _, wh = _built(spark, folder, "built-top-categories")
    return marts.top_categories(_category_mart(wh))


def table_row_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of the raw table and of the fact table of a fresh build."""
    raw, wh = _built(spark, folder, "table-row-counts")
    return marts.table_row_counts(raw, wh["fact_sales"])


def rows_per_file(spark: SparkSession, folder: str) -> DataFrame:
    """Raw rows per source file."""
    return marts.rows_per_file(_raw(spark, folder))


def quality_report(spark: SparkSession, folder: str) -> DataFrame:
    """The fourteen quality checks of a freshly built warehouse."""
    raw, wh = _built(spark, folder, "quality-report")
    return quality.quality_report(raw, wh)


def raw_to_fact_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """Raw and fact row counts compared after a fresh build."""
    raw, wh = _built(spark, folder, "raw-to-fact")
    return quality.raw_to_fact_row_count(raw, wh["fact_sales"])


def validate_types(spark: SparkSession, folder: str) -> DataFrame:
    """Malformed values per typed export column of the raw rows."""
    return validation.validate_types(_raw(spark, folder))


# --- jobs over the stored warehouse snapshot -----------------------------------


def _stored(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return stored_warehouse(spark, folder)


def _stored_named(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    return {f"wh_{k}": v for k, v in _stored(spark, folder).items()}


def sales_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales of the stored warehouse."""
    wh = _stored(spark, folder)
    return marts.sales_by_month(wh["fact_sales"], wh["dim_date"])


def sales_by_store_month(spark: SparkSession, folder: str) -> DataFrame:
    """Monthly sales of each store of the stored warehouse."""
    wh = _stored(spark, folder)
    return marts.sales_by_store_month(wh["fact_sales"], wh["dim_store"], wh["dim_date"])


def sales_by_category(spark: SparkSession, folder: str) -> DataFrame:
    """Category pair totals of the stored warehouse."""
    return _category_mart(_stored(spark, folder))


def categories_by_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """All category pairs of the stored warehouse, highest amount first."""
    return marts.categories_by_revenue(_category_mart(_stored(spark, folder)))


def top_categories(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest-revenue category pairs of the stored warehouse."""
    return marts.top_categories(_category_mart(_stored(spark, folder)))


def dimension_sizes(spark: SparkSession, folder: str) -> DataFrame:
    """Row counts of seven stored dimensions."""
    return marts.dimension_sizes(_stored(spark, folder))


def warehouse_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The thirteen structural checks on the stored warehouse."""
    return quality.warehouse_audit(_stored(spark, folder))


def fact_business_key_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated fact business keys in the stored warehouse."""
    return quality.fact_business_key_duplicates(_stored(spark, folder)["fact_sales"])


def fact_required_links_are_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """Stored fact rows missing a dimension key."""
    return quality.fact_required_links_are_not_null(_stored(spark, folder)["fact_sales"])


def _orphans(spark: SparkSession, folder: str, key: str, dim: str) -> DataFrame:
    wh = _stored(spark, folder)
    return quality.fact_orphan_keys(wh["fact_sales"], wh[dim], key, dim)


def fact_orphan_date_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Stored facts whose date_key has no calendar row."""
    return _orphans(spark, folder, "date_key", "dim_date")


def fact_orphan_customer_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Stored facts whose customer_key has no customer."""
    return _orphans(spark, folder, "customer_key", "dim_customer")


def fact_orphan_seller_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Stored facts whose seller_key has no seller."""
    return _orphans(spark, folder, "seller_key", "dim_seller")


def fact_orphan_product_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Stored facts whose product_key has no product."""
    return _orphans(spark, folder, "product_key", "dim_product")


def fact_orphan_store_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Stored facts whose store_key has no store."""
    return _orphans(spark, folder, "store_key", "dim_store")


def _dim_duplicates(spark: SparkSession, folder: str, dim: str) -> DataFrame:
    return quality.dim_business_key_duplicates(_stored(spark, folder)[dim], dim)


def dim_customer_business_key_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated customer business keys in the stored warehouse."""
    return _dim_duplicates(spark, folder, "dim_customer")


def dim_seller_business_key_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated seller business keys in the stored warehouse."""
    return _dim_duplicates(spark, folder, "dim_seller")


def dim_product_business_key_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated product business keys in the stored warehouse."""
    return _dim_duplicates(spark, folder, "dim_product")


def dim_store_business_key_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated store natural keys in the stored warehouse."""
    return _dim_duplicates(spark, folder, "dim_store")


def dim_supplier_business_key_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated supplier natural keys in the stored warehouse."""
    return _dim_duplicates(spark, folder, "dim_supplier")


def dim_category_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Category names repeated within either stored category dimension."""
    wh = _stored(spark, folder)
    return quality.dim_category_duplicates(wh["dim_product_category"], wh["dim_pet_category"])


def validate_not_null(spark: SparkSession, folder: str) -> DataFrame:
    """NULLs in required columns of the stored warehouse."""
    return validation.validate_not_null(_stored_named(spark, folder))


def validate_unique(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated primary and business keys of the stored warehouse."""
    return validation.validate_unique(_stored_named(spark, folder))


def validate_check(spark: SparkSession, folder: str) -> DataFrame:
    """Range rule violations of the stored warehouse."""
    return validation.validate_check(_stored_named(spark, folder))


def validate_foreign_key(spark: SparkSession, folder: str) -> DataFrame:
    """Broken references of the stored warehouse."""
    return validation.validate_foreign_key(_stored_named(spark, folder))
