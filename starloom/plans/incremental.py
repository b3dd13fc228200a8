"""Adding newly received export files to a published warehouse.

Each calendar day on which files arrived is one load. A load never touches what
is published: its rows go to new files, and a new manifest names them beside the
old ones, so every load is published whole or not at all. The ledger, a table
published with the others, says which files have been loaded.

All days that wait are computed in one pass: the loads of ``starloom.plans``
build one small warehouse per day, which is then fitted to the published one.
Members that are known keep their keys and values, and new ones continue the
published keys day by day. So a backlog costs about as much as one build over
its files, and the cost of a daily load follows that day's files: of the
published tables only keys are read.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starloom.functions.text import is_csv_name
from starloom.operators.checks import LoadRejected
from starloom.operators.dedup import first_per_key
from starloom.operators.staging import Staging
from starloom.plans import publish
from starloom.plans.dimensions import Rejections
from starloom.plans.staging import number_raw_rows, raw_rows, run_timestamp
from starloom.plans.warehouse import build_warehouse
from starloom.schema import RAW_COLUMNS, RAW_TABLE
from starloom.sources.filesystem import list_names

LEDGER = "etl.loaded_files"
DAY = "load_day"

#: The surrogate key of each numbered table.
KEYS = {
    "dim_product_category": "product_category_key",
    "dim_pet_category": "pet_category_key",
    "dim_customer": "customer_key",
    "dim_seller": "seller_key",
    "dim_store": "store_key",
    "dim_supplier": "supplier_key",
    "dim_product": "product_key",
    "fact_sales": "sale_key",
}

#: Dimensions whose members several files share, by what identifies a member.
SHARED = {
    "dim_date": "date_key",
    "dim_product_category": "category_name",
    "dim_pet_category": "category_name",
    "dim_store": "store_natural_key",
    "dim_supplier": "supplier_natural_key",
}


def waiting_files(spark: SparkSession, files: DataFrame, current: publish.Published | None) -> DataFrame:
    """CSV files of the listing that the ledger lacks: source_file, received_at and load_day.

    Files without a time of arrival go on waiting.
    """
    listed = files.where(is_csv_name("file_name") & F.col("received_at").isNotNull()).select(
        F.col("file_name").alias("source_file"), "received_at", F.to_date("received_at").alias(DAY)
    )
    return listed if current is None else listed.join(current.read(spark, LEDGER).select("source_file"), "source_file", "left_anti")


def _with_ledger(spark: SparkSession, current: publish.Published, run_dir: str) -> publish.Published:
    """A warehouse that was built in one go, with a ledger of the files in its raw table."""
    path = f"{run_dir}/etl/files_before"
    held = current.read(spark, RAW_TABLE).groupBy("source_file").agg(F.count("*").alias("records"))
    held.select("source_file", F.lit(None).cast("timestamp").alias("received_at"), "records").write.mode("errorifexists").parquet(path)
    return replace(current, tables=current.tables | {LEDGER: path})


def _continue_keys(rows: DataFrame, key: str, sizes: DataFrame, last: int) -> DataFrame:
    """Turn keys that restart each day into keys that go on from day to day after ``last``.

    ``sizes`` has one row per day with the highest key of that day.
    """
    earlier = Window.orderBy(DAY).rowsBetween(Window.unboundedPreceding, -1)  # over one row per day
    bases = sizes.select(DAY, (F.coalesce(F.sum("size").over(earlier), F.lit(0)) + last).alias("__base"))
    kind = rows.schema[key].dataType
    return rows.join(F.broadcast(bases), DAY).withColumn(key, (F.col(key) + F.col("__base")).cast(kind)).drop("__base")


class _Fitting:
    """Fits the tables of one pass to the published warehouse, as the loads produce them."""

    def __init__(self, spark: SparkSession, current: publish.Published | None, run_dir: str):
        self.spark = spark
        self.current = current
        self.run_dir = run_dir
        self.staging = Staging(f"{run_dir}/_work")
        self.new: dict[str, DataFrame] = {}

    def write(self, table: str, rows: DataFrame) -> DataFrame:
        """Write the new rows of a table, one folder per day; they count once a manifest names their folder."""
        path = publish.table_path(self.run_dir, table)
        rows.write.mode("errorifexists").option("compression", "zstd").partitionBy(DAY).parquet(path)
        return self.spark.read.schema(rows.schema).parquet(path)

    def published(self, table: str) -> DataFrame | None:
        if self.current is None or table not in self.current.tables:
            return None
        return self.current.read(self.spark, table)

    def last_key(self, table: str, key: str) -> int:
        """The highest published key, 0 before the first load."""
        rows = self.published(table)
        return 0 if rows is None else rows.agg(F.max(key)).first()[0] or 0

    def stage(self, name: str, built: DataFrame) -> DataFrame:
        """Keep the new rows of a table; returns each day's rows under their final keys, for the loads that follow."""
        built = self.staging.stage(built, name)
        key = KEYS.get(name)
        numbered = built
        if key:
            sizes = built.groupBy(DAY).agg(F.max(key).alias("size"))
            numbered = _continue_keys(built, key, sizes, self.last_key(f"dw.{name}", key))
        if name not in SHARED:
            rows = numbered.select(built.columns)
            self.new[name] = self.write(f"dw.{name}", publish.by_date(rows) if name == "fact_sales" else rows)
            return self.new[name]
        identity = SHARED[name]
        known = self.published(f"dw.{name}")
        unknown = numbered if known is None else numbered.join(known.select(identity), identity, "left_anti")
        others = {c: c for c in built.columns if c not in (DAY, identity)}
        # The first day that brings a member decides its key and values.
        self.new[name] = new = self.write(f"dw.{name}", first_per_key(unknown, [identity], DAY, others).select(built.columns))
        if not key:
            return built
        members = new.select(identity, key)
        if known is not None:
            members = members.unionByName(known.select(identity, key))
        return built.select(DAY, identity).join(members, identity)


def _broken_rules(fitting: _Fitting) -> dict[str, int]:
    """Violations of the schema among the new rows, whose shared members may be published ones.

    Customers, sellers, products and sales belong to one file, so a new file's rows refer to new rows only.
    """
    new = {name: rows.drop(DAY) for name, rows in fitting.new.items()}
    whole = dict(new)
    for name in SHARED:
        known = fitting.published(f"dw.{name}")
        if known is not None:
            whole[name] = known.unionByName(new[name])
    return publish.constraint_violations(new, whole)


def load_new_files(
    spark: SparkSession,
    records: DataFrame,
    files: DataFrame,
    root: str,
    imported_at: dt.datetime | None = None,
) -> publish.Published:
    """Load every file that isn't in the warehouse under ``root`` yet, one load per day of arrival.

    ``records`` has the export records and ``files`` the listing (file_name,
    received_at); records of files that it doesn't list are left alone. Days are
    published in order. The first day that breaks a rule of the loads raises
    ``LoadRejected`` once the days before it are published; it and later days add
    nothing and are tried again next time. Returns what is published now; the first
    call begins the warehouse.
    """
    current = publish.latest_published(spark, root)
    run_id = publish.new_run_id()
    run_dir = f"{root}/runs/{run_id}"
    if current is not None and LEDGER not in current.tables:
        current = _with_ledger(spark, current, run_dir)
    fitting = _Fitting(spark, current, run_dir)
    waiting = fitting.staging.stage(waiting_files(spark, files, current), "waiting")
    if current is not None and waiting.isEmpty():
        return current

    rejections = Rejections(DAY)
    rows = raw_rows(records).join(waiting.select("source_file", DAY), "source_file")
    sizes = rows.groupBy(DAY).agg(F.count("*").alias("size"))
    raw = _continue_keys(number_raw_rows(rows, group_col=DAY), "raw_row_id", sizes, fitting.last_key(RAW_TABLE, "raw_row_id"))
    raw = raw.withColumn("imported_at", F.lit(imported_at or run_timestamp()).cast("timestamp")).select(*RAW_COLUMNS, DAY)

    raw = fitting.write(RAW_TABLE, raw.sortWithinPartitions(DAY, "source_file", "source_row_number"))
    build_warehouse(raw, fitting.stage, scope=DAY, rejections=rejections, staging=fitting.staging)
    failed = min(rejections.failed, default=None)
    if failed is not None:
        fitting.new = {name: rows.where(F.col(DAY) < F.lit(failed)) for name, rows in fitting.new.items()}
    broken = _broken_rules(fitting)
    if broken:
        raise LoadRejected("warehouse constraints", broken)
    counts = raw.groupBy("source_file").agg(F.count("*").alias("records"))
    ledger = waiting.join(counts, "source_file", "left").select("source_file", "received_at", F.coalesce("records", F.lit(0)).alias("records"), DAY)
    written = {RAW_TABLE: raw, LEDGER: fitting.write(LEDGER, ledger)} | {f"dw.{name}": rows for name, rows in fitting.new.items()}

    parts = {table: set(list_names(spark, publish.table_path(run_dir, table))) for table in written}
    if current is None:
        # Tables to add to, so that each exists even if no file brings it a row.
        begun = {}
        for table, rows in written.items():
            begun[table] = [f"{run_dir}/begun/{table}"]
            rows.drop(DAY).limit(0).write.mode("errorifexists").parquet(*begun[table])
        current = publish.write_manifest(spark, root, run_id, run_dir, begun)
    tables = {table: current.paths(table) for table in written}
    for day in sorted(name for name in parts[LEDGER] if name.startswith(f"{DAY}=")):
        if failed is not None and day >= f"{DAY}={failed}":
            break
        for table, names in parts.items():
            if day in names:
                tables[table] = [*tables[table], f"{publish.table_path(run_dir, table)}/{day}"]
        current = publish.write_manifest(spark, root, run_id, run_dir, tables)
    if failed is not None:
        raise LoadRejected(f"files received on {failed}", rejections.failed[failed])
    return current


def described_sales(spark: SparkSession, published: publish.Published) -> DataFrame:
    """Every published sale with the source ids of its customer, seller and product and the key of its store's details."""
    facts = published.read(spark, "dw.fact_sales")
    for table, key, identity in (
        ("dw.dim_customer", "customer_key", "source_customer_id"),
        ("dw.dim_seller", "seller_key", "source_seller_id"),
        ("dw.dim_product", "product_key", "source_product_id"),
        ("dw.dim_store", "store_key", "store_natural_key"),
    ):
        facts = facts.join(published.read(spark, table).select(key, identity), key)
    return facts.select(
        "source_file",
        "source_sale_id",
        "date_key",
        "source_customer_id",
        "source_seller_id",
        "source_product_id",
        "store_natural_key",
        "sale_quantity",
        "unit_price",
        "sale_total_amount",
    )
