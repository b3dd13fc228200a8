"""Writing and publishing the warehouse: full refresh, validation, atomic switch.

Layout under a warehouse root (``starloom.warehouse.dir``, else
``spark.sql.warehouse.dir``)::

    <root>/runs/<run_id>/raw/mock_data        the raw table, laid out by source_file
    <root>/runs/<run_id>/dw/<table>           the nine warehouse tables
    <root>/runs/<run_id>/mart/quality_report  the quality report
    <root>/manifests/<stamp>-<run_id>.json    one manifest per published run

Every run writes to a fresh folder. The loads reject bad input before any
write, the constraint counters run on the written tables, and only then is
the run published by writing a new manifest file. A manifest is written once
and never changed, so publishing is atomic and readers resolve the latest
manifest: they see either the previous tables or the new ones, never a
half-written table. A run that stops part way leaves an unpublished folder
that no manifest names; rerunning starts a fresh one.

After publishing, the catalog tables ``raw.mock_data``, ``dw.*`` and
``mart.quality_report`` point at the run's folders, and the views
``mart.sales_by_month`` and ``mart.sales_by_category`` are replaced.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import asdict, dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starloom.operators.checks import LoadRejected
from starloom.operators.staging import Staging
from starloom.plans import quality, validation
from starloom.plans.staging import number_raw_rows, raw_rows, run_timestamp, stage_raw
from starloom.plans.warehouse import build_warehouse
from starloom.schema import PUBLISHED_TABLES, RAW_COLUMNS, RAW_TABLE
from starloom.sources.filesystem import create_text, list_names, read_text

WAREHOUSE_DIR_CONF = "starloom.warehouse.dir"

# View definitions of the two marts over the published tables. Each
# aggregates the fact on its join key before joining the dimension.
SALES_BY_MONTH_VIEW = """
SELECT d.year, d.month,
       CAST(sum(f.n) AS BIGINT) AS sales_count,
       CAST(sum(f.units) AS BIGINT) AS units_sold,
       CAST(sum(f.amount) AS DECIMAL(22, 2)) AS total_sales_amount
FROM (SELECT date_key, count(*) AS n, sum(sale_quantity) AS units, sum(sale_total_amount) AS amount
      FROM dw.fact_sales GROUP BY date_key) f
JOIN dw.dim_date d ON d.date_key = f.date_key
GROUP BY d.year, d.month
"""

SALES_BY_CATEGORY_VIEW = """
SELECT pc.category_name AS product_category, pet.category_name AS pet_category,
       CAST(sum(f.n) AS BIGINT) AS sales_count,
       CAST(sum(f.units) AS BIGINT) AS units_sold,
       CAST(sum(f.amount) AS DECIMAL(22, 2)) AS total_sales_amount
FROM (SELECT product_key, count(*) AS n, sum(sale_quantity) AS units, sum(sale_total_amount) AS amount
      FROM dw.fact_sales GROUP BY product_key) f
JOIN dw.dim_product p ON p.product_key = f.product_key
JOIN dw.dim_product_category pc ON pc.product_category_key = p.product_category_key
JOIN dw.dim_pet_category pet ON pet.pet_category_key = p.pet_category_key
GROUP BY pc.category_name, pet.category_name
"""


def warehouse_root(spark: SparkSession) -> str:
    """The folder that holds runs and manifests."""
    root = spark.conf.get(WAREHOUSE_DIR_CONF, None) or spark.conf.get("spark.sql.warehouse.dir")
    return root.rstrip("/")


def table_path(run_dir: str, table: str) -> str:
    """Folder of a published table name such as 'dw.dim_date' within a run."""
    namespace, name = table.split(".")
    return f"{run_dir}/{namespace}/{name}"


@dataclass
class Published:
    """The run named by the latest manifest."""

    run_id: str
    run_dir: str
    tables: dict[str, str | list[str]]  # one folder, or one for each load that added rows
    published_at: str

    def paths(self, table: str) -> list[str]:
        """The folders that hold a table."""
        found = self.tables[table]
        return [found] if isinstance(found, str) else found

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """One of the run's tables."""
        return spark.read.parquet(*self.paths(table))


def latest_published(spark: SparkSession, root: str | None = None) -> Published | None:
    """The most recently published run, or None before the first publish."""
    root = root or warehouse_root(spark)
    names = [n for n in list_names(spark, f"{root}/manifests") if n.endswith(".json")]
    if not names:
        return None
    doc = json.loads(read_text(spark, f"{root}/manifests/{names[-1]}"))
    return Published(doc["run_id"], doc["run_dir"], doc["tables"], doc["published_at"])


def read_published(spark: SparkSession, table: str, root: str | None = None) -> DataFrame:
    """Read one table of the latest published run."""
    current = latest_published(spark, root)
    if current is None:
        raise LookupError("no warehouse has been published yet")
    return current.read(spark, table)


def write_manifest(spark: SparkSession, root: str, run_id: str, run_dir: str, tables: dict[str, str | list[str]]) -> Published:
    """Make ``tables`` the published ones, all at once."""
    done = Published(run_id, run_dir, dict(tables), _stamp())
    create_text(spark, f"{root}/manifests/{done.published_at}-{run_id}.json", json.dumps(asdict(done), indent=2))
    return done


def write_raw(raw: DataFrame, path: str) -> DataFrame:
    """Write the raw table laid out by source file, and read it back.

    Records are written as they come: a file at a time, in order (a CSV file is
    one scan task). So row groups hold runs of one source file and Parquet
    min/max statistics prune reads by file, without a sort of whole records, which
    would spill. A very large file still spreads over the tasks that read it.
    """
    raw.write.mode("errorifexists").option("compression", "zstd").parquet(path)
    return raw.sparkSession.read.parquet(path)


def by_date(facts: DataFrame) -> DataFrame:
    """Facts in files of narrow date ranges, sorted by date and dimension keys within each.

    The ranges also split by customer and product, so a busy day can fill
    several files. Spark samples its input to find them.
    """
    layout = ("date_key", "customer_key", "product_key")
    return facts.repartitionByRange(*layout).sortWithinPartitions(*layout)


def publish_raw(spark: SparkSession, records: DataFrame, root: str) -> DataFrame:
    """Replace the raw table published under ``root`` and return what was written.

    The previous table stays current until the new one is complete.
    """
    run_id = new_run_id()
    run_dir = f"{root}/runs/{run_id}"
    path = table_path(run_dir, RAW_TABLE)
    written = write_raw(stage_raw(records), path)
    write_manifest(spark, root, run_id, run_dir, {RAW_TABLE: path})
    return written


def publish_per_partition(df: DataFrame, root: str, partition_col: str) -> DataFrame:
    """Publish one table per value of ``partition_col`` (one raw table per folder, say).

    The rows are written to a fresh run folder, partitioned by the column,
    and a new manifest names the run for each value it holds. The current
    table of a value is the one in the latest manifest that names it, so a
    rerun replaces exactly the values it stages and nothing is deleted.
    Returns the written rows read back, columns in the input order.
    """
    spark = df.sparkSession
    run_id = new_run_id()
    run_dir = f"{root}/runs/{run_id}"
    df.write.mode("errorifexists").partitionBy(partition_col).parquet(run_dir)
    back = spark.read.schema(df.schema).parquet(run_dir).select(*df.columns)
    values = sorted(r[0] for r in back.select(partition_col).distinct().collect())
    doc = {"run_id": run_id, "run_dir": run_dir, "partition_column": partition_col, "values": values}
    create_text(spark, f"{root}/manifests/{_stamp()}-{run_id}.json", json.dumps(doc, indent=2))
    return back


def current_partition_table(spark: SparkSession, root: str, value: str) -> DataFrame | None:
    """The published table of one partition value, or None if never published."""
    for name in reversed([n for n in list_names(spark, f"{root}/manifests") if n.endswith(".json")]):
        doc = json.loads(read_text(spark, f"{root}/manifests/{name}"))
        if value in doc["values"]:
            run = spark.read.parquet(doc["run_dir"])
            return run.where(F.col(doc["partition_column"]) == value)
    return None


def new_run_id() -> str:
    """A name for a run's folder: when it began, and a random part."""
    return f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"


def _stamp() -> str:
    return dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%fZ")


def constraint_violations(rows: dict[str, DataFrame], whole: dict[str, DataFrame] | None = None) -> dict[str, int]:
    """Non-zero counters of the not-null, unique, range and foreign-key jobs.

    ``rows`` are the rows to check and ``whole`` the tables that they belong to, if
    those hold more: keys must be unique and references found in them. The four
    jobs only read written tables, so they run side by side.
    """
    whole = whole or rows
    checks = (
        (validation.validate_not_null(rows), ("table_name", "column_name")),
        (validation.validate_unique(whole), ("table_name", "key_columns")),
        (validation.validate_check(rows), ("table_name", "column_name")),
        (validation.validate_foreign_key(whole), ("child_table", "child_column")),
    )
    found: dict[str, int] = {}
    with ThreadPoolExecutor(max_workers=len(checks)) as pool:
        futures = [(pool.submit(df.where(F.col("violations") > 0).collect), labels) for df, labels in checks]
        for future, labels in futures:
            for row in future.result():
                found[".".join(str(row[c]) for c in labels)] = int(row["violations"])
    return found


def _register(spark: SparkSession, tables: dict[str, str]) -> None:
    for namespace in ("raw", "dw", "mart"):
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {namespace}")
    for name, path in tables.items():
        if spark.catalog.tableExists(name):
            spark.sql(f"ALTER TABLE {name} SET LOCATION '{path}'")
            spark.sql(f"REFRESH TABLE {name}")
        else:
            spark.sql(f"CREATE TABLE {name} USING parquet LOCATION '{path}'")
    spark.sql(f"CREATE OR REPLACE VIEW mart.sales_by_month AS {SALES_BY_MONTH_VIEW}")
    spark.sql(f"CREATE OR REPLACE VIEW mart.sales_by_category AS {SALES_BY_CATEGORY_VIEW}")


def build_and_publish(
    spark: SparkSession,
    records: DataFrame,
    root: str | None = None,
    imported_at: dt.datetime | None = None,
    on_stage: Callable[[str], None] | None = None,
    register: bool = True,
) -> Published:
    """Stage, load, validate and publish the whole warehouse from export records.

    ``records`` has file_name, record_no and the 50 export columns.
    ``on_stage(name)`` is called after each table is written, before the
    next load starts (for progress reports). Raises ``LoadRejected`` and
    publishes nothing when a load or a constraint fails; the previously
    published run stays current.
    """
    root = root or warehouse_root(spark)
    run_id = new_run_id()
    run_dir = f"{root}/runs/{run_id}"
    ts = imported_at or run_timestamp()
    notify = on_stage or (lambda name: None)

    raw = number_raw_rows(raw_rows(records)).withColumn("imported_at", F.lit(ts).cast("timestamp"))
    raw = write_raw(raw.select(*RAW_COLUMNS), table_path(run_dir, RAW_TABLE))
    notify(RAW_TABLE)
    staging = Staging(f"{run_dir}/_work")

    def stage(name: str, df: DataFrame) -> DataFrame:
        path = table_path(run_dir, f"dw.{name}")
        if name == "fact_sales":
            df = by_date(df)
        df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
        notify(f"dw.{name}")
        return spark.read.parquet(path)

    wh = build_warehouse(raw, stage, staging=staging)
    report_path = f"{run_dir}/mart/quality_report"
    with ThreadPoolExecutor(max_workers=1) as pool:
        # The report is written while the constraints are counted; it is
        # published only if they all hold.
        report = pool.submit(quality.quality_report(raw, wh).coalesce(1).write.mode("errorifexists").parquet, report_path)
        broken = {f"{RAW_TABLE}.{r.column_name}": r.violations for r in validation.validate_raw(raw).where("violations > 0").collect()}
        broken |= constraint_violations(wh)
        report.result()
    if broken:
        raise LoadRejected("warehouse constraints", broken)
    notify("mart.quality_report")

    tables = {name: table_path(run_dir, name) for name in PUBLISHED_TABLES}
    tables["mart.quality_report"] = report_path
    done = write_manifest(spark, root, run_id, run_dir, tables)
    notify("published")
    if register:
        _register(spark, tables)
    return done


def build_per_scope(
    spark: SparkSession,
    raw: DataFrame,
    scope: str,
    root: str,
    rejections,
) -> dict[str, DataFrame]:
    """Build and write one warehouse per value of ``scope``, all in one pass.

    Each table is written to a fresh run folder partitioned by the scope
    column and read back before the loads that depend on it. A manifest then
    names the run for every scope value that passed all its loads; values
    recorded in ``rejections`` are left out of the manifest.
    """
    run_id = new_run_id()
    run_dir = f"{root}/runs/{run_id}"

    def stage(name: str, df: DataFrame) -> DataFrame:
        path = f"{run_dir}/{name}"
        # Rows of a scope value are brought together, or each task would write a file for each value.
        df.hint("rebalance", F.col(scope)).write.mode("errorifexists").partitionBy(scope).parquet(path)
        return spark.read.schema(df.schema).parquet(path).select(*df.columns)

    built = {RAW_TABLE: stage("mock_data", raw)}
    staging = Staging(f"{run_dir}/_work")
    wh = build_warehouse(built[RAW_TABLE], stage, scope=scope, rejections=rejections, staging=staging)
    built.update({f"dw.{name}": df for name, df in wh.items()})
    passed = sorted(
        r[0] for r in rejections.keep(built[RAW_TABLE]).select(scope).distinct().collect()
    )
    doc = {"run_id": run_id, "run_dir": run_dir, "partition_column": scope, "values": passed}
    create_text(spark, f"{root}/manifests/{_stamp()}-{run_id}.json", json.dumps(doc, indent=2))
    return built


def scoped_row_counts(built: dict[str, DataFrame], scopes: DataFrame, scope: str, rejections) -> DataFrame:
    """(scope, table_name, row_count) for every scope value that passed, 0 for empty tables."""
    names = list(PUBLISHED_TABLES)
    grid = rejections.keep(scopes).select(scope, F.explode(F.array(*[F.lit(n) for n in names])).alias("table_name"))
    counts = None
    for name in names:
        part = built[name].groupBy(scope).agg(F.count(F.lit(1)).alias("row_count")).withColumn(
            "table_name", F.lit(name)
        )
        counts = part if counts is None else counts.unionByName(part)
    joined = grid.join(counts, [scope, "table_name"], "left")
    return joined.select(scope, "table_name", F.coalesce("row_count", F.lit(0)).cast("long").alias("row_count"))


def published_row_counts(spark: SparkSession, published: Published) -> DataFrame:
    """(table_name, row_count) of the ten published tables, in load order."""
    parts = [
        spark.read.parquet(published.tables[name])
        .agg(F.count(F.lit(1)).alias("row_count"))
        .select(F.lit(name).alias("table_name"), "row_count")
        for name in PUBLISHED_TABLES
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def records_received_by(records: DataFrame, files: DataFrame, cutoff: dt.datetime) -> DataFrame:
    """Records of the files received at or before ``cutoff``; later files are ignored.

    A semi join against the (small) file listing: no record columns move.
    """
    taken = files.where(F.col("received_at") <= F.lit(cutoff).cast("timestamp")).select("file_name")
    return records.join(taken, "file_name", "left_semi")

