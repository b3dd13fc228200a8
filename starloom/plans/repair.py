"""Repairing a stored warehouse that was loaded without constraints.

Members that a dimension holds several times become one, references follow, and
sales that cannot be linked, or that repeat another, are set aside with the
reason. The stored tables are only read; the repaired ones are new.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starloom.operators.checks import LoadRejected
from starloom.operators.staging import Staging
from starloom.plans.quality import FACT_LINKS, warehouse_audit
from starloom.plans.validation import business_key

#: What a reference column points to.
_DIMENSION_OF = {
    "customer_key": "dim_customer",
    "seller_key": "dim_seller",
    "product_key": "dim_product",
    "store_key": "dim_store",
    "supplier_key": "dim_supplier",
    "product_category_key": "dim_product_category",
    "pet_category_key": "dim_pet_category",
}

KEPT = "kept"


@dataclass
class Repaired:
    """The repaired tables, the sales set aside with their ``reason``, and the audit of the result."""

    tables: dict[str, DataFrame]
    set_aside: DataFrame
    audit: DataFrame


def survivors(members: DataFrame, key: str, identity: tuple[str, ...]) -> DataFrame:
    """(old_key, survivor): for every member, the lowest key among those with the same identity."""
    same = Window.partitionBy(*identity)
    moved = members.select(F.col(key).alias("old_key"), F.min(key).over(same).alias("survivor"))
    return moved.groupBy("old_key").agg(F.min("survivor").alias("survivor"))


def _redirect(rows: DataFrame, key: str, moves: DataFrame) -> DataFrame:
    """Point ``key`` at the surviving member; keys of no member stay as they are."""
    redirected = rows.join(moves, rows[key] == moves["old_key"], "left")
    return redirected.withColumn(key, F.coalesce("survivor", key)).select(rows.columns)


def _linked(facts: DataFrame, calendar: DataFrame, moves: Mapping[str, DataFrame]) -> DataFrame:
    """Facts with moved keys and a ``reason`` where a dimension key is NULL or unknown."""
    reason = F.lit(None).cast("string")
    columns = facts.columns
    dates = calendar.select(F.col("date_key").alias("old_key"), F.col("date_key").alias("survivor")).distinct()
    for key, dimension in FACT_LINKS:
        members = moves.get(dimension, dates).select("old_key", F.col("survivor").alias("found"))
        facts = facts.join(members, facts[key] == members["old_key"], "left").drop("old_key")
        name = key.removesuffix("_key")
        reason = F.coalesce(reason, F.when(F.col(key).isNull(), f"no {name}").when(F.col("found").isNull(), f"unknown {name}"))
        facts = facts.withColumn("reason", reason).withColumn(key, F.coalesce("found", key)).select(*columns, "reason")
        reason = F.col("reason")
    return facts


def _one_per_sale(facts: DataFrame) -> DataFrame:
    """Mark every linked sale but the one with the lowest sale_key of each file and id; the rest of the reasons stay."""
    others = [c for c in facts.columns if c != "reason"]
    same = Window.partitionBy("source_file", "source_sale_id", F.col("reason").isNull()).orderBy("sale_key", *others)
    repeated = F.when(F.row_number().over(same) > 1, F.lit("repeated sale")).otherwise(F.lit(KEPT))
    return facts.withColumn("reason", F.coalesce("reason", repeated))


def repair_warehouse(stored: Mapping[str, DataFrame], root: str) -> Repaired:
    """Write repaired copies of a warehouse's tables under ``root``, a new folder.

    Of the members of a dimension with equal business keys, the one with the lowest
    surrogate key stays as it is, and references to the others move to it. The
    calendar stays unchanged. A sale is set aside if its date, customer, seller,
    product or store key is NULL or unknown to the stored dimension, or if it
    repeats the file and id of a kept sale with a lower key. Raises
    ``LoadRejected`` if the repaired tables fail the warehouse audit.
    """
    spark = stored["fact_sales"].sparkSession
    staging = Staging(f"{root}/_work")

    def write(name: str, rows: DataFrame) -> DataFrame:
        rows.write.mode("errorifexists").parquet(f"{root}/{name}")
        return spark.read.parquet(f"{root}/{name}")

    tables = {"dim_date": write("dim_date", stored["dim_date"])}
    moves = {}
    for key, name in _DIMENSION_OF.items():
        identity = business_key(name, stored[name].columns)
        moves[name] = staging.stage(survivors(stored[name], key, identity), name)
    for key, name in _DIMENSION_OF.items():
        rows = stored[name]
        first = Window.partitionBy(*business_key(name, rows.columns)).orderBy(key, *[c for c in rows.columns if c != key])
        rows = rows.withColumn("__nth", F.row_number().over(first)).where("__nth = 1").drop("__nth")
        for reference in _DIMENSION_OF:
            if reference != key and reference in rows.columns:
                rows = _redirect(rows, reference, moves[_DIMENSION_OF[reference]])
        tables[name] = write(name, rows)

    facts = _one_per_sale(_linked(stored["fact_sales"], stored["dim_date"], moves))
    facts.write.mode("errorifexists").partitionBy("reason").parquet(f"{root}/fact_sales")
    judged = spark.read.schema(facts.schema).parquet(f"{root}/fact_sales")
    tables["fact_sales"] = judged.where(F.col("reason") == KEPT).drop("reason")
    audit = write("audit", warehouse_audit(tables).coalesce(1))
    failed = {r.check_name: r.details for r in audit.where("status <> 'PASS'").collect()}
    if failed:
        raise LoadRejected("repaired warehouse", failed)
    return Repaired(tables, judged.where(F.col("reason") != KEPT), audit)
