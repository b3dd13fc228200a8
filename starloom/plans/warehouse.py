"""The whole pet-store warehouse as one composition of the loads.

Three dependency levels: seven independent dimensions, then products (which
need both category dimensions and suppliers), then facts (which need
customers, sellers, products and stores).

``build_warehouse`` returns the nine tables as lazy DataFrames.
``stage_warehouse`` writes each table to a run folder as soon as it is
built and lets the later loads read the written Parquet: every table is
computed once, the lineage is cut at each level, and a lost executor
recomputes at most one load.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame

from starloom.operators.staging import Staging
from starloom.plans import dimensions as D
from starloom.plans.facts import fact_sales

# Warehouse table names in load order, without their namespace.
TABLE_ORDER = (
    "dim_date",
    "dim_product_category",
    "dim_pet_category",
    "dim_customer",
    "dim_seller",
    "dim_store",
    "dim_supplier",
    "dim_product",
    "fact_sales",
)

Stage = Callable[[str, DataFrame], DataFrame]


def _lazy(name: str, df: DataFrame) -> DataFrame:
    return df


# The seven loads that read raw rows only, and so can run side by side.
INDEPENDENT_LOADS: dict[str, Callable[[DataFrame], DataFrame]] = {
    "dim_date": D.dim_date,
    "dim_product_category": D.dim_product_category,
    "dim_pet_category": D.dim_pet_category,
    "dim_customer": D.dim_customer,
    "dim_seller": D.dim_seller,
    "dim_store": D.dim_store,
    "dim_supplier": D.dim_supplier,
}


def build_dimensions(
    raw: DataFrame,
    stage: Stage = _lazy,
    parallel: int = 4,
    scope: str | None = None,
    rejections: D.Rejections | None = None,
    staging=None,
) -> dict[str, DataFrame]:
    """The seven dimensions that depend on raw rows only, plus products.

    ``stage(name, df)`` is applied to each table as it is built and its
    result is what later loads read. The independent loads submit their
    Spark jobs from ``parallel`` driver threads, so the cluster works on
    several of them at once; any rejection is raised after all have finished.
    With ``scope`` one warehouse is built per scope value (see
    ``starloom.plans.dimensions``).
    """

    def load(name: str) -> DataFrame:
        return stage(name, INDEPENDENT_LOADS[name](raw, scope, rejections, staging))

    if parallel > 1:
        with ThreadPoolExecutor(max_workers=parallel) as pool:
            futures = {name: pool.submit(load, name) for name in INDEPENDENT_LOADS}
            wh = {name: f.result() for name, f in futures.items()}
    else:
        wh = {name: load(name) for name in INDEPENDENT_LOADS}
    wh["dim_product"] = stage(
        "dim_product",
        D.dim_product(
            raw, wh["dim_product_category"], wh["dim_pet_category"], wh["dim_supplier"], scope, rejections, staging
        ),
    )
    return wh


def build_warehouse(
    raw: DataFrame,
    stage: Stage = _lazy,
    scope: str | None = None,
    rejections: D.Rejections | None = None,
    staging=None,
) -> dict[str, DataFrame]:
    """All nine warehouse tables from raw rows, in ``TABLE_ORDER``.

    Raises ``LoadRejected`` as soon as one load breaks a rule, unless a
    ``rejections`` collector is given for a scoped build.
    """
    wh = build_dimensions(raw, stage, scope=scope, rejections=rejections, staging=staging)
    wh["fact_sales"] = stage(
        "fact_sales",
        fact_sales(
            raw, wh["dim_customer"], wh["dim_seller"], wh["dim_product"], wh["dim_store"], scope, rejections, staging
        ),
    )
    return {name: wh[name] for name in TABLE_ORDER}


def parquet_stage(run_dir: str) -> Stage:
    """A stage that writes each table to ``<run_dir>/<name>`` and reads it back.

    The folders must not exist yet; nothing is overwritten.
    """

    def stage(name: str, df: DataFrame) -> DataFrame:
        path = f"{run_dir.rstrip('/')}/{name}"
        df.write.mode("errorifexists").parquet(path)
        return df.sparkSession.read.parquet(path)

    return stage


def stage_warehouse(raw: DataFrame, run_dir: str, staging: Staging | None = None) -> dict[str, DataFrame]:
    """Build all nine tables, writing each to ``run_dir`` before its dependants.

    With ``staging`` the inputs that a load both counts and keys are written
    once as well.
    """
    return build_warehouse(raw, parquet_stage(run_dir), staging=staging)
