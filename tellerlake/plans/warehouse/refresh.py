"""Scheduled refresh: ingest landing files, then rebuild, merge and validate the warehouse."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tellerlake.functions.times import time_literal
from tellerlake.operators.frames import union_all
from tellerlake.plans.warehouse.store import Warehouse
from tellerlake.runs import DEFAULT_RUNS, DEFAULT_TIME, Run
from tellerlake.sources.landing_store import LandingInventory
from tellerlake.sources.tables import output_path


def iter_warehouse_runs(
    spark: SparkSession,
    data_dir: str,
    runs: Sequence[Run],
    output_dir: str | None,
    warehouse_dir: str | None = None,
    warehouse_cls: type[Warehouse] = Warehouse,
) -> Iterator[tuple[Warehouse, Run]]:
    """Refresh a warehouse for each run, yielding after each refresh for downstream jobs.

    If ``warehouse_dir`` is set, yield that warehouse once with its latest run, without refreshing.
    """
    if warehouse_dir:
        warehouse = warehouse_cls(spark, warehouse_dir)
        yield warehouse, warehouse.last_run()
        return
    warehouse = warehouse_cls(
        spark, output_path(spark, output_dir, "warehouse"), data_dir
    )
    for run in runs:
        warehouse.refresh(run)
        yield warehouse, run


def warehouse_full_refresh(
    spark: SparkSession,
    data_dir: str,
    now: datetime = DEFAULT_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Load the pending files, build and validate a warehouse, and return its control totals."""
    warehouse = Warehouse(spark, output_path(spark, output_dir, "warehouse"), data_dir)
    warehouse.refresh(Run(now), LandingInventory(spark, data_dir))
    return warehouse.control_totals()


def warehouse_incremental_refresh(
    spark: SparkSession,
    data_dir: str,
    runs: Sequence[Run] = DEFAULT_RUNS,
    output_dir: str | None = None,
) -> DataFrame:
    """Refresh a warehouse incrementally and return its control totals after each run."""
    return union_all(
        warehouse.control_totals().select(time_literal(run.time).alias("run_time"), "*")
        for warehouse, run in iter_warehouse_runs(spark, data_dir, runs, output_dir)
    )


def warehouse_refresh_restart(
    spark: SparkSession,
    data_dir: str,
    runs: Sequence[Run] = DEFAULT_RUNS,
    output_dir: str | None = None,
) -> DataFrame:
    """Simulate failures in two of three runs, restart both, and return the account mart.

    The second run is interrupted between the history and fact merges, and the third between the
    fact merge and the mart build. Each restart recovers from persisted state only.
    """
    warehouse_dir = output_path(spark, output_dir, "warehouse")
    first_run, second_run, third_run = runs

    warehouse = Warehouse(spark, warehouse_dir, data_dir)
    warehouse.refresh(first_run)
    warehouse.rebuild_silver(second_run)
    warehouse.merge_histories(second_run)

    warehouse = Warehouse(spark, warehouse_dir, data_dir)
    warehouse.refresh(second_run)
    warehouse.rebuild_silver(third_run)
    warehouse.merge_histories(third_run)
    warehouse.rebuild_dimensions(third_run)
    warehouse.merge_fact(third_run)

    warehouse = Warehouse(spark, warehouse_dir, data_dir)
    warehouse.refresh(third_run)
    return warehouse.read("account_summary")
