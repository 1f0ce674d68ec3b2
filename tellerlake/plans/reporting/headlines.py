"""Publish all dashboard pages after a refresh and record headline metrics for each run."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerlake.functions.times import time_literal
from tellerlake.functions.values import money_total, zero_if_null
from tellerlake.operators.frames import alias_columns, union_all
from tellerlake.plans.reporting import dashboards
from tellerlake.plans.warehouse.refresh import iter_warehouse_runs
from tellerlake.plans.warehouse.store import Warehouse
from tellerlake.runs import DEFAULT_RUNS, Run
from tellerlake.session import run_in_parallel
from tellerlake.sources.inputs import read_input
from tellerlake.sources.tables import Table

# Per page: a row filter and a mapping from each headline metric to the column it sums.
HEADLINE_METRICS = {
    "customer_kpis": (
        "true",
        {
            "customers": "customers",
            "active_customers": "active_customers",
            "total_balance": "total_balance",
            "customer_amount": "total_amount",
        },
    ),
    "account_activity": (
        "rollup_level = 7",
        {
            name: name
            for name in ("accounts", "idle_accounts", "deposits", "withdrawals")
        },
    ),
    "fraud_metrics": (
        "fraud_flag <> 'NORMAL'",
        {
            "flagged": "transactions",
            "flagged_amount": "total_amount",
            "confirmed": "confirmed",
        },
    ),
    "transaction_trends": (
        "true",
        {name: name for name in ("transactions", "failed", "completed_amount")},
    ),
}


def publish_dashboard(warehouse: Warehouse, reviews: DataFrame, run: Run) -> DataFrame:
    """Write the four pages under ``dashboard/`` and return headline metrics for all runs so far.

    Reads only the published marts and fact table from the warehouse. Idempotent per run.
    """
    spark = warehouse.spark
    dashboard_dir = f"{warehouse.folder.path}/dashboard"
    if run.loaded_before:
        reviews = reviews.filter(F.col("reviewed_at") < time_literal(run.loaded_before))
    pages = {
        "customer_kpis": dashboards.compute_customer_kpis(
            warehouse.read("customer_summary")
        ),
        "account_activity": dashboards.build_account_cube(
            warehouse.read("account_summary")
        ),
        "fraud_metrics": dashboards.compute_fraud_metrics(
            warehouse.read("fraud_monitoring"), reviews
        ),
        "transaction_trends": dashboards.compute_transaction_trends(
            warehouse.read("fact_transactions")
        ),
    }

    def publish_page(name: str) -> DataFrame:
        page_table, (row_filter, metrics) = (
            Table(spark, f"{dashboard_dir}/{name}"),
            HEADLINE_METRICS[name],
        )
        page_table.replace(pages[name], run.label)
        return page_table.read().filter(row_filter).select(*alias_columns(**metrics))

    page_metrics = union_all(run_in_parallel(spark, publish_page, pages))
    totals = {
        name: (
            money_total(name)
            if dtype.startswith("decimal")
            else zero_if_null(F.sum(name))
        )
        for name, dtype in page_metrics.dtypes
    }
    headlines = Table(spark, f"{dashboard_dir}/headlines")
    headlines.append(
        page_metrics.agg(*alias_columns(run_time=time_literal(run.time), **totals)),
        run.label,
    )
    return headlines.read()


def dashboard_refresh(
    spark: SparkSession,
    data_dir: str,
    runs: Sequence[Run] = DEFAULT_RUNS,
    output_dir: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Publish the dashboard from the warehouse after each run and return its headline metrics."""
    reviews = read_input(spark, data_dir, "fraud_reviews")
    for warehouse, run in iter_warehouse_runs(
        spark, data_dir, runs, output_dir, warehouse_dir
    ):
        headlines = publish_dashboard(warehouse, reviews, run)
    return headlines
