"""Intermediate aggregates for the marts, before the dimension joins.

The marts drop rows with unmatched or null IDs. These aggregates retain them, so they reconcile
with the full fact or dimension table and explain any shortfall in a mart's totals.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tellerlake.feeds import ACCOUNTS, TRANSACTIONS
from tellerlake.plans.warehouse.dimensions import backfill_dimension
from tellerlake.plans.warehouse.facts import prepare_fact_rows, rebuilt_fact
from tellerlake.plans.warehouse.marts import (
    aggregate_activity,
    aggregate_hourly_activity,
    aggregate_customer_holdings,
)
from tellerlake.plans.warehouse.staging import read_silver
from tellerlake.runs import DEFAULT_RUNS, Run


def account_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate transactions by account ID, including IDs missing from the dimension."""
    return aggregate_activity(
        prepare_fact_rows(read_silver(spark, data_dir, TRANSACTIONS)), "account_id"
    )


def customer_activity(
    spark: SparkSession, data_dir: str, runs: Sequence[Run] = DEFAULT_RUNS
) -> DataFrame:
    """Aggregate transactions by customer ID, grouping those without a customer under null."""
    return aggregate_activity(rebuilt_fact(spark, data_dir, runs), "customer_id").drop(
        "avg_transaction"
    )


def customer_holdings(
    spark: SparkSession, data_dir: str, runs: Sequence[Run] = DEFAULT_RUNS
) -> DataFrame:
    """Aggregate current accounts by customer ID, including IDs with no matching customer."""
    return aggregate_customer_holdings(
        backfill_dimension(spark, data_dir, ACCOUNTS, runs)
    )


def hourly_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count transactions by account and clock hour, as used by the high-frequency flag."""
    return aggregate_hourly_activity(
        prepare_fact_rows(read_silver(spark, data_dir, TRANSACTIONS))
    )
