"""Detect suspicious outflows shortly after a large inflow or a change of contact details."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerlake.functions.times import MICROSECOND
from tellerlake.operators.frames import lookup, alias_columns
from tellerlake.operators.latest import latest_by_key
from tellerlake.operators.scan import preceding_max, running_sum
from tellerlake.operators.temporal import as_of_join, probe_timeline
from tellerlake.plans.history.customer_trail import customer_change_trail
from tellerlake.sources.inputs import read_input

DAY = timedelta(hours=24)

DATED_OUTFLOW_FILTER = (
    "transaction_type IN ('WITHDRAWAL', 'TRANSFER') AND transaction_date IS NOT NULL"
)


def detect_pass_throughs(
    transactions: DataFrame,
    min_inflow: int = 1_000,
    lookback: timedelta = DAY,
    min_percent: int = 90,
) -> DataFrame:
    """Find outflows that move nearly all of their account's latest large incoming transfer."""
    completed = transactions.filter("transaction_status = 'COMPLETED'")
    large_transfers = completed.filter(
        "transaction_type = 'TRANSFER' AND related_account_id IS NOT NULL"
    ).filter(F.col("amount") >= min_inflow)
    dedup_keys = ["related_account_id", "transaction_date"]
    inflows = latest_by_key(large_transfers, dedup_keys, ["transaction_id"]).select(
        *alias_columns(
            account_id="related_account_id",
            # Shift the time so that an inflow matches only strictly later outflows.
            outflow_time=F.col("transaction_date") + F.lit(MICROSECOND),
            inflow_id="transaction_id",
            inflow_amount="amount",
            inflow_time="transaction_date",
        )
    )
    outflows = (
        completed.filter(DATED_OUTFLOW_FILTER)
        .filter(F.col("amount") >= min_inflow * min_percent // 100)
        .selectExpr(
            "transaction_id AS outflow_id",
            "account_id",
            "amount AS outflow_amount",
            "transaction_date AS outflow_time",
        )
    )
    return (
        as_of_join(outflows, inflows, ["account_id"], "outflow_time", "outflow_id")
        .filter(F.col("outflow_time") <= F.col("inflow_time") + F.lit(lookback))
        .filter(f"outflow_amount * 100 >= inflow_amount * {min_percent:d}")
        .filter("outflow_amount <= inflow_amount")
        .select(
            "outflow_id",
            "inflow_id",
            "account_id",
            "outflow_amount",
            "inflow_amount",
            "outflow_time",
            "inflow_time",
        )
    )


def detect_outflows_after_contact_change(
    audit_trail: DataFrame,
    accounts: DataFrame,
    transactions: DataFrame,
    min_amount: int = 5_000,
    lookback: timedelta = DAY,
) -> DataFrame:
    """Find large outflows at most ``lookback`` after the account owner's email or phone changed."""
    large_outflows = transactions.filter(DATED_OUTFLOW_FILTER).filter(
        F.col("amount") >= min_amount
    )
    owners = accounts.select("account_id", "customer_id")
    outflows = lookup(large_outflows, owners, ["account_id"], "inner").select(
        "transaction_id", "account_id", "customer_id", "amount", "transaction_date"
    )
    # Emit +1 at each change and -1 just after its lookback period, so both ends are inclusive.
    deltas = (
        audit_trail.filter(
            "column_name IN ('email', 'phone') AND changed_at IS NOT NULL"
        )
        .withColumn("expired_at", F.col("changed_at") + F.lit(lookback + MICROSECOND))
        .selectExpr(
            "*", "stack(2, changed_at, 1, expired_at, -1) AS (transaction_date, step)"
        )
        .groupBy("customer_id", "transaction_date")
        .agg(*alias_columns(step="sum(step)", changed_at="max(changed_at)"))
    )
    return probe_timeline(
        outflows,
        deltas,
        keys=["customer_id"],
        time="transaction_date",
        probe_id="transaction_id",
        contact_changes=running_sum(F.col("step")),
        last_change=preceding_max(F.col("changed_at")),
    ).filter("contact_changes > 0")


def fraud_pass_through(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find accounts that pay out nearly all of a large incoming transfer within a day."""
    return detect_pass_throughs(read_input(spark, data_dir, "src_transactions"))


def fraud_after_contact_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag possible account takeovers: large outflows within a day of an email or phone change."""
    return detect_outflows_after_contact_change(
        customer_change_trail(spark, data_dir),
        read_input(spark, data_dir, "src_accounts"),
        read_input(spark, data_dir, "src_transactions"),
    )
