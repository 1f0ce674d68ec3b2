"""Detect suspicious transaction patterns within a single account or customer."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerlake.functions.times import seconds_between, time_bucket
from tellerlake.functions.values import MONEY_TOTAL_TYPE, money_total
from tellerlake.operators.frames import lookup, alias_columns
from tellerlake.operators.percentiles import percentile, rank_distinct_values
from tellerlake.operators.scan import previous_row, scan
from tellerlake.operators.temporal import (
    aggregate_activity_spans,
    sum_covering_intervals,
    with_session_start,
)
from tellerlake.plans.warehouse.marts import (
    HIGH_FREQUENCY_COUNT,
    HIGH_VALUE_AMOUNT,
    aggregate_hourly_activity,
    with_hour,
)
from tellerlake.sources.inputs import read_input

HOUR = timedelta(hours=1)


def detect_rolling_bursts(
    transactions: DataFrame, burst_size: int = HIGH_FREQUENCY_COUNT
) -> DataFrame:
    """Find transactions whose account's trailing 60-minute count is at least ``burst_size``.

    A 60-minute window spans at most two calendar hours. Cheap hourly counts prune every hour that
    is not in an adjacent pair reaching ``burst_size``, so only the rest are sorted and scanned.
    """
    valid_transactions = transactions.dropna(
        subset=["account_id", "transaction_date"]
    ).select("transaction_id", "account_id", "transaction_date", "amount")
    pair_starts = "array(transaction_hour, transaction_hour - INTERVAL 1 HOUR)"
    candidate_hours = (
        aggregate_hourly_activity(valid_transactions)
        .selectExpr("*", f"explode({pair_starts}) AS pair")
        .selectExpr(
            "account_id",
            "transaction_hour",
            "transactions_per_hour AS calendar_hour_count",
            "sum(transactions_per_hour) OVER (PARTITION BY account_id, pair) AS pair_count",
        )
        .filter(F.col("pair_count") >= burst_size)
        .drop("pair_count")
        .distinct()
    )
    candidates = lookup(
        with_hour(valid_transactions),
        candidate_hours,
        ["account_id", "transaction_hour"],
        "inner",
    )
    trailing_totals = sum_covering_intervals(
        candidates.drop("amount", "transaction_hour"),
        candidates,
        keys=["account_id"],
        time="transaction_date",
        probe_id="transaction_id",
        start=F.col("transaction_date"),
        end=F.col("transaction_date") + F.lit(HOUR),
        trailing_count=F.lit(1),
        trailing_amount=F.col("amount"),
    )
    return trailing_totals.filter(F.col("trailing_count") >= burst_size).selectExpr(
        "transaction_id",
        "account_id",
        "transaction_date",
        "trailing_count",
        f"CAST(trailing_amount AS {MONEY_TOTAL_TYPE}) AS trailing_amount",
        "calendar_hour_count",
        f"calendar_hour_count < {burst_size:d} AS missed_by_hourly_rule",
    )


def detect_deposit_structuring(
    accounts: DataFrame,
    transactions: DataFrame,
    min_amount: int = 9_000,
    gap: timedelta = timedelta(hours=24),
    min_deposits: int = 3,
) -> DataFrame:
    """Find a customer's repeated deposits just below the high-value amount, at most ``gap`` apart."""
    near_threshold = transactions.filter(
        "transaction_type = 'DEPOSIT' AND transaction_status = 'COMPLETED'"
        " AND transaction_date IS NOT NULL"
    ).filter((F.col("amount") >= min_amount) & (F.col("amount") < HIGH_VALUE_AMOUNT))
    owners = accounts.select("account_id", "customer_id")
    deposits = lookup(near_threshold, owners, ["account_id"], "inner")
    spans = aggregate_activity_spans(deposits, ["customer_id"], "transaction_date", gap)
    sessions = with_session_start(spans, ["customer_id"], gap).select(
        "customer_id",
        time_bucket(F.col("first_time"), gap).alias("span"),
        "session_start",
    )
    bucketed_deposits = deposits.withColumn(
        "span", time_bucket(F.col("transaction_date"), gap)
    )
    return (
        lookup(bucketed_deposits, sessions, ["customer_id", "span"])
        .groupBy("customer_id", *alias_columns(first_deposit="session_start"))
        .agg(
            *alias_columns(
                last_deposit="max(transaction_date)",
                deposits="count(*)",
                accounts="count(DISTINCT account_id)",
                total_amount=money_total("amount"),
            )
        )
        .filter(F.col("deposits") >= min_deposits)
    )


def detect_amount_outliers(
    transactions: DataFrame, min_transactions: int = 10, mad_threshold: int = 10
) -> DataFrame:
    """Find amounts over ``mad_threshold`` median absolute deviations above the account's median."""
    account_keys = ["account_id"]
    completed = transactions.filter("transaction_status = 'COMPLETED'").select(
        "transaction_id", "account_id", "amount"
    )
    medians = (
        rank_distinct_values(completed, account_keys, "amount")
        .filter(F.col("value_count") >= min_transactions)
        .groupBy("account_id")
        .agg(*alias_columns(median_amount=percentile("amount", 50)))
    )
    deviations = lookup(completed, medians, account_keys, "inner").withColumn(
        "distance", F.expr("abs(amount - median_amount)")
    )
    median_deviations = (
        rank_distinct_values(deviations, medians.columns, "distance")
        .groupBy(*medians.columns)
        .agg(*alias_columns(spread=percentile("distance", 50)))
    )
    return (
        lookup(completed, median_deviations.filter("spread > 0"), account_keys, "inner")
        .filter(f"amount - median_amount > {mad_threshold:d} * spread")
        .selectExpr(
            *completed.columns,
            "median_amount",
            "CAST(spread AS decimal(18,2)) AS median_deviation",
            "double(amount - median_amount) / double(spread) AS score",
        )
    )


def detect_duplicate_payments(
    transactions: DataFrame, lookback: timedelta = timedelta(seconds=60)
) -> DataFrame:
    """Find payments repeated with the same account, type, amount and payee within ``lookback``."""
    match_keys = ["account_id", "transaction_type", "amount", "related_account_id"]
    order = ["transaction_date", "transaction_id"]
    payments = transactions.filter(
        "transaction_date IS NOT NULL AND transaction_status <> 'FAILED'"
    )
    gap = seconds_between(F.col("previous.transaction_date"), F.col("transaction_date"))
    return (
        scan(
            payments.select(*match_keys, *order),
            match_keys,
            order,
            previous=previous_row(*order),
        )
        .withColumn("gap_seconds", gap)
        .filter(F.col("gap_seconds") <= lookback.total_seconds())
        .selectExpr(
            "transaction_id",
            "previous.transaction_id AS previous_transaction_id",
            "account_id",
            "amount",
            "transaction_date",
            "gap_seconds",
        )
    )


def fraud_rolling_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag ten or more transactions in any rolling 60-minute window, even across calendar hours."""
    return detect_rolling_bursts(read_input(spark, data_dir, "src_transactions"))


def fraud_split_deposits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find customers who repeatedly deposit just below the high-value amount, across accounts."""
    accounts = read_input(spark, data_dir, "src_accounts")
    return detect_deposit_structuring(
        accounts, read_input(spark, data_dir, "src_transactions")
    )


def fraud_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag amounts that are far above the account's median."""
    return detect_amount_outliers(read_input(spark, data_dir, "src_transactions"))


def fraud_duplicate_payments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate payments entered under different IDs within a minute."""
    return detect_duplicate_payments(read_input(spark, data_dir, "src_transactions"))
