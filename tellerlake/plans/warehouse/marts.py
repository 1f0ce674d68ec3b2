"""Data marts for account summaries, customer summaries and fraud monitoring.

Totals are unsigned, include failed and pending transactions, and ignore currency. Transfers are
attributed to the sender only. See `tellerlake.plans.history.ledger` for signed amounts.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerlake.feeds import ACCOUNTS, CUSTOMERS, TRANSACTIONS
from tellerlake.functions.times import start_of_hour
from tellerlake.operators.frames import lookup, alias_columns
from tellerlake.plans.warehouse.dimensions import (
    backfill_dimension,
    get_current_versions,
)
from tellerlake.plans.warehouse.facts import prepare_fact_rows, rebuilt_fact
from tellerlake.plans.warehouse.staging import read_silver
from tellerlake.runs import DEFAULT_RUNS, Run
from tellerlake.session import checkpointed
from tellerlake.sources.tables import publish

HIGH_VALUE_AMOUNT = 10_000
HIGH_FREQUENCY_COUNT = 10

MONITORED_COLUMNS = (
    "transaction_sk",
    "transaction_id",
    "account_id",
    "customer_id",
    "amount",
    "transaction_type",
    "transaction_status",
    "transaction_date",
)


def aggregate_activity(fact: DataFrame, group_key: str) -> DataFrame:
    """Aggregate transaction metrics by account or customer."""
    return fact.groupBy(group_key).agg(
        *alias_columns(
            total_transactions="count(*)",
            total_amount="sum(amount)",
            avg_transaction="avg(amount)",
            deposits="sum(IF(transaction_type = 'DEPOSIT', amount, 0))",
            withdrawals="sum(IF(transaction_type = 'WITHDRAWAL', amount, 0))",
            last_transaction="max(transaction_date)",
        )
    )


def aggregate_customer_holdings(accounts: DataFrame) -> DataFrame:
    """Count each customer's current accounts and sum their balances."""
    return (
        get_current_versions(accounts)
        .groupBy("customer_id")
        .agg(*alias_columns(total_accounts="count(*)", total_balance="sum(balance)"))
    )


def summarize_accounts(accounts: DataFrame, fact: DataFrame) -> DataFrame:
    """Return every current account with its totals, defaulting to 0 if it has no transactions."""
    return (
        get_current_versions(accounts)
        .join(aggregate_activity(fact, "account_id"), "account_id", "left")
        .selectExpr(
            "account_sk",
            "account_id",
            "customer_id",
            "account_type",
            "account_status",
            "currency",
            "balance",
            "created_at",
            "coalesce(total_transactions, 0) AS total_transactions",
            "coalesce(total_amount, 0) AS total_amount",
            "coalesce(avg_transaction, 0) AS avg_transaction",
            "coalesce(deposits, 0) AS deposits",
            "coalesce(withdrawals, 0) AS withdrawals",
            "last_transaction",
        )
    )


def summarize_customers(
    customers: DataFrame, accounts: DataFrame, fact: DataFrame
) -> DataFrame:
    """Join every current customer to pre-aggregated holdings and transaction activity."""
    return _select_customer_mart_columns(
        get_current_versions(customers)
        .join(aggregate_customer_holdings(accounts), "customer_id", "left")
        .join(aggregate_activity(fact, "customer_id"), "customer_id", "left")
    )


def roll_up_customers(customers: DataFrame, account_summary: DataFrame) -> DataFrame:
    """Roll up the account mart into the customer mart without rescanning the fact table.

    Only valid for a fully rebuilt fact table, where each row has its account's current owner.
    """
    sum_columns = ("total_transactions", "total_amount", "deposits", "withdrawals")
    totals = account_summary.groupBy("customer_id").agg(
        *alias_columns(
            total_accounts="count(*)",
            total_balance="sum(balance)",
            **{
                name: F.sum(name).cast(account_summary.schema[name].dataType)
                for name in sum_columns
            },
            last_transaction="max(last_transaction)",
        )
    )
    return _select_customer_mart_columns(
        get_current_versions(customers).join(totals, "customer_id", "left")
    )


def _select_customer_mart_columns(customers_with_totals: DataFrame) -> DataFrame:
    return customers_with_totals.selectExpr(
        "customer_sk",
        "customer_id",
        "first_name",
        "last_name",
        "email",
        "phone",
        "created_at",
        "coalesce(total_accounts, 0) AS total_accounts",
        "coalesce(total_balance, 0) AS current_total_balance",
        "coalesce(total_transactions, 0) AS total_transactions",
        "coalesce(total_amount, 0) AS lifetime_transaction_amount",
        "coalesce(deposits, 0) AS total_deposits",
        "coalesce(withdrawals, 0) AS total_withdrawals",
        "last_transaction",
    )


def with_hour(transactions: DataFrame) -> DataFrame:
    """Add ``transaction_hour``, which is ``transaction_date`` truncated to the hour."""
    return transactions.withColumn(
        "transaction_hour", start_of_hour(F.col("transaction_date"))
    )


def aggregate_hourly_activity(
    transactions: DataFrame, *aggregates: Column
) -> DataFrame:
    """Compute ``transactions_per_hour`` and any extra ``aggregates`` by account and clock hour."""
    return (
        with_hour(transactions)
        .groupBy("account_id", "transaction_hour")
        .agg(*alias_columns(transactions_per_hour="count(*)"), *aggregates)
    )


def with_hourly_count(transactions: DataFrame) -> DataFrame:
    """Add ``transactions_per_hour``, which is null without an account or a date.

    A window would put a flooded hour into one task. Counting first does not, and as most hours
    hold a single transaction, only the others need to be joined back.
    """
    multi_transaction_hours = aggregate_hourly_activity(transactions).filter(
        "transactions_per_hour > 1"
    )
    hourly_count = F.expr(
        "IF(account_id IS NULL OR transaction_date IS NULL, NULL, nvl(transactions_per_hour, 1))"
    )
    return (
        lookup(
            with_hour(transactions),
            multi_transaction_hours,
            ["account_id", "transaction_hour"],
        )
        .withColumn("transactions_per_hour", hourly_count)
        .drop("transaction_hour")
    )


def flag_transactions(
    transactions: DataFrame,
    high_value: int = HIGH_VALUE_AMOUNT,
    high_frequency: int = HIGH_FREQUENCY_COUNT,
) -> DataFrame:
    """Add ``transactions_per_hour`` and ``fraud_flag``.

    Every row in a high-frequency account-hour is flagged, but ``HIGH_VALUE`` takes precedence.
    """
    fraud_flag = (
        F.when(F.col("amount") >= high_value, "HIGH_VALUE")
        .when(F.col("transactions_per_hour") >= high_frequency, "HIGH_FREQUENCY")
        .otherwise("NORMAL")
    )
    return with_hourly_count(transactions).withColumn("fraud_flag", fraud_flag)


def build_marts(
    customers: DataFrame, accounts: DataFrame, fact: DataFrame
) -> dict[str, DataFrame]:
    """Build the three marts from the dimensions and fact table, keyed by mart name."""
    return {
        "account_summary": summarize_accounts(accounts, fact),
        "customer_summary": summarize_customers(customers, accounts, fact),
        "fraud_monitoring": flag_transactions(fact.select(*MONITORED_COLUMNS)),
    }


def rebuild_account_summary(
    spark: SparkSession, data_dir: str, runs: Sequence[Run] = DEFAULT_RUNS
) -> DataFrame:
    """Rebuild the account mart from bronze."""
    fact = prepare_fact_rows(read_silver(spark, data_dir, TRANSACTIONS))
    return summarize_accounts(backfill_dimension(spark, data_dir, ACCOUNTS, runs), fact)


def rebuilt_customer_summary(
    spark: SparkSession, data_dir: str, runs: Sequence[Run] = DEFAULT_RUNS
) -> DataFrame:
    """Rebuild the customer mart from bronze."""
    customers = backfill_dimension(spark, data_dir, CUSTOMERS, runs)
    return roll_up_customers(customers, rebuild_account_summary(spark, data_dir, runs))


def account_summary(
    spark: SparkSession,
    data_dir: str,
    runs: Sequence[Run] = DEFAULT_RUNS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the account mart: every current account with its transaction totals."""
    return publish(
        rebuild_account_summary(spark, data_dir, runs), "account_summary", output_dir
    )


def customer_summary(
    spark: SparkSession,
    data_dir: str,
    runs: Sequence[Run] = DEFAULT_RUNS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the customer mart: every current customer with holdings and lifetime activity."""
    return publish(
        rebuilt_customer_summary(spark, data_dir, runs), "customer_summary", output_dir
    )


def fraud_monitoring(
    spark: SparkSession,
    data_dir: str,
    runs: Sequence[Run] = DEFAULT_RUNS,
    high_value: int = HIGH_VALUE_AMOUNT,
    high_frequency: int = HIGH_FREQUENCY_COUNT,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the fraud mart: every transaction flagged as high value, high frequency or normal."""
    fact = checkpointed(rebuilt_fact(spark, data_dir, runs).select(*MONITORED_COLUMNS))
    flagged = flag_transactions(fact, high_value, high_frequency)
    return publish(flagged, "fraud_monitoring", output_dir)
