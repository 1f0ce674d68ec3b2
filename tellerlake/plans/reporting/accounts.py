"""Account statements and dormancy reports built from the source extract."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerlake.functions.values import MONEY_TOTAL_TYPE
from tellerlake.operators.frames import lookup, alias_columns
from tellerlake.operators.scan import key_total, running_sum, scan
from tellerlake.plans.history.ledger import build_postings
from tellerlake.runs import DEFAULT_TIME
from tellerlake.sources.inputs import read_input

DORMANT_AFTER_DAYS = 60


def build_statement_lines(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Number each account's postings and derive running balances from its current balance."""
    postings = build_postings(
        transactions, "transaction_id", "transaction_date"
    ).selectExpr(
        "account_id",
        "transaction_date",
        "transaction_id",
        "side",
        "side = 'credit' AS is_credit",
        "IF(side = 'credit', amount, -amount) AS signed_amount",
    )
    numbered_postings = scan(
        lookup(
            postings, accounts.select("account_id", "balance"), ["account_id"], "inner"
        ),
        ["account_id"],
        ["transaction_date", "transaction_id", "is_credit"],
        line_number=running_sum(F.lit(1)),
        moved_so_far=running_sum(F.col("signed_amount")),
        moved_in_all=key_total(F.col("signed_amount")),
    )
    return numbered_postings.selectExpr(
        "account_id",
        "line_number",
        "transaction_id",
        "transaction_date",
        "side",
        "signed_amount",
        f"CAST(balance - moved_in_all + moved_so_far AS {MONEY_TOTAL_TYPE}) AS running_balance",
    )


def find_dormant_accounts(
    accounts: DataFrame, transactions: DataFrame, today: date, after_days: int
) -> DataFrame:
    """Return active accounts that have not sent or received money in over ``after_days`` days."""
    last_activity = (
        transactions.filter("transaction_status = 'COMPLETED'")
        .selectExpr(
            "explode(array(account_id, related_account_id)) AS party",
            "transaction_date",
        )
        .groupBy(*alias_columns(account_id="party"))
        .agg(*alias_columns(last_activity="max(transaction_date)"))
    )
    idle_days = F.datediff(
        F.lit(today), F.expr("date(coalesce(last_activity, created_at))")
    )
    return (
        accounts.filter("account_status = 'Active'")
        .join(last_activity, "account_id", "left")
        .withColumn("idle_days", idle_days)
        .filter(F.col("idle_days") > after_days)
        .select(
            "account_id",
            "customer_id",
            "currency",
            "balance",
            "last_activity",
            "idle_days",
        )
    )


def account_statement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each account's statement with a running balance, including incoming transfers."""
    accounts = read_input(spark, data_dir, "src_accounts")
    return build_statement_lines(
        accounts, read_input(spark, data_dir, "src_transactions")
    )


def dormant_accounts(
    spark: SparkSession,
    data_dir: str,
    today: date = DEFAULT_TIME.date(),
    after_days: int = DORMANT_AFTER_DAYS,
) -> DataFrame:
    """List active accounts with no completed transactions for more than ``after_days`` days."""
    accounts = read_input(spark, data_dir, "src_accounts")
    transactions = read_input(spark, data_dir, "src_transactions")
    return find_dormant_accounts(accounts, transactions, today, after_days)
