"""Debit and credit postings, ledger balances, and settlement of pending payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerlake.feeds import ACCOUNTS, TRANSACTIONS
from tellerlake.functions.times import MILLISECOND, count_whole_units
from tellerlake.functions.values import MONEY_TOTAL_TYPE, money_total
from tellerlake.operators.changes import drop_deletes
from tellerlake.operators.frames import lookup, alias_columns
from tellerlake.operators.latest import earliest_by_key
from tellerlake.plans.warehouse.facts import get_latest_transactions
from tellerlake.plans.warehouse.staging import LOG_POSITION, read_events, read_silver
from tellerlake.session import checkpointed

# A deposit credits its account; a withdrawal debits it; a transfer debits it and credits the payee.
_POSTING_LEGS_SQL = """
    stack(
        2,
        'debit', CASE WHEN transaction_type IN ('WITHDRAWAL', 'TRANSFER') THEN account_id END,
        'credit', CASE transaction_type WHEN 'DEPOSIT' THEN account_id
                                        WHEN 'TRANSFER' THEN related_account_id END
    ) AS (side, posted_to)
"""


def build_postings(transactions: DataFrame, *extra_columns: str) -> DataFrame:
    """Return completed transaction legs: ``account_id``, ``side``, ``amount``, ``extra_columns``."""
    return (
        transactions.filter("transaction_status = 'COMPLETED' AND amount IS NOT NULL")
        .selectExpr(_POSTING_LEGS_SQL, "amount", *extra_columns)
        .filter("posted_to IS NOT NULL")
        .withColumnRenamed("posted_to", "account_id")
    )


def get_reported_balances(account_events: DataFrame) -> DataFrame:
    """Return each account's first and last balance in the CDC log, and the LSN of the first."""
    log_position = f"struct({', '.join(LOG_POSITION)})"
    return (
        drop_deletes(account_events)
        .dropna(subset=["account_id", "source_lsn", "balance"])
        .groupBy("account_id")
        .agg(
            *alias_columns(
                opening_lsn="min(source_lsn)",
                opening_balance=f"min_by(balance, {log_position})",
                reported_balance=f"max_by(balance, {log_position})",
            )
        )
    )


def apply_postings(balances: DataFrame, transactions: DataFrame) -> DataFrame:
    """Apply the postings logged after each opening balance and compare with the reported balance."""
    opening_lsns = balances.select("account_id", "opening_lsn")
    posting_totals = (
        lookup(
            build_postings(transactions, "source_lsn"),
            opening_lsns,
            ["account_id"],
            "inner",
        )
        .filter("source_lsn > opening_lsn")
        .groupBy("account_id")
        .agg(
            *alias_columns(
                credits=money_total("amount", where="side = 'credit'"),
                debits=money_total("amount", where="side = 'debit'"),
            )
        )
    )
    return (
        balances.join(posting_totals, "account_id", "left")
        .fillna(0, ["credits", "debits"])
        .withColumn(
            "ledger_balance",
            F.expr("opening_balance + credits - debits").cast(MONEY_TOTAL_TYPE),
        )
        .selectExpr(
            "account_id",
            "opening_balance",
            "credits",
            "debits",
            "ledger_balance",
            "reported_balance",
            f"CAST(reported_balance - ledger_balance AS {MONEY_TOTAL_TYPE}) AS difference",
        )
    )


def match_settlements(events: DataFrame) -> DataFrame:
    """Match each transaction's first pending event to the first outcome logged after it, if any."""
    payment_columns = ("transaction_id", "account_id", "amount")
    events = checkpointed(
        drop_deletes(events)
        .dropna(subset=["transaction_id", "source_lsn"])
        .select(*payment_columns, "transaction_status", "committed_at", *LOG_POSITION)
    )
    pending = earliest_by_key(
        events.filter("transaction_status = 'PENDING'"),
        ["transaction_id"],
        LOG_POSITION,
    )
    later_outcomes = lookup(
        events.filter("transaction_status IN ('COMPLETED', 'FAILED')"),
        pending.selectExpr("transaction_id", "source_lsn AS pending_lsn"),
        ["transaction_id"],
        "inner",
    ).filter("source_lsn > pending_lsn")
    outcomes = earliest_by_key(
        later_outcomes, ["transaction_id"], LOG_POSITION
    ).selectExpr(
        "transaction_id", "transaction_status AS outcome", "committed_at AS settled_at"
    )
    return (
        pending.selectExpr(*payment_columns, "committed_at AS pending_since")
        .join(outcomes, "transaction_id", "left")
        .withColumn(
            "wait_ms",
            count_whole_units(F.expr("settled_at - pending_since"), MILLISECOND),
        )
    )


def ledger_balances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply postings to opening balances and reconcile the result with the feed's balance."""
    balances = checkpointed(
        get_reported_balances(read_events(spark, data_dir, ACCOUNTS))
    )
    transactions = get_latest_transactions(read_silver(spark, data_dir, TRANSACTIONS))
    return apply_postings(balances, transactions)


def pending_settlement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how long each pending transaction takes to complete or fail."""
    return match_settlements(read_events(spark, data_dir, TRANSACTIONS))
