"""Metrics for the dashboard's four pages: customers, accounts, transactions and fraud.

Each job reads the published warehouse in ``warehouse_dir``. If it is not set, the job builds its
inputs from the bronze tables in ``data_dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tellerlake.feeds import TRANSACTIONS
from tellerlake.functions.times import start_of_month
from tellerlake.functions.values import MONEY_TOTAL_TYPE, money_total, zero_if_null
from tellerlake.operators.frames import alias_columns
from tellerlake.operators.percentiles import percentile, rank_distinct_values
from tellerlake.plans.fraud.verdicts import aggregate_review_verdicts
from tellerlake.plans.warehouse.facts import prepare_fact_rows, rebuilt_fact
from tellerlake.plans.warehouse.marts import (
    flag_transactions,
    rebuild_account_summary,
    rebuilt_customer_summary,
)
from tellerlake.plans.warehouse.staging import read_silver
from tellerlake.plans.warehouse.store import Warehouse
from tellerlake.session import checkpointed
from tellerlake.sources.inputs import read_input


def compute_customer_kpis(customer_summary: DataFrame) -> DataFrame:
    """Aggregate the customer mart by signup month, including the exact median balance."""
    customers = customer_summary.withColumn(
        "joined_month", start_of_month(F.col("created_at"))
    )
    count_exprs = {
        "account_holders": "count_if(total_accounts > 0)",
        "active_customers": "count_if(total_transactions > 0)",
        "accounts": "sum(total_accounts)",
    }
    subtotals = alias_columns(
        **count_exprs,
        balance="sum(current_total_balance)",
        amount="sum(lifetime_transaction_amount)",
    )
    return (
        rank_distinct_values(
            customers, ["joined_month"], "current_total_balance", *subtotals
        )
        .groupBy("joined_month")
        .agg(
            *alias_columns(
                customers="sum(frequency)",
                **{name: f"sum({name})" for name in count_exprs},
                total_balance=money_total("balance"),
                total_amount=money_total("amount"),
                median_balance=percentile("current_total_balance", 50),
            )
        )
    )


def build_account_cube(account_summary: DataFrame) -> DataFrame:
    """Aggregate the account mart by every subset of type, status and currency.

    Accounts are aggregated once at the finest grain; the seven coarser levels roll up that result.
    """
    dimensions = ("account_type", "account_status", "currency")
    base_aggregates = account_summary.groupBy(*dimensions).agg(
        *alias_columns(
            accounts="count(*)",
            idle_accounts="count_if(total_transactions = 0)",
            balance="sum(balance)",
            transactions="sum(total_transactions)",
            deposits="sum(deposits)",
            withdrawals="sum(withdrawals)",
        )
    )
    measures = {
        "accounts": "sum(accounts)",
        "idle_accounts": "sum(idle_accounts)",
        "total_balance": money_total("balance"),
        "total_transactions": "sum(transactions)",
        "deposits": money_total("deposits"),
        "withdrawals": money_total("withdrawals"),
    }
    return (
        base_aggregates.cube(*dimensions)
        .agg(*alias_columns(rollup_level="int(grouping_id())", **measures))
        .select("rollup_level", *dimensions, *measures)
    )


def compute_transaction_trends(fact: DataFrame) -> DataFrame:
    """Compute daily volume per currency and type. Windows run over daily totals, not raw rows."""
    series_keys = ("currency", "transaction_type")
    daily_totals = (
        fact.filter("transaction_date IS NOT NULL")
        .groupBy(*series_keys, *alias_columns(activity_date="date(transaction_date)"))
        .agg(
            *alias_columns(
                transactions="count(*)",
                failed="count_if(transaction_status = 'FAILED')",
                completed_amount=money_total(
                    "amount", where="transaction_status = 'COMPLETED'"
                ),
            )
        )
    )
    date_window = Window.partitionBy(*series_keys).orderBy(F.unix_date("activity_date"))
    month = start_of_month(F.col("activity_date"))
    windows = {
        "amount_7_days": date_window.rangeBetween(-6, 0),
        "amount_month_to_date": Window.partitionBy(*series_keys, month).orderBy(
            "activity_date"
        ),
        "amount_week_before": date_window.rangeBetween(-7, -7),
    }
    completed_sum = F.sum("completed_amount")
    return daily_totals.withColumns(
        {
            name: zero_if_null(completed_sum.over(window)).cast(MONEY_TOTAL_TYPE)
            for name, window in windows.items()
        }
    )


def compute_fraud_metrics(flagged: DataFrame, reviews: DataFrame) -> DataFrame:
    """Compute volume, share of daily transactions and analyst verdicts per day and fraud flag."""
    daily_total = F.sum("transactions").over(Window.partitionBy("activity_date"))
    return (
        flagged.join(aggregate_review_verdicts(reviews), "transaction_id", "left")
        .groupBy(*alias_columns(activity_date="date(transaction_date)"), "fraud_flag")
        .agg(
            *alias_columns(
                transactions="count(*)",
                accounts="count(DISTINCT account_id)",
                total_amount=money_total("amount"),
                reviewed="count(is_fraud)",
                confirmed="count_if(is_fraud)",
            )
        )
        .select(
            "activity_date",
            "fraud_flag",
            "transactions",
            "accounts",
            "total_amount",
            (F.col("transactions") / daily_total).alias("share_of_day"),
            "reviewed",
            "confirmed",
        )
    )


def dashboard_customer_kpis(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report customer counts, balances and activity by signup month."""
    if warehouse_dir:
        return compute_customer_kpis(
            Warehouse(spark, warehouse_dir).read("customer_summary")
        )
    return compute_customer_kpis(rebuilt_customer_summary(spark, data_dir))


def dashboard_account_activity(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report accounts by type, status and currency, with all subtotals."""
    if warehouse_dir:
        return build_account_cube(
            Warehouse(spark, warehouse_dir).read("account_summary")
        )
    return build_account_cube(rebuild_account_summary(spark, data_dir))


def dashboard_transaction_trends(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report daily volume and failures, with weekly and month-to-date totals."""
    if warehouse_dir:
        return compute_transaction_trends(
            Warehouse(spark, warehouse_dir).read("fact_transactions")
        )
    return compute_transaction_trends(rebuilt_fact(spark, data_dir))


def dashboard_fraud_metrics(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Report the daily volume of each fraud flag, and how often analysts confirmed it."""
    reviews = read_input(spark, data_dir, "fraud_reviews")
    if warehouse_dir:
        return compute_fraud_metrics(
            Warehouse(spark, warehouse_dir).read("fraud_monitoring"), reviews
        )
    transactions = prepare_fact_rows(read_silver(spark, data_dir, TRANSACTIONS)).select(
        "transaction_id", "account_id", "amount", "transaction_date"
    )
    return compute_fraud_metrics(flag_transactions(checkpointed(transactions)), reviews)
