"""Customer rankings and cohort retention built from the source extract."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tellerlake.functions.times import start_of_month
from tellerlake.functions.values import money_total
from tellerlake.operators.frames import alias_columns
from tellerlake.sources.inputs import read_input


def compute_monthly_volume(accounts: DataFrame, transactions: DataFrame) -> DataFrame:
    """Compute completed volume per account and month, with the account's customer and currency.

    Transactions are pre-aggregated so the join processes only one row per account and month.
    """
    month = start_of_month(F.col("transaction_date"))
    return (
        transactions.filter(
            "transaction_status = 'COMPLETED' AND transaction_date IS NOT NULL"
        )
        .groupBy("account_id", month.alias("activity_month"))
        .agg(*alias_columns(transactions="count(*)", amount="sum(amount)"))
        .join(accounts.select("account_id", "customer_id", "currency"), "account_id")
    )


def rank_customers(
    customers: DataFrame, monthly_volume: DataFrame, places: int
) -> DataFrame:
    """Return the top ``places`` customers by total amount in each month and currency."""
    partition_columns = ("activity_month", "currency")
    customer_columns = ("customer_id", "first_name", "last_name")
    rank_window = Window.partitionBy(*partition_columns).orderBy(
        F.desc("total_amount"), "customer_id"
    )
    return (
        monthly_volume.groupBy(*partition_columns, "customer_id")
        .agg(
            *alias_columns(
                transactions="sum(transactions)", total_amount=money_total("amount")
            )
        )
        .withColumn("place", F.row_number().over(rank_window))
        .filter(F.col("place") <= places)
        .join(customers, "customer_id", "left")
        .select(
            *partition_columns,
            "place",
            *customer_columns,
            "transactions",
            "total_amount",
        )
    )


def compute_cohort_retention(
    customers: DataFrame, monthly_volume: DataFrame
) -> DataFrame:
    """Compute the share of each monthly signup cohort that was active in each month."""
    customer_cohorts = customers.filter("created_at IS NOT NULL").select(
        "customer_id", start_of_month(F.col("created_at")).alias("joined_month")
    )
    cohort_sizes = customer_cohorts.groupBy("joined_month").agg(
        *alias_columns(cohort_size="count(*)")
    )
    return (
        monthly_volume.select("customer_id", "activity_month")
        .distinct()
        .join(customer_cohorts, "customer_id")
        .groupBy("joined_month", "activity_month")
        .agg(*alias_columns(active_customers="count(*)"))
        .join(cohort_sizes, "joined_month")
        .selectExpr(
            "joined_month",
            "activity_month",
            "int(months_between(activity_month, joined_month)) AS months_since",
            "cohort_size",
            "active_customers",
            "active_customers / cohort_size AS retention",
        )
    )


def _read_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    accounts = read_input(spark, data_dir, "src_accounts")
    return compute_monthly_volume(
        accounts, read_input(spark, data_dir, "src_transactions")
    )


def top_customers(spark: SparkSession, data_dir: str, places: int = 10) -> DataFrame:
    """Rank the customers with the largest completed volume in each month and currency."""
    customers = read_input(spark, data_dir, "src_customers")
    return rank_customers(customers, _read_volume(spark, data_dir), places)


def customer_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the share of each monthly signup cohort that transacts in each month."""
    customers = read_input(spark, data_dir, "src_customers")
    return compute_cohort_retention(customers, _read_volume(spark, data_dir))
