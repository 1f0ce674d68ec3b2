"""Approximate transaction metrics that use fixed-size sketches to avoid a full shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerlake.operators.frames import lookup, alias_columns
from tellerlake.plans.warehouse.marts import HIGH_VALUE_AMOUNT
from tellerlake.sources.inputs import read_input
from tellerlake.sources.tables import publish

# 2^14 registers: 16 KiB per day, and a standard error of 0.8%.
SKETCH_BITS = 14

ACTIVE_PERIODS = {"accounts_1_day": 1, "accounts_7_days": 7, "accounts_30_days": 30}

# The relative rank error of a quantile is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10_000


def build_daily_account_sketches(transactions: DataFrame) -> DataFrame:
    """Return the transaction count and a HyperLogLog sketch of account IDs for each day."""
    return (
        transactions.filter("transaction_date IS NOT NULL")
        .groupBy(*alias_columns(activity_date="date(transaction_date)"))
        .agg(
            *alias_columns(
                transactions="count(*)",
                sketch=F.hll_sketch_agg("account_id", SKETCH_BITS),
            )
        )
    )


def estimate_active_accounts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct accounts over each day's trailing windows using only the daily sketches."""
    estimates = {
        name: f"hll_sketch_estimate(hll_union_agg(sketch) FILTER (WHERE age < {days}))"
        for name, days in ACTIVE_PERIODS.items()
    }
    day_offsets = F.explode(
        F.sequence(F.lit(0), F.lit(max(ACTIVE_PERIODS.values()) - 1))
    )
    return (
        sketches.withColumn("age", day_offsets)
        .groupBy(*alias_columns(activity_date="date_add(activity_date, age)"))
        .agg(
            *alias_columns(
                transactions="sum(transactions) FILTER (WHERE age = 0)", **estimates
            )
        )
        .dropna(subset="transactions")
    )


def estimate_amount_quantiles(
    accounts: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Compute exact counts and approximate p50, p90 and p99 amounts per currency and type."""
    quantiles = F.percentile_approx("amount", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        lookup(transactions, accounts.select("account_id", "currency"), ["account_id"])
        .groupBy("currency", "transaction_type")
        .agg(
            *alias_columns(
                transactions="count(*)",
                high_value=F.count_if(F.col("amount") >= HIGH_VALUE_AMOUNT),
                p50=quantiles[0],
                p90=quantiles[1],
                p99=quantiles[2],
            )
        )
    )


def approx_active_accounts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate daily, weekly and monthly active accounts from one stored sketch per day."""
    sketches = build_daily_account_sketches(
        read_input(spark, data_dir, "src_transactions")
    )
    return estimate_active_accounts(
        publish(sketches, "daily_account_sketches", output_dir)
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount percentiles to evaluate the high-value threshold against actual data."""
    accounts = read_input(spark, data_dir, "src_accounts")
    return estimate_amount_quantiles(
        accounts, read_input(spark, data_dir, "src_transactions")
    )
