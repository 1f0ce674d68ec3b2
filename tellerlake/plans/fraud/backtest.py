"""Backtest alternative fraud mart thresholds against analyst verdicts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerlake.operators.frames import alias_columns
from tellerlake.plans.fraud.verdicts import aggregate_review_verdicts
from tellerlake.plans.warehouse.marts import (
    HIGH_FREQUENCY_COUNT,
    HIGH_VALUE_AMOUNT,
    with_hourly_count,
)
from tellerlake.sources.inputs import read_input

CANDIDATE_AMOUNT_THRESHOLDS = (1_000, 2_500, 5_000, 9_000, HIGH_VALUE_AMOUNT, 25_000)
CANDIDATE_COUNT_THRESHOLDS = (3, 5, HIGH_FREQUENCY_COUNT, 20)


def backtest_thresholds(
    transactions: DataFrame,
    reviews: DataFrame,
    amounts: Sequence[int],
    counts: Sequence[int],
) -> DataFrame:
    """Count flagged transactions per threshold pair, with precision and recall on reviewed ones.

    Transactions are pre-aggregated by the highest thresholds they reach, so they are read once
    regardless of how many pairs are tested.
    """
    tiers = (
        with_hourly_count(transactions)
        .join(aggregate_review_verdicts(reviews), "transaction_id", "left")
        .groupBy(
            *alias_columns(
                amount_reached=_highest_threshold_reached("amount", amounts),
                count_reached=_highest_threshold_reached(
                    "transactions_per_hour", counts
                ),
            )
        )
        .agg(
            *alias_columns(
                size="count(*)", decided="count(is_fraud)", frauds="count_if(is_fraud)"
            )
        )
    )
    is_flagged = F.expr(
        "amount_reached >= high_value OR count_reached >= high_frequency"
    )
    return (
        tiers.withColumn("high_value", F.explode(F.lit(list(amounts))))
        .withColumn("high_frequency", F.explode(F.lit(list(counts))))
        .withColumn("hit", is_flagged)
        .groupBy("high_value", "high_frequency")
        .agg(
            *alias_columns(
                flagged="sum(IF(hit, size, 0))",
                reviewed="sum(IF(hit, decided, 0))",
                confirmed="sum(IF(hit, frauds, 0))",
                missed="sum(IF(hit, 0, frauds))",
            )
        )
        .selectExpr(
            "*",
            "try_divide(confirmed, reviewed) AS precision",
            "try_divide(confirmed, confirmed + missed) AS recall",
        )
    )


def _highest_threshold_reached(column: str, thresholds: Sequence[int]) -> Column:
    descending = sorted(thresholds, reverse=True)
    return F.coalesce(
        *[F.when(F.col(column) >= threshold, threshold) for threshold in descending]
    )


def fraud_rule_backtest(
    spark: SparkSession,
    data_dir: str,
    amounts: Sequence[int] = CANDIDATE_AMOUNT_THRESHOLDS,
    counts: Sequence[int] = CANDIDATE_COUNT_THRESHOLDS,
) -> DataFrame:
    """Compare the fraud mart's two thresholds with alternatives by alert volume and fraud caught."""
    transactions = read_input(spark, data_dir, "src_transactions")
    reviews = read_input(spark, data_dir, "fraud_reviews")
    return backtest_thresholds(transactions, reviews, amounts, counts)
