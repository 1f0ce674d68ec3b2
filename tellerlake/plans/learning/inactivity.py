"""Account inactivity prediction."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerlake.functions.times import time_literal
from tellerlake.operators.frames import alias_columns
from tellerlake.plans.learning.classifier import fit_probability_model
from tellerlake.sources.inputs import read_input

HORIZON = timedelta(days=30)

# Use rates rather than counts so that features are comparable across history lengths.
FEATURES = {
    "active_days_per_day": "(active_days + 1) / (observed_days + 10)",
    "transactions_per_day": "(past_transactions + 1) / (observed_days + 10)",
    "recent_rate": "(recent_transactions + 0.5) / (least(observed_days, 30) + 5)",
    "silent_days": "least(nvl(silent_days, observed_days), 60)",
}


def build_activity_features(
    accounts: DataFrame, transactions: DataFrame, cutoff: datetime
) -> DataFrame:
    """Compute `FEATURES` and ``past_transactions`` for accounts created before ``cutoff``."""
    cutoff_ts = time_literal(cutoff)
    history = transactions.filter(F.col("transaction_date") < cutoff_ts).select(
        "account_id", F.datediff(cutoff_ts, "transaction_date").alias("days_ago")
    )
    activity = history.groupBy("account_id").agg(
        *alias_columns(
            past_transactions="count(*)",
            recent_transactions="count_if(days_ago <= 30)",
            active_days="count(DISTINCT days_ago)",
            silent_days="min(days_ago)",
        )
    )
    # Use a percentile so that outlier dates do not inflate the history length.
    history_days = history.selectExpr("approx_percentile(days_ago, 0.99)").scalar()
    return (
        accounts.filter(F.col("created_at") < cutoff_ts)
        .withColumn(
            "observed_days", F.least(F.datediff(cutoff_ts, "created_at"), history_days)
        )
        .join(activity, "account_id", "left")
        .fillna(0, ["past_transactions", "recent_transactions", "active_days"])
        .select("account_id", "past_transactions", *alias_columns(**FEATURES))
    )


def compute_inactivity_scores(
    accounts: DataFrame, transactions: DataFrame, cutoff: datetime
) -> DataFrame:
    """Estimate each account's probability of having no transactions for `HORIZON` from ``cutoff``.

    The model is trained at a cutoff one horizon earlier, for which the labels are known.
    """
    training_cutoff = cutoff - HORIZON
    date = F.col("transaction_date")
    active_accounts = (
        transactions.filter(
            (date >= time_literal(training_cutoff)) & (date < time_literal(cutoff))
        )
        .selectExpr("account_id", "false AS fell_silent")
        .distinct()
    )
    examples = (
        build_activity_features(accounts, transactions, training_cutoff)
        .join(active_accounts, "account_id", "left")
        .fillna(True, "fell_silent")
    )
    model = fit_probability_model(
        examples, "account_id", FEATURES, "fell_silent", "inactivity_score"
    )
    scored = model.transform(build_activity_features(accounts, transactions, cutoff))
    return scored.select("account_id", "past_transactions", "inactivity_score")


def account_inactivity_model(
    spark: SparkSession, data_dir: str, cutoff: datetime = datetime(2025, 4, 1)
) -> DataFrame:
    """Predict account inactivity over the next month using only transactions before ``cutoff``."""
    accounts = read_input(spark, data_dir, "src_accounts").select(
        "account_id", "created_at"
    )
    return compute_inactivity_scores(
        accounts, read_input(spark, data_dir, "src_transactions"), cutoff
    )
