"""Unsupervised transaction anomaly detection based on behavioural profiles."""

from __future__ import annotations

import json
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from tellerlake.functions.times import time_bucket
from tellerlake.functions.values import histogram
from tellerlake.operators.frames import lookup, alias_columns
from tellerlake.sources.filesystem import Folder
from tellerlake.sources.inputs import read_input

# Prior weights, in transactions, for shrinking account statistics towards the bank-wide values.
PRIOR_FOR_MEAN = 2
PRIOR_FOR_VARIANCE = 50

# Velocity is measured over a slot of this length plus the two adjacent slots, one hour in total.
VELOCITY_SLOT = timedelta(minutes=20)
SLOTS_PER_DAY = timedelta(days=1) // VELOCITY_SLOT


@dataclass(frozen=True)
class Profiles:
    """Baseline statistics: a bank-wide row in ``bank`` and one row per account in ``accounts``."""

    bank: Row
    accounts: DataFrame

    @classmethod
    def learn(cls, transactions: DataFrame) -> Profiles:
        """Fit amount, hour-of-day and velocity baselines on ``transactions``."""
        features = _with_base_features(transactions)
        bank_profile = features.select(
            *alias_columns(
                mean="nvl(avg(log_amount), 0)",
                variance="greatest(var_pop(log_amount), 1e-6)",
                # Estimate the time span as the width of a uniform distribution with this variance,
                # which limits the effect of an outlier date.
                days=f"greatest(sqrt(12 * var_pop(slot)) / {SLOTS_PER_DAY}, 1)",
                by_hour=histogram("hour_of_day", 24),
            )
        ).first()
        account_profiles = features.groupBy("account_id").agg(
            *alias_columns(
                mean=_shrinkage_sql(
                    "avg(log_amount)", bank_profile.mean, PRIOR_FOR_MEAN
                ),
                variance=_shrinkage_sql(
                    "var_pop(log_amount)", bank_profile.variance, PRIOR_FOR_VARIANCE
                ),
                per_day=f"count(*) / {bank_profile.days!r}D",
            )
        )
        return cls(bank_profile, account_profiles)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Profiles:
        """Load profiles written by `save`."""
        bank_profile = Row(**json.loads(Folder(spark, path).read("bank.json")))
        return cls(bank_profile, spark.read.parquet(f"{path}/accounts"))

    def save(self, path: str) -> None:
        """Write the profiles to a new directory."""
        self.accounts.write.parquet(f"{path}/accounts")
        bank_json = json.dumps(self.bank.asDict()).encode()
        Folder(self.accounts.sparkSession, path).write("bank.json", bank_json)


def with_anomaly_features(transactions: DataFrame, profiles: Profiles) -> DataFrame:
    """Add anomaly features to each transaction. The new columns are never null or infinite.

    ``amount_z`` is the z-score of ``log_amount`` against the account's profile. ``hour_rarity`` is
    the log ratio of the bank's peak-hour volume to its volume in the transaction's hour of day.
    ``nearby`` counts the account's other transactions in the surrounding hour, and
    ``pace_surprise`` is that count's Poisson deviance from the account's rate at that time of day.

    Apart from ``profiles``, a row's features depend only on transactions within 40 minutes of it.
    Accounts without a profile fall back to the bank-wide amount statistics and a rate of one
    transaction over the training period.
    """
    features = _with_base_features(transactions)
    bank_profile = profiles.bank
    smoothed_counts = [(count or 0) + 1 for count in bank_profile.by_hour]
    hourly_shares = [count / sum(smoothed_counts) for count in smoothed_counts]
    with_velocity = lookup(
        features, _find_burst_slots(features), ["account_id", "slot"]
    )
    return (
        lookup(with_velocity, profiles.accounts, ["account_id"])
        .fillna(
            {
                "mean": bank_profile.mean,
                "variance": bank_profile.variance,
                "per_day": 1 / bank_profile.days,
            }
        )
        .withColumn("hour_share", F.get(F.lit(hourly_shares), "hour_of_day"))
        .withColumn("expected", F.expr("per_day * hour_share"))
        .selectExpr(
            *transactions.columns,
            "log_amount",
            "(log_amount - mean) / sqrt(variance) AS amount_z",
            f"nvl(ln({max(hourly_shares)!r}D / hour_share), 0) AS hour_rarity",
            "nvl(crowd - 1, 0) AS nearby",
            """IF(nearby > expected, nearby * ln(nearby / expected) - nearby + expected, 0)
               AS pace_surprise""",
        )
    )


def _with_base_features(transactions: DataFrame) -> DataFrame:
    return transactions.withColumns(
        {
            "log_amount": F.expr("ln(greatest(abs(amount), 0.01))"),
            "hour_of_day": F.hour("transaction_date"),
            "slot": time_bucket(F.col("transaction_date"), VELOCITY_SLOT),
        }
    )


def _shrinkage_sql(estimate_expr: str, prior_value: float, prior_weight: int) -> str:
    return f"(count(*) * {estimate_expr} + {prior_weight} * {prior_value!r}D) / (count(*) + {prior_weight})"


def _find_burst_slots(features: DataFrame) -> DataFrame:
    """Find each account's non-empty slots with multiple transactions, counting adjacent slots."""
    return (
        features.filter("slot IS NOT NULL")
        .selectExpr("account_id", "slot", "explode(array(-1, 0, 1)) AS shift")
        .groupBy("account_id", *alias_columns(slot="slot + shift"))
        .agg(*alias_columns(crowd="count(*)", occupied="bool_or(shift = 0)"))
        .filter("crowd > 1 AND occupied")
        .drop("occupied")
    )


def compute_anomaly_scores(transactions: DataFrame) -> DataFrame:
    """Sum amount, hour and velocity scores, each akin to a heavy-tailed negative log-likelihood."""
    score_expr = "2 * log1p(amount_z * amount_z / 3) + hour_rarity + 2 * log1p(pace_surprise / 3)"
    return with_anomaly_features(transactions, Profiles.learn(transactions)).selectExpr(
        "transaction_id", "account_id", f"{score_expr} AS anomaly_score"
    )


def transaction_anomaly_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each transaction for anomalies in amount, time of day and velocity."""
    return compute_anomaly_scores(read_input(spark, data_dir, "src_transactions"))
