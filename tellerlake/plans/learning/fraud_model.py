"""Fraud classifier trained on analyst review verdicts."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerlake.functions.times import time_literal
from tellerlake.operators.frames import lookup, alias_columns
from tellerlake.plans.fraud.verdicts import aggregate_review_verdicts
from tellerlake.plans.learning.behaviour import Profiles, with_anomaly_features
from tellerlake.plans.learning.classifier import fit_probability_model
from tellerlake.session import checkpointed
from tellerlake.sources.inputs import read_input
from tellerlake.sources.tables import output_path

# amount_z and pace_surprise are rounded because their floating-point sums depend on row order.
FEATURES = {
    "log_amount": "log_amount",
    "amount_z": "rint(amount_z * 1000) / 1000",
    "hour_rarity": "hour_rarity",
    "nearby": "nearby",
    "pace_surprise": "rint(pace_surprise * 1000) / 1000",
    "is_deposit": "transaction_type = 'DEPOSIT'",
    "is_transfer": "transaction_type = 'TRANSFER'",
    "account_age_days": "nvl(datediff(transaction_date, created_at), -1)",
}


def build_fraud_features(
    accounts: DataFrame, transactions: DataFrame, profiles: Profiles
) -> DataFrame:
    """Compute `FEATURES` for every transaction, even if its account is unknown. Uses no labels."""
    creation_dates = accounts.select("account_id", "created_at")
    return lookup(
        with_anomaly_features(transactions, profiles), creation_dates, ["account_id"]
    ).select(
        "transaction_id", "account_id", "transaction_date", *alias_columns(**FEATURES)
    )


def build_training_examples(
    features: DataFrame, reviews: DataFrame, cutoff: datetime
) -> DataFrame:
    """Build labelled examples using only transactions and reviews from before ``cutoff``."""
    labels = aggregate_review_verdicts(
        reviews.filter(F.col("reviewed_at") < time_literal(cutoff))
    )
    training_features = features.filter(
        F.col("transaction_date") < time_literal(cutoff)
    )
    return training_features.join(labels, "transaction_id")


def train_fraud_model(
    features: DataFrame, reviews: DataFrame, cutoff: datetime
) -> PipelineModel:
    """Fit a fraud classifier on the output of `build_training_examples`."""
    examples = build_training_examples(features, reviews, cutoff)
    return fit_probability_model(
        examples, "transaction_id", FEATURES, "is_fraud", "fraud_score"
    )


def score_fraud(model: PipelineModel, features: DataFrame) -> DataFrame:
    """Score the output of `build_fraud_features` with a newly trained or loaded model."""
    return model.transform(features).select(
        "transaction_id", "account_id", "fraud_score"
    )


def score_with_saved_model(
    model_dir: str, accounts: DataFrame, transactions: DataFrame
) -> DataFrame:
    """Score a batch of transactions, such as one day's, with a saved model and its profiles."""
    profiles = Profiles.load(accounts.sparkSession, f"{model_dir}/profiles")
    return score_fraud(
        PipelineModel.load(model_dir),
        build_fraud_features(accounts, transactions, profiles),
    )


def fraud_classifier(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2025, 4, 1),
    output_dir: str | None = None,
) -> DataFrame:
    """Train on verdicts before ``cutoff``, save the model, and score transactions from then on."""
    accounts = read_input(spark, data_dir, "src_accounts")
    transactions = read_input(spark, data_dir, "src_transactions")
    profiles = Profiles.learn(transactions)
    features = checkpointed(build_fraud_features(accounts, transactions, profiles))
    model = train_fraud_model(
        features, read_input(spark, data_dir, "fraud_reviews"), cutoff
    )
    version = f"{cutoff:%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
    model_dir = f"{output_path(spark, output_dir, 'fraud_models')}/{version}"
    model.save(model_dir)
    profiles.save(f"{model_dir}/profiles")
    return score_fraud(
        model, features.filter(F.col("transaction_date") >= time_literal(cutoff))
    )
