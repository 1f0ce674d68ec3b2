"""Tests that models avoid temporal data leakage and handle insufficient training data."""

from datetime import datetime

import pytest
from pyspark.sql import functions as F

from tellerlake.functions.times import time_literal
from tellerlake.plans.learning import fraud_model
from tellerlake.plans.learning.behaviour import compute_anomaly_scores
from tellerlake.plans.learning.classifier import fit_probability_model
from tellerlake.plans.learning.forecast import forecast_counts
from tellerlake.plans.learning.inactivity import compute_inactivity_scores
from tellerlake.plans.learning.segments import MEASURES, assign_segments
from tellerlake.sources.inputs import read_input
from tellerlake.sources.schemas import INPUT_SCHEMAS
from tests.building import day, create_df, transaction, write_data_folder
from tests.comparing import assert_same, to_sorted_tuples
from tests.odd_bank import generate_edge_case_tables

CUTOFF = datetime(2025, 3, 10)


@pytest.fixture
def odd(spark, odd_dir):
    return lambda table: read_input(spark, odd_dir, table)


def filter_before_cutoff(df):
    return df.filter(F.col("transaction_date") < time_literal(CUTOFF))


@pytest.fixture(scope="module")
def fraud_run(spark, odd_dir, tmp_path_factory):
    """Train the fraud model once and return its scores and saved model path."""
    output_dir = tmp_path_factory.mktemp("models")
    scores = fraud_model.fraud_classifier(
        spark, odd_dir, CUTOFF, str(output_dir)
    ).toArrow()
    (model_path,) = (output_dir / "fraud_models").iterdir()
    return scores, str(model_path)


def test_saved_fraud_model_reproduces_scores_on_date_subset(odd, fraud_run):
    scores, model_path = fraud_run
    date_col = F.col("transaction_date").cast("date")
    subset = odd("src_transactions").filter(
        date_col.between("2025-03-11", "2025-03-16")
    )
    interior_ids = subset.filter("day(transaction_date) BETWEEN 12 AND 15").select(
        "transaction_id"
    )
    rescored = fraud_model.score_with_saved_model(
        model_path, odd("src_accounts"), subset
    )
    actual = to_sorted_tuples(rescored.join(interior_ids, "transaction_id"))
    assert actual and set(actual) <= set(to_sorted_tuples(scores))


def test_fraud_scores_ignore_post_cutoff_labels_and_row_order(
    harsh_spark, fraud_run, tmp_path
):
    tables = {name: rows[::-1] for name, rows in generate_edge_case_tables().items()}
    dates = {
        row["transaction_id"]: row["transaction_date"]
        for row in tables["src_transactions"]
    }

    def all_before_cutoff(*times):
        return all(time and time < CUTOFF for time in times)

    tables["fraud_reviews"] = [
        (
            txn_id,
            label if all_before_cutoff(reviewed_at, dates[txn_id]) else not label,
            reviewed_at,
        )
        for txn_id, label, reviewed_at in tables["fraud_reviews"]
    ]
    modified_dir = write_data_folder(tmp_path, **tables)
    assert_same(
        fraud_model.fraud_classifier(harsh_spark, modified_dir, CUTOFF), fraud_run[0]
    )


def test_inactivity_scores_ignore_post_cutoff_transactions(odd):
    accounts = odd("src_accounts")
    transactions = odd("src_transactions")
    assert_same(
        compute_inactivity_scores(accounts, transactions, CUTOFF),
        compute_inactivity_scores(accounts, filter_before_cutoff(transactions), CUTOFF),
    )


def test_forecast_ignores_post_cutoff_transactions(odd):
    transactions = odd("src_transactions")
    assert_same(
        forecast_counts(transactions, CUTOFF, 24),
        forecast_counts(filter_before_cutoff(transactions), CUTOFF, 24),
    )


def test_unusual_amount_hour_or_velocity_increases_anomaly_score(spark):
    baseline_rows = [
        transaction("usual", transaction_date=day(n + 0.5), amount=9 + n % 3)
        for n in range(90)
    ]
    rows = [
        *baseline_rows,
        transaction("amount", transaction_date=day(91.5), amount=5_000),
        transaction("hour", transaction_date=day(92.1)),
        *[transaction("pace", transaction_date=day(93.5))] * 8,
    ]
    scores = compute_anomaly_scores(
        create_df(spark, INPUT_SCHEMAS["src_transactions"], rows)
    )
    ranking = [
        txn_id
        for _, txn_id in to_sorted_tuples(scores, "anomaly_score", "transaction_id")
    ]
    assert set(ranking[: len(baseline_rows)]) == {"usual"}


def test_single_class_training_data_yields_smoothed_base_rate(spark):
    train_df = create_df(
        spark, "size double, happened boolean", [(1.0, False), (2.0, False)]
    )
    model = fit_probability_model(train_df, "size", ["size"], "happened", "chance")
    assert to_sorted_tuples(model.transform(train_df), "chance") == [(0.25,), (0.25,)]


def test_identical_customers_share_one_segment(spark):
    profiles = create_df(
        spark, ", ".join(f"{name} int" for name in MEASURES), [(1, -5, 0, 0)] * 3
    )
    assert to_sorted_tuples(assign_segments(profiles, 5), "segment") == [(0,)] * 3
