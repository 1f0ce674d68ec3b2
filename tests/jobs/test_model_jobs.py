"""Test that the ML models score every row and beat their baselines on held-out data."""

import math
from collections import Counter

import numpy as np
import pytest

from tests.brute_force import area_under_curve
from tests.comparing import run_sql, to_sorted_tuples

on_any_data = pytest.mark.parametrize("folder", ["large", "odd", "empty"])
on_enough_data = pytest.mark.parametrize("folder", ["large"])


@pytest.fixture
def query(data_dir):
    return lambda sql: to_sorted_tuples(run_sql(data_dir, sql))


@pytest.fixture
def verdicts(query):
    return dict(
        query("SELECT transaction_id, bool_or(is_fraud) FROM fraud_reviews GROUP BY 1")
    )


@on_any_data
@pytest.mark.parametrize("job", ["fraud_classifier"])
def test_every_holdout_transaction_has_fraud_score(result, query):
    assert to_sorted_tuples(result, "transaction_id", "account_id") == query(
        """SELECT transaction_id, account_id FROM src_transactions
           WHERE transaction_date >= '2025-04-01'"""
    )
    assert all(0 <= score <= 1 for score in result["fraud_score"].to_pylist())


@on_enough_data
@pytest.mark.parametrize("job", ["fraud_classifier"])
def test_fraud_scores_meet_auc_threshold(result, verdicts):
    assert (
        area_under_curve(
            dict(to_sorted_tuples(result, "transaction_id", "fraud_score")), verdicts
        )
        >= 0.75
    )


@on_any_data
@pytest.mark.parametrize("job", ["transaction_anomaly_scores"])
def test_every_transaction_has_anomaly_score(result, query):
    all_transactions = query("SELECT transaction_id, account_id FROM src_transactions")
    assert to_sorted_tuples(result, "transaction_id", "account_id") == all_transactions
    assert all(math.isfinite(score) for score in result["anomaly_score"].to_pylist())


@on_enough_data
@pytest.mark.parametrize("job", ["transaction_anomaly_scores"])
def test_anomaly_scores_meet_auc_threshold_on_fraud_labels(result, verdicts):
    scores = dict(to_sorted_tuples(result, "transaction_id", "anomaly_score"))
    assert area_under_curve(scores, verdicts) >= 0.7


@on_any_data
@pytest.mark.parametrize("job", ["account_inactivity_model"])
def test_every_existing_account_has_inactivity_score(result, query):
    assert to_sorted_tuples(result, "account_id", "past_transactions") == query(
        """SELECT account_id, count(*) FILTER (transaction_date < '2025-04-01')
           FROM src_accounts LEFT JOIN src_transactions USING (account_id)
           WHERE created_at < '2025-04-01' GROUP BY 1"""
    )
    assert all(0 <= score <= 1 for score in result["inactivity_score"].to_pylist())


@on_enough_data
@pytest.mark.parametrize("job", ["account_inactivity_model"])
def test_inactivity_scores_meet_auc_threshold(result, query):
    inactivity_labels = query(
        """SELECT account_id, count(*) FILTER (strftime(transaction_date, '%Y-%m') = '2025-04') = 0
           FROM src_accounts LEFT JOIN src_transactions USING (account_id) GROUP BY 1"""
    )
    scores = dict(to_sorted_tuples(result, "account_id", "inactivity_score"))
    assert area_under_curve(scores, dict(inactivity_labels)) >= 0.7


@on_any_data
@pytest.mark.parametrize("job", ["customer_segments"])
def test_every_customer_has_profile_and_segment(result, query):
    assert to_sorted_tuples(result.drop_columns("segment")) == query(
        """SELECT customer_id, count(account_id), coalesce(sum(balance), 0),
               coalesce(sum(n), 0), coalesce(sum(amount), 0)
           FROM src_customers LEFT JOIN src_accounts USING (customer_id)
           LEFT JOIN (
               SELECT account_id, count(*) AS n, sum(amount) AS amount FROM src_transactions
               WHERE transaction_status = 'COMPLETED' GROUP BY 1
           ) USING (account_id)
           GROUP BY 1"""
    )
    assert set(result["segment"].to_pylist()) <= set(range(5))


@on_enough_data
@pytest.mark.parametrize("job", ["customer_segments"])
def test_segments_have_low_within_cluster_variance(result):
    values = np.array(to_sorted_tuples(result), dtype=float)
    log_features = np.log1p(values[:, 1:5].clip(0))
    segments = values[:, 5].astype(int)
    points = (log_features - log_features.mean(0)) / log_features.std(0)
    assert set(segments) == set(range(5))
    centroids = np.array([points[segments == segment].mean(0) for segment in range(5)])
    nearest_segments = ((points[:, None] - centroids) ** 2).sum(2).argmin(1)
    assert (nearest_segments == segments).mean() >= 0.9
    assert ((points - centroids[segments]) ** 2).sum() <= 0.4 * (points**2).sum()


@on_any_data
@pytest.mark.parametrize("job", ["transaction_volume_forecast"])
def test_every_transaction_type_and_hour_has_forecast(result, query):
    assert to_sorted_tuples(result.drop_columns("predicted_count")) == query(
        """SELECT transaction_type, TIMESTAMP '2025-04-17' + to_hours(n), count(*) FILTER (
               date_trunc('hour', transaction_date) = TIMESTAMP '2025-04-10' + to_hours(n % 168)
           )
           FROM (SELECT *, unnest(range(336)) AS n FROM src_transactions)
           WHERE transaction_date < '2025-04-17' GROUP BY 1, 2"""
    )
    assert all(0 <= count < math.inf for count in result["predicted_count"].to_pylist())


@pytest.mark.parametrize("folder", ["sample", "large"])
@pytest.mark.parametrize("job", ["transaction_volume_forecast"])
def test_forecast_beats_seasonal_naive_baseline(result, query):
    actual = Counter(
        query(
            "SELECT transaction_type, date_trunc('hour', transaction_date) FROM src_transactions"
        )
    )
    errors = [
        (
            baseline - actual[transaction_type, hour],
            predicted - actual[transaction_type, hour],
        )
        for transaction_type, hour, baseline, predicted in to_sorted_tuples(result)
    ]
    naive_error, model_error = (np.array(errors) ** 2).sum(0)
    assert model_error <= 0.9 * naive_error
