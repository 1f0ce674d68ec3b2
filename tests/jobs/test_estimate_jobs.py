"""Test that sketch-based estimates stay within their error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tellerlake.feeds import FEEDS
from tests.comparing import run_sql, to_sorted_tuples

pytestmark = pytest.mark.parametrize("folder", ["large", "odd", "empty"])


@pytest.mark.parametrize("job", ["approx_active_accounts"])
def test_active_accounts(result, data_dir):
    accounts_by_date = defaultdict(list)
    activity_sql = "SELECT transaction_date::DATE d, account_id FROM src_transactions WHERE d IS NOT NULL"
    for date, account in to_sorted_tuples(run_sql(data_dir, activity_sql)):
        accounts_by_date[date].append(account)

    expected_counts = [
        (date, len(accounts)) for date, accounts in accounts_by_date.items()
    ]
    assert to_sorted_tuples(result, "activity_date", "transactions") == expected_counts
    for date, _, *estimates in to_sorted_tuples(result):
        for window_days, estimate in zip((1, 7, 30), estimates):
            daily_accounts = [
                accounts_by_date.get(date - timedelta(lag), [])
                for lag in range(window_days)
            ]
            assert estimate == pytest.approx(
                len(set().union(*daily_accounts)), rel=0.05, abs=2
            )


@pytest.mark.parametrize("job", ["approx_amount_quantiles"])
def test_amount_quantiles(result, data_dir):
    amounts_by_group = defaultdict(list)
    amounts_sql = """SELECT currency, transaction_type, amount
                FROM src_transactions LEFT JOIN src_accounts USING (account_id)"""
    for currency, transaction_type, amount in to_sorted_tuples(
        run_sql(data_dir, amounts_sql)
    ):
        amounts_by_group[currency, transaction_type].append(amount)

    assert to_sorted_tuples(result, "currency", "transaction_type") == list(
        amounts_by_group
    )
    for (
        currency,
        transaction_type,
        row_count,
        high_value_count,
        *quantiles,
    ) in to_sorted_tuples(result):
        amounts = amounts_by_group[currency, transaction_type]
        assert (row_count, high_value_count) == (
            len(amounts),
            sum(amount >= 10_000 for amount in amounts),
        )
        assert quantiles == sorted(quantiles)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = bisect_left(amounts, estimate) + 1
            max_rank = bisect_right(amounts, estimate)
            tolerance = 0.001 * row_count + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= probability * row_count
                <= max_rank + tolerance
            )


@pytest.mark.parametrize("job", ["approx_hot_keys"])
def test_hot_keys(result, data_dir):
    for feed in FEEDS:
        keys_sql = (
            f"SELECT kafka_key FROM bronze_{feed.name} WHERE kafka_key IS NOT NULL"
        )
        counts = Counter(run_sql(data_dir, keys_sql)[0].to_pylist())
        total = counts.total()
        hot_keys = {
            key: metrics
            for table, key, *metrics in to_sorted_tuples(result)
            if table == feed.name
        }
        assert {
            key for key, count in counts.items() if count >= 0.01 * total
        } <= hot_keys.keys()
        for key, (estimate, table_rows) in hot_keys.items():
            assert table_rows == total
            assert counts[key] >= 0.005 * total >= abs(estimate - counts[key])
