"""Tests for the fact table, marts and ledger, using cases small enough to verify by hand."""

from datetime import timedelta
from decimal import Decimal

import pytest

from tellerlake.feeds import ACCOUNTS, CUSTOMERS, TRANSACTIONS
from tellerlake.functions.times import EPOCH, MILLISECOND
from tellerlake.operators.incremental import select_increment
from tellerlake.operators.scd2 import merge_history
from tellerlake.plans.fraud.patterns import detect_rolling_bursts
from tellerlake.plans.history.ledger import build_postings
from tellerlake.plans.history.versions import account_daily_balances
from tellerlake.plans.ingest.snapshot import build_snapshot_messages
from tellerlake.plans.monitoring.payloads import observed_members, rejected_events
from tellerlake.plans.reporting import dashboards
from tellerlake.plans.warehouse import facts, marts
from tellerlake.plans.warehouse.dimensions import build_dimension
from tellerlake.plans.warehouse.staging import stage
from tellerlake.runs import Run
from tellerlake.sources.schemas import INPUT_SCHEMAS
from tellerlake.sources.tables import Table
from tests.building import (
    account,
    bronze,
    bronze_row,
    day,
    create_df,
    payload,
    transaction,
    write_data_folder,
)
from tests.comparing import to_sorted_tuples


def dimension(spark, feed, *rows):
    silver = stage(bronze(spark, *map(payload, rows)), feed)
    return build_dimension(
        merge_history(None, silver, feed.key, "updated_at", day(0)), feed
    )


def staged(spark, *rows):
    return stage(bronze(spark, *map(payload, rows)), TRANSACTIONS)


def merge(fact, events, accounts, run):
    fact.upsert(
        facts.build_fact_increment(fact.read_if_written(), events, accounts, run),
        run.label,
    )


def test_increment_selects_new_keys_and_rows_after_high_water_mark(spark):
    schema = "key string, time timestamp_ntz"
    target = create_df(spark, schema, [("known", day(2))])
    source = create_df(
        spark, schema, [(key, day(n)) for key in ("known", "new") for n in (1, 2, 3)]
    )
    assert to_sorted_tuples(select_increment(source, target, "key", "time")) == [
        ("known", day(3)),
        *[("new", day(n)) for n in (1, 2, 3)],
    ]


def test_late_arriving_account_is_missing_from_fact_until_resolved(spark, tmp_path):
    fact = Table(spark, str(tmp_path), keys=["transaction_id"])
    events = staged(spark, transaction())
    accounts = dimension(spark, ACCOUNTS, account())
    merge(fact, events, accounts.limit(0), Run(day(1)))
    merge(fact, events, accounts, Run(day(2)))
    assert to_sorted_tuples(fact.read(), "customer_id", "gold_load_timestamp") == [
        (None, day(1))
    ]

    fact.upsert(
        facts.resolve_late_arriving_accounts(fact.read(), accounts, day(3)), "repair"
    )
    assert to_sorted_tuples(fact.read(), "customer_id", "gold_load_timestamp") == [
        (1, day(3))
    ]
    assert facts.resolve_late_arriving_accounts(fact.read(), accounts, day(4)).isEmpty()


def test_amount_overflow_fails_merge_unless_corrected(spark, tmp_path):
    fact = Table(spark, str(tmp_path), keys=["transaction_id"])
    accounts = dimension(spark, ACCOUNTS, account())
    corrected = staged(spark, transaction(amount=10**10), transaction(amount=5))
    merge(fact, corrected, accounts, Run(day(1)))
    with pytest.raises(Exception, match="does not fit"):
        overflow_events = staged(spark, transaction("other", amount=10**10))
        merge(fact, overflow_events, accounts, Run(day(2)))
    assert to_sorted_tuples(fact.read(), "transaction_id", "amount") == [("t", 5)]


def test_transfer_is_aggregated_under_sender_but_posted_to_both_accounts(spark):
    customers = dimension(spark, CUSTOMERS, {"customer_id": 1}, {"customer_id": 2})
    accounts = dimension(spark, ACCOUNTS, account(1), account(2))
    events = staged(
        spark,
        transaction("in", amount=100),
        transaction("out", transaction_type="WITHDRAWAL", amount=30),
        transaction("on", transaction_type="TRANSFER", amount=20, related_account_id=2),
    )
    mart_dfs = marts.build_marts(
        customers, accounts, facts.build_fact(events, accounts, day(1))
    )

    account_cols = (
        "total_transactions",
        "total_amount",
        "avg_transaction",
        "deposits",
        "withdrawals",
    )
    assert to_sorted_tuples(
        mart_dfs["account_summary"], "account_id", *account_cols, "last_transaction"
    ) == [
        (1, 3, 150, 50, 100, 30, day(0)),
        (2, 0, 0, 0, 0, 0, None),
    ]
    customer_cols = (
        "total_accounts",
        "current_total_balance",
        "lifetime_transaction_amount",
    )
    assert to_sorted_tuples(mart_dfs["customer_summary"], *customer_cols) == [
        (0, 0, 0),
        (2, 200, 150),
    ]
    assert to_sorted_tuples(build_postings(events), "account_id", "side", "amount") == [
        (1, "credit", 100),
        (1, "debit", 20),
        (1, "debit", 30),
        (2, "credit", 20),
    ]


def test_fraud_flags_at_threshold_boundaries(spark):
    def make_burst(transaction_id, account_id, minutes, amount="1"):
        times = [None if n is None else day(0) + timedelta(minutes=n) for n in minutes]
        fields = {"account_id": account_id, "amount": Decimal(amount)}
        return [
            transaction(transaction_id, transaction_date=time, **fields)
            for time in times
        ]

    rows = [
        *make_burst("just below", 1, [0], "9999.99"),
        *make_burst("large in a busy hour", 2, [0], "10000"),
        *make_burst("small in a busy hour", 2, range(51, 60)),
        *make_burst("across two hours", 3, range(55, 65)),
        *make_burst("undated", 4, [None] * 10),
        *make_burst("without an account", None, range(10)),
    ]
    transactions = create_df(spark, INPUT_SCHEMAS["src_transactions"], rows)
    flagged = marts.flag_transactions(transactions)
    assert set(
        to_sorted_tuples(
            flagged, "transaction_id", "transactions_per_hour", "fraud_flag"
        )
    ) == {
        ("just below", 1, "NORMAL"),
        ("large in a busy hour", 10, "HIGH_VALUE"),
        ("small in a busy hour", 10, "HIGH_FREQUENCY"),
        ("across two hours", 5, "NORMAL"),
        ("undated", None, "NORMAL"),
        ("without an account", None, "NORMAL"),
    }
    assert to_sorted_tuples(
        detect_rolling_bursts(transactions), "transaction_id", "missed_by_hourly_rule"
    ) == [
        ("across two hours", True),
        ("small in a busy hour", False),
    ]


def test_transfer_only_account_has_zero_deposits_instead_of_null(spark):
    transfers = [
        transaction(f"t{n}", transaction_type="TRANSFER", amount=n) for n in (1, 4)
    ]
    fact = facts.prepare_fact_rows(
        staged(spark, *transfers, transaction("paid in", account_id=2))
    )
    assert to_sorted_tuples(marts.aggregate_activity(fact, "account_id")) == [
        (1, 2, 5, Decimal("2.5"), 0, 0, day(0)),
        (2, 1, 10, 10, 10, 0, day(0)),
    ]


def test_cdc_event_supersedes_snapshot_row(spark):
    schema = INPUT_SCHEMAS["src_transactions"]
    pending = create_df(spark, schema, [transaction(transaction_status="PENDING")])
    ((snapshot,),) = to_sorted_tuples(
        build_snapshot_messages(pending, TRANSACTIONS, day(0)), "payload"
    )
    events = stage(bronze(spark, snapshot, payload(transaction(), lsn=1)), TRANSACTIONS)
    assert to_sorted_tuples(facts.prepare_fact_rows(events), "transaction_status") == [
        ("COMPLETED",)
    ]


def test_trend_windows_span_calendar_days_not_rows(spark):
    rows = [
        transaction(f"t{n}", transaction_date=day(n), amount=n) for n in (24, 25, 31)
    ]
    rows.append(
        transaction("lost", transaction_date=day(31), transaction_status="FAILED")
    )
    fact = facts.build_fact(
        staged(spark, *rows), dimension(spark, ACCOUNTS, account()), day(40)
    )
    assert [
        row[3:] for row in to_sorted_tuples(dashboards.compute_transaction_trends(fact))
    ] == [
        (1, 0, 24, 24, 24, 0),
        (1, 0, 25, 49, 49, 0),
        (2, 1, 31, 56, 31, 24),
    ]


def test_fractional_ids_are_rounded_without_floating_point_error(spark):
    raw_ids = ("9007199254740993.0", "12.49999999999999999999", "12.5")
    events = bronze(
        spark, *[f'{{"after": {{"account_id": {raw_id}}}}}' for raw_id in raw_ids]
    )
    assert to_sorted_tuples(stage(events, ACCOUNTS), "account_id") == [
        (12,),
        (13,),
        (9007199254740993,),
    ]


def test_duplicate_json_key_does_not_make_payload_malformed(spark):
    events = bronze(
        spark, '{"op":"u","op":"u"}', "7", "null", '{"op":"u"} x', "1,2", "", "{'a':1}"
    )
    reasons = to_sorted_tuples(
        rejected_events(events, ACCOUNTS), "kafka_offset", "reason"
    )
    assert [reason for _, reason in reasons] == ["no_after"] * 3 + ["malformed"] * 4


def test_schema_drift_uses_last_value_of_duplicate_json_key(spark):
    events = bronze(
        spark, '{"after": {"a": 1, "b": null, "a": "x"}}', '{"after": {"a": 1, "a": 2}'
    )
    actual = to_sorted_tuples(
        observed_members(events, ACCOUNTS), "member_name", "json_type", "event_rows"
    )
    assert actual == [("a", "string", 1), ("b", "null", 1)]


def test_closing_balance_is_forward_filled_until_account_is_deleted(spark, tmp_path):
    def make_change(lsn, day_offset, after, op="u"):
        millis = (day(day_offset) - EPOCH) // MILLISECOND
        return bronze_row(
            payload(after, op, {"account_id": 1}, lsn=lsn, ts_ms=millis), lsn
        )

    changes = [
        make_change(1, 1.2, account(balance=5)),
        make_change(2, 1.9, account(balance=7)),
    ]
    changes += [make_change(3, 3, account(balance=9)), make_change(4, 4.5, None, "d")]
    balances = account_daily_balances(
        spark, write_data_folder(tmp_path, bronze_accounts=changes)
    )
    assert to_sorted_tuples(balances, "balance_date", "closing_balance", "changes") == [
        (day(1).date(), 7, 2),
        (day(2).date(), 7, 0),
        (day(3).date(), 9, 1),
    ]
