"""Tests for CDC event parsing and deduplication. Malformed payloads are synthetic."""

from decimal import Decimal

from tellerlake.feeds import ACCOUNTS
from tellerlake.operators.changes import parse_change_events, drop_deletes
from tellerlake.plans.history.replica import build_replica
from tellerlake.plans.monitoring.payloads import rejected_events
from tellerlake.plans.warehouse.staging import stage
from tellerlake.sources.schemas import BRONZE_SCHEMA
from tests.building import account, bronze, bronze_row, day, create_df, payload
from tests.comparing import to_sorted_tuples


def parse_column_values(spark, payloads, column):
    events = parse_change_events(bronze(spark, *payloads), ACCOUNTS)
    return [value for _, value in to_sorted_tuples(events, "kafka_offset", column)]


def test_amounts_are_parsed_without_floating_point_error(spark):
    cases = {
        "9999999999999999.99": "9999999999999999.99",
        "1234567890123456.78": "1234567890123456.78",
        "1.00499999999999999999": "1.00",
        "1.005": "1.01",
        "-1.005": "-1.01",
        "1.234567891E7": "12345678.91",
        '"82.235"': "82.24",
        "9999999999999999.995": None,
        '"1,250.50"': None,
        '"NaN"': None,
        "true": None,
    }
    payloads = [f'{{"after": {{"balance": {text}}}}}' for text in cases]
    assert parse_column_values(spark, payloads, "balance") == [
        text and Decimal(text) for text in cases.values()
    ]


def test_invalid_field_does_not_affect_other_columns(spark):
    payloads = [
        '{"before": 7, "source": [], "after": {"account_id": 1, "balance": {"a": 1}}}',
        '{"after": {"Account_Id": 2}}',
        '{"after": {"account_id": 3}, "source": {"lsn": 9',
        '{"after": {"account_id": 4}} trailing',
        '[{"after": {"account_id": 5}}]',
        '{"after": {"account_id": 6, "balance": NaN}}',
    ]
    assert parse_column_values(spark, payloads, "account_id") == [
        1,
        None,
        None,
        None,
        None,
        None,
    ]


def test_string_columns_coerce_numbers_and_booleans(spark):
    payloads = [payload(account(currency=value)) for value in (840, True, " usd ")]
    assert parse_column_values(spark, payloads, "currency") == ["840", "true", " usd "]


def test_drop_deletes_keeps_events_with_null_operation(spark):
    events = bronze(spark, payload(account(1), None), payload(account(2), "d"))
    assert to_sorted_tuples(
        drop_deletes(parse_change_events(events, ACCOUNTS)), "account_id"
    ) == [(1,)]


def test_deduplication_applies_tiebreakers_in_order(spark):
    def make_event(key, status, updated=1, lsn=1, partition=1, offset=1, ingested=1):
        after = account(key, account_status=status, updated_at=updated and day(updated))
        metadata = {"kafka_partition": partition, "ingestion_timestamp": day(ingested)}
        return bronze_row(payload(after, lsn=lsn), offset, **metadata)

    cases = [
        ({"updated": None}, {"updated": 2}),
        ({"updated": 2}, {"lsn": 2}),
        ({"lsn": None}, {"lsn": 2}),
        ({"lsn": 2}, {"partition": 2}),
        ({"partition": 2}, {"offset": 2}),
        ({"offset": 2}, {"ingested": 2}),
        ({"ingested": 2}, {}),
    ]
    rows = [
        row
        for key, (latest, superseded) in enumerate(cases)
        for row in (
            make_event(key, "lost", **superseded),
            make_event(key, "won", **latest),
        )
    ]
    silver = stage(create_df(spark, BRONZE_SCHEMA, rows), ACCOUNTS)
    assert to_sorted_tuples(silver, "account_status") == [("won",)] * len(cases)


def test_deletes_apply_to_replica_but_not_silver(spark):
    def make_delete_payload(key, lsn):
        return payload(None, "d", {"account_id": key}, lsn=lsn)

    events = bronze(
        spark,
        make_delete_payload(1, lsn=5),
        payload(account(1, updated_at=day(9)), lsn=4),
        make_delete_payload(2, lsn=5),
        payload(account(2), "c", lsn=6),
    )
    assert to_sorted_tuples(stage(events, ACCOUNTS), "account_id") == [(1,), (2,)]
    assert to_sorted_tuples(
        build_replica(parse_change_events(events, ACCOUNTS), ACCOUNTS), "account_id"
    ) == [(2,)]


def test_every_rejected_event_has_a_reason(spark):
    cases = {
        None: "no_payload",
        "": "malformed",
        '{"op": "d", "after": nul': "malformed",
        payload(None, "d"): "delete",
        "17": "no_after",
        payload([1]): "no_after",
        payload({}, "d"): "bad_key",
        payload(account("x")): "bad_key",
    }
    rejected = rejected_events(bronze(spark, *cases, payload(account())), ACCOUNTS)
    assert dict(to_sorted_tuples(rejected, "payload", "reason")) == cases
