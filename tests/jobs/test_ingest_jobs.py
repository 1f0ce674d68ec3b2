"""Tests for ingest jobs whose output is not fully specified, such as file names and timings."""

import json
from datetime import datetime
from decimal import Decimal

import pytest
from tellerlake.feeds import FEEDS
from tests.comparing import assert_matches_definition, records

pytestmark = pytest.mark.parametrize("folder", ["sample", "odd", "empty"])


def format_if_timestamp(value):
    return f"{value:%Y-%m-%dT%H:%M:%S.%f}Z" if isinstance(value, datetime) else value


@pytest.mark.parametrize("job", ["cdc_initial_snapshot"])
def test_snapshot_events_decode_to_source_rows(result, data_dir):
    expected = {}
    for feed in FEEDS:
        for row in records(data_dir, f"FROM src_{feed.name}"):
            key = json.dumps(
                {feed.key: row[feed.key]}, separators=(",", ":"), ensure_ascii=False
            )
            event = {
                "before": None,
                "after": {
                    name: format_if_timestamp(value) for name, value in row.items()
                },
                "source": {
                    "snapshot": "true",
                    "schema": "public",
                    "table": feed.name,
                    "lsn": 0,
                    "ts_ms": 1_746_057_600_000,
                },
                "op": "r",
            }
            amount = row.get("balance", row.get("amount"))
            timestamp = row.get("updated_at", row.get("transaction_date"))
            expected[feed.topic, key] = (event, feed.name, "r", amount, timestamp)

    actual = {
        (topic, key): (json.loads(payload, parse_float=Decimal), *decoded_fields)
        for topic, key, payload, *decoded_fields in map(dict.values, result.to_pylist())
    }
    assert len(result) == len(expected)
    assert actual == expected


@pytest.mark.parametrize("job", ["ingestion_audit"])
def test_audit_records_status_and_duration_for_every_pending_file(result, data_dir):
    assert_matches_definition(result.select(range(5)), "load_verdicts", data_dir)
    for row in result.to_pylist():
        elapsed_seconds = (row["completed_at"] - row["started_at"]).total_seconds()
        assert elapsed_seconds >= 0
        if row["status"] == "SUCCESS":
            assert (row["error_message"], row["duration_seconds"]) == (
                None,
                elapsed_seconds,
            )
        else:
            assert row["error_message"] and row["duration_seconds"] == 0


@pytest.mark.parametrize("job", ["stream_bronze_load"])
def test_loads_every_message_into_bronze_via_landing_file(result, data_dir):
    assert_matches_definition(
        result.drop_columns("source_file"), "streamed_bronze_rows", data_dir
    )
    for row in result.to_pylist():
        table = row["kafka_topic"].rpartition(".")[2]
        assert row["source_file"].startswith(
            f"raw/{table}/year=2025/month=05/day=01/hour=00/"
        )
