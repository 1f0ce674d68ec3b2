"""End-to-end CLI tests, from source rows to marts."""

import re
from datetime import date

import pytest

from tellerlake import cli
from tellerlake.catalog import JOBS
from tellerlake.feeds import ACCOUNTS, CUSTOMERS, TRANSACTIONS
from tellerlake.sources import broker
from tellerlake.sources.schemas import BROKER_MESSAGE_SCHEMA, INPUT_SCHEMAS
from tellerlake.streaming.fraud_alerts import FraudAlerts
from tests.building import account, create_df, payload, transaction, write_file
from tests.comparing import assert_same, to_sorted_tuples

# The customer and addresses below are synthetic test data.
SOURCE_ROWS = {
    CUSTOMERS: [(1, "Ana", "Berg", "ana@example.com")],
    ACCOUNTS: [account()],
    TRANSACTIONS: [transaction("small"), transaction("large", amount=10_000)],
}


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master, settings: spark)


def tellerlake(*args):
    return cli.main([str(arg) for arg in args])


def test_snapshot_land_refresh_compact_and_adopt(spark, tmp_path, monkeypatch, capsys):
    topics, landing, warehouse = (
        tmp_path / name for name in ("topics", "landing", "warehouse")
    )

    def fake_read_source_table(spark, url, feed, connections, properties):
        return create_df(spark, INPUT_SCHEMAS[f"src_{feed.name}"], SOURCE_ROWS[feed])

    def fake_write_topics(messages, servers):
        records = enumerate(to_sorted_tuples(broker.to_kafka_records(messages)))
        rows = [
            (topic, 0, n, key.encode(), value.encode())
            for n, (topic, key, value) in records
        ]
        write_file(topics / f"{rows[0][0]}.parquet", BROKER_MESSAGE_SCHEMA, rows)

    monkeypatch.setattr(cli, "read_source_table", fake_read_source_table)
    monkeypatch.setattr(broker, "write_topics", fake_write_topics)
    assert (
        tellerlake("snapshot", "--jdbc-url", "jdbc:none", "--brokers", "broker.invalid")
        == 0
    )
    assert tellerlake("land", "--messages", topics, "--landing", landing) == 0

    exit_code = tellerlake(
        "refresh", "--warehouse", warehouse, "--landing", landing, "--archive"
    )
    assert exit_code == cli.CHECKS_FAILED
    assert (
        capsys.readouterr().out
        == "failed: accepted_values(fraud_monitoring.fraud_flag)\n"
    )

    in_place_args = ("--data", warehouse, "--set", f"output_dir={warehouse}/bronze")
    assert tellerlake("run", "bronze_compaction", *in_place_args) == 0
    assert list(warehouse.glob("bronze/bronze_accounts/*.replace.*/ingestion_date=*"))
    new_warehouse = tmp_path / "successor"
    adopt_args = ("--warehouse", new_warehouse, "--adopt", warehouse)
    assert tellerlake("refresh", *adopt_args, "--allow-fraud-flags") == 0

    query = "SELECT first_name, lifetime_transaction_amount FROM customer_summary"
    assert (
        tellerlake(
            "sql", query, "--warehouse", new_warehouse, "--save", tmp_path / "answer"
        )
        == 0
    )
    assert to_sorted_tuples(spark.read.parquet(str(tmp_path / "answer"))) == [
        ("Ana", 10_010)
    ]
    assert not list(landing.glob("raw/**/*.parquet"))


def test_watch_raises_alerts_only_from_transaction_topic(spark, tmp_path):
    messages = [
        (
            feed.topic,
            0,
            0,
            None,
            payload(transaction(feed.name, amount=10_000)).encode(),
        )
        for feed in (ACCOUNTS, TRANSACTIONS)
    ]
    topics = write_file(
        tmp_path / "topics" / "0.parquet", BROKER_MESSAGE_SCHEMA, messages
    ).parent
    assert (
        tellerlake(
            "watch", "alerts", "--messages", topics, "--folder", tmp_path / "live"
        )
        == 0
    )
    alerts = FraudAlerts(spark, str(tmp_path / "live")).alerts.read()
    assert to_sorted_tuples(alerts, "transaction_id", "fraud_flag") == [
        ("transactions", "HIGH_VALUE")
    ]


def test_run_forwards_parameters_and_saves_result(odd_dir, spark, tmp_path):
    job_args = ("--set", "today=2025-04-10", "--set", "after_days=5")
    save_args = ("--save", tmp_path / "idle")
    assert (
        tellerlake("run", "dormant_accounts", "--data", odd_dir, *job_args, *save_args)
        == 0
    )
    expected = JOBS["dormant_accounts"](
        spark, odd_dir, today=date(2025, 4, 10), after_days=5
    )
    assert_same(spark.read.parquet(str(tmp_path / "idle")), expected)


def test_run_rejects_unknown_job_parameter(odd_dir):
    with pytest.raises(
        SystemExit, match=r"takes \['places'\], but not \['output_dir'\]"
    ):
        tellerlake(
            "run", "top_customers", "--data", odd_dir, "--set", "output_dir=anywhere"
        )


def test_jobs_lists_every_job_with_description(capsys):
    assert tellerlake("jobs") == 0
    assert re.findall(r"^  (\w+) +\w", capsys.readouterr().out, re.MULTILINE) == list(
        JOBS
    )


def test_catchup_builds_marts_from_messages_and_settle_lists_old_versions(
    tmp_path, capsys
):
    warehouse_args = ("--warehouse", tmp_path / "warehouse")
    source_args = ("--messages", tmp_path / "topics", "--landing", tmp_path / "landing")
    for offset in range(2):
        message = (
            TRANSACTIONS.topic,
            0,
            offset,
            None,
            payload(transaction(f"t{offset}")).encode(),
        )
        write_file(
            tmp_path / "topics" / f"{offset}.parquet", BROKER_MESSAGE_SCHEMA, [message]
        )
        assert tellerlake("catchup", *warehouse_args, *source_args) == cli.CHECKS_FAILED
    assert len(list(tmp_path.glob("landing/processed/**/*.parquet"))) == 2

    capsys.readouterr()
    assert tellerlake("settle", *warehouse_args, "--keep", 0) == 0
    assert capsys.readouterr().out.count("gold/fact_transactions") == 2
    assert (
        tellerlake("sql", "SELECT count(*) n FROM fact_transactions", *warehouse_args)
        == 0
    )
    assert "|  2|" in capsys.readouterr().out
