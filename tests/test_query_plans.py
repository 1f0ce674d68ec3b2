"""Tests for query plan properties that determine scalability on large, skewed data."""

import re
import time

import pytest

from tellerlake.feeds import ACCOUNTS, FEEDS
from tellerlake.operators.frames import lookup
from tellerlake.operators.graph import communities
from tellerlake.operators.incremental import select_increment
from tellerlake.operators.scan import MAX_UNSLICED_ROWS, previous_row, scan
from tellerlake.plans.monitoring.loads import audit_reconciliation
from tellerlake.plans.network.transfers import detect_account_communities
from tellerlake.plans.reporting.customers import top_customers
from tellerlake.plans.warehouse.facts import rebuilt_fact
from tellerlake.plans.warehouse.marts import flag_transactions, rebuilt_customer_summary
from tellerlake.plans.warehouse.staging import read_silver
from tellerlake.session import SKEW_SETTINGS
from tellerlake.sources.inputs import read_input

# HotSpot does not JIT-compile methods whose bytecode exceeds this size.
MAX_JIT_METHOD_BYTES = 8_000


@pytest.fixture
def plan_of(capsys):
    def explain(df):
        capsys.readouterr()
        df.explain()
        return capsys.readouterr().out

    return explain


def test_silver_parses_payload_once_and_deduplicates_before_shuffle(
    spark, odd_dir, plan_of
):
    plan = plan_of(read_silver(spark, odd_dir, ACCOUNTS))
    assert plan.count("from_json(") == 1
    assert re.findall("Exchange|WindowGroupLimit", plan) == [
        "WindowGroupLimit",
        "Exchange",
        "WindowGroupLimit",
    ]


@pytest.mark.parametrize("feed", FEEDS, ids=lambda feed: feed.name)
def test_feed_parsing_codegen_stays_below_jit_limit(spark, odd_dir, capsys, feed):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", "false")
    read_silver(session, odd_dir, feed).explain("codegen")
    method_sizes = re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)
    assert 0 < max(map(int, method_sizes)) < MAX_JIT_METHOD_BYTES


@pytest.mark.parametrize(
    "build", [rebuilt_fact, rebuilt_customer_summary, top_customers]
)
def test_plans_avoid_forced_broadcasts_and_python_udfs(
    harsh_spark, odd_dir, plan_of, build
):
    plan = plan_of(build(harsh_spark, odd_dir))
    assert not re.search("Broadcast|Cartesian|SinglePartition|Python|Arrow", plan)


def test_community_detection_avoids_broadcasts_in_every_round(
    spark, plan_of, monkeypatch
):
    captured_dfs = []
    original_stored = communities.stored

    def capture(df):
        captured_dfs.append(df)
        return df

    monkeypatch.setattr(communities, "lookup", lambda *args: capture(lookup(*args)))
    monkeypatch.setattr(communities, "stored", lambda df: original_stored(capture(df)))
    result = detect_account_communities(
        spark.range(3).selectExpr("id AS src", "(id + 1) % 3 AS dst")
    )
    assert captured_dfs and not any(
        "Broadcast" in plan_of(df) for df in [*captured_dfs, result]
    )


def test_hourly_counts_avoid_windows_and_increments_avoid_nested_loops(
    spark, odd_dir, plan_of
):
    df = read_input(spark, odd_dir, "src_transactions")
    increment = select_increment(df, df.limit(5), "transaction_id", "transaction_date")
    assert "Window" not in plan_of(flag_transactions(df))
    assert "NestedLoop" not in plan_of(increment)


def test_scans_use_column_pruning_and_predicate_pushdown(spark, odd_dir, plan_of):
    assert "payload" not in plan_of(audit_reconciliation(spark, odd_dir))
    assert "PushedFilters: [IsNotNull(transaction_status)" in plan_of(
        top_customers(spark, odd_dir)
    )


def test_sliced_scan_plans_quickly_with_many_shuffle_partitions(spark, plan_of):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", "20000")
    df = session.range(2 * MAX_UNSLICED_ROWS).selectExpr("id % 2 AS key", "id")
    scanned = scan(df, ["key"], ["id"], previous=previous_row("id"))
    start_time = time.monotonic()
    plan = plan_of(scanned)
    assert time.monotonic() - start_time < 30
    assert "_slice" in plan and len(plan) < 30_000


def test_lookup_against_aggregate_uses_skew_join(spark, plan_of):
    session = spark.newSession()
    small_data_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
        "spark.sql.shuffle.partitions": "32",
    }
    for name, value in (SKEW_SETTINGS | small_data_conf).items():
        session.conf.set(name, value)
    ids_df = session.range(0, 90_000, 1, 8)
    skewed_df = ids_df.selectExpr("IF(id % 3 = 0, 0, id) AS key", "md5(string(id))")
    joined_df = lookup(skewed_df, skewed_df.groupBy("key").count(), ["key"])
    assert len(joined_df.toArrow()) == 90_000
    assert "skew=true" in plan_of(joined_df)
