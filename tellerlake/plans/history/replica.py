"""CDC replicas that apply deletes and select the latest record by database log order alone."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerlake.feeds import ACCOUNTS, FEEDS, Feed
from tellerlake.functions.values import differing_fields
from tellerlake.operators.changes import (
    parse_change_events,
    drop_deletes,
    keep_upserts_and_deletes,
)
from tellerlake.operators.frames import alias_columns, union_all
from tellerlake.operators.latest import Order, latest_by_key
from tellerlake.plans.ingest.landing import decode_messages
from tellerlake.plans.warehouse.snapshots import (
    get_latest_events_by_run,
    history_table,
    merge_runs,
)
from tellerlake.plans.warehouse.staging import LOG_ORDER, LOG_POSITION, read_events
from tellerlake.runs import DEFAULT_RUNS, Run
from tellerlake.sources.inputs import (
    read_bronze_to_parse,
    read_input,
    read_repartitioned,
)
from tellerlake.sources.tables import output_path


def build_replica(events: DataFrame, feed: Feed, order: Order = LOG_ORDER) -> DataFrame:
    """Return each key's latest row unless deleted; late-arriving older updates cannot restore it."""
    latest = latest_by_key(keep_upserts_and_deletes(events, feed), [feed.key], order)
    return drop_deletes(latest).select(*feed.fields, "source_lsn")


def build_full_replica(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Build a replica from all messages in bronze, the landing files and the broker."""
    in_transit = [
        read_repartitioned(spark, data_dir, "landing_records"),
        decode_messages(read_repartitioned(spark, data_dir, "broker_messages")),
    ]
    sources = [
        read_bronze_to_parse(spark, data_dir, feed),
        *[rows.filter(F.col("kafka_topic") == feed.topic) for rows in in_transit],
    ]
    messages = union_all(
        rows.select("kafka_partition", "kafka_offset", "kafka_key", "payload")
        for rows in sources
    )
    return build_replica(parse_change_events(messages, feed), feed, LOG_POSITION)


def reconcile(source: DataFrame, replica: DataFrame, feed: Feed) -> DataFrame:
    """Compare by key, returning the finding and both rows as ``source`` and ``replica`` structs."""
    value_columns = [name for name in feed.fields if name != feed.key]
    values = F.struct(*value_columns)
    finding = F.expr("""CASE WHEN replica IS NULL THEN 'missing'
                WHEN source IS NULL THEN 'extra'
                WHEN differing_columns <> '' THEN 'different' ELSE 'equal' END""")
    differing_columns = F.expr("IF(finding = 'different', differing_columns, NULL)")
    return (
        source.select(feed.key, values.alias("source"))
        .join(replica.select(feed.key, values.alias("replica")), feed.key, "full")
        .withColumn(
            "differing_columns", differing_fields("source", "replica", value_columns)
        )
        .withColumn("finding", finding)
        .withColumn("differing_columns", differing_columns)
    )


def cdc_apply_deletes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the account replica in log order, applying deletes and ignoring ``updated_at``."""
    return build_replica(read_events(spark, data_dir, ACCOUNTS), ACCOUNTS)


def scd2_hard_deletes(
    spark: SparkSession,
    data_dir: str,
    runs: Sequence[Run] = DEFAULT_RUNS,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain an SCD2 account history where a delete closes a version and a reinsert opens one."""
    events = keep_upserts_and_deletes(
        read_events(spark, data_dir, ACCOUNTS), ACCOUNTS
    ).select(*ACCOUNTS.fields, "cdc_operation", *LOG_ORDER, "loaded_at")
    table_path = output_path(spark, output_dir, "accounts_history_with_deletes")
    history = history_table(spark, table_path, ACCOUNTS)
    latest_by_run = get_latest_events_by_run(events, ACCOUNTS, LOG_ORDER, runs)
    versions = merge_runs(history, latest_by_run, ACCOUNTS, LOG_ORDER, runs)
    return versions.drop("cdc_operation", *LOG_ORDER)


def _reconcile_feed(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    source = read_input(spark, data_dir, f"src_{feed.name}")
    return reconcile(source, build_full_replica(spark, data_dir, feed), feed)


def source_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the full account feed and list where the replica differs from the source extract."""
    differences = _reconcile_feed(spark, data_dir, ACCOUNTS).filter(
        "finding <> 'equal'"
    )
    return differences.selectExpr(
        "account_id",
        "finding",
        "differing_columns",
        "source.balance AS source_balance",
        "replica.balance AS replica_balance",
    )


def source_reconciliation_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay all three feeds, reconcile them with the source extract, and count rows by finding."""
    findings = union_all(
        _reconcile_feed(spark, data_dir, feed).selectExpr(
            f"'{feed.name}' AS table_name", "finding", "differing_columns"
        )
        for feed in FEEDS
    )
    return findings.groupBy(*findings.columns).agg(*alias_columns(row_count="count(*)"))
