"""Initial CDC snapshot: publish every existing source row as a snapshot event."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerlake.feeds import (
    ACCOUNTS,
    CUSTOMERS,
    FEEDS,
    MONEY,
    SOURCE_SCHEMA,
    TRANSACTIONS,
    Feed,
)
from tellerlake.functions.times import EPOCH, MILLISECOND, as_utc
from tellerlake.operators.changes import parse_change_events
from tellerlake.operators.frames import alias_columns, union_all
from tellerlake.runs import DEFAULT_TIME
from tellerlake.session import run_in_parallel
from tellerlake.sources.inputs import read_repartitioned
from tellerlake.sources.tables import publish

_JSON_OPTIONS = {
    "ignoreNullFields": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'",
}

# Each feed's monetary and timestamp columns, parsed back to show that they round-trip through JSON.
_SNAPSHOT_OUTPUT_COLUMNS = {
    CUSTOMERS: ("NULL", "updated_at"),
    ACCOUNTS: ("balance", "updated_at"),
    TRANSACTIONS: ("amount", "transaction_date"),
}


def build_snapshot_messages(
    source_rows: DataFrame, feed: Feed, snapshot_time: datetime, lsn: int = 0
) -> DataFrame:
    """Build one Kafka message per source row, with a topic, key and snapshot event (``op`` = r).

    ``snapshot_time`` and ``lsn`` set the events' source timestamp and log position. The default LSN
    precedes every logged change, so any CDC change supersedes the snapshot row.
    """
    source_metadata = F.struct(
        *alias_columns(
            snapshot="'true'",
            schema=F.lit(SOURCE_SCHEMA),
            table=F.lit(feed.name),
            lsn=F.lit(lsn),
            ts_ms=F.lit((as_utc(snapshot_time) - EPOCH) // MILLISECOND),
        )
    )
    envelope = F.struct(
        *alias_columns(
            before="string(NULL)",
            after=F.struct(*source_rows.columns),
            source=source_metadata,
            op="'r'",
        )
    )
    return source_rows.select(
        *alias_columns(
            kafka_topic=F.lit(feed.topic),
            kafka_key=F.to_json(F.struct(feed.key)),
            payload=F.to_json(envelope, _JSON_OPTIONS),
        )
    )


def cdc_initial_snapshot(
    spark: SparkSession,
    data_dir: str,
    now: datetime = DEFAULT_TIME,
    lsn: int = 0,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the three source tables as snapshot events, one topic each, and read them back."""

    def publish_topic(feed: Feed) -> DataFrame:
        source_rows = read_repartitioned(spark, data_dir, f"src_{feed.name}")
        messages = build_snapshot_messages(source_rows, feed, now, lsn)
        money_col, timestamp_col = _SNAPSHOT_OUTPUT_COLUMNS[feed]
        return parse_change_events(
            publish(messages, feed.topic, output_dir), feed
        ).selectExpr(
            "kafka_topic",
            "kafka_key",
            "payload",
            "source_table",
            "cdc_operation",
            f"CAST({money_col} AS {MONEY}) AS money",
            f"{timestamp_col} AS row_time",
        )

    return union_all(run_in_parallel(spark, publish_topic, FEEDS))
