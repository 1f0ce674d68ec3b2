"""Silver layer: the latest state of each customer and account, and every transaction event.

The key is read from ``after``, which is empty in a standard CDC delete, so deletes do not reach
silver. See `tellerlake.plans.history.replica` for a variant that applies deletes.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession

from tellerlake.feeds import ACCOUNTS, CUSTOMERS, TRANSACTIONS, VERSIONED_FEEDS, Feed
from tellerlake.operators.changes import parse_change_events, filter_valid_keys
from tellerlake.operators.latest import latest_by_key, nulls_greatest
from tellerlake.sources.inputs import read_bronze_to_parse
from tellerlake.sources.tables import publish

# Order events by source LSN, then Kafka partition and offset, then ingestion time.
LOG_POSITION = ("source_lsn", "kafka_partition", "kafka_offset")
LOG_ORDER = (*LOG_POSITION, "ingestion_timestamp")

LINEAGE_COLUMNS = (
    "kafka_topic",
    "kafka_partition",
    "kafka_offset",
    "kafka_key",
    "kafka_timestamp",
    "ingestion_timestamp",
    "source_file",
)


def silver_columns(feed: Feed) -> list[str]:
    """Return the silver column names: source fields, CDC metadata and lineage columns."""
    return [
        *feed.fields,
        "cdc_operation",
        "snapshot_flag",
        "source_lsn",
        feed.database_transaction,
        "source_table",
        "source_schema",
        *LINEAGE_COLUMNS,
    ]


def state_order() -> list[Column]:
    """Return the sort keys that determine the latest event for a customer or account."""
    return nulls_greatest("updated_at", *LOG_ORDER)


def stage_events(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Return the parsed events that have a valid key, with the silver columns and ``loaded_at``."""
    return filter_valid_keys(parse_change_events(bronze, feed), feed).select(
        *silver_columns(feed), "loaded_at"
    )


def get_latest_state(events: DataFrame, feed: Feed) -> DataFrame:
    """Return the latest event for each customer or account."""
    return latest_by_key(events, [feed.key], state_order())


def stage(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Transform a feed's bronze rows into its silver table."""
    events = stage_events(bronze, feed).drop("loaded_at")
    return get_latest_state(events, feed) if feed in VERSIONED_FEEDS else events


def read_events(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read all of a feed's bronze rows as typed CDC events."""
    return parse_change_events(read_bronze_to_parse(spark, data_dir, feed), feed)


def read_silver(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Compute a feed's silver table from all of its bronze rows."""
    return stage(read_bronze_to_parse(spark, data_dir, feed), feed)


def _read_event_log(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    events = read_events(spark, data_dir, feed)
    return events.select(*silver_columns(feed), "row_id", "committed_at")


def cdc_flatten_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten customer events into typed rows, including superseded, delete and malformed ones."""
    return _read_event_log(spark, data_dir, CUSTOMERS)


def cdc_flatten_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten account events into typed rows, including superseded, delete and malformed ones."""
    return _read_event_log(spark, data_dir, ACCOUNTS)


def stg_customers(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each customer's latest state."""
    return publish(read_silver(spark, data_dir, CUSTOMERS), "stg_customers", output_dir)


def stg_accounts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each account's latest state."""
    return publish(read_silver(spark, data_dir, ACCOUNTS), "stg_accounts", output_dir)


def stg_transactions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish all transaction events as typed rows, without deduplicating updates or replays."""
    return publish(
        read_silver(spark, data_dir, TRANSACTIONS), "stg_transactions", output_dir
    )
