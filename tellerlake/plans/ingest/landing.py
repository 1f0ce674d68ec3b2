"""Convert Kafka messages to landing file rows. Payloads are decoded but not parsed."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerlake.feeds import FEEDS, RAW_PREFIX, Feed
from tellerlake.functions.times import (
    EPOCH,
    as_utc,
    to_utc_ntz,
    iso_text,
    parse_iso_time,
    time_literal,
)
from tellerlake.functions.values import decode_utf8
from tellerlake.operators.frames import alias_columns


def table_name() -> Column:
    """Extract the table name from the last dot-separated segment of the Kafka topic."""
    return F.substring_index("kafka_topic", ".", -1)


def decode_messages(messages: DataFrame) -> DataFrame:
    """Decode the feeds' messages to strings. Empty keys or values and epoch 0 become null."""
    return messages.filter(
        F.col("kafka_topic").isin([feed.topic for feed in FEEDS])
    ).select(
        *alias_columns(
            kafka_topic="kafka_topic",
            kafka_partition="CAST(kafka_partition AS bigint)",
            kafka_offset="kafka_offset",
            kafka_key=decode_utf8(F.col("kafka_key")),
            kafka_timestamp=iso_text(F.nullif("kafka_timestamp", time_literal(EPOCH))),
            payload=decode_utf8(F.col("kafka_value")),
        )
    )


def messages_to_bronze(messages: DataFrame, feed: Feed) -> DataFrame:
    """Convert a feed's messages to bronze rows, so live tables need not wait for a batch load."""
    now = to_utc_ntz(F.current_timestamp())
    bronze_columns = {
        "kafka_timestamp": parse_iso_time(F.col("kafka_timestamp")),
        "ingestion_timestamp": now,
        "source_file": F.lit(None).cast("string"),
        "loaded_at": now,
    }
    feed_messages = messages.filter(F.col("kafka_topic") == feed.topic)
    return decode_messages(feed_messages).withColumns(bronze_columns)


def to_landing_rows(decoded_messages: DataFrame, now: datetime) -> DataFrame:
    """Add the ingestion timestamp, hourly partition columns and target ``folder`` for ``now``."""
    now = as_utc(now)
    partition_cols = {
        unit: f"{getattr(now, unit)}L" for unit in ("year", "month", "day", "hour")
    }
    partition_path = f"/year={now:%Y}/month={now:%m}/day={now:%d}/hour={now:%H}"
    return decoded_messages.select(
        *alias_columns(
            **partition_cols, ingestion_timestamp=F.lit(f"{now.isoformat()}+00:00")
        ),
        "*",
        F.concat(F.lit(RAW_PREFIX), table_name(), F.lit(partition_path)).alias(
            "folder"
        ),
    )
