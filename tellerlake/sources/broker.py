"""Kafka source and sink for the CDC topics. Both require Spark's Kafka connector package."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerlake.feeds import FEEDS
from tellerlake.functions.times import MILLISECOND, to_utc_ntz
from tellerlake.operators.frames import alias_columns

MAX_FLUSH_DELAY = timedelta(seconds=120)


def consumer_options(
    bootstrap_servers: str,
    min_batch_rows: int | None = None,
    max_batch_rows: int | None = None,
    max_delay: timedelta = MAX_FLUSH_DELAY,
) -> dict[str, str]:
    """Build options to read the three topics, from the earliest offsets on the first start.

    A micro-batch waits for ``min_batch_rows`` messages, but no longer than ``max_delay``.
    """
    options = {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": ",".join(feed.topic for feed in FEEDS),
        "startingOffsets": "earliest",
    }
    if min_batch_rows:
        options["minOffsetsPerTrigger"] = str(min_batch_rows)
        options["maxTriggerDelay"] = f"{max_delay // MILLISECOND}ms"
    if max_batch_rows:
        options["maxOffsetsPerTrigger"] = str(max_batch_rows)
    return options


def from_kafka_records(kafka_df: DataFrame) -> DataFrame:
    """Map Kafka source columns to the broker message schema, with the broker timestamp in UTC."""
    return kafka_df.select(
        *alias_columns(
            kafka_topic="topic",
            kafka_partition="partition",
            kafka_offset="offset",
            kafka_key="key",
            kafka_value="value",
            kafka_timestamp=to_utc_ntz(F.col("timestamp")),
        )
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Map messages with a string key and payload to the Kafka sink schema."""
    return messages.selectExpr(
        "kafka_topic AS topic", "kafka_key AS key", "payload AS value"
    )


def read_topics(spark: SparkSession, options: Mapping[str, str]) -> DataFrame:
    """Read broker messages as a streaming DataFrame; see `consumer_options`."""
    return from_kafka_records(
        spark.readStream.format("kafka").options(**options).load()
    )


def write_topics(messages: DataFrame, bootstrap_servers: str) -> None:
    """Send each message to its topic."""
    writer = to_kafka_records(messages).write.format("kafka")
    writer.option("kafka.bootstrap.servers", bootstrap_servers).save()
