"""Deduplicate a message stream with at-least-once delivery."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tellerlake.functions.times import MILLISECOND
from tellerlake.session import STREAM_STATE_SETTINGS, apply_default_settings
from tellerlake.sources.replay import DEFAULT_BATCHES, replay
from tellerlake.sources.schemas import BROKER_MESSAGE_SCHEMA
from tellerlake.sources.tables import output_path
from tellerlake.streaming.job import with_trigger

DEDUP_KEY = ["kafka_topic", "kafka_partition", "kafka_offset"]


def start_deduplication(
    messages: DataFrame,
    folder: str,
    interval: timedelta | None = None,
    remember: timedelta | None = None,
) -> StreamingQuery:
    """Append each message's first delivery to ``<folder>/messages``.

    The state store holds only the deduplication keys. By default they never expire, since a
    duplicate can arrive at any time. To bound the state, set ``remember`` to the broker's retention
    period, after which redelivery is impossible. This TTL is measured from arrival time, so old
    messages are never dropped as late data.
    """
    apply_default_settings(messages.sparkSession, STREAM_STATE_SETTINGS)
    if remember is None:
        deduplicated = messages.dropDuplicates(DEDUP_KEY)
    else:
        deduplicated = (
            messages.withColumn("arrived_at", F.current_timestamp())
            .withWatermark("arrived_at", f"{remember // MILLISECOND} milliseconds")
            .dropDuplicatesWithinWatermark(DEDUP_KEY)
            .drop("arrived_at")
        )
    writer = deduplicated.writeStream.format("parquet")
    return with_trigger(writer, interval).start(
        f"{folder}/messages", checkpointLocation=f"{folder}/checkpoint"
    )


def stream_dedupe_messages(
    spark: SparkSession,
    data_dir: str,
    batches: int = DEFAULT_BATCHES,
    output_dir: str | None = None,
) -> DataFrame:
    """Stream stored broker messages and return them deduplicated by topic, partition and offset."""
    folder = output_path(spark, output_dir, "unique_messages")
    messages = replay(spark, data_dir, "broker_messages", folder, batches)
    start_deduplication(messages, folder).awaitTermination()
    return spark.read.schema(BROKER_MESSAGE_SCHEMA).parquet(f"{folder}/messages")
