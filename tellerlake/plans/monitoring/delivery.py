"""Kafka delivery monitoring: volume, offset gaps, out-of-order messages and hot keys."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerlake.feeds import Feed
from tellerlake.operators.changes import parse_change_events
from tellerlake.operators.frames import lookup, alias_columns, union_all
from tellerlake.operators.scan import preceding_max, previous_non_null, scan
from tellerlake.plans.per_feed import read_bronze_union, for_each_feed
from tellerlake.sources.inputs import read_input

PARTITION_KEY = ["kafka_topic", "kafka_partition"]

# Encode each offset as one bit in a 64-bit bitmap word, keyed by the word's base offset.
OFFSET_WORD = "kafka_offset & -64L"
OFFSET_BIT = "shiftleft(1L, int(kafka_offset & 63))"

# With this many counters, the frequent-items sketch error is below 0.1% of the row count.
TRACKED_KEYS = 4096

# Per-task sketches are first merged into this many groups, so no reducer has to merge them all.
SKETCH_GROUPS = 64


def find_contiguous_offset_ranges(messages: DataFrame) -> DataFrame:
    """Return each partition's contiguous offset ranges as ``first_offset`` and ``last_offset``.

    Offsets are packed into 64-bit bitmaps on the map side, which deduplicates them and shuffles
    one row per 64 offsets. Ranges are split at bitmap boundaries.
    """
    bitmaps = messages.groupBy(*PARTITION_KEY, *alias_columns(base=OFFSET_WORD)).agg(
        *alias_columns(bits=f"bit_or({OFFSET_BIT})")
    )
    starts = (
        "filter(sequence(0, 63), bit -> getbit(bits & ~shiftleft(bits, 1), bit) = 1)"
    )
    ends = "filter(sequence(0, 63), bit -> getbit(bits & ~shiftrightunsigned(bits, 1), bit) = 1)"
    return bitmaps.selectExpr(
        *PARTITION_KEY,
        "base",
        f"inline(arrays_zip({starts}, {ends})) AS (first_bit, last_bit)",
    ).selectExpr(
        *PARTITION_KEY,
        "base + first_bit AS first_offset",
        "base + last_bit AS last_offset",
    )


def find_offset_gaps(messages: DataFrame) -> DataFrame:
    """Find the maximal ranges of missing offsets between each partition's min and max offset."""
    ranges = find_contiguous_offset_ranges(messages)
    return (
        scan(
            ranges,
            PARTITION_KEY,
            ["first_offset"],
            reached=previous_non_null(F.col("last_offset")),
        )
        .filter("first_offset - 1 > reached")
        .selectExpr(
            *PARTITION_KEY,
            "reached + 1 AS first_missing",
            "first_offset - 1 AS last_missing",
            "first_offset - 1 - reached AS missing_messages",
        )
    )


def find_out_of_order_messages(messages: DataFrame) -> DataFrame:
    """Find messages whose LSN does not exceed the highest LSN for their key at earlier offsets."""
    key = ["table_name", "kafka_partition", "kafka_key"]
    # Break ties by ascending LSN so that rows with the same offset do not mark each other as late.
    scanned = scan(
        messages.dropna().distinct(),
        key,
        ["kafka_offset", "source_lsn"],
        newest_lsn=preceding_max(F.col("source_lsn")),
    )
    duplicates = (
        scanned.groupBy(*key, "source_lsn")
        .agg(*alias_columns(first_offset="min(kafka_offset)", sendings="count(*)"))
        .filter("sendings > 1")
    )
    out_of_order = scanned.filter("source_lsn <= newest_lsn")
    return lookup(out_of_order, duplicates, [*key, "source_lsn"]).selectExpr(
        *scanned.columns, "IF(first_offset < kafka_offset, 'resent', 'late') AS finding"
    )


def find_hot_keys(messages: DataFrame, share: float) -> DataFrame:
    """Find all keys with at least ``share`` of their table's rows, and none below ``share / 2``.

    Uses fixed-size sketches in a single pass, without shuffling input rows.
    """
    threshold = 0.75 * share
    sketches = (
        messages.dropna(subset="kafka_key")
        .withColumn("group", F.spark_partition_id() % SKETCH_GROUPS)
        .groupBy("table_name", "group")
        .agg(
            *alias_columns(
                sketch=f"approx_top_k_accumulate(kafka_key, {TRACKED_KEYS})",
                n="count(*)",
            )
        )
        .groupBy("table_name")
        .agg(
            *alias_columns(
                sketch=f"approx_top_k_combine(sketch, {TRACKED_KEYS})",
                table_rows="sum(n)",
            )
        )
    )
    candidates = f"approx_top_k_estimate(sketch, {math.ceil(2 / share)})"
    return sketches.selectExpr(
        "table_name",
        f"inline({candidates}) AS (kafka_key, estimated_rows)",
        "table_rows",
    ).filter(F.col("estimated_rows") >= F.col("table_rows") * threshold)


def cdc_change_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report daily volume by table and operation. Rows in excess of messages are redeliveries."""
    return (
        for_each_feed(spark, data_dir, _extract_delivery_metadata)
        .groupBy("table_name", "ingestion_date", "cdc_operation", "snapshot_flag")
        .agg(
            *alias_columns(
                bronze_rows="count(*)",
                messages="count(DISTINCT kafka_partition, kafka_offset)",
                changed_keys="count(DISTINCT kafka_key)",
                payload_bytes="coalesce(sum(payload_bytes), 0)",
            )
        )
    )


def cdc_offset_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find lost messages: offsets missing from bronze, the landing area and the broker."""
    stages = [
        read_bronze_union(spark, data_dir),
        read_input(spark, data_dir, "landing_records"),
        read_input(spark, data_dir, "broker_messages"),
    ]
    return find_offset_gaps(
        union_all(df.select(*PARTITION_KEY, "kafka_offset") for df in stages)
    )


def cdc_out_of_order(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find messages that were resent or reached the broker after a newer change to the same row."""
    messages = for_each_feed(spark, data_dir, _extract_delivery_metadata).select(
        "table_name", "kafka_partition", "kafka_offset", "kafka_key", "source_lsn"
    )
    return find_out_of_order_messages(messages)


def approx_hot_keys(
    spark: SparkSession, data_dir: str, share: float = 0.01
) -> DataFrame:
    """Find each feed's hot keys and their estimated row counts."""
    return find_hot_keys(read_bronze_union(spark, data_dir), share)


def _extract_delivery_metadata(bronze: DataFrame, feed: Feed) -> DataFrame:
    return parse_change_events(bronze, feed).selectExpr(
        "kafka_partition",
        "kafka_offset",
        "kafka_key",
        "source_lsn",
        "cdc_operation",
        "snapshot_flag",
        "date(ingestion_timestamp) AS ingestion_date",
        "octet_length(payload) AS payload_bytes",
    )
