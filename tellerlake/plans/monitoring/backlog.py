"""Bronze ingestion backlog in the broker and the landing area."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerlake.feeds import ARCHIVE_PREFIX, FEEDS, RAW_PREFIX
from tellerlake.operators.frames import alias_columns, union_all
from tellerlake.plans.ingest.bronze import discover_files, summarize_load_attempts
from tellerlake.plans.monitoring.delivery import OFFSET_BIT, OFFSET_WORD, PARTITION_KEY
from tellerlake.plans.per_feed import read_bronze_union
from tellerlake.sources.inputs import read_input

_HOUR_FOLDER_PATTERN = r"/(year=\d{4}/month=\d\d/day=\d\d/hour=\d\d)/"


def compute_partition_lag(
    loaded: DataFrame, landed: DataFrame, in_broker: DataFrame
) -> DataFrame:
    """Count distinct messages per feed topic and partition by the furthest stage they reached.

    Each stage's offsets are packed into 64-bit bitmaps on the map side, so stages can be
    compared with bitwise operations without shuffling individual messages.
    """
    stages = {"loaded": loaded, "landed": landed, "in_broker": in_broker}
    offset_bits = union_all(
        df.selectExpr(*PARTITION_KEY, "kafka_offset", f"{OFFSET_BIT} AS {stage}")
        for stage, df in stages.items()
    )
    bitmaps = (
        offset_bits.filter(F.col("kafka_topic").isin([feed.topic for feed in FEEDS]))
        .groupBy(*PARTITION_KEY, *alias_columns(word=OFFSET_WORD))
        .agg(
            *alias_columns(
                **{stage: f"nvl(bit_or({stage}), 0)" for stage in stages},
                newest="max(kafka_offset)",
                newest_loaded="max(kafka_offset) FILTER (WHERE loaded IS NOT NULL)",
            )
        )
    )
    return bitmaps.groupBy(*PARTITION_KEY).agg(
        *alias_columns(
            newest_offset="max(newest)",
            newest_loaded_offset="max(newest_loaded)",
            loaded_messages="sum(bit_count(loaded))",
            waiting_in_landing="sum(bit_count(landed & ~loaded))",
            waiting_in_broker="sum(bit_count(in_broker & ~landed & ~loaded))",
        )
    )


def summarize_hourly_folders(listing: DataFrame, audit: DataFrame) -> DataFrame:
    """Count landing files by load state for each bronze table and hourly folder.

    ``left_behind`` counts files that were loaded but remain under ``raw/``. Files outside any
    hourly folder are grouped under a null ``hour_folder``.
    """
    key = F.col("object_key")
    normalized_listing = listing.withColumns(
        {
            "is_archived": key.startswith(ARCHIVE_PREFIX),
            "object_key": F.regexp_replace(key, f"^{ARCHIVE_PREFIX}", RAW_PREFIX),
        }
    )
    folder = F.nullif(
        F.regexp_extract("source_path", _HOUR_FOLDER_PATTERN, 1), F.lit("")
    )
    state = """CASE WHEN is_archived THEN 'archived' WHEN loaded THEN 'left_behind'
                    WHEN failed_attempts > 0 THEN 'failing' ELSE 'waiting' END"""
    states = ("waiting", "failing", "left_behind", "archived")
    return (
        discover_files(normalized_listing, "is_archived")
        .join(summarize_load_attempts(audit), "source_path", "left")
        .withColumn("state", F.expr(state))
        .groupBy("table_name", folder.alias("hour_folder"))
        .agg(
            *alias_columns(
                files="count(*)",
                size_bytes="sum(size_bytes)",
                **{name: f"count_if(state = '{name}')" for name in states},
            )
        )
    )


def cdc_consumer_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many messages per partition are loaded, landed, or still in the broker."""
    return compute_partition_lag(
        read_bronze_union(spark, data_dir),
        read_input(spark, data_dir, "landing_records"),
        read_input(spark, data_dir, "broker_messages"),
    )


def landing_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many files per hourly folder are pending, failing, or loaded but not archived."""
    listing = read_input(spark, data_dir, "landing_objects")
    return summarize_hourly_folders(listing, read_input(spark, data_dir, "load_audit"))
