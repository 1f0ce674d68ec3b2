"""Bronze load monitoring: completeness, latency and retries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerlake.functions.times import seconds_between
from tellerlake.operators.frames import alias_columns
from tellerlake.operators.percentiles import percentile, rank_distinct_values
from tellerlake.plans.per_feed import read_bronze_union
from tellerlake.sources.inputs import read_input

# Maximum expected ingestion latency: the flush interval plus the refresh interval.
SLOW_AFTER_SECONDS = 120 + 240


def find_audit_discrepancies(bronze: DataFrame, audit: DataFrame) -> DataFrame:
    """Find files whose bronze row count differs from the audited total for successful loads."""
    actual = bronze.groupBy(*alias_columns(source_path="source_file")).agg(
        *alias_columns(bronze_rows="count(*)")
    )
    expected = (
        audit.distinct()
        .groupBy("source_path")
        .agg(
            *alias_columns(
                audited_rows="sum(rows_loaded) FILTER (WHERE status = 'SUCCESS')",
                failed_attempts="count_if(status = 'FAILED')",
            )
        )
    )
    return (
        actual.join(expected, "source_path", "full")
        .fillna(0, ["bronze_rows", "failed_attempts"])
        .selectExpr(
            "source_path",
            """CASE WHEN audited_rows IS NULL AND bronze_rows > 0 THEN 'unaudited'
                    WHEN bronze_rows > audited_rows THEN 'surplus'
                    WHEN bronze_rows < audited_rows THEN 'short' END AS finding""",
            "bronze_rows",
            "audited_rows",
            "failed_attempts",
        )
        .dropna(subset="finding")
    )


def compute_daily_latency(
    bronze: DataFrame, slow_after: float = SLOW_AFTER_SECONDS
) -> DataFrame:
    """Compute exact latency percentiles from the broker to the first load, per table and day."""
    group_columns = ["table_name", "load_date"]
    latencies = bronze.groupBy("table_name", "kafka_partition", "kafka_offset").agg(
        *alias_columns(
            load_date="date(min(loaded_at))",
            delay=seconds_between(F.min("kafka_timestamp"), F.min("loaded_at")),
        )
    )
    return (
        rank_distinct_values(latencies, group_columns, "delay")
        .groupBy(*group_columns)
        .agg(
            *alias_columns(
                messages="sum(frequency)",
                untimed="sum(IF(delay IS NULL, frequency, 0))",
                slow=f"sum(IF(delay > {slow_after!r}, frequency, 0))",
                p50_seconds=percentile("delay", 50),
                p95_seconds=percentile("delay", 95),
                max_seconds="max(delay)",
            )
        )
    )


def compute_daily_retries(audit: DataFrame) -> DataFrame:
    """Count files by load outcome (clean, recovered or stuck) per table and first attempt date."""
    files = (
        audit.distinct()
        .groupBy("table_name", "source_path")
        .agg(
            *alias_columns(
                attempts="count(*)",
                first_attempt="min(started_at)",
                first_success="min(started_at) FILTER (WHERE status = 'SUCCESS')",
                first_failure="min(started_at) FILTER (WHERE status = 'FAILED')",
            )
        )
        .selectExpr("*", "(first_failure < first_success) IS TRUE AS recovered")
    )
    recovery_seconds = seconds_between(F.col("first_attempt"), F.col("first_success"))
    return files.groupBy(
        "table_name", *alias_columns(first_attempt_date="date(first_attempt)")
    ).agg(
        *alias_columns(
            files="count(*)",
            attempts="sum(attempts)",
            clean_files="count_if(first_success IS NOT NULL AND NOT recovered)",
            recovered_files="count_if(recovered)",
            stuck_files="count_if(first_success IS NULL)",
            max_recovery_seconds=F.max(F.when(F.col("recovered"), recovery_seconds)),
        )
    )


def audit_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that were loaded twice, incompletely or without an audit record."""
    audit = read_input(spark, data_dir, "load_audit")
    return find_audit_discrepancies(read_bronze_union(spark, data_dir), audit)


def ingestion_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report broker-to-bronze latency per table and day."""
    return compute_daily_latency(read_bronze_union(spark, data_dir))


def load_retry_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many files loaded on the first attempt, on retry or never, per table and day."""
    return compute_daily_retries(read_input(spark, data_dir, "load_audit"))
