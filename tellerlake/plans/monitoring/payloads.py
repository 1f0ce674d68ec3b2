"""Monitoring for silent data loss in staging: dropped events, failed casts and unknown fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerlake.feeds import TEXT, Feed
from tellerlake.functions.json_text import is_json, json_type, with_json_field
from tellerlake.operators.changes import (
    after_text,
    after_value,
    parse_change_events,
    is_delete,
    with_envelope,
)
from tellerlake.operators.frames import alias_columns
from tellerlake.plans.per_feed import for_each_feed
from tellerlake.sources.tables import publish


def rejection_reason() -> Column:
    """Return the first matching rejection reason for a change event without a valid key."""
    return (
        F.when(F.isnull("payload"), "no_payload")
        .when(F.col("has_after"), "bad_key")
        .when(is_delete(), "delete")
        .when(is_json("payload"), "no_after")
        .otherwise("malformed")
    )


def rejected_events(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Return bronze rows without a valid key in ``after``, each with its `rejection_reason`."""
    return (
        parse_change_events(bronze, feed)
        .filter(F.isnull(feed.key))
        .withColumn("reason", rejection_reason())
        .select(
            "reason",
            "kafka_partition",
            "kafka_offset",
            "kafka_key",
            "source_file",
            "payload",
        )
    )


def cast_outcomes(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Count successful casts, nulls and failed casts for each non-text field in ``after``."""
    typed_fields = {
        name: data_type for name, data_type in feed.fields.items() if data_type != TEXT
    }
    field_counts = [
        F.struct(
            *alias_columns(
                field_name=f"'{name}'",
                present=F.count(after_text(name)),
                converted=F.count(after_value(name, data_type)),
            )
        )
        for name, data_type in typed_fields.items()
    ]
    return (
        with_envelope(bronze, feed)
        .filter("envelope.after IS NOT NULL")
        .agg(*alias_columns(events="count(*)", tallies=F.array(*field_counts)))
        .selectExpr("events", "inline(tallies)")
        .selectExpr(
            "field_name",
            "converted AS converted_rows",
            "events - present AS null_rows",
            "present - converted AS failed_rows",
        )
    )


def observed_members(bronze: DataFrame, feed: Feed) -> DataFrame:
    """List top-level field names and JSON types in ``after``, with counts and first/last seen.

    Rows are grouped by schema first. There are few schemas, so only one sample of each is exploded.
    """
    schemas = (
        with_json_field(bronze, "after", "payload", "after")
        .groupBy(F.schema_of_variant("after").alias("shape"))
        .agg(
            *alias_columns(
                example="any_value(after)",
                event_rows="count(*)",
                first_seen="min(ingestion_timestamp)",
                last_seen="max(ingestion_timestamp)",
            )
        )
    )
    fields = schemas.lateralJoin(
        schemas.sparkSession.tvf.variant_explode(F.col("example").outer())
    )
    return (
        fields.filter("key IS NOT NULL")
        .groupBy(*alias_columns(member_name="key", json_type=json_type("value")))
        .agg(
            *alias_columns(
                event_rows="sum(event_rows)",
                first_seen="min(first_seen)",
                last_seen="max(last_seen)",
            )
        )
        .withColumn("is_known", F.col("member_name").isin(*feed.fields))
    )


def cdc_rejected_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish a quarantine table of the bronze rows that staging drops, each with its reason."""
    return publish(
        for_each_feed(spark, data_dir, rejected_events), "quarantine", output_dir
    )


def cdc_safe_casts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report successful casts, missing values and failed casts in staging per non-text field."""
    return for_each_feed(spark, data_dir, cast_outcomes)


def cdc_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the fields and types observed in payloads, including those unknown to staging."""
    return for_each_feed(spark, data_dir, observed_members)
