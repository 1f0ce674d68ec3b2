"""Parse JSON payloads into typed change data capture (CDC) events.

Each payload is a CDC envelope: ``before`` and ``after`` hold the row images, ``op`` the operation
(``r`` snapshot read, ``c``, ``u`` or ``d``) and ``source`` the position in the database log.
"""

from __future__ import annotations

from functools import cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerlake.feeds import ID, MONEY, Feed
from tellerlake.functions.json_text import (
    exact_amount_text,
    exact_integer_text,
    get_json_field_text,
    with_json_object,
)
from tellerlake.functions.times import from_epoch_millis
from tellerlake.functions.values import lenient_cast

DELETE_OP = "d"

_SOURCE_FIELDS = ("snapshot", "lsn", "txId", "table", "schema", "ts_ms")


def with_envelope(messages: DataFrame, feed: Feed) -> DataFrame:
    """Parse ``payload`` into ``envelope``, which is null unless the payload is one JSON object.

    Fields are kept as strings so that a malformed value affects only its own column.
    """
    after_ddl = ", ".join(f"{name} string" for name in feed.fields)
    source_ddl = ", ".join(f"`{name}` string" for name in _SOURCE_FIELDS)
    schema = (
        f"struct<before struct<{feed.key} string>, after struct<{after_ddl}>,"
        f" source struct<{source_ddl}>, op string>"
    )
    return with_json_object(messages, "envelope", "payload", schema)


def after_text(name: str) -> Column:
    """Return a field of the ``after`` image as a string, or null if it is missing or JSON null."""
    return F.col(f"envelope.after.{name}")


def after_value(name: str, data_type: str) -> Column:
    """Return a field of the ``after`` image cast to ``data_type``, or null if the cast fails."""
    return _cast_json_field(after_text(name), "payload", f"after.{name}", data_type)


def _envelope_value(path: str, data_type: str) -> Column:
    return _cast_json_field(F.col(f"envelope.{path}"), "payload", path, data_type)


def _cast_json_field(
    parsed: Column, json_column: str, path: str, data_type: str
) -> Column:
    if get_exact_text := {MONEY: exact_amount_text, ID: exact_integer_text}.get(
        data_type
    ):
        parsed = get_exact_text(parsed, json_column, path)
    return lenient_cast(parsed, data_type)


def parse_change_events(messages: DataFrame, feed: Feed) -> DataFrame:
    """Add the row's typed fields and the CDC metadata to every message.

    In addition to the silver columns, this adds ``committed_at``, ``has_after``, ``before_id`` and
    ``row_id``, the first valid key from ``after``, ``before`` or the message key. Spark prunes
    any columns that are not used downstream.
    """
    return (
        with_envelope(messages, feed).withColumns(_typed_columns(feed)).drop("envelope")
    )


@cache
def _typed_columns(feed: Feed) -> dict[str, Column]:
    """Build the column expressions for a feed's typed fields and CDC metadata.

    Cached because each operator costs a JVM call, and streams call this on every micro-batch.
    """
    key_type = feed.fields[feed.key]
    fields = {
        name: after_value(name, data_type) for name, data_type in feed.fields.items()
    }
    before_id = _envelope_value(f"before.{feed.key}", key_type)
    message_key = _cast_json_field(
        get_json_field_text("kafka_key", feed.key), "kafka_key", feed.key, key_type
    )
    metadata = {
        "cdc_operation": F.col("envelope.op"),
        "snapshot_flag": F.col("envelope.source.snapshot"),
        "source_lsn": _envelope_value("source.lsn", ID),
        feed.database_transaction: _envelope_value("source.txId", ID),
        "source_table": F.col("envelope.source.table"),
        "source_schema": F.col("envelope.source.schema"),
        "committed_at": from_epoch_millis(
            lenient_cast(F.col("envelope.source.ts_ms"), ID)
        ),
        "has_after": F.isnotnull("envelope.after"),
        "before_id": before_id,
        "row_id": F.coalesce(fields[feed.key], before_id, message_key),
    }
    return fields | metadata


def is_delete() -> Column:
    """Return whether an event is a delete. A null operation evaluates to false."""
    return F.col("cdc_operation").eqNullSafe(DELETE_OP)


def drop_deletes(events: DataFrame) -> DataFrame:
    """Filter out delete events."""
    return events.filter(~is_delete())


def filter_valid_keys(events: DataFrame, feed: Feed) -> DataFrame:
    """Keep events whose ``after`` image has a valid key, which excludes ordinary deletes."""
    return events.filter(F.isnotnull(feed.key))


def keep_upserts_and_deletes(events: DataFrame, feed: Feed) -> DataFrame:
    """Keep upserts and deletes that have a ``row_id``, and set the feed's key column to it."""
    is_valid = F.isnotnull("row_id") & (F.col("has_after") | is_delete())
    return events.filter(is_valid).withColumn(feed.key, F.col("row_id"))
