"""A field-level audit trail of customers' names and contact data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tellerlake.feeds import CUSTOMERS
from tellerlake.operators.changes import drop_deletes, filter_valid_keys
from tellerlake.operators.scan import previous_row, scan
from tellerlake.plans.history.versions import deduplicate_changes
from tellerlake.plans.warehouse.staging import read_events

AUDITED_FIELDS = ("first_name", "last_name", "email", "phone")


def extract_field_changes(events: DataFrame) -> DataFrame:
    """Return one row per event and field that differs from the customer's previous CDC event.

    The event's ``before`` image cannot be used because the source populates it only on deletes.
    """
    changes = deduplicate_changes(
        drop_deletes(filter_valid_keys(events, CUSTOMERS)), CUSTOMERS
    ).select("customer_id", "source_lsn", "committed_at", *AUDITED_FIELDS)
    stack_args = ", ".join(
        f"'{name}', previous.{name}, {name}" for name in AUDITED_FIELDS
    )
    return (
        scan(
            changes,
            ["customer_id"],
            ["source_lsn"],
            previous=previous_row(*AUDITED_FIELDS),
        )
        .filter("previous IS NOT NULL")
        .selectExpr(
            "customer_id",
            "source_lsn",
            f"stack({len(AUDITED_FIELDS)}, {stack_args}) AS (column_name, old_value, new_value)",
            "committed_at AS changed_at",
        )
        .filter("old_value IS DISTINCT FROM new_value")
    )


def customer_change_trail(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every change to a customer's name, email or phone, with its old and new value."""
    return extract_field_changes(read_events(spark, data_dir, CUSTOMERS))
