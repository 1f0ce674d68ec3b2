"""SCD Type 2 account history with one version per CDC change, and datasets derived from it."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tellerlake.feeds import ACCOUNTS, TRANSACTIONS, Feed
from tellerlake.functions.values import differing_fields
from tellerlake.operators.changes import is_delete, keep_upserts_and_deletes
from tellerlake.operators.frames import alias_columns
from tellerlake.operators.latest import earliest_by_key, latest_by_key
from tellerlake.operators.scan import (
    next_row,
    previous_non_null,
    previous_row,
    running_sum,
    scan,
)
from tellerlake.operators.temporal import as_of_join
from tellerlake.plans.warehouse.facts import prepare_fact_rows
from tellerlake.plans.warehouse.staging import read_events, read_silver

# Slowly changing attributes. The balance is excluded because it changes frequently.
ATTRIBUTES = ("customer_id", "account_type", "account_status", "currency")


def deduplicate_changes(events: DataFrame, feed: Feed) -> DataFrame:
    """Deduplicate events by key and LSN, keeping the first message. Null LSNs are dropped."""
    events_with_lsn = events.dropna(subset="source_lsn")
    return earliest_by_key(
        events_with_lsn, [feed.key, "source_lsn"], ["kafka_partition", "kafka_offset"]
    )


def get_committed_account_changes(events: DataFrame) -> DataFrame:
    """Return deduplicated account changes that have a commit time, with a ``deleted`` flag."""
    committed_events = keep_upserts_and_deletes(events, ACCOUNTS).dropna(
        subset="committed_at"
    )
    return deduplicate_changes(committed_events, ACCOUNTS).select(
        *ACCOUNTS.fields, "source_lsn", "committed_at", is_delete().alias("deleted")
    )


def build_account_versions(changes: DataFrame) -> DataFrame:
    """Build one SCD2 version per upsert, valid from its commit until the account's next change."""
    sequenced_changes = scan(
        changes,
        ["account_id"],
        ["source_lsn"],
        version_number=running_sum(F.expr("IF(deleted, 0, 1)")),
        next=next_row("committed_at", "deleted"),
    )
    return sequenced_changes.filter("NOT deleted").selectExpr(
        *ACCOUNTS.fields,
        "source_lsn",
        "version_number",
        "committed_at AS valid_from",
        "next.committed_at AS valid_to",
        "next.deleted IS TRUE AS ended_by_delete",
    )


def build_attribute_periods(changes: DataFrame) -> DataFrame:
    """Collapse consecutive versions with identical `ATTRIBUTES` into one row per period.

    The first scan finds the period boundaries, so the second only has to pair up those few rows.
    """
    attributes_expr = (
        f"IF(deleted, NULL, struct({', '.join(ATTRIBUTES)})) AS attributes"
    )
    sequenced_changes = scan(
        changes.selectExpr("account_id", "source_lsn", "committed_at", attributes_expr),
        ["account_id"],
        ["source_lsn"],
        position=running_sum(F.lit(1)),
        previous=previous_row("attributes"),
        next=next_row("attributes", "committed_at"),
    )
    with_boundary_flags = sequenced_changes.filter("attributes IS NOT NULL").selectExpr(
        "account_id",
        "position",
        "attributes",
        "IF(attributes <=> previous.attributes, NULL, struct(position, committed_at)) AS opening",
        "NOT attributes <=> next.attributes AS closes",
        "next.committed_at AS valid_to",
    )
    periods = scan(
        with_boundary_flags.filter("opening IS NOT NULL OR closes"),
        ["account_id"],
        ["position"],
        period_number=running_sum(F.expr("nvl2(opening, 1, 0)")),
        earlier_opening=previous_non_null(F.col("opening")),
    )
    return periods.filter("closes").selectExpr(
        "account_id",
        "period_number",
        "attributes.*",
        "coalesce(opening, earlier_opening).committed_at AS valid_from",
        "valid_to",
        "position - coalesce(opening, earlier_opening).position + 1 AS versions",
    )


def get_unadvanced_timestamp_changes(changes: DataFrame) -> DataFrame:
    """Return versions that differ from the previous one although ``updated_at`` did not advance."""
    compare_cols = (*ATTRIBUTES, "balance")
    versions = changes.filter("NOT deleted").select(
        "account_id", "source_lsn", F.struct(*compare_cols, "updated_at").alias("this")
    )
    return (
        scan(
            versions,
            ["account_id"],
            ["source_lsn"],
            previous=previous_non_null(F.col("this")),
        )
        .filter(
            "previous IS NOT NULL AND (this.updated_at > previous.updated_at) IS NOT TRUE"
        )
        .select(
            "account_id",
            "source_lsn",
            *alias_columns(
                changed_columns=differing_fields("previous", "this", compare_cols),
                updated_at="this.updated_at",
                previous_updated_at="previous.updated_at",
                reason="""CASE WHEN this.updated_at = previous.updated_at THEN 'same_time'
                               WHEN this.updated_at < previous.updated_at THEN 'earlier_time'
                               ELSE 'no_time' END""",
            ),
        )
        .filter("changed_columns <> ''")
    )


def with_account_as_of(transactions: DataFrame, versions: DataFrame) -> DataFrame:
    """Add the account's owner, status, balance and version number as of ``transaction_date``."""
    account_cols = ("customer_id", "account_status", "balance", "version_number")
    account_states = latest_by_key(
        versions, ["account_id", "valid_from"], ["source_lsn"]
    ).selectExpr(
        "account_id", "valid_from AS transaction_date", "valid_to", *account_cols
    )
    joined = as_of_join(
        transactions,
        account_states,
        ["account_id"],
        "transaction_date",
        "transaction_id",
    )
    return joined.selectExpr(
        *transactions.columns,
        *[
            f"IF(valid_to <= transaction_date, NULL, {name}) AS {name}"
            for name in account_cols
        ],
    )


def compute_daily_balances(
    versions: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """Return each account's end-of-day state over a date range, forward-filling unchanged days.

    Versions are first aggregated to one per day, with all earlier history collapsed into the day
    before ``first_day``. This bounds each account's window partition by the length of the range.
    """
    start, end = F.lit(first_day), F.lit(last_day)
    account_cols = ("balance", "customer_id", "account_status", "currency")
    version_struct = F.struct("valid_from", "source_lsn", "valid_to", *account_cols)
    daily_versions = (
        versions.withColumn("day", F.greatest(F.to_date("valid_from"), start - 1))
        .filter(F.col("day") <= end)
        .groupBy("account_id", "day")
        .agg(*alias_columns(closing=F.max(version_struct), changes="count(*)"))
    )
    next_change_day = F.lead("day").over(
        Window.partitionBy("account_id").orderBy("day")
    )
    date_ranges = daily_versions.withColumns(
        {
            "first": F.greatest("day", start),
            "last": F.least(
                end, next_change_day - 1, F.to_date("closing.valid_to") - 1
            ),
        }
    )
    return (
        date_ranges.filter("first <= last")
        .withColumn("balance_date", F.explode(F.sequence("first", "last")))
        .selectExpr(
            "account_id",
            "balance_date",
            "closing.balance AS closing_balance",
            "closing.customer_id",
            "closing.account_status",
            "closing.currency",
            "IF(balance_date = day, changes, 0) AS changes",
        )
    )


def _read_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return get_committed_account_changes(read_events(spark, data_dir, ACCOUNTS))


def scd2_full_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill account history from every CDC change, including those batch runs would collapse."""
    return build_account_versions(_read_changes(spark, data_dir))


def scd2_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a compact SCD2 history of owner, type, status and currency, ignoring the balance."""
    return build_attribute_periods(_read_changes(spark, data_dir))


def scd2_missed_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the account changes that change detection based on ``updated_at`` would miss."""
    return get_unadvanced_timestamp_changes(_read_changes(spark, data_dir))


def fact_point_in_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich each transaction with its account's point-in-time owner, status and balance."""
    transactions = prepare_fact_rows(read_silver(spark, data_dir, TRANSACTIONS)).select(
        "transaction_id", "account_id", "amount", "transaction_date"
    )
    return with_account_as_of(transactions, scd2_full_history(spark, data_dir))


def account_daily_balances(
    spark: SparkSession,
    data_dir: str,
    first_day: date = date(2025, 1, 1),
    last_day: date = date(2025, 3, 31),
) -> DataFrame:
    """Return each account's closing balance and status for every day on which it existed."""
    return compute_daily_balances(
        scd2_full_history(spark, data_dir), first_day, last_day
    )
