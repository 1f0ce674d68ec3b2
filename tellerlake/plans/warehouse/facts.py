"""Transaction fact table: full rebuild, incremental merge, repair and drift detection.

Each row references the account version that is current at load time, and later account changes do
not update it. An incrementally merged table therefore drifts from a full rebuild.
`fact_rebuild_drift` reports the differences, and `fact_late_account_repair` backfills rows that
had no matching account.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerlake.feeds import ACCOUNTS, TRANSACTIONS
from tellerlake.functions.times import time_literal
from tellerlake.functions.values import differing_fields, strict_cast, surrogate_key
from tellerlake.operators.changes import drop_deletes
from tellerlake.operators.frames import lookup, alias_columns
from tellerlake.operators.incremental import (
    high_water_mark,
    select_increment_above_mark,
    select_increment,
)
from tellerlake.operators.latest import latest_by_key, nulls_greatest
from tellerlake.operators.scd2 import history_as_of
from tellerlake.plans.warehouse.dimensions import (
    backfill_dimension,
    build_dimension,
    get_current_versions,
)
from tellerlake.plans.warehouse.snapshots import (
    get_silver_events_by_run,
    build_versions_by_run,
)
from tellerlake.plans.warehouse.staging import LOG_ORDER, read_silver, stage_events
from tellerlake.runs import DEFAULT_RUNS, DEFAULT_TIME, Run
from tellerlake.session import run_in_parallel, stored
from tellerlake.sources.inputs import read_bronze_to_parse
from tellerlake.sources.tables import (
    LAST_WEEK,
    WriteRange,
    Table,
    output_path,
    publish,
    week_partition,
)

FACT_AMOUNT_TYPE = "decimal(12,2)"

FACT_COLUMNS = (
    "transaction_sk",
    "account_sk",
    "transaction_id",
    "account_id",
    "customer_id",
    "transaction_type",
    "transaction_status",
    "amount",
    "related_account_id",
    "transaction_date",
    "account_type",
    "currency",
    "ingestion_timestamp",
    "gold_load_timestamp",
)

ACCOUNT_COLUMNS = ("account_sk", "customer_id", "account_type", "currency")

# Columns that matter to downstream consumers; excludes surrogate keys and load timestamps.
BUSINESS_COLUMNS = (
    "account_id",
    "customer_id",
    "transaction_type",
    "transaction_status",
    "amount",
    "related_account_id",
    "transaction_date",
    "account_type",
    "currency",
)


def transaction_event_order() -> list[Column]:
    """Return the sort keys that determine a transaction's latest event."""
    return nulls_greatest(*LOG_ORDER)


def get_latest_transactions(staged: DataFrame) -> DataFrame:
    """Return the latest non-delete event for each transaction."""
    return latest_by_key(
        drop_deletes(staged), ["transaction_id"], transaction_event_order()
    )


def prepare_fact_rows(staged: DataFrame) -> DataFrame:
    """Prepare fact rows for the account join. An amount that overflows its type fails the job."""
    return get_latest_transactions(staged).withColumns(
        {
            "transaction_sk": surrogate_key(F.col("transaction_id")),
            "amount": strict_cast(F.col("amount"), FACT_AMOUNT_TYPE),
        }
    )


def _with_current_account(
    fact_rows: DataFrame, accounts: DataFrame, load_time: datetime
) -> DataFrame:
    current_accounts = get_current_versions(accounts).select(
        "account_id", *ACCOUNT_COLUMNS
    )
    return (
        lookup(fact_rows, current_accounts, ["account_id"])
        .withColumn("gold_load_timestamp", time_literal(load_time))
        .select(*FACT_COLUMNS)
    )


def build_fact(
    staged: DataFrame, accounts: DataFrame, load_time: datetime
) -> DataFrame:
    """Build one row per transaction, enriched with its account's current version, if any."""
    return _with_current_account(prepare_fact_rows(staged), accounts, load_time)


def build_fact_increment(
    existing: DataFrame | None, staged: DataFrame, accounts: DataFrame, run: Run
) -> DataFrame:
    """Build fact rows for newly ingested or missing transactions, or all on the initial load."""
    if existing is not None:
        staged = select_increment(
            staged, existing, "transaction_id", "ingestion_timestamp"
        )
    return build_fact(staged, accounts, run.time)


def merge_fact(fact: Table, silver: Table, accounts: DataFrame, run: Run) -> None:
    """Upsert the rows `build_fact_increment` would produce, without scanning older silver rows.

    Each merge records the range of silver writes it processed. Only rows appended since then can
    have a new ID, and only weekly partitions from the high-water mark onward can contain newly
    ingested rows.
    """
    if fact.has(run.label):
        return
    silver_range = silver.extent()
    time_col = "ingestion_timestamp"
    if (existing := fact.read_if_written()) is None:
        staged = silver.read()
    else:
        processed_range = (
            WriteRange(*json.loads(metadata))
            if (metadata := fact.last_note())
            else None
        )
        is_append_only = (
            processed_range is not None and processed_range.base == silver_range.base
        )
        new_rows = silver.read_extent(
            silver_range, after=processed_range if is_append_only else None
        )
        watermark = high_water_mark(existing, time_col)
        (start_week,) = fact.spark.range(1).select(week_partition(watermark)).first()
        recent_rows = silver.read(weeks=range(start_week, LAST_WEEK))
        staged = select_increment_above_mark(
            watermark, recent_rows, new_rows, existing, "transaction_id", time_col
        )
    fact.upsert(
        build_fact(staged, accounts, run.time), run.label, json.dumps(silver_range)
    )


def with_change_type(increment: DataFrame, existing: DataFrame | None) -> DataFrame:
    """Add ``change``: update, insert, or late_insert (a new ID at or below the high-water mark)."""
    if existing is None:
        return increment.withColumn("change", F.lit("insert"))
    is_late = F.col("ingestion_timestamp") <= high_water_mark(
        existing, "ingestion_timestamp"
    )
    change_type = (
        F.when(F.col("known"), "update")
        .when(is_late, "late_insert")
        .otherwise("insert")
    )
    existing_keys = existing.selectExpr("transaction_id", "true AS known")
    return increment.join(existing_keys, "transaction_id", "left").select(
        *increment.columns, change_type.alias("change")
    )


def resolve_late_arriving_accounts(
    fact: DataFrame, accounts: DataFrame, load_time: datetime
) -> DataFrame:
    """Return previously unmatched fact rows whose account now exists, with its columns filled."""
    unmatched = fact.filter("account_sk IS NULL").drop(*ACCOUNT_COLUMNS)
    return _with_current_account(unmatched, accounts, load_time).filter(
        "account_sk IS NOT NULL"
    )


def compare_facts(merged: DataFrame, rebuilt: DataFrame) -> DataFrame:
    """Return the transactions whose business columns differ between two fact tables."""
    business_struct = F.struct(*BUSINESS_COLUMNS)
    joined = merged.select("transaction_id", business_struct.alias("merged")).join(
        rebuilt.select("transaction_id", business_struct.alias("rebuilt")),
        "transaction_id",
    )
    return joined.select(
        "transaction_id",
        *alias_columns(
            differing_columns=differing_fields("merged", "rebuilt", BUSINESS_COLUMNS),
            merged_customer_id="merged.customer_id",
            rebuilt_customer_id="rebuilt.customer_id",
            merged_status="merged.transaction_status",
            rebuilt_status="rebuilt.transaction_status",
        ),
    ).filter("differing_columns <> ''")


class ScheduledFact:
    """A fact table loaded incrementally over a series of runs, parsing bronze only once."""

    def __init__(
        self,
        spark: SparkSession,
        data_dir: str,
        runs: Sequence[Run],
        output_dir: str | None,
    ):
        self.table = Table(
            spark,
            output_path(spark, output_dir, "fact_transactions"),
            keys=["transaction_id"],
        )
        transaction_events = stage_events(
            read_bronze_to_parse(spark, data_dir, TRANSACTIONS), TRANSACTIONS
        )
        account_events = get_silver_events_by_run(
            read_bronze_to_parse(spark, data_dir, ACCOUNTS), ACCOUNTS, runs
        )
        parsed_inputs = [
            transaction_events.select(
                *TRANSACTIONS.fields, "cdc_operation", *LOG_ORDER, "loaded_at"
            ),
            build_versions_by_run(
                account_events.select(
                    *ACCOUNTS.fields, "cdc_operation", *LOG_ORDER, "seen_at"
                ),
                ACCOUNTS,
            ),
        ]
        self.staged, self._account_versions = run_in_parallel(
            spark, stored, parsed_inputs
        )

    def accounts_after(self, run: Run) -> DataFrame:
        """Return the account dimension as of the end of ``run``."""
        return build_dimension(
            history_as_of(self._account_versions, run.time), ACCOUNTS
        )

    def increment(self, run: Run) -> DataFrame:
        """Return the rows that ``run`` would upsert into the current fact table."""
        visible_events = self.staged.filter(run.sees())
        return build_fact_increment(
            self.table.read_if_written(), visible_events, self.accounts_after(run), run
        )

    def merge(self, runs: Sequence[Run]) -> None:
        """Upsert each run's increment in order."""
        for run in runs:
            self.table.upsert(self.increment(run), run.label)


def rebuilt_fact(
    spark: SparkSession, data_dir: str, runs: Sequence[Run] = DEFAULT_RUNS
) -> DataFrame:
    """Rebuild the full fact table from bronze, using the account dimension after ``runs``."""
    accounts = backfill_dimension(spark, data_dir, ACCOUNTS, runs)
    return build_fact(
        read_silver(spark, data_dir, TRANSACTIONS), accounts, runs[-1].time
    )


def fact_transactions(
    spark: SparkSession,
    data_dir: str,
    runs: Sequence[Run] = DEFAULT_RUNS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the full fact table: every transaction with its account's current version."""
    return publish(rebuilt_fact(spark, data_dir, runs), "fact_transactions", output_dir)


def fact_incremental_merge(
    spark: SparkSession,
    data_dir: str,
    runs: Sequence[Run] = DEFAULT_RUNS,
    output_dir: str | None = None,
) -> DataFrame:
    """Update the fact table by upserting only each run's increment."""
    fact = ScheduledFact(spark, data_dir, runs, output_dir)
    fact.merge(runs)
    return fact.table.read()


def fact_increment(
    spark: SparkSession,
    data_dir: str,
    runs: Sequence[Run] = DEFAULT_RUNS,
    output_dir: str | None = None,
) -> DataFrame:
    """Preview the rows that the last run's merge would insert or update, without writing them."""
    fact = ScheduledFact(spark, data_dir, runs, output_dir)
    fact.merge(runs[:-1])
    return with_change_type(fact.increment(runs[-1]), fact.table.read_if_written())


def fact_late_account_repair(
    spark: SparkSession,
    data_dir: str,
    runs: Sequence[Run] = DEFAULT_RUNS,
    now: datetime = DEFAULT_TIME + timedelta(days=1),
    output_dir: str | None = None,
) -> DataFrame:
    """Backfill late-arriving accounts into the fact table, writing only the affected rows."""
    fact = ScheduledFact(spark, data_dir, runs, output_dir)
    fact.merge(runs)
    label = f"repair-{Run(now).label}"
    repaired_rows = resolve_late_arriving_accounts(
        fact.table.read(), fact.accounts_after(runs[-1]), now
    )
    fact.table.upsert(repaired_rows, label)
    repaired_keys = fact.table.rows_of(label).selectExpr(
        "transaction_id", "true AS repaired"
    )
    return (
        fact.table.read()
        .join(repaired_keys, "transaction_id", "left")
        .select(
            "transaction_id",
            "account_id",
            *ACCOUNT_COLUMNS,
            "amount",
            "gold_load_timestamp",
            *alias_columns(repaired="repaired IS NOT NULL"),
        )
    )


def fact_rebuild_drift(
    spark: SparkSession, data_dir: str, runs: Sequence[Run] = DEFAULT_RUNS
) -> DataFrame:
    """List the transactions that differ between the merged fact table and a full rebuild."""
    fact = ScheduledFact(spark, data_dir, runs, output_dir=None)
    fact.merge(runs)
    rebuilt = build_fact(fact.staged, fact.accounts_after(runs[-1]), runs[-1].time)
    return compare_facts(fact.table.read(), rebuilt)
