"""SCD Type 2 history tables for customers and accounts, built from one snapshot per run.

Changes between two runs collapse into one version, and a change that does not advance
``updated_at`` is missed. See `tellerlake.plans.history.versions` to track every CDC change.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerlake.feeds import ACCOUNTS, CUSTOMERS, Feed
from tellerlake.functions.times import time_literal
from tellerlake.operators.changes import drop_deletes, is_delete
from tellerlake.operators.latest import Order, latest_by_key
from tellerlake.operators.scd2 import backfill_history, history_as_of, history_changes
from tellerlake.plans.warehouse.staging import stage_events, state_order
from tellerlake.runs import DEFAULT_RUNS, Run, first_seen_at
from tellerlake.session import checkpointed
from tellerlake.sources.inputs import read_bronze_to_parse
from tellerlake.sources.tables import Table, output_path


def get_latest_events_by_run(
    events: DataFrame, feed: Feed, order: Order, runs: Sequence[Run]
) -> DataFrame:
    """Return the latest event per key and ``seen_at``, the first run the event is visible to.

    No other event can affect a run's snapshot, so bronze is parsed only once for all runs.
    """
    visible_events = events.withColumn("seen_at", first_seen_at(runs)).filter(
        "seen_at IS NOT NULL"
    )
    return latest_by_key(visible_events.drop("loaded_at"), [feed.key, "seen_at"], order)


def get_silver_events_by_run(
    bronze: DataFrame, feed: Feed, runs: Sequence[Run]
) -> DataFrame:
    """Apply `get_latest_events_by_run` to the staged events, using silver's sort order."""
    return get_latest_events_by_run(
        stage_events(bronze, feed), feed, state_order(), runs
    )


def build_versions_by_run(events_by_run: DataFrame, feed: Feed) -> DataFrame:
    """Build SCD2 versions from `get_silver_events_by_run` output without replaying each run."""
    return backfill_history(
        events_by_run, feed.key, "updated_at", "seen_at", state_order(), is_delete()
    )


def backfilled_history(
    spark: SparkSession, data_dir: str, feed: Feed, runs: Sequence[Run]
) -> DataFrame:
    """Backfill a feed's history as of the last run in a single pass over bronze."""
    events_by_run = get_silver_events_by_run(
        read_bronze_to_parse(spark, data_dir, feed), feed, runs
    )
    return history_as_of(build_versions_by_run(events_by_run, feed), runs[-1].time)


def history_table(spark: SparkSession, path: str, feed: Feed) -> Table:
    """Return an SCD2 history table. Upserts replace open versions and leave closed ones intact."""
    return Table(spark, path, keys=[feed.key], final="valid_to IS NOT NULL")


def merge_state(history: Table, snapshot: DataFrame, feed: Feed, run: Run) -> None:
    """Merge one run's snapshot, excluding deleted rows, into the history table."""
    existing = history.read_if_written()
    changes = history_changes(
        existing, drop_deletes(snapshot), feed.key, "updated_at", run.time
    )
    history.upsert(changes, run.label)


def merge_runs(
    history: Table,
    events_by_run: DataFrame,
    feed: Feed,
    order: Order,
    runs: Sequence[Run],
) -> DataFrame:
    """Merge each run's snapshot in order and return the resulting history."""
    events_by_run = checkpointed(events_by_run)
    for run in runs:
        visible_events = events_by_run.filter(
            F.col("seen_at") <= time_literal(run.time)
        ).drop("seen_at")
        merge_state(
            history, latest_by_key(visible_events, [feed.key], order), feed, run
        )
    return history.read()


def _build_snapshot(
    spark: SparkSession,
    data_dir: str,
    feed: Feed,
    runs: Sequence[Run],
    output_dir: str | None,
) -> DataFrame:
    history = history_table(spark, output_path(spark, output_dir, feed.history), feed)
    events_by_run = get_silver_events_by_run(
        read_bronze_to_parse(spark, data_dir, feed), feed, runs
    )
    return merge_runs(history, events_by_run, feed, state_order(), runs).drop(
        "closed_by_delete"
    )


def customers_snapshot(
    spark: SparkSession,
    data_dir: str,
    runs: Sequence[Run] = DEFAULT_RUNS,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain the customer history table by merging in the silver snapshot on every run."""
    return _build_snapshot(spark, data_dir, CUSTOMERS, runs, output_dir)


def accounts_snapshot(
    spark: SparkSession,
    data_dir: str,
    runs: Sequence[Run] = DEFAULT_RUNS,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain the account history table by merging in the silver snapshot on every run."""
    return _build_snapshot(spark, data_dir, ACCOUNTS, runs, output_dir)
