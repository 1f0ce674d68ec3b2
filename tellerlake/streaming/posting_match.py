"""Reconcile completed transactions against their expected account balance updates."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerlake.feeds import ACCOUNTS, TRANSACTIONS
from tellerlake.functions.times import MICROSECOND, time_bucket
from tellerlake.operators.changes import parse_change_events
from tellerlake.operators.frames import lookup, union_all
from tellerlake.operators.temporal import (
    aggregate_activity_spans,
    sum_covering_intervals,
    with_session_start,
)
from tellerlake.sources.replay import DEFAULT_BATCHES, replay
from tellerlake.sources.tables import Table, output_path, week_partition
from tellerlake.streaming.job import StreamJob, collect_distinct_weeks

TOLERANCE = timedelta(seconds=1)
TOLERANCES_PER_BUCKET = 60

POSTING_COLUMNS = ["transaction_id", "account_id", "committed_at"]
BALANCE_UPDATE_COLUMNS = ["account_id", "source_lsn", "committed_at"]


def union_postings_and_updates(
    bronze_transactions: DataFrame, bronze_accounts: DataFrame
) -> DataFrame:
    """Union postings (with a ``transaction_id``) and balance updates (with a ``source_lsn``)."""
    completed_inserts = parse_change_events(bronze_transactions, TRANSACTIONS).filter(
        "cdc_operation = 'c' AND transaction_status = 'COMPLETED'"
    )
    account_updates = parse_change_events(bronze_accounts, ACCOUNTS).filter(
        "cdc_operation = 'u'"
    )
    return union_all(
        [_postings(completed_inserts), _select_balance_updates(account_updates)]
    )


def match_postings(
    postings: DataFrame, updates: DataFrame, tolerance: timedelta
) -> DataFrame:
    """For each posting, count the distinct updates to its account within ``tolerance``.

    Each update covers an interval around its commit time. Duplicates of an update may have
    different commit times, so their overlapping intervals are merged to avoid double counting.
    """
    update_keys = ["account_id", "source_lsn"]
    session_gap = 2 * tolerance
    spans = aggregate_activity_spans(updates, update_keys, "committed_at", session_gap)
    intervals = (
        with_session_start(spans, update_keys, session_gap)
        .groupBy(*update_keys, "session_start")
        .agg(F.max("last_time").alias("session_end"))
    )
    match_counts = sum_covering_intervals(
        postings,
        intervals,
        keys=["account_id"],
        time="committed_at",
        probe_id="transaction_id",
        start=F.col("session_start") - F.lit(tolerance),
        end=F.col("session_end") + F.lit(tolerance + MICROSECOND),
        balance_updates=F.lit(1),
    )
    return match_counts.selectExpr("*", "balance_updates > 0 AS matched")


class PostingMatcher(StreamJob):
    """Incrementally maintains `matches` from the `union_postings_and_updates` stream.

    A stream-stream join would delay unmatched postings until the watermark passes, and would emit
    every matching pair for a hot account. Instead, events are bucketed by account and time (the
    ``cell`` column), and each micro-batch recomputes matches only for the buckets it affects,
    reading only the weekly partitions that contain them.
    """

    def __init__(
        self, spark: SparkSession, folder: str, tolerance: timedelta = TOLERANCE
    ):
        super().__init__(spark, folder)
        self.tolerance = tolerance
        self.events = Table(spark, f"{folder}/events", weekly="committed_at")
        self.matches = Table(spark, f"{folder}/matches", keys=POSTING_COLUMNS)

    def apply(self, batch: DataFrame, label: str) -> None:
        self.events.append(batch.distinct(), label)
        join_keys = ["account_id", "cell"]
        affected_buckets = (
            self._in_reached_cells(self.events.rows_of(label))
            .select(*join_keys)
            .distinct()
        )
        events = self.events.read(weeks=self._reached_weeks(self.events.rows_of(label)))
        bucket = self._cell(F.col("committed_at"))
        postings = lookup(
            _postings(events).withColumn("cell", bucket),
            affected_buckets,
            join_keys,
            "left_semi",
        )
        updates = lookup(
            self._in_reached_cells(_select_balance_updates(events)),
            affected_buckets,
            join_keys,
            "left_semi",
        )
        updated_matches = match_postings(
            postings.drop("cell").distinct(), updates, self.tolerance
        )
        self.matches.upsert(updated_matches, label)

    def _reached_weeks(self, events: DataFrame) -> set[int]:
        """Return the weekly partitions needed to recompute the buckets affected by ``events``.

        The margin is one bucket plus two tolerances: an event can affect an adjacent bucket, whose
        postings can match updates up to one tolerance beyond its far boundary.
        """
        commit_time = F.col("committed_at")
        margin = F.lit(self.tolerance * (TOLERANCES_PER_BUCKET + 2))
        return collect_distinct_weeks(
            events,
            F.sequence(
                week_partition(commit_time - margin),
                week_partition(commit_time + margin),
            ),
        )

    def _cell(self, timestamp: Column) -> Column:
        return time_bucket(timestamp, self.tolerance * TOLERANCES_PER_BUCKET)

    def _in_reached_cells(self, events: DataFrame) -> DataFrame:
        """Explode each event into one row per time bucket within tolerance (one, or rarely two)."""
        commit_time = F.col("committed_at")
        margin = F.lit(self.tolerance)
        buckets = F.sequence(
            self._cell(commit_time - margin), self._cell(commit_time + margin)
        )
        return events.withColumn("cell", F.explode(buckets))


def _postings(events: DataFrame) -> DataFrame:
    return events.select(*POSTING_COLUMNS).dropna()


def _select_balance_updates(events: DataFrame) -> DataFrame:
    return events.select(*BALANCE_UPDATE_COLUMNS).dropna()


def stream_posting_match(
    spark: SparkSession,
    data_dir: str,
    batches: int = DEFAULT_BATCHES,
    output_dir: str | None = None,
) -> DataFrame:
    """Stream both feeds and flag whether each completed transaction has a balance update."""
    job = PostingMatcher(spark, output_path(spark, output_dir, "posting_match"))
    transactions = replay(spark, data_dir, "bronze_transactions", job.folder, batches)
    accounts = replay(spark, data_dir, "bronze_accounts", job.folder, batches)
    job.drain(union_postings_and_updates(transactions, accounts))
    return job.matches.read()
