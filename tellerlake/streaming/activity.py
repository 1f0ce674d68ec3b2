"""Aggregate a transaction stream into account activity by calendar hour and by session."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tellerlake.functions.values import money_total
from tellerlake.operators.frames import lookup, alias_columns
from tellerlake.operators.temporal import aggregate_activity_spans, with_session_start
from tellerlake.plans.warehouse.marts import aggregate_hourly_activity
from tellerlake.session import STREAM_STATE_SETTINGS, cached, apply_default_settings
from tellerlake.sources.replay import DEFAULT_BATCHES, replay
from tellerlake.sources.tables import (
    LAST_WEEK,
    RowFilter,
    Table,
    output_path,
    week_partition,
)
from tellerlake.streaming.job import StreamJob, upsert_updates

SESSION_GAP = timedelta(minutes=30)


class HourlyActivity(StreamJob):
    """Aggregates count and amount per account and hour, and upserts changed rows into `hours`."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        apply_default_settings(spark, STREAM_STATE_SETTINGS)
        self.hours = Table(
            spark, f"{folder}/hours", keys=["account_id", "transaction_hour"]
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return aggregate_hourly_activity(
            stream, money_total("amount").alias("total_amount")
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        upsert_updates(self.hours, batch, label)


class AccountSessions(StreamJob):
    """Sessionizes each account's transactions into `sessions`, with ``gap`` as the inactivity gap.

    A late transaction can extend a session backwards or merge two sessions. Superseded sessions
    are deleted by upserting a tombstone with a null transaction count. Each batch prunes sessions
    that ended in a week before its earliest transaction, allowing for ``gap``.
    """

    def __init__(self, spark: SparkSession, folder: str, gap: timedelta = SESSION_GAP):
        super().__init__(spark, folder)
        self.gap = gap
        self.sessions = Table(
            spark,
            f"{folder}/sessions",
            keys=["account_id", "last_time"],
            live="transactions IS NOT NULL",
            weekly="last_time",
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        aggregates = alias_columns(
            transactions="count(*)", total_amount=money_total("amount"), is_new="true"
        )
        spans = aggregate_activity_spans(
            batch, ["account_id"], "transaction_date", self.gap, *aggregates
        )
        if not self.sessions.writes():
            self.sessions.upsert(self._changed_sessions(spans), label)
            return
        with cached(spans):
            min_week_expr = F.min(week_partition(F.col("first_time") - F.lit(self.gap)))
            (min_week,) = spans.select(
                F.coalesce(min_week_expr, F.lit(LAST_WEEK))
            ).first()
            existing_sessions = self.sessions.read(
                self._within_reach(spans), range(min_week, LAST_WEEK)
            )
            all_spans = spans.unionByName(
                existing_sessions.withColumn("is_new", F.lit(False))
            )
            self.sessions.upsert(self._changed_sessions(all_spans), label)

    def read(self) -> DataFrame:
        """Return all sessions, including open ones."""
        renames = {"first_time": "first_transaction", "last_time": "last_transaction"}
        return self.sessions.read().withColumnsRenamed(renames)

    def _within_reach(self, spans: DataFrame) -> RowFilter:
        """Build a filter for sessions within `gap` of the time range of their account's ``spans``."""
        gap = F.lit(self.gap)
        time_bounds = spans.groupBy("account_id").agg(
            *alias_columns(
                earliest=F.min("first_time") - gap, latest=F.max("last_time") + gap
            )
        )
        return lambda sessions: (
            lookup(sessions, time_bounds, ["account_id"], "inner")
            .filter("last_time >= earliest AND first_time <= latest")
            .drop("earliest", "latest")
        )

    def _changed_sessions(self, spans: DataFrame) -> DataFrame:
        # Every span adds to its session. A stored span whose session end moved also gets a tombstone.
        tombstone_expr = "IF(is_new OR last_time = session_end, NULL, true)"
        stack_expr = f"stack(2, session_end, false, last_time, {tombstone_expr}) AS (finish, absorbed)"
        session_window = Window.partitionBy("account_id", "session_start")
        return (
            with_session_start(spans, ["account_id"], self.gap)
            .withColumn("session_end", F.max("last_time").over(session_window))
            .selectExpr("*", stack_expr)
            .dropna(subset="absorbed")
            .groupBy(
                "account_id",
                *alias_columns(first_time="session_start", last_time="finish"),
                "absorbed",
            )
            .agg(
                *alias_columns(
                    transactions="IF(absorbed, NULL, sum(transactions))",
                    total_amount=money_total("total_amount"),
                    grew="bool_or(is_new)",
                )
            )
            .filter("grew OR absorbed")
            .drop("grew", "absorbed")
        )


def stream_hourly_activity(
    spark: SparkSession,
    data_dir: str,
    batches: int = DEFAULT_BATCHES,
    output_dir: str | None = None,
) -> DataFrame:
    """Stream transactions and return the count and total amount per account and calendar hour."""
    job = HourlyActivity(spark, output_path(spark, output_dir, "hourly_activity"))
    job.drain(replay(spark, data_dir, "src_transactions", job.folder, batches))
    return job.hours.read()


def stream_account_sessions(
    spark: SparkSession,
    data_dir: str,
    batches: int = DEFAULT_BATCHES,
    output_dir: str | None = None,
) -> DataFrame:
    """Stream transactions and return each account's sessions, using a 30-minute inactivity gap."""
    job = AccountSessions(spark, output_path(spark, output_dir, "account_sessions"))
    job.drain(replay(spark, data_dir, "src_transactions", job.folder, batches))
    return job.read()
