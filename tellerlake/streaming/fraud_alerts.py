"""Compute and update the fraud mart's two flags directly from the transaction CDC stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerlake.feeds import TRANSACTIONS
from tellerlake.operators.changes import drop_deletes
from tellerlake.operators.frames import lookup
from tellerlake.operators.latest import latest_by_key
from tellerlake.plans.warehouse.facts import transaction_event_order
from tellerlake.plans.warehouse.marts import flag_transactions, with_hour
from tellerlake.plans.warehouse.staging import LOG_ORDER, stage_events
from tellerlake.session import cached
from tellerlake.sources.replay import DEFAULT_BATCHES, replay
from tellerlake.sources.tables import Table, output_path
from tellerlake.streaming.job import LatestEventTracker, StreamJob, semi_join_filter

ALERT_FIELDS = ("transaction_id", "account_id", "amount", "transaction_date")
TRANSACTION_DATE_KEY = ("transaction_id", "transaction_date")
ACCOUNT_HOUR_KEY = ("account_id", "transaction_hour")
ALERT_CONDITION = "fraud_flag <> 'NORMAL'"


class FraudAlerts(StreamJob):
    """Incrementally updates `alerts` from a stream of bronze transaction rows.

    A changed transaction affects the counts of both its previous and its new account-hour, so
    flags are recomputed for all transactions in those hours only.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        key, time_col = TRANSACTION_DATE_KEY
        self.standing = LatestEventTracker(
            spark, f"{folder}/standing", key, transaction_event_order(), time_col
        )
        self.alerts = Table(
            spark,
            f"{folder}/alerts",
            keys=[key, time_col],
            live=ALERT_CONDITION,
            weekly=time_col,
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        events = drop_deletes(stage_events(stream, TRANSACTIONS))
        return self.standing.track(events.select(*ALERT_FIELDS, *LOG_ORDER))

    def apply(self, batch: DataFrame, label: str) -> None:
        changes, weeks = self.standing.advance(batch, label)
        with cached(self._affected(changes, weeks)) as affected:
            self.alerts.upsert(self._revisions(affected, weeks), label)

    def _affected(self, changes: DataFrame, weeks: set[int]) -> DataFrame:
        """Return current transactions in affected hours, plus changes with a null account or date."""
        key_columns = "account_id, transaction_date"
        new_and_old_keys = changes.selectExpr(
            f"stack(2, {key_columns}, replaced.account_id, replaced.transaction_date) AS ({key_columns})"
        )
        affected_hours = (
            with_hour(new_and_old_keys.dropna()).select(*ACCOUNT_HOUR_KEY).distinct()
        )
        matched_rows = self.standing.table.read(
            lambda df: lookup(
                with_hour(df), affected_hours, ACCOUNT_HOUR_KEY, "left_semi"
            ),
            weeks,
        )
        null_key_rows = changes.filter("account_id IS NULL OR transaction_date IS NULL")
        return matched_rows.select(*ALERT_FIELDS).union(
            null_key_rows.select(*ALERT_FIELDS)
        )

    def _revisions(self, affected: DataFrame, weeks: set[int]) -> DataFrame:
        """Return the active alerts, plus a ``NORMAL`` tombstone for each retracted alert."""
        active_alerts = flag_transactions(affected).filter(ALERT_CONDITION)
        existing_alerts = self.alerts.read_if_written(
            semi_join_filter(affected, ["transaction_id"]), weeks
        )
        if existing_alerts is None:
            return active_alerts
        candidates = active_alerts.unionByName(
            existing_alerts.withColumn("fraud_flag", F.lit("NORMAL"))
        )
        return latest_by_key(
            candidates, TRANSACTION_DATE_KEY, [F.expr(ALERT_CONDITION)]
        )


def stream_fraud_alerts(
    spark: SparkSession,
    data_dir: str,
    batches: int = DEFAULT_BATCHES,
    output_dir: str | None = None,
) -> DataFrame:
    """Stream transaction events and return the alerts still active after the last batch."""
    job = FraudAlerts(spark, output_path(spark, output_dir, "fraud_alerts"))
    job.drain(replay(spark, data_dir, "bronze_transactions", job.folder, batches))
    return job.alerts.read()
