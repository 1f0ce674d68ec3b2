"""Maintain each account's latest state from late, duplicate and out-of-order events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tellerlake.feeds import ACCOUNTS
from tellerlake.plans.warehouse.staging import LOG_ORDER, stage_events, state_order
from tellerlake.sources.replay import DEFAULT_BATCHES, replay
from tellerlake.sources.tables import Table, output_path
from tellerlake.streaming.job import StreamJob, aggregate_latest_events, upsert_updates


class AccountState(StreamJob):
    """Upserts the latest event for each account in a bronze micro-batch into `state`."""

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.state = Table(spark, f"{folder}/state", keys=["account_id"])

    def prepare(self, stream: DataFrame) -> DataFrame:
        columns = [*ACCOUNTS.fields, "cdc_operation", *LOG_ORDER]
        events = stage_events(stream, ACCOUNTS).select(*columns)
        return aggregate_latest_events(events, "account_id", state_order())

    def apply(self, batch: DataFrame, label: str) -> None:
        upsert_updates(self.state, batch, label)

    def read(self) -> DataFrame:
        """Return the current state of each account."""
        return self.state.read().select(*ACCOUNTS.fields, "cdc_operation", "source_lsn")


def stream_late_data(
    spark: SparkSession,
    data_dir: str,
    batches: int = DEFAULT_BATCHES,
    output_dir: str | None = None,
) -> DataFrame:
    """Stream account events into a state table that matches silver regardless of batching."""
    job = AccountState(spark, output_path(spark, output_dir, "account_state"))
    job.drain(replay(spark, data_dir, "bronze_accounts", job.folder, batches))
    return job.read()
