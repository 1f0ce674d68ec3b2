"""Incremental credit and debit totals per account, with retractions for changed transactions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerlake.feeds import TRANSACTIONS
from tellerlake.functions.values import MONEY_TOTAL_TYPE, money_total
from tellerlake.operators.changes import parse_change_events, drop_deletes, is_delete
from tellerlake.operators.frames import alias_columns
from tellerlake.plans.history.ledger import build_postings
from tellerlake.plans.warehouse.staging import LOG_POSITION
from tellerlake.sources.replay import DEFAULT_BATCHES, replay
from tellerlake.sources.tables import Table, output_path
from tellerlake.streaming.job import LatestEventTracker, StreamJob, semi_join_filter


class NetFlows(StreamJob):
    """Incrementally maintains `totals` from a stream of bronze transaction rows.

    When an event supersedes a transaction's latest event, its postings are added and the old ones
    are retracted, so a micro-batch never has to re-aggregate an account's full history.
    """

    output_mode = "update"

    def __init__(self, spark: SparkSession, folder: str):
        super().__init__(spark, folder)
        self.standing = LatestEventTracker(
            spark,
            f"{folder}/standing",
            "transaction_id",
            LOG_POSITION,
            "ingestion_timestamp",
        )
        self.totals = Table(
            spark, f"{folder}/totals", keys=["account_id"], live="postings > 0"
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        key = F.coalesce("transaction_id", F.when(is_delete(), F.col("before_id")))
        return self.standing.track(
            parse_change_events(stream, TRANSACTIONS)
            .withColumn("transaction_id", key)
            .dropna(subset=["transaction_id", "source_lsn"])
            .select(
                *TRANSACTIONS.fields,
                "cdc_operation",
                *LOG_POSITION,
                "ingestion_timestamp",
            )
            .drop("transaction_date")
        )

    def apply(self, batch: DataFrame, label: str) -> None:
        changes, _ = self.standing.advance(batch, label)
        self.totals.upsert(self._changed_totals(changes), label)

    def read(self) -> DataFrame:
        """Return the totals and net flow for every account with unretracted postings."""
        return self.totals.read().selectExpr(
            "*", f"CAST(credits - debits AS {MONEY_TOTAL_TYPE}) AS net_flow"
        )

    def _changed_totals(self, changes: DataFrame) -> DataFrame:
        new_event_expr = f"struct({', '.join(changes.drop('replaced').columns)})"
        signed_events = changes.selectExpr(
            f"stack(2, 1, {new_event_expr}, -1, replaced) AS (sign, event)"
        )
        contributions = build_postings(
            drop_deletes(signed_events.select("sign", "event.*")), "sign"
        ).selectExpr(
            "account_id",
            "sign AS postings",
            "IF(side = 'credit', sign * amount, 0) AS credits",
            "IF(side = 'debit', sign * amount, 0) AS debits",
        )
        account_filter = semi_join_filter(
            contributions.select("account_id").distinct(), ["account_id"]
        )
        if (existing_totals := self.totals.read_if_written(account_filter)) is not None:
            contributions = contributions.unionByName(existing_totals)
        return contributions.groupBy("account_id").agg(
            *alias_columns(
                postings="sum(postings)",
                credits=money_total("credits"),
                debits=money_total("debits"),
            )
        )


def stream_net_flows(
    spark: SparkSession,
    data_dir: str,
    batches: int = DEFAULT_BATCHES,
    output_dir: str | None = None,
) -> DataFrame:
    """Stream the transaction events and return each account's credits, debits and net flow."""
    job = NetFlows(spark, output_path(spark, output_dir, "net_flows"))
    job.drain(replay(spark, data_dir, "bronze_transactions", job.folder, batches))
    return job.read()
