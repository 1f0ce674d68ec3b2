"""One-shot load from the broker to the marts, for a warehouse without a long-running consumer."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession

from tellerlake.plans.warehouse.store import Outcome, Warehouse
from tellerlake.runs import DEFAULT_TIME, Run
from tellerlake.sources.landing_store import LandingInventory
from tellerlake.sources.replay import DEFAULT_BATCHES, replay
from tellerlake.sources.tables import output_path
from tellerlake.streaming.landing import LandingConsumer


def catch_up(
    warehouse: Warehouse, messages: DataFrame, landing_dir: str, run: Run
) -> Outcome:
    """Land the available ``messages``, load and archive pending files, and refresh the warehouse.

    Calling this again with the same run resumes it.
    """
    run = warehouse.begin(run)
    consumer = LandingConsumer(warehouse.spark, landing_dir, lambda: run.time)
    consumer.drain(messages)
    return warehouse.refresh(run, consumer.files, archive=True)


def warehouse_catch_up(
    spark: SparkSession,
    data_dir: str,
    now: datetime = DEFAULT_TIME,
    interval: timedelta = timedelta(minutes=4),
    batches: int = DEFAULT_BATCHES,
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest bronze data, pending landing files and broker messages, and return the fraud mart.

    Each row also includes the account surrogate key and load timestamp from the fact table.
    """
    warehouse = Warehouse(spark, output_path(spark, output_dir, "warehouse"), data_dir)
    landing_dir = output_path(spark, output_dir, "landing")
    warehouse.refresh(Run(now))
    warehouse.refresh(Run(now + interval), LandingInventory(spark, data_dir))
    messages = replay(spark, data_dir, "broker_messages", landing_dir, batches)
    catch_up(warehouse, messages, landing_dir, Run(now + 2 * interval))

    mart = warehouse.read("fraud_monitoring")
    fact_columns = ["account_sk", "gold_load_timestamp"]
    fact = warehouse.read("fact_transactions").select("transaction_id", *fact_columns)
    return mart.join(fact, "transaction_id").select(*mart.columns, *fact_columns)
