"""Refresh the warehouse after every micro-batch of the three CDC streams."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerlake.feeds import FEEDS
from tellerlake.operators.frames import literal_table, union_all
from tellerlake.plans.per_feed import union_feeds
from tellerlake.plans.warehouse.store import Warehouse
from tellerlake.runs import DEFAULT_RUNS, Clock, Run, utc_now
from tellerlake.sources.inputs import read_all_bronze
from tellerlake.sources.replay import read_file_stream
from tellerlake.sources.schemas import BRONZE_SCHEMA
from tellerlake.sources.tables import Table, output_path
from tellerlake.streaming.job import StreamJob, batch_label

BRONZE_UNION_SCHEMA = f"table_name string, {BRONZE_SCHEMA}"


class WarehouseStream(StreamJob):
    """Processes each micro-batch as one run of the warehouse under ``folder``.

    The input is the union of the three bronze streams from `union_feeds`. Given the same batches,
    it produces the same warehouse as scheduled runs. A replayed batch keeps its original timestamp.
    """

    def __init__(self, spark: SparkSession, folder: str, clock: Clock = utc_now):
        super().__init__(spark, folder)
        self.clock = clock
        self.warehouse = Warehouse(spark, folder)

    def apply(self, batch: DataFrame, label: str) -> None:
        run = self.warehouse.begin(Run(self.clock(), name=label))
        rows_by_feed = {
            feed: batch.filter(F.col("table_name") == feed.name) for feed in FEEDS
        }
        self.warehouse.extend_silver(rows_by_feed, run)
        self.warehouse.publish_from_silver(run)


def stream_warehouse_refresh(
    spark: SparkSession,
    data_dir: str,
    runs: Sequence[Run] = DEFAULT_RUNS,
    output_dir: str | None = None,
) -> DataFrame:
    """Stream bronze into a warehouse, one batch per run, and return the customer mart.

    The job stops after each batch and resumes from persisted state when the next one arrives.
    """
    folder = output_path(spark, output_dir, "warehouse")
    batch_id_col = F.coalesce(
        *[F.when(run.sees(), batch_id) for batch_id, run in enumerate(runs)]
    )
    bronze = union_feeds(read_all_bronze(spark, data_dir)).withColumn(
        "batch", batch_id_col
    )
    # Add a placeholder row with no feed to each batch so that empty batches still trigger a run.
    placeholders = literal_table(spark, batch=list(range(len(runs))))
    input_table = Table(spark, f"{folder}/inbox")
    input_table.replace(
        union_all([bronze, placeholders]), "batches", partition_by=["batch"]
    )
    for batch_id, run in enumerate(runs):
        job = WarehouseStream(spark, folder)
        job.warehouse.begin(Run(run.time, name=batch_label(batch_id)))
        input_glob = f"{input_table.path_of('batches')}/batch={{{','.join(map(str, range(batch_id + 1)))}}}"
        job.drain(read_file_stream(spark, input_glob, BRONZE_UNION_SCHEMA))
    return job.warehouse.read("customer_summary")
