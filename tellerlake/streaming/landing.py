"""The landing consumer: every message of the three topics, unparsed, in hourly folders."""

from __future__ import annotations

import math
from datetime import datetime, timedelta

from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerlake.feeds import RAW_PREFIX
from tellerlake.operators.frames import alias_columns
from tellerlake.plans.ingest.bronze import BronzeLoader
from tellerlake.plans.ingest.landing import decode_messages, to_landing_rows, table_name
from tellerlake.runs import DEFAULT_TIME, Clock, utc_now
from tellerlake.sources.filesystem import Folder
from tellerlake.sources.inputs import read_input
from tellerlake.sources.landing_store import LandingFolder
from tellerlake.sources.replay import DEFAULT_BATCHES, replay
from tellerlake.sources.schemas import LANDING_FILE_SCHEMA
from tellerlake.sources.tables import Table, output_path
from tellerlake.streaming.job import StreamJob

# One task loads one landing file, so this also bounds the work of the bronze load's tasks.
ROWS_PER_FILE = 250_000


class LandingConsumer(StreamJob):
    """Lands a stream of broker messages under ``<landing_dir>/raw/``, each exactly once.

    A batch is staged outside ``raw/`` and tasks move it in only when it is complete. If it is
    replayed, the staged write is not repeated and only the files that were left behind are moved.
    """

    def __init__(
        self,
        spark: SparkSession,
        landing_dir: str,
        clock: Clock = utc_now,
        rows_per_file: int = ROWS_PER_FILE,
    ):
        super().__init__(spark, f"{landing_dir}/consumer")
        self.landing_dir = landing_dir
        self.files = LandingFolder(spark, landing_dir)
        self.clock = clock
        self.rows_per_file = rows_per_file

    def prepare(self, stream: DataFrame) -> DataFrame:
        return decode_messages(stream)

    def apply(self, batch: DataFrame, label: str) -> None:
        staging = Table(
            self.spark, f"{self.folder}/staging/{label}", compression="snappy"
        )
        rows = to_landing_rows(batch, self.clock())
        staging.replace(
            rows, label, partition_by=["folder"], rows_per_file=self.rows_per_file
        )
        self.files.take_in(staging.path_of(label).removeprefix(f"{self.landing_dir}/"))

    def landed(self) -> DataFrame:
        """The messages under ``raw/``, with their ``table_name`` and the ``folder`` they lie in."""
        tables = Folder(self.spark, self.landing_dir).find(f"{RAW_PREFIX}*")
        reader = self.spark.read.schema(LANDING_FILE_SCHEMA).option(
            "recursiveFileLookup", True
        )
        files = reader.parquet(*[f"{self.landing_dir}/{table}" for table in tables])
        folder = F.regexp_extract("_metadata.file_path", f".*/({RAW_PREFIX}.*)/", 1)
        return files.select(
            *alias_columns(table_name=table_name(), folder=folder), "*"
        ).drop("year", "month", "day", "hour")


class DrillStop(Exception):
    """Raised to stop a streaming job on purpose, between a batch's writes and its progress."""


def compute_partition_progress(landed: DataFrame) -> DataFrame:
    """What has landed from each partition, and the offset that comes next."""
    return landed.groupBy("kafka_topic", "kafka_partition").agg(
        *alias_columns(
            landed_rows="count(*)",
            distinct_offsets="count(DISTINCT kafka_offset)",
            null_payloads="count_if(payload IS NULL)",
            first_offset="min(kafka_offset)",
            next_offset="max(kafka_offset) + 1",
        )
    )


def stream_landing(
    spark: SparkSession,
    data_dir: str,
    now: datetime = DEFAULT_TIME,
    batch_rows: int | None = None,
    interval: timedelta | None = None,
    output_dir: str | None = None,
) -> DataFrame:
    """Land the stored broker messages as a stream, and return what the landing folder holds.

    A batch of about ``batch_rows`` messages starts every ``interval``. By default there are a few
    batches, one straight after the other.
    """
    batches = DEFAULT_BATCHES
    if batch_rows:
        stored_rows = read_input(spark, data_dir, "broker_messages").count()
        batches = max(1, math.ceil(stored_rows / batch_rows))
    consumer = LandingConsumer(
        spark, output_path(spark, output_dir, "landing"), lambda: now
    )
    consumer.drain(
        replay(spark, data_dir, "broker_messages", consumer.folder, batches), interval
    )
    return consumer.landed()


def stream_landing_restart(
    spark: SparkSession,
    data_dir: str,
    now: datetime = DEFAULT_TIME,
    batches: int = DEFAULT_BATCHES,
    output_dir: str | None = None,
) -> DataFrame:
    """Recovery drill: stop the consumer, resume it, start it idle, and report on each partition.

    The stop falls at the worst moment: the first batch has landed but its progress is not saved.
    """
    landing_dir = output_path(spark, output_dir, "landing")
    stopped = LandingConsumer(spark, landing_dir, lambda: now)
    messages = replay(spark, data_dir, "broker_messages", stopped.folder, batches)

    def stop() -> None:
        raise DrillStop

    try:
        stopped.drain(messages, after_batch=stop)
    except StreamingQueryException as error:
        if DrillStop.__name__ not in str(error):
            raise

    resumed = LandingConsumer(spark, landing_dir, lambda: now)
    resumed.drain(messages)
    resumed.drain(messages)
    return compute_partition_progress(resumed.landed())


def stream_bronze_load(
    spark: SparkSession,
    data_dir: str,
    now: datetime = DEFAULT_TIME,
    batches: int = DEFAULT_BATCHES,
    output_dir: str | None = None,
) -> DataFrame:
    """Carry messages through landing files into bronze, auditing and archiving after each batch."""
    landing_dir = output_path(spark, output_dir, "landing")
    consumer = LandingConsumer(spark, landing_dir, lambda: now)
    loader = BronzeLoader(spark, output_path(spark, output_dir, "warehouse"))
    consumer.drain(
        replay(spark, data_dir, "broker_messages", consumer.folder, batches),
        after_batch=lambda: loader.load(consumer.files, now, archive=True),
    )
    return loader.read().drop("loaded_at")
