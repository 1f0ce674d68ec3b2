"""Base class and shared helpers for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Callable, Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tellerlake.functions.times import MILLISECOND
from tellerlake.operators.frames import lookup, alias_columns, union_all
from tellerlake.operators.latest import Order
from tellerlake.session import STREAM_STATE_SETTINGS, cached, apply_default_settings
from tellerlake.sources.tables import RowFilter, Table, week_partition


def with_trigger(
    writer: DataStreamWriter, interval: timedelta | None
) -> DataStreamWriter:
    """Trigger a batch every ``interval``, or if it is ``None``, process available data and stop."""
    if interval is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=f"{interval // MILLISECOND} milliseconds")


def batch_label(batch_id: int) -> str:
    """Return the write label for a micro-batch."""
    return f"batch-{batch_id}"


class StreamJob(ABC):
    """Base class for jobs that apply each micro-batch to tables under ``folder``.

    There is no watermark: data can arrive weeks late and must not be dropped. Every write uses its
    batch label as an idempotency key, so a batch replayed after a restart is applied only once.
    Labels are specific to the checkpoint, so it is stored in the same folder as the tables.
    """

    output_mode = "append"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def prepare(self, stream: DataFrame) -> DataFrame:
        """Apply the streaming transformations that run before ``foreachBatch``."""
        return stream

    @abstractmethod
    def apply(self, batch: DataFrame, label: str) -> None:
        """Process one micro-batch of the prepared stream."""

    def start(
        self,
        stream: DataFrame,
        interval: timedelta | None = None,
        after_batch: Callable[[], object] | None = None,
    ) -> StreamingQuery:
        """Start or resume the job. ``after_batch`` runs before each batch's checkpoint commit."""

        def process_batch(batch: DataFrame, batch_id: int) -> None:
            self.apply(batch, batch_label(batch_id))
            if after_batch:
                after_batch()

        writer = (
            self.prepare(stream)
            .writeStream.outputMode(self.output_mode)
            .foreachBatch(process_batch)
        )
        return with_trigger(writer, interval).start(
            checkpointLocation=f"{self.folder}/checkpoint"
        )

    def drain(
        self,
        stream: DataFrame,
        interval: timedelta | None = None,
        after_batch: Callable[[], object] | None = None,
    ) -> None:
        """Like `start`, but block until all available data is processed and then stop."""
        query = self.start(stream, interval, after_batch)
        if interval is not None:
            query.processAllAvailable()
            query.stop()
        query.awaitTermination()


def semi_join_filter(batch: DataFrame, keys: Sequence[str]) -> RowFilter:
    """Build a `Table.read` filter that semi-joins to ``batch``, which must be unique on ``keys``.

    If the batch is small enough, Spark broadcasts it and avoids shuffling the table.
    """
    return lambda df: lookup(df, batch.select(*keys), keys, "left_semi")


def upsert_updates(table: Table, batch: DataFrame, label: str) -> None:
    """Upsert the updated rows of a streaming aggregation into ``table``."""
    if table.has(label):
        # Even a replayed batch must be evaluated, or the state store is not updated.
        batch.write.save(format="noop", mode="append")
    else:
        table.upsert(batch, label)


def collect_distinct_weeks(df: DataFrame, weeks: Column) -> set[int]:
    """Collect the distinct values of the array ``weeks``. The date range bounds the result size."""
    return {week for (week,) in df.select(F.explode(weeks)).distinct().collect()}


def aggregate_latest_events(
    stream: DataFrame, key: str, order: Order, *aggregates: Column
) -> DataFrame:
    """Keep each key's latest event by ``order`` in the state store. Use with update output mode."""
    apply_default_settings(stream.sparkSession, STREAM_STATE_SETTINGS)
    event = F.max_by(F.struct(*stream.columns), F.struct(*order)).alias("event")
    latest = stream.groupBy(key).agg(event, *aggregates)
    return latest.select("event.*", *latest.columns[2:])


class LatestEventTracker:
    """Detects events that supersede their key's current event, along with the rows they replace.

    The state store tracks each key's latest event, but its updates omit the previous value. Current
    events are therefore also stored in `table`, partitioned by the week of ``time``. The state
    records the weeks of all events for a key, so each batch reads only those partitions.
    """

    def __init__(
        self, spark: SparkSession, path: str, key: str, order: Order, time: str
    ):
        self.key, self.order, self.time = key, order, time
        self.table = Table(spark, path, keys=[key, time], live="stands", weekly=time)

    def track(self, events: DataFrame) -> DataFrame:
        """Return a stream of each key's latest event and week partitions, as input to `advance`."""
        weeks = F.collect_set(week_partition(F.col(self.time))).alias("weeks")
        return aggregate_latest_events(events, self.key, self.order, weeks)

    def advance(self, batch: DataFrame, label: str) -> tuple[DataFrame, set[int]]:
        """Upsert newer events, and return the stored changes and their keys' week partitions.

        Each change stores its previous row, if any, in ``replaced``. A replayed batch therefore
        returns the same changes, however much downstream work completed before the restart.
        """
        # Even a replayed batch must be evaluated, or the state store is not updated.
        with cached(batch):
            weeks = collect_distinct_weeks(batch, F.col("weeks"))
            self.table.upsert(self._changes(batch.drop("weeks"), weeks), label)
        return self.table.rows_of(label).filter("stands").drop("stands"), weeks

    def _changes(self, latest: DataFrame, weeks: set[int]) -> DataFrame:
        existing = self.table.read_if_written(
            semi_join_filter(latest, [self.key]), weeks
        )
        if existing is None:
            null_struct = F.lit(None).cast(latest.schema.toNullable())
            return latest.select(
                "*", *alias_columns(replaced=null_struct, stands="true")
            )
        sort_key = F.struct(*self.order)
        previous = existing.select(
            self.key, *alias_columns(replaced=F.struct(*latest.columns), _rank=sort_key)
        )
        is_newer = F.isnull("replaced") | (sort_key > F.col("_rank"))
        upserts = latest.join(previous, self.key, "left").filter(is_newer).drop("_rank")
        time_changes = upserts.filter(
            f"replaced IS NOT NULL AND NOT replaced.{self.time} <=> {self.time}"
        )
        tombstones = time_changes.selectExpr("replaced.*", "false AS stands")
        return union_all([upserts.selectExpr("*", "true AS stands"), tombstones])
