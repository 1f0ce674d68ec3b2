"""Load landing files into bronze, each file atomically and exactly once.

A load first persists its plan: the validation status of every pending file. It then appends the
rows of the valid files and finally the audit rows, all under the plan's label. A plan whose label
is missing from the audit indicates an interrupted load, which the next load completes first.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Callable
from datetime import datetime

from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerlake.feeds import FEEDS, Feed
from tellerlake.functions.json_text import is_well_formed
from tellerlake.functions.times import parse_iso_time, seconds_between, time_literal
from tellerlake.operators.frames import (
    lookup,
    alias_columns,
    count_rows_by_key,
    union_all,
)
from tellerlake.runs import DEFAULT_TIME, utc_now
from tellerlake.session import Materializer, run_in_parallel, scratch
from tellerlake.sources.inputs import (
    read_bronze,
    read_input,
    repartition_if_small,
    warehouse_table,
)
from tellerlake.sources.landing_store import LandingInventory, LandingStore
from tellerlake.sources.tables import Table, output_path

log = logging.getLogger(__name__)

TIME_COLUMNS = ("ingestion_timestamp", "kafka_timestamp")


def discover_files(listing: DataFrame, *extra_cols: str) -> DataFrame:
    """List the ``.parquet`` objects at any depth under a feed's prefix, with their bronze table."""
    object_key = F.col("object_key")
    table_name = F.coalesce(
        *[
            F.when(object_key.startswith(f.landing_prefix), f.bronze_table)
            for f in FEEDS
        ]
    )
    return (
        listing.filter(object_key.endswith(".parquet"))
        .select(
            table_name.alias("table_name"),
            *alias_columns(
                source_path="object_key",
                file_name="substring_index(object_key, '/', -1)",
            ),
            "size_bytes",
            *extra_cols,
        )
        .dropna(subset="table_name")
    )


def summarize_load_attempts(audit: DataFrame) -> DataFrame:
    """Aggregate the audit into a ``loaded`` flag and a ``failed_attempts`` count per file."""
    return audit.groupBy("source_path").agg(
        *alias_columns(
            loaded="bool_or(status = 'SUCCESS')",
            failed_attempts="count_if(status = 'FAILED')",
        )
    )


def get_pending_files(listing: DataFrame, audit: DataFrame) -> DataFrame:
    """Return the files not yet loaded successfully, with their number of failed attempts."""
    return (
        discover_files(listing)
        .join(summarize_load_attempts(audit), "source_path", "left")
        .filter("loaded IS NOT TRUE")
        .selectExpr(
            "table_name",
            "source_path",
            "file_name",
            "size_bytes",
            "coalesce(failed_attempts, 0) AS failed_attempts",
        )
    )


def diagnose_files(files: DataFrame, inspected_rows: DataFrame) -> DataFrame:
    """Add each file's ``row_count``, ``bad_rows`` count and first error (``problem``), if any."""
    timestamp_errors = [_invalid_timestamp_message(name) for name in TIME_COLUMNS]
    file_stats = (
        inspected_rows.withColumn(
            "problem", F.coalesce("read_error", *timestamp_errors)
        )
        .groupBy(*alias_columns(source_path="object_key"))
        .agg(
            *alias_columns(
                row_count="count(*)", bad_rows="count(problem)", problem="min(problem)"
            )
        )
    )
    return (
        files.join(file_stats, "source_path", "left")
        .withColumn(
            "problem",
            F.expr("nvl2(row_count, problem, 'the file has no readable rows')"),
        )
        .fillna(0, ["row_count", "bad_rows"])
    )


def assign_file_status(files: DataFrame, inspected_rows: DataFrame) -> DataFrame:
    """Assign each file a load status: FAILED if unreadable, empty or any timestamp is invalid."""
    return diagnose_files(files, inspected_rows).selectExpr(
        "table_name",
        "file_name",
        "source_path",
        "IF(problem IS NULL, row_count, 0) AS rows_loaded",
        "IF(problem IS NULL, 'SUCCESS', 'FAILED') AS status",
        "problem AS error_message",
    )


def _invalid_timestamp_message(col_name: str) -> Column:
    """Return an error message quoting the column's value if it is non-null and unparseable."""
    message = F.concat(F.lit(f'invalid {col_name} "'), col_name, F.lit('"'))
    return F.when(parse_iso_time(F.col(col_name)).isNull(), message)


def to_bronze(records: DataFrame, loaded_at: datetime) -> DataFrame:
    """Convert landing rows to bronze, parsing timestamps and nulling malformed JSON payloads."""
    return records.select(
        parse_iso_time(F.col("ingestion_timestamp")).alias("ingestion_timestamp"),
        "kafka_topic",
        "kafka_partition",
        "kafka_offset",
        "kafka_key",
        *alias_columns(
            kafka_timestamp=parse_iso_time(F.col("kafka_timestamp")),
            payload=F.when(is_well_formed("payload"), F.col("payload")),
            source_file="object_key",
            loaded_at=time_literal(loaded_at),
        ),
    )


def build_audit_rows(plan: DataFrame, completed_at: datetime) -> DataFrame:
    """Add completion time and duration to a load plan. Files load as a batch and share both."""
    end_time = F.greatest("started_at", time_literal(completed_at))
    duration = F.when(
        F.expr("status = 'SUCCESS'"), seconds_between(F.col("started_at"), end_time)
    )
    return plan.withColumns(
        {"completed_at": end_time, "duration_seconds": duration.otherwise(0.0)}
    )


class BronzeLoader:
    """Manages the three bronze tables and the load audit under ``folder``.

    If ``data_dir`` is given, its tables serve as a read-only base that these tables extend.
    """

    def __init__(self, spark: SparkSession, folder: str, data_dir: str | None = None):
        self.spark = spark
        self.tables = {
            feed: warehouse_table(spark, folder, f"bronze_{feed.name}", data_dir)
            for feed in FEEDS
        }
        self.audit = warehouse_table(spark, folder, "load_audit", data_dir)
        self.plans = Table(spark, f"{folder}/audit/load_plan")

    def adopt(self, data_dir: str) -> None:
        """Import the bronze tables and load audit from ``data_dir``. Idempotent."""
        for feed, table in self.tables.items():
            table.append(read_bronze(self.spark, data_dir, feed), "adopted")
        self.audit.append(read_input(self.spark, data_dir, "load_audit"), "adopted")

    def load(self, store: LandingStore, now: datetime, archive: bool = False) -> str:
        """Resume any interrupted load, then load all pending files and return the new label.

        Each file is read once. Its rows are staged in scratch storage during validation.
        """
        plans = self.plans.writes()
        if plans and not self.audit.has(plans[-1].label):
            self.append_rows(store, plans[-1].label, now)
            self._finish(store, plans[-1].label, archive)
        with scratch(self.spark) as materialize:
            label, rows = self._plan(store, materialize)
            self._append(
                lambda files: lookup(rows, files, ["object_key"], "left_semi"),
                label,
                now,
            )
        self._finish(store, label, archive)
        return label

    def plan(self, store: LandingStore) -> str:
        """Validate the pending files, persist the load plan and return its label."""
        return self._plan(store, keep=None)[0]

    def append_rows(self, store: LandingStore, label: str, now: datetime) -> None:
        """Append the rows of a load's valid files to bronze, skipping tables already written."""
        self._append(store.records, label, now)

    def read(self, label: str | None = None) -> DataFrame:
        """Return all bronze rows, or those of one load, with their ``table_name``."""
        return union_all(
            (table.rows_of(label) if label else table.read()).selectExpr(
                f"'{feed.bronze_table}' AS table_name", "*"
            )
            for feed, table in self.tables.items()
        )

    def read_to_parse(self) -> dict[Feed, DataFrame]:
        """Read each bronze table, repartitioning small ones to parallelize payload parsing."""
        return {
            feed: repartition_if_small(table.read(), table.size_bytes())
            for feed, table in self.tables.items()
        }

    def _good_files(self, label: str) -> DataFrame:
        valid_files = self.plans.rows_of(label).filter("status = 'SUCCESS'")
        return valid_files.selectExpr("table_name", "source_path AS object_key")

    def _plan(
        self, store: LandingStore, keep: Materializer | None
    ) -> tuple[str, DataFrame]:
        label = f"load-{uuid.uuid4().hex}"
        pending_files = get_pending_files(store.listing(), self.audit.read())
        inspected_rows = store.inspect(
            pending_files.selectExpr("source_path AS object_key"), keep
        )
        file_statuses = assign_file_status(pending_files, inspected_rows)
        self.plans.replace(
            file_statuses.withColumn("started_at", time_literal(utc_now())), label
        )
        return label, inspected_rows

    def _append(
        self, read_records: Callable[[DataFrame], DataFrame], label: str, now: datetime
    ) -> None:
        valid_files = self._good_files(label)

        def append_feed(feed: Feed) -> None:
            feed_files = valid_files.filter(F.col("table_name") == feed.bronze_table)
            self.tables[feed].append(to_bronze(read_records(feed_files), now), label)

        run_in_parallel(self.spark, append_feed, FEEDS)

    def _finish(self, store: LandingStore, label: str, archive: bool) -> None:
        self.audit.append(build_audit_rows(self.plans.rows_of(label), utc_now()), label)
        if archive:
            try:
                store.archive(self._good_files(label))
            except (OSError, PySparkException):
                log.exception(
                    "archiving failed; the audit keeps those files from loading again"
                )


def bronze_pending_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the landing files waiting to be loaded, including those that previously failed."""
    listing = read_input(spark, data_dir, "landing_objects")
    return get_pending_files(listing, read_input(spark, data_dir, "load_audit"))


def bronze_file_isolation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dry-run a load and report the pending files that would fail, with errors and row counts."""
    store = LandingInventory(spark, data_dir)
    pending_files = bronze_pending_files(spark, data_dir)
    inspected_rows = store.inspect(
        pending_files.selectExpr("source_path AS object_key")
    )
    return (
        diagnose_files(pending_files, inspected_rows)
        .dropna(subset="problem")
        .select(
            "table_name",
            "source_path",
            *alias_columns(
                error_message="problem", bad_rows="bad_rows", held_back_rows="row_count"
            ),
        )
    )


def bronze_load(
    spark: SparkSession,
    data_dir: str,
    now: datetime = DEFAULT_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Load every pending file into bronze, and return the appended rows."""
    loader = BronzeLoader(spark, output_path(spark, output_dir, "warehouse"), data_dir)
    return loader.read(loader.load(LandingInventory(spark, data_dir), now))


def ingestion_audit(
    spark: SparkSession,
    data_dir: str,
    now: datetime = DEFAULT_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Load every pending file, and return the audit row of each attempt."""
    loader = BronzeLoader(spark, output_path(spark, output_dir, "warehouse"), data_dir)
    return loader.audit.rows_of(loader.load(LandingInventory(spark, data_dir), now))


def landing_archive(
    spark: SparkSession,
    data_dir: str,
    now: datetime = DEFAULT_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Load and archive every pending file, and return the resulting landing zone listing."""
    store = LandingInventory(spark, data_dir, output_dir)
    loader = BronzeLoader(spark, output_path(spark, output_dir, "warehouse"), data_dir)
    loader.load(store, now, archive=True)
    return store.objects.read().select("object_key", "size_bytes", "moved_from")


def bronze_load_restart(
    spark: SparkSession,
    data_dir: str,
    now: datetime = DEFAULT_TIME,
    output_dir: str | None = None,
) -> DataFrame:
    """Simulate a crash before the audit write, rerun the load twice and return per-table counts."""
    folder = output_path(spark, output_dir, "warehouse")
    store = LandingInventory(spark, data_dir)
    interrupted_loader = BronzeLoader(spark, folder, data_dir)
    rows_before = interrupted_loader.read()
    interrupted_loader.append_rows(store, interrupted_loader.plan(store), now)

    loader = BronzeLoader(spark, folder, data_dir)
    loader.load(store, now)
    loader.load(store, now)

    new_audit_rows = union_all(
        loader.audit.rows_of(write.label) for write in loader.audit.writes()
    )
    return count_rows_by_key(
        "table_name",
        [feed.bronze_table for feed in FEEDS],
        rows_before=rows_before,
        rows_after=loader.read(),
        files_loaded=new_audit_rows.filter("status = 'SUCCESS'"),
        files_pending=get_pending_files(store.listing(), loader.audit.read()),
    )
