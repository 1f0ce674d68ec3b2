"""The persisted warehouse: its eleven datasets and the pipeline stages that refresh them."""

from __future__ import annotations

import json
import logging
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from tellerlake.feeds import FEEDS, TRANSACTIONS, VERSIONED_FEEDS, Feed
from tellerlake.functions.values import MONEY_TOTAL_TYPE, money_total
from tellerlake.operators import checks
from tellerlake.operators.frames import literal_table, alias_columns, union_all
from tellerlake.plans.ingest.bronze import BronzeLoader
from tellerlake.plans.quality.suite import build_warehouse_checks
from tellerlake.plans.warehouse import facts, silver_tables
from tellerlake.plans.warehouse.backfill import backfill_datasets
from tellerlake.plans.warehouse.dimensions import build_dimension
from tellerlake.plans.warehouse.marts import build_marts
from tellerlake.plans.warehouse.snapshots import history_table, merge_state
from tellerlake.runs import Run, utc_now
from tellerlake.session import broadcast_threshold, run_in_parallel
from tellerlake.sources.filesystem import Folder
from tellerlake.sources.landing_store import LandingStore
from tellerlake.sources.tables import WriteRange, Table

log = logging.getLogger(__name__)

# Metadata file holding the path of the data directory that seeds the bronze tables, if any.
BASE_DATA_DIR_FILE = "continues"


@dataclass(frozen=True)
class Dataset:
    """A dataset's layer, ID column and the monetary SQL expression summed for its control total."""

    layer: str
    id_column: str
    money: str = "NULL"


DATASETS = {
    "stg_customers": Dataset("silver", "customer_id"),
    "stg_accounts": Dataset("silver", "account_id", "balance"),
    "stg_transactions": Dataset("silver", "transaction_id", "amount"),
    "customers_snapshot": Dataset("history", "customer_id"),
    "accounts_snapshot": Dataset("history", "account_id", "balance"),
    "dim_customers": Dataset("gold", "customer_id"),
    "dim_accounts": Dataset("gold", "account_id", "balance"),
    "fact_transactions": Dataset("gold", "transaction_id", "amount"),
    "customer_summary": Dataset("marts", "customer_id", "lifetime_transaction_amount"),
    "account_summary": Dataset("marts", "account_id", "total_amount"),
    "fraud_monitoring": Dataset(
        "marts", "transaction_id", "IF(fraud_flag = 'NORMAL', 0, amount)"
    ),
}


@dataclass(frozen=True)
class Outcome:
    """The outcome of a run. Its datasets are published whether or not the checks pass."""

    run: Run
    failed_checks: tuple[str, ...]

    @property
    def passed(self) -> bool:
        return not self.failed_checks


class Warehouse:
    """Manages the bronze tables, load audit, eleven datasets and check report under ``folder``.

    All state is persisted. Each stage tags its writes with the run label and writes are idempotent
    per label, so an interrupted run can be resumed from any point by rerunning it. A resumed run
    reuses its original timestamp and input. If ``data_dir`` is given, bronze and the load audit are
    seeded from the tables in that directory, which is never modified.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        data_dir: str | None = None,
        suite: Sequence[checks.Check] | None = None,
    ):
        self.spark = spark
        self.suite = suite or build_warehouse_checks()
        self.folder = Folder(spark, folder)
        if data_dir or self.folder.exists(BASE_DATA_DIR_FILE):
            saved_data_dir = self.folder.first_value(BASE_DATA_DIR_FILE, data_dir)
            data_dir = data_dir or saved_data_dir
        self.bronze = BronzeLoader(spark, folder, data_dir)
        self.tables = {name: _dataset_table(spark, folder, name) for name in DATASETS}
        self.check_report = Table(spark, f"{folder}/audit/check_report")

    def read(self, name: str) -> DataFrame:
        """Read the currently published version of a dataset."""
        return self.tables[name].read()

    def datasets(self) -> dict[str, DataFrame]:
        """Return the currently published versions of all eleven datasets, keyed by name."""
        return {name: self.read(name) for name in DATASETS}

    def last_run(self) -> Run:
        """Return the latest completed run."""
        if not (reports := self.check_report.writes()):
            raise FileNotFoundError(f"no run has finished in {self.folder.path}")
        return self.begin(Run(utc_now(), name=reports[-1].label))

    def begin(self, run: Run) -> Run:
        """Persist the run's timestamp on its first attempt and return ``run`` with that value."""
        start_time = self.folder.first_value(
            f"runs/{run.label}/time", run.time.isoformat()
        )
        return replace(run, time=datetime.fromisoformat(start_time))

    def create_views(self) -> None:
        """Register each published table as a temporary view of the same name for ``spark.sql``."""
        tables = self._tables_with_rows() | {"check_report": self.check_report}
        for name, table in tables.items():
            if (df := table.read_if_written()) is not None:
                df.createOrReplaceTempView(name)

    def refresh(
        self, run: Run, landing: LandingStore | None = None, archive: bool = False
    ) -> Outcome:
        """Refresh the warehouse. This is the entry point for initial, incremental and resumed runs.

        Pending files in ``landing`` are loaded first, and archived if ``archive`` is set. Each
        stage starts only after the previous one succeeds. Files that arrive while a run is
        interrupted are picked up by the next run.
        """
        run = self.begin(run)
        if landing is not None and not self.folder.exists(_input_metadata_path(run)):
            self.bronze.load(landing, run.time, archive)
        self.rebuild_silver(run)
        return self.publish_from_silver(run)

    def publish_from_silver(self, run: Run) -> Outcome:
        """Run the stages downstream of silver."""
        self.merge_histories(run)
        self.rebuild_dimensions(run)
        self.merge_fact(run)
        self.rebuild_marts(run)
        return self.check(run)

    def backfill(self, runs: Sequence[Run]) -> Outcome:
        """Backfill a new warehouse in one pass, with the history that ``runs`` would produce."""
        last_run = runs[-1]
        labels = {
            write.label for table in self.tables.values() for write in table.writes()
        }
        if labels - {last_run.label}:
            raise ValueError(
                "a backfill would discard the history that this warehouse holds"
            )
        self.begin(last_run)

        def publish(name: str, df: DataFrame) -> DataFrame:
            self.tables[name].replace(df, last_run.label)
            return self.read(name)

        self._replace(
            backfill_datasets(self.bronze.read_to_parse(), runs, publish), last_run
        )
        return self.check(last_run)

    def rebuild_silver(self, run: Run) -> None:
        """Update the silver tables to the bronze snapshot pinned on this stage's first attempt."""
        bronze = self.bronze.tables
        ranges_json = json.dumps({feed.name: bronze[feed].extent() for feed in FEEDS})
        pinned_ranges = json.loads(
            self.folder.first_value(_input_metadata_path(run), ranges_json)
        )

        def rebuild_table(feed: Feed) -> None:
            write_range = WriteRange(*pinned_ranges[feed.name])
            silver_tables.rebuild(
                self.tables[feed.silver], bronze[feed], feed, run, write_range
            )

        run_in_parallel(self.spark, rebuild_table, FEEDS)

    def extend_silver(self, bronze_dfs: Mapping[Feed, DataFrame], run: Run) -> None:
        """Incrementally load streamed bronze rows into the three silver tables."""

        def extend_table(feed: Feed) -> None:
            silver_tables.extend(self.tables[feed.silver], bronze_dfs[feed], feed, run)

        run_in_parallel(self.spark, extend_table, FEEDS)

    def merge_histories(self, run: Run) -> None:
        """Merge the silver state of customers and accounts into their history tables."""

        def merge_history(feed: Feed) -> None:
            merge_state(self.tables[feed.history], self.read(feed.silver), feed, run)

        run_in_parallel(self.spark, merge_history, VERSIONED_FEEDS)

    def rebuild_dimensions(self, run: Run) -> None:
        """Rebuild both dimensions from the history tables."""
        dimensions = {
            feed.dimension: build_dimension(self.read(feed.history), feed)
            for feed in VERSIONED_FEEDS
        }
        self._replace(dimensions, run)

    def merge_fact(self, run: Run) -> None:
        """Incrementally upsert silver transactions into the fact table.

        Pending upserts that are too large to broadcast would make every mart and check shuffle the
        whole fact table to merge them on read, so in that case the table is compacted once here.
        """
        fact = self.tables["fact_transactions"]
        silver = self.tables["stg_transactions"]
        facts.merge_fact(fact, silver, self.read("dim_accounts"), run)
        if fact.pending_bytes() > broadcast_threshold(self.spark):
            fact.settle()

    def rebuild_marts(self, run: Run) -> None:
        """Rebuild the three marts from the dimension and fact tables."""
        gold = [
            self.read(name)
            for name in ("dim_customers", "dim_accounts", "fact_transactions")
        ]
        self._replace(build_marts(*gold), run)

    def check(self, run: Run, violations_df: DataFrame | None = None) -> Outcome:
        """Run data quality checks on the published datasets, write the report and log the result.

        Pass ``violations_df`` to reuse a precomputed `offending_values` result.
        """
        if not self.check_report.has(run.label):
            datasets = {
                name: self.read(name)
                for name in checks.get_required_datasets(self.suite)
            }
            violations_df = (
                self.offending_values(datasets)
                if violations_df is None
                else violations_df
            )
            self.check_report.replace(
                checks.build_check_report(datasets, self.suite, violations_df),
                run.label,
            )
        failures = (
            self.check_report.rows_of(run.label)
            .filter("NOT passed")
            .take(len(self.suite))
        )
        names = sorted(
            f"{row.check_name}({row.dataset}.{row.column_name})" for row in failures
        )
        if names:
            log.warning(
                "%s failed %d of %d checks", run.label, len(names), len(self.suite)
            )
        else:
            log.info("%s passed all %d checks", run.label, len(self.suite))
        return Outcome(run, tuple(names))

    def offending_values(self, datasets: checks.Datasets) -> DataFrame:
        """Count violations in the published ``datasets``, prescreening uniqueness on large ones."""
        threshold = broadcast_threshold(self.spark)
        large_dfs = {
            n: df
            for n, df in datasets.items()
            if self.tables[n].size_bytes() > threshold
        }
        return checks.offending_values(
            datasets, checks.prescreen_unique_checks(large_dfs, self.suite)
        )

    def settle(self) -> None:
        """Compact each dataset that has multiple writes into one, as maintenance between runs."""
        run_in_parallel(self.spark, Table.settle, self.tables.values())

    def superseded_folders(self, keep: int = 0) -> list[str]:
        """List directories no reader needs when each table retains ``keep`` previous versions."""
        tables = self._tables_with_rows().values()
        return [folder for table in tables for folder in table.superseded_folders(keep)]

    def expire(self, keep: int = 0) -> dict[str, int]:
        """Delete the `superseded_folders` this process wrote and return bytes freed per table."""
        return {
            name: table.expire(keep) for name, table in self._tables_with_rows().items()
        }

    def control_totals(self) -> DataFrame:
        """Return the current row count, distinct ID count and monetary total for each dataset."""
        dataset_dfs = [
            self.read(name).selectExpr(
                f"'{name}' AS dataset",
                f"CAST({dataset.id_column} AS string) AS id",
                f"CAST({dataset.money} AS {MONEY_TOTAL_TYPE}) AS money",
                "true AS is_row",
            )
            for name, dataset in DATASETS.items()
        ]
        dataset_names_df = literal_table(self.spark, dataset=list(DATASETS))
        agg_exprs = alias_columns(
            row_count="count(is_row)",
            id_count="count(DISTINCT id)",
            money_total=money_total("money"),
        )
        return (
            union_all([*dataset_dfs, dataset_names_df])
            .groupBy("dataset")
            .agg(*agg_exprs)
        )

    def _tables_with_rows(self) -> dict[str, Table]:
        """Return all tables except the check report, which is retained for every run."""
        bronze = {
            f"bronze_{feed.name}": table for feed, table in self.bronze.tables.items()
        }
        return bronze | {"load_audit": self.bronze.audit} | self.tables

    def _replace(self, datasets: Mapping[str, DataFrame], run: Run) -> None:
        def overwrite_table(name: str) -> None:
            self.tables[name].replace(datasets[name], run.label)

        run_in_parallel(self.spark, overwrite_table, datasets)


def _dataset_table(spark: SparkSession, folder: str, name: str) -> Table:
    path = f"{folder}/{DATASETS[name].layer}/{name}"
    if name == TRANSACTIONS.silver:
        return Table(spark, path, weekly="ingestion_timestamp")
    if feed := next((feed for feed in VERSIONED_FEEDS if feed.history == name), None):
        return history_table(spark, path, feed)
    return Table(spark, path, keys=[DATASETS[name].id_column])


def _input_metadata_path(run: Run) -> str:
    return f"runs/{run.label}/bronze_writes"
