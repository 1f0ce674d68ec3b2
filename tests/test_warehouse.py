"""Tests for the persisted warehouse: resuming runs and incremental parsing."""

from pathlib import Path

import pytest

from tellerlake import definitions
from tellerlake.feeds import TRANSACTIONS
from tellerlake.operators import checks
from tellerlake.plans.quality.constraints import dq_source_constraints
from tellerlake.plans.quality.intervals import dq_history_integrity
from tellerlake.plans.quality.reports import dq_report, dq_unique
from tellerlake.plans.quality.tracking import CHECK_KEY, dq_violation_tracking
from tellerlake.plans.reporting.dashboards import dashboard_customer_kpis
from tellerlake.plans.warehouse import silver_tables
from tellerlake.plans.warehouse.dimensions import dim_customers
from tellerlake.plans.warehouse.snapshots import customers_snapshot
from tellerlake.plans.warehouse.store import DATASETS, Warehouse
from tellerlake.runs import DEFAULT_RUNS, Run
from tellerlake.sources.filesystem import Folder
from tellerlake.sources.landing_store import LandingFolder
from tellerlake.sources.schemas import BRONZE_SCHEMA, LANDED_MESSAGE_SCHEMA
from tellerlake.sources.tables import Table
from tests.building import (
    account,
    bronze_row,
    corrupt_column_chunk,
    day,
    create_df,
    payload,
    transaction,
    write_file,
)
from tests.comparing import (
    assert_same,
    count_finished_writes,
    run_sql,
    to_sorted_tuples,
)

FIRST, SECOND, _ = DEFAULT_RUNS


class SimulatedCrash(Exception):
    pass


@pytest.fixture(scope="module")
def folder(spark, odd_dir, tmp_path_factory):
    """Return the path of a warehouse whose second run completed after crashing in four stages.

    Each crash occurs after a table's data is written but before the write is committed.
    """
    path = str(tmp_path_factory.mktemp("warehouse"))
    Warehouse(spark, path, odd_dir).refresh(FIRST)
    tables_to_fail = [
        "stg_accounts",
        "accounts_snapshot",
        "fact_transactions",
        "fraud_monitoring",
    ]
    original_write = Folder.write

    def publish_or_crash(table_folder, *args):
        if tables_to_fail and table_folder.path.endswith(tables_to_fail[0]):
            raise SimulatedCrash(tables_to_fail.pop(0))
        original_write(table_folder, *args)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Folder, "write", publish_or_crash)
        while tables_to_fail:
            with pytest.raises(SimulatedCrash):
                Warehouse(spark, path, odd_dir).refresh(SECOND)
    Warehouse(spark, path, odd_dir).refresh(SECOND)
    return path


def test_rerun_writes_nothing_and_reports_same_failures(spark, odd_dir, folder):
    warehouse = Warehouse(spark, folder, odd_dir)
    files_before = set(Path(folder).rglob("*"))
    result = warehouse.refresh(SECOND)
    assert not result.passed
    assert "accepted_values(fraud_monitoring.fraud_flag)" in result.failed_checks
    assert set(Path(folder).rglob("*")) == files_before
    write_counts = {
        name: count_finished_writes(table) for name, table in warehouse.tables.items()
    }
    assert write_counts == dict.fromkeys(DATASETS, 2)


def test_dq_unique_lists_violations_from_existing_warehouse(spark, empty_dir, folder):
    report_df = (
        Warehouse(spark, folder).check_report.read().filter("check_name = 'unique'")
    )
    failure_count = sum(count for (count,) in to_sorted_tuples(report_df, "failures"))
    assert (
        dq_unique(spark, empty_dir, warehouse_dir=folder).count() == failure_count > 0
    )


def test_reports_read_existing_warehouse_without_modifying_it(spark, empty_dir, folder):
    warehouse = Warehouse(spark, folder)
    files_before = set(Path(folder).rglob("*"))
    assert_same(
        dq_report(spark, empty_dir, warehouse_dir=folder), warehouse.check_report.read()
    )
    monthly_counts = to_sorted_tuples(
        dashboard_customer_kpis(spark, empty_dir, folder), "customers"
    )
    assert (
        sum(count for (count,) in monthly_counts)
        == warehouse.read("customer_summary").count()
        > 0
    )
    assert not dq_source_constraints(spark, empty_dir, folder).isEmpty()
    assert not dq_history_integrity(spark, empty_dir, folder).isEmpty()
    assert set(Path(folder).rglob("*")) == files_before


def test_violation_tracking_checks_each_dataset_once(
    spark, odd_dir, tmp_path, monkeypatch
):
    checked_datasets = []
    original_votes = checks._votes

    def record_call(dataset, suite):
        checked_datasets.append(dataset)
        return original_votes(dataset, suite)

    monkeypatch.setattr(checks, "_votes", record_call)
    metrics_df = dq_violation_tracking(spark, odd_dir, [FIRST], str(tmp_path))
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    assert checked_datasets == checks.get_required_datasets(warehouse.suite)
    report_df = warehouse.check_report.read()
    assert to_sorted_tuples(metrics_df, *CHECK_KEY, "failures") == to_sorted_tuples(
        report_df, *CHECK_KEY, "failures"
    )


def test_backfill_raises_if_history_exists(spark, odd_dir, folder):
    with pytest.raises(ValueError, match="history"):
        Warehouse(spark, folder, odd_dir).backfill(DEFAULT_RUNS)


def test_snapshot_resumes_from_stored_history_and_skips_merged_runs(
    spark, odd_dir, tmp_path
):
    customers_snapshot(spark, odd_dir, [FIRST, SECOND], str(tmp_path))
    history_df = customers_snapshot(spark, odd_dir, DEFAULT_RUNS, str(tmp_path))
    assert_same(history_df, run_sql(odd_dir, definitions.sql("customers_snapshot")))
    assert count_finished_writes(
        Table(spark, str(tmp_path / "customers_snapshot"))
    ) == len(DEFAULT_RUNS)


def test_dimension_reads_stored_history_without_modifying_it(spark, odd_dir, tmp_path):
    version_count = customers_snapshot(spark, odd_dir, [FIRST], str(tmp_path)).count()
    assert (
        dim_customers(spark, odd_dir, output_dir=str(tmp_path)).count() == version_count
    )
    assert (
        count_finished_writes(Table(spark, str(tmp_path / "customers_snapshot"))) == 1
    )


def test_silver_reflects_bronze_rewrites_and_backdated_loads(spark, tmp_path):
    bronze = Table(spark, str(tmp_path / "bronze"))
    silver = Table(spark, str(tmp_path / "silver"))

    def make_bronze_df(*txn_ids):
        return create_df(
            spark,
            BRONZE_SCHEMA,
            [bronze_row(payload(transaction(txn_id))) for txn_id in txn_ids],
        )

    def rebuild_and_get_ids(run_day):
        silver_tables.rebuild(silver, bronze, TRANSACTIONS, Run(day(run_day)))
        return [
            txn_id for (txn_id,) in to_sorted_tuples(silver.read(), "transaction_id")
        ]

    bronze.append(make_bronze_df("a", "a"), "first")
    assert rebuild_and_get_ids(1) == ["a", "a"]
    bronze.replace(make_bronze_df("a"), "compacted")
    bronze.append(make_bronze_df("b"), "backdated")
    assert rebuild_and_get_ids(2) == ["a", "b"]
    bronze.replace(make_bronze_df("corrected", "b"), "of_equal_size")
    assert rebuild_and_get_ids(3) == ["b", "corrected"]
    bronze.append(make_bronze_df("d"), "backdated_too")
    assert rebuild_and_get_ids(4) == ["b", "corrected", "d"]


def test_resumed_run_uses_original_input_and_later_runs_write_incrementally(
    spark, tmp_path
):
    def write_landing_files(txn_id, account_id):
        txn = transaction(txn_id, account_id=account_id)
        rows = {"accounts": account(account_id), "transactions": txn}
        for table, row in rows.items():
            message = bronze_row(payload(row), ingestion_timestamp=day(0).isoformat())
            write_file(
                tmp_path / f"landing/raw/{table}/{txn_id}.parquet",
                LANDED_MESSAGE_SCHEMA,
                [message],
            )

    def count_written_rows(run):
        table_names = ("stg_transactions", "accounts_snapshot", "fact_transactions")
        return [
            warehouse.tables[name].rows_of(run.label).count() for name in table_names
        ]

    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    landing = LandingFolder(spark, str(tmp_path / "landing"))
    interrupted_run, next_run, empty_run = (Run(day(run_day)) for run_day in (1, 2, 3))
    write_landing_files("before", 1)
    warehouse.bronze.load(landing, interrupted_run.time)
    warehouse.rebuild_silver(interrupted_run)
    warehouse.merge_histories(interrupted_run)

    write_landing_files("meanwhile", 2)
    for run, expected_count in {interrupted_run: 1, next_run: 1, empty_run: 0}.items():
        warehouse.refresh(run, landing)
        assert count_written_rows(run) == [expected_count] * 3
    matched_df = warehouse.read("fact_transactions").filter("account_sk IS NOT NULL")
    assert to_sorted_tuples(matched_df, "transaction_id") == [
        ("before",),
        ("meanwhile",),
    ]


@pytest.mark.parametrize(
    "limit, modes", [("1k", ["replace"]), ("10MB", ["replace", "upsert"])]
)
def test_increment_above_broadcast_threshold_is_merged_on_write(
    spark, tmp_path, limit, modes
):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    warehouse = Warehouse(session, str(tmp_path))
    columns = (
        "account_sk string, customer_id bigint, account_type string, currency string"
    )
    accounts_df = create_df(
        session, f"account_id bigint, is_current boolean, {columns}", [(1, True)]
    )
    warehouse.tables["dim_accounts"].replace(accounts_df, "given")
    for run_day, txn_ids in enumerate(["ab", "bc"], 1):
        events = [payload(transaction(txn_id, amount=run_day)) for txn_id in txn_ids]
        rows = [bronze_row(event, ingestion_timestamp=day(run_day)) for event in events]
        run = Run(day(run_day))
        silver = warehouse.tables["stg_transactions"]
        silver_tables.extend(
            silver, create_df(session, BRONZE_SCHEMA, rows), TRANSACTIONS, run
        )
        warehouse.merge_fact(run)
    warehouse.merge_fact(run)
    fact = warehouse.tables["fact_transactions"]
    assert [write.mode for write in fact.writes()] == modes
    assert to_sorted_tuples(fact.read(), "transaction_id", "amount") == [
        ("a", 1),
        ("b", 2),
        ("c", 2),
    ]


def test_silver_does_not_reread_payloads_of_processed_files(spark, tmp_path):
    old_file = write_file(
        tmp_path / "old.parquet", BRONZE_SCHEMA, [bronze_row(payload(transaction("a")))]
    )
    bronze = Table(spark, str(tmp_path / "bronze"), BRONZE_SCHEMA, seed=str(old_file))
    silver = Table(spark, str(tmp_path / "silver"))
    silver_tables.rebuild(silver, bronze, TRANSACTIONS, Run(day(1)))

    corrupt_column_chunk(old_file, "payload")
    new_row = bronze_row(payload(transaction("b")), loaded_at=day(2))
    bronze.append(create_df(spark, BRONZE_SCHEMA, [new_row]), "second")
    silver_tables.rebuild(silver, bronze, TRANSACTIONS, Run(day(3)))
    assert to_sorted_tuples(silver.read(), "transaction_id") == [("a",), ("b",)]
