"""Tests for the stored output of compaction, purges, quarantine replay and erasure."""

from collections import Counter
from hashlib import md5
from pathlib import Path, PurePosixPath

import pyarrow.parquet as pq
import pytest

from tellerlake.feeds import CUSTOMERS, FEEDS, TRANSACTIONS
from tellerlake.plans.ingest.upkeep import compact, deleted_customer_purge, purge
from tellerlake.plans.warehouse.erasure import erase_deleted_customers
from tellerlake.plans.warehouse.quarantine import (
    cdc_quarantine_replay,
    quarantine_table,
    replay_quarantine,
)
from tellerlake.plans.warehouse.store import DATASETS, Warehouse
from tellerlake.runs import Run
from tellerlake.session import shared_folder
from tellerlake.sources.schemas import BRONZE_SCHEMA
from tellerlake.sources.tables import Table
from tests.building import (
    account,
    arrow_table,
    bronze_row,
    day,
    create_df,
    payload,
    transaction,
    write_data_folder,
)
from tests.comparing import assert_same, to_sorted_tuples


def test_compaction_splits_only_large_partitions_into_multiple_files(spark, tmp_path):
    rows = [bronze_row("{}", n, ingestion_timestamp=day(n >= 10)) for n in range(2_000)]
    bronze_df = create_df(spark, BRONZE_SCHEMA, rows + rows[:500])

    def compact_and_count_files(target_file_bytes):
        compacted_df = compact(
            bronze_df, 10_000, "compacted", target_file_bytes, str(tmp_path)
        )
        assert compacted_df.count() == len(rows)
        return Counter(
            PurePosixPath(file).parent.name for file in compacted_df.inputFiles()
        )

    small_partition = "ingestion_date=2025-01-01"
    large_partition = "ingestion_date=2025-01-02"
    assert compact_and_count_files(10_000) == {small_partition: 1, large_partition: 1}
    assert compact_and_count_files(2_500) == {small_partition: 1, large_partition: 4}


@pytest.mark.parametrize("target_file_bytes", [10_000, 5_000])
def test_compaction_writes_at_most_one_file_per_task(
    spark, tmp_path, target_file_bytes
):
    timestamps = [None, *map(day, range(11))]
    rows = [
        bronze_row("{}", n, ingestion_timestamp=timestamps[n % 12]) for n in range(120)
    ]
    compacted_df = compact(
        create_df(spark, BRONZE_SCHEMA, rows),
        10_000,
        "all",
        target_file_bytes,
        str(tmp_path),
    )
    task_ids = [
        PurePosixPath(file).name.split("-")[1] for file in compacted_df.inputFiles()
    ]
    assert len(set(task_ids)) == len(task_ids) == len(timestamps)
    assert to_sorted_tuples(compacted_df, "kafka_offset") == [(n,) for n in range(120)]


def test_purge_leaves_other_rows_unchanged(spark, tmp_path):
    retained_rows = {
        "bronze_customers": [bronze_row(payload({"customer_id": 2}), 0, CUSTOMERS)],
        "bronze_accounts": [
            bronze_row(payload(account(20, customer_id=2))),
            bronze_row(None, 1),
        ],
        "bronze_transactions": [
            bronze_row(
                payload(transaction(account_id=20, related_account_id=10)),
                0,
                TRANSACTIONS,
            )
        ],
    }
    purged_rows = {
        "bronze_customers": [
            bronze_row(payload(None, "d", {"customer_id": 1}), 5, CUSTOMERS)
        ],
        "bronze_accounts": [
            bronze_row(payload(account(10, customer_id=1)), 5),
            bronze_row(None, 6, kafka_key='{"account_id":10}'),
        ],
        "bronze_transactions": [
            bronze_row(payload(transaction("gone", account_id=10)), 5, TRANSACTIONS)
        ],
    }
    tables = {name: retained_rows[name] + purged_rows[name] for name in retained_rows}
    shared_dir = Path(shared_folder(spark))
    files_before = set(shared_dir.rglob("*.parquet"))
    deleted_customer_purge(
        spark, write_data_folder(tmp_path / "data", **tables), str(tmp_path)
    )
    for name in (f"bronze_{feed.name}" for feed in FEEDS):
        assert_same(
            Table(spark, str(tmp_path / name)).read(),
            arrow_table(BRONZE_SCHEMA, retained_rows[name]),
        )
    intermediate_files = set(shared_dir.rglob("*.parquet")) - files_before
    assert {
        name for file in intermediate_files for name in pq.read_schema(file).names
    } == {"row_id"}


def test_purged_table_is_smaller_than_its_uncompressed_ids(spark, tmp_path):
    ids = [md5(str(n).encode()).hexdigest() for n in range(5_000)]
    bronze_df = create_df(
        spark,
        BRONZE_SCHEMA,
        [bronze_row(payload(transaction(txn_id))) for txn_id in ids],
    )
    target = Table(spark, str(tmp_path))
    deleted_ids_df = create_df(spark, "row_id string", [(ids[0],)])
    purge(target, bronze_df.coalesce(1), TRANSACTIONS, deleted_ids_df, "purged")
    assert target.read().count() == len(ids) - 1
    assert target.size_bytes() < sum(map(len, ids))


def test_quarantine_replay_recovers_wrapped_and_keyless_events_once(spark, tmp_path):
    # The payloads are intentionally malformed.
    wrapped_payload = (
        f'{{"schema": null, "payload": {payload(account(2, balance=7.5), lsn=4)}}}'
    )
    accounts = [
        bronze_row(payload(account(1), lsn=1), 0),
        *[bronze_row(wrapped_payload, 1)] * 2,
        bronze_row(
            payload(account("junk", balance=9), "c", lsn=5),
            2,
            kafka_key='{"account_id":1}',
        ),
        bronze_row(payload(account(None)), 3, kafka_key='{"ACCOUNT_ID":3}'),
        bronze_row('{"payload": {"after": {}}}', 4, kafka_key='{"account_id":4}'),
        bronze_row(wrapped_payload[:-1], 5),
        bronze_row(
            payload(None, "d", {"account_id": 1}), 6, kafka_key='{"account_id":1}'
        ),
    ]
    keyless_row = bronze_row(
        '{"after": {"amount": 1e3}}', 7, kafka_key='{"transaction_id":"t"}'
    )
    tables = {"bronze_accounts": accounts, "bronze_transactions": [keyless_row]}
    data_dir = write_data_folder(tmp_path / "data", **tables)
    recovered_df = cdc_quarantine_replay(spark, data_dir, output_dir=str(tmp_path))
    assert to_sorted_tuples(recovered_df.drop("kafka_partition", "source_file")) == [
        ("accounts", "rekeyed", 2, "1", "c", 5, 9, False),
        *[("accounts", "unwrapped", 1, "2", "u", 4, 7.5, True)] * 2,
        ("transactions", "rekeyed", 7, "t", None, None, 1000, True),
    ]

    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    assert replay_quarantine(warehouse, day(200)).isEmpty()
    assert to_sorted_tuples(
        warehouse.read("stg_accounts"), "account_id", "balance"
    ) == [(1, 9), (2, 7.5)]
    assert warehouse.bronze.read().count() == len(accounts) + 1
    unrecovered_rows = [(row["kafka_offset"], row["payload"]) for row in accounts[4:]]
    assert (
        to_sorted_tuples(quarantine_table(warehouse).read(), "kafka_offset", "payload")
        == unrecovered_rows
    )


def test_interrupted_erasure_resumes_and_removes_all_deleted_customer_data(
    spark, tmp_path, monkeypatch
):
    customers = [{"customer_id": 1, "email": "gone@example.org"}, {"customer_id": 2}]
    events = {
        "bronze_customers": [
            *map(payload, customers),
            payload(None, "d", {"customer_id": 1}),
        ],
        "bronze_accounts": map(
            payload, [account(10, currency="gone"), account(20, customer_id=2)]
        ),
        "bronze_transactions": [
            payload(transaction("erased", account_id=10, transaction_type="gone")),
            payload(transaction("kept", account_id=20, related_account_id=10)),
        ],
    }
    tables = {name: map(bronze_row, payloads) for name, payloads in events.items()}
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"))
    warehouse.bronze.adopt(write_data_folder(tmp_path / "data", **tables))
    warehouse.refresh(Run(day(1)))
    with monkeypatch.context() as patch, pytest.raises(TypeError):
        patch.setattr(warehouse, "rebuild_marts", None)
        erase_deleted_customers(warehouse)

    counts = {
        name: tuple(metrics)
        for name, *metrics in to_sorted_tuples(erase_deleted_customers(warehouse))
    }
    assert counts == dict.fromkeys(DATASETS, (1, 0)) | {"fact_transactions": (1, 1)}
    for file in (tmp_path / "warehouse").rglob("*.parquet"):
        assert "gone" not in str(pq.ParquetFile(file).read().to_pylist()), file
    rerun_df = erase_deleted_customers(warehouse)
    assert set(to_sorted_tuples(rerun_df, "removed_rows", "cleared_rows")) == {(0, 0)}
