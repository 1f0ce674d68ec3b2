"""Tests for streaming jobs, restarted from persisted state for each micro-batch."""

import os
from datetime import timedelta
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from tellerlake.feeds import ACCOUNTS, CUSTOMERS
from tellerlake.sources.inputs import warehouse_table
from tellerlake.sources.replay import read_file_stream, replay
from tellerlake.sources.schemas import (
    BROKER_MESSAGE_SCHEMA,
    BRONZE_SCHEMA,
    INPUT_SCHEMAS,
    LANDING_FILE_SCHEMA,
)
from tellerlake.streaming.account_state import AccountState
from tellerlake.streaming.activity import AccountSessions, HourlyActivity
from tellerlake.streaming.dedupe import start_deduplication
from tellerlake.streaming.fraud_alerts import FraudAlerts
from tellerlake.streaming.landing import LandingConsumer, stream_landing
from tellerlake.streaming.net_flows import NetFlows
from tellerlake.streaming.posting_match import PostingMatcher
from tellerlake.streaming.warehouse import (
    BRONZE_UNION_SCHEMA,
    WarehouseStream,
    stream_warehouse_refresh,
)
from tests.building import (
    account,
    arrow_table,
    bronze_row,
    day,
    create_df,
    payload,
    transaction,
    write_file,
)
from tests.comparing import count_finished_writes, to_sorted_tuples

TRANSACTION_SCHEMA = INPUT_SCHEMAS["src_transactions"]
MATCH_INPUT_SCHEMA = (
    "transaction_id string, source_lsn int, account_id int, committed_at timestamp_ntz"
)


def crash(*arguments):
    raise OSError("a made-up outage")


def minute(offset):
    return day(0) + timedelta(minutes=offset)


@pytest.fixture
def arrive(spark, tmp_path):
    """Provide a function that adds a file to the input directory and returns a stream over it."""

    def add_input_file(schema, rows):
        input_dir = tmp_path / "inbox"
        write_file(
            input_dir / f"{len(list(input_dir.glob('*')))}.parquet", schema, rows
        )
        return read_file_stream(spark, str(input_dir), schema)

    return add_input_file


@pytest.fixture
def feed(spark, tmp_path, arrive):
    """Provide a function that runs one micro-batch through a new job instance.

    If ``replayed`` is set, the job first crashes before committing, so the batch is reprocessed.
    """

    def run_batch(job_class, schema, rows, replayed=False):
        stream = arrive(schema, rows)
        job_dir = str(tmp_path / "job")
        if replayed:
            with pytest.raises(StreamingQueryException, match="made-up outage"):
                job_class(spark, job_dir).drain(stream, after_batch=crash)
        job = job_class(spark, job_dir)
        job.drain(stream)
        return job

    return run_batch


def test_stale_account_event_does_not_overwrite_newer_state(feed):
    def make_event(account_id, updated_day):
        return bronze_row(payload(account(account_id, updated_at=day(updated_day))))

    feed(AccountState, BRONZE_SCHEMA, [make_event(1, 5), make_event(2, 5)])
    job = feed(
        AccountState,
        BRONZE_SCHEMA,
        [make_event(1, 4), make_event(2, 6), make_event(3, -900)],
        replayed=True,
    )
    assert to_sorted_tuples(job.read(), "account_id", "updated_at") == [
        (1, day(5)),
        (2, day(6)),
        (3, day(-900)),
    ]


def test_late_transaction_updates_only_its_hourly_window(feed):
    def make_transactions(*minutes):
        return [transaction(transaction_date=minute(offset)) for offset in minutes]

    feed(HourlyActivity, TRANSACTION_SCHEMA, make_transactions(0, 9_000), replayed=True)
    job = feed(HourlyActivity, TRANSACTION_SCHEMA, make_transactions(59))
    assert to_sorted_tuples(job.hours.rows_of("batch-1")) == [(1, minute(0), 2, 20)]
    assert to_sorted_tuples(job.hours.read()) == [
        (1, minute(0), 2, 20),
        (1, minute(9_000), 1, 10),
    ]


def test_late_transactions_merge_sessions_and_extend_them_backwards(feed):
    def make_transactions(*minutes):
        return [transaction(transaction_date=minute(offset)) for offset in minutes]

    feed(AccountSessions, TRANSACTION_SCHEMA, make_transactions(0, 60, 200, 400))
    job = feed(
        AccountSessions,
        TRANSACTION_SCHEMA,
        make_transactions(30, 170, 431),
        replayed=True,
    )
    assert to_sorted_tuples(
        job.read(), "first_transaction", "last_transaction", "transactions"
    ) == [
        (minute(0), minute(60), 3),
        (minute(170), minute(200), 2),
        (minute(400), minute(400), 1),
        (minute(431), minute(431), 1),
    ]


def test_frequency_alerts_are_raised_at_threshold_and_retracted_below_it(feed):
    def make_event(index, lsn=1, **fields):
        return bronze_row(payload(transaction(f"t{index}", **fields), lsn=lsn))

    assert (
        feed(FraudAlerts, BRONZE_SCHEMA, [make_event(n) for n in range(9)])
        .alerts.read()
        .isEmpty()
    )
    job = feed(FraudAlerts, BRONZE_SCHEMA, [make_event(9, amount=10_000)])
    assert to_sorted_tuples(job.alerts.read(), "fraud_flag") == [
        ("HIGH_FREQUENCY",)
    ] * 9 + [("HIGH_VALUE",)]
    job = feed(
        FraudAlerts,
        BRONZE_SCHEMA,
        [make_event(0, lsn=2, transaction_date=None)],
        replayed=True,
    )
    assert to_sorted_tuples(
        job.alerts.read(), "transaction_id", "transactions_per_hour"
    ) == [("t9", 9)]


def test_net_flows_are_retracted_once_after_crash_between_table_writes(
    feed, arrive, monkeypatch
):
    transfer = transaction(
        "moved", transaction_type="TRANSFER", related_account_id=2, amount=3
    )
    job = feed(
        NetFlows,
        BRONZE_SCHEMA,
        [bronze_row(payload(t, lsn=1)) for t in (transaction(), transfer)],
    )
    assert to_sorted_tuples(job.read()) == [(1, 2, 10, 3, 7), (2, 1, 3, 0, 3)]

    changes = [
        payload(None, "d", {"transaction_id": "moved"}, lsn=2),
        payload(transaction(amount=Decimal("10.50")), lsn=2),
    ]
    monkeypatch.setattr(job.totals, "upsert", crash)
    with pytest.raises(StreamingQueryException, match="made-up outage"):
        job.drain(arrive(BRONZE_SCHEMA, map(bronze_row, changes)))
    job = feed(
        NetFlows, BRONZE_SCHEMA, [bronze_row(payload(transfer, lsn=1), offset=9)]
    )
    assert to_sorted_tuples(job.read()) == [
        (1, 1, Decimal("10.50"), 0, Decimal("10.50"))
    ]


def test_posting_is_matched_regardless_of_arrival_order(feed):
    def make_event(transaction_id, lsn, seconds):
        return transaction_id, lsn, 1, day(0) + timedelta(seconds=seconds)

    feed(
        PostingMatcher,
        MATCH_INPUT_SCHEMA,
        [make_event("early", None, 59.5), make_event(None, 1, 300)],
    )
    late_postings = [make_event("late", None, 299), make_event("alone", None, 301.001)]
    updates = [
        make_event(None, 2, 60.5),
        make_event(None, 2, 59),
        make_event(None, 3, 60),
        make_event(None, 4, 60.501),
    ]
    job = feed(
        PostingMatcher, MATCH_INPUT_SCHEMA, late_postings + updates, replayed=True
    )
    assert to_sorted_tuples(
        job.matches.read(), "transaction_id", "balance_updates", "matched"
    ) == [
        ("alone", 0, False),
        ("early", 2, True),
        ("late", 1, True),
    ]


def test_replayed_batch_writes_each_warehouse_table_once(feed):
    rows = [
        bronze_row(payload(account()), table_name="accounts"),
        bronze_row(payload(transaction()), table_name="transactions"),
    ]
    warehouse = feed(
        WarehouseStream, BRONZE_UNION_SCHEMA, rows, replayed=True
    ).warehouse
    assert {count_finished_writes(table) for table in warehouse.tables.values()} == {1}
    assert to_sorted_tuples(
        warehouse.read("account_summary"), "account_id", "total_amount"
    ) == [(1, 10)]


@pytest.mark.parametrize(
    "job_class", [FraudAlerts, NetFlows, PostingMatcher, AccountSessions]
)
def test_batch_does_not_read_unrelated_state_partitions(feed, tmp_path, job_class):
    def make_batch(day_offset):
        row = transaction(
            f"t{day_offset}", transaction_date=day(day_offset), amount=10_000
        )
        if job_class is PostingMatcher:
            return MATCH_INPUT_SCHEMA, [(f"t{day_offset}", None, 1, day(day_offset))]
        if job_class is AccountSessions:
            return TRANSACTION_SCHEMA, [row]
        return BRONZE_SCHEMA, [
            bronze_row(payload(row, lsn=1), ingestion_timestamp=day(day_offset))
        ]

    feed(job_class, *make_batch(0))
    feed(job_class, *make_batch(100))
    old_files = list(tmp_path.glob("job/*/*.batch-0/week=*/*.parquet"))
    assert old_files
    for file in old_files:
        file.write_bytes(b"made unreadable for the test")
    feed(job_class, *make_batch(100.01))


@pytest.mark.parametrize("remember", [None, timedelta(days=7)])
def test_deduplicates_across_restarts(spark, tmp_path, arrive, remember):
    for offsets in ([1, 1, 2], [2, 3]):
        stream = arrive(
            BROKER_MESSAGE_SCHEMA,
            [("topic", 0, offset, None, b"") for offset in offsets],
        )
        start_deduplication(
            stream, str(tmp_path / "job"), remember=remember
        ).awaitTermination()
    deduplicated_df = spark.read.parquet(str(tmp_path / "job" / "messages"))
    assert to_sorted_tuples(deduplicated_df, "kafka_offset", "kafka_value") == [
        (1, b""),
        (2, b""),
        (3, b""),
    ]


def test_file_with_old_modification_time_is_still_read(spark, tmp_path, arrive):
    start_deduplication(
        arrive(BROKER_MESSAGE_SCHEMA, [("topic", 0, 1)]), str(tmp_path)
    ).awaitTermination()
    stream = arrive(BROKER_MESSAGE_SCHEMA, [("topic", 0, 2)])
    os.utime(tmp_path / "inbox" / "1.parquet", (1, 1))
    start_deduplication(stream, str(tmp_path)).awaitTermination()
    assert to_sorted_tuples(
        spark.read.parquet(str(tmp_path / "messages")), "kafka_offset"
    ) == [(1,), (2,)]


def test_partially_moved_batch_lands_exactly_once(spark, tmp_path, arrive):
    landing_dir = tmp_path / "landing"
    stream = arrive(
        BROKER_MESSAGE_SCHEMA, [(ACCOUNTS.topic, 0, 1), (CUSTOMERS.topic, 0, 2)]
    )
    blocking_file = write_file(
        landing_dir / "raw" / "customers", BROKER_MESSAGE_SCHEMA, []
    )
    with pytest.raises(StreamingQueryException, match="1 files could not be moved"):
        LandingConsumer(spark, str(landing_dir), lambda: minute(65)).drain(stream)
    blocking_file.unlink()
    LandingConsumer(spark, str(landing_dir), lambda: day(1)).drain(stream)
    LandingConsumer(spark, str(landing_dir), lambda: day(2)).drain(
        arrive(BROKER_MESSAGE_SCHEMA, [])
    )

    files = sorted(landing_dir.glob("raw/**/*.parquet"))
    assert [str(file.parent.relative_to(landing_dir)) for file in files] == [
        f"raw/{table}/year=2025/month=01/day=01/hour=01"
        for table in ("accounts", "customers")
    ]
    for file in map(pq.ParquetFile, files):
        assert (
            file.schema_arrow.types == arrow_table(LANDING_FILE_SCHEMA, []).schema.types
        )
        assert file.metadata.num_rows == 1
        assert file.metadata.row_group(0).column(0).compression == "SNAPPY"


def test_query_with_trigger_interval_stays_active(spark, tmp_path, arrive):
    consumer = LandingConsumer(spark, str(tmp_path / "landing"))
    query = consumer.start(
        arrive(BROKER_MESSAGE_SCHEMA, []), interval=timedelta(milliseconds=100)
    )
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()


def test_batch_size_determines_landing_file_count(spark, tmp_path):
    messages = [(ACCOUNTS.topic, 0, offset) for offset in range(40)]
    write_file(tmp_path / "broker_messages.parquet", BROKER_MESSAGE_SCHEMA, messages)
    landed_df = stream_landing(
        spark, str(tmp_path), batch_rows=10, interval=timedelta(seconds=0.1)
    )
    assert (landed_df.count(), len(landed_df.inputFiles())) == (40, 4)


@pytest.mark.parametrize("files", [1, 6])
def test_replay_delivers_each_row_once_across_batches(spark, tmp_path, files):
    for partition in range(files):
        path = tmp_path / "broker_messages.parquet" / f"{partition}.parquet"
        write_file(
            path,
            BROKER_MESSAGE_SCHEMA,
            [("topic", partition, offset) for offset in range(30)],
        )
    batches = []
    stream = replay(
        spark, str(tmp_path), "broker_messages", str(tmp_path / "job"), batches=3
    )
    writer = stream.writeStream.foreachBatch(
        lambda batch_df, _: batches.append(to_sorted_tuples(batch_df))
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=f"{tmp_path}/c"
    ).awaitTermination()
    delivered_rows = [row for batch in batches for row in batch]
    assert len(batches) == 3
    assert len(delivered_rows) == len(set(delivered_rows)) == 30 * files


def test_replay_reads_warehouse_table_in_place_and_skips_failed_writes(spark, tmp_path):
    table = warehouse_table(spark, str(tmp_path), "bronze_accounts", None)
    for offset in range(4):
        table.append(
            create_df(spark, BRONZE_SCHEMA, [bronze_row("{}", offset)]),
            f"load-{offset}",
        )
    write_file(
        Path(table.folder.path, "0000000005.append.failed/part.parquet"),
        BRONZE_SCHEMA,
        [{}],
    )
    stream = replay(spark, str(tmp_path), "bronze_accounts", str(tmp_path / "job"))
    rows = []
    writer = stream.writeStream.foreachBatch(
        lambda batch_df, _: rows.extend(batch_df.collect())
    )
    writer.trigger(availableNow=True).start(
        checkpointLocation=f"{tmp_path}/c"
    ).awaitTermination()
    assert sorted(row.kafka_offset for row in rows) == [0, 1, 2, 3]
    assert not list(tmp_path.glob("job/**/*.parquet"))
