"""Bronze load tests using landing files on disk. Corrupt files and payloads are synthetic."""

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tellerlake.plans.ingest.bronze import BronzeLoader
from tellerlake.sources.landing_store import LandingFolder
from tests.building import corrupt_column_chunk, day
from tests.comparing import to_sorted_tuples

HOUR_PARTITION = "year=2025/month=04/day=02/hour=03"
TIMESTAMP = "2025-04-02T03:00:00+00:00"


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "the landing"


@pytest.fixture
def land(landing):
    """Return a landing file writer. Types are inferred, so all-null columns are not strings."""

    def write(key, *offsets, time=TIMESTAMP, payload="{}"):
        path = landing / key
        path.parent.mkdir(parents=True, exist_ok=True)
        row = {
            "ingestion_timestamp": TIMESTAMP,
            "kafka_topic": "t",
            "kafka_partition": 0,
        }
        row |= {"kafka_key": None, "kafka_timestamp": time, "payload": payload}
        table = pa.Table.from_pylist(
            [row | {"kafka_offset": offset} for offset in offsets]
        )
        pq.write_table(table, path, row_group_size=50)
        return path

    return write


@pytest.fixture
def store(spark, landing):
    return LandingFolder(spark, str(landing))


@pytest.fixture
def new_loader(spark, tmp_path):
    return lambda: BronzeLoader(spark, str(tmp_path / "warehouse"))


def list_file_names(directory):
    return sorted(path.name for path in directory.rglob("*") if path.is_file())


def test_invalid_files_fail_atomically_and_retry_while_valid_files_load_once(
    land, landing, store, new_loader
):
    land(f"raw/accounts/{HOUR_PARTITION}/good.parquet", 1, 1, 2)
    land("raw/customers/shallow.parquet", 3, time=None, payload="{bad")
    land(
        f"raw/accounts/{HOUR_PARTITION}/bad_time.parquet",
        4,
        time="2025-02-30T00:00:00+00:00",
    )
    land(f"raw/accounts/{HOUR_PARTITION}/no_bytes.parquet").write_bytes(b"")
    land(f"raw/accounts/{HOUR_PARTITION}/no_columns.parquet")
    corrupt_path = land(
        f"raw/transactions/{HOUR_PARTITION}/damaged.parquet", *range(100, 200)
    )
    corrupt_column_chunk(corrupt_path, "payload", row_group=1)
    land(f"raw/accounts/{HOUR_PARTITION}/unfinished.tmp", 5)
    land("raw/accounts_old/other.parquet", 6)

    loader = new_loader()
    first_load = loader.load(store, day(100), archive=True)
    assert to_sorted_tuples(
        loader.audit.rows_of(first_load), "file_name", "status", "rows_loaded"
    ) == [
        ("bad_time.parquet", "FAILED", 0),
        ("damaged.parquet", "FAILED", 0),
        ("good.parquet", "SUCCESS", 3),
        ("no_bytes.parquet", "FAILED", 0),
        ("no_columns.parquet", "FAILED", 0),
        ("shallow.parquet", "SUCCESS", 1),
    ]
    assert list_file_names(landing / "processed") == ["good.parquet", "shallow.parquet"]
    assert len(list_file_names(landing / "raw")) == 6

    land(f"raw/accounts/{HOUR_PARTITION}/bad_time.parquet", 4)
    loader = new_loader()
    loader.load(store, day(101))
    assert loader.audit.read().count() == 6 + 4
    assert to_sorted_tuples(
        loader.read(), "kafka_offset", "table_name", "payload", "loaded_at"
    ) == [
        (1, "BRONZE_ACCOUNTS_RAW", "{}", day(100)),
        (1, "BRONZE_ACCOUNTS_RAW", "{}", day(100)),
        (2, "BRONZE_ACCOUNTS_RAW", "{}", day(100)),
        (3, "BRONZE_CUSTOMERS_RAW", None, day(100)),
        (4, "BRONZE_ACCOUNTS_RAW", "{}", day(101)),
    ]


def test_load_interrupted_before_audit_is_recovered_first(land, store, new_loader):
    land("raw/accounts/before.parquet", 1)
    interrupted_loader = new_loader()
    interrupted_loader.append_rows(store, interrupted_loader.plan(store), day(100))

    land("raw/accounts/after.parquet", 2)
    loader = new_loader()
    loader.load(store, day(101))
    assert to_sorted_tuples(loader.read(), "kafka_offset", "loaded_at") == [
        (1, day(100)),
        (2, day(101)),
    ]
    assert to_sorted_tuples(loader.audit.read(), "status") == [("SUCCESS",)] * 2


def test_archive_conflict_does_not_fail_or_repeat_load(land, store, new_loader):
    raw_path = land("raw/accounts/taken.parquet", 1)
    archived_path = land("processed/accounts/taken.parquet", 2, 3)
    loader = new_loader()
    loader.load(store, day(100), archive=True)
    loader.load(store, day(101), archive=True)
    assert to_sorted_tuples(loader.audit.read(), "status", "rows_loaded") == [
        ("SUCCESS", 1)
    ]
    assert [pq.read_metadata(path).num_rows for path in (raw_path, archived_path)] == [
        1,
        2,
    ]
