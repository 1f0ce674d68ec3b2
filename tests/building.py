"""Builders for small test inputs. All customers, accounts and payloads are synthetic."""

from __future__ import annotations

import json
from collections.abc import Iterable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tellerlake.feeds import ACCOUNTS, Feed
from tellerlake.sources.schemas import BRONZE_SCHEMA, INPUT_SCHEMAS

START = datetime(2025, 1, 1)

_ARROW_TYPES = {
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "string": pa.string(),
    "binary": pa.binary(),
    "decimal(18,2)": pa.decimal128(18, 2),
    "timestamp_ntz": pa.timestamp("us"),
}


def day(number: float) -> datetime:
    """Return the timestamp ``number`` days after the start of 2025."""
    return START + timedelta(days=number)


def arrow_table(schema: str, rows: Iterable[dict | tuple]) -> pa.Table:
    """Build an Arrow table from ``rows`` and a flat Spark schema. Missing dict keys become null."""
    columns = [column.split() for column in " ".join(schema.split()).split(", ")]
    arrow_schema = pa.schema([(name, _ARROW_TYPES[dtype]) for name, dtype in columns])
    records = [
        row if isinstance(row, dict) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[dict | tuple]
) -> DataFrame:
    """Create a DataFrame from ``rows`` using `arrow_table`."""
    return spark.createDataFrame(arrow_table(schema, rows), schema)


def write_file(path: Path, schema: str, rows: Iterable[dict | tuple]) -> Path:
    """Write one Parquet file, creating parent directories as needed."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(arrow_table(schema, rows), path)
    return path


def corrupt_column_chunk(path: Path, column: str, row_group: int = 0) -> None:
    """Overwrite one column chunk with invalid bytes, leaving the rest of the file readable."""
    metadata = pq.read_metadata(path)
    chunk = metadata.row_group(row_group).column(metadata.schema.names.index(column))
    with path.open("r+b") as file:
        file.seek(chunk.dictionary_page_offset)
        file.write(b"\xff" * chunk.total_compressed_size)


def write_data_folder(folder: Path, **tables: Iterable[dict | tuple]) -> str:
    """Write every input table to ``folder``. Unspecified tables are written empty."""
    for name, schema in INPUT_SCHEMAS.items():
        write_file(folder / f"{name}.parquet", schema, tables.get(name, []))
    return str(folder)


def payload(
    after: object, op: str | None = "u", before: object = None, **source: object
) -> str:
    """Serialize a CDC event to JSON. Extra keywords such as ``lsn`` populate its ``source``."""

    def encode(value: object) -> object:
        return (
            f"{value:%Y-%m-%dT%H:%M:%S.%f}Z"
            if isinstance(value, datetime)
            else float(value)
        )

    event = {"before": before, "after": after, "source": source, "op": op}
    return json.dumps(event, default=encode, ensure_ascii=False)


def bronze_row(
    text: str | None, offset: int = 0, feed: Feed = ACCOUNTS, **columns: object
) -> dict:
    """Build a bronze row with ``text`` as its payload."""
    return {
        "ingestion_timestamp": START,
        "kafka_topic": feed.topic,
        "kafka_partition": 0,
        "kafka_offset": offset,
        "payload": text,
        "source_file": f"{feed.landing_prefix}first.parquet",
        "loaded_at": START,
        **columns,
    }


def bronze(spark: SparkSession, *payloads: str | None) -> DataFrame:
    """Build a bronze DataFrame from ``payloads``, with sequential Kafka offsets starting at 0."""
    return create_df(
        spark,
        BRONZE_SCHEMA,
        [bronze_row(text, offset) for offset, text in enumerate(payloads)],
    )


def account(account_id: object = 1, **fields: object) -> dict:
    """Build the ``after`` image of an account event."""
    return {
        "account_id": account_id,
        "customer_id": 1,
        "account_type": "Checking",
        "account_status": "Active",
        "currency": "USD",
        "balance": 100,
        "created_at": START,
        "updated_at": START,
        **fields,
    }


def transaction(transaction_id: object = "t", **fields: object) -> dict:
    """Build the ``after`` image of a transaction event, also usable as a source table row."""
    return {
        "transaction_id": transaction_id,
        "account_id": 1,
        "transaction_type": "DEPOSIT",
        "amount": 10,
        "related_account_id": None,
        "transaction_status": "COMPLETED",
        "transaction_date": START,
        **fields,
    }
