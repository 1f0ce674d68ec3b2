"""Readers for the input tables in a data directory.

A warehouse directory can also serve as a data directory for its bronze tables and load audit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tellerlake.feeds import FEEDS, Feed
from tellerlake.sources.schemas import INPUT_SCHEMAS
from tellerlake.sources.tables import Table

# Below this size per core, a Parquet table has too few row groups to use every core.
MIN_BYTES_PER_CORE = 16 * 2**20
MIN_BYTES_PER_TASK = 256 * 2**10


def input_path(data_dir: str, table: str) -> str:
    """Return the path of ``table`` in ``data_dir``, either a Parquet file or a directory."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def warehouse_table(
    spark: SparkSession, folder: str, table: str, data_dir: str | None
) -> Table:
    """Return a warehouse's bronze or load audit table, seeded from ``data_dir`` if given."""
    layer = "audit" if table == "load_audit" else "bronze"
    seed_path = input_path(data_dir, table) if data_dir else None
    return Table(
        spark, f"{folder}/{layer}/{table}", INPUT_SCHEMAS[table], seed=seed_path
    )


def input_table(spark: SparkSession, data_dir: str, table: str) -> Table:
    """Return the warehouse table in ``data_dir`` if it has writes, else the plain Parquet table."""
    candidate = warehouse_table(spark, data_dir, table, data_dir=None)
    return (
        candidate
        if candidate.writes()
        else warehouse_table(spark, data_dir, table, data_dir)
    )


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table with its declared schema."""
    # Compacted bronze is partitioned by date, so partition discovery adds an extra column.
    return input_table(spark, data_dir, table).read().drop("ingestion_date")


def input_size(spark: SparkSession, data_dir: str, table: str) -> int:
    """Return the stored size of a table in bytes."""
    return input_table(spark, data_dir, table).size_bytes()


def repartition_if_small(df: DataFrame, size_bytes: int) -> DataFrame:
    """Repartition a small table to parallelize costly per-row work; leave a large one unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = min(num_cores, size_bytes // MIN_BYTES_PER_TASK)
    if num_partitions < 2 or size_bytes >= num_cores * MIN_BYTES_PER_CORE:
        return df
    return df.repartition(num_partitions)


def read_repartitioned(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table for per-row JSON parsing or serialization, repartitioning it if small."""
    return repartition_if_small(
        read_input(spark, data_dir, table), input_size(spark, data_dir, table)
    )


def read_bronze(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's bronze table."""
    return read_input(spark, data_dir, f"bronze_{feed.name}")


def read_bronze_to_parse(spark: SparkSession, data_dir: str, feed: Feed) -> DataFrame:
    """Read a feed's bronze table for payload parsing, repartitioning it if small."""
    return read_repartitioned(spark, data_dir, f"bronze_{feed.name}")


def read_all_bronze(spark: SparkSession, data_dir: str) -> dict[Feed, DataFrame]:
    """Read all three bronze tables with `read_bronze_to_parse`, keyed by feed."""
    return {feed: read_bronze_to_parse(spark, data_dir, feed) for feed in FEEDS}
