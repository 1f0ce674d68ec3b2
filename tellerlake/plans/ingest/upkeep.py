"""Bronze table maintenance: compaction and purging of deleted customers.

Both jobs write a new copy of the table and verify the written data before publishing it.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Mapping
from itertools import accumulate

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tellerlake.feeds import ACCOUNTS, CUSTOMERS, FEEDS, TRANSACTIONS, Feed
from tellerlake.operators.changes import parse_change_events, is_delete
from tellerlake.operators.frames import (
    literal_table,
    lookup,
    alias_columns,
    count_rows_by_key,
    union_all,
)
from tellerlake.plans.per_feed import union_feeds
from tellerlake.plans.warehouse.staging import stage
from tellerlake.session import run_in_parallel, stored
from tellerlake.sources.inputs import input_size, read_all_bronze, read_bronze
from tellerlake.sources.schemas import BRONZE_SCHEMA
from tellerlake.sources.tables import Table, output_path, publish

TARGET_FILE_BYTES = 256 * 2**20

MESSAGE_KEY = ("kafka_partition", "kafka_offset")

# Deduplication keeps the copy of a message that sorts first by these columns.
DEDUP_ORDER = ("loaded_at", "ingestion_timestamp", "source_file")


class VerificationError(RuntimeError):
    """A rewritten table failed verification and was not published."""


def deduplicate_messages(bronze: DataFrame) -> DataFrame:
    """Deduplicate by partition and offset, adding ``ingestion_date`` and a ``copies`` count."""
    other_cols = [
        name for name in bronze.columns if name not in MESSAGE_KEY + DEDUP_ORDER
    ]
    return (
        bronze.groupBy(*MESSAGE_KEY)
        .agg(
            *alias_columns(
                first=F.min(F.struct(*DEDUP_ORDER, *other_cols)), copies="count(*)"
            )
        )
        .selectExpr(
            *MESSAGE_KEY,
            "first.*",
            "copies",
            "date(first.ingestion_timestamp) AS ingestion_date",
        )
    )


def compact(
    bronze: DataFrame,
    size_bytes: int,
    table_name: str,
    target_file_bytes: int,
    output_dir: str | None,
) -> DataFrame:
    """Publish a deduplicated bronze table, partitioned by ingestion date.

    Each day gets enough files to meet ``target_file_bytes``, and at least one. Each file is written
    by its own task, so no task sorts rows from multiple days.
    """
    epoch_day = F.expr("unix_date(date(ingestion_timestamp))")
    rows_per_day = dict(bronze.groupBy(epoch_day).count().collect())
    total_rows = sum(rows_per_day.values())
    files_per_day = {
        day: max(
            1, math.ceil(size_bytes * row_count / (total_rows * target_file_bytes))
        )
        for day, row_count in rows_per_day.items()
    }
    repartitioned = _repartition_by_output_file(
        deduplicate_messages(bronze), files_per_day
    )

    def verify_row_count(written: DataFrame) -> None:
        (total_copies,) = written.selectExpr("coalesce(sum(copies), 0)").first()
        if total_copies != total_rows:
            raise VerificationError(
                f"{table_name} accounts for {total_copies} of {total_rows} rows"
            )

    return publish(
        repartitioned.sortWithinPartitions("ingestion_date", *MESSAGE_KEY),
        table_name,
        output_dir,
        partition_by=["ingestion_date"],
        verify=verify_row_count,
    )


def _repartition_by_output_file(
    messages: DataFrame, files_per_day: Mapping[int | None, int]
) -> DataFrame:
    """Hash messages into one partition per output file. ``files_per_day`` is keyed by epoch day."""
    if not files_per_day:
        return messages
    *first_partition_ids, num_partitions = accumulate(files_per_day.values(), initial=0)
    partition_ranges = literal_table(
        messages.sparkSession,
        _day=list(files_per_day),
        _first=first_partition_ids,
        _files=list(files_per_day.values()),
    )
    with_day = messages.withColumn("_day", F.unix_date("ingestion_date"))
    partition_id = (F.col("_first") + F.pmod(F.xxhash64(*MESSAGE_KEY), "_files")).cast(
        "int"
    )
    repartitioned = lookup(
        with_day, F.broadcast(partition_ranges), ["_day"]
    ).repartitionById(num_partitions, partition_id)
    return repartitioned.select(*messages.columns)


def bronze_compaction(
    spark: SparkSession,
    data_dir: str,
    target_file_bytes: int = TARGET_FILE_BYTES,
    output_dir: str | None = None,
) -> DataFrame:
    """Deduplicate bronze and compact it into a few large files per table and day."""

    def compact_feed(feed: Feed) -> DataFrame:
        table_name = f"bronze_{feed.name}"
        bronze = read_bronze(spark, data_dir, feed)
        size_bytes = input_size(spark, data_dir, table_name)
        return compact(
            bronze, size_bytes, table_name, target_file_bytes, output_dir
        ).selectExpr(
            f"'{feed.name}' AS table_name",
            *MESSAGE_KEY,
            "kafka_topic",
            "kafka_key",
            "kafka_timestamp",
            "ingestion_timestamp",
            "payload",
            "source_file",
            "loaded_at",
            "ingestion_date",
            "copies",
        )

    return union_all(run_in_parallel(spark, compact_feed, FEEDS))


def get_ids_to_purge(bronze: Mapping[Feed, DataFrame]) -> dict[Feed, DataFrame]:
    """Return the ``row_id`` of every customer ever deleted, and of their accounts and transactions.

    Only these IDs are written to the working directory.
    """

    def materialize_ids(rows: DataFrame, id_col: str) -> DataFrame:
        return stored(rows.selectExpr(f"{id_col} AS row_id").dropna().distinct())

    def filter_by_parent(
        rows: DataFrame, foreign_key: str, parent_ids: DataFrame
    ) -> DataFrame:
        return lookup(rows, parent_ids.toDF(foreign_key), [foreign_key], "left_semi")

    deletes = parse_change_events(bronze[CUSTOMERS], CUSTOMERS).filter(is_delete())
    accounts, transactions = (
        stage(bronze[feed], feed) for feed in (ACCOUNTS, TRANSACTIONS)
    )
    customer_ids = materialize_ids(deletes, "row_id")
    account_ids = materialize_ids(
        filter_by_parent(accounts, "customer_id", customer_ids), "account_id"
    )
    transaction_ids = materialize_ids(
        filter_by_parent(transactions, "account_id", account_ids), "transaction_id"
    )
    return {
        CUSTOMERS: customer_ids,
        ACCOUNTS: account_ids,
        TRANSACTIONS: transaction_ids,
    }


def purge(
    target: Table, bronze: DataFrame, feed: Feed, purge_ids: DataFrame, label: str
) -> None:
    """Overwrite ``target`` with the ``bronze`` rows whose ``row_id`` is not in ``purge_ids``."""

    def verify_purged(written: DataFrame) -> None:
        if remaining_count := lookup(
            parse_change_events(written, feed), purge_ids, ["row_id"], "left_semi"
        ).count():
            raise VerificationError(
                f"{remaining_count} purged rows remain in {target.folder.path}"
            )

    retained_rows = lookup(
        parse_change_events(bronze, feed), purge_ids, ["row_id"], "left_anti"
    )
    target.replace(
        retained_rows.select(*StructType.fromDDL(BRONZE_SCHEMA).names),
        label,
        verify=verify_purged,
    )


def deleted_customer_purge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish bronze without any events for deleted customers, their accounts or transactions.

    Returns the counts of purged IDs, removed rows and retained rows for each table.
    """
    bronze = read_all_bronze(spark, data_dir)
    purge_ids = get_ids_to_purge(bronze)

    def purge_feed(feed: Feed) -> DataFrame:
        target = Table(spark, output_path(spark, output_dir, f"bronze_{feed.name}"))
        purge(target, bronze[feed], feed, purge_ids[feed], uuid.uuid4().hex)
        return target.read()

    retained_by_feed = dict(zip(FEEDS, run_in_parallel(spark, purge_feed, FEEDS)))
    return count_rows_by_key(
        "table_name",
        [feed.name for feed in FEEDS],
        purged_ids=union_feeds(purge_ids),
        all_rows=union_feeds(bronze),
        kept_rows=union_feeds(retained_by_feed),
    ).selectExpr(
        "table_name", "purged_ids", "all_rows - kept_rows AS removed_rows", "kept_rows"
    )
