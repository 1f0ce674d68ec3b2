"""Erase deleted customers, which the history and fact tables would otherwise retain indefinitely.

The IDs to erase are saved first because they cannot be derived from bronze after the purge. Every
later step writes under the same label, so the next call resumes an interrupted erasure.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerlake.feeds import ACCOUNTS, CUSTOMERS, FEEDS, Feed
from tellerlake.operators.frames import lookup, count_rows_by_key, union_all
from tellerlake.plans.ingest.upkeep import VerificationError, get_ids_to_purge, purge
from tellerlake.plans.per_feed import union_feeds
from tellerlake.plans.warehouse.quarantine import quarantine_table, rebuild_quarantine
from tellerlake.plans.warehouse.refresh import iter_warehouse_runs
from tellerlake.plans.warehouse.store import DATASETS, Warehouse
from tellerlake.runs import DEFAULT_RUNS, Run, utc_now
from tellerlake.session import run_in_parallel
from tellerlake.sources.tables import Table

log = logging.getLogger(__name__)

IdsByFeed = Mapping[Feed, DataFrame]

# Downstream of silver, these foreign keys are set to null when they reference an erased record.
REFERENCES = {"customer_id": CUSTOMERS, "related_account_id": ACCOUNTS}


def erase_deleted_customers(warehouse: Warehouse) -> DataFrame:
    """Erase deleted customers, their accounts and transactions from bronze and all eleven datasets.

    Returns ``removed_rows`` and ``cleared_rows`` (rows with a nulled foreign key) per dataset.
    Superseded copies written by this process are deleted. Older ones still contain erased rows and
    are logged for the storage retention job. If the warehouse builds on an existing data directory,
    that directory is not modified.
    """
    spark = warehouse.spark
    audit_dir = f"{warehouse.folder.path}/audit/erasure"
    ids_table = Table(spark, f"{audit_dir}/ids")
    counts_table = Table(spark, f"{audit_dir}/counts")
    pending_labels = [
        w.label
        for w in ids_table.writes()
        if not counts_table.folder.exists(_completion_marker(w.label))
    ]
    label = pending_labels[0] if pending_labels else f"erasure-{uuid.uuid4().hex}"
    bronze = warehouse.bronze.read_to_parse()
    if not pending_labels:
        ids_to_purge = get_ids_to_purge(bronze)
        ids_table.replace(
            union_feeds({feed: ids_to_purge[feed].toDF(feed.key) for feed in FEEDS}),
            label,
        )
    ids = {
        feed: ids_table.read().selectExpr(f"{feed.key} AS row_id").dropna()
        for feed in FEEDS
    }

    marked_datasets = {
        name: _mark_for_erasure(df, name, ids)
        for name, df in warehouse.datasets().items()
    }
    counts_table.replace(_count_erased_rows(marked_datasets), label)
    datasets_to_rewrite = {
        name: df
        for name, df in marked_datasets.items()
        if DATASETS[name].layer != "marts"
    }

    def purge_bronze(feed: Feed) -> None:
        purge(warehouse.bronze.tables[feed], bronze[feed], feed, ids[feed], label)

    def rewrite_dataset(name: str) -> None:
        retained_rows = (
            datasets_to_rewrite[name].filter("NOT removed").drop("removed", "cleared")
        )
        warehouse.tables[name].replace(retained_rows, label)

    if not ids_table.read().isEmpty():
        run_in_parallel(spark, purge_bronze, FEEDS)
        run_in_parallel(spark, rewrite_dataset, datasets_to_rewrite)
        warehouse.rebuild_marts(Run(utc_now(), name=label))
        _verify_erasure(warehouse, ids)
        _drop_old_copies(warehouse, label)
    counts_table.folder.touch(_completion_marker(label))
    return counts_table.read()


def _completion_marker(label: str) -> str:
    return f"_finished/{label}"


def _mark_for_erasure(df: DataFrame, dataset_name: str, ids: IdsByFeed) -> DataFrame:
    """Null out foreign keys to erased records and add the ``removed`` and ``cleared`` flags."""
    dataset = DATASETS[dataset_name]
    columns = df.columns
    feed_by_id_column = {
        feed.key: feed for feed in FEEDS if feed.key == dataset.id_column
    }
    clearable = () if dataset.layer == "silver" else REFERENCES
    foreign_keys = [
        column
        for column in clearable
        if column in columns and column not in feed_by_id_column
    ]
    for column in [*feed_by_id_column, *foreign_keys]:
        erased_ids = ids[(REFERENCES | feed_by_id_column)[column]]
        erasure_flags = erased_ids.selectExpr(
            f"row_id AS {column}", f"true AS _{column}"
        )
        df = lookup(df, erasure_flags, [column])
    return df.selectExpr(
        *[f"IF(_{c}, NULL, {c}) AS {c}" if c in foreign_keys else c for c in columns],
        f"_{dataset.id_column} IS NOT NULL AS removed",
        f"coalesce({''.join(f'_{column}, ' for column in foreign_keys)}false) AS cleared",
    )


def _count_erased_rows(marked_datasets: Mapping[str, DataFrame]) -> DataFrame:
    flags = union_all(
        df.select(F.lit(name).alias("dataset"), "removed", "cleared")
        for name, df in marked_datasets.items()
    )
    removed = flags.filter("removed")
    cleared = flags.filter("cleared AND NOT removed")
    return count_rows_by_key(
        "dataset", list(DATASETS), removed_rows=removed, cleared_rows=cleared
    )


def _verify_erasure(warehouse: Warehouse, ids: IdsByFeed) -> None:
    remaining = union_all(
        _mark_for_erasure(df, name, ids)
        .filter("removed")
        .selectExpr(f"'{name}' AS dataset")
        for name, df in warehouse.datasets().items()
    )
    if remaining_count := remaining.count():
        raise VerificationError(f"{remaining_count} erased rows are still published")


def _drop_old_copies(warehouse: Warehouse, label: str) -> None:
    quarantine = quarantine_table(warehouse)
    if quarantine.writes():
        rebuild_quarantine(warehouse, label)
    warehouse.expire()
    quarantine.expire()
    for folder in warehouse.superseded_folders() + quarantine.superseded_folders():
        log.warning(
            "%s was written by an earlier process and may hold erased rows", folder
        )


def warehouse_customer_erasure(
    spark: SparkSession,
    data_dir: str,
    runs: Sequence[Run] = DEFAULT_RUNS,
    output_dir: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Erase deleted customers from a stored warehouse and report affected row counts by dataset."""
    *_, (warehouse, _) = iter_warehouse_runs(
        spark, data_dir, runs, output_dir, warehouse_dir
    )
    return erase_deleted_customers(warehouse).join(
        warehouse.control_totals(), "dataset"
    )
