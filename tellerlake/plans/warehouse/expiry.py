"""Expire superseded table versions to reclaim storage.

Only directories written by the current process are deleted, which covers a streaming job or a
refresh loop. Directories left by earlier processes are listed by `Warehouse.superseded_folders`
for the storage system's own retention job.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tellerlake.operators.frames import literal_table, count_rows_by_key, union_all
from tellerlake.plans.warehouse.refresh import iter_warehouse_runs
from tellerlake.plans.warehouse.store import DATASETS, Warehouse
from tellerlake.runs import DEFAULT_RUNS, Run


def count_stored_rows(warehouse: Warehouse) -> DataFrame:
    """Count ``stored_rows`` per dataset across all of its files, published or not."""
    all_rows = union_all(
        warehouse.spark.read.schema(table.read().schema)
        .parquet(table.folder.path, recursiveFileLookup=True)
        .selectExpr(f"'{name}' AS dataset")
        for name, table in warehouse.tables.items()
    )
    return count_rows_by_key("dataset", list(DATASETS), stored_rows=all_rows)


def warehouse_expiry(
    spark: SparkSession,
    data_dir: str,
    runs: Sequence[Run] = DEFAULT_RUNS,
    keep: int = 0,
    output_dir: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Expire all but ``keep`` superseded versions after each run and report what remains stored.

    The second-to-last run is then resubmitted to show that it is still recorded as complete.
    """
    freed = Counter()
    for warehouse, _ in iter_warehouse_runs(
        spark, data_dir, runs, output_dir, warehouse_dir
    ):
        warehouse.settle()
        freed.update(warehouse.expire(keep))
    if not warehouse_dir and len(runs) > 1:
        warehouse.refresh(runs[-2])
    savings = literal_table(
        spark, dataset=list(DATASETS), freed_bytes=[freed[n] for n in DATASETS]
    )
    totals = warehouse.control_totals()
    return totals.join(count_stored_rows(warehouse), "dataset").join(savings, "dataset")
