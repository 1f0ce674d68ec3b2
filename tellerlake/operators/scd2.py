"""SCD Type 2 history driven by a last-modified column.

A history table has the snapshot's columns, followed by ``valid_from``, ``valid_to`` (null while
the version is open) and ``closed_by_delete``.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellerlake.functions.times import time_literal
from tellerlake.operators.frames import union_all
from tellerlake.operators.latest import Order


def merge_history(
    history: DataFrame | None,
    snapshot: DataFrame,
    key: str,
    updated_at: str,
    run_time: datetime,
) -> DataFrame:
    """Merge ``snapshot`` into ``history`` and return the full history; see `history_changes`."""
    changes = history_changes(history, snapshot, key, updated_at, run_time)
    if history is None:
        return changes
    still_open = history.filter("valid_to IS NULL").join(changes, key, "left_anti")
    return union_all([history.filter("valid_to IS NOT NULL"), still_open, changes])


def history_changes(
    history: DataFrame | None,
    snapshot: DataFrame,
    key: str,
    updated_at: str,
    run_time: datetime,
) -> DataFrame:
    """Return the versions closed or opened by merging ``snapshot``, which has one row per key.

    A key without an open version opens one at its ``updated_at``. A strictly later ``updated_at``
    closes the open version and opens the next. A key missing from the snapshot is closed at
    ``run_time``. All other keys are unchanged, so the merge is idempotent.
    """
    incoming = snapshot.withColumns(
        {
            "valid_from": F.col(updated_at),
            "valid_to": F.lit(None).cast("timestamp_ntz"),
            "closed_by_delete": F.lit(False),
        }
    )
    if history is None:
        return incoming

    version = F.struct(*incoming.columns)
    is_open = F.col("valid_to").isNull()
    joined = (
        history.filter(is_open)
        .select(key, version.alias("old"))
        .join(incoming.select(key, version.alias("new")), key, "full")
    )
    old, new = F.col("old"), F.col("new")
    is_newer = new["valid_from"] > old["valid_from"]
    closed_at = F.when(new.isNull(), time_literal(run_time)).when(
        is_newer, new["valid_from"]
    )
    closed = old.withField("valid_to", closed_at).withField(
        "closed_by_delete", new.isNull()
    )
    changed = joined.filter(old.isNull() | new.isNull() | is_newer)
    return changed.select(F.inline(F.array(closed, new))).filter(F.col(key).isNotNull())


def backfill_history(
    events: DataFrame,
    key: str,
    updated_at: str,
    run_time: str,
    order: Order,
    is_delete: Column,
) -> DataFrame:
    """Build the same history as calling `merge_history` once per run, in a single shuffle.

    ``events`` has at most one row per key and run: the latest by ``order`` of the events first
    seen by the run at ``run_time``. No window partition therefore has more rows than there are runs.
    A key is in a run's snapshot unless its latest event so far matches ``is_delete``. Two extra
    columns, ``opened_in`` and ``closed_in``, hold the run times that opened and closed a version.
    """
    columns = [name for name in events.columns if name != run_time]
    run_window = Window.partitionBy(key).orderBy(run_time)
    earlier_runs = run_window.rowsBetween(Window.unboundedPreceding, -1)
    sort_key = F.struct(*order)
    is_latest = F.coalesce(sort_key > F.max(sort_key).over(earlier_runs), F.lit(True))
    states = events.withColumns({"_stands": is_latest, "_deleted": is_delete}).filter(
        "_stands"
    )

    # A lifecycle runs from a key's appearance up to and including its next delete.
    lifecycles = states.withColumn("_life", F.count_if("_deleted").over(earlier_runs))
    lifecycle_window = Window.partitionBy(key, "_life").orderBy(run_time)
    previous_max = F.max(updated_at).over(
        lifecycle_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    is_newer = F.first(updated_at).over(lifecycle_window).isNotNull() & (
        F.col(updated_at) > previous_max
    )
    opens_version = (F.row_number().over(lifecycle_window) == 1) | is_newer
    transitions = lifecycles.withColumn("_opens", opens_version).filter(
        "_opens OR _deleted"
    )

    effective_at = F.when(F.col("_deleted"), F.col(run_time)).otherwise(
        F.col(updated_at)
    )
    validity = {
        "valid_from": F.col(updated_at),
        "valid_to": F.lead(effective_at).over(lifecycle_window),
        "closed_by_delete": F.lead("_deleted", default=False).over(lifecycle_window),
        "opened_in": F.col(run_time),
        "closed_in": F.lead(run_time).over(lifecycle_window),
    }
    return (
        transitions.withColumns(validity)
        .filter("NOT _deleted")
        .select(*columns, *validity)
    )


def history_as_of(backfilled: DataFrame, run_time: datetime) -> DataFrame:
    """Return a `backfill_history` result as of the end of the run at ``run_time``."""
    as_of = time_literal(run_time)
    is_closed = F.col("closed_in") <= as_of
    validity = {
        "valid_to": F.when(is_closed, F.col("valid_to")),
        "closed_by_delete": F.col("closed_by_delete") & is_closed,
    }
    opened = backfilled.filter(F.col("opened_in") <= as_of)
    return opened.withColumns(validity).drop("opened_in", "closed_in")
