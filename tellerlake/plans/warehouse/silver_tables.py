"""Update silver tables incrementally without reparsing all of bronze.

Parsing dominates the cost of a refresh. The updated silver table can be derived from the existing
table and the new bronze rows alone, so each silver write records the range of bronze writes it
processed and its load-time cutoff.
"""

from __future__ import annotations

import json
from datetime import datetime

from pyspark.sql import DataFrame

from tellerlake.feeds import VERSIONED_FEEDS, Feed
from tellerlake.plans.warehouse.staging import get_latest_state, stage
from tellerlake.runs import Run
from tellerlake.sources.inputs import repartition_if_small
from tellerlake.sources.tables import WriteRange, Table


def rebuild(
    silver: Table,
    bronze: Table,
    feed: Feed,
    run: Run,
    target_range: WriteRange | None = None,
) -> None:
    """Update ``silver`` from the ``bronze`` rows visible to ``run`` within ``target_range``.

    Falls back to a full reparse if bronze was overwritten by a compaction, purge or repair.
    """
    if silver.has(run.label):
        return
    target_range = target_range or bronze.extent()
    metadata = json.dumps(
        [target_range, run.loaded_before and run.loaded_before.isoformat()]
    )
    if (
        new_rows := _read_bronze_increment(silver, bronze, run, target_range)
    ) is not None:
        extend(silver, new_rows, feed, run, metadata)
    else:
        visible_rows = repartition_if_small(
            bronze.read_extent(target_range).filter(run.sees()), bronze.size_bytes()
        )
        silver.replace(stage(visible_rows, feed), run.label, note=metadata)


def extend(
    silver: Table, new_rows: DataFrame, feed: Feed, run: Run, metadata: str = ""
) -> None:
    """Stage unprocessed bronze rows and merge or append them to ``silver``."""
    staged = stage(new_rows, feed)
    if feed in VERSIONED_FEEDS and silver.writes() and not new_rows.isEmpty():
        silver.replace(
            get_latest_state(silver.read().unionByName(staged), feed),
            run.label,
            note=metadata,
        )
    else:
        silver.append(staged, run.label, metadata)


def _read_bronze_increment(
    silver: Table, bronze: Table, run: Run, target_range: WriteRange
) -> DataFrame | None:
    """Read the bronze rows visible to ``run`` that the previous run did not process.

    Return ``None`` unless this run's input is known to include all of the previous run's input.
    """
    if not (metadata := silver.last_note()):
        return None
    range_fields, cutoff = json.loads(metadata)
    processed_range = WriteRange(*range_fields)
    last_run = Run(run.time, cutoff and datetime.fromisoformat(cutoff))
    has_earlier_cutoff = (run.loaded_before or datetime.max) < (
        last_run.loaded_before or datetime.max
    )
    if (
        has_earlier_cutoff
        or processed_range.last > target_range.last
        or not processed_range.base == target_range.base == bronze.extent().base
    ):
        return None
    new_rows = bronze.read_extent(target_range, after=processed_range)
    if run.loaded_before != last_run.loaded_before:
        deferred_rows = bronze.read_extent(processed_range).filter(
            run.sees() & ~last_run.sees()
        )
        deferred_rows = repartition_if_small(deferred_rows, bronze.size_bytes())
        new_rows = new_rows.unionByName(deferred_rows, allowMissingColumns=True)
    return new_rows.filter(run.sees())
