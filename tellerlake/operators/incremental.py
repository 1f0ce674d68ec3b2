"""Helpers for incremental loads and upserts into keyed tables."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerlake.functions.times import time_literal
from tellerlake.operators.frames import lookup

DEFAULT_HIGH_WATER_MARK = datetime(1900, 1, 1)


def high_water_mark(target: DataFrame, time_col: str) -> Column:
    """Return the maximum ``time_col`` in ``target`` as a literal, to allow partition pruning."""
    (max_time,) = target.select(F.max(time_col).cast("string")).first()
    return (
        F.lit(max_time).cast("timestamp_ntz")
        if max_time
        else time_literal(DEFAULT_HIGH_WATER_MARK)
    )


def select_increment(
    source: DataFrame, target: DataFrame, key: str, time_col: str
) -> DataFrame:
    """Return the source rows that are strictly above the target's high-water mark or have a new key."""
    return select_increment_above_mark(
        high_water_mark(target, time_col), source, source, target, key, time_col
    )


def select_increment_above_mark(
    watermark: Column,
    recent_rows: DataFrame,
    new_key_candidates: DataFrame,
    target: DataFrame,
    key: str,
    time_col: str,
) -> DataFrame:
    """Compute `select_increment` from subsets of the source. ``recent_rows`` must include all rows
    above ``watermark``, and ``new_key_candidates`` all rows with a new key.

    With ``NOT IN`` under an ``OR``, Spark would broadcast all target keys for a nested loop join.
    Two branches give a filter and an anti join instead. The target keys are first semi-joined to
    the late rows, which avoids shuffling them as long as Spark finds the late rows small at runtime.
    """
    is_recent = F.coalesce(F.col(time_col) > watermark, F.lit(False))
    late_rows = new_key_candidates.filter(~is_recent)
    existing_keys = target.select(key).join(late_rows, key, "left_semi")
    return recent_rows.filter(is_recent).unionByName(
        late_rows.join(existing_keys, key, "left_anti")
    )


def exclude_upserted_keys(
    target: DataFrame, changes: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``target`` that are unaffected by an upsert of ``changes``."""
    return lookup(target, changes.select(*keys), keys, "left_anti")
