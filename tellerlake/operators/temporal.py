"""As-of joins, interval totals and sessionization, without many-to-many joins within a key."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellerlake.functions.times import time_bucket
from tellerlake.operators.frames import union_all
from tellerlake.operators.scan import Measure, previous_non_null, running_sum, scan


def probe_timeline(
    probes: DataFrame,
    events: DataFrame,
    keys: Sequence[str],
    time: str,
    probe_id: str,
    **measures: Measure,
) -> DataFrame:
    """Add ``measures`` to each probe row, computed over its key's events at or before its time.

    Both DataFrames have ``keys`` and ``time``, and ``events`` must be unique on those columns.
    They are unioned into one timeline and scanned once, so the cost is that of a sort.
    """
    timeline = union_all(
        [
            events.withColumn("_is_probe", F.lit(False)),
            probes.withColumn("_is_probe", F.lit(True)),
        ]
    )
    scanned = scan(timeline, keys, [time, "_is_probe", probe_id], **measures)
    return scanned.filter("_is_probe").select(*probes.columns, *measures)


def as_of_join(
    probes: DataFrame, states: DataFrame, keys: Sequence[str], time: str, probe_id: str
) -> DataFrame:
    """Join each probe row to its key's latest state at or before its time.

    ``states`` must have at most one row per key and time. Unmatched probe rows get nulls.
    """
    value_columns = [name for name in states.columns if name not in (*keys, time)]
    valid_states = states.dropna(subset=[*keys, time])
    events = valid_states.select(*keys, time, F.struct(*value_columns).alias("_state"))
    matched = probe_timeline(
        probes, events, keys, time, probe_id, _match=previous_non_null(F.col("_state"))
    )
    return matched.select(*probes.columns, "_match.*")


def intervals_to_deltas(
    intervals: DataFrame,
    keys: Sequence[str],
    time: str,
    start: Column,
    end: Column,
    **weights: Column,
) -> DataFrame:
    """Convert intervals to deltas: each weight is added at ``start`` and subtracted at ``end``.

    The running sum of a weight is then its total over the intervals active at that time.
    """
    endpoints = [
        F.struct(
            endpoint.alias(time),
            *[(weight * sign).alias(n) for n, weight in weights.items()],
        )
        for endpoint, sign in ((start, 1), (end, -1))
    ]
    return (
        intervals.select(*keys, F.inline(F.array(*endpoints)))
        .groupBy(*keys, time)
        .agg(*[F.sum(name).alias(name) for name in weights])
    )


def sum_covering_intervals(
    probes: DataFrame,
    intervals: DataFrame,
    keys: Sequence[str],
    time: str,
    probe_id: str,
    start: Column,
    end: Column,
    **weights: Column,
) -> DataFrame:
    """For each probe row, sum ``weights`` over its key's ``[start, end)`` intervals covering it."""
    delta_weights = {f"_step_{name}": weight for name, weight in weights.items()}
    deltas = intervals_to_deltas(intervals, keys, time, start, end, **delta_weights)
    totals = {
        name: running_sum(F.col(delta)) for name, delta in zip(weights, delta_weights)
    }
    return probe_timeline(probes, deltas, keys, time, probe_id, **totals)


def aggregate_activity_spans(
    rows: DataFrame, keys: Sequence[str], time: str, gap: timedelta, *aggregates: Column
) -> DataFrame:
    """Pre-aggregate rows into spans from ``first_time`` to ``last_time`` for sessionization.

    Rows in the same time bucket of width ``gap`` always share a session, so each key is reduced
    to at most one span per bucket regardless of its row count.
    """
    return (
        rows.filter(F.col(time).isNotNull())
        .groupBy(*keys, time_bucket(F.col(time), gap).alias("_bucket"))
        .agg(
            F.min(time).alias("first_time"), F.max(time).alias("last_time"), *aggregates
        )
        .drop("_bucket")
    )


def with_session_start(
    spans: DataFrame, keys: Sequence[str], gap: timedelta
) -> DataFrame:
    """Add ``session_start``, shared by spans that overlap or are at most ``gap`` apart."""
    window = Window.partitionBy(*keys).orderBy("first_time", "last_time")
    previous_max_end = F.max("last_time").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    continues_session = F.col("first_time") <= previous_max_end + F.lit(gap)
    return spans.withColumn(
        "session_start", F.when(continues_session, None).otherwise(F.col("first_time"))
    ).withColumn("session_start", F.max("session_start").over(window))
