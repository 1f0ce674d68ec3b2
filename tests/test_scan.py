"""Sliced scans and the operators built on them match standard window functions and joins."""

from datetime import timedelta
from math import ceil
from random import Random

import pytest
from pyspark.sql import functions as F

from tellerlake.operators import scan as measures
from tellerlake.operators.percentiles import percentile, rank_distinct_values
from tellerlake.operators.scan import Measure, scan
from tellerlake.operators.temporal import (
    aggregate_activity_spans,
    as_of_join,
    sum_covering_intervals,
    with_session_start,
)
from tests.building import day, create_df
from tests.comparing import assert_same, to_sorted_tuples


@pytest.fixture(params=["spark", "harsh_spark"], ids=["whole", "sliced"])
def session(request):
    return request.getfixturevalue(request.param)


def make_skewed_rows(size):
    """Return (key, place, value) rows where key 1 and the null key each hold about a third."""
    rng = Random(3)
    return [
        (
            rng.choice([1, None, rng.randrange(2, 40)]),
            position or None,
            (
                None
                if 200 < position < 500
                else rng.choice([None, rng.randrange(-50, 50)])
            ),
        )
        for position in range(size)
    ]


def test_measures_match_window_functions(session):
    df = create_df(
        session, "key bigint, place bigint, value bigint", make_skewed_rows(2_000)
    )
    value = F.col("value")
    scanned_df = scan(
        df,
        ["key"],
        ["place"],
        so_far=measures.running_sum(value),
        total=measures.key_total(value),
        highest=measures.preceding_max(value),
        nearest=measures.previous_non_null(value),
        previous=measures.previous_row("value"),
        next=measures.next_row("value"),
    )
    ordered_window = "PARTITION BY key ORDER BY place"
    preceding_window = (
        f"{ordered_window} ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    )
    expected_df = df.selectExpr(
        "*",
        f"nvl(sum(value) OVER ({ordered_window}), 0) AS so_far",
        "sum(value) OVER (PARTITION BY key) AS total",
        f"max(value) OVER ({preceding_window}) AS highest",
        f"last(value, true) OVER ({preceding_window}) AS nearest",
        f"lag(struct(value)) OVER ({ordered_window}) AS previous",
        f"lead(struct(value)) OVER ({ordered_window}) AS next",
    )
    assert_same(scanned_df, expected_df)


def test_hot_key_is_split_into_small_window_partitions(spark):
    size = 3 * measures.MAX_UNSLICED_ROWS
    df = spark.range(size).selectExpr("IF(id % 3 = 0, 0, id) AS key", "id")
    row_number_in_slice = Measure(
        within_slice=lambda window: F.row_number().over(window),
        slice_summary=F.count,
        from_other_slices=lambda summary, slices: summary,
    )
    scanned_df = scan(df, ["key"], ["id"], place=row_number_in_slice)
    assert scanned_df.agg(F.max("place")).first()[0] < size / 10


def test_percentiles_are_exact(session):
    data = [*make_skewed_rows(1_000), (99, 1, None)]
    ranked_df = rank_distinct_values(
        create_df(session, "key int, place int, value int", data), ["key"], "value"
    )
    percentiles_df = ranked_df.groupBy("key").agg(
        *[percentile("value", p).alias(f"p{p}") for p in (50, 95)]
    )
    assert len(results := to_sorted_tuples(percentiles_df)) == len(
        {key for key, *_ in data}
    )
    for key, *key_percentiles in results:
        values = sorted(
            value for k, _, value in data if k == key and value is not None
        ) or [None]
        assert key_percentiles == [
            values[ceil(len(values) * p / 100) - 1] for p in (50, 95)
        ]


def test_as_of_join_matches_latest_state_at_or_before_probe_time(session):
    states = [
        (1, day(1), "first"),
        (1, day(3), None),
        (1, None, "undated"),
        (None, day(0), "odd"),
    ]
    probes = [(0, 1, day(0)), (1, 1, day(1)), (2, 1, day(2)), (3, 1, day(4))]
    unmatched_probes = [(4, 1, None), (5, 2, day(9)), (6, None, day(9))]
    joined_df = as_of_join(
        create_df(
            session, "probe int, key int, time timestamp_ntz", probes + unmatched_probes
        ),
        create_df(session, "key int, time timestamp_ntz, state string", states),
        ["key"],
        "time",
        "probe",
    )
    assert [row[-1] for row in to_sorted_tuples(joined_df)] == [
        None,
        "first",
        "first",
        None,
        None,
        None,
        None,
    ]


def test_sum_covering_intervals_matches_range_join(session):
    rng = Random(5)
    data = [
        (n, rng.choice([1, 1, 2]), day(rng.randrange(30)), n % 7) for n in range(300)
    ]
    df = create_df(session, "id int, key int, time timestamp_ntz, weight int", data)
    totals_df = sum_covering_intervals(
        df.drop("weight"),
        df,
        keys=["key"],
        time="time",
        probe_id="id",
        start=F.col("time"),
        end=F.col("time") + F.lit(timedelta(days=2)),
        total=F.col("weight"),
    )
    assert to_sorted_tuples(totals_df, "id", "total") == [
        (
            n,
            sum(
                w
                for _, k, start, w in data
                if k == key and 0 <= (time - start).days < 2
            ),
        )
        for n, key, time, _ in data
    ]


def test_session_splits_only_when_gap_exceeds_limit(spark):
    max_gap = timedelta(days=1)
    days = [0, 0, 0.5, 1.5, 2.5, 3.501, 9]
    df = create_df(
        spark, "key int, time timestamp_ntz", [(1, None), *[(1, day(n)) for n in days]]
    )
    spans_df = aggregate_activity_spans(
        df, ["key"], "time", max_gap, F.count("*").alias("size")
    )
    sessions_df = (
        with_session_start(spans_df, ["key"], max_gap)
        .groupBy("session_start")
        .sum("size")
    )
    assert to_sorted_tuples(sessions_df) == [(day(0), 5), (day(3.501), 1), (day(9), 1)]
