"""Tests for SCD Type 2 history: incremental merges and single-pass backfills."""

from itertools import product

from pyspark.sql import functions as F

from tellerlake.operators.latest import latest_by_key
from tellerlake.operators.scd2 import backfill_history, history_as_of, merge_history
from tellerlake.session import checkpointed
from tests.building import day, create_df
from tests.comparing import assert_same, to_sorted_tuples

STATE_SCHEMA = "key string, value int, updated_at timestamp_ntz"


def merge_and_checkpoint(history_df, state_df, run_day):
    return checkpointed(
        merge_history(history_df, state_df, "key", "updated_at", day(run_day))
    )


def test_merge_closes_version_only_on_newer_timestamp_or_missing_key(spark):
    before = {
        "later": 1,
        "equal": 1,
        "earlier": 1,
        "to null": 1,
        "from null": None,
        "gone": 1,
    }
    after = {
        "later": 2,
        "equal": 1,
        "earlier": 0.5,
        "to null": None,
        "from null": 2,
        "new": 2,
    }
    first_df, second_df = (
        create_df(
            spark,
            STATE_SCHEMA,
            [(key, value, n and day(n)) for key, n in state.items()],
        )
        for value, state in enumerate([before, after])
    )
    history_df = merge_and_checkpoint(
        merge_and_checkpoint(None, first_df, 10), second_df, 20
    )
    assert to_sorted_tuples(
        history_df, "key", "value", "valid_from", "valid_to", "closed_by_delete"
    ) == [
        ("earlier", 0, day(1), None, False),
        ("equal", 0, day(1), None, False),
        ("from null", 0, None, None, False),
        ("gone", 0, day(1), day(20), True),
        ("later", 0, day(1), day(2), False),
        ("later", 1, day(2), None, False),
        ("new", 1, day(2), None, False),
        ("to null", 0, day(1), None, False),
    ]
    assert_same(merge_and_checkpoint(history_df, second_df, 30), history_df)


def test_backfill_matches_incremental_merges_for_all_three_run_sequences(spark):
    events = [None, *product([1, 2], [None, day(1), day(2)], [False, True])]
    rows = [
        (str(key), event[0] * 10 + run, *event[1:], day(10 + run))
        for key, sequence in enumerate(product(events, repeat=3))
        for run, event in enumerate(sequence)
        if event
    ]
    changes_df = create_df(
        spark, f"{STATE_SCHEMA}, deleted boolean, seen_at timestamp_ntz", rows
    )
    backfilled_df = backfill_history(
        changes_df, "key", "updated_at", "seen_at", ["value"], F.col("deleted")
    )
    history_df = None
    for run in range(3):
        ingested_df = changes_df.filter(f"value % 10 <= {run}").drop("seen_at")
        state_df = latest_by_key(ingested_df, ["key"], ["value"]).filter("NOT deleted")
        history_df = merge_and_checkpoint(history_df, state_df, 10 + run)
        assert_same(history_as_of(backfilled_df, day(10 + run)), history_df)
