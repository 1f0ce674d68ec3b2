"""Backfill all eleven datasets at once from bronze tables that span multiple runs."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import DataFrame

from tellerlake.feeds import FEEDS, TRANSACTIONS, Feed
from tellerlake.operators.scd2 import history_as_of
from tellerlake.plans.warehouse.dimensions import build_dimension
from tellerlake.plans.warehouse.facts import build_fact
from tellerlake.plans.warehouse.marts import build_marts
from tellerlake.plans.warehouse.snapshots import (
    get_silver_events_by_run,
    build_versions_by_run,
)
from tellerlake.plans.warehouse.staging import get_latest_state, stage
from tellerlake.runs import Run
from tellerlake.session import run_in_parallel, stored


def backfill_datasets(
    bronze: Mapping[Feed, DataFrame],
    runs: Sequence[Run],
    materialize: Callable[[str, DataFrame], DataFrame] = lambda name, df: stored(df),
) -> dict[str, DataFrame]:
    """Build the SCD2 histories that ``runs`` would produce, then the full fact table and marts.

    Bronze is parsed once. Datasets with downstream dependents are passed to ``materialize``, which
    stores them by name; the rest are evaluated lazily.
    """
    last_run = runs[-1]

    def build_feed_datasets(feed: Feed) -> dict[str, DataFrame]:
        if feed is TRANSACTIONS:
            return {
                feed.silver: materialize(
                    feed.silver, stage(bronze[feed].filter(last_run.sees()), feed)
                )
            }
        events = stored(get_silver_events_by_run(bronze[feed], feed, runs))
        history = history_as_of(build_versions_by_run(events, feed), last_run.time)
        return {
            feed.silver: get_latest_state(events.drop("seen_at"), feed),
            feed.history: history,
            feed.dimension: materialize(feed.dimension, build_dimension(history, feed)),
        }

    feed_results = run_in_parallel(
        bronze[TRANSACTIONS].sparkSession, build_feed_datasets, FEEDS
    )
    datasets = {name: df for result in feed_results for name, df in result.items()}
    customers = datasets["dim_customers"]
    accounts = datasets["dim_accounts"]
    fact = materialize(
        "fact_transactions",
        build_fact(datasets["stg_transactions"], accounts, last_run.time),
    )
    return (
        datasets | {"fact_transactions": fact} | build_marts(customers, accounts, fact)
    )
