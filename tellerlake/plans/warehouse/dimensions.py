"""SCD2 customer and account dimensions, with a stable surrogate key for each version."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerlake.feeds import ACCOUNTS, CUSTOMERS, Feed
from tellerlake.functions.times import format_timestamp_micros
from tellerlake.functions.values import surrogate_key
from tellerlake.operators.frames import alias_columns
from tellerlake.plans.warehouse.snapshots import backfilled_history, history_table
from tellerlake.runs import DEFAULT_RUNS, Run
from tellerlake.sources.tables import output_path, publish


def build_dimension(history: DataFrame, feed: Feed) -> DataFrame:
    """Build one row per version. Keys hash the ID and ``valid_from``, so rebuilds preserve them."""
    version_key = surrogate_key(
        F.col(feed.key), format_timestamp_micros(F.col("valid_from"))
    )
    return history.select(
        version_key.alias(feed.key.replace("_id", "_sk")),
        *feed.fields,
        *alias_columns(
            effective_from="valid_from",
            effective_to="valid_to",
            is_current="valid_to IS NULL",
        ),
    )


def get_current_versions(dimension: DataFrame) -> DataFrame:
    """Return the current versions, at most one per business key."""
    return dimension.filter("is_current")


def backfill_dimension(
    spark: SparkSession, data_dir: str, feed: Feed, runs: Sequence[Run] = DEFAULT_RUNS
) -> DataFrame:
    """Compute a feed's dimension as of the last of ``runs``, in one pass over bronze."""
    return build_dimension(backfilled_history(spark, data_dir, feed, runs), feed)


def _publish_dimension(
    spark: SparkSession,
    data_dir: str,
    feed: Feed,
    runs: Sequence[Run],
    output_dir: str | None,
) -> DataFrame:
    """Publish a dimension from its stored history, backfilling ``runs`` only if none exists."""
    history = history_table(spark, output_path(spark, output_dir, feed.history), feed)
    if not history.writes():
        history.replace(backfilled_history(spark, data_dir, feed, runs), runs[-1].label)
        history.count_as_written(run.label for run in runs[:-1])
    return publish(build_dimension(history.read(), feed), feed.dimension, output_dir)


def dim_customers(
    spark: SparkSession,
    data_dir: str,
    runs: Sequence[Run] = DEFAULT_RUNS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish every customer version with its surrogate key, effective dates and current flag."""
    return _publish_dimension(spark, data_dir, CUSTOMERS, runs, output_dir)


def dim_accounts(
    spark: SparkSession,
    data_dir: str,
    runs: Sequence[Run] = DEFAULT_RUNS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish every account version with its surrogate key, effective dates and current flag."""
    return _publish_dimension(spark, data_dir, ACCOUNTS, runs, output_dir)
