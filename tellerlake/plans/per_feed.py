"""Helpers for running a job across all three feeds."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession

from tellerlake.feeds import FEEDS, Feed
from tellerlake.operators.frames import union_all
from tellerlake.sources.inputs import read_all_bronze, read_bronze


def union_feeds(dfs_by_feed: Mapping[Feed, DataFrame]) -> DataFrame:
    """Union batch or streaming DataFrames, adding ``table_name`` to identify each row's feed."""
    return union_all(
        df.selectExpr(f"'{feed.name}' AS table_name", "*")
        for feed, df in dfs_by_feed.items()
    )


def for_each_feed(
    spark: SparkSession,
    data_dir: str,
    transform: Callable[[DataFrame, Feed], DataFrame],
) -> DataFrame:
    """Apply ``transform`` to each bronze table and union the results."""
    tables = read_all_bronze(spark, data_dir)
    return union_feeds(
        {feed: transform(bronze, feed) for feed, bronze in tables.items()}
    )


def read_bronze_union(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and union the three bronze tables without parsing them."""
    return union_feeds({feed: read_bronze(spark, data_dir, feed) for feed in FEEDS})
