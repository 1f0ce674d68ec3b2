"""Validity interval checks for SCD Type 2 dimensions.

Versions start at the source's ``updated_at``, which is not guaranteed to be correct. In a
point-in-time join, gaps drop rows and overlaps duplicate them.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tellerlake.feeds import VERSIONED_FEEDS, Feed
from tellerlake.functions.times import time_literal
from tellerlake.operators.frames import union_all
from tellerlake.plans.warehouse.dimensions import backfill_dimension
from tellerlake.plans.warehouse.store import Warehouse


def find_invalid_intervals(dimension: DataFrame, feed: Feed) -> DataFrame:
    """Find versions with a null start, an inverted interval, or a gap or overlap with earlier ones.

    Each key has at most one version per run, which bounds the window partition size.
    """
    preceding_window = (
        Window.partitionBy(feed.key)
        .orderBy("effective_from", F.asc_nulls_last("effective_to"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    end = F.coalesce("effective_to", time_literal(datetime.max))
    return (
        dimension.withColumn("covered_until", F.max(end).over(preceding_window))
        .selectExpr(
            f"'{feed.dimension}' AS dataset",
            f"{feed.key} AS row_id",
            "effective_from",
            "effective_to",
            """CASE WHEN effective_from IS NULL THEN 'no_start'
                    WHEN effective_to < effective_from THEN 'inverted'
                    WHEN effective_from < covered_until THEN 'overlap'
                    WHEN effective_from > covered_until THEN 'gap' END AS finding""",
        )
        .dropna(subset="finding")
    )


def dq_history_integrity(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List the dimension versions that would drop or duplicate rows in a point-in-time join."""

    def load_dimension(feed: Feed) -> DataFrame:
        if warehouse_dir:
            return Warehouse(spark, warehouse_dir).read(feed.dimension)
        return backfill_dimension(spark, data_dir, feed)

    return union_all(
        find_invalid_intervals(load_dimension(feed), feed) for feed in VERSIONED_FEEDS
    )
