"""Deduplicate to one row per key.

Spark plans ``row_number() = 1`` as a window group limit on both sides of the shuffle, so each map
task emits one row per key regardless of skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Order = Sequence[Column | str]


def nulls_greatest(*columns: str) -> list[Column]:
    """Return sort expressions for ``columns`` that rank null above every value instead of below."""
    return [expr for column in columns for expr in (F.isnull(column), F.col(column))]


def latest_by_key(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Return the latest row for each key according to ``order_by``."""
    return _first_by_key(df, keys, [F.desc(expr) for expr in order_by])


def earliest_by_key(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    """Return the earliest row for each key according to ``order_by``."""
    return _first_by_key(df, keys, order_by)


def _first_by_key(df: DataFrame, keys: Sequence[str], order_by: Order) -> DataFrame:
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("_place", row_number).filter("_place = 1").drop("_place")
