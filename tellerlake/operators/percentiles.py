"""Exact percentiles for groups of any size.

Spark's built-in exact percentile holds an entire group in one task's memory. This module counts
equal values map-side, ranks them with `scan`, and selects the percentile with a regular aggregate.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerlake.operators.frames import alias_columns
from tellerlake.operators.scan import key_total, running_sum, scan


def rank_distinct_values(
    df: DataFrame, keys: Sequence[str], value_col: str, *extra_aggs: Column
) -> DataFrame:
    """Return one row per key and distinct ``value_col``, with its ``frequency`` and ``extra_aggs``.

    ``value_count`` is the key's number of non-null values, and ``rank`` is how many of those are
    less than or equal to this value.
    """
    frequencies = df.groupBy(*keys, value_col).agg(
        *alias_columns(frequency="count(*)"), *extra_aggs
    )
    non_null_count = F.expr(f"nvl2({value_col}, frequency, 0)")
    return scan(
        frequencies,
        keys,
        [value_col],
        rank=running_sum(non_null_count),
        value_count=key_total(non_null_count),
    )


def percentile(value_col: str, percent: int) -> Column:
    """Return an aggregate for the nearest-rank percentile over `rank_distinct_values` output.

    The rank is rounded up, so the 50th percentile is the lower of two middle values. The result is
    null for a key that has only nulls.
    """
    return F.expr(
        f"min({value_col}) FILTER (WHERE rank * 100 >= value_count * {percent:d})"
    )
