"""DataFrame helpers for unions, lookup joins, row counts and small literal tables."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def alias_columns(**expressions: Column | str) -> list[Column]:
    """Alias each column or SQL expression to its keyword name, for ``select`` and ``agg``."""
    return [
        F.expr(f"{expr} AS `{name}`") if isinstance(expr, str) else expr.alias(name)
        for name, expr in expressions.items()
    ]


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def lookup(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``df``, whose keys may be skewed, to ``lookup_df`` using null-safe equality.

    Adaptive query execution broadcasts ``lookup_df`` if it is small at runtime, and otherwise
    splits the skewed partitions of ``df``. Splitting requires each side to come directly from an
    exchange. A plain join would prevent that by reusing the partitioning of a ``lookup_df`` just
    aggregated by ``keys``; a null-safe join hashes different expressions, so it never reuses it.
    """
    key_aliases = {key: f"_lookup_{key}" for key in keys}
    join_condition = " AND ".join(
        f"`{key}` <=> `{alias}`" for key, alias in key_aliases.items()
    )
    joined = df.join(
        lookup_df.withColumnsRenamed(key_aliases), F.expr(join_condition), how
    )
    return joined.drop(*key_aliases.values())


def count_rows_by_key(key: str, groups: Sequence[str], **dfs: DataFrame) -> DataFrame:
    """Count each DataFrame's rows per ``key``. Every value in ``groups`` appears, even if empty."""
    spark = next(iter(dfs.values())).sparkSession
    flagged_dfs = [df.selectExpr(key, f"true AS {name}") for name, df in dfs.items()]
    counts = alias_columns(**{name: F.count(name) for name in dfs})
    return (
        union_all([literal_table(spark, **{key: groups}), *flagged_dfs])
        .groupBy(key)
        .agg(*counts)
    )


def literal_table(spark: SparkSession, **columns: Sequence[object]) -> DataFrame:
    """Create a small DataFrame of settings, such as the list of checks, from column values."""
    return spark.createDataFrame(pa.table(columns))
