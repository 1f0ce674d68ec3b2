"""JDBC reader for the initial CDC snapshot of the source database."""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerlake.feeds import ID, SOURCE_SCHEMA, Feed
from tellerlake.functions.times import to_utc_ntz


def range_predicates(key: str, bounds: list[str]) -> list[str]:
    """Build SQL predicates that range-partition ``key`` at the ascending literals in ``bounds``."""
    lower_clauses = [f"{key} IS NOT NULL", *[f"{key} >= {bound}" for bound in bounds]]
    upper_clauses = [f" AND {key} < {bound}" for bound in bounds] + [""]
    return [lower + upper for lower, upper in zip(lower_clauses, upper_clauses)]


def read_source_table(
    spark: SparkSession,
    url: str,
    feed: Feed,
    connections: int,
    table: str | None = None,
    properties: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read a feed's table in ``connections`` primary key ranges and cast it to the feed's schema.

    The ranges are read at slightly different times. Start CDC first so that changes made during
    the read are captured.
    """
    table = table or f"{SOURCE_SCHEMA}.{feed.name}"
    properties = dict(properties or {})
    split_indices = range(1, connections)
    if feed.fields[feed.key] == ID:
        bounds_query = f"(SELECT min({feed.key}) AS low, max({feed.key}) AS high FROM {table}) extent"
        min_id, max_id = (
            spark.read.jdbc(url, bounds_query, properties=properties).fillna(0).first()
        )
        bounds = [
            str(min_id + (max_id - min_id + 1) * i // connections)
            for i in split_indices
        ]
    else:
        bounds = [
            f"'{uuid.UUID(int=2**128 * i // connections)}'" for i in split_indices
        ]

    predicates = range_predicates(feed.key, bounds)
    df = spark.read.jdbc(url, table, predicates=predicates, properties=properties)
    ntz_cols = {
        name: to_utc_ntz(F.col(name))
        for name, dtype in df.dtypes
        if dtype == "timestamp"
    }
    cast_exprs = [
        f"CAST({name} AS {dtype}) AS {name}" for name, dtype in feed.fields.items()
    ]
    return df.withColumns(ntz_cols).selectExpr(*cast_exprs)
