"""Hourly transaction count forecasting.

The model multiplies a linear trend in bank-wide weekly volume by the transaction type's share and
by day-of-week and hour-of-day seasonal factors. Each factor is averaged over many hours, so the
product is far less noisy than any single historical hourly count.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerlake.functions.times import MICROSECOND, time_literal, count_whole_units
from tellerlake.functions.values import histogram
from tellerlake.operators.frames import alias_columns
from tellerlake.session import checkpointed
from tellerlake.sources.inputs import read_input

HOUR = timedelta(hours=1)
WEEK_HOURS = 7 * 24

# Half-life of the exponential decay used to weight past weeks.
HALF_LIFE_WEEKS = 6

# Prior weight, in transactions, for shrinking a type's seasonality towards the bank-wide pattern.
PRIOR_TRANSACTIONS = 5_000


def build_hourly_history(transactions: DataFrame, cutoff: datetime) -> DataFrame:
    """Count transactions by type and hour before ``cutoff``. Hours and weeks count back from -1."""
    cutoff_ts = time_literal(cutoff)
    hour_offset = -1 - count_whole_units(
        cutoff_ts - F.col("transaction_date") - F.lit(MICROSECOND), HOUR
    )
    return (
        transactions.filter(F.col("transaction_date") < cutoff_ts)
        .groupBy("transaction_type", hour_offset.alias("hour"))
        .count()
        .selectExpr(
            "*",
            f"floor(hour / {WEEK_HOURS}) AS week",
            f"pow(2, week / {HALF_LIFE_WEEKS}) AS weight",
        )
    )


def forecast_counts(transactions: DataFrame, cutoff: datetime, hours: int) -> DataFrame:
    """Forecast hourly counts by type for ``hours`` from ``cutoff``, alongside last week's counts."""
    history = checkpointed(build_hourly_history(transactions, cutoff))
    profile = F.struct(
        *alias_columns(
            total="sum(count)",
            recent="sum(count * weight)",
            by_day=histogram("pmod(floor(hour / 24), 7)", 7, "count"),
            by_hour=histogram("pmod(hour, 24)", 24, "count"),
        )
    )
    forecast_grid = (
        history.groupBy("transaction_type")
        .agg(profile.alias("own"))
        .withColumns(
            {
                "bank": history.select(profile).scalar(),
                "trend": _fit_trend(history).scalar(),
            }
        )
        .selectExpr("*", f"explode(sequence(0, {hours - 1:d})) AS hour")
    )
    volume_expr = (
        f"greatest(trend.level + trend.slope * (hour + 0.5) / {WEEK_HOURS}, 0)"
    )
    seasonality_expr = f"{_smoothed_share_sql('by_day', 'int(hour DIV 24 % 7)')} * {_smoothed_share_sql('by_hour', 'hour % 24')}"
    predictions = forecast_grid.select(
        "transaction_type",
        *alias_columns(
            forecast_hour=time_literal(cutoff) + F.col("hour") * F.lit(HOUR),
            predicted_count=f"{volume_expr} * nvl(try_divide(own.recent, bank.recent), 0) * {seasonality_expr}",
            hour=f"hour % {WEEK_HOURS} - {WEEK_HOURS}",
        ),
    )
    return predictions.join(history, ["transaction_type", "hour"], "left").selectExpr(
        "transaction_type",
        "forecast_hour",
        "nvl(count, 0) AS last_week_count",
        "predicted_count",
    )


def _smoothed_share_sql(histogram_field: str, index_expr: str) -> str:
    prior_expr = (
        f"{PRIOR_TRANSACTIONS} * bank.{histogram_field}[{index_expr}] / bank.total"
    )
    return f"(own.{histogram_field}[{index_expr}] + {prior_expr}) / (own.total + {PRIOR_TRANSACTIONS})"


def _fit_trend(history: DataFrame) -> DataFrame:
    """Fit a weighted least-squares line to weekly volumes. ``level`` is its value at the cutoff."""
    weekly_volumes = (
        history.groupBy("week", "weight")
        .agg(*alias_columns(count="sum(count)"))
        .withColumn("first_hour", history.selectExpr("min(hour)").scalar())
        # The first week may be partial, so scale up its count and reduce its weight.
        .selectExpr("*", f"least(week + 1 - first_hour / {WEEK_HOURS}, 1) AS covered")
        .selectExpr("week + 0.5D AS x", "count / covered AS y", "weight * covered AS w")
    )
    moments = {"x": "x", "y": "y", "xx": "x * x", "xy": "x * y"}
    return (
        weekly_volumes.select(
            *alias_columns(
                **{
                    name: f"try_divide(sum(w * {expr}), sum(w))"
                    for name, expr in moments.items()
                }
            )
        )
        # The +1 is a ridge penalty that shrinks the slope when there are few weeks of history.
        .selectExpr("*", "(xy - x * y) / (xx - x * x + 1) AS slope").selectExpr(
            "struct(y - slope * x AS level, slope)"
        )
    )


def transaction_volume_forecast(
    spark: SparkSession,
    data_dir: str,
    cutoff: datetime = datetime(2025, 4, 17),
    hours: int = 2 * WEEK_HOURS,
) -> DataFrame:
    """Forecast hourly transaction counts per type, for capacity planning."""
    return forecast_counts(
        read_input(spark, data_dir, "src_transactions"), cutoff, hours
    )
