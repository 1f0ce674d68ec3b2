"""Analyst verdicts from fraud reviews."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tellerlake.operators.frames import alias_columns


def aggregate_review_verdicts(reviews: DataFrame) -> DataFrame:
    """Return one row per transaction with a verdict, marked as fraud if any analyst confirmed it."""
    labeled_reviews = reviews.filter("is_fraud IS NOT NULL")
    return labeled_reviews.groupBy("transaction_id").agg(
        *alias_columns(is_fraud="bool_or(is_fraud)")
    )
