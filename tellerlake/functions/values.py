"""Casts, surrogate keys, aggregates and row comparisons."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

from tellerlake.functions.times import parse_iso_time

MONEY_TOTAL_TYPE = "decimal(28,2)"
NULL_KEY_PART = "_null_"


def prevent_inlining(expression: Column) -> Column:
    """Wrap ``expression`` in a generator so that Catalyst cannot inline it.

    Catalyst inlines projections into the filters and join keys that use them, but not generators.
    """
    return F.explode(F.array(expression))


def decode_utf8(data: Column) -> Column:
    """Decode UTF-8 bytes, replacing invalid sequences with U+FFFD. Return null for empty input."""
    return F.when(F.length(data) > 0, F.make_valid_utf8(data.cast("string")))


def lenient_cast(text: Column, data_type: str) -> Column:
    """Cast a string column, returning null on failure. Numbers are rounded half away from zero."""
    if data_type == "timestamp_ntz":
        return parse_iso_time(text)
    if data_type == "bigint":
        # A direct cast would reject fractions and scientific notation.
        return text.try_cast("decimal(38,0)").try_cast(data_type)
    return text.try_cast(data_type)


def strict_cast(value: Column, data_type: str) -> Column:
    """Cast a value, failing the job on overflow or invalid input regardless of ANSI mode."""
    converted = value.try_cast(data_type)
    error_message = F.concat(value.cast("string"), F.lit(f" does not fit {data_type}"))
    cast_failed = value.isNotNull() & converted.isNull()
    return F.when(cast_failed, F.raise_error(error_message)).otherwise(converted)


def surrogate_key(*cols: Column) -> Column:
    """Return the MD5 hash of ``cols``, cast to strings and joined by hyphens."""
    key_parts = [F.coalesce(col.cast("string"), F.lit(NULL_KEY_PART)) for col in cols]
    return F.md5(F.concat_ws("-", *key_parts))


def zero_if_null(value: Column | str) -> Column:
    """Return ``value``, or 0 if it is null."""
    return F.coalesce(value, F.lit(0))


def money_total(amount_sql: str, where: str = "true") -> Column:
    """Sum ``amount_sql`` over rows matching ``where``, returning 0 instead of a null sum."""
    return F.expr(
        f"CAST(coalesce(sum({amount_sql}) FILTER (WHERE {where}), 0) AS {MONEY_TOTAL_TYPE})"
    )


def differing_fields(left: str, right: str, field_names: Iterable[str]) -> Column:
    """Return the comma-separated names of fields that differ between two structs (null-safe)."""
    diff_exprs = (
        f"IF({left}.{name} <=> {right}.{name}, NULL, '{name}')" for name in field_names
    )
    return F.expr(f"concat_ws(',', {', '.join(diff_exprs)})")


def histogram(bin_index: str, num_bins: int, weight: str = "1") -> Column:
    """Aggregate into an array of the total ``weight`` for each zero-based ``bin_index``."""
    bin_totals = (f"sum(IF({bin_index} = {i}, {weight}, 0))" for i in range(num_bins))
    return F.expr(f"array({', '.join(bin_totals)})")
