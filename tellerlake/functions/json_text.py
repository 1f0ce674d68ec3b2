"""Strict JSON parsing for string columns.

Spark's parsers stop after the first value and ignore trailing content. To detect this, the input
is parsed inside a wrapper that ends with a checksum of the input. The parser finds the checksum
in the expected position only if the input is exactly one JSON value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerlake.functions.values import prevent_inlining

_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "rejected",
}


def _variant_with_checksum_sql(text: str) -> str:
    return f"try_parse_json(concat('[', {text}, ',', xxhash64({text}), ']'))"


def _checksum_matches(wrapper_sql: str, text: str) -> Column:
    return F.expr(
        f"try_variant_get({wrapper_sql}, '$[1]', 'bigint') <=> xxhash64({text})"
    )


def is_well_formed(text: str) -> Column:
    """Check that the column holds a single JSON value of any type, with no duplicate keys."""
    return _checksum_matches(_variant_with_checksum_sql(text), text)


def is_json(text: str) -> Column:
    """Like `is_well_formed`, but allow duplicate keys."""
    parsed = F.array(_parse_with_checksum(text, "string"))
    is_single_value = F.exists(
        parsed, lambda wrapper: _is_single_json_value(wrapper, text)
    )
    return is_single_value.eqNullSafe(True)


def get_json_field_text(text: str, field_name: str) -> Column:
    """Extract a field from a small JSON object as a string."""
    return F.when(
        is_well_formed(text), F.from_json(text, f"`{field_name}` string")[field_name]
    )


def exact_amount_text(parsed: Column, text: str, path: str) -> Column:
    """Return the amount at ``path`` as a string, accurate to the cent.

    ``parsed`` is the field from `with_json_object`, where JSON numbers become strings via a double.
    The precision loss can affect the cents only for results in scientific notation or on a
    half-cent boundary, so only those are reparsed.
    """
    is_ambiguous = parsed.contains("E") | (F.substring(parsed, -4, 1) == ".")
    return _reparse_if_ambiguous(parsed, text, path, is_ambiguous)


def exact_integer_text(parsed: Column, text: str, path: str) -> Column:
    """Like `exact_amount_text`, but for a number that will be rounded to an integer."""
    return _reparse_if_ambiguous(
        parsed, text, path, parsed.contains("E") | parsed.endswith(".5")
    )


def _reparse_if_ambiguous(
    parsed: Column, text: str, path: str, is_ambiguous: Column
) -> Column:
    exact_value = F.try_variant_get(F.try_parse_json(text), f"$.{path}", "string")
    return F.coalesce(F.when(is_ambiguous, exact_value), parsed)


def _parse_with_checksum(text: str, schema: str) -> Column:
    wrapped = F.expr(
        f"""concat('{{"values":[', {text}, '],"seal":', xxhash64({text}), '}}')"""
    )
    return F.from_json(
        wrapped,
        f"values array<{schema}>, seal bigint, rejected string",
        _STRICT_JSON_OPTIONS,
    )


def _is_single_json_value(wrapper: Column, text: str) -> Column:
    return (wrapper["seal"] == F.xxhash64(text)) & (F.size(wrapper["values"]) == 1)


def with_json_object(
    df: DataFrame, output_col: str, text: str, schema: str
) -> DataFrame:
    """Parse the column ``text`` once into the struct type ``schema`` and add it as ``output_col``.

    The result is null unless the input is a single JSON object. A schema mismatch nulls only the
    affected field.
    """
    is_single_value = _is_single_json_value(F.col(output_col), text)
    # Spark marks both syntax errors and schema mismatches as corrupt; reparse only those few rows.
    has_valid_syntax = F.isnull(f"{output_col}.rejected") | is_well_formed(text)
    value = F.when(
        is_single_value & has_valid_syntax, F.expr(f"get({output_col}.values, 0)")
    )
    wrapped_df = df.withColumn(
        output_col, prevent_inlining(_parse_with_checksum(text, schema))
    )
    # Inlining these checks into a filter generates a method too large for the JVM to compile.
    return wrapped_df.withColumn(output_col, prevent_inlining(value))


def with_json_field(
    df: DataFrame, output_col: str, text: str, field_name: str
) -> DataFrame:
    """Extract a top-level field of any type from ``text`` into the variant column ``output_col``.

    For duplicate keys the last value is used, as in `with_json_object`.
    """
    value = F.try_variant_get(output_col, f"$[0].{field_name}", "variant")
    # The variant parser rejects duplicate keys, so fall back to parsing those few rows as a map.
    entries_sql = f"map_entries(from_json({text}, '`{field_name}` map<string, variant>').`{field_name}`)"
    is_last_sql = (
        "NOT array_contains(slice(found.key, place + 2, size(found)), entry.key)"
    )
    dedup_sql = (
        f"found -> map_from_entries(filter(found, (entry, place) -> {is_last_sql}))"
    )
    fallback_value = F.expr(
        f"to_variant_object(transform(array({entries_sql}), {dedup_sql})[0])"
    )
    return df.withColumn(
        output_col, prevent_inlining(F.expr(_variant_with_checksum_sql(text)))
    ).withColumn(
        output_col,
        F.when(_checksum_matches(output_col, text), value).when(
            is_json(text), fallback_value
        ),
    )


def json_type(value: Column | str) -> Column:
    """Return the JSON type of a variant: string, number, boolean, null, array or object."""
    spark_type = F.schema_of_variant(value)
    return (
        F.when(spark_type == "VOID", "null")
        .when(spark_type.isin("STRING", "BOOLEAN"), F.lower(spark_type))
        .when(spark_type.startswith("ARRAY"), "array")
        .when(spark_type.startswith("OBJECT"), "object")
        .otherwise("number")
    )
