"""Helpers for inspecting results and comparing them with DuckDB output for the same dataset."""

from __future__ import annotations

from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from tellerlake import definitions
from tellerlake.sources.tables import PUBLISHED, RETIRED, Table


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run ``sql`` in DuckDB with each table in ``data_dir`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{files}'")
        return pa.table(connection.sql(sql))


def records(data_dir: str, sql: str) -> list[dict]:
    """Return the result of `run_sql` as one dict per row."""
    return run_sql(data_dir, sql).to_pylist()


def count_finished_writes(table: Table) -> int:
    """Count all committed writes to ``table``, including superseded ones."""
    return len(table.folder.find(f"{{{PUBLISHED},{RETIRED}}}/*"))


def _to_arrow(table: pa.Table | DataFrame) -> pa.Table:
    return table.toArrow() if isinstance(table, DataFrame) else table


def to_sorted_tuples(table: pa.Table | DataFrame, *columns: str) -> list[tuple]:
    """Return rows as tuples sorted ascending with nulls first, optionally selecting ``columns``."""
    table = _to_arrow(table)
    rows = zip(*(table[name].to_pylist() for name in columns or table.column_names))
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def to_multiset(table: pa.Table | DataFrame) -> Counter:
    """Return rows as a multiset of tuples, with doubles rounded to 12 significant digits."""
    rows = zip(*(column.to_pylist() for column in _to_arrow(table).columns))
    return Counter(tuple(map(_round_if_float, row)) for row in rows)


def _round_if_float(value: object) -> object:
    if isinstance(value, dict):
        return tuple(map(_round_if_float, value.values()))
    return float(f"{value:.12g}") if isinstance(value, float) else value


def assert_same(actual: pa.Table | DataFrame, expected: pa.Table | DataFrame) -> None:
    """Assert that both tables have the same column names, types and rows, ignoring row order."""
    actual_table = _to_arrow(actual)
    expected_table = _to_arrow(expected)
    assert [(f.name, f.type) for f in actual_table.schema] == [
        (f.name, f.type) for f in expected_table.schema
    ]
    actual_rows = to_multiset(actual_table)
    expected_rows = to_multiset(expected_table)
    unexpected = actual_rows - expected_rows
    missing = expected_rows - actual_rows
    if unexpected or missing:
        raise AssertionError(
            f"{unexpected.total()} surplus rows, such as {list(unexpected)[:3]};"
            f" {missing.total()} missing rows, such as {list(missing)[:3]}"
        )


def assert_matches_definition(
    actual: pa.Table | DataFrame, name: str, data_dir: str
) -> None:
    """Assert that ``actual`` matches the result of the SQL definition ``name`` on ``data_dir``."""
    assert_same(actual, run_sql(data_dir, definitions.sql(name)))
