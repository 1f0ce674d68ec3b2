"""Declarative data-quality checks evaluated in a single pass.

Each dataset is scanned once, regardless of the number of checks. A row emits one entry for every
check it may violate, and a single aggregation counts the entries per check and value. The same
aggregation checks referential integrity, because each parent row emits an entry that marks its key
as valid. Datasets are never joined, and skewed values are pre-aggregated before the shuffle.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerlake.functions.values import zero_if_null
from tellerlake.operators.frames import literal_table, alias_columns, union_all

Datasets = Mapping[str, DataFrame]


@dataclass(frozen=True)
class Check:
    """A data-quality assertion about one column of a dataset.

    Rows matching the SQL predicate ``suspect`` are grouped by the ``reported`` column. A group is
    a violation if it has more than ``tolerated_rows`` rows, unless its value is in ``accepted`` or
    in the same column of the ``parent`` dataset. The failure count is the number of violating
    rows, or of distinct violating values if ``counts_values`` is set.
    """

    name: str
    dataset: str
    column: str
    suspect: str
    reported: str
    tolerated_rows: int = 0
    accepted: tuple[object, ...] = ()
    parent: str | None = None
    counts_values: bool = False


def row_check(name: str, dataset: str, column: str, offends: str, row_id: str) -> Check:
    """Build a check that fails rows matching the SQL predicate ``offends``, reported by ``row_id``."""
    return Check(name, dataset, column, offends, row_id)


def not_null(dataset: str, column: str, row_id: str) -> Check:
    """Build a check that the column contains no nulls."""
    return row_check("not_null", dataset, column, f"{column} IS NULL", row_id)


def unique(
    dataset: str, column: str, name: str = "unique", among: str | None = None
) -> Check:
    """Build a uniqueness check over the rows matching ``among`` (non-null values by default)."""
    predicate = among or f"{column} IS NOT NULL"
    return Check(
        name, dataset, column, predicate, column, tolerated_rows=1, counts_values=True
    )


def accepted_values(dataset: str, column: str, values: Sequence[object]) -> Check:
    """Build a check that every non-null value is one of ``values``."""
    return Check(
        "accepted_values",
        dataset,
        column,
        suspect=f"{column} IS NOT NULL",
        reported=column,
        accepted=tuple(values),
        counts_values=True,
    )


def relationship_check(
    dataset: str,
    column: str,
    parent: str,
    name: str = "relationships",
    required: bool = False,
) -> Check:
    """Build a foreign key check against the same column of ``parent``.

    Nulls pass unless ``required`` is set.
    """
    predicate = "true" if required else f"{column} IS NOT NULL"
    return Check(name, dataset, column, predicate, column, parent=parent)


def get_required_datasets(checks: Sequence[Check]) -> list[str]:
    """Return the names of the datasets referenced by ``checks``."""
    names = (name for check in checks for name in (check.dataset, check.parent) if name)
    return list(dict.fromkeys(names))


def prescreen_unique_checks(datasets: Datasets, checks: Sequence[Check]) -> list[Check]:
    """Return ``checks``, short-circuiting uniqueness checks on ``datasets`` with no duplicate hash.

    Unique hashes imply unique values, so the results are unchanged, and a unique column shuffles
    eight bytes per row instead of its full text.
    """
    hashes = {
        check_id: datasets[check.dataset]
        .filter(check.suspect)
        .selectExpr(
            f"{check_id} AS check",
            f"xxhash64(CAST({check.reported} AS string)) AS hash",
        )
        for check_id, check in enumerate(checks)
        if check.tolerated_rows > 0 and check.dataset in datasets
    }
    if not hashes:
        return list(checks)
    duplicates = (
        union_all(hashes.values()).groupBy("check", "hash").count().filter("count > 1")
    )
    passed_ids = hashes.keys() - {
        check_id for (check_id,) in duplicates.select("check").distinct().collect()
    }
    return [
        replace(c, suspect="false") if i in passed_ids else c
        for i, c in enumerate(checks)
    ]


def find_violations(
    datasets: Datasets, checks: Sequence[Check], violations: DataFrame | None = None
) -> DataFrame:
    """Return one row per check and violating ``bad_value`` (as a string), with its ``row_count``."""
    violations = (
        offending_values(datasets, checks) if violations is None else violations
    )
    return violations.join(
        F.broadcast(_build_check_catalog(violations.sparkSession, checks)), "check"
    ).select("check_name", "dataset", "column_name", "bad_value", "row_count")


def build_check_report(
    datasets: Datasets, checks: Sequence[Check], violations: DataFrame | None = None
) -> DataFrame:
    """Return the ``failures`` count and ``passed`` flag of every check, including passing ones."""
    violations = (
        offending_values(datasets, checks) if violations is None else violations
    )
    totals = violations.groupBy("check").agg(
        *alias_columns(bad_values="count(*)", bad_rows="sum(row_count)")
    )
    failures = zero_if_null(F.expr("IF(counts_values, bad_values, bad_rows)"))
    return (
        _build_check_catalog(totals.sparkSession, checks)
        .join(totals, "check", "left")
        .select(
            "check_name",
            "dataset",
            "column_name",
            failures.alias("failures"),
            (failures == 0).alias("passed"),
        )
    )


def find_duplicate_keys(df: DataFrame, key: str) -> DataFrame:
    """Return the values of ``key`` that occur in more than one row, with their ``count``."""
    return df.groupBy(key).count().filter("count > 1")


def find_orphans(
    children: DataFrame, column: str, parents: DataFrame, parent_key: str
) -> DataFrame:
    """Return the child rows whose ``column`` is null or has no matching parent key."""
    return children.join(
        parents.select(F.col(parent_key).alias(column)), column, "left_anti"
    )


def _build_check_catalog(spark: SparkSession, checks: Sequence[Check]) -> DataFrame:
    return literal_table(
        spark,
        check=list(range(len(checks))),
        check_name=[check.name for check in checks],
        dataset=[check.dataset for check in checks],
        column_name=[check.column for check in checks],
        counts_values=[check.counts_values for check in checks],
    )


def offending_values(datasets: Datasets, checks: Sequence[Check]) -> DataFrame:
    """Count the violating rows per check and value.

    A job that calls both `build_check_report` and `find_violations` should materialize this
    result and pass it to each.
    """
    entries = union_all(
        datasets[name].select(F.inline(F.array(*_votes(name, checks))))
        for name in get_required_datasets(checks)
    )
    tolerated_rows = F.get(F.lit([check.tolerated_rows for check in checks]), "check")
    return (
        entries.filter("check IS NOT NULL")
        .groupBy("check", "bad_value")
        .agg(F.count("*").alias("row_count"), F.bool_or("excuses").alias("excused"))
        .filter(~F.col("excused") & (F.col("row_count") > tolerated_rows))
    )


def _votes(dataset: str, checks: Sequence[Check]) -> list[Column]:
    entries = []
    for check_id, check in enumerate(checks):
        if check.dataset == dataset:
            entry = _build_check_entry(
                check_id, check.suspect, check.reported, excuses=False
            )
            if check.accepted:
                entry = F.when(~F.col(check.column).isin(*check.accepted), entry)
            entries.append(entry)
        if check.parent == dataset:
            entries.append(
                _build_check_entry(
                    check_id, f"{check.column} IS NOT NULL", check.column, excuses=True
                )
            )
    return entries


def _build_check_entry(
    check_id: int, condition: str, column: str, excuses: bool
) -> Column:
    fields = f"{check_id} AS check, CAST({column} AS string) AS bad_value, {excuses} AS excuses"
    return F.expr(f"CASE WHEN {condition} THEN struct({fields}) END")
