"""Track each check's violations across runs as new, still open or resolved.

An unchanged failure count can hide new violations that offset resolved ones. The ``offender``
column holds a row ID or an invalid value, matching the check's violation report.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerlake.functions.times import time_literal
from tellerlake.operators import checks
from tellerlake.operators.frames import literal_table, alias_columns, union_all
from tellerlake.plans.quality.reports import find_business_rule_violations
from tellerlake.plans.quality.suite import BUSINESS_RULES
from tellerlake.plans.warehouse.refresh import iter_warehouse_runs
from tellerlake.plans.warehouse.store import Outcome, Warehouse
from tellerlake.runs import DEFAULT_RUNS, Run
from tellerlake.session import scratch
from tellerlake.sources.tables import Table

CHECK_KEY = ("check_name", "dataset", "column_name")
VIOLATION_KEY = (*CHECK_KEY, "offender")
CASE_SCHEMA = f"{' string, '.join(VIOLATION_KEY)} string, opened_at timestamp_ntz, resolved_at timestamp_ntz"


class TrackedWarehouse(Warehouse):
    """A warehouse that tracks violations using the same pass that builds the check report."""

    def check(self, run: Run, violation_counts: DataFrame | None = None) -> Outcome:
        if self.check_report.has(run.label):
            return super().check(run)
        with scratch(self.spark) as materialize:
            if violation_counts is None:
                violation_counts = materialize(self.offending_values(self.datasets()))
            result = super().check(run, violation_counts)
            track_violations(self, run, violation_counts)
        return result


def violation_table(warehouse: Warehouse) -> Table:
    """Return the table of violation cases, with the run times that opened and resolved them."""
    path = f"{warehouse.folder.path}/audit/offenders"
    return Table(
        warehouse.spark,
        path,
        CASE_SCHEMA,
        VIOLATION_KEY,
        final="resolved_at IS NOT NULL",
    )


def track_violations(
    warehouse: Warehouse, run: Run, violation_counts: DataFrame | None = None
) -> DataFrame:
    """Record violations in the data published by ``run`` and return metrics for all tracked runs.

    Idempotent per run. ``violation_counts`` takes the same precomputed counts as `Warehouse.check`.
    """
    metrics_table = Table(
        warehouse.spark, f"{warehouse.folder.path}/audit/violations_by_run"
    )
    if not metrics_table.has(run.label):
        cases = violation_table(warehouse)
        run_time = time_literal(run.time)
        with scratch(warehouse.spark) as materialize:
            violations = materialize(_count_violations(warehouse, violation_counts))
            changes = (
                union_all([violations, cases.read().filter("resolved_at IS NULL")])
                .groupBy(*VIOLATION_KEY)
                .agg(
                    *alias_columns(
                        offends="count(failures) > 0", since="min(opened_at)"
                    )
                )
                .filter("offends = (since IS NULL)")
            )
            resolved_at = F.when(~F.col("offends"), run_time)
            timestamps = alias_columns(
                opened_at=F.coalesce("since", run_time), resolved_at=resolved_at
            )
            cases.upsert(changes.select(*VIOLATION_KEY, *timestamps), run.label)
            metrics_table.append(
                _compute_check_metrics(warehouse, violations, cases.read(), run),
                run.label,
            )
    return metrics_table.read()


def _count_violations(
    warehouse: Warehouse, violation_counts: DataFrame | None
) -> DataFrame:
    """Return each check's violations with the number of ``failures`` each accounts for."""
    datasets = warehouse.datasets()
    generic_checks = [check for check in warehouse.suite if check not in BUSINESS_RULES]
    counts_values = F.col("check_name").isin(
        [c.name for c in generic_checks if c.counts_values]
    )
    failures = F.when(counts_values, 1).otherwise(F.col("row_count"))
    rule_keys = [
        f"{c.name} {c.dataset} {c.column}"
        for c in warehouse.suite
        if c in BUSINESS_RULES
    ]
    is_business_rule = F.concat_ws(" ", *CHECK_KEY).isin(rule_keys)
    value_violations = checks.find_violations(
        datasets, warehouse.suite, violation_counts
    ).filter(~is_business_rule)
    return value_violations.select(
        *CHECK_KEY, *alias_columns(offender="bad_value", failures=failures)
    ).union(
        find_business_rule_violations(datasets).selectExpr(*CHECK_KEY, "row_id", "1")
    )


def _compute_check_metrics(
    warehouse: Warehouse, violations: DataFrame, cases: DataFrame, run: Run
) -> DataFrame:
    run_time = time_literal(run.time)
    open_filter = "FILTER (WHERE resolved_at IS NULL)"
    key_values = zip(
        *((check.name, check.dataset, check.column) for check in warehouse.suite)
    )
    all_checks = literal_table(warehouse.spark, **dict(zip(CHECK_KEY, key_values)))
    aggregations = alias_columns(
        failures="nvl(sum(failures), 0)",
        offenders=f"count(opened_at) {open_filter}",
        new_offenders=F.count_if(F.col("opened_at") == run_time),
        resolved_offenders=F.count_if(F.col("resolved_at") == run_time),
        open_since=f"min(opened_at) {open_filter}",
    )
    check_metrics = (
        union_all([all_checks, violations, cases])
        .groupBy(*CHECK_KEY)
        .agg(*aggregations)
    )
    return check_metrics.select(run_time.alias("run_time"), "*")


def dq_violation_tracking(
    spark: SparkSession,
    data_dir: str,
    runs: Sequence[Run] = DEFAULT_RUNS,
    output_dir: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Count new, open and resolved violations per check after each run."""
    refreshes = iter_warehouse_runs(
        spark, data_dir, runs, output_dir, warehouse_dir, TrackedWarehouse
    )
    for warehouse, run in refreshes:
        metrics = track_violations(warehouse, run)
    return metrics
