"""Data quality check results and the violating rows behind each failure.

The violation reports read the published warehouse in ``warehouse_dir``. If it is not set, they
use datasets backfilled from the bronze tables in ``data_dir``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tellerlake.feeds import MONEY
from tellerlake.operators import checks
from tellerlake.operators.checks import Check, Datasets
from tellerlake.operators.frames import union_all
from tellerlake.plans.quality import suite
from tellerlake.plans.warehouse.backfill import backfill_datasets
from tellerlake.plans.warehouse.store import Warehouse
from tellerlake.runs import DEFAULT_RUNS, Run
from tellerlake.sources.inputs import read_all_bronze
from tellerlake.sources.tables import output_path


def find_business_rule_violations(datasets: Datasets) -> DataFrame:
    """Return one row per customer, account version or transaction that violates a business rule."""
    customers = datasets["dim_customers"]
    accounts = datasets["dim_accounts"]
    duplicate_current = checks.find_duplicate_keys(
        customers.filter(suite.DUPLICATE_CURRENT.suspect), "customer_id"
    )
    overdrawn = accounts.filter(suite.NEGATIVE_BALANCE.suspect)
    orphan_accounts = checks.find_orphans(
        accounts, "customer_id", customers, "customer_id"
    )
    nonpositive = datasets["fact_transactions"].filter(suite.NONPOSITIVE_AMOUNT.suspect)
    return union_all(
        [
            _format_violations(
                duplicate_current,
                suite.DUPLICATE_CURRENT,
                "customer_id",
                observed="count",
            ),
            _format_violations(
                overdrawn, suite.NEGATIVE_BALANCE, "account_id", "account_sk", "balance"
            ),
            _format_violations(
                orphan_accounts, suite.ORPHAN_ACCOUNT, "account_id", "account_sk"
            ),
            _format_violations(
                nonpositive,
                suite.NONPOSITIVE_AMOUNT,
                "transaction_id",
                observed="amount",
            ),
        ]
    )


def _format_violations(
    df: DataFrame,
    check: Check,
    id_column: str,
    version_key: str = "NULL",
    observed: str = "NULL",
) -> DataFrame:
    return df.selectExpr(
        f"'{check.name}' AS check_name",
        f"'{check.dataset}' AS dataset",
        f"'{check.column}' AS column_name",
        f"CAST({id_column} AS string) AS row_id",
        f"CAST({version_key} AS string) AS account_sk",
        f"CAST({observed} AS {MONEY}) AS observed",
    )


def _load_datasets(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None
) -> Datasets:
    if warehouse_dir is None:
        return backfill_datasets(read_all_bronze(spark, data_dir), DEFAULT_RUNS)
    return Warehouse(spark, warehouse_dir).datasets()


def _find_violations(datasets: Datasets, selected_checks: Sequence[Check]) -> DataFrame:
    return checks.find_violations(datasets, selected_checks).drop("check_name")


def dq_report(
    spark: SparkSession,
    data_dir: str,
    accepted: suite.AcceptedValues = suite.ACCEPTED_VALUES,
    runs: Sequence[Run] = DEFAULT_RUNS,
    output_dir: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Run all 56 checks on a warehouse and report the failure count for each.

    The warehouse in ``warehouse_dir`` is not modified. If none is given, one is published first;
    a failing check logs that run as failed, but the report is still returned.
    """
    if warehouse_dir:
        datasets = Warehouse(spark, warehouse_dir).datasets()
        return checks.build_check_report(
            datasets, suite.build_warehouse_checks(accepted)
        )
    warehouse_path = output_path(spark, output_dir, "warehouse")
    warehouse = Warehouse(
        spark, warehouse_path, data_dir, suite.build_warehouse_checks(accepted)
    )
    warehouse.backfill(runs)
    return warehouse.check_report.read()


def dq_not_null(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List the IDs of rows that have a null in a required column."""
    violations = _find_violations(
        _load_datasets(spark, data_dir, warehouse_dir), suite.NOT_NULL_CHECKS
    )
    return violations.withColumnRenamed("bad_value", "row_id")


def dq_unique(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List duplicate values in columns that should be unique."""
    return _find_violations(
        _load_datasets(spark, data_dir, warehouse_dir), suite.UNIQUE_CHECKS
    )


def dq_accepted_values(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    accepted: suite.AcceptedValues = suite.ACCEPTED_VALUES,
) -> DataFrame:
    """List values in enumerated columns that are outside the accepted set."""
    datasets = _load_datasets(spark, data_dir, warehouse_dir)
    return _find_violations(datasets, suite.build_accepted_value_checks(accepted))


def dq_relationships(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List foreign keys that have no matching parent row."""
    return _find_violations(
        _load_datasets(spark, data_dir, warehouse_dir), suite.RELATIONSHIP_CHECKS
    )


def dq_business_rules(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List duplicate current customers, negative balances, orphan accounts and amounts <= 0."""
    return find_business_rule_violations(_load_datasets(spark, data_dir, warehouse_dir))
