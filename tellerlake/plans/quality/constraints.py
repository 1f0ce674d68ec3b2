"""Validation of replicated rows against the source database's constraints.

The source enforces these constraints, so any violation was introduced by the pipeline.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession

from tellerlake.feeds import ACCOUNTS, CUSTOMERS, FEEDS, TRANSACTIONS, Feed
from tellerlake.operators.checks import find_duplicate_keys, find_orphans
from tellerlake.operators.frames import lookup, union_all
from tellerlake.plans.warehouse.facts import prepare_fact_rows
from tellerlake.plans.warehouse.staging import read_silver
from tellerlake.plans.warehouse.store import Warehouse
from tellerlake.session import run_in_parallel, stored


@dataclass(frozen=True)
class Constraints:
    """Source constraints for one table. ``wrong_signs`` holds SQL predicates for violations."""

    dataset: str
    required: tuple[str, ...]
    max_lengths: Mapping[str, int]
    wrong_signs: Mapping[str, str] = field(default_factory=dict)
    unique: tuple[str, ...] = ()
    foreign_keys: Mapping[str, Feed] = field(default_factory=dict)


SOURCE_CONSTRAINTS = {
    CUSTOMERS: Constraints(
        "stg_customers",
        required=("first_name", "last_name", "email"),
        max_lengths={"first_name": 50, "last_name": 50, "email": 100, "phone": 20},
        unique=("email",),
    ),
    ACCOUNTS: Constraints(
        "stg_accounts",
        required=("customer_id", "account_type", "balance", "currency"),
        max_lengths={"account_type": 20, "currency": 3, "account_status": 20},
        wrong_signs={"balance": "balance < 0"},
        foreign_keys={"customer_id": CUSTOMERS},
    ),
    TRANSACTIONS: Constraints(
        "fact_transactions",
        required=("account_id", "transaction_type", "amount", "transaction_status"),
        max_lengths={"transaction_type": 20, "transaction_status": 20},
        wrong_signs={"amount": "amount <= 0"},
        foreign_keys={"account_id": ACCOUNTS, "related_account_id": ACCOUNTS},
    ),
}


def find_constraint_violations(
    replicas: Mapping[Feed, DataFrame], feed: Feed
) -> DataFrame:
    """Return one violation per row, column and failed rule. Nulls only violate ``required``."""
    df = replicas[feed]
    constraints = SOURCE_CONSTRAINTS[feed]
    id_exprs = (
        f"'{constraints.dataset}' AS dataset",
        f"CAST({feed.key} AS string) AS row_id",
    )

    def label_violation(column: str, rule: str) -> tuple[str, str]:
        return f"'{column}' AS column_name", f"'{rule}' AS broken_rule"

    row_rules = [
        *[(name, "required", f"{name} IS NULL") for name in constraints.required],
        *[
            (name, "too_long", f"length({name}) > {limit}")
            for name, limit in constraints.max_lengths.items()
        ],
        *[
            (name, "sign", condition)
            for name, condition in constraints.wrong_signs.items()
        ],
    ]
    checks_sql = ", ".join(
        f"IF({condition}, struct({', '.join(label_violation(column, rule))}), NULL)"
        for column, rule, condition in row_rules
    )
    violations = [
        df.selectExpr(*id_exprs, f"inline(array({checks_sql}))").dropna(
            subset="broken_rule"
        )
    ]
    for column in constraints.unique:
        non_null = df.dropna(subset=column)
        duplicates = lookup(
            non_null, find_duplicate_keys(non_null, column), [column], "left_semi"
        )
        violations.append(
            duplicates.selectExpr(*id_exprs, *label_violation(column, "duplicate"))
        )
    for column, parent in constraints.foreign_keys.items():
        orphans = find_orphans(
            df.dropna(subset=column), column, replicas[parent], parent.key
        )
        violations.append(
            orphans.selectExpr(*id_exprs, *label_violation(column, "reference"))
        )
    return union_all(violations)


def dq_source_constraints(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """List the replicated customers, accounts and transactions that violate source constraints."""

    def load_replica(feed: Feed) -> DataFrame:
        if warehouse_dir:
            return Warehouse(spark, warehouse_dir).read(
                SOURCE_CONSTRAINTS[feed].dataset
            )
        silver = read_silver(spark, data_dir, feed)
        return stored(
            (prepare_fact_rows(silver) if feed is TRANSACTIONS else silver).select(
                *feed.fields
            )
        )

    replicas = dict(zip(FEEDS, run_in_parallel(spark, load_replica, FEEDS)))
    return union_all(find_constraint_violations(replicas, feed) for feed in FEEDS)
