"""The 56 data quality checks that run at the end of every refresh."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from tellerlake.operators import checks
from tellerlake.operators.checks import Check

AcceptedValues = Mapping[tuple[str, str], Sequence[object]]

# Non-nullable columns per dataset. The first column identifies a violating row.
REQUIRED_COLUMNS = {
    "stg_customers": ("customer_id", "first_name", "last_name", "email"),
    "stg_accounts": ("account_id", "customer_id"),
    "stg_transactions": ("transaction_id", "account_id"),
    "dim_customers": ("customer_id", "customer_sk", "email"),
    "dim_accounts": ("account_id", "account_sk", "is_current"),
    "fact_transactions": (
        "transaction_id",
        "transaction_sk",
        "account_sk",
        "customer_id",
        "amount",
    ),
    "customer_summary": (
        "customer_id",
        "total_accounts",
        "current_total_balance",
        "total_transactions",
    ),
    "account_summary": ("account_id", "customer_id", "balance"),
    "fraud_monitoring": ("transaction_id",),
}

# Columns that must each be unique, per dataset.
UNIQUE_COLUMNS = {
    "stg_customers": ("customer_id",),
    "stg_accounts": ("account_id",),
    "stg_transactions": ("transaction_id",),
    "dim_customers": ("customer_sk",),
    "dim_accounts": ("account_sk",),
    "fact_transactions": ("transaction_sk", "transaction_id"),
    "customer_summary": ("customer_id",),
    "account_summary": ("account_id",),
    "fraud_monitoring": ("transaction_id",),
}

# Foreign key relationships as (child dataset, column, parent dataset).
RELATIONSHIPS = (
    ("stg_accounts", "customer_id", "stg_customers"),
    ("stg_transactions", "account_id", "stg_accounts"),
    ("dim_accounts", "customer_id", "dim_customers"),
    ("fact_transactions", "account_sk", "dim_accounts"),
    ("fact_transactions", "customer_id", "dim_customers"),
)

ACCOUNT_TYPES = ("Checking", "Savings")
TRANSACTION_TYPES = ("DEPOSIT", "WITHDRAWAL", "TRANSFER")
TRANSACTION_STATUSES = ("COMPLETED", "FAILED", "PENDING")

# Accepted values for each enumerated column. The fraud_flag list omits both flags that the mart
# raises, so any flagged transaction fails the run.
ACCEPTED_VALUES: AcceptedValues = {
    ("stg_accounts", "account_type"): ACCOUNT_TYPES,
    ("stg_accounts", "account_status"): ("Active", "Closed"),
    ("stg_transactions", "transaction_type"): TRANSACTION_TYPES,
    ("stg_transactions", "transaction_status"): TRANSACTION_STATUSES,
    ("dim_customers", "is_current"): (True, False),
    ("dim_accounts", "account_type"): ACCOUNT_TYPES,
    ("dim_accounts", "account_status"): ("Active", "Closed", "Frozen"),
    ("fact_transactions", "transaction_type"): TRANSACTION_TYPES,
    ("fact_transactions", "transaction_status"): TRANSACTION_STATUSES,
    ("fraud_monitoring", "fraud_flag"): ("NORMAL", "SUSPICIOUS", "HIGH_RISK"),
}

# Alternative for teams that do not want flagged transactions to fail the run.
ACCEPTED_VALUES_WITH_FRAUD_FLAGS: AcceptedValues = {
    **ACCEPTED_VALUES,
    ("fraud_monitoring", "fraud_flag"): ("NORMAL", "HIGH_VALUE", "HIGH_FREQUENCY"),
}

DUPLICATE_CURRENT = checks.unique(
    "dim_customers", "customer_id", name="duplicate_current", among="is_current"
)
NEGATIVE_BALANCE = checks.row_check(
    "negative_balance", "dim_accounts", "balance", "balance < 0", row_id="account_id"
)
ORPHAN_ACCOUNT = checks.relationship_check(
    "dim_accounts", "customer_id", "dim_customers", name="orphan_account", required=True
)
NONPOSITIVE_AMOUNT = checks.row_check(
    "nonpositive_amount",
    "fact_transactions",
    "amount",
    "amount <= 0",
    row_id="transaction_id",
)
BUSINESS_RULES = (
    DUPLICATE_CURRENT,
    NEGATIVE_BALANCE,
    ORPHAN_ACCOUNT,
    NONPOSITIVE_AMOUNT,
)

NOT_NULL_CHECKS = tuple(
    checks.not_null(dataset, column, row_id=columns[0])
    for dataset, columns in REQUIRED_COLUMNS.items()
    for column in columns
)
UNIQUE_CHECKS = tuple(
    checks.unique(dataset, column)
    for dataset, columns in UNIQUE_COLUMNS.items()
    for column in columns
)
RELATIONSHIP_CHECKS = tuple(
    checks.relationship_check(*relationship) for relationship in RELATIONSHIPS
)


def build_accepted_value_checks(
    accepted: AcceptedValues = ACCEPTED_VALUES,
) -> list[Check]:
    """Build one accepted-values check per enumerated column."""
    return [
        checks.accepted_values(*column, values) for column, values in accepted.items()
    ]


def build_warehouse_checks(accepted: AcceptedValues = ACCEPTED_VALUES) -> list[Check]:
    """Build the full suite of data quality checks."""
    return [
        *NOT_NULL_CHECKS,
        *UNIQUE_CHECKS,
        *build_accepted_value_checks(accepted),
        *RELATIONSHIP_CHECKS,
        *BUSINESS_RULES,
    ]
