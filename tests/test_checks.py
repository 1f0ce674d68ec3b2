"""Tests that each data quality check reports its violations independently of other failures."""

from collections import Counter

import pytest

from tellerlake.operators import checks
from tellerlake.plans.quality import suite
from tellerlake.plans.quality.reports import find_business_rule_violations
from tests.building import create_df
from tests.comparing import to_sorted_tuples

CHECKS = [
    checks.not_null("children", "parent", row_id="id"),
    checks.unique("children", "kind"),
    checks.accepted_values("children", "kind", ["a"]),
    checks.relationship_check("children", "parent", "parents"),
    checks.unique("children", "id"),
]


@pytest.fixture
def family(spark):
    children = [
        (1, 1, "a"),
        (2, 9, "A"),
        (3, 9, "A"),
        (4, None, ""),
        (5, 1, None),
        (6, 1, None),
    ]
    return {
        "children": create_df(spark, "id int, parent int, kind string", children),
        "parents": create_df(spark, "parent int", [(1,), (1,), (2,), (None,)]),
    }


def test_finds_violations_for_each_check_type(family):
    assert to_sorted_tuples(
        checks.find_violations(family, CHECKS), "check_name", "bad_value", "row_count"
    ) == [
        ("accepted_values", "", 1),
        ("accepted_values", "A", 2),
        ("not_null", "4", 1),
        ("relationships", "9", 2),
        ("unique", "A", 2),
    ]


def test_report_counts_failing_rows_or_values_and_includes_passing_checks(family):
    assert to_sorted_tuples(
        checks.build_check_report(family, CHECKS).drop("dataset")
    ) == [
        ("accepted_values", "kind", 2, False),
        ("not_null", "parent", 1, False),
        ("relationships", "parent", 2, False),
        ("unique", "id", 0, True),
        ("unique", "kind", 1, False),
    ]


def test_prescreen_skips_only_unique_columns_and_preserves_results(family):
    screened = checks.prescreen_unique_checks(family, CHECKS)
    assert screened[:-1] == CHECKS[:-1] and screened[-1].suspect == "false"
    assert to_sorted_tuples(
        checks.build_check_report(family, screened)
    ) == to_sorted_tuples(checks.build_check_report(family, CHECKS))
    duplicate_null_checks = [checks.unique("children", "kind", among="id > 3")]
    assert (
        checks.prescreen_unique_checks(family, duplicate_null_checks)
        == duplicate_null_checks
    )


def test_suite_has_all_56_checks():
    check_counts = Counter(check.name for check in suite.build_warehouse_checks())
    assert check_counts.total() == 56
    assert check_counts >= Counter(
        not_null=27, unique=10, accepted_values=10, relationships=5
    )


def test_business_rule_violations_match_report_counts(spark):
    customers = [(1, True), (1, True), (2, True), (2, False), (3, False)]
    accounts = [("a", 1, 1, -1), ("b", 2, None, 0), ("c", 3, 9, None), ("d", 4, 3, 5)]
    datasets = {
        "dim_customers": create_df(
            spark, "customer_id int, is_current boolean", customers
        ),
        "dim_accounts": create_df(
            spark,
            "account_sk string, account_id int, customer_id int, balance int",
            accounts,
        ),
        "fact_transactions": create_df(
            spark,
            "transaction_id string, amount int",
            [("x", 0), ("y", None), ("z", 1)],
        ),
    }
    violations = find_business_rule_violations(datasets)
    assert to_sorted_tuples(
        violations, "check_name", "row_id", "account_sk", "observed"
    ) == [
        ("duplicate_current", "1", None, 2),
        ("negative_balance", "1", "a", -1),
        ("nonpositive_amount", "x", None, 0),
        ("orphan_account", "2", "b", None),
        ("orphan_account", "3", "c", None),
    ]
    report = checks.build_check_report(datasets, suite.BUSINESS_RULES)
    assert to_sorted_tuples(report, "check_name", "failures") == to_sorted_tuples(
        violations.groupBy("check_name").count()
    )
