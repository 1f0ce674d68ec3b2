"""Test the iterative graph jobs against brute-force reference implementations."""

import re
from collections import Counter, defaultdict

import pytest

from tellerlake import definitions
from tests import brute_force
from tests.comparing import records, run_sql, to_sorted_tuples

pytestmark = pytest.mark.parametrize("folder", ["sample", "odd", "empty"])


@pytest.fixture
def transfers(data_dir):
    completed_transfers_sql = """
        SELECT account_id, related_account_id, amount FROM src_transactions
        WHERE transaction_type = 'TRANSFER' AND transaction_status = 'COMPLETED'
            AND account_id <> related_account_id
    """
    return to_sorted_tuples(run_sql(data_dir, completed_transfers_sql))


@pytest.mark.parametrize("job", ["transfer_components"])
def test_connected_components(result, transfers):
    components = brute_force.groups(
        (sender, receiver) for sender, receiver, _ in transfers
    )
    amounts = Counter()
    for sender, _, amount in transfers:
        amounts[components[sender]] += amount
    expected = [
        (account, min(members), len(members), amounts[members])
        for account, members in components.items()
    ]
    assert to_sorted_tuples(result) == sorted(expected)


@pytest.mark.parametrize("job", ["transfer_rank"])
def test_page_rank(result, transfers):
    weights = Counter()
    for sender, receiver, amount in transfers:
        if amount > 0:
            weights[sender, receiver] += float(amount)
    expected = brute_force.page_rank(weights, iterations=20, damping=0.85)
    assert len(result) == len(expected)
    assert dict(to_sorted_tuples(result)) == pytest.approx(expected, rel=1e-10)


@pytest.mark.parametrize("job", ["transfer_communities"])
def test_communities_cover_all_vertices_with_correct_metrics(result, transfers):
    community_ids = dict(to_sorted_tuples(result, "account_id", "community_id"))
    members_by_community = defaultdict(set)
    internal_edges = Counter()
    total_degree = Counter()
    for *edge, _ in transfers:
        for vertex in edge:
            members_by_community[community_ids[vertex]].add(vertex)
            total_degree[community_ids[vertex]] += 1
        internal_edges[community_ids[edge[0]]] += (
            community_ids[edge[0]] == community_ids[edge[1]]
        )
    assert to_sorted_tuples(result) == sorted(
        (
            account,
            min(members),
            len(members),
            internal_edges[community],
            2 * internal_edges[community] / total_degree[community],
        )
        for community, members in members_by_community.items()
        for account in members
    )


@pytest.mark.parametrize("job", ["customer_identity_clusters"])
def test_identity_clusters(result, data_dir):
    customers_by_match_key = defaultdict(set)
    for event in records(data_dir, definitions.sql("cdc_flatten_customers")):
        if (customer := event["customer_id"]) is None:
            continue
        customers_by_match_key["alone", customer].add(customer)
        if "@" in (email := event["email"] or ""):
            customers_by_match_key["email", email.strip(" ").encode().lower()].add(
                customer
            )
        if len(digits := re.sub("[^0-9]", "", event["phone"] or "")) >= 7:
            customers_by_match_key["phone", digits].add(customer)
    clusters = brute_force.groups(customers_by_match_key.values())
    expected = [
        (customer, min(members), len(members)) for customer, members in clusters.items()
    ]
    assert to_sorted_tuples(result) == sorted(expected)
