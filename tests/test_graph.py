"""Graph algorithm tests on challenging topologies: long chains, hubs and parallel edges."""

from datetime import timedelta
from itertools import combinations, product
from random import Random

import pytest

from tellerlake.operators.frames import lookup
from tellerlake.operators.graph.communities import (
    run_local_moving_round,
    find_communities,
    modularity,
    to_undirected,
)
from tellerlake.operators.graph.components import connected_components
from tellerlake.operators.graph.pagerank import page_rank
from tellerlake.operators.graph.timed_paths import (
    find_earliest_arrivals,
    find_temporal_triangles,
)
from tellerlake.session import stored
from tests import brute_force
from tests.building import day, create_df
from tests.comparing import to_sorted_tuples

TEMPORAL_EDGE_SCHEMA = "src bigint, dst bigint, time timestamp_ntz"


def test_connected_components_on_long_chain_star_and_loops(spark):
    chain = [(n, n + 1) for n in range(1_000)]
    star = [(n, 9_000) for n in range(2_000, 2_500)]
    edges = create_df(
        spark, "src bigint, dst bigint", [*chain, *star, (-1, -2), (-2, -1), (-7, -7)]
    )
    assert to_sorted_tuples(connected_components(edges)) == [
        (-2, -2, 2),
        (-1, -2, 2),
        *[(n, 0, 1_001) for n in range(1_001)],
        *[(n, 2_000, 501) for n in [*range(2_000, 2_500), 9_000]],
    ]


def test_page_rank_is_independent_of_hub_sharding(spark):
    weights = {(0, n): float(n) for n in range(1, 40)} | {
        (n, n // 2): 1.0 for n in range(1, 20)
    }
    rows = [(*edge, weight) for edge, weight in weights.items()]
    edges = create_df(spark, "src bigint, dst bigint, weight double", rows)
    scores = dict(to_sorted_tuples(page_rank(edges, 4, 0.85, edges_per_shard=5)))
    assert scores == pytest.approx(brute_force.page_rank(weights, 4, 0.85), rel=1e-12)


def test_find_communities_recovers_cliques_despite_shared_hub(spark):
    cliques = [range(start, start + 6) for start in range(10, 70, 10)]
    clique_edges = [
        (*pair, 3) for clique in cliques for pair in combinations(clique, 2)
    ]
    hub_edges = [(vertex, 0, 1) for clique in cliques for vertex in clique]
    edges = create_df(
        spark, "src bigint, dst bigint, weight bigint", clique_edges + hub_edges
    )
    labels = dict(
        to_sorted_tuples(
            find_communities(stored(to_undirected(edges))), "vertex", "community"
        )
    )
    label_sets = [{labels[vertex] for vertex in clique} for clique in cliques]
    assert [len(clique_labels) for clique_labels in label_sets] == [1] * len(cliques)
    assert len(set().union(*label_sets)) == len(cliques)


def test_extra_local_moving_round_does_not_improve_modularity(spark):
    rng = Random(3)
    edges = [(rng.randrange(60), rng.randrange(60), 1) for _ in range(150)]
    edges_df = stored(
        to_undirected(create_df(spark, "src bigint, dst bigint, weight bigint", edges))
    )
    assignments = find_communities(edges_df)
    assert modularity(
        edges_df, run_local_moving_round(edges_df, assignments)
    ) <= modularity(edges_df, assignments)

    labels = dict(to_sorted_tuples(assignments, "vertex", "community"))
    edge_rows = to_sorted_tuples(edges_df)
    total_weight = sum(weight for *_, weight in edge_rows)
    internal_weight = sum(
        weight for src, dst, weight in edge_rows if labels[src] == labels[dst]
    )
    volumes = [
        sum(w for src, _, w in edge_rows if labels[src] == label)
        for label in set(labels.values())
    ]
    expected = internal_weight / total_weight - sum(
        (volume / total_weight) ** 2 for volume in volumes
    )
    assert (
        modularity(edges_df, assignments) == pytest.approx(expected) and expected > 0.25
    )


def test_temporal_triangles_prune_edge_pairs_that_cannot_close(spark, monkeypatch):
    start_days = {(0, 1): 0.0, (1, 2): 1.0, (2, 0): 3.5}
    edges = [
        (*edge, day(start + n / 10_000))
        for edge, start in start_days.items()
        for n in range(4000)
    ]
    joined_dfs = []

    def spy_lookup(*args):
        joined_dfs.append(lookup(*args))
        return joined_dfs[-1]

    monkeypatch.setattr("tellerlake.operators.graph.timed_paths.lookup", spy_lookup)
    triangles = find_temporal_triangles(
        create_df(spark, TEMPORAL_EDGE_SCHEMA, [*edges, (2, 0, day(0.5))]),
        timedelta(days=3),
    )
    assert triangles.isEmpty()
    assert next(
        df for df in joined_dfs if {"first", "second"} <= set(df.columns)
    ).isEmpty()


def test_earliest_arrival_can_take_more_hops_than_shortest_path(spark):
    seed_edges = create_df(
        spark, TEMPORAL_EDGE_SCHEMA, [(0, 1, day(5)), (0, 2, day(1))]
    )
    edges = [(2, 1, day(2)), (1, 3, day(3)), (3, 4, day(4)), (2, 5, day(1))]
    arrivals = find_earliest_arrivals(
        seed_edges, create_df(spark, TEMPORAL_EDGE_SCHEMA, edges), max_hops=3
    )
    assert to_sorted_tuples(arrivals) == [
        (1, 1, day(2)),
        (2, 1, day(1)),
        (3, 3, day(3)),
    ]


def test_temporal_triangles_match_brute_force(spark):
    rng = Random(11)
    vertices = [0, 0, 0, 1, 2, 3, 4, 5]
    edges = [
        (*rng.choices(vertices, k=2), day(rng.randrange(20) / 2), n) for n in range(120)
    ]
    expected = [
        (a[3], b[3], c[3])
        for a, b, c in product(edges, repeat=3)
        if (a[1], b[1], c[1]) == (b[0], c[0], a[0])
        and len({a[0], b[0], c[0]}) == 3
        and a[2] < b[2] < c[2] <= a[2] + timedelta(days=3)
    ]
    triangles = find_temporal_triangles(
        create_df(spark, f"{TEMPORAL_EDGE_SCHEMA}, id int", edges), timedelta(days=3)
    )
    assert expected
    assert (
        to_sorted_tuples(
            triangles.selectExpr("first.id a", "second.id b", "third.id c")
        )
        == expected
    )
