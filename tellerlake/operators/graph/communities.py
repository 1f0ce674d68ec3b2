"""Community detection by modularity-constrained label propagation (Barber and Clark, 2009)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tellerlake.operators.frames import lookup, alias_columns, union_all
from tellerlake.session import stored


def to_undirected(edges: DataFrame) -> DataFrame:
    """Return each pair of neighbours in both directions, with the total ``weight`` between them."""
    return (
        edges.filter("src <> dst")
        .selectExpr("stack(2, src, dst, dst, src) AS (src, dst)", "weight")
        .groupBy("src", "dst")
        .agg(*alias_columns(weight="sum(weight)"))
    )


def with_shuffle_join_hint(table: DataFrame) -> DataFrame:
    """Hint a shuffle hash join for a per-vertex or per-community table, whatever its size estimate.

    A broadcast would send it through the driver for every join in every round.
    """
    return table.hint("shuffle_hash")


def find_communities(edges: DataFrame) -> DataFrame:
    """Assign a ``community`` to each ``vertex``, given the materialized output of `to_undirected`.

    Every vertex starts in its own community and moves to the one with the highest modularity gain:
    its edge weight to that community minus the weight expected by chance given their sizes. That
    penalty keeps a hub's community from absorbing the whole graph. Rounds continue until
    `modularity` stops increasing, which is guaranteed because a graph has finitely many
    clusterings. With integer weights, the result does not depend on how the data is partitioned.
    """
    members = stored(
        edges.groupBy(*alias_columns(vertex="src")).agg(
            *alias_columns(strength="sum(weight)", community="min(src)")
        )
    )
    best_score = modularity(edges, members)
    while (
        new_score := modularity(
            edges, new_members := run_local_moving_round(edges, members)
        )
    ) > best_score:
        members, best_score = new_members, new_score
    return members


def run_local_moving_round(edges: DataFrame, members: DataFrame) -> DataFrame:
    """Move each vertex to its best community, half at a time so neighbours do not swap labels.

    The split is seeded from the current labels, so it changes as long as the labels do.
    """
    total_strength, seed = members.selectExpr(
        "double(nvl(sum(strength), 1))", "nvl(bit_xor(hash(vertex, community)), 0)"
    ).first()
    for half in range(2):
        active_filter = f"pmod(xxhash64(vertex, {seed}), 2) = {half}"
        reassigned = _find_best_communities(
            edges, members, active_filter, total_strength
        )
        members = stored(members.filter(f"NOT {active_filter}").unionByName(reassigned))
    return members


def modularity(edges: DataFrame, members: DataFrame) -> float:
    """Return the fraction of edge weight within communities minus that expected by chance."""
    pairs = edges.filter("src < dst").selectExpr("src", "dst", "2 * weight AS weight")
    src_labels = with_shuffle_join_hint(
        members.selectExpr("vertex AS src", "community")
    )
    dst_labels = with_shuffle_join_hint(
        members.selectExpr("vertex AS dst", "community")
    )
    internal_edges = lookup(pairs, src_labels, ["src"])
    internal_edges = lookup(
        internal_edges, dst_labels, ["dst", "community"], "left_semi"
    )
    internal_weight, volume, sum_of_squares = (
        union_all([internal_edges, members])
        .groupBy("community")
        .agg(
            *alias_columns(
                weight="nvl(sum(weight), 0)",
                volume="CAST(sum(strength) AS decimal(19, 3))",
            )
        )
        .selectExpr("sum(weight)", "sum(volume)", "sum(volume * volume)")
        .first()
    )
    return (
        float(internal_weight) / float(volume) - float(sum_of_squares / volume**2)
        if volume
        else 0.0
    )


def _find_best_communities(
    edges: DataFrame, members: DataFrame, active_filter: str, total_strength: float
) -> DataFrame:
    volumes = members.groupBy("community").agg(*alias_columns(volume="sum(strength)"))
    members_with_volume = lookup(
        members, with_shuffle_join_hint(volumes), ["community"]
    )
    current_communities = members_with_volume.filter(active_filter).selectExpr(
        "vertex", "community", "volume", "true AS is_own"
    )
    neighbour_communities = lookup(
        edges.withColumnRenamed("src", "vertex").filter(active_filter),
        with_shuffle_join_hint(
            members_with_volume.selectExpr("vertex AS dst", "community", "volume")
        ),
        ["dst"],
    )
    # Both aggregations reuse the join's partitioning by vertex, unless Spark splits a skewed partition.
    candidates = (
        union_all([current_communities, neighbour_communities])
        .join(
            with_shuffle_join_hint(
                members.filter(active_filter).select("vertex", "strength")
            ),
            "vertex",
        )
        .groupBy("vertex", "strength", "community", "volume")
        .agg(*alias_columns(weight="nvl(sum(weight), 0)", is_own="count(is_own) > 0"))
    )
    gain = (
        f"weight - strength * (volume - IF(is_own, strength, 0)) / {total_strength!r}D"
    )
    best_community = alias_columns(
        community=f"max_by(community, struct({gain}, is_own, community))"
    )
    return candidates.groupBy("vertex", "strength").agg(*best_community)
