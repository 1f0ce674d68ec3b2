"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tellerlake.operators.frames import lookup, alias_columns
from tellerlake.session import checkpointed, stored


def connected_components(edges: DataFrame) -> DataFrame:
    """Return the ``component_id`` and ``component_size`` of each ``vertex`` in ``edges``.

    The ID is the component's smallest vertex. Edge direction is ignored and self-loops are dropped.

    At each level, every vertex is contracted into a representative: the vertex with the lowest
    hash among itself and its neighbours. Edges are then remapped to those representatives. The
    graph shrinks geometrically regardless of its diameter, and contraction continues until no
    edges remain, so the result is exact.
    """
    levels = []
    remaining = _normalize_edges(edges)
    while not levels or not remaining.isEmpty():
        # Two consecutive levels share a hash seed, which collapses any star within those levels.
        representatives = stored(
            _select_representatives(remaining, seed=len(levels) // 2)
        )
        levels.append(representatives)
        for endpoint in ("src", "dst"):
            remaining = lookup(
                remaining,
                representatives.toDF(endpoint, f"new_{endpoint}"),
                [endpoint],
                "inner",
            )
        remaining = _normalize_edges(
            remaining.selectExpr("new_src AS src", "new_dst AS dst")
        )

    roots = levels.pop()
    for representatives in reversed(levels):
        roots = lookup(
            representatives, roots.toDF("leader", "root"), ["leader"]
        ).selectExpr("vertex", "coalesce(root, leader) AS leader")
    roots = checkpointed(roots)
    components = roots.groupBy("leader").agg(
        *alias_columns(component_id="min(vertex)", component_size="count(*)")
    )
    return lookup(roots, components, ["leader"]).drop("leader")


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.selectExpr("least(src, dst) AS src", "greatest(src, dst) AS dst")
    return checkpointed(ordered.filter("src < dst").distinct())


def _select_representatives(edges: DataFrame, seed: int) -> DataFrame:
    min_hash_endpoint = f"IF(xxhash64(src, {seed}) < xxhash64(dst, {seed}), src, dst)"
    return (
        edges.selectExpr(
            "explode(array(src, dst)) AS vertex", f"{min_hash_endpoint} AS candidate"
        )
        .groupBy("vertex")
        .agg(*alias_columns(leader=f"min_by(candidate, xxhash64(candidate, {seed}))"))
    )
