"""Weighted PageRank."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from tellerlake.operators.frames import lookup, alias_columns
from tellerlake.session import checkpointed, shuffle_partitions

EDGES_PER_SHARD = 10_000


def page_rank(
    edges: DataFrame,
    iterations: int,
    damping: float,
    edges_per_shard: int = EDGES_PER_SHARD,
) -> DataFrame:
    """Compute the ``score`` of each ``vertex`` after ``iterations`` steps from uniform scores.

    ``edges`` must have one row per vertex pair and a positive ``weight``. The score of a dangling
    vertex (one with no outgoing edges) is redistributed evenly across all vertices.

    Edges are partitioned once and cached; only scores are shuffled. A hub's edges are salted into
    shards of about ``edges_per_shard``, and its score is replicated to each shard.
    """
    edges = checkpointed(edges)
    vertices = checkpointed(
        edges.selectExpr("stack(2, src, weight, dst, NULL) AS (vertex, weight)")
        .groupBy("vertex")
        .agg(
            *alias_columns(
                outflow="sum(weight)",
                shards=f"ceil(count(weight) / {edges_per_shard:d})",
            )
        )
    )
    vertex_count = max(vertices.count(), 1)
    sharded_edges = _shard_edges(edges, vertices).persist()

    # Each score is a base score shared by all vertices, plus the vertex's damped inflow, if any.
    base_score = 1 / vertex_count
    inflows = vertices.selectExpr("vertex", "shards", "0D AS inflow").limit(0)
    try:
        for _ in range(iterations):
            observation = Observation()
            next_inflows = _propagate_scores(
                sharded_edges, inflows, _score_sql(base_score, damping)
            )
            inflows = checkpointed(
                next_inflows.observe(
                    observation, *alias_columns(total="nvl(sum(inflow), 0)")
                )
            )
            base_score = (1 - damping * observation.get["total"]) / vertex_count
    finally:
        sharded_edges.unpersist()
    scored = vertices.join(inflows, "vertex", "left")
    return scored.selectExpr("vertex", f"{_score_sql(base_score, damping)} AS score")


def _score_sql(base_score: float, damping: float) -> str:
    return f"({base_score!r}D + {damping!r}D * nvl(inflow, 0))"


def _shard_edges(edges: DataFrame, vertices: DataFrame) -> DataFrame:
    src_vertices = vertices.withColumnRenamed("vertex", "src")
    dst_vertices = vertices.selectExpr("vertex AS dst", "shards AS dst_shards")
    return (
        lookup(lookup(edges, src_vertices, ["src"]), dst_vertices, ["dst"])
        .selectExpr(
            "src",
            "int(pmod(xxhash64(dst), shards)) AS shard",
            "dst",
            "dst_shards",
            "double(weight) / double(outflow) AS share",
        )
        .repartition(shuffle_partitions(edges.sparkSession), "src", "shard")
    )


def _propagate_scores(
    sharded_edges: DataFrame, inflows: DataFrame, score_expr: str
) -> DataFrame:
    replicated_inflows = inflows.selectExpr(
        "vertex AS src",
        "posexplode(array_repeat(inflow, int(shards))) AS (shard, inflow)",
    )
    return (
        sharded_edges.join(replicated_inflows, ["src", "shard"], "left")
        .groupBy(*alias_columns(vertex="dst", shards="dst_shards"))
        .agg(F.expr(f"sum(share * {score_expr}) AS inflow"))
    )
