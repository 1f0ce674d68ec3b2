"""Graph analytics on completed transfers: components, communities, centrality and fund tracing."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession

from tellerlake.functions.values import money_total
from tellerlake.operators.frames import lookup, alias_columns
from tellerlake.operators.graph.communities import (
    find_communities,
    with_shuffle_join_hint,
    to_undirected,
)
from tellerlake.operators.graph.components import connected_components
from tellerlake.operators.graph.pagerank import page_rank
from tellerlake.operators.graph.timed_paths import (
    find_earliest_arrivals,
    find_temporal_triangles,
)
from tellerlake.plans.fraud.verdicts import aggregate_review_verdicts
from tellerlake.session import stored
from tellerlake.sources.inputs import read_input


def build_transfer_edges(transactions: DataFrame) -> DataFrame:
    """Build edges between accounts from completed transfers that have a receiver."""
    return transactions.filter(
        "transaction_type = 'TRANSFER' AND transaction_status = 'COMPLETED'"
        " AND related_account_id IS NOT NULL"
    ).selectExpr(
        "transaction_id",
        "account_id AS src",
        "related_account_id AS dst",
        "amount",
        "transaction_date AS time",
    )


def find_account_components(edges: DataFrame) -> DataFrame:
    """Return each linked account's connected component, with its size and total transfer amount."""
    non_loop_edges = edges.filter("src <> dst")
    members = connected_components(non_loop_edges)
    sent = non_loop_edges.groupBy(*alias_columns(vertex="src")).agg(
        *alias_columns(sent="sum(amount)")
    )
    amounts = (
        members.join(sent, "vertex")
        .groupBy("component_id")
        .agg(*alias_columns(component_amount=money_total("sent")))
    )
    return lookup(members, amounts, ["component_id"]).selectExpr(
        "vertex AS account_id",
        "component_id",
        "component_size AS component_accounts",
        "component_amount",
    )


def compute_account_pagerank(
    edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute each linked account's PageRank, weighting edges by total transfer amount."""
    grouped_edges = edges.filter("src <> dst AND amount > 0").groupBy("src", "dst")
    weighted_edges = grouped_edges.agg(*alias_columns(weight="sum(amount)"))
    return page_rank(weighted_edges, iterations, damping).withColumnRenamed(
        "vertex", "account_id"
    )


def detect_account_communities(edges: DataFrame) -> DataFrame:
    """Assign each linked account to a community, identified by its minimum account ID.

    Edges are weighted by transfer count, since repeated transfers indicate a fraud ring better
    than one large amount. ``cohesion`` is the fraction of members' transfers that are internal.
    """
    undirected_edges = stored(
        to_undirected(edges.selectExpr("src", "dst", "1 AS weight"))
    )
    members = find_communities(undirected_edges).drop("strength")
    src_labels = with_shuffle_join_hint(
        members.selectExpr("vertex AS src", "community")
    )
    dst_labels = with_shuffle_join_hint(
        members.selectExpr("vertex AS dst", "community AS other")
    )
    labelled_edges = lookup(
        lookup(undirected_edges, src_labels, ["src"]), dst_labels, ["dst"]
    )
    internal_weight = "sum(IF(community = other, weight, 0))"
    community_stats = labelled_edges.groupBy("community").agg(
        *alias_columns(
            community_id="min(src)",
            community_accounts="count(DISTINCT src)",
            internal_transfers=f"{internal_weight} DIV 2",
            cohesion=f"{internal_weight} / sum(weight)",
        )
    )
    enriched = lookup(
        members, with_shuffle_join_hint(community_stats), ["community"]
    ).drop("community")
    return enriched.withColumnRenamed("vertex", "account_id")


def find_round_trips(
    edges: DataFrame, least_amount: int, within: timedelta
) -> DataFrame:
    """Find time-ordered cycles of three large transfers spanning at most ``within``."""
    large_transfers = edges.filter(f"amount >= {least_amount:d} AND time IS NOT NULL")
    return find_temporal_triangles(large_transfers, within).selectExpr(
        "first.transaction_id AS first_id",
        "second.transaction_id AS second_id",
        "third.transaction_id AS third_id",
        "first.src AS origin_account_id",
        "first.time AS started_at",
        "third.time AS returned_at",
        "least(first.amount, second.amount, third.amount) AS cycled_amount",
    )


def trace_fraudulent_transfers(
    edges: DataFrame, reviews: DataFrame, max_hops: int
) -> DataFrame:
    """Find accounts reachable from fraudulent transfers, directly or via time-ordered paths."""
    timed_edges = edges.filter("time IS NOT NULL")
    fraud_edges = timed_edges.join(
        aggregate_review_verdicts(reviews).filter("is_fraud"),
        "transaction_id",
        "left_semi",
    )
    return find_earliest_arrivals(fraud_edges, timed_edges, max_hops).withColumnRenamed(
        "vertex", "account_id"
    )


def _read_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_transfer_edges(read_input(spark, data_dir, "src_transactions"))


def transfer_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the transfer graph into connected components that can be analysed independently."""
    return find_account_components(_read_edges(spark, data_dir))


def transfer_rank(
    spark: SparkSession, data_dir: str, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score each account's centrality in the transfer graph using PageRank."""
    return compute_account_pagerank(_read_edges(spark, data_dir), iterations, damping)


def transfer_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect account communities. Small, cohesive communities are potential fraud rings."""
    return detect_account_communities(_read_edges(spark, data_dir))


def fraud_round_trips(
    spark: SparkSession,
    data_dir: str,
    least_amount: int = 1_000,
    within: timedelta = timedelta(hours=72),
) -> DataFrame:
    """Find large amounts that return to their sender through two intermediary accounts."""
    return find_round_trips(_read_edges(spark, data_dir), least_amount, within)


def fraud_money_trail(
    spark: SparkSession, data_dir: str, max_hops: int = 4
) -> DataFrame:
    """Trace possible destinations and earliest arrival times of funds from confirmed fraud."""
    reviews = read_input(spark, data_dir, "fraud_reviews")
    return trace_fraudulent_transfers(_read_edges(spark, data_dir), reviews, max_hops)
