"""Time-respecting paths, whose edges occur in increasing ``time`` order."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerlake.functions.times import epoch_micros, time_bucket
from tellerlake.operators.frames import lookup, alias_columns, union_all
from tellerlake.operators.temporal import as_of_join
from tellerlake.session import checkpointed, stored


def find_earliest_arrivals(
    seed_edges: DataFrame, edges: DataFrame, max_hops: int
) -> DataFrame:
    """Return the minimum ``hops`` and ``reached_at`` per ``vertex`` reachable from ``seed_edges``.

    Any edge that can follow a late arrival can also follow an earlier one, so paths are never
    enumerated. Each step keeps the earliest arrival per vertex and expands only those that improved.
    """
    edges = stored(edges.select("src", "dst", "time").distinct())
    arrivals = seed_edges.groupBy(*alias_columns(vertex="dst")).agg(
        *alias_columns(hops="1", reached_at="min(time)", improved="true")
    )
    for hop in range(2, max_hops + 1):
        arrivals = checkpointed(arrivals)
        frontier = arrivals.filter("improved").selectExpr("vertex AS src", "reached_at")
        next_edges = lookup(edges, frontier, ["src"], "inner").filter(
            "time > reached_at"
        )
        arrivals = (
            union_all(
                [
                    arrivals,
                    next_edges.selectExpr("dst AS vertex", f"{hop} AS hops", "time"),
                ]
            )
            .groupBy("vertex")
            .agg(
                *alias_columns(
                    hops="min(hops)",
                    improved="nvl(min(time) < min(reached_at), count(reached_at) = 0)",
                    reached_at="least(min(reached_at), min(time))",
                )
            )
        )
    return arrivals.drop("improved")


def find_temporal_triangles(edges: DataFrame, max_duration: timedelta) -> DataFrame:
    """Find all three-vertex cycles with strictly increasing edge times within ``max_duration``.

    Returns the three full edge records as the structs ``first``, ``second`` and ``third``.

    Edges are assigned to overlapping windows of twice ``max_duration``, and each cycle is detected
    in the window where it starts. Triangles are enumerated over distinct vertex pairs. Each middle
    edge is then as-of joined to its nearest preceding and following edges, and is joined to other
    edges only if those two complete a cycle. Every joined row therefore contributes to the result.
    """
    bucket = time_bucket(F.col("time"), max_duration)
    windowed = edges.filter("src <> dst").select(
        "src",
        "dst",
        *alias_columns(edge=F.struct(*edges.columns), bucket=bucket),
        F.explode(F.array(bucket - 1, bucket)).alias("window"),
    )
    pairs = checkpointed(
        windowed.groupBy("window", "src", "dst").agg(
            *alias_columns(earliest="min(edge.time)", latest="max(edge.time)")
        )
    )

    def join_edges(
        cycles: DataFrame, candidates: DataFrame, pair_col: str, output_col: str
    ) -> DataFrame:
        keyed = cycles.selectExpr("*", f"{pair_col}.src", f"{pair_col}.dst")
        aliased_edges = candidates.selectExpr(
            "window", "src", "dst", f"edge AS {output_col}"
        )
        return lookup(aliased_edges, keyed, ["window", "src", "dst"], "inner").drop(
            "src", "dst"
        )

    rotations = "stack(3, p, q, r, q, r, p, r, p, q) AS (out, across, back)"
    cycles = (
        _find_triangles(pairs)
        .selectExpr("window", rotations)
        .filter("out.earliest < across.latest AND across.earliest < back.latest")
    )
    start_edges = windowed.filter("bucket = window")
    middle_edges = join_edges(cycles, windowed, "across", "second").filter(
        "out.earliest < second.time AND second.time < back.latest"
    )
    middle_edges = _with_nearest_edge_time(
        middle_edges, start_edges, "out", "latest_first", later=False
    )
    middle_edges = _with_nearest_edge_time(
        middle_edges, windowed, "back", "earliest_third", later=True
    )

    def is_within_duration(start: str, end: str) -> Column:
        return F.col(end) <= F.col(start) + F.lit(max_duration)

    cycles = join_edges(
        middle_edges.filter(is_within_duration("latest_first", "earliest_third")),
        start_edges,
        "out",
        "first",
    )
    cycles = cycles.filter(
        F.expr("first.time < second.time")
        & is_within_duration("first.time", "earliest_third")
    )
    cycles = join_edges(cycles, windowed, "back", "third")
    cycles = cycles.filter(
        F.expr("second.time < third.time")
        & is_within_duration("first.time", "third.time")
    )
    return cycles.select("first", "second", "third")


def _with_nearest_edge_time(
    middle_edges: DataFrame,
    candidates: DataFrame,
    pair_col: str,
    output_col: str,
    later: bool,
) -> DataFrame:
    """Add the time of the nearest edge on ``pair_col`` strictly before or after ``second``."""
    keys = ["window", "src", "dst"]
    direction = -1 if later else 1
    signed_time = direction * epoch_micros(F.col("edge.time"))
    edge_times = candidates.select(
        *keys, signed_time.alias("moment"), F.col("edge.time").alias(output_col)
    ).distinct()
    probe_time = direction * epoch_micros(F.col("second.time")) - 1
    probes = middle_edges.select(
        "*", f"{pair_col}.src", f"{pair_col}.dst", probe_time.alias("moment")
    )
    return as_of_join(probes, edge_times, keys, "moment", "second").drop(
        "src", "dst", "moment"
    )


def _find_triangles(pairs: DataFrame) -> DataFrame:
    """Return each directed triangle once per window, as the vertex pairs ``p``, ``q`` and ``r``.

    Wedges are built only at the triangle's lowest-degree vertex. This avoids joining a hub's
    incoming pairs to its outgoing pairs and bounds the work at O(m^1.5) for m pairs.
    """
    endpoints = pairs.selectExpr("window", "explode(array(src, dst)) AS vertex")
    degrees = endpoints.groupBy("window", "vertex").count()
    pairs = pairs.selectExpr(
        "window", "src", "dst", "struct(src, dst, earliest, latest) AS pair"
    )
    with_degrees = pairs
    for endpoint in ("src", "dst"):
        with_degrees = lookup(
            with_degrees,
            degrees.toDF("window", endpoint, f"{endpoint}_degree"),
            ["window", endpoint],
        )

    src_ranks_lower = F.expr("array(src_degree, src) < array(dst_degree, dst)")
    incoming = with_degrees.filter(~src_ranks_lower).selectExpr(
        "window", "dst AS least", "pair AS p"
    )
    outgoing = with_degrees.filter(src_ranks_lower).selectExpr(
        "window", "src AS least", "pair AS q"
    )
    wedges = incoming.join(outgoing, ["window", "least"]).selectExpr(
        "window", "p", "q", "q.dst AS src", "p.src AS dst"
    )
    closing_pairs = pairs.withColumnRenamed("pair", "r")
    return lookup(
        wedges.filter("src <> dst"), closing_pairs, ["window", "src", "dst"], "inner"
    )
