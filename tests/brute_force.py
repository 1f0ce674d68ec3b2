"""Brute-force reference implementations of algorithms that have no SQL definition."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping


def groups(edges: Iterable[tuple]) -> dict[object, frozenset]:
    """Map each vertex to its connected component, including the vertex itself."""
    component_by_vertex = {}
    for edge in edges:
        merged = frozenset().union(
            *(component_by_vertex.get(vertex, {vertex}) for vertex in edge)
        )
        component_by_vertex.update(dict.fromkeys(merged, merged))
    return component_by_vertex


def page_rank(weights: Mapping[tuple, float], iterations: int, damping: float) -> dict:
    """Compute weighted PageRank, redistributing the scores of dangling vertices uniformly."""
    vertices = {vertex for edge in weights for vertex in edge}
    out_weights = Counter()
    for (src, _), weight in weights.items():
        out_weights[src] += weight
    scores = {vertex: 1 / len(vertices) for vertex in vertices}
    for _ in range(iterations):
        dangling_mass = sum(scores[vertex] for vertex in vertices - out_weights.keys())
        contributions = {vertex: dangling_mass / len(vertices) for vertex in vertices}
        for (src, dst), weight in weights.items():
            contributions[dst] += scores[src] * weight / out_weights[src]
        scores = {
            v: (1 - damping) / len(vertices) + damping * contributions[v]
            for v in vertices
        }
    return scores


def area_under_curve(
    scores: Mapping[object, float], labels: Mapping[object, bool]
) -> float:
    """Compute ROC AUC: the probability that a positive outscores a negative, with ties as half."""
    positives = [score for key, score in scores.items() if labels.get(key) is True]
    negatives = [score for key, score in scores.items() if labels.get(key) is False]
    u_statistic = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return u_statistic / (len(positives) * len(negatives))
