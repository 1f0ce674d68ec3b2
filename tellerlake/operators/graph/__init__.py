"""Graph algorithms implemented as joins and aggregations over a (``src``, ``dst``) edge list.

None of them collects a vertex's adjacency list, so they scale to high-degree vertices (hubs).
"""
