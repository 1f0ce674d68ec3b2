"""An exact Jaccard self-join on word shingles, using vertical partitioning (Rong et al., ICDE 2017).

The global shingle ordering is partitioned into fragments, and each set into one segment per
fragment. A pair's overlap is counted per fragment and summed. Candidate pairs come from prefix
filtering: two sets can reach the threshold only if they share one of their rarest shingles.

A text's shingle set contains its distinct n-grams of ``width`` words, with A-Z lowercased. A
shorter text has one shingle. A null, empty or blank text has none and never matches. Duplicate rows
are treated like any other copies, other columns are ignored, and empty input gives empty results.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tellerlake.llm.bloom import BloomFilter
from tellerlake.llm.shingles import FRAGMENT_SHIFT, build_shingle_sets
from tellerlake.llm.tasks import select_id_and_text, sanitize_text, unused_name
from tellerlake.operators.frames import lookup, alias_columns, union_all
from tellerlake.operators.graph.components import connected_components
from tellerlake.operators.latest import earliest_by_key, nulls_greatest
from tellerlake.session import stored, materialize_and_clean_shuffles

# Spark selects up to this many rows per key map-side. Further pivots are deferred to the next pass.
MAX_PIVOTS_PER_PASS = 1000
PIVOT_GROWTH = 32


class JaccardJoin:
    """Find documents whose shingle sets have a Jaccard similarity of at least ``threshold``."""

    def __init__(
        self,
        docs: DataFrame,
        threshold: float = 0.8,
        width: int = 5,
        id_column: str = "doc_id",
        text_column: str = "text",
    ):
        if not 0 < threshold <= 1 or width < 1:
            raise ValueError(
                "the threshold must be above 0 and at most 1, and the width positive"
            )
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        texts = select_id_and_text(docs, id_column, text_column)
        self._documents = materialize_and_clean_shuffles(
            build_shingle_sets(texts, width, self._threshold)
        )
        # Deduplicate identical sets, keeping the row with the smallest id as the representative.
        non_empty_docs = self._documents.filter("fingerprint IS NOT NULL")
        order_by = [*nulls_greatest("doc_id"), "row"]
        self._sets = materialize_and_clean_shuffles(
            earliest_by_key(non_empty_docs, ["fingerprint"], order_by)
        )

    def components(self) -> DataFrame:
        """Return ``doc_id``, ``n_shingles``, ``component_id``, ``kept`` and ``row_hash`` per row.

        ``component_id`` is the smallest id in the row's connected component, including its own, or
        null if no row in the component has an id. Exactly one row per component is marked ``kept``,
        and it has that id. ``row_hash`` is the xxhash64 of the id and text.
        """
        sets = self._with_components(self._sets.drop("segments"), self._linked())
        representative_expr = "min(struct(isnull(doc_id) AS anonymous, doc_id, row))"
        representatives = lookup(
            sets,
            sets.groupBy("component").agg(*alias_columns(first=representative_expr)),
            ["component"],
        )
        documents = self._documents.drop("segments")
        clustered_docs = lookup(
            documents.filter("fingerprint IS NOT NULL"),
            representatives.select("fingerprint", "first"),
            ["fingerprint"],
        )
        return union_all(
            [clustered_docs, documents.filter("fingerprint IS NULL")]
        ).selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(first.doc_id, doc_id) AS component_id",
            "coalesce(first.row = row, true) AS kept",
            "row_hash",
        )

    def members(self) -> DataFrame:
        """Return each row's ``doc_id`` and the ``class_id`` that identifies its set in `links`."""
        classes = self._sets.selectExpr("fingerprint", "doc_id AS class_id")
        members = lookup(self._documents, classes, ["fingerprint"])
        return members.selectExpr("doc_id", "coalesce(class_id, doc_id) AS class_id")

    def links(self) -> DataFrame:
        """Return ``left_id``, ``right_id`` and ``similarity`` per matching pair of distinct sets.

        The output is roughly quadratic in the number of near-duplicates of a text. `components`
        avoids enumerating all of these pairs.
        """
        postings = self._with_components(self._postings(), None)
        links = self._verified(self._candidates(postings, postings.filter("leading")))
        for endpoint in ("src", "dst"):
            ids = self._sets.selectExpr(
                f"row AS {endpoint}", f"doc_id AS {endpoint}_id"
            )
            links = lookup(links, ids, [endpoint])
        return links.selectExpr(
            "least(src_id, dst_id) AS left_id",
            "greatest(src_id, dst_id) AS right_id",
            "similarity",
        )

    def _linked(self) -> DataFrame | None:
        """Return the connected components of the matching sets, or None if no sets match.

        Each pass compares a few pivots per shingle with the rest of its posting list, then removes
        them from the list. A shingle is resolved once its sets are all in one component, so
        near-duplicates of a text need one comparison each. Later passes take increasing numbers of
        pivots from outside each shingle's largest component, until all shingles are resolved. A
        pair is therefore skipped only if it is already connected.
        """
        postings = self._with_components(self._postings(), None)
        link_dfs = []
        components = None
        pivot_count = 1
        pivot_filter = "leading"
        while not postings.isEmpty():
            shingle_window = Window.partitionBy("shingle").orderBy(
                "members", F.desc("commonness"), "row"
            )
            ranked = postings.filter(pivot_filter).withColumn(
                "place", F.row_number().over(shingle_window)
            )
            pivots = materialize_and_clean_shuffles(
                ranked.filter(f"place <= {pivot_count}")
            )
            links = materialize_and_clean_shuffles(
                self._verified(self._candidates(postings, pivots))
            )
            if not links.isEmpty():
                link_dfs.append(links)
                components = stored(connected_components(union_all(link_dfs)))
            remaining = postings.join(pivots, ["shingle", "row"], "anti")
            remaining = self._with_components(
                remaining.drop("component", "members", "largest"), components
            )
            unresolved_shingles = (
                remaining.groupBy("shingle")
                .agg(
                    *alias_columns(
                        largest="max_by(component, (members, component))",
                        open="min(component) < max(component) AND bool_or(`leading`)",
                    )
                )
                .filter("open")
                .drop("open")
            )
            postings = materialize_and_clean_shuffles(
                lookup(remaining, unresolved_shingles, ["shingle"], "inner")
            )
            pivot_count = min(pivot_count * PIVOT_GROWTH, MAX_PIVOTS_PER_PASS)
            pivot_filter = "component != largest"
        return components

    def _enough(self, overlap: str, size_sum: str) -> str:
        """Build the SQL threshold predicate from a pair's overlap and the sum of its set sizes."""
        numerator, denominator = self._threshold.as_integer_ratio()
        return (
            f"{numerator + denominator}L * ({overlap}) >= {numerator}L * ({size_sum})"
        )

    def _postings(self) -> DataFrame:
        """Build the prefix index: each ``shingle`` that could be a set's first shared with a match.

        ``rest`` counts the set's shingles from that position on, an upper bound on the overlap. A
        posting is ``leading`` if it also qualifies against a set of equal or greater size, so every
        matching pair has a leading posting.
        """
        numerator, denominator = self._threshold.as_integer_ratio()
        min_overlap = (
            f"(n_shingles * {numerator} + {denominator - 1}) div {denominator}"
        )
        prefix = f"slice(shared, 1, int(size(shared) - {min_overlap} + 1))"
        passthrough_columns = ["row", "n_shingles", "commonness"]
        return (
            self._sets.selectExpr(*passthrough_columns, "flatten(segments) AS shared")
            .selectExpr(
                *passthrough_columns, "size(shared) AS n_shared", f"{prefix} AS prefix"
            )
            .selectExpr(
                *passthrough_columns,
                "n_shared",
                "posexplode(prefix) AS (place, shingle)",
            )
            .selectExpr(*passthrough_columns, "shingle", "n_shared - place AS rest")
            .withColumn("leading", F.expr(self._enough("rest", "2 * n_shingles")))
        )

    @staticmethod
    def _with_components(df: DataFrame, components: DataFrame | None) -> DataFrame:
        if components is None:
            return df.selectExpr("*", "row AS component", "1L AS members")
        assignments = components.selectExpr(
            "vertex AS row", "component_id AS component", "component_size AS members"
        )
        return lookup(df, assignments, ["row"]).withColumns(
            {
                "component": F.coalesce("component", "row"),
                "members": F.expr("ifnull(members, 1)"),
            }
        )

    def _candidates(self, postings: DataFrame, pivots: DataFrame) -> DataFrame:
        pivot_postings = pivots.selectExpr(
            "shingle", "struct(row, component, n_shingles, rest) AS other"
        )
        return (
            lookup(postings, pivot_postings, ["shingle"], "inner")
            .filter("component != other.component")
            .filter(
                self._enough("least(rest, other.rest)", "n_shingles + other.n_shingles")
            )
            .selectExpr(
                "least(row, other.row) AS src",
                "greatest(row, other.row) AS dst",
                "n_shingles + other.n_shingles AS sizes",
            )
            .distinct()
        )

    def _verified(self, pairs: DataFrame) -> DataFrame:
        """Return the ``pairs`` that meet the threshold, summing their overlap across fragments."""
        segments = self._sets.selectExpr(
            "row", "explode(segments) AS segment"
        ).selectExpr("row", f"shiftright(segment[0], {FRAGMENT_SHIFT})", "segment")
        with_src_segments = lookup(
            pairs, segments.toDF("src", "fragment", "ours"), ["src"], "inner"
        )
        dst_segments = segments.toDF("dst", "fragment", "theirs")
        segment_pairs = lookup(
            with_src_segments, dst_segments, ["dst", "fragment"], "inner"
        )
        return (
            segment_pairs.groupBy("src", "dst", "sizes")
            .agg(*alias_columns(overlap="sum(size(array_intersect(ours, theirs)))"))
            .filter(self._enough("overlap", "sizes"))
            .selectExpr("src", "dst", "overlap / (sizes - overlap) AS similarity")
        )


def drop_near_duplicates(
    docs: DataFrame,
    threshold: float = 0.8,
    width: int = 5,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep one row per connected component, the one with the smallest id, with columns unchanged.

    Only rows that a Bloom filter flags as possible duplicates are shuffled.
    """
    components = stored(
        JaccardJoin(docs, threshold, width, id_column, text_column).components()
    )
    duplicate_filter = BloomFilter.of_all(
        components.filter("NOT kept"), F.col("row_hash")
    )
    doc_id = F.col(id_column).cast("long")
    row_hash = F.xxhash64(doc_id, sanitize_text(text_column))
    candidate_docs, passthrough_docs = duplicate_filter.split(docs, row_hash)

    # Rows with the same id and text are indistinguishable, so retain as many as are marked kept.
    key_column, count_column, rank_column = map(unused_name, ("key", "quota", "place"))
    kept_candidates, _ = duplicate_filter.split(
        components.filter("kept"), F.col("row_hash")
    )
    kept_counts = (
        kept_candidates.groupBy(F.array("doc_id", "row_hash"))
        .count()
        .toDF(key_column, count_column)
    )
    retained_docs = (
        lookup(
            candidate_docs.withColumn(key_column, F.array(doc_id, row_hash)),
            kept_counts,
            [key_column],
            "inner",
        )
        .withColumn(
            rank_column,
            F.row_number().over(Window.partitionBy(key_column).orderBy(count_column)),
        )
        .filter(F.col(rank_column) <= F.col(count_column))
    )
    return passthrough_docs.union(
        retained_docs.drop(key_column, count_column, rank_column)
    )
