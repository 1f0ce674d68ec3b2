"""Two-pass exact deduplication that shuffles only candidate duplicates.

The first pass builds a Bloom filter of hashes that may occur more than once. In the second pass,
rows that miss the filter are known to be unique and skip the shuffle. The remaining rows are
grouped by SHA-256, which also eliminates the filter's false positives.

Texts are duplicates if they are identical after removing all ASCII whitespace. Null is treated as
empty, so null, empty and blank texts form one group. Each group keeps the row with the most code
points, breaking ties by smallest id (nulls last). Fully identical rows are also deduplicated to
exactly one row. Empty input produces empty output.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tellerlake.llm.bloom import MAX_WORDS, BloomFilter
from tellerlake.llm.tasks import (
    WHITESPACE,
    select_id_and_text,
    sanitize_text,
    unused_name,
)
from tellerlake.operators.frames import lookup, alias_columns
from tellerlake.session import stored


def group_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    filter_words: int = MAX_WORDS,
) -> DataFrame:
    """Return ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``text_sha256`` for each row.

    Other columns are ignored. ``filter_words`` caps the size of the broadcast Bloom filter and does
    not affect the result.
    """
    fingerprints = stored(
        select_id_and_text(docs, id_column, text_column).select(
            F.sha2(_remove_whitespace(F.col("text")), 256).alias("text_sha256"),
            F.struct(
                *_dedup_sort_order(F.col("doc_id"), F.col("text")),
                F.monotonically_increasing_id().alias("row"),
            ).alias("claim"),
        )
    )
    text_hash = F.xxhash64("text_sha256")
    candidate_df, unique_df = BloomFilter.of_repeated(
        fingerprints, text_hash, filter_words
    ).split(fingerprints, text_hash)
    groups = candidate_df.groupBy("text_sha256").agg(
        *alias_columns(best="min(claim)", group_size="count(*)")
    )
    annotated_df = lookup(candidate_df, groups, ["text_sha256"], "inner").unionByName(
        unique_df.selectExpr("*", "claim AS best", "1L AS group_size")
    )
    return annotated_df.selectExpr(
        "claim.doc_id",
        "best.doc_id AS keep_id",
        "group_size",
        "claim.row = best.row AS kept",
        "text_sha256",
    )


def drop_exact_duplicates(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    filter_words: int = MAX_WORDS,
) -> DataFrame:
    """Keep one row per duplicate group, with all columns unchanged.

    Each task shuffles only its top-ranked row per group, regardless of group size.
    """
    text = sanitize_text(text_column)
    text_hash = F.xxhash64(_remove_whitespace(text))
    candidate_df, unique_df = BloomFilter.of_repeated(
        docs, text_hash, filter_words
    ).split(docs, text_hash)
    window = Window.partitionBy(F.sha2(_remove_whitespace(text), 256))
    rank_column = unused_name("place")
    ranked_df = candidate_df.withColumn(
        rank_column,
        F.row_number().over(window.orderBy(*_dedup_sort_order(F.col(id_column), text))),
    )
    return unique_df.union(ranked_df.filter(F.col(rank_column) == 1).drop(rank_column))


def _remove_whitespace(text: Column) -> Column:
    # Six byte-level replace passes are faster than one character-level regex pass.
    return reduce(lambda acc, char: F.replace(acc, F.lit(char)), WHITESPACE, text)


def _dedup_sort_order(doc_id: Column, text: Column) -> list[Column]:
    """Return sort keys that rank the longest text first, then the smallest id (nulls last)."""
    return alias_columns(
        shortness=-F.length(text), anonymous=doc_id.isNull(), doc_id=doc_id
    )
