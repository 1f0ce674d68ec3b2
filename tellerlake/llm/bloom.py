"""Bloom filters that split a DataFrame into candidate matches and non-matches without a shuffle.

A 64-bit hash selects one word of the filter and sets four bits in it, one per 16-bit lane. This
layout lets a filter be halved by ORing its two halves, so it is first sized for the input and
then folded down to suit the number of entries it actually holds.

Only the folded filter is broadcast, and it is capped at `MAX_WORDS`. Above roughly 70 million
entries it saturates and the false positive rate rises. There are never false negatives.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tellerlake.llm.tasks import (
    Batches,
    to_list_array,
    map_batches,
    coalesce_batches,
    run_starts,
    unused_name,
)
from tellerlake.session import shuffle_partitions, stored

MAX_WORDS = 2**24
WORDS_PER_ROW = 64
WORDS_PER_SHARD = 2**19

# False positive rates at these load factors: 0.1% for duplicate detection, 0.6% for membership.
INPUT_KEYS_PER_WORD = 2
STORED_KEYS_PER_WORD = 4

PARTIAL_SHARD_SCHEMA = (
    "shard long, words array<long>, once array<long>, twice array<long>"
)


@dataclass(frozen=True)
class BloomFilter:
    """A blocked Bloom filter of ``size`` words, materialized in the ``rows`` DataFrame.

    Each row holds a ``row`` index and a ``words`` array of length `WORDS_PER_ROW`.
    """

    rows: DataFrame
    size: int

    @classmethod
    def of_all(
        cls, df: DataFrame, hash_expr: Column, max_words: int = MAX_WORDS
    ) -> BloomFilter:
        """Build a filter containing the hash of every row."""
        return cls._folded(
            df.select(_word_index(hash_expr), _bit_mask(hash_expr)), max_words
        )

    @classmethod
    def of_repeated(
        cls, df: DataFrame, hash_expr: Column, max_words: int = MAX_WORDS
    ) -> BloomFilter:
        """Build a filter containing every hash that occurs in two or more rows.

        Each task tracks which bits it sets at least once and at least twice, and shuffles only the
        words it touched, so even a hot key costs one word per task. Partial results are merged in
        shards of bounded size: a bit is a duplicate if one task set it twice or two tasks set it.
        """
        num_words = _next_power_of_two(df.count() // INPUT_KEYS_PER_WORD)
        shards = max(shuffle_partitions(df.sparkSession), num_words // WORDS_PER_SHARD)
        probes_df = df.select(hash_expr.alias("hash")).select(
            _word_index(F.col("hash")).bitwiseAND(num_words - 1),
            _bit_mask(F.col("hash")),
        )
        partials_df = map_batches(
            probes_df.toDF("word", "bits"),
            partial(_build_partial_shards, shards),
            PARTIAL_SHARD_SCHEMA,
        )
        duplicates_df = partials_df.groupBy("shard").applyInArrow(
            _find_duplicate_bits, "word long, bits long"
        )
        return cls._folded(stored(duplicates_df), max_words)

    @classmethod
    def _folded(cls, entries_df: DataFrame, max_words: int) -> BloomFilter:
        num_words = _next_power_of_two(
            min(entries_df.count() // STORED_KEYS_PER_WORD, max_words)
        )
        offsets_sql = f"sequence(0, {WORDS_PER_ROW - 1})"
        filter_df = (
            entries_df.toDF("word", "bits")
            .groupBy(F.expr(f"word & {num_words - 1} AS word"))
            .agg(F.expr("bit_or(bits) AS bits"))
            .groupBy(F.expr(f"word div {WORDS_PER_ROW} AS row"))
            .agg(
                F.expr(
                    f"map_from_entries(collect_list((word % {WORDS_PER_ROW}, bits))) AS used"
                )
            )
            .selectExpr(
                "row",
                f"transform({offsets_sql}, place -> coalesce(used[place], 0)) AS words",
            )
        )
        return cls(stored(filter_df), num_words)

    def split(self, df: DataFrame, hash_expr: Column) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into rows whose hash may be in the filter and definite non-matches."""
        hash_col, row_col, words_col = map(unused_name, ("hash", "row", "words"))
        word_index = _word_index(F.col(hash_col)).bitwiseAND(self.size - 1).cast("int")
        mask = _bit_mask(F.col(hash_col))
        might_contain = (F.col(row_col) == F.floor(word_index / WORDS_PER_ROW)) & (
            F.get(words_col, word_index % WORDS_PER_ROW).bitwiseAND(mask) == mask
        )
        hashed_df = df.withColumn(hash_col, hash_expr)
        filter_df = F.broadcast(self.rows.toDF(row_col, words_col))
        candidates_df, unmatched_df = (
            hashed_df.join(filter_df, might_contain, how).drop(hash_col)
            for how in ("semi", "anti")
        )
        return candidates_df, unmatched_df


def _next_power_of_two(minimum: int) -> int:
    return 1 << (max(minimum, 1) - 1).bit_length()


def _word_index(hash_expr: Column) -> Column:
    return F.shiftrightunsigned(hash_expr, 16)


def _bit_mask(hash_expr: Column) -> Column:
    positions = [
        F.shiftright(hash_expr, 4 * lane).bitwiseAND(15) + 16 * lane
        for lane in range(4)
    ]
    one = F.lit(1).cast("long")
    masks = [
        F.call_function("shiftleft", one, position.cast("int"))
        for position in positions
    ]
    return reduce(lambda acc, mask: acc.bitwiseOR(mask), masks)


def _merge_bit_masks(
    word_indices: np.ndarray, seen_once: np.ndarray, seen_twice: np.ndarray
) -> list[np.ndarray]:
    """Return the distinct word indices with masks of bits set at least once and at least twice."""
    order = np.argsort(word_indices)
    word_indices = word_indices[order]
    seen_once = seen_once[order]
    seen_twice = seen_twice[order]
    starts = run_starts(word_indices)
    seen_twice = np.bitwise_or.reduceat(seen_twice, starts)
    for bit in range(64):
        seen_twice |= (np.add.reduceat(seen_once >> bit & 1, starts) > 1).astype(
            np.int64
        ) << bit
    return [word_indices[starts], np.bitwise_or.reduceat(seen_once, starts), seen_twice]


def _build_partial_shards(shards: int, batches: Batches) -> Batches:
    for batch in coalesce_batches(batches, max_bytes=2**24, max_rows=2**20):
        word_indices, masks = (column.to_numpy() for column in batch.columns)
        merged = _merge_bit_masks(word_indices, masks, np.zeros_like(masks))
        order = np.argsort(merged[0] % shards, kind="stable")
        shard_ids = merged[0][order] % shards
        starts = run_starts(shard_ids)
        list_arrays = [
            to_list_array(np.append(starts, len(shard_ids)), values[order])
            for values in merged
        ]
        yield pa.record_batch(
            [shard_ids[starts], *list_arrays], ["shard", "words", "once", "twice"]
        )


def _find_duplicate_bits(parts: pa.Table) -> pa.Table:
    flattened = (
        pc.list_flatten(parts[name]).to_numpy() for name in ("words", "once", "twice")
    )
    word_indices, _, seen_twice = _merge_bit_masks(*flattened)
    all_lanes_set = seen_twice.view(np.uint16).reshape(-1, 4).all(axis=1)
    return pa.table(
        {"word": word_indices[all_lanes_set], "bits": seen_twice[all_lanes_set]}
    )
