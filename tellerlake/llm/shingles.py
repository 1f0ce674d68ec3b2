"""Build each document's set of word shingles, sorted in a global order and split into fragments.

Shingles are ordered from rare to frequent: by frequency bucket (the integer log2 of the document
frequency), then by hash. Both are packed into one integer, the shingle's rank, so the leading bits
of the rank identify its fragment. A shingle that occurs in only one document cannot contribute to
an overlap, so it is counted but not stored.
"""

from __future__ import annotations

from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from tellerlake.llm.tasks import (
    lengths_to_offsets,
    to_list_array,
    positions_within_segments,
    run_starts,
)
from tellerlake.llm.word_blocks import ROW_BITS, Block, CorpusCounts, build_word_blocks

HASH_BITS = 57

# Each frequency bucket is split into two fragments.
FRAGMENT_SHIFT = HASH_BITS - 1

GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)

SHINGLE_SET_SCHEMA = (
    "doc_id long, row_hash long, row long, n_shingles long, commonness double,"
    " fingerprint binary, segments array<array<long>>"
)


def build_shingle_sets(docs: DataFrame, width: int, threshold: Fraction) -> DataFrame:
    """Return one `SHINGLE_SET_SCHEMA` row for each input row of ``doc_id`` and ``text``.

    ``segments`` holds the ranks of the shared shingles in ascending order, grouped by fragment, and
    ``fingerprint`` is a hash of the whole set. A set with too few shared shingles to reach
    ``threshold`` has empty segments and a null fingerprint. ``commonness`` is the mean frequency
    bucket, and ``row`` is a unique row id.
    """
    input_df = docs.selectExpr(
        "struct(doc_id, xxhash64(doc_id, text) AS row_hash) AS doc",
        "text",
        "true AS counted",
    )
    # 32-bit keys are enough: a count inflated by a collision only changes a shingle's sort order.
    doc_freqs = CorpusCounts(
        build_word_blocks(input_df),
        partial(_count_document_frequencies, width),
        key_type=np.uint32,
    )
    return doc_freqs.revisit(
        partial(_build_ranked_sets, width, threshold), SHINGLE_SET_SCHEMA
    )


def _sets(block: Block, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return a block's distinct shingle hashes and its distinct (document, hash) index pairs."""
    padding = np.where(block.lengths > 0, np.maximum(width - block.lengths, 0), 0)
    words = np.insert(
        block.hashes[block.codes], np.repeat(np.cumsum(block.lengths), padding), 0
    )
    hashes = np.zeros(max(len(words) - width + 1, 0), np.uint64)
    for offset in range(width):
        hashes = (hashes ^ hashes >> 31) * GOLDEN_RATIO + words[
            offset : offset + len(hashes)
        ]

    lengths = block.lengths + padding
    counts = np.maximum(lengths - width + 1, 0)
    starts = np.repeat(
        lengths_to_offsets(lengths)[:-1], counts
    ) + positions_within_segments(counts)
    unique_hashes, hash_idx = np.unique(hashes[starts], return_inverse=True)
    pairs = np.sort(np.repeat(np.arange(len(counts)), counts) << 32 | hash_idx)
    pairs = pairs[run_starts(pairs)]
    return unique_hashes, pairs >> 32, pairs & 0xFFFFFFFF


def _count_document_frequencies(
    width: int, block: Block
) -> tuple[np.ndarray, np.ndarray]:
    unique_hashes, _, hash_idx = _sets(block, width)
    return unique_hashes, np.bincount(hash_idx)


def _build_ranked_sets(
    width: int, threshold: Fraction, block: Block, holders: np.ndarray
) -> pa.Table:
    unique_hashes, doc_idx, hash_idx = _sets(block, width)
    hashes = unique_hashes[hash_idx]
    freq_buckets = np.log2(holders).astype(np.int64)[hash_idx]
    sum_by_doc = partial(np.bincount, minlength=len(block.lengths))
    sizes = sum_by_doc(doc_idx)
    n_shared = sum_by_doc(doc_idx[freq_buckets > 0])
    is_candidate = (sizes > 0) & (
        n_shared * threshold.denominator >= sizes * threshold.numerator
    )

    mask = is_candidate[doc_idx] & (freq_buckets > 0)
    ranks = freq_buckets[mask] << HASH_BITS | (hashes[mask] >> 64 - HASH_BITS).astype(
        np.int64
    )
    ranks = ranks[np.lexsort((ranks, doc_idx[mask]))]
    starts = run_starts(doc_idx[mask] << 32 | ranks >> FRAGMENT_SHIFT)
    segments = to_list_array(np.append(starts, len(ranks)), ranks)
    fingerprints = [
        xxhash.xxh3_128_digest(hashes[start:end]) if needs_fingerprint else None
        for needs_fingerprint, (start, end) in zip(
            is_candidate, pairwise(lengths_to_offsets(sizes))
        )
    ]
    return pa.table(
        {
            **block.doc_columns,
            "row": (block.number << ROW_BITS) + np.arange(len(sizes)),
            "n_shingles": sizes,
            "commonness": sum_by_doc(doc_idx, freq_buckets) / np.maximum(sizes, 1),
            "fingerprint": pa.array(fingerprints, pa.binary()),
            "segments": to_list_array(
                lengths_to_offsets(sum_by_doc(doc_idx[mask][starts])), segments
            ),
        }
    )
