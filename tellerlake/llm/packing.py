"""Pack document chunks into as few fixed-capacity sequences as possible.

Each task packs its own rows using best-fit decreasing. Bins that reach the minimum fill ratio are
final, and their rows are never shuffled. Each underfilled bin becomes one item at the next level,
where items from several tasks are combined and packed the same way, recursively up a tree. Only the
ids and fill sizes of those bins are shuffled to the next level.
"""

from __future__ import annotations

import math
from bisect import bisect_left, insort
from functools import partial
from itertools import chain, count

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tellerlake.llm.tasks import (
    Batches,
    select_id_and_text,
    map_batches,
    coalesce_batches,
)
from tellerlake.llm.tokens import CHUNK_SCHEMA, make_chunker
from tellerlake.operators.frames import alias_columns
from tellerlake.session import stored

# Limits on how much a task packs at a time. A bin id encodes its task, block and index in the block.
BLOCK_BYTES = 32 * 2**20
BLOCK_ITEMS = 2**18
BLOCK_BITS, PLACE_BITS = 14, 20
ROWS_PER_SLICE = 512

MIN_FILL_RATIO = 0.99
FAN_IN = 16

PLACEMENT_SCHEMA = "bin long, offset long, fill long"


def pack(
    items: DataFrame,
    capacity: int,
    length_column: str = "length",
    min_fill_ratio: float = MIN_FILL_RATIO,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Assign each row a ``sequence_id`` and an ``offset``, packing contiguously from offset 0.

    Existing columns with those names are replaced, and all others are preserved. Duplicate rows are
    packed individually, and empty input returns no rows. A length that is null or outside 1 to
    ``capacity`` raises an error. The packing depends on the partitioning, but it is materialized so
    that every read of the result is consistent.

    A bin is final once it reaches ``min_fill_ratio`` of its capacity. Each level reduces the number
    of tasks by a factor of ``fan_in``.
    """
    sized_items = items.drop("sequence_id", "offset").select(
        F.struct("*").alias("item"), F.col(length_column).cast("long").alias("size")
    )
    return _assign_sequence_ids(
        _pack_partitions(sized_items, capacity), capacity, min_fill_ratio, fan_in
    )


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    min_fill_ratio: float = MIN_FILL_RATIO,
    fan_in: int = FAN_IN,
) -> DataFrame:
    """Run `tokenize_and_chunk` and `pack` in one step so each task needs only one Python worker."""
    chunker = make_chunker(docs.sparkSession, tokenizer_path, capacity, end_id)

    def chunk_and_pack(batches: Batches) -> Batches:
        items = (
            pa.record_batch(
                {"item": chunks.to_struct_array(), "size": chunks["length"]}
            )
            for chunks in chunker(batches)
        )
        return _pack_blocks(capacity, items)

    texts = select_id_and_text(docs, id_column, text_column)
    placements = map_batches(
        texts,
        chunk_and_pack,
        f"item struct<{CHUNK_SCHEMA}>, size long, {PLACEMENT_SCHEMA}",
    )
    return _assign_sequence_ids(placements, capacity, min_fill_ratio, fan_in)


def assemble_sequences(packed_chunks: DataFrame) -> DataFrame:
    """Aggregate chunks into ``ids``, ``doc_ids``, ``offsets`` and ``length`` per sequence."""
    sorted_chunks_expr = "sort_array(collect_list(struct(offset, doc_id, ids)))"
    return (
        packed_chunks.groupBy("sequence_id")
        .agg(*alias_columns(pieces=sorted_chunks_expr, length="sum(length)"))
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (head, tail) -> concat(head, tail)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
            "length",
        )
    )


def best_fit(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each item's bin and offset using best-fit decreasing bin packing."""
    bins, offsets = np.empty((2, len(sizes)), np.int64)
    open_bins: list[tuple[int, int]] = []
    num_bins = 0
    order = np.argsort(-sizes, kind="stable")
    for item_index, size in zip(order.tolist(), sizes[order].tolist()):
        best_index = bisect_left(open_bins, (size, 0))
        if best_index < len(open_bins):
            free_space, bin_id = open_bins.pop(best_index)
        else:
            free_space = capacity
            bin_id = num_bins
            num_bins = num_bins + 1
        bins[item_index], offsets[item_index] = bin_id, capacity - free_space
        if free_space > size:
            insort(open_bins, (free_space - size, bin_id))
    return bins, offsets


def _pack_partitions(items: DataFrame, capacity: int) -> DataFrame:
    schema = StructType([*items.schema, *StructType.fromDDL(PLACEMENT_SCHEMA)])
    return map_batches(items, partial(_pack_blocks, capacity), schema)


def _assign_sequence_ids(
    placements: DataFrame, capacity: int, min_fill_ratio: float, fan_in: int
) -> DataFrame:
    merged = _merge_underfilled_bins(
        placements, capacity, math.ceil(min_fill_ratio * capacity), fan_in, math.inf
    )
    return merged.select("item.*", F.col("bin").alias("sequence_id"), "offset")


def _merge_underfilled_bins(
    placements: DataFrame, capacity: int, min_fill: int, fan_in: int, num_tasks: float
) -> DataFrame:
    """Recursively merge underfilled bins; return the final ``bin`` and ``offset`` per ``item``."""
    placements = stored(placements)
    finalized = placements.filter(f"fill >= {min_fill}")
    underfilled = placements.filter(f"fill < {min_fill}")
    underfilled_bins = underfilled.filter("offset = 0").selectExpr(
        "bin AS item", "fill AS size"
    )
    block_id = F.shiftright("item", PLACE_BITS)
    num_bins, num_blocks = underfilled_bins.select(
        F.count("*"), F.count_distinct(block_id)
    ).first()
    # Each task gets at most one block of underfilled bins, so the tree may have several roots.
    num_parent_tasks = max(
        math.ceil(num_blocks / fan_in), math.ceil(num_bins / BLOCK_ITEMS)
    )
    if num_parent_tasks >= min(num_blocks, num_tasks):
        return placements.select("item", "bin", "offset")

    parent_placements = _pack_partitions(
        underfilled_bins.repartition(num_parent_tasks), capacity
    )
    parent_placements = _merge_underfilled_bins(
        parent_placements, capacity, min_fill, fan_in, num_parent_tasks
    )
    reassigned = underfilled.join(
        parent_placements.toDF("bin", "target", "shift"), "bin"
    )
    # All levels use the same bin id scheme, so use the lowest bit to avoid collisions.
    return finalized.selectExpr("item", "2 * bin AS bin", "offset").union(
        reassigned.selectExpr("item", "2 * target + 1", "shift + offset")
    )


def _pack_blocks(capacity: int, batches: Batches) -> Batches:
    block_ids = count(TaskContext.get().partitionId() << BLOCK_BITS)
    blocks = coalesce_batches(batches, BLOCK_BYTES, BLOCK_ITEMS)
    # Chain lazily so that each finished block is freed before the next one is buffered.
    return chain.from_iterable(map(partial(_pack_block, capacity), block_ids, blocks))


def _pack_block(capacity: int, number: int, items: pa.RecordBatch) -> Batches:
    sizes = items["size"].fill_null(0).to_numpy()
    if sizes.min() < 1 or sizes.max() > capacity:
        raise ValueError(f"every length must be between 1 and {capacity}")
    bins, offsets = best_fit(sizes, capacity)
    fill_sizes = np.bincount(bins, sizes).astype(np.int64)
    placements = pa.table(
        [*items.columns, (number << PLACE_BITS) + bins, offsets, fill_sizes[bins]],
        ["item", "size", "bin", "offset", "fill"],
    )
    # Yield small batches so the worker and executor don't each hold another copy of the whole block.
    yield from placements.to_batches(ROWS_PER_SLICE)
