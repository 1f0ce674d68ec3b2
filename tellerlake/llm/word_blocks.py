"""Store a corpus as dictionary-encoded word blocks and look up corpus-wide counts per block.

Looking up a count for every word or n-gram with a join would shuffle one row per occurrence and
skew frequent keys into a single task. Instead, each block emits one request per distinct key,
along with its local count. Requests are sharded by key range, and each shard sums the counts and
returns the totals. Even a key that makes up a third of the corpus costs only one entry per block,
and every task handles a block or shard of bounded size.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.types import ArrayType, StructType

from tellerlake.llm.tasks import (
    Batches,
    get_string_buffers,
    to_binary_array,
    to_list_array,
    map_batches,
    coalesce_batches,
    run_starts,
    split_words,
)
from tellerlake.session import shuffle_partitions, stored

TEXT_BYTES_PER_BLOCK = 9 * 2**20
KEYS_PER_SHARD = 2**20

# A row ID packs the task's partition ID, the block index and the row's offset within the block.
BLOCK_BITS = ROW_BITS = 20

# A word shape combines a hash of the first two bytes with whether it ends a clause or a sentence.
NUM_WORD_SHAPES = 3 * 171
END_PUNCTUATION_CLASSES = {b",;:": 1, b".!?": 2}

ARRAY_DTYPES = {
    "lengths": np.int64,
    "codes": np.int32,
    "hashes": np.uint64,
    "shapes": np.int16,
}
BLOCK_SCHEMA = f"block long, task int, counted boolean, size long, {' binary, '.join(ARRAY_DTYPES)} binary"


@dataclass(frozen=True)
class Block:
    """A batch of whole documents, ASCII-lowercased and tokenized on ASCII whitespace.

    ``lengths`` holds each document's word count. ``codes`` holds, for every word in order, its
    index into ``hashes`` and ``shapes``. Index 0 is reserved for the empty word, which never
    occurs in a text. Words are identified by their 64-bit hashes.
    """

    number: int
    docs: pa.StructArray
    lengths: np.ndarray
    codes: np.ndarray
    hashes: np.ndarray
    shapes: np.ndarray

    @classmethod
    def read(cls, batch: pa.Table | pa.RecordBatch, index: int = 0) -> Block:
        """Deserialize a block from one row of `build_word_blocks` output."""
        arrays = {
            name: _byte_unshuffle(batch[name][index].as_py(), dtype)
            for name, dtype in ARRAY_DTYPES.items()
        }
        return cls(batch["block"][index].as_py(), batch["docs"][index].values, **arrays)

    @property
    def doc_columns(self) -> dict[str, pa.Array]:
        """The fields of ``docs``, keyed by name."""
        return {field.name: self.docs.field(field.name) for field in self.docs.type}


# Returns a block's distinct uint64 keys in ascending order, and each key's count in that block.
BlockCounter = Callable[[Block], tuple[np.ndarray, np.ndarray]]


def build_word_blocks(df: DataFrame) -> DataFrame:
    """Encode and store rows with a ``doc`` struct, ``text`` and a ``counted`` flag as blocks.

    Documents that are not ``counted`` go into separate blocks and do not contribute to any count.
    """
    schema = StructType.fromDDL(BLOCK_SCHEMA).add(
        "docs", ArrayType(df.schema["doc"].dataType)
    )
    return stored(map_batches(df, _encode_blocks, schema))


class CorpusCounts:
    """Corpus-wide totals of the per-block key counts returned by ``tally``.

    Within a shard, keys are compared as ``key_type``. A type narrower than 64 bits reduces the
    shuffle size, but causes occasional collisions in which two keys get their combined count.
    """

    def __init__(
        self, blocks: DataFrame, tally: BlockCounter, key_type: type = np.uint64
    ):
        (total_size,) = blocks.selectExpr("coalesce(sum(size), 0)").first()
        shards = max(
            shuffle_partitions(blocks.sparkSession), total_size // KEYS_PER_SHARD
        )
        build_requests = partial(_build_count_requests, tally, shards, key_type)
        schema = "shard long, block long, keys binary, counts binary"
        self._blocks, self._key_type = blocks, key_type
        self._shards = map_batches(blocks, build_requests, schema).groupBy("shard")

    def table(self) -> DataFrame:
        """Return each ``key``, as a signed integer, with its ``count``. Zero counts are omitted."""
        key_type = self._key_type

        def aggregate_shard(requests: pa.Table) -> pa.Table:
            keys, _, sums = _sum_counts_by_key(requests, key_type)
            return pa.table({"key": keys.astype(np.int64), "count": sums}).filter(
                sums > 0
            )

        return self._shards.applyInArrow(aggregate_shard, "key long, count long")

    def revisit(
        self, func: Callable[[Block, np.ndarray], pa.Table], schema: str
    ) -> DataFrame:
        """Apply ``func`` to each block and the corpus-wide counts of that block's keys."""
        key_type = self._key_type

        def build_responses(requests: pa.Table) -> pa.Table:
            _, inverse, sums = _sum_counts_by_key(requests, key_type)
            offsets = (
                get_string_buffers(requests["keys"].combine_chunks())[0]
                // np.dtype(key_type).itemsize
            )
            totals = to_binary_array(offsets, sums[inverse])
            return requests.select(["block", "shard"]).append_column("totals", totals)

        def process_block(block: pa.Table, responses: pa.Table) -> pa.Table:
            totals = get_string_buffers(
                responses.sort_by("shard")["totals"].combine_chunks()
            )[1]
            return func(Block.read(block), totals.view(np.int64))

        responses = self._shards.applyInArrow(
            build_responses, "block long, shard long, totals binary"
        )
        cogrouped = self._blocks.groupBy("block").cogroup(responses.groupBy("block"))
        return cogrouped.applyInArrow(process_block, schema)


def _encode_blocks(batches: Batches) -> Batches:
    partition_id = TaskContext.get().partitionId()
    block_ids = count(partition_id << BLOCK_BITS)
    for batch in coalesce_batches(batches, TEXT_BYTES_PER_BLOCK, max_rows=2**17):
        for is_counted in pc.unique(batch["counted"]).to_pylist():
            rows = batch.filter(pc.equal(batch["counted"], is_counted))
            offsets, words = split_words(pc.ascii_lower(rows["text"]))
            encoded = words.cast(pa.binary()).dictionary_encode()
            vocabulary = [b"", *encoded.dictionary.to_pylist()]
            arrays = {
                "lengths": np.diff(offsets),
                "codes": encoded.indices.to_numpy() + 1,
                "hashes": np.fromiter(
                    map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64
                ),
                "shapes": np.append(0, _compute_word_shapes(encoded.dictionary)),
            }
            yield pa.record_batch(
                {
                    "block": [next(block_ids)],
                    "task": pa.array([partition_id], pa.int32()),
                    "counted": [is_counted],
                    "size": [len(words) + len(rows)],
                    **{
                        name: [_byte_shuffle(arrays[name].astype(dtype))]
                        for name, dtype in ARRAY_DTYPES.items()
                    },
                    "docs": to_list_array(np.array([0, len(rows)]), rows["doc"]),
                }
            )


def _compute_word_shapes(words: pa.BinaryArray) -> np.ndarray:
    offsets, data = get_string_buffers(words)
    first, last = offsets[:-1], offsets[1:] - 1
    prefix = data[first].astype(np.int64) * 256 + data[np.minimum(first + 1, last)]
    end_class = sum(
        class_id * np.isin(data[last], list(chars))
        for chars, class_id in END_PUNCTUATION_CLASSES.items()
    )
    return (3 * prefix + end_class) % NUM_WORD_SHAPES


def _byte_shuffle(values: np.ndarray) -> bytes:
    """Group bytes by their position within each value, then compress. Grouping improves the ratio."""
    return zstandard.compress(
        values.view(np.uint8).reshape(-1, values.itemsize).T.tobytes(), 1
    )


def _byte_unshuffle(compressed: bytes, dtype: type) -> np.ndarray:
    byte_planes = np.frombuffer(zstandard.decompress(compressed), np.uint8)
    return byte_planes.reshape(np.dtype(dtype).itemsize, -1).T.flatten().view(dtype)


def _build_count_requests(
    tally: BlockCounter, shards: int, key_type: type, batches: Batches
) -> Batches:
    for batch in batches:
        for index, is_counted in enumerate(batch["counted"].to_pylist()):
            block = Block.read(batch, index)
            keys, counts = tally(block)
            shard_ids = ((keys >> 32) * shards >> 32).astype(np.int64)
            offsets = np.append(run_starts(shard_ids), len(keys))
            yield pa.record_batch(
                {
                    "shard": shard_ids[offsets[:-1]],
                    "block": np.full(len(offsets) - 1, block.number),
                    "keys": to_binary_array(offsets, keys.astype(key_type)),
                    "counts": to_binary_array(
                        offsets, (counts * is_counted).astype(np.uint32)
                    ),
                }
            )


def _sum_counts_by_key(
    requests: pa.Table, key_type: type
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct keys, each entry's index into them, and the total count per key."""
    keys = get_string_buffers(requests["keys"].combine_chunks())[1].view(key_type)
    counts = get_string_buffers(requests["counts"].combine_chunks())[1].view(np.uint32)
    distinct_keys, inverse = np.unique(keys, return_inverse=True)
    return distinct_keys, inverse, np.bincount(inverse, counts).astype(np.int64)
