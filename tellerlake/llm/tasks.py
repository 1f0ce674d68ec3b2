"""Shared helpers for Python tasks: size-bounded Arrow batches, string buffers and word splitting."""

from __future__ import annotations

import ctypes
import sys
import uuid
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tellerlake.session import SKEW_SETTINGS, ship_library, apply_default_settings

Batches = Iterator[pa.RecordBatch]

# Word delimiters: space, and the ASCII range from tab to carriage return.
WHITESPACE = " \t\n\v\f\r"

# Keep batches small: processing a batch of text takes tens of times its size in memory.
BATCH_SETTINGS = {"spark.sql.execution.arrow.maxBytesPerBatch": str(4 * 2**20)}

# malloc_trim is only available in glibc.
_MALLOC_TRIM = sys.platform == "linux" and getattr(
    ctypes.CDLL(None), "malloc_trim", None
)


def prepare(spark: SparkSession) -> None:
    """Configure a session for Python text-processing tasks and joins on skewed keys."""
    apply_default_settings(spark, SKEW_SETTINGS | BATCH_SETTINGS)
    ship_library(spark)


def map_batches(
    df: DataFrame, func: Callable[[Batches], Batches], schema: StructType | str
) -> DataFrame:
    """Configure the session and apply ``func`` with ``mapInArrow``, releasing memory afterwards."""
    prepare(df.sparkSession)

    def run_with_cleanup(batches: Batches) -> Batches:
        yield from func(batches)
        release_memory()

    return df.mapInArrow(run_with_cleanup, schema)


def with_batch_column(
    df: DataFrame,
    name: str,
    func: Callable[[pa.Array], pa.Array],
    column: Column,
    return_type: str,
) -> DataFrame:
    """Add or replace the column ``name`` by applying ``func`` to ``column`` as an Arrow UDF."""
    prepare(df.sparkSession)

    @F.arrow_udf(return_type)
    def batch_udf(values: pa.Array) -> pa.Array:
        return func(values)

    # Mark the UDF nondeterministic so Catalyst does not inline it into every filter and projection
    # that uses its result.
    return df.withColumn(name, batch_udf.asNondeterministic()(column))


def sanitize_text(name: str) -> Column:
    """Cast a column to string, replacing null with an empty string and bad UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(name).cast("string")), F.lit(""))


def select_id_and_text(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Select only ``doc_id`` and ``text`` to avoid name collisions with an operator's columns."""
    return docs.select(
        F.col(id_column).cast("long").alias("doc_id"),
        sanitize_text(text_column).alias("text"),
    )


def unused_name(purpose: str) -> str:
    """Generate a temporary column name that will not collide with the caller's columns."""
    return f"_{purpose}_{uuid.uuid4().hex[:12]}"


def coalesce_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int, max_rows: int
) -> Batches:
    """Concatenate consecutive batches while they fit within both limits, skipping empty ones."""
    buffer, n_bytes, n_rows = [], 0, 0

    def flush() -> pa.RecordBatch:
        combined = pa.concat_batches(buffer)
        buffer.clear()
        release_memory()
        return combined

    for batch in filter(len, batches):
        if buffer and (
            n_bytes + batch.nbytes > max_bytes or n_rows + len(batch) > max_rows
        ):
            yield flush()
            n_bytes, n_rows = 0, 0
        buffer.append(batch)
        n_bytes = n_bytes + batch.nbytes
        n_rows = n_rows + len(batch)
    if buffer:
        yield flush()


def release_memory() -> None:
    """Return freed memory to the OS. The Arrow and libc allocators would otherwise retain it."""
    pa.default_memory_pool().release_unused()
    if _MALLOC_TRIM:
        _MALLOC_TRIM(0)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def positions_within_segments(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based index within its segment."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) - np.repeat(offsets[:-1], lengths)


def run_starts(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values."""
    return np.flatnonzero(np.append(len(values) > 0, values[1:] != values[:-1]))


def get_string_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and a zero-copy view of the bytes of a string array without nulls."""
    _, offsets, data = texts.cast(pa.binary()).buffers()
    offsets = np.frombuffer(offsets, np.int32)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        offsets - offsets[0],
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
    )


def to_binary_array(offsets: np.ndarray, values: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from the raw bytes of ``values``, split at the given element offsets."""
    byte_offsets = (offsets * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def to_list_array(offsets: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    """Build a list array by splitting ``values`` at ``offsets``."""
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def split_words(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Split texts on ASCII whitespace, returning per-text offsets and the flattened words."""
    trimmed = pc.ascii_trim_whitespace(texts)
    is_nonblank = pc.binary_length(trimmed).to_numpy() > 0
    words = pc.ascii_split_whitespace(trimmed.filter(is_nonblank))
    lengths = np.zeros(len(texts), np.int64)
    lengths[is_nonblank] = words.value_lengths().to_numpy()
    return lengths_to_offsets(lengths), words.flatten()
