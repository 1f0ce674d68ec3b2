"""Utilities for locating tokenizer files and splitting documents into chunks of token ids."""

from __future__ import annotations

import os
from array import array
from collections.abc import Callable
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tellerlake.llm.tasks import (
    WHITESPACE,
    Batches,
    get_string_buffers,
    lengths_to_offsets,
    to_binary_array,
    to_list_array,
    select_id_and_text,
    map_batches,
    positions_within_segments,
    release_memory,
    split_words,
)

# Token ids are stored as little-endian uint32 so that a trainer can memory-map them.
TOKEN_ID_DTYPE = np.dtype("<u4")
ID_LIST_TYPE = pa.list_(pa.int32())

CHUNK_SCHEMA = "doc_id long, piece int, start long, length long, ids binary"

MAX_CACHED_PARTS = 2**19
WORDS_PER_CALL = 256


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(tokenizer_dir, name)


def ids_to_binary(ids: pa.ListArray) -> pa.BinaryArray:
    """Serialize each list of token ids as `TOKEN_ID_DTYPE` bytes."""
    offsets = lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
    return to_binary_array(offsets, ids.flatten().to_numpy().astype(TOKEN_ID_DTYPE))


def ids_to_lists(ids: pa.BinaryArray | pa.ListArray) -> pa.ListArray:
    """Deserialize `TOKEN_ID_DTYPE` bytes into lists of token ids. List input is returned as is."""
    if pa.types.is_list(ids.type):
        return ids
    offsets, data = get_string_buffers(ids.cast(pa.binary()).fill_null(b""))
    return to_list_array(
        offsets // TOKEN_ID_DTYPE.itemsize, data.view(TOKEN_ID_DTYPE).astype(np.int32)
    )


class TokenIdCache:
    """Encodes each distinct pre-token in a batch once and caches its ids for later batches.

    Only the first `MAX_CACHED_PARTS` pre-tokens are cached. Frequent ones tend to appear early, so
    this covers most of those worth caching.
    """

    def __init__(self, encode: Callable[[pa.BinaryArray], pa.ListArray]):
        self._encode = encode
        self._parts = pa.array([], pa.binary())
        self._ids = pa.array([], ID_LIST_TYPE)

    def concatenated(self, offsets: np.ndarray, pretokens: pa.Array) -> pa.ListArray:
        """Encode ``pretokens`` and concatenate their token ids between consecutive ``offsets``."""
        n_cached = len(self._parts)
        dict_array = pa.concat_arrays(
            [self._parts, pretokens.cast(pa.binary())]
        ).dictionary_encode()
        release_memory()
        ids = pa.concat_arrays(
            [self._ids, self._encode(dict_array.dictionary[n_cached:])]
        )
        self._parts, self._ids = (
            dict_array.dictionary[:MAX_CACHED_PARTS],
            ids[:MAX_CACHED_PARTS],
        )
        ordered_ids = ids.take(dict_array.indices[n_cached:])
        return to_list_array(
            ordered_ids.offsets.to_numpy()[offsets], ordered_ids.values
        )


class TextEncoder:
    """Encodes text with any ``tokenizers`` file, with no added special tokens, truncation or padding.

    If the tokenizer discards whitespace between words, results are cached per distinct word.
    """

    def __init__(self, path: str):
        self._tokenizer = Tokenizer.from_file(path)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._memo = (
            TokenIdCache(self._encode_words) if self._encodes_words_alone() else None
        )

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text."""
        if self._memo:
            return self._memo.concatenated(*split_words(texts))
        return pa.array(map(self._ids, texts.to_pylist()), ID_LIST_TYPE)

    def _ids(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    def _encodes_words_alone(self) -> bool:
        added_tokens = self._tokenizer.get_added_tokens_decoder().values()
        samples = [token.content for token in added_tokens]
        samples += [
            sep.join(["", "in", "to", "", "1", "2", "!", "!", ""]) for sep in WHITESPACE
        ]
        return all(
            self._ids(sample) == [*chain(*map(self._ids, sample.split()))]
            for sample in samples
        )

    def _encode_words(self, words: pa.BinaryArray) -> pa.ListArray:
        ids = array("i")
        lengths = np.zeros(len(words), np.int64)
        for start in range(0, len(words), WORDS_PER_CALL):
            batch = words.slice(start, WORDS_PER_CALL).view(pa.string()).to_pylist()
            encoded = self._tokenizer.encode(
                batch, is_pretokenized=True, add_special_tokens=False
            )
            ids.extend(encoded.ids)
            np.add.at(lengths, start + np.array(encoded.word_ids, np.int64), 1)
        return to_list_array(lengths_to_offsets(lengths), np.array(ids, np.int32))


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    max_length: int,
    eos_token_id: int,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Tokenize each text, append ``eos_token_id``, and split it into chunks of ``max_length``.

    Returns one row per chunk: ``doc_id``, ``piece`` (zero-based chunk index), ``start`` (token
    offset in the document), ``length``, and ``ids`` as `TOKEN_ID_DTYPE` bytes. Only a document's
    last chunk may be shorter than ``max_length``. Null, empty or blank text yields only the EOS
    token. Duplicate rows and rows with a null id are processed too, and other columns are ignored.
    """
    chunker = make_chunker(docs.sparkSession, tokenizer_path, max_length, eos_token_id)
    return map_batches(
        select_id_and_text(docs, id_column, text_column), chunker, CHUNK_SCHEMA
    )


def make_chunker(
    spark: SparkSession, tokenizer_path: str, max_length: int, eos_token_id: int
) -> Callable[[Batches], Batches]:
    """Build the function `tokenize_and_chunk` applies to batches of ``doc_id`` and ``text``."""
    encoder = spark.sparkContext.broadcast(TextEncoder(tokenizer_path))

    def chunk_batches(batches: Batches) -> Batches:
        for batch in batches:
            encoded = encoder.value.encode(batch["text"])
            doc_lengths = encoded.value_lengths().to_numpy().astype(np.int64)
            ids = np.insert(
                encoded.flatten().to_numpy(), np.cumsum(doc_lengths), eos_token_id
            )
            n_chunks = doc_lengths // max_length + 1
            doc_idx = np.repeat(np.arange(len(batch)), n_chunks)
            chunk_idx = positions_within_segments(n_chunks)
            chunk_lengths = np.minimum(
                doc_lengths[doc_idx] + 1 - chunk_idx * max_length, max_length
            )
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"].take(doc_idx),
                    "piece": chunk_idx.astype(np.int32),
                    "start": chunk_idx * max_length,
                    "length": chunk_lengths,
                    "ids": to_binary_array(
                        lengths_to_offsets(chunk_lengths), ids.astype(TOKEN_ID_DTYPE)
                    ),
                }
            )

    return chunk_batches
