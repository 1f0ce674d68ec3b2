"""Byte-level BPE encoding and decoding that splits texts at guaranteed token boundaries.

Two bytes that are never adjacent in any vocabulary token cannot be merged. Texts are split between
all such byte pairs, at pre-tokenizer word boundaries and around special tokens. The resulting
fragments are independent, so each distinct fragment is encoded once and the token ids are
concatenated in order. The output matches the tokenizers library.

Encoding and decoding are row-wise and need no shuffle. Other columns and duplicate rows are
preserved, an existing output column is overwritten, and empty input produces empty output.
"""

from __future__ import annotations

import heapq
import json
import re
from collections.abc import Iterator, Sequence
from itertools import count, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from tellerlake.llm.tasks import (
    get_string_buffers,
    lengths_to_offsets,
    to_binary_array,
    sanitize_text,
    with_batch_column,
)
from tellerlake.llm.tokens import (
    ID_LIST_TYPE,
    TokenIdCache,
    ids_to_lists,
    ids_to_binary,
)

LETTER, NUMBER, SYMBOL, SPACE = range(4)

# Contraction suffixes that the byte-level pre-tokenizer regex treats as separate words.
CONTRACTION = re.compile(rb"'(?:s|t|re|ve|m|ll|d)")


def encode_texts(
    df: DataFrame,
    tokenizer_path: str,
    text_column: str = "text",
    ids_column: str = "ids",
    as_binary: bool = False,
) -> DataFrame:
    """Add the untruncated token ids of each text, as an array or packed `TOKEN_ID_DTYPE` bytes.

    Null or empty text produces no ids. Special tokens are never inserted, but any that appear
    literally in the text are encoded to their ids.
    """
    codec = df.sparkSession.sparkContext.broadcast(BytePairCodec(tokenizer_path))

    def encode_batch(texts: pa.Array) -> pa.Array:
        ids = codec.value.encode(texts)
        return ids_to_binary(ids) if as_binary else ids

    return_type = "binary" if as_binary else "array<int>"
    return with_batch_column(
        df, ids_column, encode_batch, sanitize_text(text_column), return_type
    )


def decode_ids(
    df: DataFrame,
    tokenizer_path: str,
    ids_column: str = "ids",
    text_column: str = "text",
) -> DataFrame:
    """Add the text decoded from array or binary token ids, including special tokens.

    A null value decodes to an empty string. Null and unknown ids are skipped, and invalid UTF-8 is
    replaced with U+FFFD.
    """
    codec = df.sparkSession.sparkContext.broadcast(BytePairCodec(tokenizer_path))
    return with_batch_column(
        df,
        text_column,
        lambda ids: codec.value.decode(ids_to_lists(ids)),
        F.col(ids_column),
        "string",
    )


class BytePairCodec:
    """Encoder and decoder for a plain byte-level BPE file from the tokenizers library.

    ``extra_special_tokens`` are assigned ids following the highest id in the file.
    """

    def __init__(self, path: str, extra_special_tokens: Sequence[str] = ()):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        if not _is_plain_byte_level(config):
            raise ValueError(f"{path} is no plain byte-level BPE tokenizer")
        vocab = config["model"]["vocab"]
        char_to_byte = _build_char_to_byte_map()
        tokens = {
            token_id: bytes(map(char_to_byte.get, token))
            for token, token_id in vocab.items()
        }
        raw_merges = config["model"]["merges"]
        merges = (
            pair.split() if isinstance(pair, str) else pair for pair in raw_merges
        )

        self.joinable = np.zeros((256, 256), bool)
        for pair in {pair for token in tokens.values() for pair in pairwise(token)}:
            self.joinable[pair] = True
        self._byte_ids = [vocab[char] for char in char_to_byte]
        self._merges = {
            (vocab[left], vocab[right]): (rank, vocab[left + right])
            for rank, (left, right) in enumerate(merges)
        }
        self._special = {
            token["content"].encode(): token["id"] for token in config["added_tokens"]
        }
        new_tokens = [
            token.encode()
            for token in extra_special_tokens
            if token.encode() not in self._special
        ]
        self._special |= dict(
            zip(new_tokens, count(max([*tokens, *self._special.values()]) + 1))
        )
        tokens |= {token_id: content for content, token_id in self._special.items()}
        # Append an empty token as the placeholder for unknown ids.
        self._tokens = pa.array(
            [tokens.get(token_id, b"") for token_id in range(max(tokens) + 2)]
        )
        self._memo = TokenIdCache(self._merge_all)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        return self._memo.concatenated(*self.fragments(texts))

    def decode(self, ids: pa.ListArray) -> pa.StringArray:
        """Decode each list of token ids to text."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        unknown_id = len(self._tokens) - 1
        safe_ids = np.where(
            (flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids
        )
        token_offsets, data = get_string_buffers(self._tokens.take(safe_ids))
        offsets = token_offsets[
            lengths_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        ]
        texts = to_binary_array(offsets, data).to_pylist()
        return pa.array([text.decode(errors="replace") for text in texts], pa.string())

    def fragments(self, texts: pa.Array) -> tuple[np.ndarray, pa.BinaryArray]:
        """Split texts into fragments and return per-text offsets and the flat fragment array."""
        offsets, data = get_string_buffers(texts)
        special_spans = list(self._special_spans(offsets, data))
        is_segment_boundary = np.zeros(len(data) + 1, bool)
        is_segment_boundary[
            [*offsets, *(offset for span in special_spans for offset in span)]
        ] = True
        split_mask = _find_word_boundaries(data, is_segment_boundary)
        split_mask[1:-1] |= ~self.joinable[data[:-1], data[1:]]
        for start, end in special_spans:
            split_mask[start + 1 : end] = False
        fragment_offsets = np.flatnonzero(split_mask)
        return np.searchsorted(fragment_offsets, offsets), to_binary_array(
            fragment_offsets, data
        )

    def _special_spans(
        self, offsets: np.ndarray, data: np.ndarray
    ) -> Iterator[tuple[int, int]]:
        if self._special:
            longest_first = sorted(self._special, key=len, reverse=True)
            pattern = re.compile(b"|".join(map(re.escape, longest_first)))
            for start, end in pairwise(offsets.tolist()):
                yield from (
                    match.span() for match in pattern.finditer(data, start, end)
                )

    def _merge_all(self, fragments: pa.BinaryArray) -> pa.ListArray:
        return pa.array(map(self._merge, fragments.to_pylist()), ID_LIST_TYPE)

    def _merge(self, fragment: bytes) -> list[int]:
        """Apply the lowest-ranked merge, leftmost first, until no merges remain."""
        if fragment in self._special:
            return [self._special[fragment]]
        ids = [None, *(self._byte_ids[byte] for byte in fragment), None]
        prev_pos = list(range(-1, len(ids)))
        next_pos = list(range(1, len(ids) + 1))
        candidates = enumerate(map(self._merges.get, pairwise(ids)))
        heap = sorted((merge, left) for left, merge in candidates if merge)
        while heap:
            merge, left = heapq.heappop(heap)
            right = next_pos[left]
            if self._merges.get((ids[left], ids[right])) != merge:
                continue
            ids[left], ids[right] = merge[1], None
            next_pos[left], prev_pos[next_pos[right]] = next_pos[right], left
            for pos in (prev_pos[left], left):
                if next_merge := self._merges.get((ids[pos], ids[next_pos[pos]])):
                    heapq.heappush(heap, (next_merge, pos))
        return [token_id for token_id in ids if token_id is not None]


def _is_plain_byte_level(config: dict) -> bool:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_model_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_token_options = ("single_word", "lstrip", "rstrip")
    return (
        (model["type"], pre_tokenizer.get("type"), config["normalizer"])
        == ("BPE", "ByteLevel", None)
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and not any(map(model.get, unsupported_model_options))
        and not any(
            token[option]
            for token in config["added_tokens"]
            for option in unsupported_token_options
        )
    )


def _build_char_to_byte_map() -> dict[str, int]:
    """Map vocabulary characters to bytes. Space and unprintable bytes use U+0100 onwards."""
    placeholders = map(chr, count(0x100))
    printable = {
        byte for byte in range(256) if chr(byte).isprintable() and byte != 0x20
    }
    return {
        chr(byte) if byte in printable else next(placeholders): byte
        for byte in range(256)
    }


def _classify_code_points(code_points: np.ndarray) -> np.ndarray:
    """Classify code points with the tokenizers library, since Unicode versions disagree on some."""
    pre_tokenize = ByteLevel(add_prefix_space=False).pre_tokenize_str

    def classify(char: str) -> int:
        examples = {LETTER: "a", NUMBER: "1", SYMBOL: "!"}.items()
        return next(
            (
                char_class
                for char_class, example in examples
                if len(pre_tokenize(example + char)) == 1
            ),
            SPACE,
        )

    return np.array(
        [classify(chr(code_point)) for code_point in code_points.tolist()], np.uint8
    )


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    classes = _classify_code_points(np.arange(256))[data]
    non_ascii = data >= 0x80
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    unique, inverse = np.unique(code_points, return_inverse=True)
    classes[non_ascii] = np.repeat(
        _classify_code_points(unique)[inverse],
        2 + (code_points >= 0x800) + (code_points >= 0x10000),
    )
    return classes


def _find_word_boundaries(
    data: np.ndarray, is_segment_boundary: np.ndarray
) -> np.ndarray:
    """Return a mask of the offsets where the pre-tokenizer regex splits each segment.

    A word is a run of one character class. The last whitespace character before a word is split
    from its run, and becomes the word's prefix if it is an ASCII space.
    """
    classes = _classify_bytes(data)
    split_mask = is_segment_boundary.copy()
    split_mask[1:-1] |= classes[1:] != classes[:-1]
    last_space = np.flatnonzero(
        (classes[:-1] == SPACE) & (classes[1:] != SPACE) & ~is_segment_boundary[1:-1]
    )
    split_mask[last_space + 1] = data[last_space] != 0x20
    while (is_continuation := data[last_space] & 0xC0 == 0x80).any():
        last_space -= is_continuation
    split_mask[last_space] = True
    for start, end in (match.span() for match in CONTRACTION.finditer(data)):
        if split_mask[start] and not is_segment_boundary[start + 1 : end].any():
            split_mask[start + 1], split_mask[end] = False, True
    return split_mask
