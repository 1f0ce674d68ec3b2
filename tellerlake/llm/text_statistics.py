"""Language-agnostic document statistics for separating prose from low-quality text."""

from __future__ import annotations

import string
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tellerlake.llm.tasks import (
    WHITESPACE,
    get_string_buffers,
    run_starts,
    split_words,
    sanitize_text,
    with_batch_column,
)

STATISTICS = (
    "words",
    "mean_word_length",
    "words_per_line",
    "sentence_marks_per_word",
    "upper_case_share",
    "digit_share",
    "symbol_share",
    "short_word_share",
    "letterless_word_share",
    "stutter_share",
    "top_word_share",
    "repeated_pair_share",
    "repeated_line_share",
)

# Any byte that is not in one of these classes counts as a symbol.
BYTE_CLASSES = {
    "lower": string.ascii_lowercase.encode(),
    "upper": string.ascii_uppercase.encode(),
    "digit": string.digits.encode(),
    "space": WHITESPACE.encode(),
    "sentence_mark": b".?",
    "other_mark": b",;:'\"()-",
    "wide": bytes(range(0xC0, 0x100)),
    "continuation": bytes(range(0x80, 0xC0)),
}

SHORT_WORD_LENGTH = 3


def with_statistics(docs: DataFrame, name: str, text_column: str = "text") -> DataFrame:
    """Add `STATISTICS` as the struct column ``name``. All are 0 for null, empty or blank text."""
    return_type = (
        f"struct<{', '.join(f'{statistic}: double' for statistic in STATISTICS)}>"
    )
    return with_batch_column(
        docs, name, measure, sanitize_text(text_column), return_type
    )


def measure(texts: pa.Array) -> pa.StructArray:
    """Compute `STATISTICS` for each text.

    ``stutter_share`` is the fraction of words that repeat the preceding word.
    """
    sum_by_doc = partial(np.bincount, minlength=len(texts))
    byte_counts = _count_byte_classes(texts)
    n_visible_chars = (
        sum(byte_counts.values()) - byte_counts["space"] - byte_counts["continuation"]
    )

    offsets, words = split_words(texts)
    n_words = np.diff(offsets)
    encoded = words.dictionary_encode()
    doc_idx = np.repeat(np.arange(len(texts)), n_words)
    word_ids = encoded.indices.to_numpy()
    is_short = pc.utf8_length(encoded.dictionary).to_numpy() <= SHORT_WORD_LENGTH
    has_no_letters = ~pc.match_substring_regex(encoded.dictionary, r"\pL").to_numpy(
        False
    )
    top_word_count = np.zeros(len(texts), np.int64)
    np.maximum.at(top_word_count, *_count_occurrences(doc_idx, word_ids))

    same_doc = doc_idx[1:] == doc_idx[:-1]
    bigram_doc_idx = doc_idx[1:][same_doc]
    first = word_ids[:-1][same_doc]
    second = word_ids[1:][same_doc]
    bigram_ids = (
        pa.array(first.astype(np.int64) << 32 | second)
        .dictionary_encode()
        .indices.to_numpy()
    )

    lines = pc.split_pattern(texts, "\n")
    is_nonblank = (
        pc.binary_length(pc.ascii_trim_whitespace(lines.flatten())).to_numpy() > 0
    )
    line_doc_idx = lines.value_parent_indices().to_numpy()[is_nonblank]
    line_ids = lines.flatten().dictionary_encode().indices.to_numpy()[is_nonblank]

    def compute_duplicate_ratio(
        parent_idx: np.ndarray, item_ids: np.ndarray
    ) -> np.ndarray:
        return _safe_ratio(
            sum_by_doc(parent_idx)
            - sum_by_doc(_count_occurrences(parent_idx, item_ids)[0]),
            sum_by_doc(parent_idx),
        )

    stats = {
        "words": n_words.astype(float),
        "mean_word_length": _safe_ratio(n_visible_chars, n_words),
        "words_per_line": _safe_ratio(n_words, sum_by_doc(line_doc_idx)),
        "sentence_marks_per_word": _safe_ratio(byte_counts["sentence_mark"], n_words),
        "upper_case_share": _safe_ratio(
            byte_counts["upper"], byte_counts["upper"] + byte_counts["lower"]
        ),
        "digit_share": _safe_ratio(byte_counts["digit"], n_visible_chars),
        "symbol_share": _safe_ratio(byte_counts["symbol"], n_visible_chars),
        "short_word_share": _safe_ratio(
            sum_by_doc(doc_idx, is_short[word_ids]), n_words
        ),
        "letterless_word_share": _safe_ratio(
            sum_by_doc(doc_idx, has_no_letters[word_ids]), n_words
        ),
        "stutter_share": _safe_ratio(
            sum_by_doc(bigram_doc_idx, first == second), n_words
        ),
        "top_word_share": _safe_ratio(top_word_count, n_words),
        "repeated_pair_share": compute_duplicate_ratio(bigram_doc_idx, bigram_ids),
        "repeated_line_share": compute_duplicate_ratio(line_doc_idx, line_ids),
    }
    return pa.StructArray.from_arrays([stats[name] for name in STATISTICS], STATISTICS)


def _safe_ratio(numerator: np.ndarray, denominator: np.ndarray) -> np.ndarray:
    return numerator / np.maximum(denominator, 1)


def _count_byte_classes(texts: pa.Array) -> dict[str, np.ndarray]:
    class_names, (offsets, data) = [*BYTE_CLASSES, "symbol"], get_string_buffers(texts)
    byte_to_class = np.full(256, len(BYTE_CLASSES), np.uint8)
    for class_id, class_bytes in enumerate(BYTE_CLASSES.values()):
        byte_to_class[list(class_bytes)] = class_id
    bin_idx = np.repeat(np.arange(len(texts)) * len(class_names), np.diff(offsets))
    bin_idx += byte_to_class[data]
    counts = np.bincount(bin_idx, minlength=len(texts) * len(class_names))
    return dict(zip(class_names, counts.reshape(-1, len(class_names)).T))


def _count_occurrences(
    doc_idx: np.ndarray, item_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and occurrence count of each distinct (document, item) pair."""
    sorted_keys = np.sort(doc_idx.astype(np.int64) << 32 | item_ids)
    starts = run_starts(sorted_keys)
    return sorted_keys[starts] >> 32, np.diff(starts, append=len(sorted_keys))
