"""Tests for document chunking and sequence packing."""

import math
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tellerlake.llm.packing import assemble_sequences, best_fit, pack, pack_documents
from tellerlake.llm.tokens import TOKEN_ID_DTYPE, TextEncoder, tokenize_and_chunk
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    sort_nulls_last,
    create_documents_df,
    generate_prose,
)


def get_sequence_lengths(packed_rows):
    """Return the length of each sequence, asserting that it has no gaps or overlaps."""
    end_offsets = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == end_offsets[row.sequence_id]
        end_offsets[row.sequence_id] += row.length
    return list(end_offsets.values())


def test_best_fit_prefers_tightest_bin_over_first_bin():
    bins, offsets = best_fit(np.array([1, 8, 6, 3]), capacity=10)
    assert bins.tolist() == [1, 0, 1, 1] and offsets.tolist() == [9, 0, 0, 6]


@pytest.mark.parametrize("kind", ["word_tokenizer", "byte_tokenizer"])
def test_encoder_matches_reference_tokenizer(kind, request):
    path = request.getfixturevalue(kind)
    encoder = TextEncoder(path)
    tokenizer = Tokenizer.from_file(path)
    fragments = st.sampled_from(
        [text for text in EDGE_CASE_TEXTS if text] + [" "]
    ) | st.text(max_size=5)

    @settings(deadline=None, database=None, max_examples=60)
    @given(st.lists(st.lists(fragments, max_size=4).map("".join), max_size=3))
    def assert_token_ids_match(texts):
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert encoder.encode(pa.array(texts, pa.string())).to_pylist() == expected

    assert_token_ids_match()


def test_sequences_contain_every_token_exactly_once(session, word_tokenizer):
    rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (30, "twice"), (30, "twice")]
    rows += [(31, "a " * 63), (32, "a " * 64), (33, generate_prose(0, 20_000))]
    packed_df = pack_documents(
        create_documents_df(session, rows), word_tokenizer, 64, end_id=1
    )
    chunks = packed_df.collect()

    tokenizer = Tokenizer.from_file(word_tokenizer)
    expected = []
    for doc_id, text in rows:
        token_ids = np.array(
            [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1],
            TOKEN_ID_DTYPE,
        )
        for chunk_index, start in enumerate(range(0, len(token_ids), 64)):
            chunk = token_ids[start : start + 64]
            expected.append((doc_id, chunk_index, start, len(chunk), chunk.tobytes()))
    assert sort_nulls_last(row[:5] for row in chunks) == sort_nulls_last(expected)
    assert max(get_sequence_lengths(chunks)) == 64

    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in chunks
    )


def test_partial_bins_merge_across_partitions_over_multiple_levels(session):
    items_df = session.range(0, 8, numPartitions=8).selectExpr("id", "12 AS length")
    assert get_sequence_lengths(pack(items_df, 100, fan_in=2).collect()) == [96]


def test_sequence_count_is_near_optimal(session):
    rng = random.Random(0)
    lengths = [min(math.ceil(rng.lognormvariate(5, 1)), 1024) for _ in range(4000)]
    items_df = create_documents_df(
        session, list(enumerate(lengths)), "doc_id long, length long"
    )
    packed_rows = pack(items_df, 1024).collect()
    assert sorted(row.doc_id for row in packed_rows) == list(range(4000))
    assert {(row.bin, row.item, row.fill) for row in packed_rows} == {("extra",) * 3}
    assert (
        max(get_sequence_lengths(packed_rows)) <= 1024
        and len(get_sequence_lengths(packed_rows)) <= 1.005 * sum(lengths) / 1024
    )


def test_items_over_half_capacity_get_separate_sequences(session):
    items_df = session.range(0, 12, numPartitions=4).selectExpr("id", "60 AS length")
    assert get_sequence_lengths(pack(items_df, 100).collect()) == [60] * 12


@pytest.mark.parametrize("length", ["NULL", "101"])
def test_null_or_oversized_length_raises(session, length):
    with pytest.raises(PythonException, match="between 1 and 100"):
        pack(
            session.range(0, 1, numPartitions=1).selectExpr(f"int({length}) AS length"),
            100,
        )


def test_empty_input_produces_empty_output(session, word_tokenizer):
    assert (
        pack(
            tokenize_and_chunk(create_documents_df(session, []), word_tokenizer, 64, 1),
            64,
        ).collect()
        == []
    )
