"""Tests for the predefined LLM jobs on the sample tables."""

import hashlib
import math
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from tellerlake.llm import queries
from tellerlake.llm.tokens import TOKEN_ID_DTYPE
from tests.comparing import assert_matches_definition, records


@pytest.fixture(scope="module")
def texts(sample_dir):
    table = pq.read_table(Path(sample_dir, "documents.parquet")).to_pydict()
    return dict(zip(table["doc_id"], table["text"]))


def encode_texts(tokenizer_path, texts):
    encodings = Tokenizer.from_file(tokenizer_path).encode_batch(
        [*texts.values()], add_special_tokens=False
    )
    return {doc_id: encoding.ids for doc_id, encoding in zip(texts, encodings)}


@pytest.mark.parametrize(
    "job",
    [
        "exact_copies",
        "near_copies",
        "near_vectors",
        "warc_round_trip",
        "deduplicated_lines",
    ],
)
def test_job_matches_its_definition(spark, sample_dir, job):
    assert_matches_definition(getattr(queries, job)(spark, sample_dir), job, sample_dir)


def test_packing_preserves_token_ids_with_near_optimal_sequence_count(
    spark, sample_dir, texts, word_tokenizer
):
    chunks = queries.packed_pieces(spark, sample_dir).collect()
    token_ids_by_doc = encode_texts(word_tokenizer, texts)
    for row in chunks:
        expected_ids = np.array(
            [*token_ids_by_doc[row.doc_id], 1][row.start :][:4096], TOKEN_ID_DTYPE
        )
        assert (row.length, row.ids_crc32) == (
            len(expected_ids),
            zlib.crc32(expected_ids),
        )
    total_tokens = sum(len(token_ids) + 1 for token_ids in token_ids_by_doc.values())
    assert sum(row.length for row in chunks) == total_tokens
    assert (
        len({row.sequence_id for row in chunks}) <= math.ceil(total_tokens / 4096) + 1
    )


def test_bpe_round_trip_digests_match_reference_tokenizer(
    spark, sample_dir, texts, byte_tokenizer
):
    expected = [
        (
            doc_id,
            len(token_ids),
            hashlib.sha256(np.array(token_ids, TOKEN_ID_DTYPE)).hexdigest(),
            hashlib.sha256(texts[doc_id].encode()).hexdigest(),
        )
        for doc_id, token_ids in encode_texts(byte_tokenizer, texts).items()
    ]
    assert sorted(queries.bpe_round_trip(spark, sample_dir).collect()) == sorted(
        expected
    )


def test_each_turn_is_trained_on_from_exactly_one_perspective(spark, sample_dir):
    turns = records(
        sample_dir, "SELECT conv_id, role FROM conversations WHERE role <> 'system'"
    )
    loss_span_counts = Counter()
    for row in queries.chat_examples(spark, sample_dir).collect():
        loss_span_counts[row.conv_id, row.perspective] += len(row.loss_spans)
    assert loss_span_counts == Counter(tuple(turn.values()) for turn in turns)


def test_quality_rules_are_accurate_on_held_out_labels(spark, sample_dir, texts):
    labels = {
        row["doc_id"]: row["quality"] for row in records(sample_dir, "FROM labels")
    }
    scores = queries.quality_scores(spark, sample_dir).collect()
    assert sorted(row.doc_id for row in scores) == sorted(texts)
    assert all(
        row.held_out == (zlib.crc32(b"%d" % row.doc_id) % 4 == 2) for row in scores
    )
    eval_rows = [row for row in scores if row.held_out and row.doc_id in labels]
    assert np.mean([row.predicted == labels[row.doc_id] for row in eval_rows]) >= 0.97


def test_language_model_outperforms_unigram_baseline_on_held_out_documents(
    spark, sample_dir, texts
):
    scores = queries.language_model_scores(spark, sample_dir).toPandas()
    assert sorted(scores.doc_id) == sorted(texts)
    totals = scores[scores.held_out].sum()
    assert (totals.score - totals.base_score) / totals.n_tokens > 0.3
