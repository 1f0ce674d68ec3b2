"""Tests for the GRU language model and document scoring."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tellerlake.llm import gru
from tellerlake.llm.gru import END_TOKEN_ID, Gru, GruSettings
from tellerlake.llm.language_model import score_documents
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    sort_nulls_last,
    create_documents_df,
    generate_prose,
    split_into_words,
)

TINY_SETTINGS = GruSettings(hidden=4, classes=3, class_size=4)


@pytest.fixture
def network():
    shape = Gru.from_counts(TINY_SETTINGS, np.ones(TINY_SETTINGS.units)).numbers.shape
    return Gru(TINY_SETTINGS, np.random.default_rng(0).normal(0, 0.6, shape))


def log_probability(network, *docs):
    return network.log_probabilities(np.concatenate(docs), np.array([*map(len, docs)]))


def test_backpropagation_matches_finite_differences(network):
    docs = [[3, 7, END_TOKEN_ID], [11, 2, 5], [4, 4, 9, 1, 6, 10]]
    targets = np.concatenate(docs).reshape(2, 6).T
    inputs = np.vstack([[END_TOKEN_ID, END_TOKEN_ID], targets[:-1]])
    gradient, _ = network.gradient(inputs, targets, np.zeros((TINY_SETTINGS.hidden, 2)))
    loss = -log_probability(network, *docs).sum()
    for param_index, derivative in enumerate(gradient):
        network.numbers[0, param_index] += 1e-6
        loss_delta = -log_probability(network, *docs).sum() - loss
        network.numbers[0, param_index] -= 1e-6
        assert loss_delta / 1e-6 == pytest.approx(derivative, abs=1e-4)


def test_next_token_probabilities_sum_to_one(network):
    log_probs = log_probability(
        network, *([5, 8, token_id] for token_id in range(TINY_SETTINGS.units))
    )
    assert np.exp(log_probs[2::3]).sum() == pytest.approx(1)


def test_scores_are_independent_of_window_size_and_batching(network, monkeypatch):
    docs = [
        np.random.default_rng(size).integers(1, TINY_SETTINGS.units, size)
        for size in (1, 40, 7, 40)
    ]
    unbatched_log_probs = np.concatenate(
        [log_probability(network, doc) for doc in docs]
    )
    monkeypatch.setattr(gru, "TOKENS_PER_SCORING_WINDOW", 3)
    assert log_probability(network, *docs) == pytest.approx(unbatched_log_probs)


def counting(number):
    """Return a cyclic text in which each word determines the next."""
    return " ".join(f"w{(number + step) % 20}" for step in range(60))


SHUFFLED = " ".join(random.Random(0).sample(counting(0).split(), 60))
TRAINING = [
    *enumerate(
        [*EDGE_CASE_TEXTS, *map(counting, range(400)), generate_prose(0, 30_000)]
    )
]
TRAINING += [(None, "no id"), (900, "twice"), (900, "twice")]
HELD_OUT = [(-1, counting(0)), (-2, SHUFFLED), (-3, "ONE unheard-of"), (-4, None)]


def score_rows(session, rows):
    return score_documents(
        create_documents_df(session, rows), F.col("doc_id") < 0
    ).collect()


@pytest.fixture(scope="module")
def scores(session):
    return score_rows(session, TRAINING + HELD_OUT)


def test_token_counts_and_base_scores_are_exact(scores):
    unigram_counts = Counter(
        token for _, text in TRAINING for token in [*split_into_words(text), ""]
    )
    total_tokens = unigram_counts.total()
    expected = []
    for doc_id, text in TRAINING + HELD_OUT:
        frequencies = [unigram_counts[token] for token in [*split_into_words(text), ""]]
        base_score = sum(
            math.log10((count + 1) / (total_tokens + len(unigram_counts) + 1))
            for count in frequencies
        )
        expected.append(
            (
                doc_id,
                (doc_id or 0) < 0,
                len(frequencies),
                sum(map(bool, frequencies)),
                total_tokens,
                base_score,
            )
        )
    for row, expected_row in zip(
        sort_nulls_last(scores), sort_nulls_last(expected), strict=True
    ):
        assert row[:5] == expected_row[:5] and row[5] == pytest.approx(
            expected_row[5], rel=1e-12
        )
        assert -math.inf < row[6] < 0


def test_model_learns_word_order_unlike_unigram_baseline(scores):
    ordered, shuffled = (
        next(row for row in scores if row.doc_id == doc_id) for doc_id in (-1, -2)
    )
    assert ordered.base_score == pytest.approx(shuffled.base_score)
    assert ordered.score > ordered.base_score / 2 and shuffled.score < 2 * ordered.score


def test_held_out_documents_do_not_leak_into_training(session, scores):
    new_scores = score_rows(
        session, TRAINING + [(doc_id, generate_prose(1, 500)) for doc_id, _ in HELD_OUT]
    )
    before, after = (
        sort_nulls_last(r for r in rows if not r.held_out)
        for rows in (scores, new_scores)
    )
    assert [row[6] for row in before] == pytest.approx(
        [row[6] for row in after], rel=1e-5
    )


@pytest.mark.parametrize("rows", [[], [(-1, "never trained")]])
def test_handles_empty_training_set(session, rows):
    actual = score_rows(session, rows)
    assert [row[:6] for row in actual] == [(-1, True, 3, 0, 0, 0.0)] * len(rows)
    assert all(-math.inf < row.score < 0 for row in actual)
