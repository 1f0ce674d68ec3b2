"""Tests for text statistics and the quality rules learned from them."""

import random

import pyarrow as pa
import pytest

from tellerlake.llm.quality import Condition, RuleEnsemble, fit_rules, parse_tree_paths
from tellerlake.llm.text_statistics import STATISTICS, measure
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, generate_prose

LABEL_SCHEMA = "doc_id long, quality int"

# Synthetic corruptions used to generate low-quality examples.
TEXT_CORRUPTIONS = [
    lambda words: " ".join(f"{word.upper()}!!" for word in words),
    lambda words: " | ".join(words),
    lambda words: " ".join(words[:1] * len(words)),
]


def example(doc_id):
    text = generate_prose(doc_id, random.Random(doc_id).randint(30, 300))
    return (
        (doc_id, text, 1)
        if doc_id % 4
        else (doc_id, TEXT_CORRUPTIONS[doc_id % 3](text.split()), 0)
    )


@pytest.fixture(scope="module")
def rules(session):
    examples = [example(doc_id) for doc_id in range(400)]
    edge_case_labels = [(None, 0), (1, None), (2, 1), (3, 0), (5, 7), (9999, 0)]
    labels = [(doc_id, label) for doc_id, _, label in examples] + edge_case_labels
    doc_rows = [row[:2] for row in examples + examples[:5]] + [(None, "no id")]
    return fit_rules(
        create_documents_df(session, doc_rows),
        create_documents_df(session, labels, LABEL_SCHEMA),
        max_examples=300,
    )


def test_text_statistics_match_hand_computed_values():
    _, actual, _ = measure(
        pa.array(["Go", "Go Go été 42.\n\n# x\n# x", ""])
    ).to_pylist()
    assert actual == {
        "words": 8,
        "mean_word_length": 14 / 8,
        "words_per_line": 8 / 3,
        "sentence_marks_per_word": 1 / 8,
        "upper_case_share": 2 / 7,
        "digit_share": 2 / 14,
        "symbol_share": 2 / 14,
        "short_word_share": 1,
        "letterless_word_share": 3 / 8,
        "stutter_share": 1 / 8,
        "top_word_share": 2 / 8,
        "repeated_pair_share": 1 / 7,
        "repeated_line_share": 1 / 3,
    }
    assert (
        measure(pa.array(["", " \n"])).to_pylist() == [dict.fromkeys(STATISTICS, 0)] * 2
    )


def test_parse_tree_paths_returns_tightest_conditions_per_node():
    tree = "  If (feature 0 <= 9.5)\n   If (feature 0 <= 1.0E-4)\n  Else (feature 0 > 9.5)\n"
    bounds = [(False, 9.5), (False, 0.0001), (True, 9.5)]
    assert list(parse_tree_paths(tree)) == [
        (Condition("words", *bound),) for bound in bounds
    ]


def test_small_rule_set_generalizes_to_unseen_texts(session, rules):
    unseen_examples = [example(doc_id) for doc_id in range(1000, 1200)]
    docs_df = create_documents_df(session, [row[:2] for row in unseen_examples])
    filtered_df = rules.keep(docs_df, 0.7)
    assert filtered_df.columns == docs_df.columns
    high_quality_ids = {doc_id for doc_id, _, label in unseen_examples if label}
    assert len({row.doc_id for row in filtered_df.collect()} ^ high_quality_ids) <= 2
    assert 0 < len(rules.weights) < 40


def test_edge_case_rows_get_scores_that_depend_only_on_text(session, rules):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "one"),
        (3, "one"),
        (99, generate_prose(1, 200_000)),
    ]
    scores = (
        rules.score(create_documents_df(session, rows))
        .select("text", "score")
        .collect()
    )
    assert len(scores) == len(rows) and all(0 <= row.score <= 1 for row in scores)
    assert len({row.score for row in scores if row.text == "one"}) == 1
    assert len({row.score for row in scores if not (row.text or "").strip()}) == 1
    assert rules.score(create_documents_df(session, [])).collect() == []


def test_rules_round_trip_through_json(rules):
    assert RuleEnsemble.from_json(rules.to_json()) == rules


@pytest.mark.parametrize(
    ("labels", "score"), [([], 1), ([(1, 0)], 0), ([(1, 0), (2, 1)], 0.5)]
)
def test_uninformative_labels_produce_constant_score(session, labels, score):
    docs_df = create_documents_df(session, [(1, "same"), (2, "same")])
    scored_df = fit_rules(
        docs_df, create_documents_df(session, labels, LABEL_SCHEMA)
    ).score(docs_df)
    assert [row.score for row in scored_df.collect()] == [score] * 2
