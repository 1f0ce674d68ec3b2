"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from itertools import combinations

import pytest

from tellerlake.llm.jaccard import JaccardJoin, drop_near_duplicates
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    sort_nulls_last,
    create_documents_df,
    replace_words,
    generate_prose,
    split_into_words,
)


def shingles(text, width=5):
    words = split_into_words(text)
    starts = range(max(len(words) - width, 0) + 1) if words else []
    return frozenset(tuple(words[start : start + width]) for start in starts)


def build_corpus():
    rng = random.Random(0)
    template = generate_prose(1, 120)
    long_text = generate_prose(2, 60_000)
    texts = [
        *EDGE_CASE_TEXTS,
        "",
        "a b c d",
        "A  b\nc d",
        "a b c d e",
        "a b c",
        "la " * 9,
        "la " * 5,
    ]
    # One pair exactly at the similarity threshold and one just below it.
    texts += [
        generate_prose(3, 104),
        generate_prose(3, 84),
        generate_prose(4, 104),
        generate_prose(4, 83),
    ]
    # A transitive chain of near duplicates whose first and last texts do not overlap.
    texts += [
        " ".join(generate_prose(5, 300).split()[start : start + 100])
        for start in range(0, 200, 9)
    ]
    # Variants of one template: some match most other variants, some match none.
    for i in range(150):
        texts.append(
            replace_words(
                template, rng.sample(range(120), i % 4 + 1), rng.choice("xyz")
            )
        )
    # Otherwise distinct texts that share a boilerplate passage.
    texts += [
        f"{generate_prose(6, 80)} {generate_prose(100 + i, 20)}" for i in range(20)
    ]
    texts += [generate_prose(7, 40)] * 80 + [
        long_text,
        replace_words(long_text, {5, 59_999}),
        long_text[: len(long_text) // 2],
    ]
    rng.shuffle(texts)
    duplicate_rows = [(1000, generate_prose(8, 30))] * 2 + [(1001, "")] * 2
    return [
        *enumerate(texts),
        *duplicate_rows,
        (None, generate_prose(7, 40)),
        (None, generate_prose(9, 30)),
    ]


ROWS = build_corpus()
SHINGLE_SETS = [shingles(text) for _, text in ROWS]


@pytest.fixture(scope="module")
def all_links():
    pairs = (
        (a, b, len(SHINGLE_SETS[a] & SHINGLE_SETS[b]))
        for a, b in combinations(range(len(ROWS)), 2)
    )
    pair_sizes = (
        (a, b, overlap, len(SHINGLE_SETS[a]) + len(SHINGLE_SETS[b]) - overlap)
        for a, b, overlap in pairs
    )
    return {
        (a, b): overlap / union
        for a, b, overlap, union in pair_sizes
        if 5 * overlap >= 4 * union > 0
    }


@pytest.fixture(scope="module")
def firsts(all_links):
    """Return the lowest row index in each row's connected component. Rows are ordered by ID."""
    roots = list(range(len(ROWS)))
    while unmerged_links := [(a, b) for a, b in all_links if roots[a] != roots[b]]:
        for a, b in unmerged_links:
            roots[a] = roots[b] = min(roots[a], roots[b])
    return roots


@pytest.fixture(scope="module")
def docs(session):
    return create_documents_df(session, ROWS)


@pytest.fixture(scope="module")
def join(docs):
    return JaccardJoin(docs)


def test_connected_components_match_brute_force(join, firsts):
    expected = [
        (ROWS[index][0], len(SHINGLE_SETS[index]), ROWS[root][0], index == root)
        for index, root in enumerate(firsts)
    ]
    assert sort_nulls_last(
        row[:4] for row in join.components().collect()
    ) == sort_nulls_last(expected)


def test_links_and_members_cover_all_similar_pairs(join, all_links):
    class_ids = [
        ROWS[SHINGLE_SETS.index(shingle_set)][0] if shingle_set else row[0]
        for row, shingle_set in zip(ROWS, SHINGLE_SETS)
    ]
    expected_members = [
        (doc_id, class_id) for (doc_id, _), class_id in zip(ROWS, class_ids)
    ]
    assert sort_nulls_last(join.members().collect()) == sort_nulls_last(
        expected_members
    )
    expected_links = {
        (*sorted([class_ids[a], class_ids[b]]), similarity)
        for (a, b), similarity in all_links.items()
        if similarity < 1
    }
    assert sort_nulls_last(join.links().collect()) == sorted(expected_links)
    assert 0.8 in all_links.values()


def test_drop_near_duplicates_keeps_one_full_row_per_component(docs, firsts):
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [ROWS[root] for root in set(firsts)]
    assert sort_nulls_last(
        row[:2] for row in deduplicated_df.collect()
    ) == sort_nulls_last(expected)


def test_threshold_and_shingle_width_are_configurable(session):
    docs_df = create_documents_df(
        session, [(1, "a b c d"), (2, "a b c e"), (3, "d c b a")]
    )
    assert sort_nulls_last(JaccardJoin(docs_df, 0.5, width=2).links().collect()) == [
        (1, 2, 0.5)
    ]


@pytest.mark.parametrize("rows", [[], [(1, None), (2, " ")]])
def test_empty_or_blank_input_produces_no_links(session, rows):
    actual = JaccardJoin(create_documents_df(session, rows)).components().collect()
    assert sorted(row[:3] for row in actual) == [
        (doc_id, 0, doc_id) for doc_id, _ in rows
    ]
