"""Tests for exact deduplication and its Bloom filter."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tellerlake.llm.bloom import MAX_WORDS, BloomFilter
from tellerlake.llm.exact_dedup import drop_exact_duplicates, group_exact_duplicates
from tests.llm.corpora import sort_nulls_last, create_documents_df, generate_prose

LONG_TEXT = generate_prose(1, 300_000)

# (doc_id, text, ID of the retained document, duplicate group size, whether this row is retained)
CASES = [
    (1, "a b", 3, 3, False),
    (2, "ab", 3, 3, False),
    (3, "\ta\v\fb\r\n", 3, 3, True),
    (4, "A b", 4, 1, True),
    (5, "a b", 5, 1, True),
    (6, None, 8, 3, False),
    (7, "", 8, 3, False),
    (8, " ", 8, 3, True),
    (10, "😀 tie", 9, 3, False),
    (9, "😀tie ", 9, 3, True),
    (None, " 😀tie", 9, 3, False),
    (11, "twice", 11, 2, True),
    (11, "twice", 11, 2, False),
    (None, "nameless", None, 1, True),
    (12, LONG_TEXT + "a", 12, 1, True),
    (13, LONG_TEXT + "b", 14, 2, False),
    (14, LONG_TEXT + " b", 14, 2, True),
]


@pytest.fixture(scope="module")
def docs(session):
    return create_documents_df(session, [case[:2] for case in CASES])


@pytest.mark.parametrize("filter_words", [MAX_WORDS, 1])
def test_groups_are_exact_regardless_of_bloom_filter_size(docs, filter_words):
    actual = group_exact_duplicates(docs, filter_words=filter_words).collect()
    expected = [(doc_id, *expected_fields) for doc_id, _, *expected_fields in CASES]
    assert sort_nulls_last(row[:4] for row in actual) == sort_nulls_last(expected)
    digests = {row.doc_id: row.text_sha256 for row in actual}
    assert digests[3] == hashlib.sha256(b"ab").hexdigest()
    assert digests[6] == hashlib.sha256(b"").hexdigest()


def test_drop_exact_duplicates_keeps_one_full_row_per_group(docs):
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    expected = [case[:2] for case in CASES if case[-1]]
    assert sort_nulls_last(
        row[:2] for row in deduplicated_df.collect()
    ) == sort_nulls_last(expected)


def test_empty_input_produces_empty_output(session):
    empty_df = create_documents_df(session, [])
    assert (
        group_exact_duplicates(empty_df).collect()
        == drop_exact_duplicates(empty_df).collect()
        == []
    )


def test_bloom_filter_flags_all_duplicates_with_few_false_positives(session):
    value_expr = (
        "CASE WHEN id % 3 = 0 THEN -1 WHEN id % 30000 < 300 THEN id % 30000 ELSE id END"
    )
    df = session.range(0, 60_000, numPartitions=4).selectExpr(f"{value_expr} AS value")
    hash_col = F.xxhash64("value")
    candidates_df, unique_df = BloomFilter.of_repeated(df, hash_col).split(df, hash_col)
    counts_df = candidates_df.selectExpr(
        "count_if(value < 300)", "count_if(value >= 300)"
    )
    true_positives, false_positives = counts_df.first()
    assert true_positives == 20_000 + 400 and false_positives < 0.01 * (
        60_000 - true_positives
    )
    assert unique_df.count() == 60_000 - true_positives - false_positives
    assert (
        "Exchange hashpartitioning"
        not in unique_df._jdf.queryExecution().executedPlan().toString()
    )
