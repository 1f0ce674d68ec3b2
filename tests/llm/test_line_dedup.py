"""Tests for reversible line deduplication and its cuckoo filters."""

import random
from collections import defaultdict

import pytest

from tellerlake.llm.cuckoo import EMPTY_SLOT, CuckooFilter, might_contain
from tellerlake.llm.line_dedup import LineIndex
from tellerlake.llm.tasks import WHITESPACE
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    sort_nulls_last,
    create_documents_df,
    lowercase_ascii,
)

MANY_LINES = "\n".join(f"line number {number}" for number in range(20_000))

FIRST_BATCH = [
    *enumerate(EDGE_CASE_TEXTS, 100),
    (5, "Shared footer\nonly in five\nshared footer\nninechars\n😀😀😀😀😀😀😀😀😀"),
    (6, "\t SHARED FOOTER\r\nninechars\n😀😀😀😀😀😀😀😀😀\nÉlan vitalé\n\n"),
    (7, "shared footer\nélan vitalé\ntwice in seven\ntwice in seven"),
    (8, "a repeated row"),
    (8, "a repeated row"),
    (8, "another text\nshared footer"),
    (None, "shared footer\nonly in five"),
    (9, MANY_LINES),
]
SECOND_BATCH = [
    (1, "only in five\nshared footer"),
    (7, "seven, rewritten"),
    (10, MANY_LINES + "\nend"),
]


def get_expected_dedup_rows(rows):
    def normalize_line(line):
        return lowercase_ascii(line.strip(WHITESPACE))

    doc_lines = [(doc_id, (text or "").split("\n")) for doc_id, text in rows]
    doc_ids_by_line = defaultdict(set)
    for doc_id, lines in doc_lines:
        for line in lines:
            doc_ids_by_line[normalize_line(line)] |= {doc_id} - {None}
    owner_by_line = {
        line: min(ids)
        for line, ids in doc_ids_by_line.items()
        if len(line) >= 10 and len(ids) >= 2
    }
    for doc_id, lines in doc_lines:
        retained_lines = [
            line
            for line in lines
            if owner_by_line.get(normalize_line(line), doc_id) == doc_id
        ]
        yield doc_id, len(lines), len(lines) - len(retained_lines), "\n".join(
            retained_lines
        )


def assert_index_matches_expected(index, session, rows):
    actual = index.apply(create_documents_df(session, rows)).collect()
    assert sort_nulls_last(actual) == sort_nulls_last(get_expected_dedup_rows(rows))


def count_occupied_slots(index):
    return sum(
        fingerprint != EMPTY_SLOT
        for row in index.filters.read().collect()
        for fingerprint in row.slots
    )


def test_incremental_updates_match_full_recompute(session, tmp_path):
    index = LineIndex(session, str(tmp_path), shards=3)
    index.insert(create_documents_df(session, FIRST_BATCH))
    assert_index_matches_expected(index, session, FIRST_BATCH)
    assert count_occupied_slots(index) == 1

    reopened_index = LineIndex(session, str(tmp_path))
    reopened_index.insert(create_documents_df(session, SECOND_BATCH))
    merged_rows = [row for row in FIRST_BATCH if row[0] != 7] + SECOND_BATCH
    assert_index_matches_expected(reopened_index, session, merged_rows)
    assert count_occupied_slots(reopened_index) == 20_002

    reopened_index.delete(
        create_documents_df(session, [(1, None), (9, None), (404, None), (None, None)])
    )
    assert_index_matches_expected(
        reopened_index, session, [row for row in merged_rows if row[0] not in (1, 9)]
    )
    assert count_occupied_slots(reopened_index) == 1


def test_retrying_interrupted_update_does_not_double_count(session, tmp_path):
    rows = [(1, "shared footer"), (2, "shared footer\nonly in the second")]
    failing_index = LineIndex(session, str(tmp_path))
    failing_index.filters = None
    with pytest.raises(AttributeError):
        failing_index.insert(create_documents_df(session, rows), label="monday")

    index = LineIndex(session, str(tmp_path))
    with pytest.raises(RuntimeError, match="monday"):
        index.apply(create_documents_df(session, rows))
    index.insert(create_documents_df(session, rows), label="monday")
    assert sorted(row.holders for row in index.counts.read().collect()) == [1, 2]
    assert_index_matches_expected(index, session, rows)


def test_empty_insert_is_noop(session, tmp_path):
    index = LineIndex(session, str(tmp_path))
    index.insert(create_documents_df(session, []))
    assert_index_matches_expected(index, session, [])


def test_reopening_index_with_different_settings_raises(session, tmp_path):
    LineIndex(session, str(tmp_path))
    with pytest.raises(ValueError, match="other settings"):
        LineIndex(session, str(tmp_path), min_length=3)


def test_might_contain_matches_inserted_but_not_deleted_hashes(session):
    rng = random.Random(0)
    hashes = [rng.randrange(-(2**63), 2**63) for _ in range(900)]
    cuckoo = CuckooFilter([EMPTY_SLOT] * 1024)
    assert all(map(cuckoo.insert, hashes)) and all(map(cuckoo.delete, hashes[:400]))
    schema = "slots array<short>, all array<long>"
    probes_df = session.createDataFrame([(cuckoo.slots, hashes)], schema)
    matched_df = probes_df.selectExpr("slots", "explode(`all`) AS hash").filter(
        might_contain("slots", "hash")
    )
    assert [row.hash for row in matched_df.select("hash").collect()] == hashes[400:]
