"""Tests for each stage of the corpus pipeline."""

import pytest

from corpus_pipeline import STAGES
from tellerlake.session import stored
from tests.comparing import records
from tests.llm.corpora import create_documents_df, replace_words


def run_pipeline_stages(session, docs_df, data_dir):
    for _, stage in STAGES:
        docs_df = stored(stage(session, docs_df, data_dir))
        yield docs_df


@pytest.fixture(scope="module")
def clean(sample_dir):
    high_quality_clause = (
        "FROM documents JOIN labels USING (doc_id) WHERE quality = 1 AND n_chars > 3000"
    )
    text_per_language_query = (
        f"SELECT min(text) AS text {high_quality_clause} GROUP BY lang ORDER BY lang"
    )
    return [row["text"] for row in records(sample_dir, text_per_language_query)]


def test_each_stage_filters_expected_rows(session, sample_dir, clean):
    first, second, third = clean[:3]
    valid_rows = [(1, first + " "), (2, second), (None, third)]
    # Deliberately corrupted so that the first stage rejects it.
    low_quality_rows = [(3, " ".join(f"{word.upper()}!!" for word in first.split()))]
    duplicates = [(0, first), (2, second)]
    near_duplicates = [
        (5, replace_words(second, {7})),
        (None, replace_words(second, {9})),
    ]
    docs_df = create_documents_df(
        session,
        valid_rows
        + low_quality_rows
        + duplicates
        + near_duplicates
        + [(8, None), (9, "")],
    )

    *filtered_dfs, packed_df = run_pipeline_stages(session, docs_df, sample_dir)
    assert all(df.columns == docs_df.columns for df in filtered_dfs)
    ids_by_stage = [
        sorted(str(row.doc_id) for row in df.collect() if row.text)
        for df in filtered_dfs
    ]
    assert ids_by_stage == [
        ["0", "1", "2", "2", "5", "None", "None"],
        ["1", "2", "5", "None", "None"],
        ["1", "2", "None"],
    ]
    assert packed_df.filter("piece = 0").count() == filtered_dfs[-1].count()
    assert packed_df.filter(
        "length(ids) != 4 * length OR offset + length > 4096"
    ).isEmpty()


def test_empty_input_produces_no_sequences(session, samples):
    stage_dfs = run_pipeline_stages(
        session, create_documents_df(session, []), str(samples / "sf0.001")
    )
    assert [df.count() for df in stage_dfs] == [0] * 4
