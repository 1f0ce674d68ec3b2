"""Test byte-level BPE against the Hugging Face tokenizers library."""

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tellerlake.llm.bpe import BytePairCodec, decode_ids, encode_texts
from tellerlake.llm.tokens import ID_LIST_TYPE, ids_to_lists
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, generate_prose

EDGE_CASE_FRAGMENTS = [
    *" \n\t  '.1é😀",
    "s",
    "re",
    "ll",
    "aaa",
    "<|endoftext|>",
    "<|",
    "the",
]
TEXTS = st.lists(
    st.sampled_from(EDGE_CASE_FRAGMENTS) | st.characters(codec="utf-8")
).map("".join)


@pytest.fixture(scope="module")
def codec(byte_tokenizer):
    return BytePairCodec(byte_tokenizer)


@pytest.fixture(scope="module")
def library(byte_tokenizer):
    return Tokenizer.from_file(byte_tokenizer)


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(TEXTS))
def test_encode_matches_reference_tokenizer(codec, library, texts):
    expected = [library.encode(text, add_special_tokens=False).ids for text in texts]
    assert codec.encode(pa.array(texts, pa.string())).to_pylist() == expected


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 300) | st.integers(50_200, 50_300)))
def test_decode_matches_reference_tokenizer(codec, library, ids):
    expected = library.decode(ids, skip_special_tokens=False)
    assert codec.decode(pa.array([ids], ID_LIST_TYPE)).to_pylist() == [expected]


def test_null_and_negative_ids_are_skipped(codec):
    assert codec.decode(pa.array([None, [None, -1, 64]], ID_LIST_TYPE)).to_pylist() == [
        "",
        "a",
    ]


def test_splits_words_at_unmergeable_byte_pairs(codec):
    assert not codec.joinable[ord("q"), ord("Z")]
    offsets, fragments = codec.fragments(pa.array(["iraqZone here"]))
    assert fragments.to_pylist() == [
        b"iraq",
        b"Zone",
        b" here",
    ] and offsets.tolist() == [0, 3]


@pytest.mark.parametrize("as_binary", [False, True])
def test_dataframe_encode_decode_round_trip(
    session, byte_tokenizer, library, as_binary
):
    long_word = generate_prose(1, 20_000).replace(" ", "").replace(".", "")
    texts = [
        *EDGE_CASE_TEXTS,
        "twice",
        "twice",
        "a" * 50_001,
        long_word,
        generate_prose(2, 50_000),
    ]
    docs = create_documents_df(session, [(None, text) for text in texts])
    encoded = encode_texts(docs, byte_tokenizer, as_binary=as_binary)
    actual = decode_ids(encoded, byte_tokenizer, text_column="decoded").toArrow()
    assert actual.column_names == [*docs.columns, "decoded"]
    assert actual["decoded"].to_pylist() == [text or "" for text in texts]
    expected = [
        library.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert ids_to_lists(actual["ids"].combine_chunks()).to_pylist() == expected


def test_empty_input_returns_no_rows(session, byte_tokenizer):
    assert (
        encode_texts(create_documents_df(session, []), byte_tokenizer).collect() == []
    )


def test_rejects_non_byte_level_tokenizer(word_tokenizer):
    with pytest.raises(ValueError, match="no plain byte-level"):
        BytePairCodec(word_tokenizer)
