"""Fixtures for tokenizer paths and a Spark session with automatic broadcast joins disabled."""

import pytest

from tellerlake.llm.queries import BYTE_TOKENIZER, WORD_TOKENIZER
from tellerlake.llm.tokens import resolve_tokenizer_path


@pytest.fixture(scope="session")
def session(spark):
    isolated_session = spark.newSession()
    isolated_session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    isolated_session.conf.set("spark.sql.shuffle.partitions", "3")
    return isolated_session


@pytest.fixture(scope="session")
def byte_tokenizer():
    return resolve_tokenizer_path(BYTE_TOKENIZER)


@pytest.fixture(scope="session")
def word_tokenizer():
    return resolve_tokenizer_path(WORD_TOKENIZER)
