"""Tests for writing WARC archives and reading them back through their index."""

import gzip
import hashlib
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import PythonException

from tellerlake.llm.warc import WarcArchive, coalesce_ranges
from tests.llm.corpora import sort_nulls_last, create_documents_df, generate_prose

PAGE_SCHEMA = "page_id long, url string, html string"
CRAWL_TIME = datetime(2025, 1, 2, 3, 4, 5)
LARGE, SMALL = "é" * 500, "x" * 999

# Synthetic pages: (page_id, url, html, expected revisit target ID or None for a response record)
CASES = [
    (1, "http://a.example/1", LARGE, 3),
    (2, "http://a.example/2", LARGE, 3),
    (2, "http://a.example/2", LARGE, 3),
    (3, "http://a.example/3", LARGE, None),
    (3, "http://a.example/3", LARGE, None),
    (None, "http://a.example/4", LARGE, 3),
    (5, "http://a.example/5", SMALL, None),
    (6, "http://a.example/6", SMALL, None),
    (7, None, None, None),
    (8, "", "", None),
    (
        9,
        "http://a.example/😀 b\r\nWARC-Type: revisit",
        "\r\n\r\nWARC/1.1\r\n\x00\r\n\r\n",
        None,
    ),
    (10, "http://a.example/long", generate_prose(0, 900_000), None),
]


@pytest.fixture(scope="module")
def archive(session, tmp_path_factory):
    warc_archive = WarcArchive(session, str(tmp_path_factory.mktemp("warc")))
    warc_archive.write(
        create_documents_df(session, [case[:3] for case in CASES], PAGE_SCHEMA),
        CRAWL_TIME,
        file_bytes=1,
    )
    return warc_archive


def test_round_trip_preserves_all_pages_and_payloads(archive):
    actual = archive.pages(archive.index()).collect()
    expected = [
        (
            page_id,
            "revisit" if refers_to else "response",
            refers_to,
            (html or "").encode(),
        )
        for page_id, _, html, refers_to in CASES
    ]
    assert sort_nulls_last(
        (row.page_id, *row[2:]) for row in actual
    ) == sort_nulls_last(expected)
    urls = {row.page_id: row.url for row in actual}
    assert urls[1] == "http://a.example/1" and urls[7] is urls[8] is None
    assert urls[9] == "http://a.example/😀%20b%0D%0AWARC-Type:%20revisit"


def test_revisit_resolves_response_outside_filtered_index(archive):
    (page,) = archive.pages(
        archive.index().filter("url = 'http://a.example/1'")
    ).collect()
    assert (page.refers_to, page.payload.decode()) == (3, LARGE)


def test_index_entries_point_to_well_formed_records(archive):
    for entry in archive.index().collect():
        gzip_member = Path(archive.files, entry.file).read_bytes()[entry.offset :][
            : entry.length
        ]
        header, block = gzip.decompress(gzip_member).split(b"\r\n\r\n", 1)
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert (version, fields["WARC-Date"]) == ("WARC/1.1", "2025-01-02T03:04:05Z")
        assert block[int(fields["Content-Length"]) :] == b"\r\n\r\n"
        assert fields["WARC-Payload-Digest"] == f"sha1:{entry.payload_digest}"
        payload = block.split(b"\r\n\r\n", 1)[1][:-4]
        if fields["WARC-Type"] == "response":
            assert hashlib.sha1(payload).hexdigest() == entry.payload_digest
        else:
            assert (
                payload == b""
                and fields["WARC-Refers-To-Target-URI"] == "http://a.example/3"
            )


def test_reading_truncated_record_raises(archive):
    truncated_index_df = archive.index().selectExpr(
        "file", "offset", "length - 5 AS length"
    )
    with pytest.raises(PythonException, match="truncated"):
        archive.records(truncated_index_df).collect()


def test_nearby_ranges_are_coalesced_up_to_max_bytes():
    groups = coalesce_ranges(
        [0, 0, 10, 25, 100, 110, 120], [10] * 6 + [90], max_gap=5, max_bytes=50
    )
    assert list(groups) == [range(0, 4), range(4, 6), range(6, 7)]


def test_empty_input_produces_empty_archive(session, tmp_path):
    empty_archive = WarcArchive(session, str(tmp_path))
    empty_archive.write(create_documents_df(session, [], PAGE_SCHEMA), CRAWL_TIME)
    assert empty_archive.pages(empty_archive.index()).collect() == []
