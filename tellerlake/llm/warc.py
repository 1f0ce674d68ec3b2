"""Read and write indexed WARC 1.1 archives.

Each record is a separate gzip member. The writer stores its file, offset, length, URL and digest in
a Parquet index. Readers select index rows with any filter or join, and tasks then fetch the
selected records in file order, coalescing nearby byte ranges into a single read.

The index is the source of truth for which records are in the archive. Each task attempt writes its
own files, so orphan files left by a lost executor are never indexed or read.
"""

from __future__ import annotations

import uuid
import zlib
from collections.abc import Iterator, Sequence
from datetime import datetime
from functools import partial
from itertools import chain, groupby

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tellerlake.llm.bloom import BloomFilter
from tellerlake.llm.tasks import Batches, lengths_to_offsets, map_batches, sanitize_text
from tellerlake.operators.frames import lookup, alias_columns
from tellerlake.session import shuffle_partitions
from tellerlake.sources.filesystem import resolve_arrow_path

INDEX_SCHEMA = (
    "page_id long, url string, record_id string, record_type string, refers_to_record string,"
    " payload_digest string, payload_bytes long, file string, offset long, length long"
)

# WARC format constants, and the HTTP header that precedes each payload.
VERSION = "WARC/1.1"
LINE_END = "\r\n"
BLANK_LINE = b"\r\n\r\n"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
HTTP_HEAD = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "
)
PLACEHOLDER_URL = "about:invalid"

GZIP_WBITS = 31

# Limits for coalesced reads: the largest gap between ranges, and the largest total read size.
MAX_GAP_BYTES = 256 * 2**10
MAX_READ_BYTES = 4 * 2**20


class WarcArchive:
    """A WARC archive in the directory ``path``, which must be accessible from every executor."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.index_path = f"{path.rstrip('/')}/index"
        self.filesystem, self.files = resolve_arrow_path(
            spark, f"{path.rstrip('/')}/records"
        )

    def write(
        self,
        pages: DataFrame,
        crawled_at: datetime,
        min_revisit_bytes: int = 1000,
        file_bytes: int = 2**30,
        compression_level: int = 3,
    ) -> None:
        """Write one record per row of ``page_id``, ``url`` and ``html``. Call once per directory.

        Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
        largest ``page_id`` becomes the response record and the others become revisit records. A
        null id sorts lowest. Only pages a Bloom filter flags as possible duplicates are shuffled.

        Null html becomes an empty payload, a null or empty URL becomes `PLACEHOLDER_URL`, and
        spaces and control characters in URLs are percent-encoded. Duplicate rows produce identical
        records, other columns are ignored, and empty input produces an empty index.
        """
        records = _render_records(
            _with_originals(_prepare_captures(pages), min_revisit_bytes), crawled_at
        )
        writer = partial(
            _write_files, self.filesystem, self.files, file_bytes, compression_level
        )
        map_batches(records, writer, INDEX_SCHEMA).write.parquet(self.index_path)

    def index(self) -> DataFrame:
        """Read the index, which has one `INDEX_SCHEMA` row per record."""
        return self.spark.read.schema(INDEX_SCHEMA).parquet(self.index_path)

    def records(self, index_rows: DataFrame) -> DataFrame:
        """Read the records referenced by ``index_rows`` without resolving revisits.

        Returns ``page_id``, ``url``, ``record_type``, ``refers_to_record``, ``headers`` and
        ``payload``, all read from the WARC files. Revisit records have an empty payload.
        A corrupt record fails the read.
        """
        return self._fetched(index_rows.select("file", "offset", "length")).selectExpr(
            "bigint(headers['Page-ID']) AS page_id",
            f"nullif(headers['WARC-Target-URI'], '{PLACEHOLDER_URL}') AS url",
            "headers['WARC-Type'] AS record_type",
            "headers['WARC-Refers-To'] AS refers_to_record",
            "headers",
            "payload",
        )

    def pages(self, index_rows: DataFrame) -> DataFrame:
        """Read like `records`, but resolve each revisit to its original response's ``payload``.

        The response need not be in ``index_rows``, and ``refers_to`` holds its ``page_id``.
        Payloads are never shuffled.
        """
        columns = ["page_id", "url", "record_type"]
        responses = self.records(index_rows.filter("record_type = 'response'"))
        revisits = self.records(index_rows.filter("record_type = 'revisit'"))
        locations = (
            self.index()
            .selectExpr("record_id AS refers_to_record", "file", "offset", "length")
            .join(
                index_rows.select("refers_to_record").distinct(),
                "refers_to_record",
                "semi",
            )
            .dropDuplicates(["refers_to_record"])
        )
        joined = lookup(revisits, locations, ["refers_to_record"], "inner")
        resolved = self._fetched(joined.select(*columns, "file", "offset", "length"))
        return responses.selectExpr(
            *columns, "bigint(NULL) AS refers_to", "payload"
        ).union(resolved.selectExpr(*columns, "bigint(headers['Page-ID'])", "payload"))

    def _fetched(self, locations: DataFrame) -> DataFrame:
        """Add the ``headers`` and ``payload`` read at each ``file``, ``offset`` and ``length``."""
        # Salt with the row hash to spread reads of a frequently revisited record across tasks.
        sorted_locations = locations.repartitionByRange(
            shuffle_partitions(self.spark),
            "file",
            "offset",
            F.xxhash64(*locations.columns),
        ).sortWithinPartitions("file", "offset")
        schema = StructType(
            [*locations.schema, *StructType.fromDDL("headers string, payload binary")]
        )
        reader = partial(_read_ranges, self.filesystem, self.files)
        records = map_batches(sorted_locations, reader, schema)
        return records.withColumn(
            "headers", F.str_to_map("headers", F.lit(LINE_END), F.lit(": "))
        )


def coalesce_ranges(
    offsets: Sequence[int],
    lengths: Sequence[int],
    max_gap: int = MAX_GAP_BYTES,
    max_bytes: int = MAX_READ_BYTES,
) -> Iterator[range]:
    """Group a file's records, sorted by offset, into index ranges that each take a single read."""
    start = 0
    for i in range(1, len(offsets)):
        gap = offsets[i] - offsets[i - 1] - lengths[i - 1]
        if gap > max_gap or offsets[i] + lengths[i] - offsets[start] > max_bytes:
            yield range(start, i)
            start = i
    if len(offsets):
        yield range(start, len(offsets))


def _prepare_captures(pages: DataFrame) -> DataFrame:
    unsafe_pattern = r"r'[\x00-\x20\x7F]'"
    escape_expr = (
        f"c -> IF(c RLIKE {unsafe_pattern}, format_string('%%%02X', ascii(c)), c)"
    )
    url_expr = f"IF(url RLIKE {unsafe_pattern}, array_join(transform(split(url, ''), {escape_expr}), ''), url)"
    # Use a deterministic, name-based UUID so that rewriting the same pages gives the same records.
    hash_expr = "md5(concat_ws(' ', page_id, url, payload_digest))"
    uuid_format = "'(.{8})(.{4}).(.{3}).(.{3})(.{12})', '<urn:uuid:$1-$2-3$3-8$4-$5>'"
    return (
        pages.select(
            *alias_columns(
                page_id="bigint(page_id)",
                url=sanitize_text("url"),
                html=sanitize_text("html"),
            )
        )
        .selectExpr(
            "page_id", f"nullif({url_expr}, '') AS url", "binary(html) AS payload"
        )
        .withColumn("payload_digest", F.sha1("payload"))
        .withColumn("payload_bytes", F.length("payload").cast("long"))
        .withColumn("record_id", F.expr(f"regexp_replace({hash_expr}, {uuid_format})"))
    )


def _with_originals(captures: DataFrame, min_bytes: int) -> DataFrame:
    """Add ``original``, the record that a revisit refers to. It is null for responses."""
    meets_min_size = F.col("payload_bytes") >= min_bytes
    payload_hash = F.xxhash64("payload")
    bloom_filter = BloomFilter.of_repeated(
        captures.filter(meets_min_size), payload_hash
    )
    candidates, non_candidates = bloom_filter.split(captures, payload_hash)
    # SHA-1 collisions can be crafted, so the digest alone does not prove that payloads are equal.
    candidates = candidates.withColumn("hash", payload_hash)
    join_keys = ["payload_digest", "hash"]
    latest = F.max(F.struct("page_id", "record_id", "url")).alias("original")
    matched = lookup(
        candidates,
        candidates.filter(meets_min_size).groupBy(*join_keys).agg(latest),
        join_keys,
    )
    revisit_target = F.expr("IF(original.record_id != record_id, original, NULL)")
    return matched.withColumn("original", revisit_target).unionByName(
        non_candidates, allowMissingColumns=True
    )


def _render_records(captures: DataFrame, crawled_at: datetime) -> DataFrame:
    """Return the serialized ``record`` and the index columns that are known before writing."""
    is_revisit = F.col("original").isNotNull()
    date = F.lit(f"{crawled_at:%Y-%m-%dT%H:%M:%SZ}")
    record_type = F.when(is_revisit, "revisit").otherwise("response")
    http_header = F.concat(F.lit(HTTP_HEAD), "payload_bytes", F.lit(2 * LINE_END))
    body = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    fields: dict[str, Column | str] = {
        "WARC-Type": record_type,
        "WARC-Record-ID": "record_id",
        "WARC-Date": date,
        "WARC-Target-URI": F.coalesce("url", F.lit(PLACEHOLDER_URL)),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), "payload_digest"),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": "original.record_id",
        "WARC-Refers-To-Target-URI": "original.url",
        "WARC-Refers-To-Date": F.when(is_revisit, date),
        "Page-ID": "page_id",
        "Content-Type": F.lit("application/http;msgtype=response"),
        "Content-Length": F.length(http_header) + F.length(body),
    }
    header_lines = [
        F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()
    ]
    headers = F.concat_ws(
        LINE_END, F.lit(VERSION), *header_lines, F.lit(""), http_header
    )
    return captures.select(
        "page_id",
        "url",
        "record_id",
        *alias_columns(record_type=record_type, refers_to_record="original.record_id"),
        "payload_digest",
        "payload_bytes",
        F.concat(headers.cast("binary"), body, F.lit(BLANK_LINE)).alias("record"),
    )


def _write_files(
    filesystem: FileSystem, folder: str, file_bytes: int, level: int, batches: Batches
) -> Batches:
    batches = filter(len, batches)
    for first_batch in batches:
        filename = f"{uuid.uuid4().hex}.warc.gz"
        filesystem.create_dir(folder)
        with filesystem.open_output_stream(
            f"{folder}/{filename}", compression=None
        ) as file:
            for batch in chain([first_batch], batches):
                members = [
                    zlib.compress(raw, level, GZIP_WBITS)
                    for raw in batch["record"].to_pylist()
                ]
                offsets = file.tell() + lengths_to_offsets(
                    [len(member) for member in members]
                )
                file.write(b"".join(members))
                yield (
                    batch.drop_columns("record")
                    .append_column("file", pa.repeat(filename, len(batch)))
                    .append_column("offset", pa.array(offsets[:-1]))
                    .append_column("length", pa.array(offsets[1:] - offsets[:-1]))
                )
                if offsets[-1] >= file_bytes:
                    break


def _read_ranges(filesystem: FileSystem, folder: str, batches: Batches) -> Batches:
    for batch in batches:
        n_emitted, records, n_bytes = 0, [], 0
        for member in _iter_gzip_members(filesystem, folder, batch):
            records.append(_parse_record(zlib.decompress(member, GZIP_WBITS)))
            n_bytes += len(records[-1][1])
            if n_bytes >= MAX_READ_BYTES or n_emitted + len(records) == len(batch):
                headers, payloads = zip(*records)
                yield (
                    batch.slice(n_emitted, len(records))
                    .append_column("headers", pa.array(headers, pa.string()))
                    .append_column("payload", pa.array(payloads, pa.binary()))
                )
                n_emitted = n_emitted + len(records)
                records = []
                n_bytes = 0


def _iter_gzip_members(
    filesystem: FileSystem, folder: str, locations: pa.RecordBatch
) -> Iterator[memoryview]:
    rows = zip(
        *(locations[column].to_pylist() for column in ("file", "offset", "length"))
    )
    for filename, file_rows in groupby(rows, key=lambda row: row[0]):
        _, offsets, lengths = zip(*file_rows)
        with filesystem.open_input_file(f"{folder}/{filename}") as file:
            for indices in coalesce_ranges(offsets, lengths):
                start, end = (
                    offsets[indices[0]],
                    offsets[indices[-1]] + lengths[indices[-1]],
                )
                data = memoryview(file.read_at(end - start, start))
                yield from (data[offsets[i] - start :][: lengths[i]] for i in indices)


def _parse_record(record: bytes) -> tuple[bytes, bytes]:
    """Return a record's header fields and payload. The gzip checksum already verified the bytes."""
    warc_header, _, body = record.split(BLANK_LINE, 2)
    version, _, fields = warc_header.partition(LINE_END.encode())
    if version != VERSION.encode() or not body.endswith(BLANK_LINE):
        raise ValueError("the index points at something that is no whole WARC record")
    return fields, body.removesuffix(BLANK_LINE)
