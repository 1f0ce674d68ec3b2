"""Landing zone access for the bronze load, backed by either files or inventory tables."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from typing import Protocol

import pyarrow as pa
import pyarrow.parquet as pq
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tellerlake.feeds import ARCHIVE_PREFIX, FEEDS, RAW_PREFIX
from tellerlake.operators.frames import literal_table, lookup
from tellerlake.operators.latest import latest_by_key
from tellerlake.session import Materializer, shuffle_partitions, stored
from tellerlake.sources.filesystem import resolve_arrow_path
from tellerlake.sources.inputs import input_path, read_input
from tellerlake.sources.schemas import (
    INPUT_SCHEMAS,
    LANDED_MESSAGE_SCHEMA,
    LANDING_RECORD_SCHEMA,
)
from tellerlake.sources.tables import Table, output_path

INSPECTION_SCHEMA = f"{LANDING_RECORD_SCHEMA}, read_error string"

# Directory levels (year, month, day) traversed before the listing is distributed across tasks.
FOLDER_LEVELS_PER_DAY = 3

ROWS_PER_BATCH = 10_000


class LandingStore(Protocol):
    """Landing zone interface for the bronze load. ``files_df`` must be unique on ``object_key``."""

    def listing(self) -> DataFrame:
        """List ``object_key`` and ``size_bytes`` for at least all objects in ``raw/<table>/``."""

    def inspect(
        self, files_df: DataFrame, materialize: Materializer | None = None
    ) -> DataFrame:
        """Return all rows of at least the given files, with a ``read_error`` for unreadable ones.

        Pass ``materialize`` to make the result cheap to reuse.
        """

    def records(self, files_df: DataFrame) -> DataFrame:
        """Return all rows of exactly the given files, which must have passed inspection."""

    def archive(self, files_df: DataFrame) -> None:
        """Move the given files from ``raw/`` to ``processed/``, and raise if any move fails."""


def get_listing_after_archive(listing_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Return the listing after archiving ``files_df``. On a key conflict, keep the moved object."""
    moved_df = files_df.selectExpr("object_key", "object_key AS moved_from")
    archive_key = F.regexp_replace("moved_from", f"^{RAW_PREFIX}", ARCHIVE_PREFIX)
    updated_df = listing_df.join(moved_df, "object_key", "left").withColumn(
        "object_key", F.coalesce(archive_key, "object_key")
    )
    return latest_by_key(updated_df, ["object_key"], ["moved_from"])


class LandingInventory:
    """A landing zone backed by the ``landing_objects`` and ``landing_records`` tables.

    Archiving is metadata-only: it writes the updated listing to the `objects` table.
    """

    def __init__(
        self, spark: SparkSession, data_dir: str, output_dir: str | None = None
    ):
        self._records = read_input(spark, data_dir, "landing_records")
        self.objects = Table(
            spark,
            output_path(spark, output_dir, "landing_objects"),
            schema=f"{INPUT_SCHEMAS['landing_objects']}, moved_from string",
            seed=input_path(data_dir, "landing_objects"),
        )

    def listing(self) -> DataFrame:
        return self.objects.read().drop("moved_from")

    def inspect(
        self, files_df: DataFrame, materialize: Materializer | None = None
    ) -> DataFrame:
        return self._records.withColumn("read_error", F.lit(None).cast("string"))

    def records(self, files_df: DataFrame) -> DataFrame:
        return lookup(self._records, files_df, ["object_key"], "left_semi")

    def archive(self, files_df: DataFrame) -> None:
        self.objects.replace(
            get_listing_after_archive(self.listing(), files_df), uuid.uuid4().hex
        )


class LandingFolder:
    """A landing zone backed by files, which are listed, read and moved on the executors.

    Spark's file scan cannot isolate failures per file: it silently skips empty files, and
    ``ignoreCorruptFiles`` keeps rows read before the corruption. Tasks therefore read each file
    with Arrow, using the endpoint and credentials from Spark's ``fs.s3a.`` settings. Pass
    ``filesystem`` for any other setup; ``path`` is then a path on that file system.
    """

    def __init__(
        self, spark: SparkSession, path: str, filesystem: FileSystem | None = None
    ):
        self.spark = spark
        if filesystem is None:
            filesystem, path = resolve_arrow_path(spark, path)
        self.filesystem = filesystem
        self.root = path.rstrip("/") + "/"

    def listing(self) -> DataFrame:
        feed_dirs_df = self._folders(
            [feed.landing_prefix.rstrip("/") for feed in FEEDS]
        )
        day_dirs_df = self._descend(
            feed_dirs_df, FOLDER_LEVELS_PER_DAY, recursive=False
        )
        repartitioned_df = day_dirs_df.repartition(
            self.spark.sparkContext.defaultParallelism, "object_key"
        )
        files_df = self._descend(repartitioned_df, 1, recursive=True).dropna(
            subset="size_bytes"
        )
        # Files keep arriving, so materialize the listing to give every load step the same snapshot.
        return stored(files_df)

    def inspect(
        self, files_df: DataFrame, materialize: Materializer | None = None
    ) -> DataFrame:
        df = self._read(files_df, INSPECTION_SCHEMA)
        return materialize(df) if materialize else df

    def records(self, files_df: DataFrame) -> DataFrame:
        return self._read(files_df, LANDING_RECORD_SCHEMA)

    def archive(self, files_df: DataFrame) -> None:
        """Archive files without overwriting; a file whose archive key exists is left in place."""
        archive_key = F.regexp_replace("object_key", f"^{RAW_PREFIX}", ARCHIVE_PREFIX)
        self._move(self._spread(files_df), archive_key)

    def take_in(self, staging_prefix: str) -> None:
        """Move each Parquet file under ``staging_prefix`` to the path in its ``folder=`` value."""
        entries_df = self._descend(self._folders([staging_prefix]), 1, recursive=True)
        files_df = entries_df.where(F.col("object_key").endswith(".parquet"))
        target_key = F.url_decode(F.regexp_extract("object_key", ".*/folder=(.*)", 1))
        num_partitions = self.spark.sparkContext.defaultParallelism
        self._move(files_df.repartition(num_partitions, "object_key"), target_key)

    def _move(self, files_df: DataFrame, target_key: Column) -> None:
        filesystem, root = self.filesystem, self.root

        def move_file(source: str, target: str) -> bool:
            try:
                if filesystem.get_file_info(root + target).type != FileType.NotFound:
                    # On a task retry, the file may already have been moved.
                    return (
                        filesystem.get_file_info(root + source).type
                        == FileType.NotFound
                    )
                filesystem.create_dir(root + target.rpartition("/")[0])
                filesystem.move(root + source, root + target)
            except OSError:
                return False
            return True

        def move_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                failed_mask = [not move_file(**row) for row in batch.to_pylist()]
                yield batch.filter(pa.array(failed_mask, pa.bool_()))

        moves_df = files_df.select(
            F.col("object_key").alias("source"), target_key.alias("target")
        )
        if num_failed := moves_df.mapInArrow(
            move_files, "source string, target string"
        ).count():
            raise OSError(f"{num_failed} files could not be moved within {root}")

    def _folders(self, keys: list[str]) -> DataFrame:
        null_sizes = pa.nulls(len(keys), pa.int64())
        return literal_table(self.spark, object_key=keys, size_bytes=null_sizes)

    def _spread(self, files_df: DataFrame) -> DataFrame:
        """Repartition the object keys, which are so small that Spark would put them in one task."""
        num_partitions = max(1, min(files_df.count(), shuffle_partitions(self.spark)))
        return files_df.select("object_key").repartition(num_partitions, "object_key")

    def _descend(self, entries_df: DataFrame, depth: int, recursive: bool) -> DataFrame:
        """Expand each directory (an entry with a null size) into its contents."""
        filesystem, root = self.filesystem, self.root

        def expand_entry(entry: dict) -> list[dict]:
            if entry["size_bytes"] is not None:
                return [entry]
            selector = FileSelector(root + entry["object_key"], True, recursive)
            return [
                {"object_key": info.path.removeprefix(root), "size_bytes": info.size}
                for info in filesystem.get_file_info(selector)
            ]

        def expand_batches(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                entries = batch.to_pylist()
                for _ in range(depth):
                    entries = [
                        child for entry in entries for child in expand_entry(entry)
                    ]
                yield pa.RecordBatch.from_pylist(entries, batch.schema)

        return entries_df.mapInArrow(expand_batches, entries_df.schema)

    def _read(self, files_df: DataFrame, schema: str) -> DataFrame:
        """Read the given files. A read error fails the task unless ``schema`` has ``read_error``."""
        filesystem, root = self.filesystem, self.root
        file_schema = to_arrow_schema(StructType.fromDDL(LANDED_MESSAGE_SCHEMA))
        output_schema = to_arrow_schema(StructType.fromDDL(schema))

        def read_file(key: str) -> Iterator[pa.RecordBatch]:
            with filesystem.open_input_file(root + key) as file:
                parquet_file = pq.ParquetFile(file, page_checksum_verification=True)
                for batch in parquet_file.iter_batches(
                    ROWS_PER_BATCH, use_threads=False
                ):
                    rows = batch.select(file_schema.names).cast(file_schema)
                    rows = rows.append_column("object_key", pa.repeat(key, len(rows)))
                    rows = rows.append_column(
                        "read_error", pa.nulls(len(rows), pa.string())
                    )
                    yield rows.select(output_schema.names)

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for key in (
                key for batch in batches for key in batch["object_key"].to_pylist()
            ):
                try:
                    yield from read_file(key)
                except (OSError, KeyError, pa.ArrowException) as error:
                    if "read_error" not in output_schema.names:
                        raise
                    error_row = {"object_key": key, "read_error": repr(error)}
                    yield pa.RecordBatch.from_pylist([error_row], output_schema)

        return self._spread(files_df).mapInArrow(read_files, schema)
