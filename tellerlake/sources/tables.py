"""Parquet tables with atomic, idempotent writes that are safe to retry after a crash.

Every write goes to a new folder, ``<number>.<mode>.<label>``, and is committed by a marker of the
same name in ``_published``. Readers never see a partial write, a failed write leaves the table
unchanged, and a job may read the table it is about to replace. Each label is committed at most
once, so reruns and replayed micro-batches are idempotent. Concurrent writers are not supported.

Markers of superseded or empty writes move to ``_retired``. This keeps the marker listing short as
the table ages, and preserves each label after its data files are deleted.
"""

from __future__ import annotations

import json
import re
import uuid
from collections.abc import Callable, Container, Iterable, Sequence
from dataclasses import dataclass
from datetime import timedelta
from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tellerlake.functions.times import time_bucket
from tellerlake.operators.frames import union_all
from tellerlake.operators.incremental import exclude_upserted_keys
from tellerlake.operators.latest import latest_by_key
from tellerlake.session import SKEW_SETTINGS, apply_default_settings, work_folder
from tellerlake.sources.filesystem import Folder

RowFilter = Callable[[DataFrame], DataFrame]

PUBLISHED, RETIRED = "_published", "_retired"
REPLACE = "replace"
APPEND = "append"
UPSERT = "upsert"

# Legacy commit marker, which earlier library versions wrote inside each write's folder.
INNER_MARKER = "_PUBLISHED"

# Week-partitioned writes store their schema for reads that prune every partition.
SCHEMA_FILE = "_schema.json"

# Upserts are merged on read. Once this many accumulate, the next one triggers compaction.
MAX_PENDING_UPSERTS = 100

# Sentinels: the partition for null timestamps, which sorts first, and an upper bound on all weeks.
NO_WEEK, LAST_WEEK = -(10**8), 10**8


def week_partition(time: Column) -> Column:
    """Return the week partition value for ``time``, or `NO_WEEK` if it is null."""
    return F.coalesce(time_bucket(time, timedelta(weeks=1)), F.lit(NO_WEEK))


@dataclass(frozen=True)
class Write:
    """Metadata for one table write, as encoded in its folder or marker name."""

    number: int
    mode: str
    label: str
    empty: bool = False

    @classmethod
    def from_name(cls, name: str) -> Write:
        number, mode, label, *empty_suffix = name.partition("/")[0].split(".")
        return cls(int(number), mode, label, bool(empty_suffix))

    @property
    def name(self) -> str:
        return f"{self.number:010d}.{self.mode}.{self.label}"

    @property
    def marker(self) -> str:
        return f"{PUBLISHED}/{self.name}{'.empty' if self.empty else ''}"


class WriteRange(NamedTuple):
    """A table snapshot, identified by its base (replace write or seed) and last write number."""

    base: str | None
    last: int


class Table:
    """A Parquet table stored at ``path``.

    `upsert` matches rows on ``keys``. An upserted row that fails the SQL predicate ``live`` is a
    tombstone that deletes its key. Rows matching the predicate ``final`` are never replaced.
    ``seed`` is the path of existing Parquet data that serves as the table's read-only initial base.

    ``weekly`` names a timestamp column by whose week every write is partitioned, which enables
    partition pruning. If the table has keys, the column must be one of them.

    Zstandard is the default codec because much of the data is string IDs and hashes, which Snappy
    does not compress well.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | str | None = None,
        keys: Sequence[str] = (),
        live: str | None = None,
        seed: str | None = None,
        final: str | None = None,
        weekly: str | None = None,
        compression: str = "zstd",
    ):
        apply_default_settings(spark, SKEW_SETTINGS)
        self.spark = spark
        self.folder = Folder(spark, path)
        self.schema = schema
        self.keys = keys
        self.live = live
        self.seed = seed
        self.final = final
        self.weekly = weekly
        self.compression = compression

    def writes(self) -> list[Write]:
        """Return the committed writes in the current snapshot, from the last replace onward."""
        return _writes_since_last_replacement(self._marked())

    def has(self, label: str) -> bool:
        """Return whether a write with this label has been committed."""
        published_labels = (write.label for write in self._marked())
        return label in published_labels or self.folder.exists(f"{RETIRED}/{label}")

    def read(
        self, row_filter: RowFilter | None = None, weeks: Container[int] | None = None
    ) -> DataFrame:
        """Read the current snapshot, optionally pruned to ``weeks``. Later writes do not affect it.

        ``row_filter`` is applied before pending upserts are merged. Catalyst pushes predicates
        down automatically, but would shuffle the whole table before applying a semi join.
        """
        df = self.read_if_written(row_filter, weeks)
        if df is not None:
            return df
        if self.schema is None:
            raise FileNotFoundError(f"nothing has been published in {self.folder.path}")
        return self._scan([])

    def read_if_written(
        self, row_filter: RowFilter | None = None, weeks: Container[int] | None = None
    ) -> DataFrame | None:
        """Like `read`, but return ``None`` if the table has no seed and no committed writes."""
        row_filter = row_filter or (lambda df: df)
        writes = self.writes()
        base_paths = self._base_paths(writes)
        if not base_paths:
            return None
        df = row_filter(self._scan(base_paths, weeks))
        if upsert_paths := self._paths(writes, UPSERT):
            changes = self._scan(upsert_paths, weeks)
            unchanged_rows = exclude_upserted_keys(df, changes, self.keys)
            latest_changes = (
                changes if len(upsert_paths) == 1 else self._newest(changes)
            )
            merged = unchanged_rows.unionByName(row_filter(latest_changes))
            if self.final:
                immutable_rows = df.unionByName(row_filter(changes)).filter(self.final)
                merged = merged.filter(f"NOT ({self.final})").unionByName(
                    immutable_rows
                )
            df = merged
        return df.filter(self.live) if self.live else df

    def extent(self) -> WriteRange:
        """Return the write range of the current snapshot."""
        writes = self.writes()
        base = writes[0].name if writes and writes[0].mode == REPLACE else self.seed
        return WriteRange(base, writes[-1].number if writes else 0)

    def read_extent(
        self, until: WriteRange, after: WriteRange | None = None
    ) -> DataFrame:
        """Read the rows written between ``after`` (exclusive) and ``until`` (inclusive).

        Only for tables without upserts. A later replace write is used in place of all prior writes.
        """
        writes = [
            w for w in self.writes() if w.number <= until.last or w.mode == REPLACE
        ]
        if after is None:
            return self._scan(self._base_paths(writes))
        append_paths = self._paths(
            [write for write in writes if write.number > after.last], APPEND
        )
        return self._scan(append_paths) if append_paths else self.read().limit(0)

    def last_note(self) -> str:
        """Return the note stored in the latest commit marker, or an empty string."""
        writes = self.writes()
        return self.folder.read(writes[-1].marker) if writes else ""

    def rows_of(self, label: str) -> DataFrame:
        """Read the rows written under ``label``."""
        return self._scan([self.path_of(label)])

    def path_of(self, label: str) -> str:
        """Return the path of the committed write with this label."""
        published = [write for write in self._marked() if write.label == label]
        return self._path((published or self._attempts(label))[-1])

    def paths(self) -> list[str]:
        """Return the seed and write paths of the current snapshot, excluding pending upserts."""
        return self._base_paths(self.writes())

    def size_bytes(self) -> int:
        """Return the total stored size of `paths`."""
        return sum(Folder(self.spark, path).size_bytes() for path in self.paths())

    def pending_bytes(self) -> int:
        """Return the stored size of the pending upserts that every read has to merge."""
        upsert_paths = self._paths(self.writes(), UPSERT)
        return sum(Folder(self.spark, path).size_bytes() for path in upsert_paths)

    def replace(
        self,
        df: DataFrame,
        label: str,
        partition_by: Sequence[str] = (),
        rows_per_file: int | None = None,
        verify: Callable[[DataFrame], None] | None = None,
        note: str = "",
    ) -> None:
        """Overwrite the table. ``verify`` gets the written rows and may raise to abort the commit."""
        self._write(REPLACE, df, label, note, partition_by, rows_per_file, verify)

    def append(self, df: DataFrame, label: str, note: str = "") -> None:
        """Append ``df`` to the table."""
        self._write(APPEND, df, label, note)

    def upsert(self, changes: DataFrame, label: str, note: str = "") -> None:
        """Insert or replace one row per key, writing only the changed rows."""
        writes = self.writes()
        self._write(
            UPSERT if self._base_paths(writes) else REPLACE, changes, label, note
        )
        if len(writes) >= MAX_PENDING_UPSERTS:
            self.settle()

    def count_as_written(self, labels: Iterable[str]) -> None:
        """Mark labels covered by a backfill as committed, so later writes with them are skipped."""
        for label in labels:
            if not self.has(label):
                self.folder.write(f"{RETIRED}/{label}")

    def settle(self) -> None:
        """Compact multiple writes into one, so reads avoid extra file listings and a join.

        If there are no pending upserts, week-partitioned data is rewritten without a shuffle.
        """
        writes = self.writes()
        if sum(not write.empty for write in writes) > 1:
            label = f"{writes[-1].label}-settled"
            skip_rebalance = not self._paths(writes, UPSERT)
            self._write(
                REPLACE, self.read(), label, self.last_note(), arranged=skip_rebalance
            )

    def superseded_folders(self, keep: int = 0) -> list[str]:
        """List obsolete write folders, committed or not, retaining ``keep`` previous versions."""
        writes, attempts = self.writes(), self._attempts()
        if not writes:
            return []
        retained = {write.number for write in writes}
        if keep:
            older = [write for write in attempts if write.number < writes[0].number]
            versions = {
                w.label: w.number
                for w in older
                if w.mode == REPLACE and self.has(w.label)
            }
            oldest_retained = min(sorted(versions.values())[-keep:], default=0)
            retained |= {
                write.number for write in older if write.number >= oldest_retained
            }
        candidates = (write for write in attempts if write.number < writes[-1].number)
        return [
            self._path(write) for write in candidates if write.number not in retained
        ]

    def expire(self, keep: int = 0) -> int:
        """Delete the `superseded_folders` created by this process and return the bytes freed."""
        folders = (Folder(self.spark, path) for path in self.superseded_folders(keep))
        return sum(folder.remove_if_made_here() for folder in folders)

    def _write(
        self,
        mode: str,
        df: DataFrame,
        label: str,
        note: str,
        partition_by: Sequence[str] = (),
        rows_per_file: int | None = None,
        verify: Callable[[DataFrame], None] | None = None,
        arranged: bool = False,
    ) -> None:
        if not re.fullmatch(r"[\w-]+", label):
            raise ValueError(
                f"a label is made of letters, digits, - and _, unlike {label!r}"
            )
        self.schema = self.schema or df.schema
        if self.has(label):
            return
        previous_writes = self._marked()
        write_numbers = count(previous_writes[-1].number + 1 if previous_writes else 1)
        candidates = (Write(number, mode, label) for number in write_numbers)
        write = next(w for w in candidates if not self.folder.exists(w.name))
        target = Folder(self.spark, path := self._path(write))
        if self.weekly:
            by_week = df.withColumn("week", week_partition(F.col(self.weekly)))
            by_week = by_week if arranged else by_week.hint("rebalance", "week")
            target.create_from(by_week.write.partitionBy("week"), self.compression)
            target.write(SCHEMA_FILE, df.schema.json().encode())
        else:
            writer = df.write.option("maxRecordsPerFile", rows_per_file or 0)
            target.create_from(writer.partitionBy(*partition_by), self.compression)
        if verify:
            verify(self._scan([path]))
        if mode != REPLACE and previous_writes:
            has_rows = (
                target.find("week=*")
                if self.weekly
                else not self._scan([path]).isEmpty()
            )
            write = Write(write.number, mode, label, empty=not has_rows)
        self.folder.write(write.marker, note.encode())
        for previous in previous_writes:
            if mode == REPLACE or previous.empty:
                self.folder.move(
                    previous.marker, f"{self.folder.path}/{RETIRED}/{previous.label}"
                )

    def _marked(self) -> list[Write]:
        if markers := self.folder.find(f"{PUBLISHED}/*"):
            return [Write.from_name(marker.partition("/")[2]) for marker in markers]
        legacy_writes = [
            Write.from_name(name) for name in self.folder.find(f"*/{INNER_MARKER}")
        ]
        if legacy_writes:
            staging_dir = f"_draft-{uuid.uuid4().hex}"
            for write in legacy_writes:
                self.folder.write(f"{staging_dir}/{write.name}")
            self.folder.move(staging_dir, f"{self.folder.path}/{PUBLISHED}")
        return legacy_writes

    def _attempts(self, label: str = "*") -> list[Write]:
        return [Write.from_name(name) for name in self.folder.find(f"[0-9]*.*.{label}")]

    def _base_paths(self, writes: Sequence[Write]) -> list[str]:
        include_seed = self.seed and not any(write.mode == REPLACE for write in writes)
        paths = self._paths(writes, REPLACE, APPEND)
        return [self.seed, *paths] if include_seed else paths

    def _paths(self, writes: Sequence[Write], *modes: str) -> list[str]:
        return [
            self._path(write)
            for write in writes
            if write.mode in modes and not write.empty
        ]

    def _newest(self, changes: DataFrame) -> DataFrame:
        relative_path = (
            f"substring_index(_metadata.file_path, '/', {-3 if self.weekly else -2})"
        )
        write_number = F.expr(f"bigint(substring_index({relative_path}, '.', 1))")
        order = ["_write", F.expr(f"NOT ({self.final})")] if self.final else ["_write"]
        return latest_by_key(
            changes.withColumn("_write", write_number), self.keys, order
        ).drop("_write")

    def _scan(
        self, paths: Sequence[str], weeks: Container[int] | None = None
    ) -> DataFrame:
        def read_parquet(input_paths: Sequence[str]) -> DataFrame:
            reader = (
                self.spark.read.schema(self.schema) if self.schema else self.spark.read
            )
            return reader.parquet(*input_paths, recursiveFileLookup=bool(self.weekly))

        if not self.weekly:
            # Read the first folder separately: it may be partitioned while later ones are not.
            read_separately = len(paths) > 1 and f".{REPLACE}." in paths[0]
            return union_all(
                map(
                    read_parquet, [paths[:1], paths[1:]] if read_separately else [paths]
                )
            )
        if self.schema is None and (
            first_folder := Folder(self.spark, paths[0])
        ).exists(SCHEMA_FILE):
            self.schema = StructType.fromJson(
                json.loads(first_folder.read(SCHEMA_FILE))
            )
        if weeks is None:
            return read_parquet(paths)
        selected_paths = []
        for path in paths:
            partitions = Folder(self.spark, path).find("week=*")
            week_paths = [
                f"{path}/{name}"
                for name in partitions
                if int(name.partition("=")[2]) in weeks
            ]
            selected_paths += week_paths if partitions else [path]
        return read_parquet(selected_paths)

    def _path(self, write: Write) -> str:
        return f"{self.folder.path}/{write.name}"


def _writes_since_last_replacement(writes: list[Write]) -> list[Write]:
    replace_indices = [
        index for index, write in enumerate(writes) if write.mode == REPLACE
    ]
    return writes[max(replace_indices, default=0) :]


def output_path(spark: SparkSession, output_dir: str | None, name: str) -> str:
    """Return the path for ``name`` under ``output_dir``, defaulting to a new working folder."""
    return (
        f"{output_dir.rstrip('/')}/{name}" if output_dir else work_folder(spark, name)
    )


def publish(
    df: DataFrame, name: str, output_dir: str | None = None, **options
) -> DataFrame:
    """Overwrite the table ``name`` and read it back. ``options`` are passed to `Table.replace`."""
    table = Table(df.sparkSession, output_path(df.sparkSession, output_dir, name))
    table.replace(df, uuid.uuid4().hex, **options)
    return table.read()
