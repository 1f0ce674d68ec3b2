"""Incremental, reversible deduplication of lines across documents.

The index maintains three tables: document-to-line membership, the exact document count and owner of
each line, and one cuckoo filter per shard of the currently duplicated lines. A line is added to its
filter when its count reaches the threshold and removed when it falls below. Only lines that pass
the filter are looked up in the exact counts table, which eliminates false positives.

The index never modifies texts. Deleting a document therefore transfers ownership of its lines to
the next document containing them, and the result always matches an index built from only the
remaining documents.

Texts are split on line feeds, and a null or empty text is one empty line. A line's key is the
128-bit hash of the line after trimming ASCII whitespace and lowercasing A-Z. Rows with the same id
count as one document, so duplicate rows do not create duplicate lines. Rows without an id are not
indexed, but still have duplicate lines removed. Other columns are ignored; empty input is a no-op.
"""

from __future__ import annotations

import uuid
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tellerlake.llm.cuckoo import CuckooFilter, might_contain
from tellerlake.llm.tasks import (
    Batches,
    select_id_and_text,
    map_batches,
    positions_within_segments,
)
from tellerlake.operators.frames import lookup, alias_columns
from tellerlake.session import shuffle_partitions, stored
from tellerlake.sources.filesystem import Folder
from tellerlake.sources.tables import Table

DOC_LINE_SCHEMA = "doc_id long, key binary, held boolean"
LINE_COUNT_SCHEMA = "key binary, holders long, owner long"
FILTER_SCHEMA = "shard int, slots array<smallint>"

SHARDS_PER_TASK = 4


class LineIndex:
    """A line deduplication index stored at ``path``, created if it does not exist.

    A normalized line of at least ``min_length`` code points is a duplicate once it appears in
    ``min_holders`` documents. Its owner is the one with the smallest id. These settings and
    ``shards``, by default a few per shuffle partition, are fixed when the index is created.

    An update writes only changed rows. If it is interrupted, retry it with the same ``label``; the
    index rejects other operations until then.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        min_length: int = 10,
        min_holders: int = 2,
        shards: int | None = None,
    ):
        self.min_length = min_length
        self.min_holders = min_holders
        folder = Folder(spark, path)
        marker_prefix = f"_SETTINGS-{min_length}-{min_holders}-"
        if not folder.find("_SETTINGS-*"):
            folder.touch(
                f"{marker_prefix}{shards or SHARDS_PER_TASK * shuffle_partitions(spark)}"
            )
        if not (marker_files := folder.find(f"{marker_prefix}{shards or '*'}")):
            raise ValueError(f"the index in {path} was created with other settings")
        self.shards = int(marker_files[0].removeprefix(marker_prefix))
        self.holdings = Table(
            spark, f"{path}/holdings", DOC_LINE_SCHEMA, ["doc_id", "key"], live="held"
        )
        self.counts = Table(
            spark, f"{path}/counts", LINE_COUNT_SCHEMA, ["key"], live="holders > 0"
        )
        self.filters = Table(spark, f"{path}/filters", FILTER_SCHEMA, ["shard"])
        self._journal = Table(
            spark, f"{path}/journal", f"{LINE_COUNT_SCHEMA}, before long"
        )

    def insert(
        self,
        docs: DataFrame,
        id_column: str = "doc_id",
        text_column: str = "text",
        label: str | None = None,
    ) -> None:
        """Upsert documents, replacing the lines of any that are already indexed."""
        texts = select_id_and_text(docs, id_column, text_column).dropna(subset="doc_id")
        self._update(texts.select("doc_id"), self._lines(texts), label)

    def delete(
        self, docs: DataFrame, id_column: str = "doc_id", label: str | None = None
    ) -> None:
        """Delete documents by id. Unknown ids are ignored."""
        doc_ids = docs.select(F.col(id_column).cast("long").alias("doc_id"))
        self._update(doc_ids, self.holdings.read().limit(0), label)

    def apply(
        self, docs: DataFrame, id_column: str = "doc_id", text_column: str = "text"
    ) -> DataFrame:
        """Return ``doc_id``, ``n_lines``, ``n_dropped`` and the deduplicated ``text`` per row.

        Every occurrence of a duplicate line is dropped, except in the document that owns it.
        """
        self._require_finished()
        texts = select_id_and_text(docs, id_column, text_column)
        # Spark broadcasts the filters as long as their measured size is small, in which case lines
        # are filtered before any shuffle.
        lines_with_filters = lookup(
            self._hashed(self._lines(texts)), self.filters.read(), ["shard"], "inner"
        )
        lines_to_drop = (
            lookup(
                lines_with_filters.filter(might_contain("slots", "hash")),
                self._repeated(),
                ["key"],
                "inner",
            )
            .filter("NOT owner <=> doc_id")
            .groupBy("doc_id", "version")
            .agg(*alias_columns(dropped="collect_set(line)"))
        )
        retained_lines_expr = "transform(array_except(sequence(0, size(lines) - 1), dropped), i -> lines[i])"
        return (
            lookup(
                texts.withColumn("version", F.xxhash64("text")),
                lines_to_drop,
                ["doc_id", "version"],
            )
            .withColumn("lines", F.split("text", "\n"))
            .selectExpr(
                "doc_id",
                "bigint(size(lines)) AS n_lines",
                "bigint(ifnull(array_size(dropped), 0)) AS n_dropped",
                rf"IF(dropped IS NULL, text, array_join({retained_lines_expr}, '\n')) AS text",
            )
        )

    def _update(self, doc_ids: DataFrame, lines: DataFrame, label: str | None) -> None:
        """Replace all indexed lines of the documents in ``doc_ids`` with ``lines``."""
        label = label or uuid.uuid4().hex
        self._require_finished(but_for=label)
        existing_lines = self.holdings.read(
            lambda df: df.join(doc_ids, "doc_id", "semi")
        )
        membership_changes = stored(
            lines.selectExpr("doc_id", "key", "true AS now")
            .union(existing_lines.selectExpr("doc_id", "key", "false"))
            .groupBy("doc_id", "key")
            .agg(*alias_columns(held="bool_or(now)", was_held="bool_or(NOT now)"))
            .filter("held != was_held")
            .drop("was_held")
        )
        # Write the new counts to the journal first so that a retry does not double-count.
        self._journal.replace(self._recounted(membership_changes), label)
        count_changes = self._journal.rows_of(label)
        self.counts.upsert(count_changes.drop("before"), label)
        if not self.filters.has(label):
            self.filters.upsert(self._refiltered(count_changes), label)
        self.holdings.upsert(membership_changes, label)

    def _require_finished(self, but_for: str | None = None) -> None:
        for write in self._journal.writes():
            if write.label != but_for and not self.holdings.has(write.label):
                raise RuntimeError(
                    f"the update labelled {write.label} must be repeated first"
                )

    def _recounted(self, membership_changes: DataFrame) -> DataFrame:
        """Return each affected key's new ``holders`` and ``owner``, and its count ``before``."""
        deltas = membership_changes.groupBy("key").agg(
            *alias_columns(
                gain="sum(IF(held, 1, -1))",
                least_added="min(IF(held, doc_id, NULL))",
                least_gone="min(IF(held, NULL, doc_id))",
            )
        )
        existing_counts = self.counts.read(lambda df: df.join(deltas, "key", "semi"))
        deltas = deltas.join(existing_counts, "key", "left")
        orphaned_keys = deltas.filter("owner = least_gone").select("key")
        replacement_owners = (
            self.holdings.read(lambda df: lookup(df, orphaned_keys, ["key"], "semi"))
            .join(membership_changes, ["doc_id", "key"], "anti")
            .groupBy("key")
            .agg(*alias_columns(heir="min(doc_id)"))
        )
        return deltas.join(replacement_owners, "key", "left").selectExpr(
            "key",
            "ifnull(holders, 0) + gain AS holders",
            "least(least_added, IF(owner = least_gone, heir, owner)) AS owner",
            "ifnull(holders, 0) AS before",
        )

    def _refiltered(self, changes: DataFrame) -> DataFrame:
        """Return the filters updated by ``changes``, rebuilding from the counts on overflow."""
        threshold = self.min_holders
        transitions = changes.withColumn("enters", F.col("holders") >= threshold)
        transitions = self._hashed(
            transitions.filter(f"enters != (before >= {threshold})")
        )
        affected_filters = self.filters.read().join(
            transitions.select("shard").distinct(), "shard", "semi"
        )
        updated_filters = stored(
            stored(transitions.select("shard", "hash", "enters"))
            .groupBy("shard")
            .cogroup(affected_filters.groupBy("shard"))
            .applyInArrow(_update_filter, FILTER_SCHEMA)
        )
        overflowed_shards = updated_filters.filter("slots IS NULL").select("shard")
        if overflowed_shards.isEmpty():
            return updated_filters
        shard_keys = self._hashed(self._repeated()).join(
            overflowed_shards, "shard", "semi"
        )
        rebuilt_filters = shard_keys.groupBy("shard").applyInArrow(
            _build_filter, FILTER_SCHEMA
        )
        return updated_filters.filter("slots IS NOT NULL").union(rebuilt_filters)

    def _repeated(self) -> DataFrame:
        return self.counts.read().filter(F.col("holders") >= self.min_holders)

    def _hashed(self, keys: DataFrame) -> DataFrame:
        shard_expr = f"pmod(hash(key), {self.shards})"
        return keys.select("*", *alias_columns(shard=shard_expr, hash="xxhash64(key)"))

    def _lines(self, texts: DataFrame) -> DataFrame:
        """Return a ``key`` per long enough ``line``. ``version`` distinguishes an id's texts."""
        return map_batches(
            texts.withColumn("version", F.xxhash64("text")),
            partial(_extract_line_keys, self.min_length),
            "doc_id long, version long, line int, key binary",
        )


def _extract_line_keys(min_length: int, batches: Batches) -> Batches:
    for batch in batches:
        lines = pc.split_pattern(batch["text"], "\n")
        normalized = pc.ascii_lower(pc.ascii_trim_whitespace(lines.flatten()))
        length_mask = pc.utf8_length(normalized).to_numpy() >= min_length
        hashes = map(
            xxhash.xxh3_128_digest,
            normalized.filter(length_mask).cast(pa.binary()).to_pylist(),
        )
        line_numbers = positions_within_segments(lines.value_lengths().to_numpy())[
            length_mask
        ]
        yield (
            batch.drop_columns("text")
            .take(lines.value_parent_indices().filter(length_mask))
            .append_column("line", pa.array(line_numbers.astype(np.int32)))
            .append_column("key", pa.array(hashes, pa.binary()))
        )


def _serialize_filter(shard: pa.Scalar, slots: list[int] | None) -> pa.Table:
    return pa.table(
        {"shard": pa.array([shard]), "slots": pa.array([slots], pa.list_(pa.int16()))}
    )


def _build_filter(keys: pa.Table) -> pa.Table:
    return _serialize_filter(
        keys["shard"][0], CuckooFilter.of(keys["hash"].to_pylist()).slots
    )


def _update_filter(changes: pa.Table, current: pa.Table) -> pa.Table:
    if not len(current):
        return _build_filter(changes)
    cuckoo_filter = CuckooFilter(current["slots"][0].as_py())
    to_delete = changes.filter(pc.invert(changes["enters"]))["hash"].to_pylist()
    to_insert = changes.filter(changes["enters"])["hash"].to_pylist()
    succeeded = all(map(cuckoo_filter.delete, to_delete)) and all(
        map(cuckoo_filter.insert, to_insert)
    )
    return _serialize_filter(
        changes["shard"][0], cuckoo_filter.slots if succeeded else None
    )
