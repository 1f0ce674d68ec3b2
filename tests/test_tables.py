"""Tests for table storage: atomic writes, idempotent writes and upserts."""

from pathlib import Path
from random import Random

import pytest
from pyspark.sql import functions as F

from tellerlake.sources import tables
from tellerlake.sources.tables import Table
from tests.building import day, create_df, write_file
from tests.comparing import to_sorted_tuples

SCHEMA = "key int, value int"


@pytest.fixture
def table(spark, tmp_path):
    return Table(
        spark, str(tmp_path / "a table"), keys=["key"], live="value IS NOT NULL"
    )


@pytest.fixture
def rows(spark):
    return lambda *pairs: create_df(spark, SCHEMA, pairs)


def test_unwritten_table_reads_as_empty_only_with_schema(spark, table):
    assert table.read_if_written() is None
    with pytest.raises(FileNotFoundError):
        table.read()
    assert to_sorted_tuples(Table(spark, table.folder.path, SCHEMA).read()) == []


def test_append_is_idempotent_per_label(table, rows):
    table.append(rows((1, 1)), "first")
    table.append(rows((2, 2)), "first")
    table.append(rows((3, 3)), "second")
    assert to_sorted_tuples(table.read()) == [(1, 1), (3, 3)]


@pytest.mark.parametrize("label", ["", "a.b", "a/b", "*"])
def test_rejects_invalid_label(table, rows, label):
    with pytest.raises(ValueError, match="label"):
        table.append(rows((1, 1)), label)


def test_replace_can_read_from_target_table(table, rows):
    table.replace(rows((1, 1)), "first")
    original_df = table.read()
    table.replace(original_df.withColumn("value", F.col("value") + 1), "second")
    assert (to_sorted_tuples(original_df), to_sorted_tuples(table.read())) == (
        [(1, 1)],
        [(1, 2)],
    )
    assert table.superseded_folders() == [table.path_of("first")]


def test_failed_or_rejected_write_leaves_table_unchanged(table, rows):
    def reject_write(written_df):
        raise ValueError("not these rows")

    table.replace(rows((1, 1)), "first")
    failing_df = (
        rows((1, 2), (2, 0)).repartition(2).selectExpr("key", "int(1 / value) AS value")
    )
    with pytest.raises(Exception, match="DIVIDE_BY_ZERO"):
        table.upsert(failing_df, "second")
    with pytest.raises(ValueError, match="not these rows"):
        table.replace(rows((1, 3)), "second", verify=reject_write)
    assert to_sorted_tuples(table.read()) == [(1, 1)]

    table.upsert(rows((1, 4)), "second")
    assert to_sorted_tuples(table.read()) == [(1, 4)]


def test_table_starts_from_seed_without_modifying_it(spark, tmp_path, rows):
    seed_file = write_file(tmp_path / "seed.parquet", SCHEMA, [(1, 1)])
    original_bytes = seed_file.read_bytes()
    table = Table(spark, str(tmp_path / "table"), SCHEMA, seed=str(seed_file))
    table.append(rows((2, 2)), "first")
    assert to_sorted_tuples(table.read()) == [(1, 1), (2, 2)]
    table.replace(rows((3, 3)), "second")
    assert to_sorted_tuples(table.read()) == [(3, 3)]
    assert seed_file.read_bytes() == original_bytes


def test_upserts_match_dict_semantics_across_compaction(table, rows, monkeypatch):
    monkeypatch.setattr(tables, "MAX_PENDING_UPSERTS", 8)
    rng, expected = Random(1), {}
    for step in range(tables.MAX_PENDING_UPSERTS + 3):
        keys = rng.sample([None, 1, 2, 3, 4, 5], 3)
        changes = {key: rng.choice([step, step, None]) for key in keys}
        table.upsert(rows(*changes.items()), f"step-{step}")
        expected = {
            key: value
            for key, value in (expected | changes).items()
            if value is not None
        }
        assert dict(actual := to_sorted_tuples(table.read())) == expected and len(
            actual
        ) == len(expected)
        assert dict(to_sorted_tuples(table.rows_of(f"step-{step}"))) == changes
    assert Path(table.superseded_folders()[0]).name.endswith("step-0")


def test_filtered_read_excludes_superseded_rows(table, rows):
    table.upsert(rows((1, 1), (2, 1), (3, 1)), "first")
    table.upsert(rows((1, 2), (4, 1)), "second")
    table.upsert(rows((2, 2), (4, 2), (5, 1)), "third")
    assert to_sorted_tuples(table.read(lambda df: df.filter("value = 1"))) == [
        (3, 1),
        (5, 1),
    ]


def test_appends_partitioned_by_week_are_compacted_without_shuffle(spark, tmp_path):
    table = Table(spark, str(tmp_path), weekly="time")
    timestamps = [(None,), (day(0),), (day(10),)]
    for label in ("first", "second"):
        table.append(create_df(spark, "time timestamp_ntz", timestamps), label)
    rows_before = to_sorted_tuples(table.read())
    context = spark.sparkContext
    context.setLocalProperty("spark.jobGroup.id", "settling")
    table.settle()
    context.setLocalProperty("spark.jobGroup.id", None)
    tracker = context.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup("settling"))
    assert [len(job.stageIds) for job in jobs] == [1]
    (compacted_dir,) = table.paths()
    assert (
        len(list(Path(compacted_dir).glob("week=*"))) == 3
        and to_sorted_tuples(table.read()) == rows_before
    )


def test_obsolete_writes_are_pruned_from_published_listing(table, rows):
    table.replace(rows((1, 1)), "old")
    table.replace(rows((2, 2)), "new")
    for step in range(3):
        table.append(rows(), f"idle-{step}")
    assert len(table.folder.find(f"{tables.PUBLISHED}/*")) == 2
    assert all(map(table.has, ["old", "idle-0", "idle-2"])) and to_sorted_tuples(
        table.read()
    ) == [(2, 2)]


def test_expire_respects_retention_and_preserves_label_idempotency(table, rows):
    for step in range(3):
        table.replace(rows((1, step)), f"step-{step}")
    oldest_dir = Path(table.path_of("step-0"))
    previous_dir = Path(table.path_of("step-1"))
    assert table.expire(keep=1) > 0 and (
        oldest_dir.exists(),
        previous_dir.exists(),
    ) == (False, True)
    assert table.expire() > 0 and table.expire() == 0
    table.replace(rows((1, 0)), "step-0")
    assert to_sorted_tuples(table.read()) == [(1, 2)] and not table.superseded_folders()


def test_writes_from_earlier_process_are_readable_and_never_expired(table, rows):
    existing_dir = Path(table.folder.path, "0000000001.replace.first")
    write_file(existing_dir / "part.parquet", SCHEMA, [(1, 1)])
    (existing_dir / tables.INNER_MARKER).touch()
    assert table.has("first") and to_sorted_tuples(table.read()) == [(1, 1)]
    table.replace(rows((2, 2)), "second")
    assert table.expire() == 0 and table.superseded_folders() == [str(existing_dir)]
