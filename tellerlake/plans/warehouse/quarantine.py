"""Recover quarantined events that have an extra envelope or an ID only in the Kafka key."""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tellerlake.feeds import FEEDS, MONEY, Feed
from tellerlake.functions.json_text import is_well_formed
from tellerlake.operators.changes import parse_change_events
from tellerlake.operators.frames import lookup, alias_columns, union_all
from tellerlake.plans.monitoring.payloads import rejected_events, rejection_reason
from tellerlake.plans.per_feed import union_feeds
from tellerlake.plans.warehouse.store import DATASETS, Warehouse
from tellerlake.runs import DEFAULT_TIME, Run
from tellerlake.session import Materializer, run_in_parallel, scratch, stored
from tellerlake.sources.schemas import BRONZE_SCHEMA
from tellerlake.sources.tables import Table, output_path


def quarantine_table(warehouse: Warehouse) -> Table:
    """Return the table that stores the bronze rows rejected by staging."""
    return Table(warehouse.spark, f"{warehouse.folder.path}/audit/quarantine")


def rebuild_quarantine(warehouse: Warehouse, label: str) -> None:
    """Overwrite the quarantine table with the current bronze rows that staging rejects."""
    bronze_by_feed = warehouse.bronze.read_to_parse()
    rejected = union_feeds(
        {feed: rejected_events(bronze_by_feed[feed], feed) for feed in FEEDS}
    )
    quarantine_table(warehouse).replace(rejected, label)


def attempt_repairs(bronze: DataFrame, feed: Feed) -> DataFrame:
    """Apply at most one ``repair`` to each row rejected by staging and reparse it as a CDC event.

    An event without ``after`` is ``unwrapped`` from its nested ``payload`` field. An event without
    a valid ID is ``rekeyed`` using the ID in its Kafka key. Rows that still have no ID keep their
    original payload and have a null ``repair``.
    """
    reason = rejection_reason()
    repair_type = F.when(reason == "no_after", "unwrapped").when(
        reason == "bad_key", "rekeyed"
    )
    rejected = parse_change_events(bronze, feed).filter(F.isnull(feed.key))
    candidates = rejected.select(
        *bronze.columns, *alias_columns(repair=repair_type, original="payload")
    ).withColumn(
        "payload",
        F.when(F.col("repair") == "unwrapped", _unwrap_payload()).when(
            F.col("repair") == "rekeyed", _restore_key(feed)
        ),
    )
    result_columns = {
        "payload": F.nvl2(feed.key, "payload", "original"),
        "repair": F.when(F.isnotnull(feed.key), F.col("repair")),
    }
    return (
        parse_change_events(candidates, feed)
        .withColumns(result_columns)
        .drop("original")
    )


def replay_quarantine(warehouse: Warehouse, now: datetime) -> DataFrame:
    """Repair bronze, rebuild silver and the quarantine table, and return the recovered events.

    The history and fact tables pick up the recovered rows on the next refresh. An interrupted
    replay can be completed by running it again.
    """
    spark = warehouse.spark
    run = Run(now, name=f"replay-{uuid.uuid4().hex}")
    with scratch(spark) as materialize:
        feed_results = run_in_parallel(
            spark, lambda feed: _repair(warehouse, feed, run, materialize), FEEDS
        )
        recovered = stored(union_feeds(dict(zip(FEEDS, feed_results))))
    warehouse.rebuild_silver(run)
    rebuild_quarantine(warehouse, run.label)
    return recovered


def _repair(
    warehouse: Warehouse, feed: Feed, run: Run, materialize: Materializer
) -> DataFrame:
    bronze = warehouse.bronze.read_to_parse()[feed]
    columns = StructType.fromDDL(BRONZE_SCHEMA).names
    repair_attempts = materialize(attempt_repairs(bronze, feed))
    recovered = repair_attempts.filter("repair IS NOT NULL")
    if not recovered.isEmpty():
        valid_events = parse_change_events(bronze, feed).filter(F.isnotnull(feed.key))
        repaired_bronze = union_all(
            df.select(*columns) for df in (valid_events, repair_attempts)
        )
        warehouse.bronze.tables[feed].replace(repaired_bronze, run.label)
    existing_keys = warehouse.read(feed.silver).join(
        recovered.select(feed.key), feed.key, "left_semi"
    )
    existing_keys = existing_keys.selectExpr(feed.key, "true AS known").distinct()
    return lookup(recovered, existing_keys, [feed.key]).selectExpr(
        "repair",
        "kafka_partition",
        "kafka_offset",
        "source_file",
        f"string({feed.key}) AS row_id",
        "cdc_operation",
        "source_lsn",
        f"CAST({DATASETS[feed.silver].money} AS {MONEY}) AS money",
        "known IS NULL AS new_id",
    )


def _json_members_sql(json_col: str, path: str) -> str:
    return (
        f"try_variant_get(try_parse_json({json_col}), '{path}', 'map<string, variant>')"
    )


def _set_json_member_sql(members_sql: str, name: str, value_sql: str) -> str:
    other_members_sql = f"map_filter({members_sql}, (name, _) -> name <> '{name}')"
    return f"to_variant_object(map_concat({other_members_sql}, map('{name}', {value_sql})))"


def _unwrap_payload() -> Column:
    return F.expr("to_json(try_variant_get(try_parse_json(payload), '$.payload'))")


def _restore_key(feed: Feed) -> Column:
    key_sql = f"try_variant_get(try_parse_json(kafka_key), '$.{feed.key}')"
    after_sql = _set_json_member_sql(
        _json_members_sql("payload", "$.after"), feed.key, key_sql
    )
    event_json = F.to_json(
        F.expr(
            _set_json_member_sql(_json_members_sql("payload", "$"), "after", after_sql)
        )
    )
    return F.when(is_well_formed("kafka_key"), event_json)


def cdc_quarantine_replay(
    spark: SparkSession,
    data_dir: str,
    now: datetime = DEFAULT_TIME,
    output_dir: str | None = None,
    warehouse_dir: str | None = None,
) -> DataFrame:
    """Recover events with an extra envelope or a missing ID and replay them into silver."""
    if warehouse_dir:
        return replay_quarantine(Warehouse(spark, warehouse_dir), now)
    warehouse = Warehouse(spark, output_path(spark, output_dir, "warehouse"), data_dir)
    warehouse.rebuild_silver(Run(now))
    rebuild_quarantine(warehouse, Run(now).label)
    return replay_quarantine(warehouse, now)
