"""Tests for Kafka and JDBC connector options and row conversion.

No broker or database is required; the addresses are placeholders.
"""

from datetime import datetime, timedelta
from uuid import UUID

import pytest
from pyspark.sql import DataFrameReader

from tellerlake.feeds import ACCOUNTS, TRANSACTIONS
from tellerlake.operators.frames import union_all
from tellerlake.sources import broker
from tellerlake.sources.database import read_source_table
from tellerlake.sources.filesystem import s3_options
from tests.comparing import to_sorted_tuples

TIMESTAMP = datetime(2025, 3, 9, 2, 30)


def test_consumer_options():
    assert broker.consumer_options(
        "broker.invalid:9092", 50, 5_000, timedelta(minutes=2)
    ) == {
        "kafka.bootstrap.servers": "broker.invalid:9092",
        "subscribe": "banking.public.customers,banking.public.accounts,banking.public.transactions",
        "startingOffsets": "earliest",
        "minOffsetsPerTrigger": "50",
        "maxTriggerDelay": "120000ms",
        "maxOffsetsPerTrigger": "5000",
    }


def test_kafka_record_round_trip(harsh_spark):
    message = harsh_spark.sql(
        "SELECT 'a.topic' AS kafka_topic, 'k' AS kafka_key, 'é' AS payload"
    )
    kafka_records = broker.to_kafka_records(message).selectExpr(
        "topic",
        "binary(key) AS key",
        "binary(value) AS value",
        "3 AS partition",
        "7L AS offset",
        f"TIMESTAMP '{TIMESTAMP}Z' AS timestamp",
    )
    received = broker.from_kafka_records(kafka_records)
    assert to_sorted_tuples(received) == [
        ("a.topic", 3, 7, b"k", "é".encode(), TIMESTAMP)
    ]


@pytest.mark.parametrize(
    "feed, keys",
    [
        (ACCOUNTS, list(range(-5, 35))),
        (TRANSACTIONS, [str(UUID(int=(2**128 - 1) * n // 39)) for n in range(40)]),
    ],
)
def test_jdbc_partitions_are_balanced_and_read_each_row_once(
    harsh_spark, monkeypatch, feed, keys
):
    *other_cols, time_col = list(feed.fields)[1:]
    table = harsh_spark.sql(
        f"SELECT explode(:keys) AS {feed.key}", {"keys": keys}
    ).selectExpr(
        "*",
        *[f"NULL AS {name}" for name in other_cols],
        f"TIMESTAMP '{TIMESTAMP}Z' AS {time_col}",
    )
    partitions = []

    def fake_jdbc(reader, url, query, predicates=None, properties=None):
        if predicates is None:
            return table.selectExpr(
                f"min({feed.key}) AS low", f"max({feed.key}) AS high"
            )
        partitions.extend(table.filter(predicate) for predicate in predicates)
        return union_all(partitions)

    monkeypatch.setattr(DataFrameReader, "jdbc", fake_jdbc)
    df = read_source_table(
        harsh_spark, "jdbc:postgresql://db.invalid/bank", feed, connections=4
    )
    assert dict(df.dtypes) == feed.fields
    assert to_sorted_tuples(df, feed.key, time_col) == [
        (key, TIMESTAMP) for key in keys
    ]
    assert [partition.count() for partition in partitions] == [10] * 4


def test_s3_options_use_per_bucket_hadoop_config(spark):
    hadoop_conf = spark._jsc.hadoopConfiguration()
    # The endpoint and credentials are placeholders.
    bucket_conf = {"endpoint": "store.example:9000", "endpoint.region": "here"}
    bucket_conf |= {"access.key": "a", "secret.key": "b"}
    for name, value in (bucket_conf | {"connection.ssl.enabled": "false"}).items():
        hadoop_conf.set(f"fs.s3a.bucket.made-up.{name}", value)
    assert s3_options(spark, "made-up") == {
        "endpoint_override": "store.example:9000",
        "region": "here",
        "access_key": "a",
        "secret_key": "b",
        "scheme": "http",
    }
    assert s3_options(spark, "another") == {"scheme": "https"}
