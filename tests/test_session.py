"""Tests for Spark session helpers, including the shared directory and default settings."""

from types import SimpleNamespace

import pytest

from tellerlake import session
from tests.building import write_file
from tests.comparing import to_sorted_tuples


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    file, *_ = session.stored(spark.range(3)).inputFiles()
    assert file.startswith(f"file://{spark.conf.get('spark.checkpoint.dir')}/")


@pytest.mark.parametrize("keep", [session.checkpointed, session.stored])
def test_materialized_df_survives_source_and_executor_loss(spark, tmp_path, keep):
    source_file = write_file(tmp_path / "rows.parquet", "key int", [(1,), (1,), (2,)])
    counts_df = keep(spark.read.parquet(str(source_file)).groupBy("key").count())

    source_file.write_bytes(b"")
    spark_env = spark._jvm.org.apache.spark.SparkEnv.get()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd in spark.sparkContext._jsc.getPersistentRDDs().values():
        rdd.unpersist(True)
    assert to_sorted_tuples(counts_df) == [(1, 2), (2, 1)]


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        session.shared_folder(SimpleNamespace(sparkContext=context, conf={}))


def test_defaults_do_not_override_explicit_settings(spark):
    (config_key,) = session.SKEW_SETTINGS
    configured_session = spark.newSession()
    default_session = spark.newSession()
    configured_session.conf.set(config_key, "false")
    for spark_session in (configured_session, default_session):
        session.apply_default_settings(spark_session, session.SKEW_SETTINGS)
    assert (
        configured_session.conf.get(config_key),
        default_session.conf.get(config_key),
    ) == ("false", "true")


def test_cached_df_is_unpersisted_on_error(spark):
    df = spark.range(7)
    with pytest.raises(KeyError), session.cached(df):
        assert df.is_cached
        raise KeyError
    assert not df.is_cached


def test_run_in_parallel_waits_for_all_actions_before_raising(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        session.run_in_parallel(
            spark, lambda divisor: results.append(2 // divisor), [0, 1, 2]
        )
    assert sorted(results) == [1, 2]
