"""Replay stored tables as streams, for backfills and for running streaming jobs without Kafka."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tellerlake.sources.inputs import MIN_BYTES_PER_TASK, input_table, read_input
from tellerlake.sources.tables import Table

DEFAULT_BATCHES = 3


def read_file_stream(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream existing and newly arriving Parquet files from ``path``, oldest first."""
    # By default, Spark silently skips files over a week older than the newest one it has seen.
    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(path, recursiveFileLookup=True)


def replay(
    spark: SparkSession,
    data_dir: str,
    table: str,
    job_dir: str,
    batches: int = DEFAULT_BATCHES,
) -> DataFrame:
    """Stream all rows of a table, unchanged, in about ``batches`` micro-batches.

    A file cannot be split across micro-batches. A table with enough files is read in place, as of
    the job's first start. Otherwise it is repartitioned into a copy under ``job_dir``, which is
    written only once so that the job can resume.
    """
    source = input_table(spark, data_dir, table)
    df = read_input(spark, data_dir, table)
    path = source.seed
    num_files = len(df.inputFiles())
    staging = Table(spark, f"{job_dir}/replayed_{table}")
    if num_files <= batches or staging.has("copy"):
        max_files_per_batch = source.size_bytes() // (batches * MIN_BYTES_PER_TASK)
        num_files = batches * max(
            1, min(max_files_per_batch, spark.sparkContext.defaultParallelism)
        )
        staging.replace(df.repartition(num_files), "copy")
        path = staging.path_of("copy")
    elif path is None:
        committed_writes = ",".join(
            write.name for write in source.writes() if not write.empty
        )
        path = f"{source.folder.path}/{{{staging.folder.first_value('writes', committed_writes)}}}"
    return read_file_stream(spark, path, df.schema, math.ceil(num_files / batches))
