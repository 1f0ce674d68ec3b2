"""Spark session setup, the shared working directory and DataFrame materialization helpers."""

from __future__ import annotations

import io
import re
import tempfile
import threading
import uuid
import weakref
import zipfile
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar

from pyspark import SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tellerlake.sources.filesystem import Folder

Item = TypeVar("Item")
Result = TypeVar("Result")
Materializer = Callable[[DataFrame], DataFrame]

# Settings that can only be applied at session startup. None of them affects results.
STARTUP_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.ui.explainMode": "simple",
    # By default, a task with several chained sorts zeroes a memory page of up to 64 MiB per sort.
    "spark.buffer.pageSize": "4m",
    # Every run and micro-batch needs the same few hundred generated classes. By default, Spark
    # caches only 100 and recompiles them for each streaming query.
    "spark.sql.codegen.cache.maxEntries": "4000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording the Python call site of a column takes longer than building the column.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Long-running streams must not accumulate checkpointed data from every micro-batch.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
}

# Without this, AQE skips skew join optimization whenever it would require an extra shuffle.
SKEW_SETTINGS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}

# Our streaming queries never evict state, so store it on disk rather than on the heap.
STREAM_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_shipped_contexts: weakref.WeakSet[SparkContext] = weakref.WeakSet()
_ship_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. If ``master`` is omitted, it is taken from ``spark-submit``."""
    conf = {**STARTUP_SETTINGS, **(settings or {})}
    builder = SparkSession.builder.appName("tellerlake").config(map=conf)
    spark = (builder.master(master) if master else builder).getOrCreate()
    apply_default_settings(spark, SKEW_SETTINGS)
    return spark


def apply_default_settings(spark: SparkSession, settings: Mapping[str, str]) -> None:
    """Apply ``settings`` without overriding values already set on the session."""
    for name, value in settings.items():
        if spark.conf.get(name, None) is None:
            spark.conf.set(name, value)


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto broadcast join threshold in bytes, or a negative value if disabled."""
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", threshold).groups()
    return int(number) * 1024 ** "bkmgtp".index(unit or "b")


def shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach, as named by ``spark.checkpoint.dir``.

    Only a local session may leave it unset, and then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="tellerlake-"))
    return configured_dir or sc.getCheckpointDir()


def work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpointed(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the result survives executor loss."""
    shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stored(rows: DataFrame) -> DataFrame:
    """Like `checkpointed`, but use Parquet for column pruning and accurate size statistics."""
    spark = rows.sparkSession
    path = work_folder(spark, "stored")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_and_clean_shuffles(rows: DataFrame) -> DataFrame:
    """Materialize a large result with `stored`, enabling shuffle cleanup unless already configured.

    Spark would otherwise keep the shuffle files until the next garbage collection.
    """
    conf = rows.sparkSession.conf
    if conf.get(SHUFFLE_CLEANUP_SETTING, None) is not None:
        return stored(rows)
    conf.set(SHUFFLE_CLEANUP_SETTING, "true")
    try:
        return stored(rows)
    finally:
        conf.unset(SHUFFLE_CLEANUP_SETTING)


@contextmanager
def scratch(spark: SparkSession) -> Iterator[Materializer]:
    """Yield a materializer like `stored` whose temporary files are deleted on exit."""
    folders = []

    def materialize(rows: DataFrame) -> DataFrame:
        folder = Folder(spark, work_folder(spark, "scratch"))
        folders.append(folder)
        folder.create_from(rows.write)
        return spark.read.schema(rows.schema).parquet(folder.path)

    try:
        yield materialize
    finally:
        for folder in folders:
            folder.remove_if_made_here()


def ship_library(spark: SparkSession) -> None:
    """Distribute this package to the executors' Python workers, wherever it is installed."""
    package_dir = Path(__file__).parent
    sc = spark.sparkContext
    with _ship_lock:
        # If the package is not a directory, it is in an archive already shipped by ``--py-files``.
        if sc in _shipped_contexts or not package_dir.is_dir():
            return
        buffer = io.BytesIO()
        zip_name = f"{package_dir.name}-{uuid.uuid4().hex}.zip"
        with zipfile.ZipFile(buffer, "w") as archive:
            for path in package_dir.rglob("*.py"):
                archive.writestr(
                    path.relative_to(package_dir.parent).as_posix(), path.read_bytes()
                )
        folder = Folder(spark, work_folder(spark, "library"))
        folder.write(zip_name, buffer.getvalue())
        sc.addPyFile(f"{folder.uri}/{zip_name}")
        _shipped_contexts.add(sc)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` within a ``with`` block so Spark has accurate size statistics.

    Lineage is preserved, so Spark can recompute partitions after executor loss.
    """
    try:
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()


def run_in_parallel(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark action per item concurrently, wait for all of them, and raise if any failed."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action), item)
            for item in items
        ]
    return [future.result() for future in futures]
