"""Spark session configuration and helpers for running independent jobs concurrently."""

from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import AbstractContextManager, contextmanager
from contextvars import copy_context
from threading import Lock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

Item = TypeVar("Item")
Result = TypeVar("Result")

SKEW_SETTINGS = {
    # Split skewed join partitions even if that introduces an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Rows with the same key compress well, so a straggler partition may be only slightly larger than the others.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.25",
}

_MAX_FILE_WRITERS_KEY = "spark.sql.maxConcurrentOutputFileWriters"

RUNTIME_DEFAULTS = SKEW_SETTINGS | {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64m",
    # Use a shuffled hash join to avoid sorting when runtime statistics show every build-side partition fits in memory.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # Compare a Parquet table's estimated uncompressed size, not its size on disk, with the broadcast threshold.
    "spark.sql.sources.fileCompressionFactor": "4",
    # Cleaning 1 MB of compressed feed data takes about 250 ms, enough to justify a separate task.
    "spark.sql.files.openCostInBytes": "1m",
    # Write valid and flagged rows to their output partitions without sorting the table first.
    _MAX_FILE_WRITERS_KEY: "8",
}

STARTUP_DEFAULTS = {
    "spark.ui.enabled": "false",
    # Avoid rendering the unused detailed query plan after every stage.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.session.timeZone": "UTC",
    # Recording a Python call site per expression takes longer than planning the query.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # One refresh compiles more stages than the default codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # With a per-session class loader, compiling a stage makes a remote call for every class lookup.
    "spark.sql.artifact.isolation.enabled": "false",
}

# Snappy cannot compress hex UUID keys. Zstd level 1 writes 40% fewer bytes in the same time.
PARQUET_OPTIONS = {"compression": "zstd", "parquet.compression.codec.zstd.level": "1"}

# Sorting this many sales rows takes about 100 MB of task memory.
ROWS_PER_PARTITION = 500_000

_INITIAL_PARTITIONS_KEY = "spark.sql.adaptive.coalescePartitions.initialPartitionNum"
_BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
_ADAPTIVE_BROADCAST_THRESHOLD_KEY = "spark.sql.adaptive.autoBroadcastJoinThreshold"

_unsorted_writers: Counter[SparkSession] = Counter()
_unsorted_writers_lock = Lock()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Start a session with the library's defaults. If `master` is omitted, it comes from spark-submit."""
    builder = SparkSession.builder.appName("tillstar").config(
        map=STARTUP_DEFAULTS | (settings or {})
    )
    if master:
        builder = builder.master(master)
    return apply_runtime_defaults(builder.getOrCreate())


def apply_runtime_defaults(spark: SparkSession) -> SparkSession:
    """Apply runtime defaults to unset config keys. They do not affect results, and jobs never call this implicitly."""
    for key, value in RUNTIME_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)
    return spark


@contextmanager
def configured(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings for actions run in this context and restore them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def adaptive_broadcasts_only(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily choose automatic broadcast joins from runtime statistics instead of file sizes.

    Repeated values, such as the same dates in every franchise's calendar, compress extremely well in Parquet. Based
    on file size alone, Spark would collect tens of millions of such rows on the driver to broadcast them.
    """
    threshold = spark.conf.get(
        _ADAPTIVE_BROADCAST_THRESHOLD_KEY, None
    ) or spark.conf.get(_BROADCAST_THRESHOLD_KEY)
    return configured(
        spark,
        {_ADAPTIVE_BROADCAST_THRESHOLD_KEY: threshold, _BROADCAST_THRESHOLD_KEY: "-1"},
    )


@contextmanager
def unsorted_writes(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable concurrent output file writers, unless the session already configures them.

    Otherwise Spark sorts all rows by output partition and spills them if they exceed memory. The override is
    reference-counted, so contexts may overlap across threads and the last one to exit restores the setting.
    """
    with _unsorted_writers_lock:
        owns_setting = (
            spark in _unsorted_writers
            or spark.conf.get(_MAX_FILE_WRITERS_KEY, None) is None
        )
        if owns_setting:
            spark.conf.set(
                _MAX_FILE_WRITERS_KEY, RUNTIME_DEFAULTS[_MAX_FILE_WRITERS_KEY]
            )
            _unsorted_writers[spark] += 1
    try:
        yield
    finally:
        if owns_setting:
            with _unsorted_writers_lock:
                _unsorted_writers[spark] -= 1
                if not _unsorted_writers[spark]:
                    del _unsorted_writers[spark]
                    spark.conf.unset(_MAX_FILE_WRITERS_KEY)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial shuffle partition count, before adaptive query execution (AQE) coalesces small partitions."""
    return int(
        spark.conf.get(_INITIAL_PARTITIONS_KEY, None)
        or spark.conf.get("spark.sql.shuffle.partitions")
    )


def scale_shuffle_partitions(
    spark: SparkSession, row_count: int
) -> AbstractContextManager[None]:
    """Temporarily raise the initial shuffle partition count as needed to sort `row_count` rows without spilling.

    AQE coalesces any small partitions. An explicitly configured `initialPartitionNum` is left unchanged.
    """
    min_partitions = -(-row_count // ROWS_PER_PARTITION)
    should_scale = (
        spark.conf.get(_INITIAL_PARTITIONS_KEY, None) is None
        and get_shuffle_partitions(spark) < min_partitions
    )
    return configured(
        spark, {_INITIAL_PARTITIONS_KEY: str(min_partitions)} if should_scale else {}
    )


def map_concurrently(
    spark: SparkSession, job: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run `job` on a few items concurrently, so that a small table does not leave the cluster idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(job), item)
            for item in items
        ]
        return [future.result() for future in futures]


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run a few independent steps concurrently and return their results in argument order."""
    return map_concurrently(spark, lambda step: step(), steps)
