"""Spark session setup for the CLI, and helpers for partition sizing."""

import math
from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

DEFAULTS = {
    "spark.ui.enabled": "false",
    # No result depends on the session's time zone. This only makes timestamps display in UTC.
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Listing a few days of hourly partitions on the driver is faster than starting a job for it.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # Recording the Python call site of every column expression doubles the time it takes to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_ONE_TASK_BYTES = 16 * 2**20

# Target on-disk bytes per sort or aggregation task. In memory, a log is about twenty times as large.
TASK_BYTES_SETTING = "spark.thermotrail.taskBytes"
_DEFAULT_TASK_BYTES = 4 * 2**20
_FEW_TASKS = _ONE_TASK_BYTES // _DEFAULT_TASK_BYTES
_MAX_TASKS = 2**15
# Rows processed map-side are narrow, so an input split can be several times the usual task size.
_SHARES_PER_SPLIT = 4
# The optimizer estimates at least this size for a source without statistics.
_UNKNOWN_BYTES = 2**56


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. Without ``master``, the cluster specified by ``spark-submit`` is used."""
    builder = SparkSession.builder.appName("thermotrail").config(
        map={**DEFAULTS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def shuffle_tasks(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def fits_one_task(df: DataFrame) -> bool:
    """Return whether the optimizer's size estimate is small enough that data skew cannot slow down a job."""
    return (
        int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
        <= _ONE_TASK_BYTES
    )


def task_bytes(spark: SparkSession) -> int:
    """Return the target number of on-disk bytes per sort or aggregation task."""
    return int(spark.conf.get(TASK_BYTES_SETTING, str(_DEFAULT_TASK_BYTES)))


def estimate_task_count(df: DataFrame) -> int:
    """Estimate the number of tasks needed for each to process at most `task_bytes` of the source tables."""
    sources = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = (
        int(str(sources.apply(index).stats().sizeInBytes()))
        for index in range(sources.size())
    )
    return math.ceil(
        sum(size for size in sizes if size < _UNKNOWN_BYTES)
        / task_bytes(df.sparkSession)
    )


def fixed_partitions(spark: SparkSession, num_tasks: int) -> int | None:
    """Return the shuffle partition count for ``num_tasks``, or None if the shuffle is small enough to leave to Spark.

    On its own, Spark would never exceed the session's partition count, and would coalesce by compressed size.
    """
    return (
        max(min(num_tasks, _MAX_TASKS), shuffle_tasks(spark))
        if num_tasks > _FEW_TASKS
        else None
    )


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition large inputs by ``keys`` before an aggregation, window or join, so task count scales with size."""
    num_partitions = fixed_partitions(df.sparkSession, estimate_task_count(df))
    return df.repartition(num_partitions, *keys) if num_partitions else df


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Override session settings inside a ``with`` block and restore the previous values on exit."""
    previous = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in previous.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def small_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily limit the input split size so that a task can sort or aggregate a whole split."""
    return overridden(
        spark,
        {
            "spark.sql.files.maxPartitionBytes": str(
                _SHARES_PER_SPLIT * task_bytes(spark)
            )
        },
    )


def sized_shuffles(df: DataFrame) -> AbstractContextManager[None]:
    """Temporarily scale the session's shuffle partitions to ``df``, with AQE coalescing them up to `task_bytes`.

    Unlike `spread`, this allows map-side partial aggregation, but the action must run inside the ``with`` block.
    """
    spark = df.sparkSession
    num_partitions = fixed_partitions(spark, estimate_task_count(df))
    settings = {
        "spark.sql.shuffle.partitions": str(num_partitions),
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(task_bytes(spark)),
    }
    return overridden(spark, settings if num_partitions else {})


def unsorted_writes(spark: SparkSession, folders: int) -> AbstractContextManager[None]:
    """Temporarily enable concurrent writers so a task can write ``folders`` partition directories without sorting."""
    # Spark falls back on sorting as soon as the limit is reached.
    return overridden(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(folders + 1)}
    )
