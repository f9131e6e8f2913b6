"""Pack many small NumPy records into a few (``bucket``, ``records``) rows for shuffling.

Spark's per-row overhead, in both bytes and time, is several times the cost of a small numeric record.
"""

from collections.abc import Callable, Iterator
from functools import partial
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from thermotrail.llm.arrays import binary_array, flatten_bytes, run_offsets

PACKET_SCHEMA = "bucket int, records binary"

MAX_TASKS_SETTING = "spark.thermotrail.maxBucketTasks"
_DEFAULT_MAX_TASKS = 2**15

Kernel = Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]


def pack(
    records: np.ndarray, bucket_ids: np.ndarray, **constants: bool | int
) -> pa.RecordBatch:
    """Pack records into one row per bucket, preserving their order, and add a column for each of the ``constants``."""
    order = np.argsort(
        bucket_ids.astype(np.min_scalar_type(bucket_ids.max(initial=0))), kind="stable"
    )
    offsets = run_offsets(bucket_ids[order])
    packed = binary_array(
        records.take(order).view(np.uint8), offsets * records.itemsize
    ).cast(pa.binary())
    columns = {name: pa.repeat(value, len(packed)) for name, value in constants.items()}
    return pa.record_batch(
        {
            "bucket": bucket_ids[order[offsets[:-1]]].astype(np.int32),
            "records": packed,
            **columns,
        }
    )


def unpack(packets: pa.RecordBatch, dtype: np.dtype) -> np.ndarray:
    """Unpack the records of all rows into a single array."""
    return flatten_bytes(packets["records"])[0].view(dtype)


def bucket_task_count(spark: SparkSession, num_buckets: int) -> int:
    """Return the number of tasks to use: one per bucket, up to the configured maximum.

    Buckets have a fixed size, so a large corpus has millions of them. Spark tracks a shuffle block for every pair of
    map and reduce tasks, and cannot scale to that many tasks.
    """
    return min(
        num_buckets, int(spark.conf.get(MAX_TASKS_SETTING, str(_DEFAULT_MAX_TASKS)))
    )


def map_buckets(
    df: DataFrame, num_buckets: int, kernel: Kernel, schema: str
) -> DataFrame:
    """Stream each bucket (numbered from 0) through its own ``kernel`` call, sorting only if buckets share a task."""
    num_tasks = bucket_task_count(df.sparkSession, num_buckets)
    partitioned = df.repartitionById(num_tasks, "bucket")
    if num_tasks == num_buckets:
        return partitioned.mapInArrow(kernel, schema)
    return partitioned.sortWithinPartitions("bucket").mapInArrow(
        partial(_apply_per_bucket, kernel), schema
    )


def _apply_per_bucket(
    kernel: Kernel, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    runs = (
        batch[start:end]
        for batch in batches
        for start, end in pairwise(run_offsets(batch["bucket"].to_numpy()))
    )
    for _, bucket_batches in groupby(runs, lambda run: run["bucket"][0].as_py()):
        yield from kernel(bucket_batches)
