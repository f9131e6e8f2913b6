"""Split each device's ordered rows into task-sized pieces, and apply window functions across piece boundaries.

A window partitioned only by device would send a hot device to a single task. Windows run within pieces instead,
and only each piece's first and last rows go through a per-device window.
"""

import math
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermotrail.functions.clock import HOUR, floor_to
from thermotrail.session import (
    fits_one_task,
    fixed_partitions,
    shuffle_tasks,
    estimate_task_count,
)
from thermotrail.sources.scratch import materialize

PIECE_KEY = ("device_id", "bucket_s", "piece")

# Target maximum rows per piece. Defaults to the average input rows per task, but at least the minimum below.
PIECE_ROWS_SETTING = "spark.thermotrail.pieceRows"
_MIN_PIECE_ROWS = 100_000

_SAMPLED_ROWS_PER_PIECE = 100
_MAX_BUSY_DEVICES = 100
_PIECES_PER_TASK = 4
# Hours of one device's data that should fit in a piece. By default this allows five to six rows per second.
_HOURS_PER_PIECE = 5


def split_by_time(df: DataFrame, width_s: int = HOUR) -> DataFrame:
    """Add ``bucket_s`` and ``piece``, with one piece per bucket. Suitable for at most one row per device per second."""
    return _single_piece_buckets(
        df, width_s, fixed_partitions(df.sparkSession, estimate_task_count(df))
    )


def _repartition(df: DataFrame, partitions: int | None, *keys: str) -> DataFrame:
    return df.repartition(partitions, *keys) if partitions else df.repartition(*keys)


def _single_piece_buckets(
    df: DataFrame, width_s: int, partitions: int | None
) -> DataFrame:
    buckets = _repartition(
        df.withColumn("bucket_s", _bucket_s(width_s)),
        partitions,
        "device_id",
        "bucket_s",
    )
    # Added after the shuffle, so that plan branches can reuse the exchange whether or not they use this column.
    return buckets.withColumn("piece", F.lit(0))


def sampled_fraction(spark: SparkSession) -> float:
    """Return the fraction of rows that `split_evenly` samples."""
    return min(
        1.0,
        _SAMPLED_ROWS_PER_PIECE
        / (int(spark.conf.get(PIECE_ROWS_SETTING, "0")) or _MIN_PIECE_ROWS),
    )


def fits_one_piece(spark: SparkSession, row_count: Column) -> Column:
    """Check whether ``row_count`` rows fit in one piece, regardless of other buckets. False if the count is null."""
    piece_rows = int(spark.conf.get(PIECE_ROWS_SETTING, "0")) or _MIN_PIECE_ROWS
    return row_count.isNotNull() & (row_count <= piece_rows)


def split_evenly(
    df: DataFrame,
    width_s: int,
    order_by: Sequence[str],
    *,
    read_once: bool = False,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Add ``bucket_s`` and ``piece`` to data that may have any number of rows per device per second.

    ``order_by`` must be consistent with ``epoch_s``. A sample selects the cheapest split that is fine enough: whole
    buckets, shorter time slices for a few hot devices, or range partitioning. Only range partitioning costs an
    extra shuffle, but it can split anywhere, even within one second or a set of duplicate rows.

    Spark resamples range bounds for each plan branch, so ranges are materialized unless ``read_once`` guarantees
    that the plan reads the pieces only once. Pass ``sample`` to reuse one already taken at `sampled_fraction`.
    """
    skew = _measure_skew(df, width_s, sample)
    bucket_s = _bucket_s(width_s)
    if not skew.busy_devices:
        return _single_piece_buckets(df, width_s, skew.partitions)

    if skew.seconds_per_piece and len(skew.busy_devices) <= _MAX_BUSY_DEVICES:
        slice_s = max(1, skew.seconds_per_piece // _PIECES_PER_TASK)
        piece = F.when(
            F.col("device_id").isin(skew.busy_devices), _bucket_s(slice_s)
        ).otherwise(0)
        return _repartition(
            df.withColumns({"bucket_s": bucket_s, "piece": piece}),
            skew.partitions,
            *PIECE_KEY,
        )

    # Salt with the input partition id to separate duplicate rows. Unlike a random salt, it is stable on task retry.
    salted = df.withColumn("piece", F.spark_partition_id())
    num_ranges = _PIECES_PER_TASK * (skew.partitions or shuffle_tasks(df.sparkSession))
    ranges = salted.repartitionByRange(num_ranges, "device_id", *order_by, "piece")
    pieces = ranges.withColumns({"bucket_s": bucket_s, "piece": F.spark_partition_id()})
    return _repartition(
        pieces if read_once else materialize(pieces, "pieces"),
        skew.partitions,
        *PIECE_KEY,
    )


def has_skewed_second(df: DataFrame) -> bool:
    """Estimate from a sample whether any device has more rows in one second than fit in a piece."""
    return not _measure_skew(df, HOUR, None).seconds_per_piece


def is_hot_device(df: DataFrame) -> Column:
    """Estimate from a sample whether a row's device far exceeded one row per second in any hour. Never null.

    Hot devices need map-side aggregation, whereas one task can handle hours of any other device's raw rows.
    If there are too many hot devices to list, every device is treated as hot.
    """
    spark = df.sparkSession
    fraction = sampled_fraction(spark)
    sample = (
        df.select("device_id", "epoch_s").sample(fraction=fraction, seed=0).dropna()
    )
    hourly_counts = sample.groupBy("device_id", floor_to("epoch_s", HOUR)).count()
    hot_hours = hourly_counts.filter(
        ~fits_one_piece(spark, F.col("count") / fraction * _HOURS_PER_PIECE)
    )
    devices = [
        device
        for (device,) in hot_hours.select("device_id")
        .distinct()
        .take(_MAX_BUSY_DEVICES + 1)
    ]
    if len(devices) > _MAX_BUSY_DEVICES:
        return F.lit(True)
    return (
        F.isnotnull("device_id") & F.col("device_id").isin(devices)
        if devices
        else F.lit(False)
    )


def _bucket_s(width_s: int) -> Column:
    """Return a non-nullable bucket start. A nullable join key would filter one branch and prevent exchange reuse."""
    return F.coalesce(floor_to("epoch_s", width_s), F.lit(0))


class _SkewStats(NamedTuple):
    busy_devices: list[str]
    """Devices with a bucket too large for one piece, capped at ``_MAX_BUSY_DEVICES + 1`` entries."""
    seconds_per_piece: int
    """Seconds of data that fit in a piece at these devices' peak row rate."""
    partitions: int | None = None
    """Number of partitions for the pieces, or None to let Spark decide."""


def _measure_skew(df: DataFrame, width_s: int, sample: DataFrame | None) -> _SkewStats:
    configured_rows = int(df.sparkSession.conf.get(PIECE_ROWS_SETTING, "0"))
    if not configured_rows and fits_one_task(df):
        return _SkewStats([], width_s)
    fraction = sampled_fraction(df.sparkSession)
    if sample is None:
        sample = df.select("device_id", "epoch_s").sample(fraction, seed=0)
    counts = sample.rollup(
        "device_id", floor_to("epoch_s", width_s).alias("bucket_s"), "epoch_s"
    ).count()
    per_device = counts.groupBy("device_id").agg(
        F.expr(f"max(count) / {fraction}D AS total"),
        F.expr(
            f"max(count) FILTER (WHERE bucket_s IS NOT NULL) / {fraction}D AS in_bucket"
        ),
        F.expr(
            f"max(count) FILTER (WHERE epoch_s IS NOT NULL) / {fraction}D AS in_second"
        ),
    )
    # The rollup's grand total has a null device and bucket, so it sorts first.
    top_rows = per_device.orderBy(F.desc_nulls_first("in_bucket")).take(
        _MAX_BUSY_DEVICES + 2
    )
    if not top_rows:
        return _SkewStats([], width_s)
    overall, *devices = top_rows
    # The input may be a short period of a large table, which only the sample reveals.
    num_tasks = min(
        estimate_task_count(df),
        math.ceil(overall.total / (configured_rows or _MIN_PIECE_ROWS)),
    )
    partitions = fixed_partitions(df.sparkSession, num_tasks)
    piece_rows = configured_rows or max(
        _MIN_PIECE_ROWS, overall.total / (partitions or shuffle_tasks(df.sparkSession))
    )
    busy_devices = [device for device in devices if device.in_bucket > piece_rows]
    peak_row_rate = max((device.in_second for device in busy_devices), default=1)
    return _SkewStats(
        [device.device_id for device in busy_devices],
        int(piece_rows / peak_row_rate),
        partitions,
    )


def with_neighbours(
    pieces: DataFrame,
    order_by: Sequence[str],
    lag_columns: Sequence[str],
    lead_columns: Sequence[str] = (),
) -> DataFrame:
    """Add ``prev_<name>`` and ``next_<name>`` from the device's adjacent rows, regardless of the time gap."""
    piece_window = Window.partitionBy(*PIECE_KEY).orderBy(*order_by)
    windowed = pieces.withColumns(
        {
            "is_first": F.lag("epoch_s").over(piece_window).isNull(),
            "is_last": F.lead("epoch_s").over(piece_window).isNull(),
            **{f"prev_{name}": F.lag(name).over(piece_window) for name in lag_columns},
            **{
                f"next_{name}": F.lead(name).over(piece_window) for name in lead_columns
            },
        }
    )
    device_window = Window.partitionBy("device_id").orderBy(
        "bucket_s", "piece", "is_last"
    )
    boundary_columns = {
        f"{side}_{name}": F.when(
            F.col(flag), offset_fn(name).over(device_window)
        ).otherwise(F.col(f"{side}_{name}"))
        for side, flag, offset_fn, names in (
            ("prev", "is_first", F.lag, lag_columns),
            ("next", "is_last", F.lead, lead_columns),
        )
        for name in names
    }
    boundary_rows = windowed.filter("is_first OR is_last").withColumns(boundary_columns)
    # Spark simplifies a union's first branch less than the others, which would prevent exchange reuse.
    # Re-aliasing its columns confines that difference to the final projection.
    interior_rows = windowed.filter("NOT (is_first OR is_last)").toDF(*windowed.columns)
    return interior_rows.unionByName(boundary_rows).drop("is_first", "is_last", "piece")


def with_earlier_maximum(
    pieces: DataFrame, order_by: Sequence[str], value_column: str
) -> DataFrame:
    """Add ``earlier_maximum``: the maximum value over all preceding rows of the device."""
    piece_window = Window.partitionBy(*PIECE_KEY).orderBy(*order_by)
    preceding_frame = (Window.unboundedPreceding, -1)
    windowed = pieces.withColumns(
        {
            "earlier_maximum": F.max(value_column).over(
                piece_window.rowsBetween(*preceding_frame)
            ),
            "is_last": F.lead("bucket_s").over(piece_window).isNull(),
        }
    )
    device_window = (
        Window.partitionBy("device_id")
        .orderBy("bucket_s", "piece")
        .rowsBetween(*preceding_frame)
    )
    prev_pieces_max = (
        F.max(F.greatest(value_column, "earlier_maximum"))
        .over(device_window)
        .alias("carried")
    )
    joined = windowed.join(
        windowed.filter("is_last").select(*PIECE_KEY, prev_pieces_max), list(PIECE_KEY)
    )
    merged = joined.withColumn(
        "earlier_maximum", F.greatest("earlier_maximum", "carried")
    )
    return merged.drop("carried", "is_last", "piece")
