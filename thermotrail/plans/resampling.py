"""Resample temperatures to regular time series, in long format or pivoted by device."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermotrail.catalog import query
from thermotrail.functions.clock import HOUR, MINUTE, floor_to
from thermotrail.operators.buckets import fill_empty_buckets
from thermotrail.operators.readings import device_readings
from thermotrail.sources.tables import DEVICE_LOG

_METRICS = ("max_temperature", "data_points")


def resample(readings: DataFrame, width_s: int, *, ordered: bool = False) -> DataFrame:
    """Compute the maximum and count of temperatures in every bucket from a device's first reading to its last."""
    buckets = readings.groupBy(
        "device_id", floor_to("epoch_s", width_s).alias("bucket_s")
    ).agg(
        F.max("temperature").alias("max_temperature"),
        F.count("temperature").alias("data_points"),
    )
    series = fill_empty_buckets(buckets, width_s, {"data_points": 0}, ordered=ordered)
    return series.select(
        F.timestamp_seconds("bucket_s").alias("time"), "device_id", *_METRICS
    )


@query
def resample_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample each device's temperatures to a gap-filled hourly series."""
    return resample(device_readings(DEVICE_LOG.load(spark, data_dir)), HOUR)


@query
def resample_minutely(
    spark: SparkSession, data_dir: str, *, width_s: int = MINUTE
) -> DataFrame:
    """Resample each device's temperatures to a gap-filled one-minute series, sorted by device and time."""
    return resample(
        device_readings(DEVICE_LOG.load(spark, data_dir)), width_s, ordered=True
    )


def busiest_devices(readings: DataFrame, top_n: int) -> list[str | None]:
    """Return the device ids with the most readings, padded with None to ``top_n``. Ties go to the smaller id."""
    ranking = (
        readings.groupBy("device_id").count().orderBy(F.desc("count"), "device_id")
    )
    ids = [row.device_id for row in ranking.take(top_n)]
    return ids + [None] * (top_n - len(ids))


def pivot_by_device(series: DataFrame, device_ids: Sequence[str | None]) -> DataFrame:
    """Pivot to one row per ``time`` in any of the devices' series, with numbered columns for each device.

    A device's metrics are null at times outside its own series.
    """
    columns = []
    for index, device_id in enumerate(device_ids, start=1):
        device_lit = F.lit(device_id).cast("string")
        columns.append(device_lit.alias(f"device_{index}"))
        columns.extend(
            F.max(F.when(F.col("device_id") == device_lit, F.col(name))).alias(
                f"{name}_{index}"
            )
            for name in _METRICS
        )
    selected = series.filter(
        F.col("device_id").isin(
            [device_id for device_id in device_ids if device_id is not None]
        )
    )
    return selected.groupBy("time").agg(*columns)


def stacked(wide_df: DataFrame) -> DataFrame:
    """Unpivot the output of `pivot_by_device` to one row per device and timestamp in its series."""
    suffixes = [
        name.removeprefix("device_")
        for name in wide_df.columns
        if name.startswith("device_")
    ]
    device_structs = [
        F.struct(
            F.col(f"device_{n}").alias("device_id"),
            *(F.col(f"{name}_{n}").alias(name) for name in _METRICS),
        )
        for n in suffixes
    ]
    return wide_df.select("time", F.inline(F.array(*device_structs))).filter(
        "data_points IS NOT NULL"
    )


@query
def pivot_busiest_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the hourly series of the three devices with the most readings to wide format."""
    readings = device_readings(DEVICE_LOG.load(spark, data_dir))
    return pivot_by_device(
        resample(readings, HOUR), busiest_devices(readings, 3)
    ).withColumnRenamed("time", "hour")
