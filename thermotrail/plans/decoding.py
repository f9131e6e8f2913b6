"""Typed views of the raw logs, and validation of the rows that fail to decode."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermotrail.catalog import query
from thermotrail.functions.clock import is_epoch_text, utc_text
from thermotrail.functions.location import is_valid_position
from thermotrail.functions.sphere import HERE
from thermotrail.operators.pieces import is_hot_device, split_by_time
from thermotrail.operators.readings import (
    device_readings,
    is_device_reading,
    probe_readings,
    with_coordinates,
    with_parsed_location,
)
from thermotrail.sources.tables import DEVICE_LOG, PROBE_LOG, PROBE_MEASURES


def decode(log: DataFrame) -> DataFrame:
    """Return one row per reading, with numeric coordinates and the time as epoch seconds, timestamp and UTC string."""
    readings = with_coordinates(device_readings(log)).withColumn(
        "ts", F.timestamp_seconds("epoch_s")
    )
    return readings.select(
        "device_id",
        "epoch_s",
        "ts",
        utc_text("ts").alias("time_text"),
        "temperature",
        *HERE
    )


@query
def decode_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode the device log into typed readings."""
    return decode(DEVICE_LOG.load(spark, data_dir))


def combine_logs(device_log: DataFrame, probe_log: DataFrame) -> DataFrame:
    """Union the readings of both logs under a common schema with a ``source`` column, keeping duplicates."""
    device_df = (
        device_readings(device_log)
        .drop("time")
        .withColumn("source", F.lit(DEVICE_LOG.name))
    )
    probe_df = (
        probe_readings(probe_log)
        .drop("time")
        .withColumn("source", F.lit(PROBE_LOG.name))
    )
    combined = with_coordinates(
        device_df.unionByName(probe_df, allowMissingColumns=True)
    )
    timestamp = F.timestamp_seconds("epoch_s").alias("ts")
    return combined.select(
        "source", "device_id", timestamp, *PROBE_MEASURES.values(), *HERE
    )


@query
def union_reading_logs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union ground device and balloon probe readings into one typed table."""
    return combine_logs(
        DEVICE_LOG.load(spark, data_dir), PROBE_LOG.load(spark, data_dir)
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return each column's data type and non-null count with the total row count, in a single pass."""
    profiles = [
        F.struct(
            F.lit(name).alias("column_name"),
            F.lit(data_type).alias("data_type"),
            F.count("*").alias("row_count"),
            F.count(df[name]).alias("non_null"),
        )
        for name, data_type in df.dtypes
    ]
    return df.agg(F.array(*profiles).alias("profiles")).select(F.inline("profiles"))


@query
def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the completeness of each device log column, including invalid rows."""
    timestamp = F.when(is_epoch_text("time"), F.expr("timestamp_seconds(bigint(time))"))
    return profile_columns(
        with_coordinates(DEVICE_LOG.load(spark, data_dir)).withColumn("time", timestamp)
    )


def with_fault_reason(log: DataFrame) -> DataFrame:
    """Add ``reason``: the first device, time or location check that the row fails, or null if it is valid."""
    reason = (
        F.when(F.isnull("device_id"), "no_device")
        .when(~is_device_reading(), "bad_time")
        .when(F.isnull("location"), "no_location")
        .when(F.isnull("parsed"), "bad_json")
        .when(
            F.isnull("parsed.latitude") | F.isnull("parsed.longitude"),
            "bad_coordinates",
        )
        .when(~is_valid_position("parsed.latitude", "parsed.longitude"), "out_of_range")
    )
    return with_parsed_location(log).withColumn("reason", reason).drop("parsed")


def deduplicate_per_second(readings: DataFrame) -> DataFrame:
    """Keep one intact reading per device and second, with row (``copies``) and distinct (``variants``) counts.

    Keeps the first row ordered by location, then temperature. Nulls sort last to prefer the most complete reading.
    """
    is_hot = is_hot_device(readings)
    deduped = _deduplicate_by_window(readings.filter(~is_hot)).unionByName(
        _deduplicate_by_aggregation(readings.filter(is_hot))
    )
    return deduped.selectExpr(
        "device_id",
        "lpad(epoch_s, 10, '0') AS time",
        "temperature",
        "location",
        "copies",
        "variants",
    )


def _deduplicate_by_window(readings: DataFrame) -> DataFrame:
    """Deduplicate in one shuffle, partitioning by device and hour because similar rows compress well.

    The row to keep sorts last, so its row number equals ``copies`` and its dense rank equals ``variants``.
    """
    key_window = Window.partitionBy("epoch_s", "device_id", "bucket_s")
    rank_window = key_window.orderBy(
        F.desc_nulls_first("location"), F.desc_nulls_first("temperature")
    )
    ranked = split_by_time(readings).select(
        "device_id",
        "epoch_s",
        "temperature",
        "location",
        F.row_number().over(rank_window).cast("long").alias("copies"),
        F.dense_rank().over(rank_window).cast("long").alias("variants"),
        F.lead("epoch_s").over(rank_window).isNull().alias("is_kept"),
    )
    return ranked.filter("is_kept").drop("is_kept")


def _deduplicate_by_aggregation(readings: DataFrame) -> DataFrame:
    """Deduplicate skewed data in two shuffles, neither of which sends all rows of a hot key to one task."""
    variants = readings.groupBy(
        "epoch_s", "device_id", "temperature", "location"
    ).count()
    deduped = variants.groupBy("epoch_s", "device_id").agg(
        F.expr(
            "min(struct(isnull(location), location, isnull(temperature), temperature)) AS kept"
        ),
        F.sum("count").alias("copies"),
        F.count("*").alias("variants"),
    )
    return deduped.select(
        "device_id",
        "epoch_s",
        "kept.temperature",
        "kept.location",
        "copies",
        "variants",
    )
