"""Exploratory queries on the device log: device activity, summary statistics, and downsampled data for charts."""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermotrail.catalog import query
from thermotrail.functions.clock import DAY, HOUR, to_epoch_seconds, floor_to
from thermotrail.operators.pieces import split_by_time, with_neighbours
from thermotrail.operators.quantiles import (
    QUARTILES,
    quantile_of_ranked,
    with_cumulative_counts,
)
from thermotrail.operators.ranking import first_per_group
from thermotrail.operators.readings import (
    device_readings,
    filter_to_period,
    temperature_points,
)
from thermotrail.session import spread
from thermotrail.sources.tables import DEVICE_LOG


def list_devices(readings: DataFrame) -> DataFrame:
    """Return each device's reading count, first and last timestamp, active days and most common reporting interval."""
    counts_per_second = readings.groupBy("device_id", "epoch_s").count()
    lagged = with_neighbours(split_by_time(counts_per_second), ["epoch_s"], ["epoch_s"])
    intervals = lagged.groupBy(
        "device_id", F.expr("epoch_s - prev_epoch_s AS interval_s")
    ).agg(
        F.count("*").alias("occurrences"),
        F.sum("count").alias("readings"),
        F.min("epoch_s").alias("first_s"),
        F.max("epoch_s").alias("last_s"),
        F.expr(
            f"count_if(NOT epoch_s div {DAY} <=> prev_epoch_s div {DAY}) AS days_opened"
        ),
    )
    most_common = (
        "min(struct(-occurrences, interval_s)) FILTER (WHERE interval_s IS NOT NULL)"
    )
    return intervals.groupBy("device_id").agg(
        F.sum("readings").alias("readings"),
        F.timestamp_seconds(F.min("first_s")).alias("first_seen"),
        F.timestamp_seconds(F.max("last_s")).alias("last_seen"),
        F.sum("days_opened").alias("active_days"),
        F.expr(most_common)["interval_s"].alias("usual_interval_s"),
    )


@query
def device_roster(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the distinct devices with their reporting period and frequency."""
    return list_devices(device_readings(DEVICE_LOG.load(spark, data_dir)))


def describe_temperatures(readings: DataFrame) -> DataFrame:
    """Compute each device's temperature count, mean, sample standard deviation, min, max and exact quartiles.

    Temperatures are integers, so each device's rows reduce to a small histogram before the shuffle.
    """
    by_value = readings.groupBy("device_id", F.expr("double(temperature) AS value"))
    ranked = with_cumulative_counts(
        by_value.agg(F.count("temperature").alias("count")), ["device_id"], "value"
    )
    total = F.sum(F.expr("value * count")).over(Window.partitionBy("device_id"))
    return (
        ranked.withColumn("mean", F.try_divide(total, "size"))
        .groupBy("device_id")
        .agg(
            F.sum("count").alias("count"),
            F.max("mean").alias("mean"),
            F.expr(
                "sqrt(try_divide(sum(count * pow(value - mean, 2)), sum(count) - 1)) AS std"
            ),
            F.min("value").alias("min"),
            *(
                quantile_of_ranked("value", fraction).alias(name)
                for name, fraction in QUARTILES.items()
            ),
            F.max("value").alias("max"),
        )
    )


@query
def temperature_describe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary statistics of each device's temperatures."""
    return describe_temperatures(device_readings(DEVICE_LOG.load(spark, data_dir)))


def get_latest_second(readings: DataFrame) -> int:
    """Return the latest ``epoch_s``, or 0 if empty. Widens a pushed-down lookback filter until a reading matches."""
    now_s = to_epoch_seconds(datetime.now(UTC))
    for start_s in (now_s - HOUR, now_s - 7 * DAY, None):
        if (
            latest_s := filter_to_period(readings, start_s)
            .agg(F.max("epoch_s"))
            .first()[0]
        ) is not None:
            return latest_s
    return 0


def recent_temperatures(
    readings: DataFrame, span_s: int = 300, as_of: datetime | None = None
) -> DataFrame:
    """Return each device's mean temperature per second for the ``span_s`` seconds up to and including ``as_of``.

    ``as_of`` defaults to the latest reading's time rather than the wall clock, so a stale log still returns data.
    """
    as_of_s = to_epoch_seconds(as_of) if as_of else get_latest_second(readings)
    recent = filter_to_period(readings, as_of_s + 1 - span_s, as_of_s + 1).filter(
        "temperature IS NOT NULL"
    )
    by_second = recent.groupBy(
        F.timestamp_seconds("epoch_s").alias("time"), "device_id"
    )
    return by_second.agg(F.avg("temperature").alias("temperature"))


@query
def recent_temperature(
    spark: SparkSession,
    data_dir: str,
    *,
    span_s: int = 300,
    as_of: datetime | None = None,
) -> DataFrame:
    """Return each device's temperatures for the live chart, over the last five minutes by default."""
    return recent_temperatures(
        device_readings(DEVICE_LOG.load(spark, data_dir)), span_s, as_of
    )


def downsample_for_chart(readings: DataFrame, num_slices: int = 100) -> DataFrame:
    """Split each device's history into equal time slices and keep the first, last, min and max point of each.

    This is M4 aggregation: at one slice per pixel, the chart looks like that of the full series (Jugel et al., 2014).
    """
    hour_s = floor_to("epoch_s", HOUR).alias("hour_s")
    device_window = Window.partitionBy("device_id")
    # Replicate each device's time range per hour, so the join does not shuffle all its points to one task.
    time_ranges = (
        readings.filter("temperature IS NOT NULL")
        .groupBy("device_id", hour_s)
        .agg(F.min("epoch_s").alias("first_s"), F.max("epoch_s").alias("last_s"))
        .withColumns(
            {
                "first_s": F.min("first_s").over(device_window),
                "last_s": F.max("last_s").over(device_window),
            }
        )
    )
    slice_number = F.expr(
        f"int({num_slices} * (epoch_s - first_s) div (last_s - first_s + 1)) AS slice"
    )
    candidates = [
        F.expr(f"min(struct({sort_key} AS rank, epoch_s, temperature))").dropFields(
            "rank"
        )
        for sort_key in ("epoch_s", "-epoch_s", "temperature", "-bigint(temperature)")
    ]
    return (
        spread(temperature_points(readings).select("*", hour_s), "device_id", "hour_s")
        .join(time_ranges, ["device_id", "hour_s"])
        .groupBy("device_id", slice_number)
        .agg(F.array_distinct(F.array(*candidates)).alias("kept"))
        .select("device_id", "slice", F.inline("kept"))
        .selectExpr(
            "device_id", "timestamp_seconds(epoch_s) AS time", "slice", "temperature"
        )
    )


@query
def chart_downsample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each device's full temperature history to at most 400 points, preserving peaks."""
    return downsample_for_chart(device_readings(DEVICE_LOG.load(spark, data_dir)))


def sample_points(points: DataFrame, size: int = 100, seed: int = 0) -> DataFrame:
    """Sample ``size`` points per device without replacement, and add the device's ``population`` size.

    Selects the points with the smallest hashes, so the sample is independent of input order and partitioning.
    """
    row_hash = F.xxhash64(F.lit(seed), "device_id", "epoch_s")
    sampled = first_per_group(
        points.withColumn("ticket", row_hash),
        ["device_id"],
        ["ticket", "epoch_s"],
        size,
    )
    population_sizes = points.groupBy("device_id").agg(
        F.count("temperature").alias("population")
    )
    return sampled.join(population_sizes, "device_id").selectExpr(
        "device_id", "timestamp_seconds(epoch_s) AS time", "temperature", "population"
    )


@query
def sample_per_device(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 100 temperatures per device for notebook exploration."""
    return sample_points(
        temperature_points(device_readings(DEVICE_LOG.load(spark, data_dir)))
    )
