"""Temperature sensor fault detection: stuck values, outliers and bias relative to nearby devices."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermotrail.catalog import query
from thermotrail.functions.clock import HOUR, floor_to
from thermotrail.functions.sphere import map_cell
from thermotrail.functions.totals import count_agg, largest
from thermotrail.operators.lookup import salted_join
from thermotrail.operators.quantiles import exact_quantiles
from thermotrail.operators.readings import (
    device_readings,
    filter_with_coordinates,
    temperature_points,
)
from thermotrail.operators.runs import find_runs
from thermotrail.sources.scratch import materialize
from thermotrail.sources.tables import DEVICE_LOG


def find_stuck_runs(
    points: DataFrame, min_duration_s: int = 600, max_gap_s: int = 300
) -> DataFrame:
    """Find runs of at least ``min_duration_s`` in which a device reports a constant temperature."""
    aggs = {"temperature": largest("temperature"), "points": count_agg("epoch_s")}
    is_unchanged = F.expr("temperature = prev_temperature")
    runs = find_runs(
        points, is_unchanged, aggs, max_gap_s=max_gap_s, min_duration_s=min_duration_s
    )
    return runs.selectExpr(
        "device_id",
        "timestamp_seconds(start_s) AS run_start",
        "timestamp_seconds(end_s) AS run_end",
        *aggs
    )


@query
def stuck_sensors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods of ten minutes or more in which a device's temperature is constant."""
    return find_stuck_runs(
        temperature_points(device_readings(DEVICE_LOG.load(spark, data_dir)))
    )


def find_outliers(
    points: DataFrame, max_score: float = 5, min_points: int = 10
) -> DataFrame:
    """Find points more than ``max_score`` median absolute deviations (MAD) from their device's hourly median.

    The MAD is clamped to at least one degree, so a stable sensor is not flagged for every small change.
    """
    window = Window.partitionBy("device_id", "hour_s")
    with_median = points.withColumn("hour_s", floor_to("epoch_s", HOUR)).withColumns(
        {
            "median": F.median("temperature").over(window),
            "points": F.count("*").over(window),
        }
    )
    deviation = F.expr("abs(temperature - median)")
    with_mad = with_median.filter(F.col("points") >= min_points).withColumn(
        "mad", F.median(deviation).over(window)
    )
    scored = with_mad.withColumn("score", deviation / F.greatest("mad", F.lit(1.0)))
    return scored.filter(F.col("score") > max_score).selectExpr(
        "device_id",
        "timestamp_seconds(epoch_s) AS time",
        "temperature",
        "median",
        "mad",
        "score",
    )


@query
def temperature_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find temperatures far from the device's hourly median, which would distort the hourly maximum."""
    return find_outliers(
        temperature_points(device_readings(DEVICE_LOG.load(spark, data_dir)))
    )


def estimate_bias(readings: DataFrame, min_devices: int = 3) -> DataFrame:
    """Compute each device's mean offset from the median of the devices in the same hour and one-degree cell."""
    keys = ["hour_s", "cell_y", "cell_x"]
    valid_df = filter_with_coordinates(readings.filter("temperature IS NOT NULL"))
    grouped = valid_df.withColumns(
        {"hour_s": floor_to("epoch_s", HOUR), **map_cell(1)}
    ).groupBy(*keys, "device_id")
    means = materialize(grouped.agg(F.avg("temperature").alias("mean")), "visits")
    medians = exact_quantiles(means, keys, "mean", {"median": 0.5}, bin_width=1 / 64)
    joined = salted_join(
        means,
        medians.filter(F.col("size") >= min_devices),
        keys,
        spread_by="device_id",
        how="inner",
    )
    return joined.groupBy("device_id").agg(
        F.count("*").alias("comparisons"),
        F.expr("round(avg(mean - median), 9) AS bias"),
    )


@query
def peer_temperature_bias(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sensor's calibration offset from nearby devices."""
    return estimate_bias(device_readings(DEVICE_LOG.load(spark, data_dir)))
