"""Distance travelled by each device per reading, hour, session and day."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermotrail.catalog import query
from thermotrail.functions.clock import HOUR, floor_to, utc_date
from thermotrail.functions.ellipsoid import SHORT_LEG_KM, geodesic_km, short_geodesic_km
from thermotrail.functions.sphere import HERE, PREVIOUS, great_circle_km
from thermotrail.functions.totals import (
    count_agg,
    largest,
    merge_partials,
    min_agg,
    sum_agg,
)
from thermotrail.functions.values import format_kilometres
from thermotrail.operators.buckets import fill_empty_buckets
from thermotrail.operators.readings import (
    device_readings,
    position_fixes,
    probe_readings,
)
from thermotrail.operators.trajectory import (
    leg_count,
    aggregate_fixes,
    leg_speed,
    aggregate_readings,
    with_legs,
)
from thermotrail.sources.tables import DEVICE_LOG, PROBE_LOG


def measure_legs(readings: DataFrame) -> DataFrame:
    """Compute kilometres from the previous reading; null for a first reading or if either lacks coordinates."""
    time = F.timestamp_seconds("epoch_s").alias("time")
    return with_legs(readings).select(
        "device_id", time, great_circle_km().alias("distance")
    )


@query
def leg_distances(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each reading, return the kilometres travelled since the device's previous reading."""
    return measure_legs(device_readings(DEVICE_LOG.load(spark, data_dir)))


def label_hourly_distances(readings: DataFrame) -> DataFrame:
    """Return the formatted distance and leg count for every hour from a device's first reading to its last."""
    hourly = aggregate_readings(
        readings, HOUR, {}, {"km": sum_agg(great_circle_km()), "count": leg_count()}
    )
    return fill_empty_buckets(hourly, HOUR, {"count": 0}).select(
        "device_id",
        F.timestamp_seconds("bucket_s").alias("hour"),
        format_kilometres(F.expr("coalesce(km, 0)")).alias("distance"),
        "count",
    )


@query
def distance_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the human-readable distance and leg count per device and hour."""
    return label_hourly_distances(device_readings(DEVICE_LOG.load(spark, data_dir)))


def split_into_sessions(readings: DataFrame, max_gap_s: int = 300) -> DataFrame:
    """Sessionize readings, splitting on gaps longer than ``max_gap_s``. Legs between sessions are excluded.

    A bucket ``max_gap_s`` wide cannot span two sessions, so sessions are built from per-bucket partial aggregates.
    """
    reading_aggs = {
        "start_s": min_agg("epoch_s"),
        "end_s": largest("epoch_s"),
        "readings": count_agg("epoch_s"),
        "max_temperature": largest("temperature"),
    }
    leg_aggs = {
        "km": sum_agg(
            F.when(F.expr("epoch_s - prev_epoch_s") <= max_gap_s, great_circle_km())
        )
    }
    buckets = aggregate_readings(readings, max_gap_s, reading_aggs, leg_aggs)

    device_window = Window.partitionBy("device_id").orderBy("bucket_s")
    is_new_session = F.col("start_s") - F.lag("end_s").over(device_window) > max_gap_s
    sessionized = buckets.withColumn("after_break", is_new_session).withColumn(
        "session", F.count_if("after_break").over(device_window)
    )
    sessions = sessionized.groupBy("device_id", "session").agg(
        *merge_partials({**reading_aggs, **leg_aggs})
    )
    return sessions.selectExpr(
        "device_id",
        "timestamp_seconds(start_s) AS session_start",
        "timestamp_seconds(end_s) AS session_end",
        "readings",
        "max_temperature",
        "coalesce(km, 0) AS distance_km",
    )


@query
def reporting_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's sessions of continuous reporting, with maximum temperature and distance travelled."""
    return split_into_sessions(device_readings(DEVICE_LOG.load(spark, data_dir)))


def compute_daily_odometer(fixes: DataFrame) -> DataFrame:
    """Compute the fix count, daily and cumulative kilometres, and maximum leg speed in m/s per device and day."""
    leg_aggs = {"km": sum_agg(great_circle_km()), "top_speed": largest(leg_speed())}
    hourly = aggregate_fixes(fixes, HOUR, {"fixes": count_agg("epoch_s")}, leg_aggs)
    daily = hourly.groupBy("device_id", utc_date("bucket_s").alias("day")).agg(
        F.sum("fixes").alias("fixes"),
        F.expr("coalesce(sum(km), 0) AS day_km"),
        F.max("top_speed").alias("top_speed"),
    )
    total_km = F.sum("day_km").over(Window.partitionBy("device_id").orderBy("day"))
    return daily.select(
        "device_id", "day", "fixes", "day_km", total_km.alias("total_km"), "top_speed"
    )


@query
def device_odometer(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's daily and cumulative distance, skipping readings without a position."""
    return compute_daily_odometer(
        position_fixes(device_readings(DEVICE_LOG.load(spark, data_dir)))
    )


def compare_earth_models(readings: DataFrame) -> DataFrame:
    """Compute kilometres on the WGS 84 ellipsoid and on the sphere for each device and hour that has a leg.

    Short legs are pre-aggregated. Only the rare long legs keep their endpoints for the iterative solver.
    """
    legs = with_legs(readings).filter(
        "latitude IS NOT NULL AND prev_latitude IS NOT NULL"
    )
    legs = legs.withColumn("sphere_km", great_circle_km())
    is_long = F.col("sphere_km") > SHORT_LEG_KM
    hour = F.timestamp_seconds(floor_to("epoch_s", HOUR)).alias("hour")
    long_leg_endpoints = [
        F.when(is_long, F.col(name)).alias(name) for name in (*PREVIOUS, *HERE)
    ]
    partials = legs.groupBy("device_id", hour, *long_leg_endpoints).agg(
        F.count("*").alias("legs"),
        F.sum(F.when(~is_long, short_geodesic_km())).alias("short_km"),
        F.sum("sphere_km").alias("sphere_km"),
    )
    distances = partials.withColumn(
        "geodesic_km", F.coalesce("short_km", F.col("legs") * geodesic_km())
    )
    return distances.groupBy("device_id", "hour").agg(
        *(F.sum(name).alias(name) for name in ("legs", "geodesic_km", "sphere_km"))
    )


@query
def geodesic_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each probe's hourly WGS 84 geodesic distance and great-circle distance."""
    return compare_earth_models(probe_readings(PROBE_LOG.load(spark, data_dir)))
