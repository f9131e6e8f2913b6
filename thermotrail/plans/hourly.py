"""The hourly rollup: maximum temperature, temperature count and metres travelled per device and hour."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermotrail.catalog import query
from thermotrail.functions.clock import HOUR, floor_to, ceil_to_hour
from thermotrail.functions.sphere import great_circle_m
from thermotrail.functions.totals import count_agg, largest, sum_agg
from thermotrail.operators.buckets import fill_empty_buckets
from thermotrail.operators.readings import device_readings
from thermotrail.operators.trajectory import period_with_context, aggregate_readings
from thermotrail.sources.tables import DEVICE_LOG

DEVICE_HOUR_KEY = ["device_id", "hour"]
METRICS = ("max_temperature", "data_points", "distance")


def roll_up_reported_hours(
    readings: DataFrame, sample: DataFrame | None = None
) -> DataFrame:
    """Roll up only the hours that have readings."""
    return _as_hourly_rows(_aggregate_hours(readings, sample))


def roll_up_all_hours(
    readings: DataFrame, sample: DataFrame | None = None
) -> DataFrame:
    """Roll up every hour from a device's first reading to its last. Empty hours get a count and distance of 0."""
    return _as_hourly_rows(
        fill_empty_buckets(_aggregate_hours(readings, sample), HOUR, {"data_points": 0})
    )


def roll_up_period(
    readings: DataFrame,
    start_s: int | None,
    end_s: int | None = None,
    preceding: DataFrame | None = None,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Return the `roll_up_all_hours` rows that start in a period, without sorting or parsing readings outside it.

    ``preceding`` optionally supplies each device's last reading before the period's first full hour. ``sample``
    optionally supplies the sample that `split_evenly` would otherwise compute.
    """
    start_s, end_s = (
        None if bound is None else ceil_to_hour(bound) for bound in (start_s, end_s)
    )
    hourly = roll_up_all_hours(
        period_with_context(readings, start_s, end_s, preceding), sample
    )
    if start_s is not None:
        hourly = hourly.filter(F.unix_seconds("hour") >= start_s)
    return hourly if end_s is None else hourly.filter(F.unix_seconds("hour") < end_s)


def hours_around_changes(hours: DataFrame) -> DataFrame:
    """Filter reported hours to those needed to incrementally update the rollup with new readings.

    ``hours`` has ``device_id``, ``hour``, ``has_new`` and ``ends_with_new``. An hour is ``affected`` if it has
    a new reading, or if the previous reported hour ends with one, which changes the start of its first leg. The hour
    preceding one with new readings is kept even if unaffected, because the next hour's first leg starts in it.
    """
    device_window = Window.partitionBy("device_id").orderBy("hour")
    flagged = hours.withColumns(
        {
            "affected": F.col("has_new")
            | F.lag("ends_with_new", default=False).over(device_window),
            "precedes_new": F.lead("has_new", default=False).over(device_window),
        }
    )
    return flagged.filter("affected OR precedes_new").drop(
        "precedes_new", "has_new", "ends_with_new"
    )


def recompute_hours(
    readings: DataFrame, required_hours: DataFrame, sample: DataFrame | None = None
) -> DataFrame:
    """Roll up the affected hours from `hours_around_changes`, preserving any extra columns of ``required_hours``.

    Without a ``sample`` of the required readings, `split_evenly` repeats the scan and join to compute one.
    """
    with_hour = readings.withColumn(
        "hour", F.timestamp_seconds(floor_to("epoch_s", HOUR))
    )
    rolled_up = roll_up_reported_hours(
        with_hour.join(required_hours, DEVICE_HOUR_KEY, "left_semi"), sample
    )
    return rolled_up.join(
        required_hours.filter("affected").drop("affected"), DEVICE_HOUR_KEY
    )


def _aggregate_hours(readings: DataFrame, sample: DataFrame | None = None) -> DataFrame:
    reading_aggs = {
        "max_temperature": largest("temperature"),
        "data_points": count_agg("temperature"),
    }
    return aggregate_readings(
        readings, HOUR, reading_aggs, {"distance": sum_agg(great_circle_m())}, sample
    )


def _as_hourly_rows(aggregated: DataFrame) -> DataFrame:
    return aggregated.selectExpr(
        "device_id",
        "timestamp_seconds(bucket_s) AS hour",
        "double(max_temperature) AS max_temperature",
        "data_points",
        "coalesce(distance, 0) AS distance",
    )


@query
def hourly_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the maximum temperature, temperature count and metres travelled per device and hour."""
    return roll_up_all_hours(device_readings(DEVICE_LOG.load(spark, data_dir)))
