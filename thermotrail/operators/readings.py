"""Convert raw rows into the base DataFrames used by every job.

* A *reading* is a log row with a device id and a ten-digit epoch time. Duplicates are kept.
* A *fix* is a device's position in one second: the smallest (latitude, longitude) that it reported.
* A *point* is a device's temperature in one second: the highest that it reported.
* A *sample* is a probe's measurements in one second: the largest finite value of each measure.

The last three deduplicate to one row per device per second, and no single task receives all raw rows of a
skewed second. Device ids are compared exactly: case and whitespace are significant.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermotrail.functions.clock import (
    LAST_EPOCH,
    epoch_text,
    is_epoch_number,
    is_epoch_text,
)
from thermotrail.functions.location import (
    encode_location,
    is_valid_position,
    parse_location,
    six_decimals,
)
from thermotrail.functions.values import ColumnOrName, finite_or_null
from thermotrail.operators.pieces import has_skewed_second
from thermotrail.session import spread
from thermotrail.sources.tables import PROBE_MEASURES


def is_device_reading() -> Column:
    """Check whether a device log row is a valid reading. Never null."""
    return F.isnotnull("device_id") & F.isnotnull("time") & is_epoch_text("time")


def is_probe_reading() -> Column:
    """Check whether a probe log row is a valid reading. Never null."""
    return F.isnotnull("device_id") & F.isnotnull("time") & is_epoch_number("time")


def is_valid_uplink() -> Column:
    """Check whether an uplink would produce a valid reading. Never null."""
    has_valid_time = F.isnotnull("measured_at") & is_epoch_number(
        F.unix_seconds("measured_at")
    )
    return F.isnotnull("device_id") & has_valid_time


def _has_text_times(df: DataFrame) -> bool:
    return dict(df.dtypes)["time"] == "string"


def device_readings(log: DataFrame) -> DataFrame:
    """Return the valid readings of a device log, with ``epoch_s`` added. ``time`` may be a string or an integer."""
    if not _has_text_times(log):
        log = log.withColumn("time", F.col("time").cast("string"))
    return log.filter(is_device_reading()).withColumn(
        "epoch_s", F.expr("try_cast(time AS bigint)")
    )


def probe_readings(log: DataFrame) -> DataFrame:
    """Return the valid readings of a probe log, with ``epoch_s``, ``location`` and non-finite measures set to null."""
    measures = {name: finite_or_null(name) for name in PROBE_MEASURES.values()}
    readings = log.filter(is_probe_reading()).withColumnRenamed("position", "location")
    return readings.withColumns({**measures, "epoch_s": F.col("time")})


def encode_uplinks(
    uplinks: DataFrame, formatter: Callable[[ColumnOrName], Column] = six_decimals
) -> DataFrame:
    """Convert every uplink to the device log schema."""
    return uplinks.select(
        "device_id",
        "temperature",
        encode_location(digits=formatter).alias("location"),
        epoch_text("measured_at").alias("time"),
    )


def filter_to_period(
    readings: DataFrame, start_s: int | None = None, end_s: int | None = None
) -> DataFrame:
    """Keep readings from ``start_s`` (inclusive) to ``end_s`` (exclusive).

    The bounds are also applied to the stored ``time`` column, in its native type, to enable predicate pushdown.
    """

    def to_stored_time(epoch_s: int) -> int | str:
        return (
            f"{min(max(epoch_s, 0), LAST_EPOCH):010d}"
            if _has_text_times(readings)
            else epoch_s
        )

    if start_s is not None:
        readings = readings.filter(
            (F.col("time") >= to_stored_time(start_s)) & (F.col("epoch_s") >= start_s)
        )
    if end_s is not None:
        readings = readings.filter(
            (F.col("time") <= to_stored_time(end_s - 1)) & (F.col("epoch_s") < end_s)
        )
    return readings


def with_parsed_location(df: DataFrame) -> DataFrame:
    """Add ``parsed``, the result of `parse_location`.

    A one-element ``explode`` acts as an optimization barrier. Without it, the optimizer would inline the parsing
    into every downstream filter on the result and evaluate it several times per row.
    """
    parsed = df.withColumn("parsed", parse_location("location"))
    return parsed.withColumn("parsed", F.expr("explode(array(parsed))"))


def with_coordinates(df: DataFrame) -> DataFrame:
    """Add ``latitude`` and ``longitude`` from ``location``. Both are null unless both are in the valid range."""
    is_valid = is_valid_position("parsed.latitude", "parsed.longitude")
    coordinates = {
        name: F.when(is_valid, F.col(f"parsed.{name}"))
        for name in ("latitude", "longitude")
    }
    return with_parsed_location(df).withColumns(coordinates).drop("parsed")


def filter_with_coordinates(readings: DataFrame) -> DataFrame:
    """Add ``latitude`` and ``longitude``, and drop readings without valid coordinates."""
    return with_coordinates(readings).filter("latitude IS NOT NULL")


def position_fixes(readings: DataFrame) -> DataFrame:
    """Return one fix per device per second: ``device_id``, ``epoch_s``, ``latitude``, ``longitude``."""
    by_second = filter_with_coordinates(readings).groupBy("epoch_s", "device_id")
    fixes = by_second.agg(F.expr("min(struct(latitude, longitude)) AS fix"))
    return fixes.select("device_id", "epoch_s", "fix.*")


def first_fix() -> Column:
    """Aggregate rows with coordinates to their earliest fix: ``struct<epoch_s, latitude, longitude>``."""
    return F.expr(
        "min(struct(epoch_s, latitude, longitude)) FILTER (WHERE latitude IS NOT NULL)"
    )


def last_fix() -> Column:
    """Aggregate rows with coordinates to their latest fix: ``struct<epoch_s, latitude, longitude>``."""
    latest_fix_sql = "min(struct(-epoch_s AS age, epoch_s, latitude, longitude)) FILTER (WHERE latitude IS NOT NULL)"
    return F.expr(latest_fix_sql).dropFields("age")


def temperature_points(readings: DataFrame) -> DataFrame:
    """Return one point per device per second: ``device_id``, ``epoch_s``, ``temperature``.

    Most seconds have one reading, so map-side aggregation of a large log would only buffer each input split in memory.
    The log is repartitioned first instead. If any second is skewed, rows are pre-aggregated by input split before that.
    """
    keys = ("device_id", "epoch_s")
    max_temperature = F.max("temperature").alias("temperature")
    temperatures = readings.filter("temperature IS NOT NULL").select(
        *keys, "temperature"
    )
    if has_skewed_second(temperatures):
        salted = spread(
            temperatures.withColumn("split", F.spark_partition_id()), *keys, "split"
        )
        temperatures = salted.groupBy(*keys, "split").agg(max_temperature)
    return spread(temperatures, *keys).groupBy(*keys).agg(max_temperature)


def probe_samples(readings: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one sample per probe per second: ``device_id``, ``epoch_s``, the four measures and any ``extra_aggs``."""
    measures = [F.max(name).alias(name) for name in PROBE_MEASURES.values()]
    return readings.groupBy("device_id", "epoch_s").agg(*measures, *extra_aggs)
