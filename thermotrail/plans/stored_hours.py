"""Reports on the stored hourly table, and its reconciliation against the raw log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermotrail.catalog import query
from thermotrail.functions.clock import HOUR, MICROS, floor_to, utc_date
from thermotrail.functions.values import finite_or_null, is_finite
from thermotrail.operators.ranking import first_per_group
from thermotrail.operators.readings import device_readings, filter_to_period
from thermotrail.plans.hourly import DEVICE_HOUR_KEY, METRICS, roll_up_reported_hours
from thermotrail.sources.tables import DEVICE_LOG, STORED_HOURS


def deduplicate_hours(stored: DataFrame) -> DataFrame:
    """Return the latest row for each device and hour, along with its number of ``versions``.

    Reruns used to insert duplicate hours, so the row with the highest id is kept. Rows with a null hour are dropped.
    """
    versions = (
        F.coalesce("versions", F.lit(1)) if "versions" in stored.columns else F.lit(1)
    )
    grouped = stored.filter("hour IS NOT NULL").groupBy(*DEVICE_HOUR_KEY)
    latest = grouped.agg(
        F.max(F.struct("id", *METRICS)).alias("newest"),
        F.sum(versions).alias("versions"),
    )
    return latest.select(
        "newest.id",
        *DEVICE_HOUR_KEY,
        *(f"newest.{name}" for name in METRICS),
        "versions",
    )


def get_high_water_mark(stored: DataFrame) -> int | None:
    """Return the latest stored hour in epoch seconds, which is where incremental loading resumes."""
    return stored.agg(F.ceil(F.unix_micros(F.max("hour")) / MICROS)).first()[0]


def loading_progress(readings: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each device's last stored hour and how many readings the next incremental load will read or skip.

    The load resumes from one high-water ``mark`` for all devices, so it never processes the ``skipped``
    readings between a device's own last hour and that mark.
    """
    hour_us = F.unix_micros("hour")
    high_water_mark_us, has_unaligned_hours = stored.agg(
        F.max(hour_us), F.bool_or(hour_us % (HOUR * MICROS) != 0)
    ).first()
    high_water_mark = F.timestamp_micros(F.lit(high_water_mark_us).cast("long"))

    # All boundaries are stored hours, so readings can be pre-aggregated by hour before the join.
    bucket_start = F.timestamp_seconds(
        floor_to("epoch_s", 1 if has_unaligned_hours else HOUR)
    ).alias("counted_from")
    counts = readings.groupBy("device_id", bucket_start).count()
    last_stored_hours = stored.groupBy("device_id").agg(
        F.max("hour").alias("stored_until")
    )

    is_pending = high_water_mark.isNull() | (F.col("counted_from") >= high_water_mark)
    is_unstored = F.expr(
        "stored_until IS NULL OR counted_from >= stored_until + INTERVAL 1 HOUR"
    )
    return (
        counts.join(last_stored_hours, "device_id", "full")
        .groupBy("device_id", "stored_until")
        .agg(
            high_water_mark.alias("mark"),
            F.coalesce(F.sum(F.when(is_pending, F.col("count"))), F.lit(0)).alias(
                "pending"
            ),
            F.coalesce(
                F.sum(F.when(~is_pending & is_unstored, F.col("count"))), F.lit(0)
            ).alias("skipped"),
        )
    )


@query
def high_water_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each device's load progress and how many readings the next incremental load will read or skip."""
    return loading_progress(
        device_readings(DEVICE_LOG.load(spark, data_dir)),
        STORED_HOURS.load(spark, data_dir),
    )


def readings_from_high_water_mark(readings: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the readings at or after the latest stored hour, or all readings if there is none."""
    return filter_to_period(readings, start_s=get_high_water_mark(stored))


@query
def pending_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw device log rows that the next incremental load will roll up."""
    readings = device_readings(DEVICE_LOG.load(spark, data_dir))
    return readings_from_high_water_mark(
        readings, STORED_HOURS.load(spark, data_dir)
    ).select(*DEVICE_LOG.columns)


def reconcile(
    readings: DataFrame, stored: DataFrame, tolerance_m: float = 1.0
) -> DataFrame:
    """Return device-hours flagged ``missing``, ``duplicated`` or ``differs``, with metrics recomputed from the log.

    Only the range both sides should cover is checked: the log's first hour through the last stored hour.
    """
    last_stored_s = stored.agg(F.unix_seconds(F.max("hour"))).first()[0]
    in_range = filter_to_period(
        readings,
        end_s=0 if last_stored_s is None else (last_stored_s // HOUR + 1) * HOUR,
    )
    first_hour = readings.agg(
        F.timestamp_seconds(floor_to(F.min("epoch_s"), HOUR))
    ).scalar()
    stored_metrics = (
        stored.filter(F.col("hour") >= first_hour)
        .groupBy(*DEVICE_HOUR_KEY)
        .agg(
            F.count("*").alias("stored_rows"),
            *(F.max(name).alias(f"stored_{name}") for name in METRICS),
        )
    )
    joined = roll_up_reported_hours(in_range).join(
        stored_metrics, DEVICE_HOUR_KEY, "full"
    )
    metrics_match = F.expr(
        f"""max_temperature <=> stored_max_temperature AND data_points <=> stored_data_points
                        AND abs(distance - stored_distance) <= {tolerance_m}"""
    )
    problem = (
        F.when(F.col("stored_rows") == 0, "missing")
        .when(F.col("stored_rows") > 1, "duplicated")
        .when(~F.coalesce(metrics_match, F.lit(False)), "differs")
    )
    return (
        joined.fillna(0, ["stored_rows", "data_points", "distance"])
        .select(*DEVICE_HOUR_KEY, problem.alias("problem"), "stored_rows", *METRICS)
        .filter("problem IS NOT NULL")
    )


@query
def rollup_reconcile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report discrepancies between the stored hourly table and the raw log."""
    return reconcile(
        device_readings(DEVICE_LOG.load(spark, data_dir)),
        STORED_HOURS.load(spark, data_dir),
    )


def calendar_totals(hourly: DataFrame) -> DataFrame:
    """Compute daily and monthly aggregates, per device and fleet-wide, in one pass over the hourly rows."""
    daily = hourly.groupBy(
        "device_id", utc_date(F.unix_seconds("hour")).alias("day")
    ).agg(
        F.count("*").alias("device_hours"),
        F.max(finite_or_null("max_temperature")).alias("max_temperature"),
        F.sum("data_points").alias("data_points"),
        F.sum(finite_or_null("distance")).alias("distance"),
    )
    rollup_levels = daily.withColumnRenamed("device_id", "member").selectExpr(
        "*",
        """stack(4, 'device_day', member, day, 'device_month', member, trunc(day, 'month'),
                    'fleet_day', NULL, day, 'fleet_month', NULL, trunc(day, 'month'))
           AS (level, device_id, period_start)""",
    )
    return rollup_levels.groupBy("level", "device_id", "period_start").agg(
        F.count_distinct("member").alias("devices"),
        F.sum("device_hours").alias("device_hours"),
        F.max("max_temperature").alias("max_temperature"),
        F.expr("coalesce(sum(data_points), 0) AS data_points"),
        F.expr("coalesce(sum(distance), 0) AS distance"),
    )


@query
def calendar_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the stored hours to days and months, per device and fleet-wide."""
    return calendar_totals(deduplicate_hours(STORED_HOURS.load(spark, data_dir)))


def rank_devices_by_distance(hourly: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's ``top_n`` devices by distance in metres, with their share of the fleet total."""
    moving = hourly.filter(is_finite("distance") & (F.col("distance") > 0))
    grouped = moving.groupBy(utc_date(F.unix_seconds("hour")).alias("day"), "device_id")
    device_totals = grouped.agg(F.sum("distance").alias("distance"))
    fleet_totals = device_totals.groupBy("day").agg(
        F.sum("distance").alias("fleet_distance")
    )
    top_devices = first_per_group(
        device_totals, ["day"], [F.desc("distance"), "device_id"], top_n
    )
    return top_devices.join(fleet_totals, "day").selectExpr(
        "day", "place", "device_id", "distance", "distance / fleet_distance AS share"
    )


@query
def top_movers_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten devices that travelled farthest on each day."""
    return rank_devices_by_distance(
        deduplicate_hours(STORED_HOURS.load(spark, data_dir))
    )
