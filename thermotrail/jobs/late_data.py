"""Jobs that repair the hourly table when readings arrive after their hour was loaded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermotrail.catalog import query
from thermotrail.functions.clock import DAY, HOUR, LAST_EPOCH, floor_to
from thermotrail.functions.location import all_decimals
from thermotrail.jobs.raw_log import copy_log_to_scratch
from thermotrail.jobs.targets import HourlyTable
from thermotrail.operators.periods import (
    covering_periods,
    covering_hour_periods,
    filter_to_periods,
)
from thermotrail.operators.ranking import first_per_group
from thermotrail.operators.readings import (
    device_readings,
    encode_uplinks,
    is_valid_uplink,
)
from thermotrail.plans.hourly import hours_around_changes, recompute_hours
from thermotrail.sources.scratch import materialize, scratch_folder
from thermotrail.sources.tables import DEVICE_LOG, UPLINKS, expired_before

# Expanding search windows for a device's adjacent hours. Each pass covers only the hours that are still unmatched.
_SEARCH_WINDOWS_S = (HOUR, 3 * DAY, LAST_EPOCH)


def unlogged_rows(uplinks: DataFrame, log: DataFrame) -> DataFrame:
    """Return the first valid uplink per device and second in log format, excluding keys already in the log."""
    valid_uplinks = uplinks.filter(is_valid_uplink()).withColumn(
        "epoch_s", F.unix_seconds("measured_at")
    )
    deduplicated = first_per_group(
        valid_uplinks, ["epoch_s", "device_id"], ["uplink_id"]
    )
    candidates = materialize(encode_uplinks(deduplicated, all_decimals), "offered")
    join_keys = ["device_id", "time"]
    pruned_log = filter_to_periods(
        log, covering_hour_periods(candidates, F.col("time").cast("long"))
    )
    existing_keys = (
        pruned_log.select(*join_keys)
        .join(candidates, join_keys, "left_semi")
        .distinct()
    )
    return candidates.join(existing_keys, join_keys, "left_anti").select(
        *DEVICE_LOG.columns
    )


def recompute_affected_hours(existing: DataFrame, incoming: DataFrame) -> DataFrame:
    """Recompute the hours affected by incoming readings from both inputs, adding a ``new_readings`` count."""
    changed_hours = materialize(_reported_hours(incoming), "touched-hours")
    adjacent_hours = _find_adjacent_hours(existing, changed_hours).withColumn(
        "is_new", F.lit(False)
    )
    combined = adjacent_hours.unionByName(
        changed_hours.withColumn("is_new", F.lit(True))
    )
    hours = combined.groupBy(
        "device_id", F.timestamp_seconds("hour_s").alias("hour")
    ).agg(
        F.expr("sum(if(is_new, readings, 0)) AS new_readings"),
        F.bool_or("is_new").alias("has_new"),
        F.max_by("is_new", "last_s").alias("ends_with_new"),
    )
    required_hours = materialize(hours_around_changes(hours), "needed-hours")
    return recompute_hours(
        filter_to_periods(
            existing, covering_hour_periods(required_hours, F.unix_seconds("hour"))
        ).unionByName(incoming),
        required_hours,
    )


def _reported_hours(readings: DataFrame) -> DataFrame:
    grouped = readings.groupBy("device_id", floor_to("epoch_s", HOUR).alias("hour_s"))
    return grouped.agg(F.count("*").alias("readings"), F.max("epoch_s").alias("last_s"))


def _find_adjacent_hours(existing: DataFrame, changed_hours: DataFrame) -> DataFrame:
    """Return logged hours that include each changed hour and its nearest neighbour on either side, at any distance."""
    unmatched = changed_hours.selectExpr(
        "device_id AS seeker", "hour_s AS from_s", "explode(array(-1L, 1L)) AS side"
    )
    adjacent_hours = changed_hours.limit(0)
    for window_s in _SEARCH_WINDOWS_S:
        to_s = F.col("from_s") + F.col("side") * window_s
        if not (
            periods := covering_periods(
                unmatched, F.least("from_s", to_s), F.greatest("from_s", to_s) + HOUR
            )
        ):
            break
        candidates = _reported_hours(filter_to_periods(existing, periods)).join(
            unmatched, F.expr("device_id = seeker"), "left_semi"
        )
        candidates = materialize(candidates, "nearby-hours")
        is_neighbour = F.expr(
            f"device_id = seeker AND side * (hour_s - from_s) BETWEEN 1 AND {window_s}"
        )
        unmatched = unmatched.join(candidates, is_neighbour, "left_anti")
        adjacent_hours = adjacent_hours.unionByName(candidates)
    return adjacent_hours


def repair_late_data(
    spark: SparkSession, delivery: str, log: str, target: str
) -> DataFrame:
    """Merge a batch of uplinks into the device log and recompute the affected hours.

    Returns the recomputed hours. The log is written last, so after an interrupted run the readings still count
    as new and a retry completes the repair. Hours whose readings have expired are left unchanged.
    """
    existing_rows = DEVICE_LOG.read(spark, log)
    new_rows = materialize(
        unlogged_rows(UPLINKS.read(spark, delivery), existing_rows), "new-readings"
    )
    hours = materialize(
        recompute_affected_hours(
            device_readings(existing_rows), device_readings(new_rows)
        ),
        "repaired-hours",
    )
    hours = hours.filter(F.unix_seconds("hour") >= (expired_before(spark, log) or 0))
    if not new_rows.isEmpty():
        HourlyTable(spark, target).upsert_hours(hours.drop("new_readings"))
        DEVICE_LOG.append(new_rows, log)
    return hours


@query
def late_data_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the uplinks into a copy of the device log and return the recomputed hours."""
    log_path = copy_log_to_scratch(spark, data_dir)
    target = scratch_folder(spark, "hourly").path
    return repair_late_data(spark, UPLINKS.path_in(data_dir), log_path, target)
