"""Jobs that load and maintain the hourly table.

Each job updates the table in a single atomic commit at the end. An interrupted job leaves the table unchanged
and is safe to rerun.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermotrail.catalog import query
from thermotrail.functions.clock import to_epoch_seconds, ceil_to_hour
from thermotrail.jobs.targets import HourlyTable, LogMemory, screened
from thermotrail.operators.readings import device_readings, is_device_reading
from thermotrail.plans.hourly import DEVICE_HOUR_KEY, METRICS, roll_up_period
from thermotrail.plans.stored_hours import deduplicate_hours
from thermotrail.sources.scratch import scratch_folder
from thermotrail.sources.tables import DEVICE_LOG, STORED_HOURS, expired_before
from thermotrail.sources.versioned import UNDATED, VersionedTable

NULL_HOUR_NAME = "_without_hour"


def import_hourly(
    spark: SparkSession, source: str, target: str, device_buckets: int | None = None
) -> HourlyTable:
    """Initialize an hourly table from a plain Parquet export, preserving its ids and any data quality issues."""
    table = HourlyTable(spark, target, device_buckets=device_buckets)
    if table.partitions:
        raise ValueError(f"the hourly table at {target} already has rows")
    table.append(STORED_HOURS.read(spark, source))
    return table


def _create_writable_copy(spark: SparkSession, data_dir: str) -> str:
    return import_hourly(
        spark, STORED_HOURS.path_in(data_dir), scratch_folder(spark, "hourly").path
    ).folder.path


def load_hourly(
    spark: SparkSession, source: str, target: str, device_buckets: int | None = None
) -> HourlyTable:
    """Aggregate the full device log into the hourly table and quarantine rows that are not valid readings.

    With ``device_buckets``, a new table is partitioned by hour instead of day, so refreshes rewrite less data. Hours
    whose readings have expired from the log are left unchanged.
    """
    log = DEVICE_LOG.read(spark, source)
    table = HourlyTable(spark, target, device_buckets=device_buckets)
    LogMemory.forget(table)
    with screened(log, is_device_reading(), table) as sample:
        start_s = expired_before(spark, source)
        table.upsert_hours(
            roll_up_period(
                device_readings(log), start_s, sample=device_readings(sample)
            )
        )
    return table


@query
def hourly_rollup_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the hourly rollup into a new table and return its rows."""
    return load_hourly(
        spark, DEVICE_LOG.path_in(data_dir), scratch_folder(spark, "hourly").path
    ).figures()


def refresh_hourly(
    spark: SparkSession, source: str, target: str, lookback_s: int = 0
) -> HourlyTable:
    """Incrementally refresh the hourly table from its latest hour, which may have been incomplete.

    ``lookback_s`` moves the start back to include late-arriving readings. Earlier hours are left unchanged,
    so a device that resumes reporting after a gap gets empty rows only from that start onwards.
    """
    table = HourlyTable(spark, target)
    log_state = LogMemory(table, DEVICE_LOG, source, device_readings)
    start_s = expired_before(spark, source)
    if (watermark_s := table.mark()) is not None:
        start_s = max(ceil_to_hour(watermark_s - lookback_s), start_s or 0)
    preceding = None if start_s is None else log_state.advance(start_s)
    table.upsert_hours(roll_up_period(log_state.readings, start_s, preceding=preceding))
    return table


@query
def hourly_rollup_incremental(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally refresh a copy of the stored hourly table and return all its rows."""
    return refresh_hourly(
        spark, DEVICE_LOG.path_in(data_dir), _create_writable_copy(spark, data_dir)
    ).figures()


def backfill_hourly(
    spark: SparkSession, source: str, target: str, start: datetime, end: datetime
) -> HourlyTable:
    """Recompute the hours in ``[start, end)`` from the device log, overwriting all stored rows in that range."""
    start_s = to_epoch_seconds(start)
    end_s = to_epoch_seconds(end)
    if start_s >= end_s:
        raise ValueError(f"the range from {start} to {end} is empty")
    if (
        retention_cutoff_s := expired_before(spark, source)
    ) and start_s < retention_cutoff_s:
        raise ValueError(f"the readings of {start} have expired from the log")
    table = HourlyTable(spark, target)
    hours = roll_up_period(
        device_readings(DEVICE_LOG.read(spark, source)), start_s, end_s
    )
    LogMemory.forget(table)
    table.replace_period(hours, start_s, end_s)
    return table


@query
def hourly_rollup_backfill(
    spark: SparkSession,
    data_dir: str,
    *,
    start: datetime = datetime(2024, 2, 26, 6, tzinfo=UTC),
    end: datetime = datetime(2024, 2, 28, 6, tzinfo=UTC),
) -> DataFrame:
    """Backfill a range of hours in a copy of the stored hourly table and return all its rows."""
    target = _create_writable_copy(spark, data_dir)
    return backfill_hourly(
        spark, DEVICE_LOG.path_in(data_dir), target, start, end
    ).figures()


def compact_hourly(spark: SparkSession, target: str) -> HourlyTable:
    """Deduplicate to the latest row per device and hour, and add a deterministic key that any system can derive.

    Rows with a null hour are saved to the ``_without_hour`` table under the target before they are removed.
    """
    table = HourlyTable(spark, target, {"row_key": "string", "versions": "bigint"})
    if UNDATED in table.partitions:
        null_hour_table = VersionedTable(
            spark, table.folder / NULL_HOUR_NAME, STORED_HOURS.columns, F.lit(UNDATED)
        )
        null_hour_table.upsert(
            table.read([UNDATED]).select(*STORED_HOURS.columns), ["id"]
        )
    row_key = F.sha2(F.concat_ws("|", "device_id", F.unix_seconds("hour")), 256)
    table.replace_all(deduplicate_hours(table.read()).withColumn("row_key", row_key))
    return table


@query
def stored_rollup_compact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove duplicates caused by reruns from a copy of the stored hourly table and return the result."""
    table = compact_hourly(spark, _create_writable_copy(spark, data_dir))
    return table.read().select("row_key", "id", *DEVICE_HOUR_KEY, *METRICS, "versions")
