"""Device log retention: delete old readings once they have been aggregated into the hourly table.

Atomic deletes require a versioned table, which `import_log` creates from a plain log.
All batch jobs read and append to a versioned log the same way as a plain directory.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermotrail.catalog import query
from thermotrail.functions.clock import HOUR, to_epoch_seconds
from thermotrail.jobs.targets import REJECTED, HourlyTable
from thermotrail.operators.ranking import first_per_group
from thermotrail.operators.readings import (
    device_readings,
    filter_to_period,
    is_device_reading,
)
from thermotrail.operators.trajectory import prune_to_latest_minutes
from thermotrail.plans.hourly import roll_up_period
from thermotrail.sources.scratch import scratch_folder
from thermotrail.sources.tables import DEVICE_LOG, EXPIRED_BEFORE_KEY, INCOMING
from thermotrail.sources.versioned import VersionedTable, day_partition


def import_log(spark: SparkSession, source: str, log: str) -> None:
    """Copy a plain device log into a new versioned table that supports retention."""
    table = VersionedTable(spark, log, DEVICE_LOG.columns, F.lit(INCOMING))
    if table.partitions:
        raise ValueError(f"the log at {log} already has rows")
    table.append(DEVICE_LOG.read(spark, source))


def expire_readings(
    spark: SparkSession, log: str, target: str, cutoff: datetime
) -> None:
    """Upsert the hours before ``cutoff`` into the hourly table, then delete their readings from the device log.

    Each device's last reading before the cutoff is retained as the start of its next leg. Invalid rows move to the
    ``_rejected`` table under the log. The log is updated last and atomically, so an interrupted run loses no data.

    Previously expired hours are never recomputed, so late readings for them are not counted. Only newly appended
    rows and the days up to the cutoff are rewritten; `unused_folders` then lists the unreferenced files.
    """
    if to_epoch_seconds(cutoff) % HOUR or cutoff.microsecond:
        raise ValueError(f"the cutoff must be a full hour, not {cutoff}")
    table = VersionedTable(spark, log, DEVICE_LOG.columns, day_partition("epoch_s"))
    previous_cutoff_s = table.notes.get(EXPIRED_BEFORE_KEY)
    cutoff_s = max(to_epoch_seconds(cutoff), previous_cutoff_s or 0)
    if cutoff_s != previous_cutoff_s:
        HourlyTable(spark, target).upsert_hours(
            roll_up_period(device_readings(table.read()), previous_cutoff_s, cutoff_s)
        )
    elif INCOMING not in table.partitions:
        return

    # A retry reuses the run number, so it overwrites the rejected rows written by the interrupted run.
    run_number = table.notes.get("expiries", 0) + 1
    rejected_table = VersionedTable(
        spark,
        table.folder / REJECTED,
        DEVICE_LOG.columns,
        F.lit(str(run_number)),
        "expiry",
    )
    rejected_table.replace_partitions(
        table.read([INCOMING]).filter(~is_device_reading())
    )

    last_day = datetime.fromtimestamp(cutoff_s - 1, UTC).date().isoformat()
    affected_partitions = [
        name for name in table.partitions if name == INCOMING or name <= last_day
    ]
    readings = device_readings(table.read(affected_partitions))
    latest_first = [F.desc(name) for name in ("epoch_s", "location", "temperature")]
    leg_starts = first_per_group(
        prune_to_latest_minutes(filter_to_period(readings, end_s=cutoff_s), 1),
        ["device_id"],
        latest_first,
    )
    retained = filter_to_period(readings, cutoff_s).unionByName(
        leg_starts.select(readings.columns)
    )
    table.publish(
        table.stage(retained),
        affected_partitions,
        {EXPIRED_BEFORE_KEY: cutoff_s, "expiries": run_number},
    )


@query
def raw_log_retention(
    spark: SparkSession,
    data_dir: str,
    *,
    cutoff: datetime = datetime(2024, 3, 1, tzinfo=UTC),
) -> DataFrame:
    """Expire readings before ``cutoff`` from a copy of the device log and return the remaining rows."""
    log_path = scratch_folder(spark, "log").path
    import_log(spark, DEVICE_LOG.path_in(data_dir), log_path)
    expire_readings(spark, log_path, scratch_folder(spark, "hourly").path, cutoff)
    return DEVICE_LOG.read(spark, log_path)
