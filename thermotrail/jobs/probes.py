"""Jobs that load the probe rollup, either in full or by catching up on missed intervals."""

import logging
from collections.abc import Sequence
from datetime import UTC, datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermotrail.catalog import query
from thermotrail.functions.clock import HOUR, TEN_MINUTES
from thermotrail.jobs.targets import LogMemory, probe_interval_table, screened
from thermotrail.operators.periods import covering_periods
from thermotrail.operators.ranking import fill_ids
from thermotrail.operators.readings import is_probe_reading, probe_readings
from thermotrail.operators.trajectory import periods_with_context
from thermotrail.plans.probe_intervals import PROBE_INTERVAL, WIDTHS, roll_up_probes
from thermotrail.sources.scratch import materialize, scratch_folder
from thermotrail.sources.tables import PROBE_LOG, ROLLUP_RUNS
from thermotrail.sources.versioned import VersionedTable

_log = logging.getLogger(__name__)

_INTERVAL = ["width_s", "interval_end"]


def load_probes(
    spark: SparkSession, source: str, target: str, widths: Sequence[int] = WIDTHS
) -> VersionedTable:
    """Aggregate the full probe log at each interval width and quarantine rows that are not valid readings."""
    log = PROBE_LOG.read(spark, source)
    table = probe_interval_table(spark, target)
    LogMemory.forget(table)
    with screened(log, is_probe_reading(), table) as sample:
        table.upsert(
            roll_up_probes(probe_readings(log), widths, probe_readings(sample)),
            PROBE_INTERVAL,
        )
    return table


def load_probe_ten_minutes(
    spark: SparkSession, source: str, target: str
) -> VersionedTable:
    """Load the ten-minute rows of the probe rollup, leaving the hourly rows unchanged."""
    return load_probes(spark, source, target, [TEN_MINUTES])


def load_probe_hours(spark: SparkSession, source: str, target: str) -> VersionedTable:
    """Load the hourly rows of the probe rollup, leaving the ten-minute rows unchanged."""
    return load_probes(spark, source, target, [HOUR])


@query
def probe_rollup_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the probe rollup at both interval widths into a new table and return its rows."""
    return load_probes(
        spark, PROBE_LOG.path_in(data_dir), scratch_folder(spark, "probes").path
    ).read()


def due_intervals(runs: DataFrame, earliest_s: int, latest_s: int) -> DataFrame:
    """Return intervals ending in ``(earliest_s, latest_s]`` that never succeeded, with their next ``try_number``."""
    intervals_by_width = (
        runs.sparkSession.range(
            earliest_s // width + 1, latest_s // width + 1
        ).selectExpr(
            f"{width} AS width_s", f"timestamp_seconds(id * {width}) AS interval_end"
        )
        for width in WIDTHS
    )
    attempts = runs.groupBy(*_INTERVAL).agg(
        F.expr("bool_or(state = 'success') AS succeeded"),
        F.max("try_number").alias("tries"),
    )
    closed_intervals = reduce(DataFrame.unionByName, intervals_by_width).join(
        attempts, _INTERVAL, "left"
    )
    return closed_intervals.filter("succeeded IS NOT TRUE").selectExpr(
        *_INTERVAL, "coalesce(tries, 0) + 1 AS try_number"
    )


def catch_up_probes(
    spark: SparkSession, source: str, run_log: str, target: str, device_buckets: int = 1
) -> int:
    """Compute every closed interval with no successful run and record the runs. Schedule this every ten minutes.

    An interval closes once the log has a reading at or after its end. Rows are upserted before the run log is
    written, so after a failure the intervals are still due and the retry is idempotent. Returns the number of
    intervals processed; 0 means nothing was written. A new target gets ``device_buckets`` partitions per hour.
    """
    started_at = datetime.now(UTC)
    table = probe_interval_table(spark, target, device_buckets)
    log_state = LogMemory(table, PROBE_LOG, source, probe_readings)
    runs = ROLLUP_RUNS.read_or_empty(spark, run_log)
    earliest_s, latest_s = time_range = log_state.span()
    pending = materialize(
        due_intervals(runs, earliest_s or 0, latest_s or 0), "due-intervals"
    )
    pending_count = pending.count()
    _log.info("%d probe intervals are due", pending_count)
    if not pending_count:
        return 0

    end_s = F.unix_seconds("interval_end")
    periods = covering_periods(pending, end_s - F.col("width_s"), end_s)
    readings = periods_with_context(
        log_state.readings, periods, log_state.advance(periods[0][0], time_range)
    )
    pending_keys = pending.withColumnRenamed("interval_end", "time_interval_end")
    table.upsert(
        roll_up_probes(readings).join(
            pending_keys, ["width_s", "time_interval_end"], "left_semi"
        ),
        PROBE_INTERVAL,
    )

    successful_runs = pending.withColumns(
        {
            "run_id": F.lit(None).cast("long"),
            "state": F.lit("success"),
            "started_at": F.lit(started_at),
        }
    )
    last_run_id = runs.agg(F.max("run_id")).first()[0] or 0
    ROLLUP_RUNS.append(
        fill_ids(successful_runs, "run_id", _INTERVAL, last_run_id), run_log
    )
    return pending_count


@query
def probe_rollup_catchup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catch up on missed intervals using a copy of the run log and return the rows written."""
    run_log = scratch_folder(spark, "runs").path
    target = scratch_folder(spark, "probes").path
    ROLLUP_RUNS.append(ROLLUP_RUNS.load(spark, data_dir), run_log)
    catch_up_probes(spark, PROBE_LOG.path_in(data_dir), run_log, target)
    return probe_interval_table(spark, target).read()
