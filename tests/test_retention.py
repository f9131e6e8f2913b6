"""Tests that expiring readings never changes the hourly aggregates."""

import pytest

from tests.support import (
    assert_same_rows,
    frame,
    timestamp_at,
    log_row,
    stopped_at,
    write_file,
)
from thermotrail.jobs import retention
from thermotrail.jobs.hourly import backfill_hourly, load_hourly, refresh_hourly
from thermotrail.jobs.retention import expire_readings, import_log
from thermotrail.operators.readings import device_readings
from thermotrail.plans.hourly import roll_up_all_hours
from thermotrail.sources.tables import DEVICE_LOG
from thermotrail.sources.versioned import read_table


def test_expiry_preserves_rollup_across_failures_reruns_and_later_cutoffs(
    spark, tmp_path
):
    log = str(tmp_path / "log")
    target = str(tmp_path / "hourly")
    track_rows = [log_row("a", 1500 * step, step, (0, step)) for step in range(12)]
    other_rows = [
        log_row("b", 10),
        log_row("b", 20, 1, None),
        log_row("b", 20, 1, None),
    ]
    bad_rows = [("a", 1, None, "soon")]
    import_log(
        spark,
        write_file(
            tmp_path / "plain.parquet",
            DEVICE_LOG,
            track_rows[:6] + other_rows + bad_rows,
        ),
        log,
    )
    with stopped_at(retention, "first_per_group"):
        expire_readings(spark, log, target, timestamp_at(3600))
    assert DEVICE_LOG.read(spark, log).count() == 10

    expire_readings(spark, log, target, timestamp_at(3600))
    paths_before_rerun = sorted(tmp_path.rglob("*"))
    expire_readings(spark, log, target, timestamp_at(3600))
    assert sorted(tmp_path.rglob("*")) == paths_before_rerun

    DEVICE_LOG.append(frame(spark, DEVICE_LOG.columns, track_rows[6:] + bad_rows), log)
    expire_readings(spark, log, target, timestamp_at(10_800))
    assert_same_rows(
        DEVICE_LOG.read(spark, log),
        frame(spark, DEVICE_LOG.columns, track_rows[7:] + other_rows[2:]),
    )
    assert read_table(spark, f"{log}/_rejected").collect() == bad_rows * 2

    expected = roll_up_all_hours(
        device_readings(frame(spark, DEVICE_LOG.columns, track_rows + other_rows))
    ).toArrow()
    assert_same_rows(
        refresh_hourly(spark, log, target, lookback_s=86_400).figures(), expected
    )
    assert_same_rows(load_hourly(spark, log, target).figures(), expected)
    with pytest.raises(ValueError, match="have expired"):
        backfill_hourly(spark, log, target, timestamp_at(0), timestamp_at(3600))


def test_cutoff_must_be_hour_aligned(spark, tmp_path):
    with pytest.raises(ValueError, match="full hour"):
        expire_readings(
            spark, str(tmp_path / "log"), str(tmp_path / "hourly"), timestamp_at(60)
        )
