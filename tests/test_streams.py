"""Tests for streaming jobs across incremental batches, restarts and batch replays."""

from functools import partial
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    BASE_EPOCH_S,
    timestamp_at,
    log_row,
    probe_row,
    collect_rows,
    uplink_row,
    write_file,
)
from thermotrail.sources.tables import DEVICE_LOG, PROBE_LOG, UPLINKS, Table
from thermotrail.sources.versioned import Snapshot, read_table
from thermotrail.streaming import devices, messages, probes, tracking

STREAMS = {
    "stream_ingest": (DEVICE_LOG, devices.land_readings, devices.landed_readings),
    "stream_hourly_upsert": (DEVICE_LOG, devices.keep_hours_current, read_table),
    "stream_sliding_temperature": (
        DEVICE_LOG,
        devices.keep_sliding_windows,
        read_table,
    ),
    "stream_probe_windows": (
        PROBE_LOG,
        probes.keep_probe_windows,
        probes.probe_windows,
    ),
    "stream_resume": (PROBE_LOG, probes.update_daily_totals, probes.daily_totals),
    "stream_dedupe": (UPLINKS, messages.drop_resends, messages.distinct_readings),
    "stream_late_routing": (UPLINKS, messages.route_uplinks, read_table),
    "stream_latest_position": (UPLINKS, tracking.track_positions, read_table),
    "stream_legs": (UPLINKS, tracking.track_legs, read_table),
    "stream_silence_alerts": (
        UPLINKS,
        tracking.watch_for_silence,
        tracking.silence_alerts,
    ),
}


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "target")


@pytest.fixture
def deliver(spark, tmp_path, target):
    input_dir = tmp_path / "inbox"

    def write_and_run(job, table, rows):
        if rows:
            write_file(
                input_dir / f"{len(list(input_dir.glob('*')))}.parquet", table, rows
            )
        return job(spark, str(input_dir), target)

    return write_and_run


def test_ingest_partitions_by_day_and_quarantines_invalid_rows(spark, deliver, target):
    deliver(
        devices.land_readings,
        DEVICE_LOG,
        [log_row("a", 86_399), log_row("a", 86_400), ("a", 1, None, "soon")],
    )
    assert sorted(path.name for path in Path(target).glob("readings/day=*")) == [
        "day=2024-02-26",
        "day=2024-02-27",
    ]
    assert spark.read.parquet(f"{target}/rejected").collect() == [
        ("a", 1, None, "soon")
    ]


@pytest.mark.parametrize(
    "name",
    [
        "stream_hourly_upsert",
        "stream_sliding_temperature",
        "stream_probe_windows",
        "stream_latest_position",
    ],
)
def test_late_row_rewrites_one_small_partition_per_affected_hour(
    spark, deliver, target, name
):
    table, job, _ = STREAMS[name]
    make_row = {"devices": log_row, "probe_readings": probe_row}.get(
        table.name,
        lambda device_id, offset_s: uplink_row(offset_s, device_id, offset_s, offset_s),
    )
    deliver(
        partial(job, device_buckets=4),
        table,
        [make_row(f"d{n}", hour * 3600) for n in range(40) for hour in range(3)],
    )
    folders_before = set(Snapshot(spark, target).folders)
    deliver(job, table, [make_row("d0", 3601)])
    snapshot = Snapshot(spark, target)
    replaced = folders_before - set(snapshot.folders)
    written = set(snapshot.folders) - folders_before
    # In the hourly table, a late reading also changes where the next hour's first leg starts.
    assert (
        len(replaced) == len(written) == (2 if job is devices.keep_hours_current else 1)
    )
    row_limit = snapshot.read().count() / (2 if table is UPLINKS else 6)
    assert all(
        spark.read.parquet(snapshot.folder / name).count() < row_limit
        for name in written
    )


def test_ingest_accepts_integer_timestamps(spark, deliver, target):
    numeric_log = Table("devices", {**DEVICE_LOG.columns, "time": "bigint"})
    deliver(
        devices.land_readings,
        numeric_log,
        [("a", 1, None, BASE_EPOCH_S), ("a", 2, None, BASE_EPOCH_S * 1000)],
    )
    assert collect_rows(
        devices.landed_readings(spark, target).select("ts", "temperature")
    ) == [(timestamp_at(0), 1)]


def test_each_run_reads_only_new_rows(spark, deliver, target):
    run = partial(deliver, probes.update_daily_totals, PROBE_LOG)
    assert run([probe_row("p", 0, temperature=1.0), probe_row(None, 1)]) == 2
    assert run([probe_row("p", 5, temperature=4.0)]) == 1
    assert run([]) == 0
    assert probes.daily_totals(spark, target).select(
        "readings", "avg_temperature"
    ).collect() == [(2, 2.5)]


def test_deduplication_state_expires_after_configured_ttl(spark, deliver, target):
    run = partial(deliver, partial(messages.drop_resends, remember_s=60), UPLINKS)
    run([uplink_row(1, "a", 10, 0)])
    run([uplink_row(2, "a", 30, 0, (-0.0, 0.0)), uplink_row(3, "b", 1000, 999)])
    run([uplink_row(4, "a", 1001, 0)])
    assert sorted(
        row.device_id for row in messages.distinct_readings(spark, target).collect()
    ) == ["a", "a", "b"]


def test_late_uplink_is_linked_in_order_and_old_legs_are_finalized(
    spark, deliver, target
):
    run = partial(deliver, tracking.track_legs, UPLINKS)

    def get_previous_ids(partitions=None):
        return dict(
            Snapshot(spark, target)
            .read(partitions)
            .select("uplink_id", "previous_id")
            .collect()
        )

    run([uplink_row(1, "a", 0, 0), uplink_row(2, "a", 100, 100)])
    assert get_previous_ids() == {1: None, 2: 1}
    assert (
        run(
            [
                uplink_row(3, "a", 650, 50),
                uplink_row(4, "a", 651, 50),
                uplink_row(5, None, 5000, 5000),
            ]
        )
        == 2
    )
    assert get_previous_ids([tracking.OPEN]) == {2: 3}
    run([uplink_row(6, "a", 9000, 9000)])
    assert get_previous_ids() == {1: None, 3: 1, 2: 3, 6: 2}


def test_silence_alert_opens_on_timeout_and_closes_on_next_uplink(
    spark, deliver, target
):
    def run_and_collect_alerts(*uplinks):
        deliver(tracking.watch_for_silence, UPLINKS, uplinks)
        return collect_rows(tracking.silence_alerts(spark, target))

    assert (
        run_and_collect_alerts(
            uplink_row(1, "a", 0, None), uplink_row(2, None, 300, None)
        )
        == []
    )
    assert run_and_collect_alerts(uplink_row(3, None, 300.5, None)) == [
        ("a", timestamp_at(0), None)
    ]
    assert run_and_collect_alerts(uplink_row(4, "a", 400, None)) == [
        ("a", timestamp_at(0), timestamp_at(400))
    ]
    with pytest.raises(StreamingQueryException, match="in order of received_at"):
        run_and_collect_alerts(uplink_row(5, "a", 200, None))
