"""Boundary tests for the more complex queries, with hand-computed results at and just beyond each threshold."""

import pytest

from tests.support import (
    KM_PER_DEGREE,
    timestamp_at,
    log_row,
    probe_row,
    collect_rows,
    uplink_row,
    write_tables,
)
from thermotrail.catalog import all_queries


@pytest.fixture
def result_of(spark, tmp_path):
    def run_query(name, *columns, **tables):
        return collect_rows(
            all_queries()[name](spark, write_tables(tmp_path, **tables))
            .select(*columns)
            .orderBy(*columns)
        )

    return run_query


def test_blackout_requires_10_seconds_and_majority_of_probes(result_of):
    outages = {
        "ab": range(10, 30),
        "abc": range(40, 49),
        "bcd": range(60, 70),
        "a": range(65, 66),
    }
    missing = {
        (probe, second)
        for probes, seconds in outages.items()
        for probe in probes
        for second in seconds
    }
    rows = [
        probe_row(probe, second)
        for probe in "abcd"
        for second in range(80)
        if (probe, second) not in missing
    ]
    columns = (
        "blackout_start",
        "blackout_end",
        "seconds",
        "peak_silent",
        "lost_readings",
    )
    assert result_of("shared_blackouts", *columns, probe_readings=rows) == [
        (timestamp_at(60), timestamp_at(70), 10, 4, 31)
    ]


def test_overheat_episode_starts_at_45_and_continues_above_40_with_gaps_up_to_300_seconds(
    result_of,
):
    readings = [
        (3499, 44),
        (3500, 45),
        (3800, 41),
        (3801, 45),
        (4102, 46),
        (4103, 40),
        (4104, 44),
    ]
    columns = "episode_start", "episode_end", "points", "peak_temperature", "peak_time"
    assert result_of(
        "overheat_episodes",
        *columns,
        devices=[log_row("a", *reading) for reading in readings],
    ) == [
        (timestamp_at(3500), timestamp_at(3801), 3, 45, timestamp_at(3500)),
        (timestamp_at(4102), timestamp_at(4102), 1, 46, timestamp_at(4102)),
    ]


def test_stuck_sensor_requires_600_seconds_with_gaps_up_to_300_seconds(result_of):
    offsets_by_device = {
        "stuck": (3300, 3600, 3900),
        "too short": (0, 300, 599),
        "interrupted": (0, 300, 601, 900),
    }
    rows = [
        log_row(device, offset_s)
        for device in offsets_by_device
        for offset_s in offsets_by_device[device]
    ]
    actual = result_of(
        "stuck_sensors", "device_id", "run_start", "run_end", "points", devices=rows
    )
    assert actual == [("stuck", timestamp_at(3300), timestamp_at(3900), 3)]


def test_stop_requires_120_seconds_below_2_metres_per_second(result_of):
    legs = {
        "least": (120, 239),
        "brief": (119, 0),
        "moving": (120, 241),
        "longest": (300, 0),
        "silent": (301, 0),
    }
    rows = [log_row(device, 0) for device in legs]
    rows += [
        log_row(device, offset_s, 20, (0, metres / 1000 / KM_PER_DEGREE))
        for device, (offset_s, metres) in legs.items()
    ]
    actual = result_of("device_stops", "device_id", "stop_end", "fixes", devices=rows)
    assert actual == [
        ("least", timestamp_at(120), 2),
        ("longest", timestamp_at(300), 2),
    ]


def test_rolling_window_excludes_reading_exactly_300_seconds_old(result_of):
    rows = [
        log_row("a", *reading)
        for reading in [(3400, 10), (3699, 20), (3700, 30), (3700, 40), (4000, None)]
    ]
    assert result_of(
        "rolling_temperature", "time", "data_points", "avg_temperature", devices=rows
    ) == [
        (timestamp_at(3400), 1, 10),
        (timestamp_at(3699), 2, 15),
        (timestamp_at(3700), 3, 30),
        (timestamp_at(4000), 0, None),
    ]


def test_temperature_is_forward_filled_up_to_300_seconds_across_hour_boundary(
    result_of,
):
    rows = [
        log_row("a", *reading)
        for reading in [(0, 10), (3500, 30), (3700, 50), (3700, 5)]
    ]
    actual = result_of(
        "time_weighted_temperature",
        "hour",
        "covered_s",
        "avg_temperature",
        devices=rows,
    )
    assert actual == [(timestamp_at(0), 400, 15), (timestamp_at(3600), 400, 45)]


def test_interpolates_gaps_up_to_60_seconds(result_of):
    rows = [
        probe_row("p", *sample)
        for sample in [(3570, 0.0), (3630, 120.0), (3691, 7.0), (3692, None)]
    ]
    interpolated = [
        (timestamp_at(3570 + step), 2 * step, 0 < step < 60) for step in range(61)
    ]
    actual = result_of(
        "fill_probe_gaps", "time", "height", "filled", probe_readings=rows
    )
    assert actual == [
        *interpolated,
        (timestamp_at(3691), 7, False),
        (timestamp_at(3692), None, False),
    ]


def test_pressure_level_counts_as_crossed_when_reached_within_60_seconds(result_of):
    samples = [
        (0, 0.0, 92_500),
        (60, 100.0, 85_000),
        (121, 200.0, 12_500),
        (122, 400.0, 8000),
    ]
    rows = [
        probe_row("p", offset_s, height, pressure=float(pressure))
        for offset_s, height, pressure in samples
    ]
    actual = result_of(
        "pressure_levels", "level_pa", "time", "height", probe_readings=rows
    )
    assert actual == [
        (10_000, timestamp_at(122), pytest.approx(300)),
        (85_000, timestamp_at(60), pytest.approx(100)),
    ]


def test_out_of_order_check_only_considers_strictly_earlier_arrivals(result_of):
    times = [(100, 100), (100, 90), (200, 200.5), (3600, 200.5), (3600, 200)]
    rows = [uplink_row(uplink_id, "a", *pair) for uplink_id, pair in enumerate(times)]
    assert result_of(
        "arrival_lag",
        "hour",
        "median_lag_s",
        "p95_lag_s",
        "early",
        "out_of_order",
        uplinks=rows,
    ) == [
        (timestamp_at(0), 0, pytest.approx(9), 1, 0),
        (timestamp_at(3600), 3399.75, pytest.approx(3399.975), 0, 1),
    ]


def test_snapshot_includes_positions_up_to_6_hours_old(result_of):
    rows = [
        log_row("on the hour", 3600),
        log_row("just before", 3599),
        log_row("newest", 9 * 3600),
    ]
    assert result_of(
        "hourly_position_snapshot", "device_id", "age_s", devices=rows
    ) == [
        *(("just before", hours * 3600 + 1) for hours in range(6)),
        ("newest", 0),
        *(("on the hour", hours * 3600) for hours in range(7)),
    ]


def test_reconciliation_allows_1_metre_distance_tolerance(result_of):
    stored = [
        ("near", 20.0, 1.0),
        ("far", 20.0, 1.01),
        ("cold", None, 0.0),
        ("twice", 20.0, 0.0),
        ("twice", 20.0, 0.0),
    ]
    rollups = [
        (n, device, timestamp_at(0), max_temp, 1, metres)
        for n, (device, max_temp, metres) in enumerate(stored)
    ]
    rows = [
        log_row(device, 0) for device in ("near", "far", "cold", "twice", "absent")
    ] + [log_row("pending", 3600)]
    assert result_of(
        "rollup_reconcile",
        "device_id",
        "problem",
        devices=rows,
        aggregated_data=rollups,
    ) == [
        ("absent", "missing"),
        ("cold", "differs"),
        ("far", "differs"),
        ("twice", "duplicated"),
    ]
