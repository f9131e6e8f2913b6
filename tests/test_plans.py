"""Tests for analyses: hand-computed cases, optional parameters and queries with no SQL equivalent."""

from itertools import pairwise

import numpy as np
import pytest

from tests.support import (
    KM_PER_DEGREE,
    BASE_EPOCH_S,
    as_pandas,
    assert_same_rows,
    frame,
    timestamp_at,
    log_row,
    metres_between,
    probe_row,
    collect_rows,
    select,
    unit_vector,
)
from thermotrail.operators.readings import device_readings, probe_readings
from thermotrail.plans import (
    distances,
    exploration,
    hourly,
    resampling,
    stored_hours,
    tracks,
)
from thermotrail.session import overridden
from thermotrail.sources.tables import DEVICE_LOG, PROBE_LOG, STORED_HOURS

DEGREE_M = 1000 * KM_PER_DEGREE

JOURNEY = [
    log_row("a", 0, 10, (0, 0)),
    log_row("a", 3599, 35, (0, 2)),
    log_row("a", 3600, None, (0, 3)),
    log_row("a", 10_800, 30, (1, 3)),
    log_row("b", 0, 21, (0, 0)),
    log_row("b", 1, 22, None),
    log_row("b", 2, 23, (0, 1)),
]


def make_readings(spark, rows):
    return device_readings(frame(spark, DEVICE_LOG.columns, rows))


def test_hourly_rollup_matches_hand_computed_values(spark):
    assert sorted(
        collect_rows(hourly.roll_up_all_hours(make_readings(spark, JOURNEY)))
    ) == [
        ("a", timestamp_at(0), 35, 2, pytest.approx(2 * DEGREE_M)),
        ("a", timestamp_at(3600), None, 0, pytest.approx(DEGREE_M)),
        ("a", timestamp_at(7200), None, 0, 0),
        ("a", timestamp_at(10_800), 30, 1, pytest.approx(DEGREE_M)),
        ("b", timestamp_at(0), 23, 3, 0),
    ]


@pytest.mark.parametrize(
    ("start", "end"), [(3600, None), (1, 7201), (7200, 10_800), (None, 3600)]
)
def test_period_rollup_matches_filtered_full_rollup(spark, start, end):
    readings = make_readings(spark, JOURNEY)
    period_rollup = hourly.roll_up_period(
        readings, start and BASE_EPOCH_S + start, end and BASE_EPOCH_S + end
    )
    period_filter = f"unix_seconds(hour) - {BASE_EPOCH_S} BETWEEN {start or 0} AND {(end or 10**6) - 1}"
    assert_same_rows(
        period_rollup, hourly.roll_up_all_hours(readings).where(period_filter)
    )


@pytest.mark.parametrize(
    ("function", "order"),
    [
        (resampling.resample_minutely, ["device_id", "time"]),
    ],
)
def test_reports_are_sorted(spark, awkward_dir, function, order):
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        sort_keys = list(
            as_pandas(function(spark, awkward_dir))[order].itertuples(index=False)
        )
    assert sort_keys == sorted(sort_keys)


def test_resample_with_custom_interval(spark):
    series = resampling.resample(
        make_readings(spark, [log_row("a", 599, 5), log_row("a", 1200, 7)]),
        600,
        ordered=True,
    )
    assert collect_rows(series) == [
        (timestamp_at(0), "a", 5, 1),
        (timestamp_at(600), "a", None, 0),
        (timestamp_at(1200), "a", 7, 1),
    ]


def test_pivot_unpivot_round_trip(spark):
    readings = make_readings(spark, JOURNEY)
    series = resampling.resample(readings, 3600)
    devices = resampling.busiest_devices(readings, 3)
    assert devices == ["a", "b", None]
    assert_same_rows(
        resampling.stacked(resampling.pivot_by_device(series, devices)), series
    )


def test_recent_temperatures_with_explicit_as_of_time(spark):
    rows = [
        log_row("a", *measurement)
        for measurement in ((90, 1), (91, 2), (100, 3), (100, 6), (101, 9))
    ]
    recent = exploration.recent_temperatures(
        make_readings(spark, rows), span_s=10, as_of=timestamp_at(100)
    )
    assert sorted(collect_rows(recent)) == [
        (timestamp_at(91), "a", 2),
        (timestamp_at(100), "a", 4.5),
    ]


@pytest.mark.parametrize(
    ("stored", "expected"),
    [
        ([], [("a", None, None, 4, 0), ("b", None, None, 3, 0)]),
        (
            [
                (1, "a", timestamp_at(-0.5), 0.0, 0, 0.0),
                (2, "gone", timestamp_at(3601), 0.0, 0, 0.0),
            ],
            [
                ("a", timestamp_at(-0.5), timestamp_at(3601), 1, 1),
                ("b", None, timestamp_at(3601), 0, 3),
                ("gone", timestamp_at(3601), timestamp_at(3601), 0, 0),
            ],
        ),
    ],
    ids=["nothing stored", "stored off the hour"],
)
def test_loading_progress(spark, stored, expected):
    progress = stored_hours.loading_progress(
        make_readings(spark, JOURNEY), frame(spark, STORED_HOURS.columns, stored)
    )
    assert sorted(collect_rows(progress)) == expected


def test_sampling_is_deterministic_and_uniform(spark):
    points = spark.range(12_005).selectExpr(
        "string(id div 400) AS device_id", "id % 400 AS epoch_s", "7 AS temperature"
    )
    sample = exploration.sample_points(points)
    assert_same_rows(sample, exploration.sample_points(points.repartition(5)))

    sample_pdf = as_pandas(sample)
    sample_sizes = sample_pdf.groupby(["population", "device_id"])["time"].nunique()
    assert (sample_sizes[5].tolist(), sample_sizes[400].tolist(), len(sample_pdf)) == (
        [5],
        [100] * 30,
        3005,
    )
    assert (sample_pdf["time"] // 100).value_counts(
        normalize=True
    ).tolist() == pytest.approx([0.25] * 4, abs=0.03)


def test_geodesic_totals_with_short_and_long_legs(spark):
    positions = [(0, 0), (0, 0), (0, 1), None, (0, 0), (90, 0), (0, 0), (90, 0)]
    log = frame(
        spark,
        PROBE_LOG.columns,
        [probe_row("p", second, position=p) for second, p in enumerate(positions)],
    )
    geodesic_km = 111.319491 + 3 * 10_001.965729
    sphere_km = 271 * KM_PER_DEGREE
    assert collect_rows(distances.compare_earth_models(probe_readings(log))) == [
        (
            "p",
            timestamp_at(0),
            5,
            pytest.approx(geodesic_km, rel=1e-8),
            pytest.approx(sphere_km),
        )
    ]


def reference_speed_filter(fixes):
    last_accepted = None
    accepted_count = 0
    total_m = 0
    for fix in fixes.itertuples():
        if last_accepted:
            distance = metres_between(
                (last_accepted.latitude, last_accepted.longitude),
                (fix.latitude, fix.longitude),
            )
            if distance / (fix.epoch_s - last_accepted.epoch_s) <= 100:
                total_m += distance
            elif fix.epoch_s - last_accepted.epoch_s <= 300:
                continue
        last_accepted = fix
        accepted_count = accepted_count + 1
    return (
        accepted_count,
        len(fixes) - accepted_count,
        pytest.approx(total_m / 1000, rel=1e-8),
    )


def test_speed_filter_matches_sequential_reference(spark, data_dir):
    fixes = select(data_dir, "SELECT *, ts::DATE AS day FROM fixes").sort_values(
        "epoch_s"
    )
    expected = [
        (*key, *reference_speed_filter(day_fixes))
        for key, day_fixes in fixes.groupby(["device_id", "day"])
    ]
    assert (
        sorted(collect_rows(tracks.speed_gated_distance(spark, data_dir))) == expected
    )


def metres_to_arc(points, start, end):
    """Return each point's distance to the arc in metres, using its projection onto the arc's great circle."""
    candidates = [
        np.broadcast_to(start, points.shape),
        np.broadcast_to(end, points.shape),
    ]
    if np.linalg.norm(normal := np.cross(start, end - start)) > 1e-14:
        normal /= np.linalg.norm(normal)
        projections = points - np.outer(points @ normal, normal)
        projections /= np.linalg.norm(projections, axis=1, keepdims=True)
        on_arc = (np.cross(start, projections) @ normal >= 0) & (
            np.cross(projections, end) @ normal >= 0
        )
        candidates.append(np.where(on_arc[:, None], projections, start))
    return (
        2
        * 6_371_009
        * np.arcsin(np.linalg.norm(candidates - points, axis=2).min(axis=0) / 2)
    )


def recursive_corner_count(track):
    if len(track) <= 2:
        return len(track)
    offsets = metres_to_arc(track, track[0], track[-1])
    if offsets.max() <= 25:
        return 2
    return (
        recursive_corner_count(track[: offsets.argmax() + 1])
        + recursive_corner_count(track[offsets.argmax() :])
        - 1
    )


def test_simplified_tracks_stay_within_tolerance_and_match_douglas_peucker_size(
    spark, data_dir
):
    simplified = as_pandas(tracks.simplify_tracks(spark, data_dir)).rename(
        columns={"time": "epoch_s"}
    )
    fixes = (
        select(data_dir, "FROM fixes")
        .merge(simplified, "outer", indicator="side")
        .sort_values("epoch_s")
    )
    assert "right_only" not in set(fixes["side"])

    expected_vertex_count = 0
    for _, track in fixes.groupby(["device_id", fixes["epoch_s"] // 3600]):
        points = unit_vector(track["latitude"], track["longitude"])
        vertex_indices = np.flatnonzero(track["side"] == "both")
        assert (vertex_indices[0], vertex_indices[-1]) == (0, len(track) - 1)
        for start, end in pairwise(vertex_indices):
            assert (
                metres_to_arc(points[start:end], points[start], points[end]).max() <= 25
            )
        expected_vertex_count += recursive_corner_count(points)
    assert len(simplified) == pytest.approx(expected_vertex_count, rel=0.01)
