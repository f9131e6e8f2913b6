import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    KM_PER_DEGREE,
    frame,
    timestamp_at,
    metres_between,
    collect_rows,
)
from thermotrail.functions import clock, ellipsoid, sphere
from thermotrail.functions.location import all_decimals, encode_location, parse_location
from thermotrail.functions.values import format_kilometres

POSITION = dict.fromkeys(sphere.HERE, "double")
LEG = dict.fromkeys((*sphere.PREVIOUS, *sphere.HERE), "double")


def evaluate(spark, columns, rows, expression):
    return [row[0] for row in frame(spark, columns, rows).select(expression).collect()]


def test_location_parsing_is_strict(spark):
    # Synthetic inputs, most of them deliberately malformed.
    cases = {
        '{"latitude": "-1.500000", "longitude": "179.250000"}': (-1.5, 179.25),
        '{"longitude": -2.5, "latitude": 0.125}': (0.125, -2.5),
        '{"latitude":1,"longitude":2}, {"latitude": "end of text"}] junk': None,
        '{"longitude":"2.5","latitude":"91.5"}': (91.5, 2.5),
        '{"latitude": "007.5", "longitude": "+.5"}': (7.5, 0.5),
        '{"a": 1, "a": 2, "latitude": 1e1, "longitude": " 2 "}': (10.0, 2.0),
        '{"\\u006catitude": 3, "longitude": "1e999"}': (3.0, math.inf),
        '{"latitude": "1.5f", "longitude": "NaN"}': (None, None),
        '{"latitude": "١.٥", "longitude": "2.5"}': (None, 2.5),
        '{"longitude": 02.5, "latitude": 1.5}': None,
        '{"latitude": "1.5", "longitude": "2.5"}]': None,
        '{"latitude": "1.5", "longitude": "2.5"}{}': None,
        '"text"': None,
        None: None,
    }
    parsed = evaluate(
        spark, {"text": "string"}, [(text,) for text in cases], parse_location("text")
    )
    assert dict(zip(cases, parsed, strict=True)) == cases


def test_encodes_locations_with_six_fixed_decimal_places(spark):
    rows = [
        (1e-6, -1e-7),
        (-90.0, 180.0),
        (0.12345678, -5.0),
        (90.1, 0.0),
        (math.nan, 0.0),
        (None, 0.0),
    ]
    assert evaluate(spark, POSITION, rows, encode_location()) == [
        '{"latitude": "0.000001", "longitude": "0.000000"}',
        '{"latitude": "-90.000000", "longitude": "180.000000"}',
        '{"latitude": "0.123457", "longitude": "-5.000000"}',
        None,
        None,
        None,
    ]


def test_full_precision_locations_round_trip_exactly(spark):
    rows = [(1e-9, 12.5), (-33.123456789012, 179.99999999)]
    encoded_df = frame(spark, POSITION, rows).select(
        encode_location(digits=all_decimals).alias("text")
    )
    assert [
        row[0] for row in encoded_df.select(parse_location("text")).collect()
    ] == rows


def test_great_circle_distances(spark):
    degrees_by_leg = {
        (0, 0, 0, 1): 1,
        (0, 179.5, 0, -179.5): 1,
        (89.5, 0, 89.5, 180): 1,
        (10, 20, -10, -160): 180,
        (45, 7, 45 + 2**-23, 7): 2**-23,
    }
    distances = evaluate(spark, LEG, degrees_by_leg, sphere.great_circle_km())
    assert distances == pytest.approx(
        [degrees * KM_PER_DEGREE for degrees in degrees_by_leg.values()], rel=1e-12
    )
    degenerate_legs = [
        (8, 8, 8, 8),
        (8, 180, 8, -180),
        (-90, 10, -90, 70),
        (None, None, 8, 8),
    ]
    assert evaluate(spark, LEG, degenerate_legs, sphere.great_circle_km()) == [
        0,
        0,
        0,
        None,
    ]


def test_legacy_formula_treats_degrees_as_radians(spark):
    assert evaluate(
        spark, LEG, [(0, 0, 0, 1), (8, 8, 8, 8)], sphere.legacy_cosine_law_km()
    ) == pytest.approx([6371, 0])


def test_bearings(spark):
    legs = [
        (0, 0, 1, 0),
        (0, 179.5, 0, -179.5),
        (1, 0, 0, 0),
        (0, 1, 0, 0),
        (5, 5, 5, 5),
    ]
    bearings = evaluate(
        spark, LEG, legs, sphere.initial_bearing(sphere.PREVIOUS, sphere.HERE)
    )
    assert bearings == pytest.approx([0, 90, 180, 270, None])


def test_applying_displacement_recovers_endpoint(spark):
    legs = [
        (10, 20, 11, 19),
        (0, 179.9, 0.1, -179.8),
        (89.9, 0, 89.9, 170),
        (5, 5, 5, 5),
    ]
    east_m, north_m = sphere.displacement(sphere.PREVIOUS, sphere.HERE)
    displacement_df = frame(spark, LEG, legs).withColumns(
        {"east_m": east_m, "north_m": north_m}
    )
    endpoints = displacement_df.select(
        *sphere.apply_displacement(sphere.PREVIOUS, "east_m", "north_m")
    ).collect()
    assert (
        max(
            metres_between(end, leg[2:])
            for end, leg in zip(endpoints, legs, strict=True)
        )
        < 1e-3
    )


def test_geodesic_distances_match_known_values(spark):
    expected_km = {
        (0, 0, 90, 0): 10_001.965729,
        (0, 0, 0, 90): 10_018.754171,
        (0, 0, 0, 180): 20_003.931459,
        (90, 0, -90, 33): 20_003.931459,
        (40, 10, -40, -170): 20_003.931459,
        (0, 0, 0.5, 179.5): 19_936.288579,
        (0, 0, 0.5, 179.7): 19_944.127421,
        (-30, 0, 29.9, 179.8): 19_989.832828,
    }
    null_distance, *distances = evaluate(
        spark, LEG, [(None, None, 1, 1), *expected_km], ellipsoid.geodesic_km()
    )
    assert null_distance is None
    assert distances == pytest.approx([*expected_km.values()], rel=1e-8)


def integrate_geodesic(latitude, longitude, bearing, distance_km, steps=2000):
    """Return the endpoint of a geodesic on the ellipsoid, using fourth-order Runge-Kutta integration."""
    squared_axes = (
        ellipsoid.EQUATORIAL_RADIUS_KM
        * np.array([1, 1, 1 - ellipsoid.FLATTENING])[:, None]
    ) ** 2
    lat_rad, lon_rad, bearing = np.radians([latitude, longitude, bearing])
    up = np.array(
        [
            np.cos(lat_rad) * np.cos(lon_rad),
            np.cos(lat_rad) * np.sin(lon_rad),
            np.sin(lat_rad),
        ]
    )
    east = np.array([-np.sin(lon_rad), np.cos(lon_rad), 0 * lon_rad])
    heading = np.sin(bearing) * east + np.cos(bearing) * np.cross(up, east, axis=0)
    state = np.array(
        [squared_axes * up / np.sqrt((squared_axes * up**2).sum(0)), heading]
    )

    def compute_increment(position, direction):
        normal = position / squared_axes
        curvature = -normal * (direction**2 / squared_axes).sum(0) / (normal**2).sum(0)
        return np.array([direction, curvature]) * distance_km / steps

    for _ in range(steps):
        k1 = compute_increment(*state)
        k2 = compute_increment(*(state + k1 / 2))
        k3 = compute_increment(*(state + k2 / 2))
        state += (k1 + 2 * k2 + 2 * k3 + compute_increment(*(state + k3))) / 6
    x, y, z = state[0] / squared_axes
    return np.degrees(np.arctan2(z, np.hypot(x, y))), np.degrees(np.arctan2(y, x))


@pytest.mark.parametrize(
    ("formula", "shortest_km", "longest_km"),
    [
        (ellipsoid.short_geodesic_km, 0.01, ellipsoid.SHORT_LEG_KM),
        (ellipsoid.geodesic_km, 100, 19_900),
    ],
)
def test_geodesic_distances_match_numerical_integration(
    spark, formula, shortest_km, longest_km
):
    rng = np.random.default_rng(1)
    start = rng.uniform([-90, -180], [90, 180], (300, 2)).T
    expected_km = np.linspace(shortest_km, longest_km, 300)
    end = integrate_geodesic(*start, rng.uniform(0, 360, 300), expected_km)
    legs = np.column_stack([*start, *end]).tolist()
    assert evaluate(spark, LEG, legs, formula()) == pytest.approx(expected_km, rel=1e-6)


def test_time_conversions_use_utc_regardless_of_session_timezone(spark):
    timestamps_df = frame(spark, {"at": "timestamp"}, [(timestamp_at(86_399.75),)])
    converted_df = timestamps_df.select(
        clock.utc_text("at"),
        clock.utc_date(F.unix_seconds("at")).cast("string"),
        clock.epoch_text("at"),
        clock.from_utc_text(clock.utc_text("at")),
    )
    assert collect_rows(converted_df) == [
        ("2024-02-26 23:59:59", "2024-02-26", "1708991999", timestamp_at(86_399))
    ]


def test_formats_kilometre_labels(spark):
    labels = evaluate(
        spark,
        {"km": "double"},
        [(0.0,), (0.125,), (12_345_678.5,), (None,)],
        format_kilometres("km"),
    )
    assert labels == ["0.00 km", "0.13 km", "12345678.50 km", None]
