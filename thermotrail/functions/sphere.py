"""Distance and bearing calculations on a spherical Earth."""

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

# Stored distances use the mean Earth radius; the two printed reports use the rounded value.
EARTH_RADIUS_KM = 6371.009
REPORT_RADIUS_KM = 6371.0

EARTH_RADIUS_M = EARTH_RADIUS_KM * 1000
AXES = ("x", "y", "z")


class Point(NamedTuple):
    """Names of the latitude and longitude columns of a position, in degrees."""

    latitude: str
    longitude: str


def point(prefix: str = "") -> Point:
    """Return the coordinate column names with the given ``prefix``. Use a trailing dot for struct fields."""
    return Point(f"{prefix}latitude", f"{prefix}longitude")


HERE = point()
PREVIOUS = point("prev_")
NEXT = point("next_")


def _central_angle(start: Point, end: Point, half_turn: float = 180.0) -> Column:
    """Return the central angle in radians. ``half_turn`` is 180 degrees expressed in the coordinates' unit.

    Uses a half-angle form of the spherical law of cosines, because ``acos`` would lose centimetre-scale legs and
    return NaN for a stationary device. Angles are normalized first, so equivalent coordinates at a pole or on the
    antimeridian are exactly 0 apart.
    """
    half_angle_scale = f"{math.pi / half_turn / 2}D"
    full_turn = f"{2 * half_turn}D"
    dlon = f"({end.longitude} - {start.longitude})"
    half_dlon = (
        f"({dlon} - {full_turn} * rint({dlon} / {full_turn})) * {half_angle_scale}"
    )
    half_dlat = f"({end.latitude} - {start.latitude}) * {half_angle_scale}"
    polar_angle = (
        f"({half_turn}D - abs({end.latitude} + {start.latitude})) * {half_angle_scale}"
    )
    return F.expr(
        f"""
        2 * atan2(sqrt(pow(sin({half_dlat}) * cos({half_dlon}), 2) + pow(sin({polar_angle}) * sin({half_dlon}), 2)),
                  sqrt(pow(cos({half_dlat}) * cos({half_dlon}), 2) + pow(cos({polar_angle}) * sin({half_dlon}), 2)))"""
    )


def great_circle_km(
    start: Point = PREVIOUS, end: Point = HERE, radius_km: float = EARTH_RADIUS_KM
) -> Column:
    """Return the great-circle distance in kilometres: 0 for equal positions, null if either is missing."""
    return _central_angle(start, end) * radius_km


def great_circle_m(start: Point = PREVIOUS, end: Point = HERE) -> Column:
    """Return the great-circle distance in metres."""
    return _central_angle(start, end) * EARTH_RADIUS_M


def cosine_law_km(start: Point = PREVIOUS, end: Point = HERE) -> Column:
    """Return the distance used in reports: the spherical law of cosines with a 6371 km radius."""
    return great_circle_km(start, end, REPORT_RADIUS_KM)


def legacy_cosine_law_km(start: Point = PREVIOUS, end: Point = HERE) -> Column:
    """Reproduce the legacy report calculation, which treated degrees as radians in the law of cosines.

    The result is not a valid distance. Use it only to reproduce or audit those reports.
    """
    return _central_angle(start, end, half_turn=math.pi) * REPORT_RADIUS_KM


def initial_bearing(start: Point, end: Point) -> Column:
    """Return the initial bearing in degrees clockwise from north, in [0, 360), or null for equal positions."""
    dlon = f"radians({end.longitude} - {start.longitude})"
    dlat = f"radians({end.latitude} - {start.latitude})"
    east_component = f"sin({dlon}) * cos(radians({end.latitude}))"
    curvature_term = f"2 * sin(radians({start.latitude})) * cos(radians({end.latitude})) * pow(sin({dlon} / 2), 2)"
    return F.expr(
        f"""
        CASE WHEN {start.latitude} != {end.latitude} OR {start.longitude} != {end.longitude}
             THEN (degrees(atan2({east_component}, sin({dlat}) + {curvature_term})) + 360) % 360 END"""
    )


def to_cartesian(position: Point = HERE) -> dict[str, Column]:
    """Convert a position to Earth-centred ``x``, ``y`` and ``z`` coordinates in metres.

    A grid over these coordinates has no discontinuity at the antimeridian and no distortion at the poles.
    """
    latitude, longitude = (f"radians({name})" for name in position)
    return {
        "x": F.expr(f"{EARTH_RADIUS_M}D * cos({latitude}) * cos({longitude})"),
        "y": F.expr(f"{EARTH_RADIUS_M}D * cos({latitude}) * sin({longitude})"),
        "z": F.expr(f"{EARTH_RADIUS_M}D * sin({latitude})"),
    }


def displacement(start: Point, end: Point) -> tuple[Column, Column]:
    """Return the east and north offsets of ``end`` relative to ``start``, in metres."""
    distance_m = great_circle_m(start, end)
    bearing = F.radians(F.coalesce(initial_bearing(start, end), F.lit(0)))
    return distance_m * F.sin(bearing), distance_m * F.cos(bearing)


def apply_displacement(
    start: Point, east_m: str, north_m: str
) -> tuple[Column, Column]:
    """Return the latitude and longitude of ``start`` offset by the ``east_m`` and ``north_m`` columns."""
    angle = f"hypot({east_m}, {north_m}) / {EARTH_RADIUS_M}D"
    bearing = f"atan2({east_m}, {north_m})"
    latitude = f"radians({start.latitude})"
    z = f"sin({latitude}) * cos({angle}) + cos({latitude}) * sin({angle}) * cos({bearing})"
    x = f"cos({latitude}) * cos({angle}) - sin({latitude}) * sin({angle}) * cos({bearing})"
    y = f"sin({angle}) * sin({bearing})"
    return (
        F.expr(f"degrees(atan2({z}, hypot({x}, {y})))"),
        F.expr(f"pmod({start.longitude} + degrees(atan2({y}, {x})) + 180, 360) - 180"),
    )


def map_cell(cells_per_degree: int) -> dict[str, Column]:
    """Return the grid cell indices ``cell_y`` and ``cell_x`` for each row's position."""
    return {
        "cell_y": F.expr(f"int(floor(latitude * {cells_per_degree}))"),
        "cell_x": F.expr(f"int(floor(longitude * {cells_per_degree}))"),
    }
