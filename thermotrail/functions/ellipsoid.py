"""Geodesic distances on the WGS 84 ellipsoid.

Nearly all legs are short enough for a native column expression. Long legs need an iterative solver.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from thermotrail.functions.sphere import EARTH_RADIUS_KM, HERE, PREVIOUS, Point

# The defining constants of WGS 84.
EQUATORIAL_RADIUS_KM = 6378.137
FLATTENING = 1 / 298.257223563

SHORT_LEG_KM = 200

_ECCENTRICITY_SQUARED = FLATTENING * (2 - FLATTENING)
_BISECTIONS = 90


def short_geodesic_km(start: Point = PREVIOUS, end: Point = HERE) -> Column:
    """Approximate the geodesic distance from the chord length, within 1e-6 relative error up to ``SHORT_LEG_KM``."""

    def to_cylindrical(position: Point) -> tuple[str, str]:
        latitude = f"radians({position.latitude})"
        normal_radius = f"{EQUATORIAL_RADIUS_KM}D / sqrt(1 - {_ECCENTRICITY_SQUARED}D * pow(sin({latitude}), 2))"
        return (
            f"({normal_radius} * cos({latitude}))",
            f"({normal_radius} * {1 - _ECCENTRICITY_SQUARED}D * sin({latitude}))",
        )

    r_1, z_1 = to_cylindrical(start)
    r_2, z_2 = to_cylindrical(end)
    lon_term = f"4 * {r_1} * {r_2} * pow(sin(radians({end.longitude} - {start.longitude}) / 2), 2)"
    chord = f"sqrt(pow({r_2} - {r_1}, 2) + pow({z_2} - {z_1}, 2) + {lon_term})"
    return F.expr(f"{2 * EARTH_RADIUS_KM}D * asin({chord} / {2 * EARTH_RADIUS_KM}D)")


def geodesic_km(start: Point = PREVIOUS, end: Point = HERE) -> Column:
    """Return the geodesic distance between any two points, including antipodes, or null if either is missing."""
    return F.pandas_udf(_solve_non_null, "double")(*start, *end)


def _solve_non_null(
    lat_1: pd.Series, lon_1: pd.Series, lat_2: pd.Series, lon_2: pd.Series
) -> pd.Series:
    legs = pd.concat([lat_1, lon_1, lat_2, lon_2], axis=1).dropna()
    return pd.Series(
        _solve_inverse_geodesic(*legs.to_numpy(float).T), index=legs.index
    ).reindex(lat_1.index)


def _solve_inverse_geodesic(
    lat_1: np.ndarray, lon_1: np.ndarray, lat_2: np.ndarray, lon_2: np.ndarray
) -> np.ndarray:
    """Compute distances in km with Vincenty's series (1975), finding the initial azimuth by bisection.

    Each leg is normalized to start at the point nearer a pole, in the southern hemisphere. The longitude difference
    then increases monotonically with the azimuth (Karney, 2013), so bisection converges even where Vincenty's
    iteration does not.
    """
    target_delta_lon = np.radians(np.abs((lon_2 - lon_1 + 180) % 360 - 180))
    swap = np.abs(lat_2) > np.abs(lat_1)
    start_lat = np.where(swap, lat_2, lat_1)
    end_lat = np.where(swap, lat_1, lat_2)
    lat_sign = np.where(start_lat > 0, -1, 1)
    start, end = (
        np.arctan((1 - FLATTENING) * np.tan(np.radians(lat * lat_sign)))
        for lat in (start_lat, end_lat)
    )
    # Clamp the start to just south of the equator so that equatorial legs need no special case.
    start = np.minimum(start, -1e-12)

    low = np.full_like(target_delta_lon, -np.pi / 2)
    high = np.full_like(target_delta_lon, np.pi / 2)
    for _ in range(_BISECTIONS):
        mid = (low + high) / 2
        below_target = _trace_geodesic(start, end, mid)[0] < target_delta_lon
        low = np.where(below_target, mid, low)
        high = np.where(below_target, high, mid)
    return _trace_geodesic(start, end, high)[1]


def _trace_geodesic(
    start: np.ndarray, end: np.ndarray, azimuth_from_east: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the longitude difference and distance in km between two reduced latitudes for an initial azimuth.

    The azimuth is in radians clockwise from east. ``alpha_0`` is the azimuth from north at the equator crossing;
    ``sigma`` and ``omega`` are the arc length and longitude on the auxiliary sphere.
    """
    sin_alpha_0 = np.cos(azimuth_from_east) * np.cos(start)
    north_1 = -np.sin(azimuth_from_east) * np.cos(start)
    north_2 = np.sqrt(north_1**2 + np.sin(start - end) * np.sin(start + end))
    sigma_1 = np.arctan2(np.sin(start), north_1)
    sigma_2 = np.arctan2(np.sin(end), north_2)
    omega = np.arctan2(sin_alpha_0 * np.sin(end), north_2) - np.arctan2(
        sin_alpha_0 * np.sin(start), north_1
    )
    sigma = sigma_2 - sigma_1
    cos_2sigma_m = np.cos(sigma_1 + sigma_2)
    cos_sq_alpha_0 = 1 - sin_alpha_0**2
    second_order = np.cos(sigma) * (2 * cos_2sigma_m**2 - 1)

    c = FLATTENING / 16 * cos_sq_alpha_0 * (4 + FLATTENING * (4 - 3 * cos_sq_alpha_0))
    lon_correction = (
        (1 - c)
        * FLATTENING
        * sin_alpha_0
        * (sigma + c * np.sin(sigma) * (cos_2sigma_m + c * second_order))
    )

    sqrt_1_plus_u_sq = np.sqrt(
        1 + cos_sq_alpha_0 * _ECCENTRICITY_SQUARED / (1 - _ECCENTRICITY_SQUARED)
    )
    k = (sqrt_1_plus_u_sq - 1) / (sqrt_1_plus_u_sq + 1)
    a = (1 + k**2 / 4) / (1 - k)
    b = k * (1 - 3 * k**2 / 8)
    polar_radius_km = EQUATORIAL_RADIUS_KM * (1 - FLATTENING)
    return omega - lon_correction, polar_radius_km * a * (
        sigma - b * np.sin(sigma) * (cos_2sigma_m + b / 4 * second_order)
    )
