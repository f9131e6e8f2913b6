"""GPS track analysis: stop detection, spike detection, speed filtering, simplification and GeoJSON output."""

from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermotrail.catalog import query
from thermotrail.functions.clock import DAY, HOUR, floor_to, utc_date
from thermotrail.functions.location import six_decimals
from thermotrail.functions.sphere import (
    EARTH_RADIUS_M,
    HERE,
    NEXT,
    PREVIOUS,
    great_circle_m,
)
from thermotrail.functions.totals import count_agg, largest
from thermotrail.operators.kernels import (
    angles_between,
    map_ordered_groups,
    unit_vectors,
)
from thermotrail.operators.pieces import split_by_time, with_neighbours
from thermotrail.operators.readings import device_readings, position_fixes
from thermotrail.operators.runs import find_runs
from thermotrail.operators.trajectory import leg_speed
from thermotrail.sources.tables import DEVICE_LOG

# Upper bound on the speed of a ground device, in metres per second.
MAX_PLAUSIBLE_SPEED = 100


def find_stops(
    fixes: DataFrame,
    stop_speed: float = 2,
    min_duration_s: int = 120,
    max_gap_s: int = 300,
) -> DataFrame:
    """Find runs of legs below ``stop_speed`` m/s lasting at least ``min_duration_s``, located at their first fix."""
    aggs = {
        "fixes": count_agg("epoch_s"),
        **{name: largest(F.expr(f"if(opens, {name}, NULL)")) for name in HERE},
    }
    stops = find_runs(
        fixes,
        leg_speed() < stop_speed,
        aggs,
        max_gap_s=max_gap_s,
        min_duration_s=min_duration_s,
    )
    return stops.selectExpr(
        "device_id",
        "timestamp_seconds(start_s) AS stop_start",
        "timestamp_seconds(end_s) AS stop_end",
        *aggs,
    )


@query
def device_stops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the location and time range of each device's stops."""
    return find_stops(position_fixes(device_readings(DEVICE_LOG.load(spark, data_dir))))


def find_spikes(fixes: DataFrame, max_speed: float = MAX_PLAUSIBLE_SPEED) -> DataFrame:
    """Find fixes where both adjacent legs exceed ``max_speed`` but the direct leg between their neighbours does not."""
    fix_cols = ["epoch_s", *HERE]
    triples = with_neighbours(split_by_time(fixes), ["epoch_s"], fix_cols, fix_cols)
    outbound_m = great_circle_m(HERE, NEXT)
    direct_m = great_circle_m(PREVIOUS, NEXT)
    spikes = triples.where(
        (leg_speed() > max_speed)
        & (outbound_m / F.expr("next_epoch_s - epoch_s") > max_speed)
        & (direct_m / F.expr("next_epoch_s - prev_epoch_s") <= max_speed)
    )
    excess_m = great_circle_m() + outbound_m - direct_m
    return spikes.select(
        "device_id",
        F.timestamp_seconds("epoch_s").alias("time"),
        *HERE,
        excess_m.alias("excess_m"),
    )


@query
def gps_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find single-fix GPS spikes and the excess distance in metres that each adds."""
    return find_spikes(
        position_fixes(device_readings(DEVICE_LOG.load(spark, data_dir)))
    )


def speed_filtered_daily_distance(
    fixes: DataFrame, max_speed: float = MAX_PLAUSIBLE_SPEED, patience_s: int = 300
) -> DataFrame:
    """Compute daily distance over the fixes reachable from the last accepted fix without exceeding ``max_speed``.

    Each day is processed independently. After ``patience_s`` without a reachable fix, the next one is accepted
    regardless, but the jump to it adds no distance.
    """
    daily = map_ordered_groups(
        fixes.withColumn("day_s", floor_to("epoch_s", DAY)),
        ["device_id", "day_s"],
        partial(_filter_days_by_speed, max_speed=max_speed, patience_s=patience_s),
        "device_id string, day_s bigint, accepted bigint, rejected bigint, distance_km double",
    )
    return daily.select(
        "device_id",
        utc_date("day_s").alias("day"),
        "accepted",
        "rejected",
        "distance_km",
    )


def _filter_days_by_speed(
    fixes: pd.DataFrame, starts: np.ndarray, max_speed: float, patience_s: int
) -> pd.DataFrame:
    """Check all legs in one vectorized pass, then scan forward only from those that exceed ``max_speed``."""
    vectors = unit_vectors(fixes)
    epoch_s = fixes["epoch_s"].to_numpy()
    leg_m = EARTH_RADIUS_M * angles_between(vectors, np.roll(vectors, 1, axis=0))
    too_fast = leg_m > max_speed * (epoch_s - np.roll(epoch_s, 1))
    leg_m[starts], too_fast[starts] = 0, False
    accepted = np.ones(len(fixes), bool)
    ends = np.append(starts[1:], len(fixes))

    resume_idx = -1
    for jump_idx in np.flatnonzero(too_fast):
        if jump_idx <= resume_idx:
            continue
        scan_end = min(
            ends[np.searchsorted(ends, jump_idx, side="right")],
            jump_idx + patience_s + 1,
        )
        distance_m = EARTH_RADIUS_M * angles_between(
            vectors[jump_idx:scan_end], vectors[jump_idx - 1]
        )
        elapsed_s = epoch_s[jump_idx:scan_end] - epoch_s[jump_idx - 1]
        reachable = distance_m <= max_speed * elapsed_s
        candidates = np.flatnonzero(reachable | (elapsed_s > patience_s))
        resume_idx = jump_idx + candidates[0] if len(candidates) else scan_end
        accepted[jump_idx:resume_idx], leg_m[jump_idx:resume_idx] = False, 0
        if len(candidates):
            leg_m[resume_idx] = distance_m[candidates[0]] * reachable[candidates[0]]

    return fixes.loc[starts, ["device_id", "day_s"]].assign(
        accepted=np.add.reduceat(accepted, starts, dtype=np.int64),
        rejected=np.add.reduceat(~accepted, starts, dtype=np.int64),
        distance_km=np.add.reduceat(leg_m, starts) / 1000,
    )


@query
def speed_gated_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily distance per device, excluding runs of fixes that imply an implausible speed."""
    return speed_filtered_daily_distance(
        position_fixes(device_readings(DEVICE_LOG.load(spark, data_dir)))
    )


def simplify(fixes: DataFrame, tolerance_m: float = 25) -> DataFrame:
    """Simplify each device's hourly track to within ``tolerance_m`` using spherical Douglas-Peucker."""
    simplified = map_ordered_groups(
        fixes.withColumn("hour_s", floor_to("epoch_s", HOUR)),
        ["device_id", "hour_s"],
        partial(_douglas_peucker, tolerance=tolerance_m / EARTH_RADIUS_M),
        "device_id string, epoch_s bigint, latitude double, longitude double",
    )
    return simplified.select(
        "device_id", F.timestamp_seconds("epoch_s").alias("time"), *HERE
    )


def _douglas_peucker(
    fixes: pd.DataFrame, starts: np.ndarray, tolerance: float
) -> pd.DataFrame:
    """Simplify all tracks at once. Each pass splits every segment that exceeds ``tolerance`` at its farthest fix."""
    vectors = unit_vectors(fixes)
    keep = np.zeros(len(fixes), bool)
    keep[starts] = keep[starts - 1] = True
    candidates = np.flatnonzero(~keep)
    while len(candidates):
        vertices = np.flatnonzero(keep)
        segment = np.searchsorted(vertices, candidates)
        distances = _angles_to_arcs(
            vectors[candidates],
            vectors[vertices[segment - 1]],
            vectors[vertices[segment]],
        )
        by_segment = pd.Series(distances, index=candidates).groupby(segment)
        keep[by_segment.idxmax()[by_segment.max() > tolerance]] = True
        candidates = candidates[
            (by_segment.transform("max") > tolerance) & ~keep[candidates]
        ]
    return fixes.loc[keep, ["device_id", "epoch_s", "latitude", "longitude"]]


def _angles_to_arcs(
    points: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> np.ndarray:
    """Return the angular distance from each point to its minor arc: cross-track, or to the nearest endpoint."""
    normals = np.cross(starts, ends - starts)
    normals /= np.maximum(
        np.linalg.norm(normals, axis=1, keepdims=True), np.finfo(float).tiny
    )
    past_start = np.einsum("ij,ij->i", points - starts, np.cross(normals, starts)) > 0
    before_end = np.einsum("ij,ij->i", points - ends, np.cross(normals, ends)) < 0
    cross_track_angle = np.arcsin(
        np.minimum(np.abs(np.einsum("ij,ij->i", points - starts, normals)), 1)
    )
    endpoint_angle = np.minimum(
        angles_between(points, starts), angles_between(points, ends)
    )
    return np.where(past_start & before_end, cross_track_angle, endpoint_angle)


@query
def simplify_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify each device's track with a tolerance of 25 metres."""
    return simplify(position_fixes(device_readings(DEVICE_LOG.load(spark, data_dir))))


def as_line_strings(fixes: DataFrame) -> DataFrame:
    """Build a GeoJSON LineString for each device-hour with at least two fixes. Each has at most 3600 fixes."""
    coords = F.concat(
        F.lit("["),
        six_decimals("longitude"),
        F.lit(","),
        six_decimals("latitude"),
        F.lit("]"),
    )
    with_hour = fixes.withColumn("hour", F.timestamp_seconds(floor_to("epoch_s", HOUR)))
    tracks = (
        with_hour.repartition("device_id", "hour")
        .groupBy("device_id", "hour")
        .agg(
            F.count("*").alias("points"),
            F.sort_array(
                F.collect_list(F.struct("epoch_s", coords.alias("pair")))
            ).alias("path"),
        )
    )
    geometry = F.format_string(
        '{"type":"LineString","coordinates":[%s]}', F.array_join("path.pair", ",")
    )
    return tracks.where("points >= 2").select(
        "device_id", "hour", "points", geometry.alias("geometry")
    )
