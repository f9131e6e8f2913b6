"""Spatial self-join that finds devices within a given radius of each other at the same time.

Space is divided into cubes small enough that any two devices in one are within the radius. A cube has a fixed
number of neighbours regardless of density, so cubes are joined first, and devices are only compared where two
cubes' bounding boxes are within the radius. Dense cubes are hash-partitioned into tiles of limited size.
"""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermotrail.functions.sphere import AXES, HERE, great_circle_m, point, to_cartesian
from thermotrail.operators.boxes import (
    TOLERANCE_M,
    bounding_box,
    min_distance_between_boxes,
    grid_cell,
    min_distance_to_box,
)
from thermotrail.session import shuffle_tasks
from thermotrail.sources.scratch import materialize

_TILE_DEVICES = 256
# With a diagonal of one radius, cubes more than two steps apart on any axis are out of range.
_REACH_CUBES = 2
_DISTRICT_CUBES = 8


class Neighbourhoods:
    """Spatial index of positions by cube. ``positions`` must have one row per ``device_id`` and ``bucket_s``."""

    def __init__(
        self, positions: DataFrame, radius_m: float, tile_devices: int = _TILE_DEVICES
    ) -> None:
        self._radius_m = radius_m
        cube = grid_cell((radius_m - TOLERANCE_M) / math.sqrt(3))
        self._places = materialize(
            positions.withColumns(to_cartesian()).withColumn("cube", cube), "places"
        )
        cubes = self._places.groupBy("bucket_s", "cube").agg(
            F.min(F.struct("device_id", *HERE)).alias("leader"),
            bounding_box().alias("box"),
            F.ceil(F.count("*") / tile_devices).alias("tiles"),
        )
        self._cubes = materialize(cubes, "cubes")

    def devices(self) -> DataFrame:
        """Return the distinct ids of devices that have a position."""
        return self._places.select("device_id").distinct()

    def close_pairs(self) -> DataFrame:
        """Return each pair within the radius once per bucket: ``bucket_s``, ``device_a < device_b``, ``distance_m``."""
        left, right = self._meetings(self._cube_pairs())
        candidates = left.join(right, ["bucket_s", "host_cube", "tile"])
        pairs = candidates.filter("cube != host_cube OR device_id < host_id").select(
            "bucket_s",
            F.least("device_id", "host_id").alias("device_a"),
            F.greatest("device_id", "host_id").alias("device_b"),
            great_circle_m(HERE, point("host_")).alias("distance_m"),
        )
        return pairs.filter(F.col("distance_m") <= self._radius_m)

    def spanning_links(self) -> DataFrame:
        """Return edges with the same connected components as `close_pairs`, but only a few per position.

        Each device is linked to its cube's leader. Two leaders are linked if any pair of devices across their
        cubes is within the radius. In dense areas, comparing the leaders themselves is usually enough.
        """
        leader_edges = (
            self._members()
            .filter("device_id != leader.device_id")
            .select("device_id", "leader.device_id")
        )
        adjacent = self._cube_pairs().filter("cube != host_cube")
        leaders_close = (
            great_circle_m(point("leader."), point("host_leader.")) <= self._radius_m
        )
        left, right = self._meetings(adjacent.filter(~leaders_close))
        right = right.withColumnsRenamed(
            {"bucket_s": "at_s", "host_cube": "in_cube", "tile": "in_tile"}
        )
        same_tile = F.expr("bucket_s = at_s AND host_cube = in_cube AND tile = in_tile")
        is_close = great_circle_m(HERE, point("host_")) <= self._radius_m
        matched = left.join(right, same_tile & is_close, "left_semi")
        leader_ids = ("leader.device_id", "host_leader.device_id")
        return leader_edges.union(
            adjacent.filter(leaders_close).select(*leader_ids)
        ).union(matched.select(*leader_ids))

    def _members(self) -> DataFrame:
        return self._places.join(self._cubes, ["bucket_s", "cube"])

    def _cube_pairs(self) -> DataFrame:
        """Pair each cube with itself and every higher-ordered cube that may have devices in range, as ``host_...``."""
        district_keys = [
            F.floor(F.col(f"cube.{axis}") / _DISTRICT_CUBES).alias(f"district_{axis}")
            for axis in AXES
        ]
        host_columns = [
            F.col(name).alias(f"host_{name}")
            for name in ("cube", "leader", "box", "tiles")
        ]
        right = self._cubes.select("bucket_s", *district_keys, *host_columns)

        left = self._cubes
        for axis in AXES:
            index = F.col(f"cube.{axis}")
            first, last = (
                F.floor((index + offset) / _DISTRICT_CUBES)
                for offset in (-_REACH_CUBES, _REACH_CUBES)
            )
            left = left.withColumn(
                f"district_{axis}", F.explode(F.sequence(first, last))
            )
        pairs = left.join(right, ["bucket_s", *(f"district_{axis}" for axis in AXES)])
        return pairs.filter("cube <= host_cube").filter(
            min_distance_between_boxes("box", "host_box")
            <= self._radius_m + TOLERANCE_M
        )

    def _meetings(self, cube_pairs: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return both sides of the device join, co-partitioned on ``bucket_s``, ``host_cube`` and ``tile``.

        The partition count is fixed, because the work grows faster than the byte size Spark uses to choose it.
        """
        left = self._places.join(cube_pairs, ["bucket_s", "cube"])
        left = left.filter(
            min_distance_to_box("host_box") <= self._radius_m + TOLERANCE_M
        )
        left = left.withColumn("tile", F.expr("explode(sequence(0L, host_tiles - 1))"))
        right = self._members().selectExpr(
            "bucket_s",
            "cube AS host_cube",
            "pmod(xxhash64(device_id), tiles) AS tile",
            "device_id AS host_id",
            "latitude AS host_latitude",
            "longitude AS host_longitude",
        )
        num_tasks = shuffle_tasks(right.sparkSession)
        left, right = (
            side.repartition(num_tasks, "bucket_s", "host_cube", "tile")
            for side in (left, right)
        )
        return left, right
