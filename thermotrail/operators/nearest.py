"""Exact k-nearest-neighbour search for many positions, at any distance, without a cross join.

Devices are counted in a hierarchy of grids. Each query position descends level by level and keeps only the
cells that can still contain one of its nearest devices, until the cells are small enough to search directly.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermotrail.functions.sphere import (
    AXES,
    EARTH_RADIUS_M,
    HERE,
    great_circle_km,
    point,
    to_cartesian,
)
from thermotrail.operators.boxes import (
    TOLERANCE_M,
    bounding_box,
    max_distance_to_box,
    grid_cell,
    min_distance_to_box,
)
from thermotrail.operators.ranking import first_per_group
from thermotrail.sources.scratch import materialize

_MAX_DEVICES_PER_CELL = 64
_SPLIT_FACTOR = 8
# Cells of the last level are about a centimetre wide.
_LEVELS = 10


def nearest_devices(
    queries: DataFrame,
    query_id: str,
    devices: DataFrame,
    k: int,
    cell_devices: int = _MAX_DEVICES_PER_CELL,
) -> DataFrame:
    """Return the ``k`` nearest devices per query: its id, ``place`` (the rank), ``device_id`` and ``distance_km``.

    Both inputs must have one position per id. Ties go to the smaller ``device_id``.
    """
    # No grid can separate devices with identical coordinates, but only the first k of them can win a tie.
    eligible_devices = first_per_group(devices, HERE, ["device_id"], k).drop("place")
    sites = materialize(eligible_devices.withColumns(to_cartesian()), "sites")
    depth = _required_depth(sites, cell_devices)

    frontier = queries.withColumns(to_cartesian()).withColumn("cell", _cell(0))
    for level in range(1, depth + 1):
        child_cells = sites.groupBy(
            _cell(level - 1).alias("cell"), _cell(level).alias("finer_cell")
        )
        child_cells = child_cells.agg(
            F.count("*").alias("devices"), bounding_box().alias("box")
        )
        if level == 1:
            # All queries share the root cell. Broadcast its at most _SPLIT_FACTOR ** 3 children to avoid a skewed join.
            child_cells = F.broadcast(child_cells)
        candidate_cells = _prune_distant_cells(
            frontier.join(child_cells, "cell"), query_id, k
        )
        frontier = candidate_cells.select(
            query_id, *HERE, *AXES, F.col("finer_cell").alias("cell")
        )

    indexed_sites = sites.select(
        "device_id", _cell(depth).alias("cell"), F.struct(*HERE).alias("site")
    )
    candidates = frontier.join(indexed_sites, "cell").withColumn(
        "distance_km", great_circle_km(HERE, point("site."))
    )
    nearest = first_per_group(candidates, [query_id], ["distance_km", "device_id"], k)
    return nearest.select(query_id, "place", "device_id", "distance_km")


def _cell(level: int) -> Column:
    """Return the grid cell at ``level``. Level 0 encloses the Earth; each level divides sides by ``_SPLIT_FACTOR``."""
    half_side_m = EARTH_RADIUS_M + 1
    return grid_cell(2 * half_side_m / _SPLIT_FACTOR**level, origin_m=-half_side_m)


def _required_depth(sites: DataFrame, cell_devices: int) -> int:
    """Return the first level at which no cell contains more than ``cell_devices`` devices."""
    cells = sites.select(
        F.posexplode(F.array(*map(_cell, range(_LEVELS)))).alias("level", "cell")
    )
    oversized_cells = (
        cells.groupBy("level", "cell").count().filter(F.col("count") > cell_devices)
    )
    return (oversized_cells.agg(F.max("level")).first()[0] or 0) + 1


def _prune_distant_cells(cells: DataFrame, query_id: str, k: int) -> DataFrame:
    """Drop cells that lie entirely outside a radius guaranteed to contain the query's ``k`` nearest devices."""
    cells = cells.withColumn("within_m", max_distance_to_box("box"))
    by_distance = Window.partitionBy(query_id).orderBy("within_m")
    cells = cells.withColumn(
        "enough_m", F.when(F.sum("devices").over(by_distance) >= k, F.col("within_m"))
    )
    cells = cells.withColumn(
        "enough_m", F.min("enough_m").over(Window.partitionBy(query_id))
    )
    return cells.filter(
        F.isnull("enough_m")
        | (min_distance_to_box("box") <= F.col("enough_m") + TOLERANCE_M)
    )
