"""Grid cells and bounding boxes over the Cartesian columns ``x``, ``y`` and ``z``.

Chord distance is a lower bound on great-circle distance and preserves its ordering. Bounding boxes can
therefore prune whole groups of positions without false negatives.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from thermotrail.functions.sphere import AXES

# Floating-point tolerance for bounding box comparisons, in metres.
TOLERANCE_M = 1e-3


def grid_cell(cell_size_m: float, origin_m: float = 0.0) -> Column:
    """Return the cubic grid cell containing the position, as a struct of three integer indexes."""
    indexes = ", ".join(
        f"floor(({axis} - {origin_m}D) / {cell_size_m}D) AS {axis}" for axis in AXES
    )
    return F.expr(f"struct({indexes})")


def bounding_box() -> Column:
    """Aggregate positions into their minimum axis-aligned bounding box."""
    bounds = ", ".join(
        f"min({axis}) AS low_{axis}, max({axis}) AS high_{axis}" for axis in AXES
    )
    return F.expr(f"struct({bounds})")


def min_distance_to_box(box: str) -> Column:
    """Return a lower bound on the distance from the row's position to any point in the named box."""
    return _euclidean_norm(
        [
            f"greatest({box}.low_{axis} - {axis}, {axis} - {box}.high_{axis}, 0D)"
            for axis in AXES
        ]
    )


def max_distance_to_box(box: str) -> Column:
    """Return an upper bound on the distance from the row's position to any point in the named box."""
    return _euclidean_norm(
        [
            f"greatest({axis} - {box}.low_{axis}, {box}.high_{axis} - {axis})"
            for axis in AXES
        ]
    )


def min_distance_between_boxes(box: str, other_box: str) -> Column:
    """Return a lower bound on the distance between any two points, one in each of the named boxes."""
    return _euclidean_norm(
        [
            f"greatest({box}.low_{a} - {other_box}.high_{a}, {other_box}.low_{a} - {box}.high_{a}, 0D)"
            for a in AXES
        ]
    )


def _euclidean_norm(components: list[str]) -> Column:
    return F.sqrt(
        F.expr(" + ".join(f"pow({component}, 2)" for component in components))
    )
