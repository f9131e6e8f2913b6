"""Small helpers for numeric columns."""

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    """Convert a column name to a Column, returning a Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def is_finite(value: ColumnOrName) -> Column:
    """Check that the value is neither NaN nor infinite. Spark orders NaN above every number."""
    return F.abs(value) <= sys.float_info.max


def finite_or_null(value: ColumnOrName) -> Column:
    """Replace NaN and infinity with null so that aggregates skip them."""
    return F.when(is_finite(value), as_column(value))


def clamp(value: Column, min_value: float, max_value: float) -> Column:
    """Clamp a value to a range. Unlike ``least`` and ``greatest``, this preserves nulls."""
    return (
        F.when(value < min_value, min_value)
        .when(value > max_value, max_value)
        .otherwise(value)
    )


def fixed_point(value: ColumnOrName, decimals: int) -> Column:
    """Format a value with exactly ``decimals`` places (up to six), rounded half up, with no exponent or ``-0``."""
    return as_column(value).cast(f"decimal(18,{decimals})").cast("string")


def format_kilometres(distance_km: ColumnOrName) -> Column:
    """Format a distance for display, such as ``1204.50 km``."""
    return F.concat(fixed_point(distance_km, 2), F.lit(" km"))
