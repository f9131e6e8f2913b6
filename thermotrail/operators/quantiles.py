"""Exact, linearly interpolated quantiles from value counts.

Spark's ``percentile`` holds all distinct values of a group in one task's memory. These operators do not.
"""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def with_cumulative_counts(
    counts: DataFrame, keys: Sequence[str], value_column: str
) -> DataFrame:
    """Given a ``count`` per key and value, add the group's ``size`` and the count of smaller values as ``below``."""
    by_value = Window.partitionBy(*keys).orderBy(value_column)
    running_window = by_value.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = by_value.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts.withColumns(
        {
            "below": F.sum("count").over(running_window) - F.col("count"),
            "size": F.sum("count").over(full_window),
        }
    )


def quantile_of_ranked(value_column: str, fraction: float) -> Column:
    """Return an aggregate that interpolates ranked values at zero-based position ``fraction * (size - 1)``."""
    position = f"{fraction}D * (size - 1)"
    lower = f"max(double({value_column})) FILTER (WHERE below <= floor({position}))"
    upper = f"max(double({value_column})) FILTER (WHERE below <= ceil({position}))"
    return F.expr(
        f"{lower} + max({position} - floor({position})) * ({upper} - {lower})"
    )


def exact_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_column: str,
    fractions: Mapping[str, float],
    bin_width: float,
) -> DataFrame:
    """Compute each group's ``size`` and named quantiles of a non-null column of any cardinality.

    A histogram with bins of ``bin_width`` locates the few bins that contain a quantile position. Only the values
    in those bins are then ranked, one bin per task.
    """
    binned = df.withColumn("bin", F.floor(F.col(value_column) / bin_width))
    bins = with_cumulative_counts(binned.groupBy(*keys, "bin").count(), keys, "bin")
    positions = [f"{fraction}D * (size - 1)" for fraction in fractions.values()]
    contains_quantile = reduce(
        or_,
        (
            F.expr(f"below <= ceil({p}) AND floor({p}) < below + count")
            for p in positions
        ),
    )
    target_bins = bins.filter(contains_quantile).selectExpr(
        *keys, "bin", "below AS below_bin", "size AS group_size"
    )

    counts = binned.groupBy(*keys, "bin", value_column).count()
    ranked = with_cumulative_counts(
        counts.join(target_bins, [*keys, "bin"]), [*keys, "bin"], value_column
    )
    ranked = ranked.selectExpr(
        *keys, value_column, "below_bin + below AS below", "group_size AS size"
    )
    return ranked.groupBy(*keys).agg(
        F.max("size").alias("size"),
        *(
            quantile_of_ranked(value_column, fraction).alias(name)
            for name, fraction in fractions.items()
        ),
    )
