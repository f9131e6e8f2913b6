"""Merge scattered timestamps into a few periods, so that a scan can skip the data between them."""

from collections.abc import Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermotrail.functions.clock import HOUR, LAST_EPOCH, floor_to

Period = tuple[int, int]
"""A half-open interval ``[start, end)`` in epoch seconds."""


def covering_periods(
    df: DataFrame, start_s: Column, end_s: Column, at_most: int = 32
) -> list[Period]:
    """Merge the rows' intervals into sorted, disjoint periods, closing the shortest gaps to stay within ``at_most``.

    Start times must be rounded to minutes or coarser, as a single task processes one row per distinct start.
    """
    intervals = df.groupBy(start_s.alias("start_s")).agg(F.max(end_s).alias("end_s"))
    by_start = Window.orderBy("start_s")
    with_max_ends = intervals.select(
        "start_s",
        F.max("end_s")
        .over(by_start.rowsBetween(Window.unboundedPreceding, -1))
        .alias("reached_s"),
        F.max("end_s")
        .over(
            by_start.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
        )
        .alias("last_s"),
    )
    period_starts = with_max_ends.filter("reached_s IS NULL OR start_s > reached_s")
    selected_starts = sorted(
        period_starts.orderBy(F.expr("start_s - reached_s").desc_nulls_first()).take(
            at_most
        )
    )
    ends = [row.reached_s for row in selected_starts[1:]] + [
        row.last_s for row in selected_starts[:1]
    ]
    return [(row.start_s, end) for row, end in zip(selected_starts, ends, strict=True)]


def covering_hour_periods(df: DataFrame, epoch_s: Column) -> list[Period]:
    """Return the `covering_periods` of the clock hours that contain rows. Null timestamps are ignored."""
    hour_s = floor_to(epoch_s, HOUR)
    return covering_periods(df.filter(epoch_s.isNotNull()), hour_s, hour_s + HOUR)


def filter_to_periods(log: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Keep readings in any of the periods, filtering on the stored ``time`` column in its native type for pushdown."""
    is_text = dict(log.dtypes)["time"] == "string"
    bounds = [
        (max(start_s, 0), min(end_s - 1, LAST_EPOCH)) for start_s, end_s in periods
    ]
    literals = [
        [f"{second:010d}" if is_text else second for second in pair]
        for pair in bounds
        if pair[0] <= pair[1]
    ]
    return log.filter(
        reduce(or_, (F.col("time").between(*pair) for pair in literals), F.lit(False))
    )
