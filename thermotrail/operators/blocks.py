"""Overlapping time blocks for window functions with a bounded lookback and lookahead.

The input has at most one row per device and second, so each device's block is bounded in size. Rows near a
boundary are replicated into the adjacent block as context and dropped once the window functions have run.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from thermotrail.functions.clock import HOUR, floor_to
from thermotrail.session import spread


def with_overlapping_blocks(
    df: DataFrame,
    lookback_s: int,
    lookahead_s: int = 0,
    width_s: int = HOUR,
    keys: Sequence[str] = ("device_id",),
) -> DataFrame:
    """Add ``block_s``. Each block also gets the rows up to ``lookback_s`` before and ``lookahead_s`` after it."""
    first_block = floor_to(F.col("epoch_s") - lookahead_s, width_s)
    last_block = floor_to(F.col("epoch_s") + lookback_s, width_s)
    blocks = df.withColumn(
        "block_s",
        F.explode(F.sequence(first_block, last_block, F.lit(width_s).cast("long"))),
    )
    return spread(blocks, *keys, "block_s")


def block_window(keys: Sequence[str] = ("device_id",)) -> WindowSpec:
    """Return a window partitioned by ``keys`` and block, ordered by time."""
    return Window.partitionBy(*keys, "block_s").orderBy("epoch_s")


def is_own_row(width_s: int = HOUR) -> Column:
    """Return a predicate that is false for rows replicated into a block as context."""
    return floor_to("epoch_s", width_s) == F.col("block_s")


def with_recent_previous(
    df: DataFrame,
    max_gap_s: int,
    keys: Sequence[str] = ("device_id",),
    width_s: int = HOUR,
) -> DataFrame:
    """Add ``block_s``, the previous row's columns as ``prev_<name>``, and ``follows``.

    ``follows`` is true if there is a previous row at most ``max_gap_s`` earlier. The ``prev_`` columns are only
    valid in that case.
    """
    window = block_window(keys)
    lag_cols = {
        f"prev_{name}": F.lag(name).over(window)
        for name in df.columns
        if name not in keys
    }
    lagged = (
        with_overlapping_blocks(df, max_gap_s, width_s=width_s, keys=keys)
        .withColumns(lag_cols)
        .filter(is_own_row(width_s))
    )
    return lagged.withColumn(
        "follows", F.expr(f"coalesce(epoch_s - prev_epoch_s <= {max_gap_s}, false)")
    )
