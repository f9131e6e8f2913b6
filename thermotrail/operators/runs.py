"""Find maximal runs of consecutive rows (gaps and islands), of any length, without windowing a whole device's rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermotrail.functions.clock import HOUR
from thermotrail.functions.totals import (
    Aggregates,
    largest,
    merge_partials,
    aggregate_rows,
    min_agg,
)
from thermotrail.operators.blocks import block_window, with_recent_previous


def find_runs(
    df: DataFrame,
    continues_run: Column,
    aggs: Aggregates,
    *,
    max_gap_s: int,
    min_duration_s: int = 0,
    trigger: Column | None = None,
    keys: Sequence[str] = ("device_id",),
) -> DataFrame:
    """Return one row per run, with its keys, ``start_s``, ``end_s`` and aggregates.

    ``df`` must have at most one row per key and ``epoch_s``. A row extends the previous row's run if the gap is
    at most ``max_gap_s`` and ``continues_run`` is true. That condition can reference the previous row's columns as
    ``prev_<name>``. Aggregates can identify a run's first row by the ``opens`` column. With ``trigger``, a run
    starts at its first matching row, and is dropped if no row matches.

    Runs are first partially aggregated within time blocks. Only the first and last run of each block can cross
    a block boundary, so only those are merged per key.
    """
    aggs = {"start_s": min_agg("epoch_s"), "end_s": largest("epoch_s"), **aggs}
    meets_min_duration = F.col("end_s") - F.col("start_s") >= min_duration_s

    with_previous = with_recent_previous(
        df, max_gap_s, keys, width_s=max(HOUR, max_gap_s)
    )
    flagged = with_previous.withColumn(
        "opens", ~F.coalesce(F.col("follows") & continues_run, F.lit(False))
    )
    labelled = _label_inside_blocks(
        flagged, F.lit(True) if trigger is None else trigger, keys
    )
    partials = labelled.groupBy(
        *keys, "block_s", "inside_block_s", "opened_s", "armed"
    ).agg(*aggregate_rows(aggs))
    partials = partials.filter(F.isnull("inside_block_s") | meets_min_duration)

    by_start = Window.partitionBy(*keys, "inside_block_s").orderBy("start_s")
    with_run_start = partials.withColumns(
        {
            "run_s": F.max("opened_s").over(by_start),
            "armed_s": F.max(F.when(F.col("armed"), F.col("start_s"))).over(by_start),
        }
    )
    runs = (
        with_run_start.filter("armed_s >= run_s")
        .groupBy(*keys, "inside_block_s", "run_s")
        .agg(*merge_partials(aggs))
    )
    return runs.filter(meets_min_duration).drop("inside_block_s", "run_s")


def _label_inside_blocks(
    df: DataFrame, trigger: Column, keys: Sequence[str]
) -> DataFrame:
    """Label each row with the state of its run, using only rows in the same block.

    ``opened_s`` is the run's start time, or null if it started in an earlier block. ``armed`` is true once the run
    has met the trigger. ``inside_block_s`` is the block if the run is known to start and end in it, otherwise null.
    """
    running_window = block_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = block_window(keys).rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    latest_run_start = F.max(F.when(F.col("opens"), F.col("epoch_s")))
    windowed = df.withColumns(
        {
            "opened_s": latest_run_start.over(running_window),
            "last_opened_s": latest_run_start.over(full_window),
            "triggered_s": F.max(F.when(trigger, F.col("epoch_s"))).over(
                running_window
            ),
        }
    )
    labelled = windowed.withColumns(
        {
            "armed": F.expr(
                "coalesce(triggered_s >= coalesce(opened_s, block_s), false)"
            ),
            "inside_block_s": F.expr("if(opened_s < last_opened_s, block_s, NULL)"),
        }
    )
    return labelled.filter("armed OR inside_block_s IS NULL")
