"""Apply uplinks to a table in arrival order, in steps of bounded size.

Files within a delivery are unordered, so a micro-batch must include all pending files. An oversized batch is split into
steps by ``received_at`` instead. Each step is committed separately, and a restart resumes after the last committed one.
"""

import math
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermotrail.sources.scratch import stored
from thermotrail.sources.tables import UPLINKS
from thermotrail.sources.versioned import CommitMetadata, VersionedTable
from thermotrail.streaming.running import apply_batches

MAX_UPLINKS_PER_STEP = 10**9

ARRIVAL_CLOCK_KEY = "clock_us"
"""Commit metadata key for a table's high-water mark: the latest arrival time it has seen, in epoch microseconds."""

_STARTED_BATCH_KEY = "begun_batch"

StepHandler = Callable[[DataFrame, CommitMetadata], None]


def process_in_arrival_order(
    spark: SparkSession,
    inbox: str,
    table: VersionedTable,
    process_step: StepHandler,
    every_s: int | None,
) -> None:
    """Call ``process_step(uplinks, metadata)`` for each step of up to roughly ``MAX_UPLINKS_PER_STEP`` uplinks.

    The handler must commit the metadata with its changes. The high-water mark under `ARRIVAL_CLOCK_KEY` already covers
    the step's uplinks. Uplinks with the same ``received_at`` stay in one step, and those where it is null come last in
    their batch. A batch that starts before the table's high-water mark raises ``ValueError``.
    """

    def process_batch(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        uplinks = batch_df.withColumn("received_us", F.unix_micros("received_at"))
        high_water_us = table.notes.get(ARRIVAL_CLOCK_KEY)
        if table.notes.get(_STARTED_BATCH_KEY) == metadata["batch"]:
            uplinks = _after(uplinks, high_water_us)
        count, first_us, last_us = uplinks.selectExpr(
            "count(*)", "min(received_us)", "max(received_us)"
        ).first()
        if None not in (high_water_us, first_us) and first_us < high_water_us:
            raise ValueError(
                f"uplinks for {table.folder.path} must be delivered in order of received_at"
            )
        final_metadata = {
            **metadata,
            ARRIVAL_CLOCK_KEY: high_water_us if last_us is None else last_us,
        }
        if count <= MAX_UPLINKS_PER_STEP:
            process_step(UPLINKS.conform(uplinks), final_metadata)
            return
        # Micro-batches do not support predicate pushdown. Materialize a copy so each step can skip other steps' rows.
        with stored(uplinks, "backlog") as backlog:
            remaining_df = backlog
            for boundary_us in _compute_step_boundaries(
                backlog, math.ceil(count / MAX_UPLINKS_PER_STEP)
            ):
                step_df = remaining_df.filter(F.col("received_us") <= boundary_us)
                process_step(
                    UPLINKS.conform(step_df),
                    {
                        _STARTED_BATCH_KEY: metadata["batch"],
                        ARRIVAL_CLOCK_KEY: boundary_us,
                    },
                )
                remaining_df = _after(backlog, boundary_us)
            process_step(UPLINKS.conform(remaining_df), final_metadata)

    apply_batches(
        UPLINKS.stream(spark, inbox, all_at_once=True), table, process_batch, every_s
    )


def _after(uplinks: DataFrame, cutoff_us: int) -> DataFrame:
    return uplinks.filter(F.isnull("received_us") | (F.col("received_us") > cutoff_us))


def _compute_step_boundaries(backlog: DataFrame, num_steps: int) -> list[int]:
    """Return the inclusive upper bounds on arrival time for roughly equal-sized steps, omitting the last step."""
    quantiles = backlog.approxQuantile(
        "received_us", [i / num_steps for i in range(1, num_steps)], 0.05 / num_steps
    )
    return sorted(set(map(int, quantiles)))
