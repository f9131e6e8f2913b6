"""Streaming jobs that track devices from their uplinks: latest position, legs, and silence alerts.

Legs and silence alerts require input batches ordered by ``received_at``. They use the latest arrival time seen as
the current time, so a replay gives the same result as the live run. State between batches is stored as rows in the
target table and committed together with the output.
"""

import logging

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermotrail.catalog import query
from thermotrail.functions.clock import MICROS, TEN_MINUTES
from thermotrail.functions.location import is_valid_position
from thermotrail.functions.sphere import HERE, great_circle_km
from thermotrail.operators.pieces import split_evenly, with_neighbours
from thermotrail.operators.ranking import first_per_group
from thermotrail.operators.readings import is_valid_uplink
from thermotrail.sources.scratch import stored
from thermotrail.sources.tables import UPLINKS
from thermotrail.sources.time_tables import device_bucket
from thermotrail.sources.versioned import (
    CommitMetadata,
    Snapshot,
    VersionedTable,
    day_partition,
)
from thermotrail.streaming.arrivals import ARRIVAL_CLOCK_KEY, process_in_arrival_order
from thermotrail.streaming.messages import LATE_AFTER_S
from thermotrail.streaming.replay import replay
from thermotrail.streaming.running import run_stateful_stream

_log = logging.getLogger(__name__)

SILENCE_THRESHOLD_S = 300

# State partitions, overwritten by each batch. The daily partitions are append-only.
OPEN = "open"
IN_CONTACT = "in_contact"

_POSITION_COLUMNS = {
    **{
        name: UPLINKS.columns[name]
        for name in ("device_id", "uplink_id", "measured_at", "temperature", *HERE)
    },
    "positions_seen": "bigint",
}
_LEG_COLUMNS = {
    **{
        name: UPLINKS.columns[name]
        for name in ("uplink_id", "device_id", "measured_at", *HERE)
    },
    "previous_id": "bigint",
    "distance_km": "double",
}
_ALERT_COLUMNS = {
    "device_id": "string",
    "last_heard": "timestamp",
    "resumed_at": "timestamp",
}


class _PositionTable(VersionedTable):
    def __init__(self, spark: SparkSession, path: str, device_buckets: int) -> None:
        super().__init__(spark, path, _POSITION_COLUMNS, F.lit("newest"), "positions")
        if num_buckets := self.fixed_setting("device_buckets", device_buckets):
            self._partition = device_bucket(num_buckets)


def track_positions(
    spark: SparkSession,
    inbox: str,
    target: str,
    every_s: int | None = None,
    device_buckets: int = 16,
) -> None:
    """Upsert each device's latest position from incoming uplinks, which may arrive out of order.

    Ties on ``measured_at`` are broken by the lowest uplink id. A batch rewrites only the device buckets
    that contain an updated position.
    """
    table = _PositionTable(spark, target, device_buckets)
    valid_df = UPLINKS.stream(spark, inbox).filter(
        is_valid_uplink() & is_valid_position()
    )
    sort_key = F.struct(
        "measured_at", F.bitwise_not("uplink_id"), "uplink_id", "temperature", *HERE
    )
    latest_df = valid_df.groupBy("device_id").agg(
        F.max(sort_key).alias("best"), F.count("*").alias("positions_seen")
    )
    changes_df = latest_df.select("device_id", "best.*", "positions_seen").select(
        *_POSITION_COLUMNS
    )

    def merge_latest(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        """Keep each device's latest row by ``positions_seen``. The count only increases, so retries are idempotent."""
        return first_per_group(
            existing_df.unionByName(updates_df),
            ["device_id"],
            [F.desc("positions_seen")],
        )

    def upsert(batch_df: DataFrame, _batch_id: int) -> None:
        # Materialize the batch: the merge reads it twice, and Spark fails to cache this stateful aggregate's output.
        with stored(batch_df, "positions") as materialized_df:
            table.merge(materialized_df, merge_latest)

    run_stateful_stream(
        spark,
        changes_df.writeStream.outputMode("update").foreachBatch(upsert),
        target,
        every_s,
    )


@query
def stream_latest_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the uplinks as a stream and return the latest position of each device."""
    return Snapshot(
        spark, replay(UPLINKS.load(spark, data_dir), track_positions)
    ).read()


def track_legs(
    spark: SparkSession, inbox: str, target: str, every_s: int | None = None
) -> int:
    """Append the legs between each device's consecutive positions, accepting uplinks up to ten minutes late.

    A leg is immediately visible in the ``open`` partition, where late data may still update it. It moves to its daily
    partition once it and its successor are older than any uplink that could still be accepted. As a result, ``open``
    also retains each device's last finalized position. Returns the cumulative number of uplinks rejected as invalid,
    missing a position, or too late.
    """
    partition = F.when(F.col("is_settled"), day_partition("epoch_s")).otherwise(OPEN)
    table = VersionedTable(spark, target, _LEG_COLUMNS, partition)
    allowed_lateness_us = LATE_AFTER_S * MICROS
    is_on_time = (
        F.unix_micros("received_at") - F.unix_micros("measured_at")
        <= allowed_lateness_us
    )
    is_accepted = F.coalesce(
        is_valid_uplink() & is_valid_position() & is_on_time, F.lit(False)
    )

    def process_batch(uplinks_df: DataFrame, metadata: CommitMetadata) -> None:
        rejected_count = uplinks_df.filter(~is_accepted).count()
        positions_df = table.read([OPEN]).unionByName(
            uplinks_df.filter(is_accepted), allowMissingColumns=True
        )
        legs_df = _recompute_legs(positions_df.select(*_LEG_COLUMNS))
        is_settled = F.unix_micros("next_measured_at") + allowed_lateness_us < F.lit(
            metadata[ARRIVAL_CLOCK_KEY]
        )
        metadata = {
            **metadata,
            "refused": table.notes.get("refused", 0) + rejected_count,
        }
        table.publish(
            table.stage(legs_df.withColumn("is_settled", is_settled)), [OPEN], metadata
        )
        _log.info("refused %d uplinks, %d in all", rejected_count, metadata["refused"])

    process_in_arrival_order(spark, inbox, table, process_batch, every_s)
    return table.notes.get("refused", 0)


def _recompute_legs(positions_df: DataFrame) -> DataFrame:
    """Compute each position's distance from the previous one. The first row per device keeps its stored leg."""
    order_cols = ["measured_at", "uplink_id"]
    chunked_df = split_evenly(
        positions_df.withColumn("epoch_s", F.unix_seconds("measured_at")),
        TEN_MINUTES,
        order_cols,
    )
    neighbours_df = with_neighbours(
        chunked_df, order_cols, ["uplink_id", *HERE], ["measured_at"]
    )
    return neighbours_df.withColumns(
        {
            "previous_id": F.coalesce("prev_uplink_id", "previous_id"),
            "distance_km": F.coalesce(great_circle_km(), "distance_km"),
        }
    )


@query
def stream_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the uplinks in arrival order and return all legs between consecutive positions."""
    return (
        Snapshot(
            spark, replay(UPLINKS.load(spark, data_dir), track_legs, "received_at")
        )
        .read()
        .drop(*HERE)
    )


def watch_for_silence(
    spark: SparkSession, inbox: str, target: str, every_s: int | None = None
) -> None:
    """Open an alert when a device has sent nothing for five minutes, and close it when the device resumes sending.

    A device's last contact is stored in the ``open`` partition if it is overdue and in ``in_contact`` otherwise. Closed
    alerts are partitioned by the day on which the silence began.
    """
    partition = (
        F.when(F.isnotnull("resumed_at"), day_partition(F.unix_seconds("last_heard")))
        .when(F.col("is_overdue"), OPEN)
        .otherwise(IN_CONTACT)
    )
    table = VersionedTable(spark, target, _ALERT_COLUMNS, partition)
    threshold_us = SILENCE_THRESHOLD_S * MICROS

    def process_batch(uplinks_df: DataFrame, metadata: CommitMetadata) -> None:
        state_df = table.read([OPEN, IN_CONTACT]).selectExpr(
            "device_id", "last_heard AS received_at"
        )
        contacts_df = state_df.unionByName(
            uplinks_df.select(state_df.columns).filter("device_id IS NOT NULL")
        )
        # A gap within a time bucket cannot exceed the threshold, so only each bucket's first and last contact matter.
        buckets_df = contacts_df.groupBy(
            "device_id", F.expr(f"unix_micros(received_at) div {threshold_us}")
        ).agg(
            F.min("received_at").alias("first_heard"),
            F.max("received_at").alias("last_heard"),
        )
        resumed_at = F.lead("first_heard").over(
            Window.partitionBy("device_id").orderBy("first_heard")
        )
        gap_us = F.coalesce(
            F.unix_micros("resumed_at"), F.lit(metadata[ARRIVAL_CLOCK_KEY])
        ) - F.unix_micros("last_heard")
        gaps_df = buckets_df.withColumn("resumed_at", resumed_at).withColumn(
            "is_overdue", gap_us > threshold_us
        )
        staged = table.stage(gaps_df.filter("is_overdue OR resumed_at IS NULL"))
        table.publish(staged, [OPEN, IN_CONTACT], metadata)

    process_in_arrival_order(spark, inbox, table, process_batch, every_s)


def silence_alerts(spark: SparkSession, target: str) -> DataFrame:
    """Return the open and closed alerts written by `watch_for_silence`."""
    snapshot = Snapshot(spark, target)
    return snapshot.read(name for name in snapshot.partitions if name != IN_CONTACT)


@query
def stream_silence_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the uplinks in arrival order and return all device silence alerts."""
    return silence_alerts(
        spark, replay(UPLINKS.load(spark, data_dir), watch_for_silence, "received_at")
    )
