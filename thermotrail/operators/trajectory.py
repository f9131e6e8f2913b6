"""Build legs between a device's consecutive readings and aggregate them per time bucket.

A leg belongs to the bucket of its later reading and may start at any earlier time. Leg expressions can reference
``epoch_s``, ``latitude`` and ``longitude``, and the same three columns with a ``prev_`` prefix.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from thermotrail.functions.clock import HOUR, LAST_EPOCH, MINUTE, floor_to
from thermotrail.functions.sphere import great_circle_m
from thermotrail.functions.totals import (
    MergeableAggregate,
    Aggregates,
    count_agg,
    merge_partials,
    aggregate_rows,
)
from thermotrail.operators.periods import Period, filter_to_periods
from thermotrail.operators.pieces import PIECE_KEY, split_by_time, split_evenly
from thermotrail.operators.ranking import first_per_group
from thermotrail.operators.readings import filter_to_period, with_coordinates
from thermotrail.session import (
    fits_one_task,
    fixed_partitions,
    sized_shuffles,
    small_splits,
    spread,
    estimate_task_count,
)
from thermotrail.sources.scratch import materialize

# The logs have no primary key. Readings that tie on both columns share a location, so their order affects no leg.
READING_ORDER = ("epoch_s", "location")

_LEG_END = ("epoch_s", "latitude", "longitude")


def leg_count() -> MergeableAggregate:
    """Count the legs that have coordinates at both endpoints."""
    return count_agg(F.expr("latitude + prev_latitude"))


def leg_speed() -> Column:
    """Return a leg's speed in metres per second. Its endpoints must be in different seconds."""
    return great_circle_m() / F.expr("epoch_s - prev_epoch_s")


def with_legs(readings: DataFrame) -> DataFrame:
    """Add each reading's coordinates, plus the time and coordinates of the previous reading.

    The readings are parsed and windowed once. A piece's first leg starts at the last reading of the previous piece,
    which is found by a small aggregation that reuses the same shuffle.
    """
    pieces = split_evenly(readings, HOUR, READING_ORDER)
    last_per_piece = pieces.groupBy(*PIECE_KEY).agg(
        F.max(F.struct(*READING_ORDER)).alias("exit")
    )
    device_window = Window.partitionBy("device_id").orderBy("bucket_s", "piece")
    entry_points = with_coordinates(
        last_per_piece.withColumn("entry", F.lag("exit").over(device_window)).select(
            *PIECE_KEY, "entry.*"
        )
    )
    joined = with_coordinates(
        pieces.join(
            entry_points.select(*PIECE_KEY, F.struct(*_LEG_END).alias("entry")),
            list(PIECE_KEY),
        )
    )

    piece_window = Window.partitionBy(*PIECE_KEY).orderBy(*READING_ORDER)
    legs = joined.withColumn(
        "entry", F.coalesce(F.lag(F.struct(*_LEG_END)).over(piece_window), "entry")
    )
    prev_columns = {f"prev_{name}": F.col(f"entry.{name}") for name in _LEG_END}
    return legs.withColumns(prev_columns).drop("entry", "bucket_s", "piece")


def aggregate_readings(
    readings: DataFrame,
    width_s: int,
    aggs: Aggregates,
    leg_aggs: Aggregates,
    sample: DataFrame | None = None,
) -> DataFrame:
    """Aggregate readings and legs for each ``device_id`` and ``bucket_s`` that has readings."""
    pieces = with_coordinates(
        split_evenly(readings, width_s, READING_ORDER, read_once=True, sample=sample)
    )
    return _aggregate_path(pieces, READING_ORDER, aggs, leg_aggs)


def aggregate_fixes(
    fixes: DataFrame, width_s: int, aggs: Aggregates, leg_aggs: Aggregates
) -> DataFrame:
    """Like `aggregate_readings`, but for fixes and the legs between them."""
    return _aggregate_path(split_by_time(fixes, width_s), ["epoch_s"], aggs, leg_aggs)


def _aggregate_path(
    pieces: DataFrame, order_by: Sequence[str], aggs: Aggregates, leg_aggs: Aggregates
) -> DataFrame:
    """Reduce each piece to partial aggregates and endpoints, add the legs between pieces, and merge per bucket."""
    piece_window = Window.partitionBy(*PIECE_KEY).orderBy(*order_by)
    inner_legs = pieces.withColumns(
        {
            **{f"prev_{name}": F.lag(name).over(piece_window) for name in _LEG_END},
            "next_epoch_s": F.lead("epoch_s").over(piece_window),
        }
    )
    partials = inner_legs.groupBy(*PIECE_KEY).agg(
        *aggregate_rows({**aggs, **leg_aggs}),
        *(
            F.expr(f"max(if(prev_epoch_s IS NULL, {name}, NULL)) AS {name}")
            for name in _LEG_END
        ),
        *(
            F.expr(f"max(if(next_epoch_s IS NULL, {name}, NULL)) AS exit_{name}")
            for name in _LEG_END
        ),
    )
    device_window = Window.partitionBy("device_id").orderBy("bucket_s", "piece")
    entry_legs = partials.withColumns(
        {f"prev_{name}": F.lag(f"exit_{name}").over(device_window) for name in _LEG_END}
    )
    combined = entry_legs.withColumns(
        {name: agg.combine(F.col(name), agg.value) for name, agg in leg_aggs.items()}
    )
    return combined.groupBy("device_id", "bucket_s").agg(
        *merge_partials({**aggs, **leg_aggs})
    )


def last_readings(readings: DataFrame) -> DataFrame:
    """Return the ``epoch_s`` and ``location`` of each device's last reading, which is all its next leg requires."""
    last_per_device = readings.groupBy("device_id").agg(
        F.max(F.struct(*READING_ORDER)).alias("last")
    )
    return last_per_device.select("device_id", "last.*")


def prune_to_latest_minutes(readings: DataFrame, limit: int) -> DataFrame:
    """Filter a large log to the minutes containing each device's last ``limit`` readings. Small logs are unchanged.

    Ranking readings directly makes Spark sort each input split in full. These minutes are found from row counts
    instead, with parallelism scaled to the size of the log.
    """
    if not fixed_partitions(readings.sparkSession, estimate_task_count(readings)):
        return readings
    with_minute = readings.withColumn("minute_s", floor_to("epoch_s", MINUTE))
    keys = ["device_id", "minute_s"]
    latest = first_per_group(
        with_minute.groupBy(keys).count(), ["device_id"], [F.desc("minute_s")], limit
    )
    newer_count = F.sum("count").over(
        Window.partitionBy("device_id").orderBy("place")
    ) - F.col("count")
    with small_splits(readings.sparkSession), sized_shuffles(readings):
        minutes = materialize(
            latest.withColumn("newer", newer_count)
            .filter(F.col("newer") < limit)
            .select(keys),
            "minutes",
        )
    if fits_one_task(minutes):
        minutes = F.broadcast(minutes)
    else:
        with_minute = spread(with_minute, *keys)
        minutes = minutes.hint("shuffle_hash")
    return with_minute.join(minutes, keys, "left_semi").select(readings.columns)


def period_with_context(
    readings: DataFrame,
    start_s: int | None,
    end_s: int | None = None,
    preceding: DataFrame | None = None,
) -> DataFrame:
    """Return the readings in a period, plus at most two context rows per device for the data outside it.

    One is the last reading before the period, where the first leg starts. The other is a sentinel at ``end_s``
    indicating that the device reports again later. Buckets inside the period then match those from the full log,
    which is aggregated map-side and never shuffled. If the `last_readings` before the period are already known,
    pass them as ``preceding`` to avoid scanning the earlier log.
    """
    period = filter_to_period(readings, start_s, end_s)
    if start_s is not None:
        if preceding is None:
            preceding = materialize(
                last_readings(filter_to_period(readings, end_s=start_s)),
                "last-readings",
            )
        period = period.unionByName(
            _shift_before_start(preceding, start_s), allowMissingColumns=True
        )
    if end_s is not None:
        active_later = materialize(
            filter_to_period(readings, start_s=end_s).select("device_id").distinct(),
            "returning",
        )
        period = period.unionByName(
            active_later.withColumn("epoch_s", F.lit(end_s)), allowMissingColumns=True
        )
    return period


def periods_with_context(
    readings: DataFrame, periods: Sequence[Period], preceding: DataFrame
) -> DataFrame:
    """Like `period_with_context` for several sorted periods. Keeps each device's last reading in the gap after each."""
    starts, ends = zip(*periods, strict=True)
    gap_readings = filter_to_periods(
        readings, list(zip(ends, [*starts[1:], LAST_EPOCH + 1], strict=True))
    )
    gap_index = sum((F.col("epoch_s") >= end_s).cast("int") for end_s in ends)
    last_per_gap = gap_readings.groupBy("device_id", gap_index).agg(
        F.max(F.struct(*READING_ORDER)).alias("last")
    )
    gap_context = materialize(last_per_gap.select("device_id", "last.*"), "stand-ins")
    context_rows = gap_context.unionByName(_shift_before_start(preceding, starts[0]))
    return filter_to_periods(readings, periods).unionByName(
        context_rows, allowMissingColumns=True
    )


def _shift_before_start(preceding: DataFrame, start_s: int) -> DataFrame:
    """Move readings to just before ``start_s``, to avoid generating empty buckets back to their original time."""
    return preceding.withColumn("epoch_s", F.lit(start_s - 1))
