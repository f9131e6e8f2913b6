"""Temperature time series: rolling statistics, time-weighted hourly means and overheating alarms."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermotrail.catalog import query
from thermotrail.functions.clock import HOUR, floor_to
from thermotrail.functions.totals import (
    Aggregates,
    count_agg,
    largest,
    aggregate_rows,
    min_agg,
    sum_agg,
)
from thermotrail.operators.blocks import block_window, with_overlapping_blocks
from thermotrail.operators.pieces import is_hot_device
from thermotrail.operators.readings import device_readings, temperature_points
from thermotrail.operators.runs import find_runs
from thermotrail.session import fixed_partitions, estimate_task_count
from thermotrail.sources.tables import DEVICE_LOG

# For trailing statistics a task holds each reading as two events, in each of two sorts.
_SORTED_COPIES = 4


def trailing_statistics(readings: DataFrame, window_s: int = 300) -> DataFrame:
    """Compute per-device temperature statistics over the ``window_s`` seconds ending at each second with a reading.

    Spark would recompute a sliding frame for each row. Instead, time is split into tiles of ``window_s``, so
    that a window is a prefix of its own tile plus a suffix of the previous one (van Herk, 1992). Each reading
    emits an entry event and, one tile later, an exit event. A window then combines the tile's entries so far
    with its remaining exits, which takes two running aggregates regardless of the window size.

    Readings are shuffled once, in blocks of whole tiles, and only those in a block's last tile are replicated.
    """
    aggs = {
        "data_points": count_agg("temperature"),
        "min_temperature": min_agg("temperature"),
        "max_temperature": largest("temperature"),
        "sum_temperature": sum_agg("temperature"),
    }
    width_s = window_s * max(1, HOUR // window_s)
    blocks = with_overlapping_blocks(
        _partial_second_aggregates(readings, aggs), window_s, width_s=width_s
    )
    if num_partitions := fixed_partitions(
        readings.sparkSession, _SORTED_COPIES * estimate_task_count(readings)
    ):
        blocks = blocks.repartition(num_partitions, "device_id", "block_s")
    events = blocks.selectExpr(
        "device_id",
        "block_s",
        *aggs,
        f"stack(2, epoch_s, true, epoch_s + {window_s}, false) AS (event_s, enters)",
    ).filter(floor_to("event_s", width_s) == F.col("block_s"))
    events = events.withColumn("tile_s", floor_to("event_s", window_s))

    by_tile = Window.partitionBy("tile_s", "device_id", "block_s")
    ordered_window = by_tile.orderBy("event_s", "enters")
    prefix_window = ordered_window.rowsBetween(Window.unboundedPreceding, 0)
    suffix_window = by_tile.orderBy(F.desc("event_s"), F.desc("enters")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    metrics = {
        name: agg.combine(
            agg.aggregate(f"if(enters, {name}, NULL)").over(prefix_window),
            agg.aggregate(f"if(enters, NULL, {name})").over(suffix_window),
        )
        for name, agg in aggs.items()
    }
    is_last_in_second = (
        ~F.lead("event_s").over(ordered_window).eqNullSafe(F.col("event_s"))
    )
    rolling_stats = events.withColumns({**metrics, "ends_second": is_last_in_second})
    return rolling_stats.filter("enters AND ends_second").selectExpr(
        "device_id",
        "timestamp_seconds(event_s) AS time",
        "data_points",
        "min_temperature",
        "max_temperature",
        "try_divide(sum_temperature, data_points) AS avg_temperature",
    )


def _partial_second_aggregates(readings: DataFrame, aggs: Aggregates) -> DataFrame:
    """Return partial aggregates per second for high-volume (hot) devices, and per reading for the rest.

    Other devices rarely have several readings in a second, so grouping them would add a shuffle and remove few rows.
    """
    keys = ("device_id", "epoch_s")
    is_hot = is_hot_device(readings)
    per_reading = readings.filter(~is_hot).select(
        *keys, *(agg.value.alias(name) for name, agg in aggs.items())
    )
    return per_reading.unionByName(
        readings.filter(is_hot).groupBy(*keys).agg(*aggregate_rows(aggs))
    )


@query
def rolling_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each device's temperature statistics over the trailing five minutes, at every second it reports."""
    return trailing_statistics(device_readings(DEVICE_LOG.load(spark, data_dir)))


def time_weighted_means(points: DataFrame, max_hold_s: int = 300) -> DataFrame:
    """Compute time-weighted hourly means, forward-filling each temperature for at most ``max_hold_s``."""
    blocks = with_overlapping_blocks(points, max_hold_s, width_s=HOUR).withColumn(
        "next_s", F.lead("epoch_s").over(block_window())
    )
    held_s = F.expr(
        f"least(next_s, epoch_s + {max_hold_s}, block_s + {HOUR}) - greatest(epoch_s, block_s)"
    )
    weighted = blocks.withColumn("held_s", held_s).filter("held_s > 0")
    means = weighted.groupBy("device_id", "block_s").agg(
        F.sum("held_s").alias("covered_s"),
        F.expr("sum(temperature * held_s) / sum(held_s) AS avg_temperature"),
    )
    return means.selectExpr(
        "device_id",
        "timestamp_seconds(block_s) AS hour",
        "covered_s",
        "avg_temperature",
    )


@query
def time_weighted_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly mean temperatures, weighted by time so that bursts of readings do not bias them."""
    return time_weighted_means(
        temperature_points(device_readings(DEVICE_LOG.load(spark, data_dir)))
    )


def find_overheating(
    points: DataFrame, alarm_temp: int = 45, reset_temp: int = 40, max_gap_s: int = 300
) -> DataFrame:
    """Find episodes that start at ``alarm_temp`` and end at ``reset_temp`` or at a gap longer than ``max_gap_s``."""
    aggs = {
        "points": count_agg("epoch_s"),
        "peak": largest(F.expr("struct(temperature, -epoch_s AS earliness)")),
    }
    episodes = find_runs(
        points,
        F.col("temperature") > reset_temp,
        aggs,
        max_gap_s=max_gap_s,
        trigger=F.col("temperature") >= alarm_temp,
    )
    return episodes.selectExpr(
        "device_id",
        "timestamp_seconds(start_s) AS episode_start",
        "timestamp_seconds(end_s) AS episode_end",
        "points",
        "peak.temperature AS peak_temperature",
        "timestamp_seconds(-peak.earliness) AS peak_time",
    )


@query
def overheat_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group high temperatures into alarm episodes, using hysteresis to prevent flapping."""
    return find_overheating(
        temperature_points(device_readings(DEVICE_LOG.load(spark, data_dir)))
    )
