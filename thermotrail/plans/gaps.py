"""Missing and late readings: gap detection, interpolation of short gaps, and arrival lag."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermotrail.catalog import query
from thermotrail.functions.attendance import (
    presence_bitmasks,
    longest_gap_seconds,
    seconds_heard,
)
from thermotrail.functions.clock import DAY, HOUR, MICROS, TEN_MINUTES, floor_to
from thermotrail.functions.totals import largest, aggregate_rows, sum_agg
from thermotrail.operators.blocks import (
    block_window,
    with_overlapping_blocks,
    is_own_row,
)
from thermotrail.operators.buckets import fill_empty_buckets
from thermotrail.operators.pieces import (
    split_by_time,
    split_evenly,
    with_earlier_maximum,
    with_neighbours,
)
from thermotrail.operators.quantiles import exact_quantiles
from thermotrail.operators.readings import (
    device_readings,
    is_valid_uplink,
    probe_readings,
    probe_samples,
)
from thermotrail.operators.runs import find_runs
from thermotrail.sources.tables import DEVICE_LOG, PROBE_LOG, PROBE_MEASURES, UPLINKS


def missing_seconds(readings: DataFrame) -> DataFrame:
    """Compute missing seconds and the longest gap per ten-minute bucket, from a device's first reading to its last."""
    by_bucket = readings.groupBy(
        "device_id", floor_to("epoch_s", TEN_MINUTES).alias("bucket_s")
    )
    reported_buckets = by_bucket.agg(*aggregate_rows(presence_bitmasks())).select(
        "device_id",
        "bucket_s",
        (TEN_MINUTES - seconds_heard()).alias("data_gaps"),
        longest_gap_seconds().alias("longest_gap_s"),
    )
    filled = fill_empty_buckets(
        reported_buckets,
        TEN_MINUTES,
        {"data_gaps": TEN_MINUTES, "longest_gap_s": TEN_MINUTES},
    )
    return filled.selectExpr(
        "device_id",
        f"timestamp_seconds(bucket_s + {TEN_MINUTES}) AS time_interval_end",
        "data_gaps",
        "data_gaps > 0 AS has_gap",
        "longest_gap_s",
    )


@query
def device_data_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each device's data gaps per ten-minute bucket, expecting one reading per second."""
    return missing_seconds(device_readings(DEVICE_LOG.load(spark, data_dir)))


def find_outages(samples: DataFrame) -> DataFrame:
    """Find every gap between consecutive samples of a probe, with the heights before and after it."""
    lagged = with_neighbours(split_by_time(samples), ["epoch_s"], ["epoch_s", "height"])
    return lagged.filter("epoch_s - prev_epoch_s > 1").selectExpr(
        "device_id",
        "timestamp_seconds(prev_epoch_s + 1) AS gap_start",
        "timestamp_seconds(epoch_s) AS gap_end",
        "epoch_s - prev_epoch_s - 1 AS missing_seconds",
        "prev_height AS height_before",
        "height AS height_after",
    )


@query
def probe_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every loss of contact with a probe."""
    return find_outages(probe_samples(probe_readings(PROBE_LOG.load(spark, data_dir))))


def find_blackouts(readings: DataFrame, min_seconds: int = 10) -> DataFrame:
    """Find periods in which at least two probes, and more than half of those in flight, were not reporting.

    A probe is in flight (``aloft``) from its first reading to its last.
    """
    blackout_intervals = (
        _fleet_timeline(readings)
        .filter("silent >= 2 AND 2 * silent > aloft")
        .drop("aloft")
    )
    run_aggs = {
        "until_s": largest("until_s"),
        "peak_silent": largest("silent"),
        "lost_readings": sum_agg(F.expr("silent * (until_s - epoch_s)")),
    }
    runs = find_runs(
        blackout_intervals,
        F.expr("prev_until_s = epoch_s"),
        run_aggs,
        max_gap_s=DAY,
        keys=[],
    )
    blackouts = runs.selectExpr(
        "timestamp_seconds(start_s) AS blackout_start",
        "timestamp_seconds(until_s) AS blackout_end",
        "until_s - start_s AS seconds",
        "peak_silent",
        "lost_readings",
    )
    return blackouts.filter(F.col("seconds") >= min_seconds)


def _fleet_timeline(readings: DataFrame) -> DataFrame:
    """Count ``aloft`` and ``silent`` probes per interval from ``epoch_s`` to ``until_s``, never crossing midnight.

    Flights and reported seconds each increment a counter at their start and decrement it at their end. Flights are
    split at midnight, so each day's running sums start from zero and days can be processed independently.
    """
    flights = readings.groupBy("device_id").agg(
        F.min("epoch_s").alias("first_s"), F.max("epoch_s").alias("last_s")
    )
    days = F.sequence(floor_to("first_s", DAY), "last_s", F.lit(DAY).cast("long"))
    flight_intervals = flights.withColumn("day_s", F.explode(days)).selectExpr(
        "day_s",
        "greatest(first_s, day_s) AS from_s",
        "last_s + 1 AS to_s",
        "1L AS aloft",
        "0L AS heard",
    )
    probes_per_second = readings.groupBy("epoch_s").agg(
        F.count_distinct("device_id").alias("heard")
    )
    reporting_intervals = probes_per_second.withColumn(
        "day_s", floor_to("epoch_s", DAY)
    ).selectExpr(
        "day_s", "epoch_s AS from_s", "epoch_s + 1 AS to_s", "0L AS aloft", "heard"
    )
    deltas = (
        flight_intervals.unionByName(reporting_intervals)
        .selectExpr(
            "day_s",
            "stack(2, from_s, aloft, heard, to_s, -aloft, -heard) AS (epoch_s, aloft, heard)",
        )
        .filter(f"epoch_s < day_s + {DAY}")
        .groupBy("day_s", "epoch_s")
        .agg(F.sum("aloft").alias("aloft"), F.sum("heard").alias("heard"))
        .filter("aloft != 0 OR heard != 0")
    )
    day_window = Window.partitionBy("day_s").orderBy("epoch_s")
    return deltas.select(
        "epoch_s",
        F.coalesce(F.lead("epoch_s").over(day_window), F.col("day_s") + DAY).alias(
            "until_s"
        ),
        F.sum("aloft").over(day_window).alias("aloft"),
        F.sum(deltas.aloft - deltas.heard).over(day_window).alias("silent"),
    )


@query
def shared_blackouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return periods when most airborne probes stopped reporting at once, which suggests a fault on the ground."""
    return find_blackouts(probe_readings(PROBE_LOG.load(spark, data_dir)))


def interpolate_gaps(samples: DataFrame, max_span_s: int = 60) -> DataFrame:
    """Add a row, flagged as ``filled``, for each missing second between samples at most ``max_span_s`` apart.

    Each missing value, in both added and existing rows, is interpolated between the nearest non-null values of that
    measure if those are at most ``max_span_s`` apart.
    """
    measures = list(PROBE_MEASURES.values())
    window = block_window()
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    endpoints = {"next_s": F.lead("epoch_s").over(window)}
    for name in measures:
        for suffix, value_expr in (
            ("", name),
            ("_s", f"if({name} IS NULL, NULL, epoch_s)"),
        ):
            endpoints[f"{name}_before{suffix}"] = F.expr(
                f"last({value_expr}) IGNORE NULLS"
            ).over(running_window)
            endpoints[f"{name}_after{suffix}"] = F.expr(
                f"lead({value_expr}) IGNORE NULLS"
            ).over(window)
    with_endpoints = (
        with_overlapping_blocks(samples, max_span_s, max_span_s)
        .withColumns(endpoints)
        .filter(is_own_row())
    )

    # Added rows reuse the preceding sample's interpolation endpoints, which avoids another window.
    last_s = f"if(next_s - epoch_s <= {max_span_s}, next_s - 1, epoch_s)"
    upsampled = with_endpoints.withColumn(
        "each_s", F.expr(f"explode(sequence(epoch_s, {last_s}))")
    )
    values = [
        f"""round(CASE WHEN {m}_before_s = each_s THEN {m}_before
                       WHEN {m}_after_s - {m}_before_s <= {max_span_s}
                       THEN {m}_before + ({m}_after - {m}_before) * (each_s - {m}_before_s)
                                         / ({m}_after_s - {m}_before_s) END, 9) AS {m}"""
        for m in measures
    ]
    return upsampled.selectExpr(
        "device_id",
        "timestamp_seconds(each_s) AS time",
        *values,
        "each_s > epoch_s AS filled",
    )


@query
def fill_probe_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fill gaps of up to a minute in each probe's time series by linear interpolation."""
    return interpolate_gaps(
        probe_samples(probe_readings(PROBE_LOG.load(spark, data_dir)))
    )


def measure_arrival_lag(uplinks: DataFrame) -> DataFrame:
    """Compute lag statistics and early and out-of-order counts for valid uplinks, per hour of arrival.

    An uplink is out of order if a newer measurement from the same device was received strictly before it.
    """
    valid = uplinks.filter(is_valid_uplink()).selectExpr(
        "device_id",
        "unix_seconds(received_at) AS epoch_s",
        "unix_micros(received_at) AS received_us",
        "unix_micros(measured_at) AS measured_us",
    )
    lag_us = F.expr("received_us - measured_us")

    # Break ties by measurement time, so uplinks received simultaneously do not flag each other as out of order.
    sort_keys = ["received_us", "measured_us"]
    with_running_max = with_earlier_maximum(
        split_evenly(valid, HOUR, sort_keys), sort_keys, "measured_us"
    )
    counts = with_running_max.groupBy("bucket_s").agg(
        F.count("*").alias("uplinks"),
        F.max(lag_us).alias("max_lag_us"),
        F.count_if(lag_us < 0).alias("early"),
        F.expr("count_if(measured_us < earlier_maximum) AS out_of_order"),
    )
    lags = valid.select(
        floor_to("epoch_s", HOUR).alias("bucket_s"), lag_us.alias("lag_us")
    )
    quantiles = exact_quantiles(
        lags, ["bucket_s"], "lag_us", {"median_lag_us": 0.5, "p95_lag_us": 0.95}, MICROS
    )
    return counts.join(quantiles, "bucket_s").selectExpr(
        "timestamp_seconds(bucket_s) AS hour",
        "uplinks",
        *(
            f"{name}_lag_us / {MICROS} AS {name}_lag_s"
            for name in ("median", "p95", "max")
        ),
        "early",
        "out_of_order",
    )


@query
def arrival_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report message lag and out-of-order arrivals, to decide how long rollups should wait for late data."""
    return measure_arrival_lag(UPLINKS.load(spark, data_dir))
