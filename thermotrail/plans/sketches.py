"""Approximate aggregations using fixed-size sketches: the log is read once and only the sketches are shuffled."""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermotrail.catalog import query
from thermotrail.functions.clock import DAY, HOUR, floor_to, utc_date
from thermotrail.functions.sphere import map_cell
from thermotrail.operators.quantiles import QUARTILES
from thermotrail.operators.readings import (
    device_readings,
    filter_with_coordinates,
    probe_readings,
)
from thermotrail.sources.tables import DEVICE_LOG, PROBE_LOG, PROBE_MEASURES

_MERGE_BUCKETS = 256


def estimate_quartiles(readings: DataFrame, rank_error: float = 0.001) -> DataFrame:
    """Compute exact count, min and max per day and measure, and quartiles within ``rank_error`` of their true rank."""
    measures = list(PROBE_MEASURES.values())
    fractions = ", ".join(map(str, QUARTILES.values()))
    accuracy = math.ceil(1 / rank_error)
    summaries = [
        F.expr(
            f"""struct('{m}' AS measure, count({m}) AS value_count, min({m}) AS min, max({m}) AS max,
                          percentile_approx({m}, array({fractions}), {accuracy}) AS quartiles) AS {m}"""
        )
        for m in measures
    ]
    daily = readings.groupBy(utc_date("epoch_s").alias("day")).agg(*summaries)
    quartiles = [
        f"quartiles[{index}] AS {name}" for index, name in enumerate(QUARTILES)
    ]
    return (
        daily.select("day", F.inline(F.array(*measures)))
        .filter("value_count > 0")
        .selectExpr("day", "measure", "value_count", "min", *quartiles, "max")
    )


@query
def approx_measure_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily quartiles of the four probe measures."""
    return estimate_quartiles(probe_readings(PROBE_LOG.load(spark, data_dir)))


def estimate_active_devices(readings: DataFrame, sketch_bits: int = 15) -> DataFrame:
    """Count readings per non-empty hour and estimate distinct devices for that hour and the trailing 24 hours.

    Each hour gets one HyperLogLog sketch, and a day is the union of 24. At 15 bits the standard error is 0.6 %.
    """
    hourly = readings.groupBy(floor_to("epoch_s", HOUR).alias("hour_s")).agg(
        F.count("*").alias("readings"),
        F.hll_sketch_agg(F.xxhash64("device_id"), sketch_bits).alias("sketch"),
    )
    trailing = hourly.withColumn(
        "as_of_s", F.expr(f"explode(sequence(hour_s, hour_s + {DAY - HOUR}, {HOUR}L))")
    )
    current_hour_filter = "FILTER (WHERE hour_s = as_of_s)"
    estimates = trailing.groupBy(F.timestamp_seconds("as_of_s").alias("hour")).agg(
        F.expr(f"sum(readings) {current_hour_filter} AS readings"),
        F.expr(
            f"max(hll_sketch_estimate(sketch)) {current_hour_filter} AS active_devices"
        ),
        F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS active_24h"),
    )
    return estimates.filter("readings IS NOT NULL")


@query
def approx_active_devices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of active devices per hour and over the trailing 24 hours."""
    return estimate_active_devices(device_readings(DEVICE_LOG.load(spark, data_dir)))


def estimate_busy_cells(
    readings: DataFrame,
    min_share: float = 0.005,
    error_share: float = 0.0005,
    cells_per_degree: int = 1024,
) -> DataFrame:
    """Find the map cells that contain at least ``min_share`` of the readings with coordinates.

    Counts come from a frequent-items sketch with an error of at most ``error_share`` of the total. There are
    no false negatives, and false positives are at most ``2 * error_share`` below ``min_share``.
    """
    threshold = min_share - error_share
    max_items_tracked = math.ceil(4 / error_share)
    top_k = math.ceil(1 / (threshold - error_share))
    grid_width = 360 * cells_per_degree + 1
    cells = filter_with_coordinates(readings).withColumns(map_cell(cells_per_degree))
    cell_ids = cells.selectExpr(
        f"bigint(cell_y) * {grid_width} + cell_x + {grid_width // 2} AS cell",
        f"spark_partition_id() % {_MERGE_BUCKETS} AS lane",
    )
    # Pre-merge by bucket so that a single task does not have to merge the sketches of all input splits.
    partial_sketches = cell_ids.groupBy("lane").agg(
        F.count("*").alias("total"),
        F.expr(f"approx_top_k_accumulate(cell, {max_items_tracked}) AS sketch"),
    )
    merged_sketch = partial_sketches.groupBy(F.lit("all")).agg(
        F.sum("total").alias("total"),
        F.expr(f"approx_top_k_combine(sketch, {max_items_tracked}) AS sketch"),
    )
    frequent_items = merged_sketch.selectExpr(
        "total", f"inline(approx_top_k_estimate(sketch, {top_k}))"
    )
    return frequent_items.filter(
        F.col("count") >= threshold * F.col("total")
    ).selectExpr(
        f"int(floor(item / {grid_width})) AS cell_y",
        f"int(pmod(item, {grid_width}) - {grid_width // 2}) AS cell_x",
        "count AS estimated_readings",
        "total",
    )


@query
def approx_busy_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate which fine-grained map cells account for at least half a percent of all readings."""
    return estimate_busy_cells(device_readings(DEVICE_LOG.load(spark, data_dir)))
