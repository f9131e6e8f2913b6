"""Forecast a probe's position a few minutes ahead, so that it can be located after an outage."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermotrail.catalog import query
from thermotrail.functions.clock import MINUTE, floor_to
from thermotrail.functions.sphere import HERE, apply_displacement, displacement, point
from thermotrail.operators.blocks import (
    block_window,
    with_overlapping_blocks,
    is_own_row,
)
from thermotrail.operators.readings import position_fixes, probe_readings
from thermotrail.sources.tables import PROBE_LOG


def extrapolate_drift(fixes: DataFrame, horizon_s: int = 5 * MINUTE) -> DataFrame:
    """Extrapolate each whole minute's drift along its great circle, paired with the actual fix ``horizon_s`` later."""
    position = F.max(F.struct(*HERE))
    minutes = with_overlapping_blocks(
        fixes.filter(F.col("epoch_s") == floor_to("epoch_s", MINUTE)), MINUTE, horizon_s
    )
    samples = minutes.withColumns(
        {
            "earlier": position.over(block_window().rangeBetween(-MINUTE, -MINUTE)),
            "later": position.over(block_window().rangeBetween(horizon_s, horizon_s)),
        }
    ).filter(is_own_row() & F.isnotnull("earlier") & F.isnotnull("later"))
    east_m, north_m = (
        -horizon_s / MINUTE * offset_m
        for offset_m in displacement(HERE, point("earlier."))
    )
    latitude, longitude = apply_displacement(HERE, "east_m", "north_m")
    return samples.withColumns({"east_m": east_m, "north_m": north_m}).select(
        "device_id",
        F.timestamp_seconds("epoch_s").alias("time"),
        "later.*",
        latitude.alias("predicted_latitude"),
        longitude.alias("predicted_longitude"),
    )


@query
def probe_drift_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each probe's predicted and actual positions five minutes ahead."""
    return extrapolate_drift(
        position_fixes(probe_readings(PROBE_LOG.load(spark, data_dir)))
    )
