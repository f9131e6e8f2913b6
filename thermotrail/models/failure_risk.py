"""Score devices by failure risk to prioritize maintenance.

The risk is a ranking score, not a probability. It requires no failure history and is built from risk signals that a
technician can verify individually.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermotrail.catalog import query
from thermotrail.functions.clock import DAY, HOUR, floor_to
from thermotrail.functions.values import clamp, is_finite
from thermotrail.operators.readings import device_readings
from thermotrail.plans.stored_hours import deduplicate_hours
from thermotrail.sources.tables import DEVICE_LOG, STORED_HOURS

# The value at which each signal alone yields a risk of 0.5.
HALF_RISK_AT = {
    "gap_growth": 0.2,
    "silence_growth": 0.7,
    "stuck_share": 0.5,
    "dead_share": 0.5,
    "temperature_drift": 3.0,
}

# A working sensor reports at least two distinct values within this many seconds of readings.
_STUCK_AFTER_S = 600
# Additive smoothing: add this many healthy seconds to the denominator so that small samples don't cause false alarms.
_SMOOTHING_PSEUDOCOUNT = 30
# Lower bound on the IQR, so that a change of a degree or two is not flagged on a device with a very stable history.
_MIN_SPREAD_DEGREES = 2


def score_failure_risk(
    readings: DataFrame, stored_hours: DataFrame, lookback_s: int = 2 * DAY
) -> DataFrame:
    """Return five risk signals, the combined ``risk`` (0 to 1) and the main ``cause`` for each device with readings.

    Signals are computed over the most recent half of the device's reported hours, limited to ``lookback_s`` seconds.

    * ``gap_growth``: increase over the earlier hours in the fraction of readings missing within an hour, counting
      gaps of any length; null if there are no earlier hours.
    * ``silence_growth``: the same increase for the fraction of time spent offline between reported hours; null if
      there are fewer than two earlier hours to use as a baseline.
    * ``stuck_share``: fraction of seconds that fall in hours with a constant temperature.
    * ``dead_share``: fraction of seconds with a null temperature.
    * ``temperature_drift``: deviation of the median hourly maximum from that of the device's earlier
      ``stored_hours``, in units of their interquartile range (IQR); null if there are none.
    """
    signals = _with_drift(
        _recent_risk_signals(_hourly_health(readings), lookback_s), stored_hours
    )
    severity = {
        signal: f"coalesce(pow({signal} / {scale}, 2), 0)"
        for signal, scale in HALF_RISK_AT.items()
    }
    severity_structs = ", ".join(
        f"struct({expr} AS severity, '{signal}' AS sign)"
        for signal, expr in severity.items()
    )
    return signals.selectExpr(
        "device_id",
        "timestamp_seconds(last_s) AS last_seen",
        *HALF_RISK_AT,
        f"1 - pow(0.5, {' + '.join(severity.values())}) AS risk",
        f"if(risk > 0, greatest({severity_structs}).sign, NULL) AS cause",
    )


def _recent_risk_signals(health: DataFrame, lookback_s: int) -> DataFrame:
    def ratio(part: str, total: str, period: str = "is_recent") -> str:
        return f"sum({part}) FILTER (WHERE {period}) / (sum({total}) FILTER (WHERE {period}) + {_SMOOTHING_PSEUDOCOUNT})"

    device_window = Window.partitionBy("device_id")
    in_later_half = F.cume_dist().over(device_window.orderBy("last_s")) > 0.5
    is_recent = in_later_half & (
        F.max("last_s").over(device_window) - F.col("last_s") <= lookback_s
    )
    gap_growth = F.expr(
        f"{ratio('lost', 'lost + heard')} - {ratio('lost', 'lost + heard', 'NOT is_recent')}"
    )
    recent_downtime, baseline_downtime = (
        F.expr(
            f"if(count_if({period}) > 1, 1 - sum(last_s - first_s + cadence_s) FILTER (WHERE {period})"
            f" / (max(last_s + cadence_s) FILTER (WHERE {period}) - min(first_s) FILTER (WHERE {period})), NULL)"
        )
        for period in ("is_recent", "NOT is_recent")
    )
    return (
        health.withColumn("is_recent", is_recent)
        .groupBy("device_id")
        .agg(
            F.max("last_s").alias("last_s"),
            F.expr("min(block_s) FILTER (WHERE is_recent) AS recent_from_s"),
            clamp(gap_growth, 0.0, 1.0).alias("gap_growth"),
            clamp(recent_downtime - baseline_downtime, 0.0, 1.0).alias(
                "silence_growth"
            ),
            F.expr(ratio("if(is_stuck, heard, 0)", "heard")).alias("stuck_share"),
            F.expr(ratio("dead", "heard")).alias("dead_share"),
            F.expr(
                "percentile_approx(max_temperature, 0.5) FILTER (WHERE is_recent) AS recent_level"
            ),
        )
    )


def _with_drift(devices: DataFrame, stored_hours: DataFrame) -> DataFrame:
    history = stored_hours.filter(is_finite("max_temperature")).withColumnRenamed(
        "device_id", "stored_id"
    )
    join_condition = F.expr(
        "stored_id = device_id AND unix_seconds(hour) < recent_from_s"
    )
    return (
        devices.join(history, join_condition, "left")
        .groupBy(*devices.columns)
        .agg(F.percentile_approx("max_temperature", [0.25, 0.5, 0.75]).alias("usual"))
        .withColumn(
            "spread", F.expr(f"greatest(usual[2] - usual[0], {_MIN_SPREAD_DEGREES})")
        )
        .withColumn("temperature_drift", F.expr("(recent_level - usual[1]) / spread"))
    )


def _hourly_health(readings: DataFrame) -> DataFrame:
    """Count reported (``heard``), null (``dead``) and missing (``lost``) seconds per device-hour; flag ``is_stuck``.

    Missing readings are measured against the hour's shortest interval, so a low reporting rate is not counted as loss.
    """
    seconds = readings.groupBy("device_id", "epoch_s").agg(
        F.max("temperature").alias("temperature")
    )
    prev_s = F.lag("epoch_s").over(
        Window.partitionBy("device_id", "block_s").orderBy("epoch_s")
    )
    intervals = seconds.withColumn("block_s", floor_to("epoch_s", HOUR)).withColumn(
        "step_s", F.col("epoch_s") - prev_s
    )
    measured_s = "sum(step_s) FILTER (WHERE temperature IS NOT NULL)"
    return intervals.groupBy("device_id", "block_s").agg(
        F.min("epoch_s").alias("first_s"),
        F.max("epoch_s").alias("last_s"),
        F.expr("coalesce(min(step_s), 1) AS cadence_s"),
        F.count("*").alias("heard"),
        F.expr("count_if(temperature IS NULL) AS dead"),
        F.expr("coalesce(sum(step_s) / min(step_s) - count(step_s), 0) AS lost"),
        F.expr(
            f"min(temperature) = max(temperature) AND {measured_s} >= {_STUCK_AFTER_S} AS is_stuck"
        ),
        F.max("temperature").alias("max_temperature"),
    )


@query
def device_failure_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each device's near-term failure risk from growing gaps, a stuck or dead sensor, and temperature drift."""
    readings = device_readings(DEVICE_LOG.load(spark, data_dir))
    return score_failure_risk(
        readings, deduplicate_hours(STORED_HOURS.load(spark, data_dir))
    )
