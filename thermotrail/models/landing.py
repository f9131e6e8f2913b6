"""Forecast the landing position and time of probes that are still airborne or were lost in flight.

A balloon ascends until it bursts, then descends by parachute through the winds it measured during the ascent.
Until a probe's own burst height and fall rate are observed, they are estimated from the fleet's flights.
Uncertainty comes from backtesting: completed flights are truncated, forecast in the same way, and compared with
their actual landing.

A burst has no advance signal, so drift during the remaining ascent is uncertain. The same backtests determine its
blend weight, chosen to minimize the relative error at the worst-performing stage of the ascent.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermotrail.catalog import query
from thermotrail.functions.clock import HOUR, floor_to
from thermotrail.functions.sphere import (
    HERE,
    PREVIOUS,
    apply_displacement,
    displacement,
    great_circle_km,
    point,
)
from thermotrail.functions.totals import (
    MergeableAggregate,
    largest,
    aggregate_rows,
    min_agg,
)
from thermotrail.operators.blocks import with_recent_previous
from thermotrail.operators.lookup import salted_join
from thermotrail.operators.readings import filter_with_coordinates, probe_readings
from thermotrail.operators.trajectory import leg_speed
from thermotrail.plans.flights import HIGHEST_HEIGHT_M, LOWEST_HEIGHT_M
from thermotrail.sources.scratch import materialize
from thermotrail.sources.tables import PROBE_LOG

_MAX_STEP_S = 120
_MAX_WIND_SPEED = 150
_BAND_M = 500
_BURST_QUANTILES = 200
_DEFAULT_CLIMB_RATE = 5.0

# Fractions of the ascent and descent durations at which completed flights are truncated for backtesting.
_BACKTEST_CUTOFFS = {
    ("launch", "peak"): (0.1, 0.3, 0.5, 0.7, 0.9, 1.0),
    ("peak", "last"): (0.1, 0.3, 0.5, 0.7, 0.9),
}
_BLEND_WEIGHT_STEPS = 20

# A probe whose first reading is higher than any launch site is assumed to land at sea level.
_GROUND_M = "if(launch.height < 4000, launch.height, 0D)"
_HAS_BURST = "last.height < peak.height - 30"
_HAS_LANDED = f"{_HAS_BURST} AND last.height < {_GROUND_M} + 150"

# A case is a flight's history up to a cutoff time.
_CASE_KEY = ["device_id", "cut_s"]


@dataclass(frozen=True)
class _BalloonModel:
    """Burst and descent parameters for a fleet's balloons. The defaults describe a typical weather balloon."""

    braking: float = 1.5
    """As air density increases, a parachute slows by a factor of exp(braking) between burst and ground."""
    fall_rate: float = 7.0
    """Descent speed at ground level, in m/s."""
    burst_heights: Sequence[float] = (30_000.0,)
    """Evenly spaced quantiles, in metres."""

    def slowest_fall_s(self, burst_m: str, from_m: str, to_m: str) -> str:
        """Return SQL for the descent time in seconds between two heights, at a ground-level fall rate of 1 m/s."""
        scale_m = self._scale_m(burst_m)
        lower, upper = (
            f"exp(({_GROUND_M} - {height}) / {scale_m})" for height in (to_m, from_m)
        )
        return f"greatest(0D, {scale_m} * ({lower} - {upper}))"

    def observed_fall_rate(self) -> str:
        """Return SQL for the ground-level fall rate implied by the latest descent step, or null without one.

        Time since the peak is unreliable, because the true peak may have occurred during an outage.
        """
        rate = f"sinking.speed * exp(({_GROUND_M} - sinking.height) / {self._scale_m('peak.height')})"
        return f"if({_HAS_BURST} AND sinking.since_s >= peak.epoch_s, {rate}, NULL)"

    def burst_height(self) -> Column:
        """Return the observed burst height, or else the median of the fleet's burst heights above the current peak."""
        higher_bursts = F.filter(
            F.lit(np.array(self.burst_heights)),
            lambda height: height > F.col("peak.height"),
        )
        median = F.get(higher_bursts, (F.size(higher_bursts) / 2).cast("int"))
        return F.coalesce(F.when(~F.expr(_HAS_BURST), median), "peak.height")

    def _scale_m(self, burst_m: str) -> str:
        """Return SQL for the scale height: the metres over which the descent slows by a factor of e."""
        return f"(greatest({burst_m} - {_GROUND_M}, {_BAND_M}) / {self.braking}D)"


def forecast_landings(
    readings: DataFrame, confidence: float = 0.9, waypoint_s: int = 10
) -> DataFrame:
    """Return the last state and predicted landing of each probe that has a height and position and has not landed.

    ``radius_km`` and ``margin_s`` are the ``confidence`` quantiles of the backtest position and time errors for
    the same ``phase``, scaled by the remaining flight time. Both are null until at least one flight has
    completed. Ground elevation is assumed to equal that of the launch site.

    Winds and fall rates are measured between the last readings of consecutive buckets of ``waypoint_s`` seconds,
    which averages out noise in individual positions and heights. A value of 1 gives one step per second.
    """
    waypoints = materialize(_build_waypoints(readings, waypoint_s), "waypoints")
    flights = materialize(
        waypoints.groupBy("device_id").agg(*aggregate_rows(_flight_aggregates())),
        "flights",
    )

    cutoffs_sql = ", ".join(
        f"bigint({start}.epoch_s + {fraction} * ({end}.epoch_s - {start}.epoch_s))"
        for (start, end), fractions in _BACKTEST_CUTOFFS.items()
        for fraction in fractions
    )
    cases = flights.selectExpr(
        "device_id",
        f"posexplode(if({_HAS_LANDED}, array({cutoffs_sql}), array(last.epoch_s))) AS (stage, cut_s)",
        f"if({_HAS_LANDED}, last, NULL) AS truth",
    )
    case_waypoints = salted_join(
        waypoints,
        cases.select(*_CASE_KEY).distinct(),
        "device_id",
        floor_to("epoch_s", HOUR),
        "inner",
    )
    drifts = _integrate_drift(
        _winds_by_band(case_waypoints.filter("epoch_s <= cut_s")),
        _fit_balloon_model(flights, waypoints),
    )
    drifts = materialize(drifts.join(cases, _CASE_KEY), "landings")
    forecasts = _with_landing(
        drifts.withColumn("trust", F.lit(_fit_blend_weight(drifts)))
    )

    horizon_s = F.col("remaining_s") + waypoint_s
    time_error_s = F.expr("abs(last.epoch_s + remaining_s - truth.epoch_s)")
    error_quantiles = forecasts.groupBy("phase").agg(
        F.percentile_approx(
            great_circle_km(HERE, point("truth.")) / horizon_s, confidence
        ).alias("km_per_second"),
        F.percentile_approx(time_error_s / horizon_s, confidence).alias(
            "seconds_per_second"
        ),
    )
    airborne = forecasts.filter("truth IS NULL").join(error_quantiles, "phase")
    return airborne.select(
        "device_id",
        "phase",
        F.timestamp_seconds("last.epoch_s").alias("last_heard"),
        *(F.col(f"last.{name}").alias(f"last_{name}") for name in ("height", *HERE)),
        F.expr("timestamp_seconds(last.epoch_s + ceil(remaining_s)) AS landing_time"),
        *HERE,
        (F.col("km_per_second") * horizon_s).alias("radius_km"),
        (F.col("seconds_per_second") * horizon_s).alias("margin_s"),
    )


def _build_waypoints(readings: DataFrame, waypoint_s: int) -> DataFrame:
    """Downsample to one height and position per time bucket, dropping jumps that exceed the maximum wind speed.

    ``top`` is the bucket's highest reading. If the previous waypoint is recent, ``east_m``, ``north_m``,
    ``down_m`` and ``step_s`` hold the displacement and elapsed time since that waypoint.
    """
    valid_readings = filter_with_coordinates(
        readings.filter(F.col("height").between(LOWEST_HEIGHT_M, HIGHEST_HEIGHT_M))
    )
    buckets = valid_readings.groupBy(floor_to("epoch_s", waypoint_s), "device_id")
    downsampled = buckets.agg(
        F.max(F.struct("epoch_s", "height", *HERE)).alias("last"),
        F.max(F.struct("height", "epoch_s")).alias("top"),
    ).select("device_id", "last.*", "top")
    steps = with_recent_previous(downsampled, _MAX_STEP_S).filter(
        ~F.col("follows") | (leg_speed() <= _MAX_WIND_SPEED)
    )
    east_m, north_m = displacement(PREVIOUS, HERE)
    down_m = F.expr("prev_height - height")
    step_s = F.expr("epoch_s - prev_epoch_s")
    drift_cols = {
        "east_m": east_m,
        "north_m": north_m,
        "down_m": down_m,
        "step_s": step_s,
    }
    drift_cols["is_sinking"] = (2 * step_s > waypoint_s) & (down_m > step_s)
    return steps.select(
        *downsampled.columns,
        *(
            F.when(steps.follows, value).alias(name)
            for name, value in drift_cols.items()
        ),
    )


def _flight_aggregates() -> dict[str, MergeableAggregate]:
    """Return aggregates for a flight's first, highest and last points, and its latest significant descent step."""
    step_sql = "struct(epoch_s - step_s AS since_s, height + down_m / 2 AS height, down_m / step_s AS speed)"
    return {
        "sinking": largest(F.expr(f"if(is_sinking, {step_sql}, NULL)")),
        "launch": min_agg(F.struct("epoch_s", "height")),
        "peak": largest("top"),
        "last": largest(F.struct("epoch_s", "height", *HERE)),
    }


def _fit_balloon_model(flights: DataFrame, waypoints: DataFrame) -> _BalloonModel:
    """Fit the balloon model to the fleet's flights. Parameters without observations keep their defaults."""
    landed_waypoints = salted_join(
        waypoints,
        flights.filter(_HAS_LANDED),
        "device_id",
        floor_to("epoch_s", HOUR),
        "inner",
    )
    descents = landed_waypoints.filter("epoch_s > peak.epoch_s")
    midpoints = descents.filter(
        "try_divide(peak.height - height, peak.height - last.height) BETWEEN 0.4 AND 0.6"
    )
    # The lower half of a descent takes exp(braking / 2) times as long as the upper half.
    braking = F.expr("2 * ln((last.epoch_s - epoch_s) / (epoch_s - peak.epoch_s))")
    model = _BalloonModel()
    if (
        median_braking := midpoints.agg(F.percentile_approx(braking, 0.5)).first()[0]
    ) is not None:
        model = _BalloonModel(max(median_braking, 0.01))

    probabilities = [(i + 0.5) / _BURST_QUANTILES for i in range(_BURST_QUANTILES)]
    fitted_params = flights.filter(_HAS_BURST).agg(
        F.percentile_approx(F.expr(model.observed_fall_rate()), 0.5).alias("fall_rate"),
        F.percentile_approx("peak.height", F.lit(np.array(probabilities))).alias(
            "burst_heights"
        ),
    )
    return replace(
        model,
        **{
            name: value
            for name, value in fitted_params.first().asDict().items()
            if value
        },
    )


def _winds_by_band(case_waypoints: DataFrame) -> DataFrame:
    """Return the mean wind per case and height band, with the case's flight aggregates. Wind defaults to zero.

    A band's wind applies from ``floor_m`` to ``ceiling_m``, the range in which it is the nearest measured band.
    """
    flight_aggs = _flight_aggregates()
    case_window = Window.partitionBy(*_CASE_KEY)
    bands = case_waypoints.groupBy(
        *_CASE_KEY, F.expr(f"floor(height / {_BAND_M}) * {_BAND_M} AS band_m")
    ).agg(
        *(
            F.expr(f"coalesce(sum({axis}_m) / sum(step_s), 0) AS {axis}_speed")
            for axis in ("east", "north")
        ),
        F.count("step_s").alias("steps"),
        *aggregate_rows(flight_aggs),
    )
    case_aggs = {
        name: agg.aggregate(name).over(case_window) for name, agg in flight_aggs.items()
    }
    bands_with_totals = bands.withColumns(
        {**case_aggs, "all_steps": F.sum("steps").over(case_window)}
    )
    height_window = case_window.orderBy("band_m")
    lower_m, upper_m = (
        (F.col("band_m") + _BAND_M + offset_fn("band_m").over(height_window)) / 2
        for offset_fn in (F.lag, F.lead)
    )
    return bands_with_totals.filter("steps > 0 OR all_steps = 0").withColumns(
        {
            "floor_m": F.coalesce(lower_m, F.lit(LOWEST_HEIGHT_M)),
            "ceiling_m": F.coalesce(upper_m, F.lit(HIGHEST_HEIGHT_M)),
        }
    )


def _integrate_drift(bands: DataFrame, model: _BalloonModel) -> DataFrame:
    """Sum each case's remaining ascent and descent time, and the resulting drift, over all height bands.

    The ``likely`` drift assumes an ascent to the expected burst height; the ``least`` drift assumes an immediate burst.
    """
    observed_climb = (
        "try_divide(last.height - launch.height, last.epoch_s - launch.epoch_s)"
    )
    climb_rate = f"if({observed_climb} >= 1, {observed_climb}, {_DEFAULT_CLIMB_RATE}D)"
    fall_rate = f"coalesce({model.observed_fall_rate()}, {model.fall_rate}D)"

    def time_in_band_s(burst_m: str) -> Column:
        max_height_m = f"least(ceiling_m, if({_HAS_BURST}, last.height, {burst_m}))"
        ascent_s = f"greatest(0D, {max_height_m} - greatest(floor_m, last.height)) / {climb_rate}"
        unit_rate_descent_s = model.slowest_fall_s(
            burst_m, max_height_m, f"greatest(floor_m, {_GROUND_M})"
        )
        return F.expr(f"{ascent_s} + {unit_rate_descent_s} / {fall_rate}")

    drift_aggs = (
        F.expr(f"sum({axis}_speed * {scenario}_s) AS {scenario}_{axis}_m")
        for scenario in ("likely", "least")
        for axis in ("east", "north")
    )
    return (
        bands.withColumn(
            "phase", F.expr(f"if({_HAS_BURST}, 'descending', 'ascending')")
        )
        .withColumn("burst_m", model.burst_height())
        .withColumns(
            {
                "likely_s": time_in_band_s("burst_m"),
                "least_s": time_in_band_s("peak.height"),
            }
        )
        .groupBy(*_CASE_KEY, "phase", "last")
        .agg(F.sum("likely_s").alias("remaining_s"), *drift_aggs)
    )


def _with_landing(drifts: DataFrame) -> DataFrame:
    """Offset the last position by a blend of the ``least`` and ``likely`` drifts, weighting the latter by ``trust``."""
    blended_drift = {
        axis: F.expr(f"(1 - trust) * least_{axis} + trust * likely_{axis}")
        for axis in ("east_m", "north_m")
    }
    latitude, longitude = apply_displacement(point("last."), *blended_drift)
    return drifts.withColumns(blended_drift).withColumns(
        {"latitude": latitude, "longitude": longitude}
    )


def _fit_blend_weight(drifts: DataFrame) -> float:
    """Grid-search for the blend weight that minimizes the worst relative error across ascent stages.

    Each stage's median error is measured against a baseline that predicts the last known position.
    """
    backtests = drifts.filter("truth IS NOT NULL AND phase = 'ascending'")
    weight_grid = F.lit(
        [step / _BLEND_WEIGHT_STEPS for step in range(_BLEND_WEIGHT_STEPS + 1)]
    )
    forecast_error, baseline_error = (
        F.percentile_approx(great_circle_km(position, point("truth.")), 0.5)
        for position in (HERE, point("last."))
    )
    ascents = backtests.filter(
        F.col("stage") < len(_BACKTEST_CUTOFFS["launch", "peak"])
    )
    candidates = _with_landing(ascents.withColumn("trust", F.explode(weight_grid)))
    stage_errors = candidates.groupBy("trust", "stage").agg(
        F.try_divide(forecast_error, baseline_error).alias("ratio")
    )
    best = (
        stage_errors.groupBy("trust")
        .agg(F.max("ratio").alias("worst"))
        .orderBy("worst", "trust")
        .first()
    )
    return best.trust if best else 0.0


@query
def landing_site_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast the landing position, time and search radius for every probe with no recorded landing."""
    return forecast_landings(probe_readings(PROBE_LOG.load(spark, data_dir)))
