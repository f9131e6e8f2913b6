"""Probe height smoothing, and height estimation from pressure and temperature."""

from itertools import pairwise

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermotrail.catalog import query
from thermotrail.functions.clock import DAY, HOUR, floor_to
from thermotrail.functions.values import clamp
from thermotrail.models.least_squares import product_sums, ridge_weights
from thermotrail.operators.kernels import map_ordered_groups
from thermotrail.operators.lookup import salted_join
from thermotrail.operators.readings import probe_readings, probe_samples
from thermotrail.sources.scratch import materialize
from thermotrail.sources.tables import PROBE_LOG

# Alpha-beta filter: the residual gains for height (alpha) and speed (beta), and the gap after which it resets.
HEIGHT_GAIN = 0.3
SPEED_GAIN = 0.05
RESTART_AFTER_S = 60

# International Standard Atmosphere: pressure altitude in metres, and temperature at that altitude in degrees Celsius.
_STANDARD_HEIGHT = """if(air_pressure > 22632, 44330.8 * (1 - pow(air_pressure / 101325, 0.190263)),
                         11000 + 6341.6 * (ln(22632) - ln(air_pressure)))"""
_STANDARD_TEMPERATURE = "greatest(15 - 0.0065 * standard_m, -56.5)"

_FEATURES = ("constant", "tens_of_km", "warmth")


def smooth_heights(samples: DataFrame, block_s: int = DAY) -> DataFrame:
    """Apply an alpha-beta filter to each probe's heights, returning smoothed height and vertical speed in m/s.

    The filter is sequential but linear, so time blocks can be processed in parallel. Each block whose state may
    carry over to the next is first summarized as an affine map from its initial state to its final state.
    Composing these few summaries gives the exact initial state of every block.
    """
    heights = samples.where("height IS NOT NULL").select(
        "device_id", "epoch_s", "height"
    )
    heights = heights.withColumn("block_s", floor_to("epoch_s", block_s))
    block_keys = ["device_id", "block_s"]

    carryover_blocks = heights.where(
        F.expr("epoch_s - block_s") >= block_s - RESTART_AFTER_S
    ).select(*block_keys)
    summaries = map_ordered_groups(
        heights.join(carryover_blocks, block_keys, "left_semi"),
        block_keys,
        _summarize_blocks,
        "device_id string, epoch_s bigint, height double, last_s bigint, responses array<double>",
    )
    state_schema = "device_id string, epoch_s bigint, height double, smooth_height double, vertical_speed double"
    initial_states = map_ordered_groups(
        summaries, ["device_id"], _propagate_block_states, state_schema
    )
    initial_states = initial_states.withColumn(
        "block_s", floor_to("epoch_s", block_s) + block_s
    )

    filter_input = heights.unionByName(initial_states, allowMissingColumns=True)
    return map_ordered_groups(
        filter_input, block_keys, _filter_blocks, state_schema
    ).selectExpr(
        "device_id",
        "timestamp_seconds(epoch_s) AS time",
        "height",
        "round(smooth_height, 9) AS smooth_height",
        "round(vertical_speed, 9) AS vertical_speed",
    )


def _alpha_beta_filter(
    seconds: np.ndarray, heights: np.ndarray, level: float, speed: float
) -> np.ndarray:
    """Return the (height, speed) state after each sample, given the state after the first."""
    states = [(level, speed)]
    for elapsed_s, height in zip(
        np.diff(seconds).tolist(), heights[1:].tolist(), strict=True
    ):
        if elapsed_s > RESTART_AFTER_S:
            level, speed = height, 0.0
        else:
            predicted = level + speed * elapsed_s
            residual = height - predicted
            level = predicted + HEIGHT_GAIN * residual
            speed = speed + SPEED_GAIN * residual / elapsed_s
        states.append((level, speed))
    return np.array(states)


def _summarize_blocks(samples: pd.DataFrame, starts: np.ndarray) -> pd.DataFrame:
    """Return each block's first sample, its final state after a reset, and its unit height and speed responses."""
    seconds, heights = (
        np.split(samples[name].to_numpy(), starts[1:]) for name in ("epoch_s", "height")
    )
    responses = [
        np.concatenate(
            [
                _alpha_beta_filter(s, h, h[0], 0.0)[-1],
                _alpha_beta_filter(s, 0 * h, 1.0, 0.0)[-1],
                _alpha_beta_filter(s, 0 * h, 0.0, 1.0)[-1],
            ]
        )
        for s, h in zip(seconds, heights, strict=True)
    ]
    first_samples = samples.loc[starts, ["device_id", "epoch_s", "height"]]
    return first_samples.assign(
        last_s=[block[-1] for block in seconds], responses=responses
    )


def _propagate_block_states(
    summaries: pd.DataFrame, starts: np.ndarray
) -> pd.DataFrame:
    """Return the exact final state of each summarized block, as rows with a null height."""
    states = []
    for start, end in pairwise([*starts, len(summaries)]):
        state, state_s = (0.0, 0.0), -np.inf
        for block in summaries.iloc[start:end].itertuples():
            level, speed = _alpha_beta_filter(
                np.array([state_s, block.epoch_s]), np.array([0, block.height]), *state
            )[-1]
            base_state, height_response, speed_response = np.reshape(
                block.responses, (3, 2)
            )
            state = (
                base_state
                + (level - block.height) * height_response
                + speed * speed_response
            )
            state_s = block.last_s
            states.append((block.device_id, state_s, None, *state))
    return pd.DataFrame(
        states,
        columns=["device_id", "epoch_s", "height", "smooth_height", "vertical_speed"],
    )


def _filter_blocks(samples: pd.DataFrame, starts: np.ndarray) -> pd.DataFrame:
    """Run the alpha-beta filter on each block, starting from the propagated state in its first row if present."""
    seconds, heights = (
        np.split(samples[name].to_numpy(), starts[1:]) for name in ("epoch_s", "height")
    )
    first_rows = samples.loc[starts]
    levels = first_rows["smooth_height"].fillna(first_rows["height"])
    speeds = first_rows["vertical_speed"].fillna(0.0)
    states = np.concatenate(
        list(map(_alpha_beta_filter, seconds, heights, levels, speeds))
    )
    smoothed = samples.drop(columns="block_s").assign(
        smooth_height=states[:, 0], vertical_speed=states[:, 1]
    )
    return smoothed[smoothed["height"].notna()]


@query
def smooth_probe_heights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each probe's smoothed height and vertical speed."""
    return smooth_heights(
        probe_samples(probe_readings(PROBE_LOG.load(spark, data_dir)))
    )


def estimate_heights(samples: DataFrame) -> DataFrame:
    """Predict each sample's height from its pressure and temperature, using a leave-one-probe-out model.

    The standard atmosphere gives a baseline height, and a regression fits the fleet's residuals. Each probe's
    sums are subtracted from the fleet totals, so a faulty altimeter cannot bias its own predictions. Sums are
    decimals to make the subtraction exact, and inputs are clamped so that no single outlier outweighs a flight.
    """
    valid_samples = materialize(
        samples.where("air_pressure > 0").drop("wind_speed"), "samples"
    )
    baseline_df = valid_samples.withColumn(
        "standard_m", clamp(F.expr(_STANDARD_HEIGHT), -5e3, 1e5)
    )
    temperature_deviation = clamp(
        F.expr(f"coalesce(temperature - {_STANDARD_TEMPERATURE}, 0)"), -30.0, 30.0
    )
    features_df = baseline_df.withColumns(
        {
            "constant": F.lit(1.0),
            "tens_of_km": F.col("standard_m") / 1e4,
            "warmth": F.col("standard_m") / 1e5 * temperature_deviation,
            "departure_m": clamp(F.expr("height - standard_m"), -1e4, 1e4),
        }
    )

    sums = F.array(F.count("height"), *product_sums(_FEATURES, "departure_m")).cast(
        "array<decimal(36,9)>"
    )
    probe_sums = materialize(
        features_df.groupBy("device_id").agg(sums.alias("own")), "probe-sums"
    )
    sum_indexes = range(1 + len(_FEATURES) * (len(_FEATURES) + 1))
    fleet_sums = probe_sums.agg(
        F.array(*(F.expr(f"sum(own[{i}])") for i in sum_indexes)).cast(
            "array<decimal(36,9)>"
        )
    )
    leave_one_out_sums = probe_sums.withColumn("fleet", fleet_sums.scalar()).withColumn(
        "others",
        F.expr("zip_with(fleet, own, (everyone, self) -> double(everyone - self))"),
    )
    fit_udf = F.pandas_udf(_fit_ridge_models, "array<double>")
    models = leave_one_out_sums.where("others[0] > 0").select(
        "device_id", fit_udf("others").alias("weights")
    )

    residual_sql = " + ".join(
        f"weights[{i}] * {feature}" for i, feature in enumerate(_FEATURES)
    )
    return salted_join(
        features_df, models, "device_id", spread_by=floor_to("epoch_s", HOUR)
    ).selectExpr(
        "device_id",
        "timestamp_seconds(epoch_s) AS time",
        "height",
        f"standard_m + {residual_sql} AS predicted_height",
    )


def _fit_ridge_models(counts_and_sums: pd.Series) -> pd.Series:
    return pd.Series(
        list(ridge_weights(np.stack(counts_and_sums)[:, 1:], len(_FEATURES)))
    )


@query
def height_from_pressure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict heights from pressure and temperature, to validate reported values and impute missing ones."""
    return estimate_heights(
        probe_samples(probe_readings(PROBE_LOG.load(spark, data_dir)))
    )
