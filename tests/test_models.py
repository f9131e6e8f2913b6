"""Tests that compare filters with reference implementations and evaluate forecasts on held-out data."""

import math
from itertools import product

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    BASE_EPOCH_S,
    as_pandas,
    assert_same_rows,
    frame,
    timestamp_at,
    metres_between,
    probe_row,
    select,
)
from thermotrail.models import drift, failure_risk, heights, landing, usage
from thermotrail.models.kmeans import with_clusters
from thermotrail.operators.readings import position_fixes, probe_readings, probe_samples
from thermotrail.plans.stored_hours import deduplicate_hours
from thermotrail.sources.tables import PROBE_LOG, STORED_HOURS


def reference_filter(samples):
    previous = None
    for sample in samples.itertuples():
        if (
            previous
            and previous.device_id == sample.device_id
            and sample.epoch_s - previous.epoch_s <= 60
        ):
            elapsed_s = sample.epoch_s - previous.epoch_s
            level += velocity * elapsed_s
            residual = sample.height - level
            level = level + 0.3 * residual
            velocity = velocity + 0.05 * residual / elapsed_s
        else:
            level, velocity = sample.height, 0
        previous = sample
        yield sample.epoch_s, sample.height, level, velocity


@pytest.mark.parametrize("block_s", [86_400, 61])
def test_blockwise_smoothing_matches_sequential_reference(spark, data_dir, block_s):
    samples = probe_samples(probe_readings(PROBE_LOG.load(spark, data_dir)))
    smoothed = as_pandas(heights.smooth_heights(samples, block_s)).sort_values(
        ["device_id", "time"]
    )
    raw = select(data_dir, "FROM samples WHERE height IS NOT NULL").sort_values(
        ["device_id", "epoch_s"]
    )
    np.testing.assert_allclose(
        smoothed.drop(columns="device_id"),
        list(reference_filter(raw)),
        rtol=0,
        atol=2e-9,
    )


def test_height_from_pressure_beats_mean_baseline(spark, sample_dir):
    predictions = as_pandas(heights.height_from_pressure(spark, sample_dir))
    assert len(predictions) == len(
        select(sample_dir, "FROM samples WHERE air_pressure > 0")
    )
    assert np.isfinite(predictions["predicted_height"]).all()
    error = predictions["predicted_height"] - predictions["height"]
    baseline_error = predictions["height"] - predictions["height"].mean()
    assert error.abs().mean() < 0.05 * baseline_error.abs().mean()


def test_probe_heights_do_not_leak_into_own_predictions(spark, awkward_dir):
    samples = probe_samples(probe_readings(PROBE_LOG.load(spark, awkward_dir)))
    perturbed = samples.withColumn(
        "height", F.expr("if(device_id = 'a', height + 3000, height)")
    )
    before, after = (
        as_pandas(heights.estimate_heights(df)).set_index(["device_id", "time"])[
            "predicted_height"
        ]
        for df in (samples, perturbed)
    )
    assert (after - before)["a"].abs().max() < 1e-6
    assert (after - before)["A"].abs().min() > 100


def test_predicted_height_is_null_without_training_data_from_other_probes(spark):
    rows = [
        probe_row("measured", 0),
        probe_row("blind", 0, height=None, temperature=None, pressure=1e-300),
    ]
    estimates = heights.estimate_heights(
        probe_samples(probe_readings(frame(spark, PROBE_LOG.columns, rows)))
    )
    predicted = dict(estimates.select("device_id", "predicted_height").collect())
    assert predicted["measured"] is None
    assert math.isfinite(predicted["blind"])


def test_temperature_forecast_beats_previous_hour_baseline(spark, sample_dir):
    result = as_pandas(usage.temperature_forecast(spark, sample_dir))
    expected = select(
        sample_dir,
        """SELECT device_id, epoch(now.hour)::BIGINT AS hour, now.max_temperature,
                  earlier.max_temperature AS previous_temperature
           FROM current_rows now JOIN current_rows earlier USING (device_id)
           WHERE now.hour = earlier.hour + INTERVAL 1 HOUR AND now.hour >= DATE '2024-02-19'
             AND isfinite(now.max_temperature + earlier.max_temperature)""",
    )
    assert len(result) == len(expected) == len(result.merge(expected))
    errors = (
        result[["predicted_temperature", "previous_temperature"]]
        .sub(result["max_temperature"], axis=0)
        .abs()
    )
    assert (
        errors["predicted_temperature"].mean(skipna=False)
        < 0.85 * errors["previous_temperature"].mean()
    )


def test_temperature_forecast_does_not_look_ahead(spark, awkward_dir):
    hours = deduplicate_hours(STORED_HOURS.load(spark, awkward_dir))
    cutoff = F.lit(timestamp_at(5 * 3600))
    altered = hours.withColumn(
        "max_temperature",
        F.col("max_temperature") + (F.col("hour") >= cutoff).cast("int") * 9,
    )
    before, after = (
        usage.forecast_temperatures(df, timestamp_at(0))
        .where(F.col("hour") <= cutoff)
        .drop("max_temperature")
        for df in (hours, altered)
    )
    assert_same_rows(before, after)


def within_cluster_sum_of_squares(points, labels):
    return sum(
        ((points[labels == label] - points[labels == label].mean(0)) ** 2).sum()
        for label in set(labels)
    )


@pytest.mark.parametrize("outlier_factor", [1, 10_000])
def test_kmeans_cost_is_close_to_brute_force_optimum(spark, outlier_factor):
    points = np.random.default_rng(6).lognormal(size=(8, 2)) * [1, 1e6]
    points[0] *= outlier_factor
    df = frame(
        spark,
        dict.fromkeys("xyz", "double"),
        [(*point, 0.1) for point in points.tolist()],
    )
    labels = np.array(
        [row.cluster for row in with_clusters(df, "xyz", 4, "cluster").collect()]
    )
    scaled = points / points.std(axis=0)
    min_cost = min(
        within_cluster_sum_of_squares(scaled, np.array([0, *rest]))
        for rest in product(range(4), repeat=7)
    )
    assert within_cluster_sum_of_squares(scaled, labels) <= 1.05 * min_cost


def test_devices_are_assigned_to_nearest_centroid(spark, data_dir):
    devices = as_pandas(usage.device_segments(spark, data_dir)).set_index(
        ["segment", "device_id"]
    )
    scaled = (devices - devices.mean()) / devices.std(ddof=0)
    centroids = scaled.groupby("segment").mean()
    nearest = (
        ((scaled.to_numpy()[:, None] - centroids.to_numpy()) ** 2)
        .sum(axis=2)
        .argmin(axis=1)
    )
    assert centroids.index.tolist() == [0, 1, 2, 3]
    assert (nearest == scaled.index.get_level_values("segment")).all()


@pytest.mark.parametrize(
    "distance",
    ["0.1D", "3 * data_points + max_temperature"],
    ids=["constant", "dependent"],
)
def test_no_anomalies_when_covariance_is_singular(spark, distance):
    hours = spark.range(300).selectExpr(
        "string(id % 7) AS device_id",
        "timestamp_seconds(id * 3600) AS hour",
        "if(id = 5, 900D, id % 5) AS max_temperature",
        "id % 11 AS data_points",
        f"{distance} AS distance",
    )
    assert usage.find_anomalous_hours(hours).collect() == []


def test_drift_forecast_beats_last_position_baseline(spark, sample_dir):
    forecasts = as_pandas(drift.probe_drift_forecast(spark, sample_dir))
    expected = select(
        sample_dir,
        """SELECT device_id, now.epoch_s AS time, later.latitude, later.longitude,
                  now.latitude AS north, now.longitude AS east
           FROM flight_fixes now JOIN flight_fixes earlier USING (device_id) JOIN flight_fixes later USING (device_id)
           WHERE now.epoch_s % 60 = 0 AND earlier.epoch_s = now.epoch_s - 60 AND later.epoch_s = now.epoch_s + 300""",
    )
    cases = forecasts.merge(expected)
    assert len(forecasts) == len(expected) == len(cases)
    ground_truth = (cases["latitude"], cases["longitude"])
    error_m = metres_between(
        (cases["predicted_latitude"], cases["predicted_longitude"]), ground_truth
    )
    assert np.median(error_m) < 0.4 * np.median(
        metres_between((cases["north"], cases["east"]), ground_truth)
    )


def test_drift_continues_across_the_antimeridian(spark):
    rows = [
        probe_row("p", second, position=(0, lon))
        for second, lon in ((0, 179.8), (60, 179.9), (360, -179.6))
    ]
    (row,) = drift.extrapolate_drift(
        position_fixes(probe_readings(frame(spark, PROBE_LOG.columns, rows)))
    ).collect()
    assert (row.predicted_latitude, row.predicted_longitude) == pytest.approx(
        (0, -179.6), abs=1e-9
    )


@pytest.fixture(scope="module")
def landings(spark, large_sample_dir):
    """Return forecasts and ground truth for every second completed flight, truncated at 30%, 60% and 75%."""
    flights = select(
        large_sample_dir,
        """SELECT device_id, min(epoch_s) AS launched_s, max(epoch_s) AS landed_s,
                  arg_max(latitude, epoch_s) AS north, arg_max(longitude, epoch_s) AS east
           FROM flight_readings WHERE latitude IS NOT NULL AND height IS NOT NULL
           GROUP BY device_id HAVING abs(arg_max(height, epoch_s) - arg_min(height, epoch_s)) < 30""",
    )
    holdout = flights.sort_values("device_id")[::2]
    forecasts = []
    readings = probe_readings(PROBE_LOG.load(spark, large_sample_dir))
    for fraction in (0.3, 0.6, 0.75):
        flight_bounds = spark.createDataFrame(
            holdout[["device_id", "launched_s", "landed_s"]]
        )
        is_observed = f"landed_s IS NULL OR epoch_s <= launched_s + {fraction} * (landed_s - launched_s)"
        observed = (
            readings.join(flight_bounds, "device_id", "left")
            .where(is_observed)
            .select(readings.columns)
        )
        forecasts.append(
            as_pandas(landing.forecast_landings(observed))
            .merge(flights)
            .assign(share=fraction)
        )
        assert set(forecasts[-1]["device_id"]) == set(holdout["device_id"])
    cases = pd.concat(forecasts)
    ground_truth = (cases["north"], cases["east"])
    return cases.assign(
        missed_km=metres_between((cases["latitude"], cases["longitude"]), ground_truth)
        / 1000,
        standing_km=metres_between(
            (cases["last_latitude"], cases["last_longitude"]), ground_truth
        )
        / 1000,
    )


def test_landing_forecast_accuracy_on_holdout_flights(landings):
    cases = landings[landings["share"] == 0.75]
    assert cases["missed_km"].median() < 0.3 * cases["standing_km"].median()
    assert (cases["missed_km"] <= cases["radius_km"]).mean() >= 0.75
    assert (
        (cases["landing_time"] - cases["landed_s"]).abs() <= cases["margin_s"]
    ).mean() >= 0.75


def test_landing_forecast_meets_baseline_and_radius_coverage_in_every_phase(landings):
    medians = landings.groupby(["share", "phase"])[
        ["missed_km", "standing_km"]
    ].median()
    assert (medians["missed_km"] <= medians["standing_km"]).all(), medians
    coverage = (
        (landings["missed_km"] <= landings["radius_km"])
        .groupby(landings["phase"].to_numpy())
        .mean()
    )
    assert coverage.between(0.82, 0.98).all(), coverage


def test_first_flight_has_landing_forecast_with_null_radius(spark):
    rows = [
        probe_row("p", second, height=5.0 * second, position=(0, second / 1e4))
        for second in range(600)
    ]
    (row,) = landing.forecast_landings(
        probe_readings(frame(spark, PROBE_LOG.columns, rows))
    ).collect()
    assert (row.phase, row.radius_km) == ("ascending", None)
    assert row.longitude > row.last_longitude
    assert row.landing_time > row.last_heard


def test_each_fault_increases_risk_and_is_reported_as_cause(spark):
    faults = {
        "healthy": ("true", "usual"),
        "slow": ("second % 30 = 0", "usual"),
        "always lossy": ("second % 5 < 2", "usual"),
        "new and lossy": ("second % 5 < 2 AND is_late", "usual"),
        "gap_growth": ("second % 5 < 2 OR NOT is_late", "usual"),
        "stuck_share": ("true", "if(is_late, 22, usual)"),
        "dead_share": ("true", "if(is_late, NULL, usual)"),
        "temperature_drift": ("true", "if(is_late, usual + 12, usual)"),
    }
    seconds = spark.range(7200).selectExpr(
        "id % 3600 AS second",
        "id >= 3600 AS is_late",
        "int(20 + id % 7 div 3) AS usual",
    )
    stack_args = ", ".join(
        f"'{name}', {received}, {temperature}"
        for name, (received, temperature) in faults.items()
    )
    readings = seconds.selectExpr(
        f"{BASE_EPOCH_S} + second + if(is_late, 5 * 86400, 0) AS epoch_s",
        f"stack({len(faults)}, {stack_args}) AS (device_id, heard, temperature)",
    ).where("heard")
    history = [
        (0, name, timestamp_at(-3600 * lag), 21.0 + lag % 3, 1, 0.0)
        for name in faults
        for lag in range(30)
    ]

    scores = as_pandas(
        failure_risk.score_failure_risk(
            readings, frame(spark, STORED_HOURS.columns, history)
        )
    )
    is_failing = scores["device_id"].isin(failure_risk.HALF_RISK_AT)
    healthy = scores[~is_failing]
    failing = scores[is_failing]
    assert (len(healthy), len(failing)) == (4, 4)
    assert healthy["risk"].max() < 0.05 < 0.8 < failing["risk"].min()
    assert failing["cause"].tolist() == failing["device_id"].tolist()


def test_risk_increases_with_gaps_including_multi_hour_gaps(spark):
    losses = {
        f"{minutes} in 10": f"id % 600 < {60 * minutes}" for minutes in (0, 2, 4, 9)
    }
    losses["whole hours"] = "id div 3600 % 6 > 0"
    stack_args = ", ".join(f"'{name}', {is_lost}" for name, is_lost in losses.items())
    seconds = spark.range(24 * 3600).selectExpr(
        "id", f"stack({len(losses)}, {stack_args}) AS (device_id, is_lost)"
    )
    received = seconds.where(
        "id < if(device_id = 'whole hours', 3, 12) * 3600 OR NOT is_lost"
    )
    readings = received.selectExpr(
        "device_id", f"{BASE_EPOCH_S} + id AS epoch_s", "int(id % 3) AS temperature"
    )
    scores = failure_risk.score_failure_risk(
        readings, frame(spark, STORED_HOURS.columns, [])
    )
    risk = dict(scores.select("device_id", "risk").collect())
    assert (
        0
        == risk["0 in 10"]
        < risk["2 in 10"]
        < risk["4 in 10"]
        < 0.99
        < risk["9 in 10"]
    )
    assert risk["whole hours"] > 0.5


def test_kmeans_raises_when_not_converged(spark):
    with pytest.raises(RuntimeError, match="not settled"):
        with_clusters(spark.range(9), ["id"], 2, "cluster", max_steps=0)


def test_every_device_has_risk_score(spark, data_dir):
    scores = as_pandas(failure_risk.device_failure_risk(spark, data_dir))
    assert sorted(scores["device_id"]) == sorted(
        set(select(data_dir, "FROM readings")["device_id"])
    )
    assert scores["risk"].between(0, 1).all()


def test_high_risk_devices_have_higher_future_failure_rate(spark, large_sample_dir):
    scores = failure_risk.device_failure_risk(spark, large_sample_dir)
    devices = scores.selectExpr(
        "device_id", "risk", "unix_seconds(last_seen) AS last_s"
    ).toPandas()
    tickets = spark.read.parquet(f"{large_sample_dir}/device_failures.parquet")
    later = (
        tickets.where(f"unix_seconds(timestamp(failed_at)) > {devices.last_s.max()}")
        .select("device_id")
        .toPandas()
    )
    has_failed = devices.device_id.isin(later.device_id)
    is_high_risk = devices.risk >= devices.risk.quantile(0.8)
    assert has_failed[is_high_risk].mean() > 1.25 * has_failed[~is_high_risk].mean()
