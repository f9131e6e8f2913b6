"""Models on the stored hourly history: temperature forecasting, device segmentation and anomaly detection."""

from datetime import UTC, datetime

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermotrail.catalog import query
from thermotrail.functions.clock import DAY, HOUR, MICROS, to_epoch_seconds
from thermotrail.functions.values import clamp, is_finite
from thermotrail.models.kmeans import with_clusters
from thermotrail.models.least_squares import product_sums, ridge_weights
from thermotrail.plans.hourly import DEVICE_HOUR_KEY, METRICS
from thermotrail.plans.stored_hours import deduplicate_hours
from thermotrail.sources.scratch import materialize
from thermotrail.sources.tables import STORED_HOURS

_HOUR_US = HOUR * MICROS
_HISTORY_ROWS = 24
_GLITCH_DEGREES = 20
_MAX_TRAINING_DELTA_DEGREES = 8.0
_SINGULARITY_THRESHOLD = 1e-12


def forecast_temperatures(hourly_df: DataFrame, train_until: datetime) -> DataFrame:
    """Forecast each hour's maximum temperature from the device's earlier hours, starting at ``train_until``.

    The baseline is the previous hour's value, or the rolling median if that value is an outlier. One fleet-wide
    regression, trained on the hours before ``train_until``, models reversion to the rolling median and daily
    seasonality.
    """
    device_window = Window.partitionBy("device_id").orderBy("hour_us")
    history_window = device_window.rowsBetween(-_HISTORY_ROWS, -1)
    prev_hour_window = device_window.rangeBetween(-_HOUR_US, -_HOUR_US)
    phase = F.expr(f"2 * pi() * pmod(unix_seconds(hour), {DAY}) / {DAY}")
    valid_hours = hourly_df.filter(is_finite("max_temperature")).withColumn(
        "hour_us", F.unix_micros("hour")
    )
    history_df = valid_hours.select(
        *DEVICE_HOUR_KEY,
        "max_temperature",
        F.max("max_temperature").over(prev_hour_window).alias("previous_temperature"),
        F.percentile("max_temperature", 0.5).over(history_window).alias("level"),
        (F.sin(phase) - F.avg(F.sin(phase)).over(history_window)).alias("daytime_sin"),
        (F.cos(phase) - F.avg(F.cos(phase)).over(history_window)).alias("daytime_cos"),
    )
    baseline = F.expr(
        f"if(abs(previous_temperature - level) > {_GLITCH_DEGREES}, level, previous_temperature)"
    )
    features_df = history_df.filter("previous_temperature IS NOT NULL").withColumn(
        "start", baseline
    )
    features_df = materialize(
        features_df.withColumn("to_level", F.expr("level - start")), "forecast-cases"
    )

    feature_cols = ["to_level", "daytime_sin", "daytime_cos"]
    is_training = F.unix_seconds("hour") < to_epoch_seconds(train_until)
    target = clamp(
        F.expr("max_temperature - start"),
        -_MAX_TRAINING_DELTA_DEGREES,
        _MAX_TRAINING_DELTA_DEGREES,
    )
    sums = (
        features_df.filter(is_training)
        .withColumn("change", target)
        .agg(*product_sums(feature_cols, "change"))
        .first()
    )
    weights = ridge_weights(np.array(sums), len(feature_cols)).tolist()
    predicted = sum(
        (
            F.col(name) * weight
            for name, weight in zip(feature_cols, weights, strict=True)
        ),
        F.col("start"),
    )
    return features_df.filter(~is_training).select(
        *DEVICE_HOUR_KEY,
        "max_temperature",
        "previous_temperature",
        predicted.alias("predicted_temperature"),
    )


@query
def temperature_forecast(
    spark: SparkSession,
    data_dir: str,
    *,
    train_until: datetime = datetime(2024, 2, 19, tzinfo=UTC),
) -> DataFrame:
    """Return each device's one-hour-ahead maximum temperature forecast alongside the observed value."""
    return forecast_temperatures(
        deduplicate_hours(STORED_HOURS.load(spark, data_dir)), train_until
    )


def _filter_complete_hours(hourly_df: DataFrame) -> DataFrame:
    return hourly_df.filter(
        is_finite("max_temperature")
        & F.isnotnull("data_points")
        & is_finite("distance")
    )


def segment_devices(hourly_df: DataFrame, num_segments: int = 4) -> DataFrame:
    """Cluster devices by their mean hourly temperature, reading count and distance, weighted equally."""
    metric_by_alias = dict(
        zip(("avg_temperature", "avg_points", "avg_distance"), METRICS, strict=True)
    )
    device_means = (
        _filter_complete_hours(hourly_df)
        .groupBy("device_id")
        .agg(*(F.avg(metric).alias(name) for name, metric in metric_by_alias.items()))
    )
    return with_clusters(
        materialize(device_means, "device-means"),
        list(metric_by_alias),
        num_segments,
        "segment",
    )


@query
def device_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster devices into four usage segments by temperature, reporting rate and movement."""
    return segment_devices(deduplicate_hours(STORED_HOURS.load(spark, data_dir)))


def find_anomalous_hours(hourly_df: DataFrame, score_threshold: float = 4) -> DataFrame:
    """Return hours far from their device's means, by Mahalanobis distance under the fleet-wide covariance.

    Returns no rows if a metric is constant or collinear with the others, because the distance is then undefined.
    """
    device_window = Window.partitionBy("device_id")
    # Subtract the device's minimum first so a constant metric is exactly zero; centring alone can leave rounding error.
    shifted = _filter_complete_hours(hourly_df).withColumns(
        {name: F.col(name) - F.min(name).over(device_window) for name in METRICS}
    )
    centred = shifted.select(
        *DEVICE_HOUR_KEY,
        *(
            (F.col(name) - F.avg(name).over(device_window)).alias(name)
            for name in METRICS
        ),
    )
    deviations = materialize(centred, "deviations")

    covariances = deviations.agg(
        *(F.expr(f"avg({left} * {right})") for left in METRICS for right in METRICS)
    ).first()
    whitening = _whitening_matrix(
        np.array(covariances, float).reshape(len(METRICS), len(METRICS))
    ).tolist()
    whitened = [
        sum(F.col(name) * weight for name, weight in zip(METRICS, row, strict=True))
        for row in whitening
    ]
    scored = deviations.select(
        *DEVICE_HOUR_KEY,
        F.sqrt(sum(component**2 for component in whitened)).alias("score"),
    )
    return scored.filter(F.col("score") > score_threshold)


def _whitening_matrix(covariance: np.ndarray) -> np.ndarray:
    """Return the matrix that decorrelates deviations and scales them to unit variance, or zeros if none exists.

    Singularity is checked on the correlation matrix, so the check does not depend on the metrics' units.
    """
    stddevs = np.sqrt(np.diag(covariance))
    if not (np.isfinite(covariance).all() and stddevs.all()):
        return np.zeros_like(covariance)
    correlation = covariance / np.outer(stddevs, stddevs)
    if np.linalg.eigvalsh(correlation)[0] < _SINGULARITY_THRESHOLD:
        return np.zeros_like(covariance)
    return np.linalg.inv(np.linalg.cholesky(correlation)) / stddevs


@query
def unusual_device_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return hours whose combination of temperature, reading count and distance is anomalous for their device."""
    return find_anomalous_hours(deduplicate_hours(STORED_HOURS.load(spark, data_dir)))
