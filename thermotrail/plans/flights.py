"""Flight summaries and atmospheric metrics derived from balloon probe readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermotrail.catalog import query
from thermotrail.functions.clock import MINUTE, floor_to, utc_date
from thermotrail.functions.sphere import (
    great_circle_km,
    great_circle_m,
    initial_bearing,
    point,
)
from thermotrail.operators.blocks import with_recent_previous
from thermotrail.operators.readings import (
    first_fix,
    last_fix,
    probe_readings,
    probe_samples,
    with_coordinates,
)
from thermotrail.sources.tables import PROBE_LOG

# The pressure levels, in pascals, at which weather services compare soundings.
STANDARD_LEVELS_PA = (92500, 85000, 70000, 50000, 30000, 20000, 10000, 5000, 1000)

# Plausible range of balloon heights in metres; the upper bound is exclusive.
LOWEST_HEIGHT_M = -500
HIGHEST_HEIGHT_M = 50_000


def summarize_flights(readings: DataFrame) -> DataFrame:
    """Compute each probe's time range, peak, mean ascent and descent rates in m/s, extremes and net drift."""
    height_filter = "FILTER (WHERE height IS NOT NULL)"
    fix = F.expr(
        "min(struct(latitude, longitude)) FILTER (WHERE latitude IS NOT NULL) AS fix"
    )
    samples = probe_samples(with_coordinates(readings), fix).select("*", "fix.*")
    flights = samples.groupBy("device_id").agg(
        F.expr("timestamp_seconds(min(epoch_s)) AS first_heard"),
        F.expr("timestamp_seconds(max(epoch_s)) AS last_heard"),
        F.expr(f"min(struct(epoch_s, height)) {height_filter} AS launch"),
        F.expr(f"min(struct(-height, epoch_s, height)) {height_filter} AS peak"),
        F.expr(f"max(struct(epoch_s, height)) {height_filter} AS final"),
        F.min("temperature").alias("min_temperature"),
        F.max("wind_speed").alias("max_wind_speed"),
        first_fix().alias("origin"),
        last_fix().alias("destination"),
    )
    return flights.select(
        "device_id",
        "first_heard",
        "last_heard",
        F.timestamp_seconds("peak.epoch_s").alias("peak_time"),
        F.col("peak.height").alias("peak_height"),
        F.expr(
            "try_divide(peak.height - launch.height, peak.epoch_s - launch.epoch_s) AS ascent_rate"
        ),
        F.expr(
            "try_divide(peak.height - final.height, final.epoch_s - peak.epoch_s) AS descent_rate"
        ),
        "min_temperature",
        "max_wind_speed",
        great_circle_km(point("origin."), point("destination.")).alias("drift_km"),
    )


@query
def flight_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one summary row per balloon flight."""
    return summarize_flights(probe_readings(PROBE_LOG.load(spark, data_dir)))


def profile_atmosphere(samples: DataFrame, band_m: int = 500) -> DataFrame:
    """Compute mean temperature, pressure and wind speed per day and height band, weighting probes equally."""
    avg_columns = {
        "avg_temperature": "temperature",
        "avg_pressure": "air_pressure",
        "avg_wind_speed": "wind_speed",
    }
    band = F.expr(f"int(floor(height / {band_m}) * {band_m}) AS band_m")
    probe_stats = (
        samples.filter(f"height >= {LOWEST_HEIGHT_M} AND height < {HIGHEST_HEIGHT_M}")
        .groupBy(utc_date("epoch_s").alias("day"), band, "device_id")
        .agg(
            F.count("*").alias("samples"),
            *(F.avg(measure).alias(name) for name, measure in avg_columns.items()),
            F.max("wind_speed").alias("max_wind_speed"),
        )
    )
    return probe_stats.groupBy("day", "band_m").agg(
        F.count("*").alias("probes"),
        F.sum("samples").alias("samples"),
        *(F.avg(name).alias(name) for name in avg_columns),
        F.max("max_wind_speed").alias("max_wind_speed"),
    )


@query
def altitude_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the daily vertical profile of the atmosphere across all probes."""
    return profile_atmosphere(
        probe_samples(probe_readings(PROBE_LOG.load(spark, data_dir)))
    )


def interpolate_pressure_levels(
    samples: DataFrame,
    levels_pa: Sequence[int] = STANDARD_LEVELS_PA,
    max_gap_s: int = 60,
) -> DataFrame:
    """Interpolate height and temperature in log pressure at a probe's first upward crossing of each level."""
    valid = samples.filter(
        "height IS NOT NULL AND temperature IS NOT NULL AND air_pressure > 0"
    )
    ascending = with_recent_previous(valid, max_gap_s).filter(
        "follows AND air_pressure < prev_air_pressure"
    )
    crossings = (
        ascending.withColumn("level_pa", F.explode(F.lit(list(levels_pa))))
        .filter("air_pressure <= level_pa AND level_pa < prev_air_pressure")
        .withColumn(
            "share",
            F.expr(
                "ln(prev_air_pressure / level_pa) / ln(prev_air_pressure / air_pressure)"
            ),
        )
        .withColumns(
            {
                m: F.expr(f"prev_{m} + share * ({m} - prev_{m})")
                for m in ("height", "temperature")
            }
        )
    )
    earliest = F.expr(
        "min(struct(timestamp_seconds(epoch_s) AS time, height, temperature)) AS earliest"
    )
    return (
        crossings.groupBy("device_id", "level_pa")
        .agg(earliest)
        .select("device_id", "level_pa", "earliest.*")
    )


@query
def pressure_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's height and temperature at the standard pressure levels."""
    return interpolate_pressure_levels(
        probe_samples(probe_readings(PROBE_LOG.load(spark, data_dir)))
    )


def derive_wind(readings: DataFrame, min_span_s: int = 30) -> DataFrame:
    """Compute speed and bearing from first to last fix, and mean measured wind speed, per probe and minute."""
    minute = F.timestamp_seconds(floor_to("epoch_s", MINUTE)).alias("minute")
    per_minute = (
        with_coordinates(readings)
        .groupBy(minute, "device_id")
        .agg(
            first_fix().alias("earlier"),
            last_fix().alias("later"),
            F.avg("wind_speed").alias("measured_speed"),
        )
    )
    start_point = point("earlier.")
    end_point = point("later.")
    span_s = F.expr("later.epoch_s - earlier.epoch_s")
    return per_minute.filter(span_s >= min_span_s).select(
        "device_id",
        "minute",
        (great_circle_m(start_point, end_point) / span_s).alias("drift_speed"),
        initial_bearing(start_point, end_point).alias("bearing"),
        "measured_speed",
    )


@query
def wind_from_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the wind estimated from each probe's drift alongside its measured wind speed."""
    return derive_wind(probe_readings(PROBE_LOG.load(spark, data_dir)))


def fit_lapse_rates(
    samples: DataFrame, max_height_m: float = 11_000, min_samples: int = 30
) -> DataFrame:
    """Fit a least-squares regression of temperature on height per probe, from sea level to ``max_height_m``."""
    valid = samples.filter(
        F.isnotnull("temperature") & F.col("height").between(0, max_height_m)
    )
    fits = valid.groupBy("device_id").agg(
        F.count("*").alias("samples"),
        F.expr("-1000 * regr_slope(temperature, height) AS lapse_rate"),
        F.expr("regr_intercept(temperature, height) AS sea_level_temperature"),
        F.expr(
            "if(min(temperature) < max(temperature), regr_r2(temperature, height), NULL) AS r_squared"
        ),
        F.expr("min(height) < max(height) AS has_slope"),
    )
    return fits.filter(f"has_slope AND samples >= {min_samples}").drop("has_slope")


@query
def lapse_rate_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each flight's lapse rate in the lower atmosphere, in degrees of cooling per kilometre."""
    return fit_lapse_rates(
        probe_samples(probe_readings(PROBE_LOG.load(spark, data_dir)))
    )
