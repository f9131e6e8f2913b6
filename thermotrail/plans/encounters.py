"""Proximity queries: device encounters, their connected components, and the devices nearest to a probe."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermotrail.catalog import query
from thermotrail.functions.clock import MINUTE, floor_to
from thermotrail.operators.components import with_components
from thermotrail.operators.lookup import salted_join
from thermotrail.operators.nearest import nearest_devices
from thermotrail.operators.proximity import Neighbourhoods
from thermotrail.operators.readings import (
    device_readings,
    first_fix,
    last_fix,
    filter_with_coordinates,
    probe_readings,
)
from thermotrail.sources.scratch import materialize
from thermotrail.sources.tables import DEVICE_LOG, PROBE_LOG

MEETING_RADIUS_M = 50


def positions_per_minute(readings: DataFrame) -> DataFrame:
    """Return each device's earliest position fix in each clock minute."""
    by_minute = filter_with_coordinates(readings).groupBy(
        floor_to("epoch_s", MINUTE).alias("bucket_s"), "device_id"
    )
    return by_minute.agg(first_fix().alias("fix")).select(
        "device_id", "bucket_s", "fix.latitude", "fix.longitude"
    )


def find_encounters(
    positions: DataFrame, radius_m: float = MEETING_RADIUS_M
) -> DataFrame:
    """Find device pairs within ``radius_m`` in the same minute, with their encounter times and minimum distance."""
    encounters = Neighbourhoods(positions, radius_m).close_pairs()
    return encounters.groupBy("device_a", "device_b").agg(
        F.count("*").alias("minutes"),
        F.timestamp_seconds(F.min("bucket_s")).alias("first_minute"),
        F.timestamp_seconds(F.max("bucket_s")).alias("last_minute"),
        F.min("distance_m").alias("closest_m"),
    )


@query
def device_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of devices that were at the same place at the same time."""
    return find_encounters(
        positions_per_minute(device_readings(DEVICE_LOG.load(spark, data_dir)))
    )


def group_by_encounters(
    positions: DataFrame, radius_m: float = MEETING_RADIUS_M
) -> DataFrame:
    """Label each device with the minimum id in its connected component of encounters, without enumerating pairs."""
    neighbourhoods = Neighbourhoods(positions, radius_m)
    members = with_components(
        neighbourhoods.devices(), "device_id", neighbourhoods.spanning_links()
    )
    members = materialize(members, "members")
    component_sizes = members.groupBy("component").agg(F.count("*").alias("group_size"))
    members_with_size = salted_join(
        members, component_sizes, "component", spread_by="device_id"
    )
    return members_with_size.selectExpr(
        "device_id", "component AS group_id", "group_size"
    )


@query
def encounter_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return groups of devices that are transitively connected by encounters."""
    return group_by_encounters(
        positions_per_minute(device_readings(DEVICE_LOG.load(spark, data_dir)))
    )


def last_positions(readings: DataFrame) -> DataFrame:
    """Return each device's latest position fix, regardless of age."""
    latest = (
        filter_with_coordinates(readings)
        .groupBy("device_id")
        .agg(last_fix().alias("fix"))
    )
    return latest.select("device_id", "fix.latitude", "fix.longitude")


@query
def nearest_recovery_devices(
    spark: SparkSession, data_dir: str, *, count: int = 3
) -> DataFrame:
    """Return the ``count`` ground devices nearest to each probe's last known position, as recovery candidates."""
    probes = last_positions(probe_readings(PROBE_LOG.load(spark, data_dir)))
    devices = last_positions(device_readings(DEVICE_LOG.load(spark, data_dir)))
    return nearest_devices(
        probes.withColumnRenamed("device_id", "probe_id"), "probe_id", devices, count
    )
