"""Streaming jobs that deduplicate and route incoming uplinks, regardless of arrival order."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermotrail.catalog import query
from thermotrail.functions.clock import MICROS, epoch_text
from thermotrail.functions.sphere import HERE
from thermotrail.operators.periods import covering_hour_periods, filter_to_periods
from thermotrail.operators.readings import is_valid_uplink
from thermotrail.sources.schemas import to_ddl_schema
from thermotrail.sources.scratch import cached
from thermotrail.sources.tables import DEVICE_LOG, UPLINKS
from thermotrail.sources.versioned import CommitMetadata, Snapshot, VersionedTable
from thermotrail.streaming.replay import replay
from thermotrail.streaming.running import apply_batches, run_stateful_stream

LATE_AFTER_S = 600

_READING_COLUMNS = ("device_id", "measured_at", "temperature", *HERE)


def drop_resends(
    spark: SparkSession,
    inbox: str,
    target: str,
    every_s: int | None = None,
    remember_s: int | None = None,
) -> None:
    """Deduplicate incoming uplinks and append each distinct reading to ``<target>/readings`` once.

    By default, deduplication state is kept on disk indefinitely, so duplicates are dropped however late they arrive.
    ``remember_s`` bounds the state with a watermark, evicting a reading that many seconds after it was received. This
    requires deliveries in arrival order, and cannot be enabled or disabled for an existing target.
    """
    # Normalize coordinates: the state store compares bytes, which differ between 0.0 and -0.0 and among NaNs.
    normalized_coords = {
        f"comparable_{name}": F.expr(f"nanvl({name} + 0D, double('NaN'))")
        for name in HERE
    }
    dedup_keys = ["device_id", "measured_at", "temperature", *normalized_coords]
    valid_df = (
        UPLINKS.stream(spark, inbox)
        .filter(is_valid_uplink())
        .withColumns(normalized_coords)
    )
    if remember_s is None:
        deduped_df = valid_df.dropDuplicates(dedup_keys)
    else:
        deduped_df = valid_df.withWatermark(
            "received_at", f"{remember_s} seconds"
        ).dropDuplicatesWithinWatermark(dedup_keys)
    writer = (
        deduped_df.select(*_READING_COLUMNS)
        .writeStream.format("parquet")
        .option("path", f"{target}/readings")
    )
    run_stateful_stream(spark, writer, target, every_s)


def distinct_readings(spark: SparkSession, target: str) -> DataFrame:
    """Return the deduplicated readings that `drop_resends` has written so far."""
    columns = {name: UPLINKS.columns[name] for name in _READING_COLUMNS}
    return spark.read.schema(to_ddl_schema(columns)).parquet(f"{target}/readings")


@query
def stream_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the uplinks, dropping duplicates, and return the distinct readings."""
    return distinct_readings(spark, replay(UPLINKS.load(spark, data_dir), drop_resends))


def with_route(uplinks: DataFrame, log: DataFrame) -> DataFrame:
    """Add a ``route`` column with the first matching category: invalid, stored, early, late or on_time.

    The log is filtered to the uplinks' hours at scan time, and to their exact seconds before the shuffle.
    """
    join_keys = ["device_id", "time"]
    keyed_df = uplinks.withColumn(
        "time", F.when(is_valid_uplink(), epoch_text("measured_at"))
    )
    matched_df = filter_to_periods(
        log, covering_hour_periods(keyed_df, F.col("time").cast("long"))
    ).join(keyed_df, join_keys, "left_semi")
    existing_keys = (
        matched_df.select(*join_keys).distinct().withColumn("is_stored", F.lit(True))
    )
    lag_us = F.unix_micros("received_at") - F.unix_micros("measured_at")
    route = (
        F.when(F.isnull("time"), "invalid")
        .when(F.col("is_stored"), "stored")
        .when(lag_us < 0, "early")
        .when(lag_us > LATE_AFTER_S * MICROS, "late")
        .otherwise("on_time")
    )
    return keyed_df.join(existing_keys, join_keys, "left").select(
        *uplinks.columns, route.alias("route")
    )


def route_uplinks(
    spark: SparkSession, inbox: str, target: str, log: str, every_s: int | None = None
) -> None:
    """Classify incoming uplinks against the device log and append the full records to a table partitioned by route."""
    table = VersionedTable(
        spark, target, {**UPLINKS.columns, "route": "string"}, F.col("route"), "routed"
    )

    def process_batch(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        with cached(batch_df):
            table.append(with_route(batch_df, DEVICE_LOG.read(spark, log)), metadata)

    apply_batches(UPLINKS.stream(spark, inbox), table, process_batch, every_s)


@query
def stream_late_routing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the uplinks into a table partitioned by route, and return each uplink's route."""
    target = replay(
        UPLINKS.load(spark, data_dir),
        partial(route_uplinks, log=DEVICE_LOG.path_in(data_dir)),
    )
    return Snapshot(spark, target).read().select("uplink_id", "device_id", "route")
