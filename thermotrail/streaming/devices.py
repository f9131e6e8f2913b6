"""Streaming jobs over the device log.

Arbitrarily late readings must be included, so a watermark cannot bound the state. State is kept in the target tables
instead, where a micro-batch rewrites only the hours it has readings for. For a large fleet, create the target with
enough ``device_buckets`` to keep each hour's partitions small.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermotrail.catalog import query
from thermotrail.functions.clock import HOUR, MINUTE, floor_to, utc_date
from thermotrail.functions.totals import (
    count_agg,
    largest,
    merge_partials,
    aggregate_rows,
    sum_agg,
)
from thermotrail.functions.values import clamp
from thermotrail.jobs.targets import HourlyTable
from thermotrail.operators.periods import covering_hour_periods, filter_to_periods
from thermotrail.operators.pieces import fits_one_piece, sampled_fraction
from thermotrail.operators.readings import device_readings, is_device_reading
from thermotrail.plans.decoding import decode
from thermotrail.plans.hourly import hours_around_changes, recompute_hours
from thermotrail.session import sized_shuffles, small_splits, spread
from thermotrail.sources.schemas import to_ddl_schema
from thermotrail.sources.scratch import cached
from thermotrail.sources.tables import DEVICE_LOG
from thermotrail.sources.time_tables import TimeTable
from thermotrail.sources.versioned import CommitMetadata, Snapshot
from thermotrail.streaming.replay import replay
from thermotrail.streaming.running import apply_batches, is_applied, run_streams

SLIDING_WINDOW_S = 300

_LANDING_COLUMNS = {
    "device_id": "string",
    "ts": "timestamp",
    "day": "date",
    "temperature": "int",
    "latitude": "double",
    "longitude": "double",
}
_HISTORY_COLUMNS = {
    "device_id": "string",
    "hour_s": "bigint",
    "epoch_s": "bigint",
    "temperature": "int",
    "location": "string",
}
_WINDOW_COLUMNS = {
    "device_id": "string",
    "window_end": "timestamp",
    "data_points": "bigint",
    "sum_temperature": "bigint",
    "avg_temperature": "double",
    "max_temperature": "int",
}


def land_readings(
    spark: SparkSession, inbox: str, target: str, every_s: int | None = None
) -> None:
    """Decode incoming logs into ``<target>/readings``, partitioned by day. Invalid rows go to ``<target>/rejected``."""
    log = DEVICE_LOG.stream(spark, inbox)
    decoded_df = (
        decode(log).withColumn("day", utc_date("epoch_s")).select(*_LANDING_COLUMNS)
    )
    rejected_df = log.filter(~is_device_reading())
    writers = {
        "readings": decoded_df.writeStream.format("parquet")
        .partitionBy("day")
        .option("path", f"{target}/readings"),
        "rejected": rejected_df.writeStream.format("parquet").option(
            "path", f"{target}/rejected"
        ),
    }
    # Each task sorts its entire input split by day, so split size must not grow with the backlog.
    with small_splits(spark):
        run_streams(writers, target, every_s)


def landed_readings(spark: SparkSession, target: str) -> DataFrame:
    """Return the readings that `land_readings` has written so far."""
    return (
        spark.read.schema(to_ddl_schema(_LANDING_COLUMNS))
        .parquet(f"{target}/readings")
        .select(*_LANDING_COLUMNS)
    )


@query
def stream_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the device log into a typed table partitioned by day, and return that table."""
    return landed_readings(
        spark, replay(DEVICE_LOG.load(spark, data_dir), land_readings)
    )


def keep_hours_current(
    spark: SparkSession,
    inbox: str,
    target: str,
    every_s: int | None = None,
    device_buckets: int = 1,
) -> None:
    """Incrementally maintain a dedicated hourly table from log files that may arrive out of order.

    A late reading splits a leg in two, so the aggregates cannot simply be incremented. Readings are therefore stored in
    ``<target>/_readings``, and each micro-batch recomputes the affected hours and the next reported hour after each.
    Every hour stores its ``readings`` count, so skewed hours can be identified without a scan.
    """
    table = HourlyTable(spark, target, {"readings": "bigint"}, device_buckets)
    if table.partitions and "batch" not in table.notes:
        raise ValueError(
            f"{target} holds hours whose readings this stream has not seen"
        )
    history = TimeTable(
        spark, table.folder / "_readings", _HISTORY_COLUMNS, F.col("epoch_s")
    )

    def process_batch(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        readings = device_readings(batch_df).withColumn(
            "hour_s", floor_to("epoch_s", HOUR)
        )
        if not is_applied(metadata, history):
            history.append(readings, metadata)
        with (
            cached(
                readings.groupBy("device_id", "hour_s").agg(
                    F.count("*").alias("readings")
                )
            ) as affected_hours,
            cached(
                _find_hours_to_recompute(affected_hours, table.read())
            ) as required_hours,
        ):
            updated_hours = recompute_hours(
                _read_history_for_hours(history, required_hours),
                required_hours,
                _sample_history_for_hours(history, required_hours),
            )
            table.upsert_hours(updated_hours, metadata)

    apply_batches(DEVICE_LOG.stream(spark, inbox), table, process_batch, every_s)


def _find_hours_to_recompute(
    affected_hours: DataFrame, existing_df: DataFrame
) -> DataFrame:
    """Return the affected hours and their neighbours.

    Outside the batch's time range, only each device's nearest hours are shuffled. ``readings`` counts an hour's
    existing and new readings, and is null if the hour was stored without a count.
    """
    first_s, last_s = (
        affected_hours.agg(F.min("hour_s"), F.max("hour_s")).fillna(0).first()
    )
    existing_hours = existing_df.selectExpr(
        "device_id", "unix_seconds(hour) AS hour_s", "readings", "false AS has_new"
    )
    all_hours = affected_hours.withColumn("has_new", F.lit(True)).unionByName(
        existing_hours
    )
    hours = all_hours.groupBy(
        "device_id",
        clamp(F.col("hour_s"), first_s - HOUR, last_s + HOUR).alias("slot_s"),
    ).agg(
        F.expr(
            f"timestamp_seconds(if(max(hour_s) < {first_s}, max(hour_s), min(hour_s))) AS hour"
        ),
        F.when(F.max("hour_s") < first_s, F.max_by("readings", "hour_s"))
        .when(F.min("hour_s") > last_s, F.min_by("readings", "hour_s"))
        .when(F.every(F.isnotnull("readings")), F.sum("readings"))
        .alias("readings"),
        F.bool_or("has_new").alias("has_new"),
    )
    return hours_around_changes(
        hours.drop("slot_s").withColumn("ends_with_new", F.col("has_new"))
    )


def _read_history_for_hours(history: TimeTable, required_hours: DataFrame) -> DataFrame:
    """Read the history for every hour required by at least one device, pruning other partitions and files."""
    periods = covering_hour_periods(required_hours, F.unix_seconds("hour"))
    return filter_to_periods(
        history.read(history.partitions_during(periods)).withColumn(
            "time", F.col("epoch_s")
        ),
        periods,
    )


def _sample_history_for_hours(
    history: TimeTable, required_hours: DataFrame
) -> DataFrame:
    """Build the sample that `split_evenly` uses to size tasks and choose split points for skewed hours.

    For an hour that is not split, only the row count matters, so it gets as many synthetic rows as sampling would yield.
    Only skewed hours and hours without a count are read.
    """
    fraction = sampled_fraction(history.spark)
    is_small_hour = fits_one_piece(history.spark, F.col("readings"))
    hours = required_hours.withColumn("hour_s", F.unix_seconds("hour"))
    small_hours = hours.filter(is_small_hour).withColumn(
        "draws", F.floor(F.col("readings") * fraction + F.rand(0))
    )
    synthetic_times = F.expr("explode(sequence(hour_s, hour_s + draws - 1)) AS epoch_s")
    synthetic_df = small_hours.filter("draws > 0").select(
        "device_id", "hour_s", synthetic_times
    )

    hours_to_sample = hours.filter(~is_small_hour)
    sampled_df = (
        _read_history_for_hours(history, hours_to_sample)
        .select(synthetic_df.columns)
        .sample(fraction=fraction, seed=0)
    )
    return sampled_df.join(
        hours_to_sample, ["device_id", "hour_s"], "left_semi"
    ).unionByName(synthetic_df)


@query
def stream_hourly_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the device log out of order into an hourly table, and return that table."""
    return HourlyTable(
        spark, replay(DEVICE_LOG.load(spark, data_dir), keep_hours_current)
    ).figures()


def keep_sliding_windows(
    spark: SparkSession,
    inbox: str,
    target: str,
    every_s: int | None = None,
    device_buckets: int = 1,
) -> None:
    """Maintain per-device temperature statistics from log files, over five-minute windows that slide by one minute.

    Readings are pre-aggregated per minute, and only these partial aggregates are exploded into their five windows.
    Larger batches, or more existing windows to merge with, increase the task count rather than the task size.
    """
    table = TimeTable(
        spark, target, _WINDOW_COLUMNS, F.unix_seconds("window_end"), device_buckets
    )
    aggregates = {
        "data_points": count_agg("temperature"),
        "sum_temperature": sum_agg("temperature"),
        "max_temperature": largest("temperature"),
    }

    def merge_windows(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        # A union uses the session of its left DataFrame, and only the batch's session has its shuffles sized for it.
        partials = updates_df.unionByName(existing_df.drop("avg_temperature"))
        windows = spread(partials, "device_id", "window_end").groupBy(
            "device_id", "window_end"
        )
        return windows.agg(*merge_partials(aggregates)).withColumn(
            "avg_temperature", F.expr("sum_temperature / data_points")
        )

    def process_batch(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        readings = device_readings(batch_df).filter("temperature IS NOT NULL")
        per_minute = readings.groupBy(
            "device_id", floor_to("epoch_s", MINUTE).alias("minute_s")
        ).agg(*aggregate_rows(aggregates))
        window_ends = F.expr(
            f"explode(sequence(minute_s + {MINUTE}, minute_s + {SLIDING_WINDOW_S}, {MINUTE}L))"
        )
        partials = per_minute.withColumn("end_s", window_ends).withColumn(
            "window_end", F.timestamp_seconds("end_s")
        )
        with sized_shuffles(batch_df):
            table.merge(
                partials.select("device_id", "window_end", *aggregates),
                merge_windows,
                metadata,
            )

    with small_splits(spark):
        apply_batches(DEVICE_LOG.stream(spark, inbox), table, process_batch, every_s)


@query
def stream_sliding_temperature(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the device log into the dashboard's five-minute sliding windows, and return them."""
    target = replay(DEVICE_LOG.load(spark, data_dir), keep_sliding_windows)
    return Snapshot(spark, target).read().drop("sum_temperature")
