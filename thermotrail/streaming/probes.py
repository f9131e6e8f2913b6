"""Streaming aggregations over the probe log. Each micro-batch is merged into partial aggregates in the target table."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermotrail.catalog import query
from thermotrail.functions.attendance import (
    MASK_COLUMNS,
    presence_bitmasks,
    seconds_heard,
)
from thermotrail.functions.clock import HOUR, TEN_MINUTES, floor_to, utc_date
from thermotrail.functions.totals import (
    count_agg,
    largest,
    merge_partials,
    aggregate_rows,
    min_agg,
    sum_agg,
)
from thermotrail.operators.readings import probe_readings
from thermotrail.plans.probe_intervals import as_interval_rows, measure_totals, widen
from thermotrail.sources.tables import PROBE_LOG
from thermotrail.sources.time_tables import TimeTable
from thermotrail.sources.versioned import CommitMetadata, Snapshot, VersionedTable
from thermotrail.streaming.replay import replay
from thermotrail.streaming.running import apply_batches

_log = logging.getLogger(__name__)

_DAILY_COLUMNS = {
    "device_id": "string",
    "day": "date",
    "readings": "bigint",
    "first_time": "timestamp",
    "last_time": "timestamp",
    "sum_temperature": "double",
    "temperatures": "bigint",
    "max_height": "double",
}


def keep_probe_windows(
    spark: SparkSession,
    inbox: str,
    target: str,
    every_s: int | None = None,
    device_buckets: int = 1,
) -> None:
    """Incrementally update ten-minute and hourly probe statistics and gap counts from incoming log files.

    Ten-minute rows store per-second presence bitmasks, so a second repeated in a later batch is counted once. A batch
    rewrites only the hours it affects. A new target is created with ``device_buckets`` partitions per hour.
    """
    measure_aggs = measure_totals()
    aggregates = {**measure_aggs, **presence_bitmasks()}
    columns = {
        "device_id": "string",
        "width_s": "int",
        **{
            name: "bigint" if name.startswith("count_") else "double"
            for name in measure_aggs
        },
        **dict.fromkeys(("bucket_s", "seconds_heard", *MASK_COLUMNS), "bigint"),
    }
    table = TimeTable(spark, target, columns, F.col("bucket_s"), device_buckets)

    def merge_aggregates(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        partials_df = (
            existing_df.filter(F.col("width_s") == TEN_MINUTES)
            .select(updates_df.columns)
            .unionByName(updates_df)
        )
        ten_minute_df = partials_df.groupBy("device_id", "bucket_s").agg(
            *merge_partials(aggregates)
        )
        ten_minute_df = ten_minute_df.withColumns(
            {"width_s": F.lit(TEN_MINUTES), "seconds_heard": seconds_heard()}
        )
        hourly_df = widen(
            ten_minute_df,
            [HOUR],
            {**measure_aggs, "seconds_heard": sum_agg("seconds_heard")},
        )
        return ten_minute_df.unionByName(hourly_df, allowMissingColumns=True)

    def process_batch(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        grouped = probe_readings(batch_df).groupBy(
            "device_id", floor_to("epoch_s", TEN_MINUTES).alias("bucket_s")
        )
        table.merge(
            grouped.agg(*aggregate_rows(aggregates)), merge_aggregates, metadata
        )

    apply_batches(PROBE_LOG.stream(spark, inbox), table, process_batch, every_s)


def probe_windows(spark: SparkSession, target: str) -> DataFrame:
    """Return the current output of `keep_probe_windows`, including intervals that are still open."""
    return as_interval_rows(Snapshot(spark, target).read())


@query
def stream_probe_windows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the probe log as a stream and return ten-minute and hourly statistics."""
    return probe_windows(
        spark, replay(PROBE_LOG.load(spark, data_dir), keep_probe_windows)
    )


def update_daily_totals(
    spark: SparkSession, inbox: str, target: str, every_s: int | None = None
) -> int:
    """Merge probe log files added since the last run into the daily totals. Schedule this every ten minutes.

    Returns and logs the number of rows read by this run.
    """
    table = VersionedTable(
        spark, target, _DAILY_COLUMNS, F.col("day").cast("string"), "date"
    )
    event_time = F.timestamp_seconds("epoch_s")
    aggregates = {
        "readings": count_agg("epoch_s"),
        "first_time": min_agg(event_time),
        "last_time": largest(event_time),
        "sum_temperature": sum_agg("temperature"),
        "temperatures": count_agg("temperature"),
        "max_height": largest("height"),
    }

    def get_rows_read() -> int:
        return table.notes.get("rows_read", 0)

    def merge_aggregates(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
        return (
            existing_df.unionByName(updates_df)
            .groupBy("device_id", "day")
            .agg(*merge_partials(aggregates))
        )

    def process_batch(batch_df: DataFrame, metadata: CommitMetadata) -> None:
        daily_df = (
            probe_readings(batch_df)
            .groupBy("device_id", utc_date("epoch_s").alias("day"))
            .agg(*aggregate_rows(aggregates))
        )
        table.merge(
            daily_df,
            merge_aggregates,
            {**metadata, "rows_read": get_rows_read() + batch_df.count()},
        )

    initial_rows_read = get_rows_read()
    apply_batches(PROBE_LOG.stream(spark, inbox), table, process_batch, every_s)
    _log.info("read %d new rows", get_rows_read() - initial_rows_read)
    return get_rows_read() - initial_rows_read


def daily_totals(spark: SparkSession, target: str) -> DataFrame:
    """Return the current output of `update_daily_totals`."""
    avg_expr = "try_divide(sum_temperature, temperatures) AS avg_temperature"
    totals_df = Snapshot(spark, target).read()
    return totals_df.selectExpr(
        "device_id",
        "day",
        "readings",
        "first_time",
        "last_time",
        avg_expr,
        "max_height",
    )


@query
def stream_resume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the probe log by probe and day over several incremental runs and return the totals."""
    return daily_totals(
        spark, replay(PROBE_LOG.load(spark, data_dir), update_daily_totals)
    )
