"""Jobs that append to, validate, deduplicate and archive the raw device log."""

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermotrail.catalog import query
from thermotrail.functions.clock import utc_date
from thermotrail.operators.readings import (
    device_readings,
    encode_uplinks,
    is_device_reading,
)
from thermotrail.plans.decoding import deduplicate_per_second, with_fault_reason
from thermotrail.session import unsorted_writes
from thermotrail.sources.scratch import scratch_folder
from thermotrail.sources.tables import DEVICE_LOG, UPLINKS
from thermotrail.sources.versioned import (
    UNDATED,
    Snapshot,
    VersionedTable,
    day_partition,
)

_log = logging.getLogger(__name__)


class InvalidRowsError(ValueError):
    """Raised when strict validation finds invalid rows. ``counts`` maps each reason to its row count."""

    def __init__(self, counts: dict[str, int]) -> None:
        super().__init__(f"the log has faulty rows: {counts}")
        self.counts = counts


def copy_log_to_scratch(spark: SparkSession, data_dir: str) -> str:
    """Copy the device log in ``data_dir`` to a scratch directory and return the path of the copy."""
    scratch_path = scratch_folder(spark, "log").path
    DEVICE_LOG.append(DEVICE_LOG.load(spark, data_dir), scratch_path)
    return scratch_path


def append_uplinks(spark: SparkSession, delivery: str, log: str) -> None:
    """Append every uplink in a batch to the device log in its text format, creating the log if needed."""
    DEVICE_LOG.append(encode_uplinks(UPLINKS.read(spark, delivery)), log)


@query
def append_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the uplinks to a copy of the device log and return the full log."""
    log_path = copy_log_to_scratch(spark, data_dir)
    append_uplinks(spark, UPLINKS.path_in(data_dir), log_path)
    return DEVICE_LOG.read(spark, log_path)


def count_rows_by_reason(validated: DataFrame) -> dict[str, int]:
    """Count invalid rows by ``reason``, which has six possible values."""
    return dict(
        sorted(
            validated.filter("reason IS NOT NULL").groupBy("reason").count().collect()
        )
    )


def validate_log(
    spark: SparkSession, source: str, output: str, strict: bool = False
) -> DataFrame:
    """Partition the device log into verdict=clean and verdict=quarantined in a new directory, in a single pass.

    Returns the quarantined rows and logs their counts by reason. With ``strict``, any invalid row raises
    `InvalidRowsError` before anything is written.
    """
    validated = with_fault_reason(DEVICE_LOG.read(spark, source))
    if strict and (error_counts := count_rows_by_reason(validated)):
        raise InvalidRowsError(error_counts)
    classified = validated.withColumn(
        "verdict", F.expr("if(reason IS NULL, 'clean', 'quarantined')")
    )
    with unsorted_writes(spark, folders=2):
        classified.write.partitionBy("verdict").parquet(output)
    quarantined = (
        spark.read.schema(classified.schema)
        .parquet(output)
        .filter("verdict = 'quarantined'")
        .drop("verdict")
    )
    _log.info("quarantined rows by reason: %s", count_rows_by_reason(quarantined))
    return quarantined


@query
def quarantine_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the device log and return each invalid row with its rejection reason."""
    return validate_log(
        spark, DEVICE_LOG.path_in(data_dir), scratch_folder(spark, "validated") / "log"
    )


def deduplicate_log(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Deduplicate the device log to one reading per device and second, and write it to a new directory."""
    deduplicated = deduplicate_per_second(
        device_readings(DEVICE_LOG.read(spark, source))
    )
    deduplicated.write.parquet(output)
    return spark.read.schema(deduplicated.schema).parquet(output)


@query
def dedupe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the deduplicated device log, indicating where duplicates had conflicting values."""
    return deduplicate_log(
        spark,
        DEVICE_LOG.path_in(data_dir),
        scratch_folder(spark, "deduplicated") / "log",
    )


def archive_log(spark: SparkSession, source: str, archive: str) -> DataFrame:
    """Archive the device log partitioned by UTC day, with each file sorted by device and time.

    Only the days present in the source are overwritten. Rows that are not valid readings have no day and go to a
    separate ``day=undated-...`` partition per source. Superseded files are hidden so that any Parquet reader
    sees each row once. Returns the archive manifest.
    """
    undated_partition = f"{UNDATED}-{uuid.uuid5(uuid.NAMESPACE_URL, source).hex}"
    partition_expr = F.when(
        is_device_reading(), day_partition(F.expr("bigint(time)"))
    ).otherwise(undated_partition)
    table = VersionedTable(spark, archive, DEVICE_LOG.columns, partition_expr)
    table.replace_partitions(
        DEVICE_LOG.read(spark, source), sorted_by=["device_id", "time"]
    )
    table.hide_unused()
    return build_archive_manifest(table)


def build_archive_manifest(archive: Snapshot) -> DataFrame:
    """Compute daily counts and checksums from the archived files for reconciliation with the source."""
    readings = device_readings(
        archive.read(day for day in archive.partitions if not day.startswith(UNDATED))
    )
    return (
        readings.withColumn("file", F.input_file_name())
        .groupBy(utc_date("epoch_s").alias("day"), "file", "device_id")
        .agg(
            F.count("*").alias("readings"),
            F.min("epoch_s").alias("first_s"),
            F.max("epoch_s").alias("last_s"),
            F.sum("temperature").alias("temperature_sum"),
            F.sum(F.octet_length("location")).alias("location_bytes"),
        )
        .groupBy("day")
        .agg(
            F.sum("readings").alias("readings"),
            F.count_distinct("device_id").alias("devices"),
            F.timestamp_seconds(F.min("first_s")).alias("first_time"),
            F.timestamp_seconds(F.max("last_s")).alias("last_time"),
            F.expr("coalesce(sum(temperature_sum), 0) AS temperature_sum"),
            F.expr("coalesce(sum(location_bytes), 0) AS location_bytes"),
            F.count_distinct("file").alias("files"),
        )
    )


@query
def sorted_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Archive the device log by day and return the archive manifest."""
    return archive_log(
        spark, DEVICE_LOG.path_in(data_dir), scratch_folder(spark, "archive").path
    )
