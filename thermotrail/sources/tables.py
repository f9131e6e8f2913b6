"""The input tables and their declared schemas."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from thermotrail.sources.files import Folder
from thermotrail.sources.schemas import Columns, empty_dataframe, to_ddl_schema
from thermotrail.sources.versioned import Snapshot, VersionedTable, is_versioned

# For logs stored as versioned tables: the partition for appended rows, and the metadata key for the retention cutoff.
INCOMING = "incoming"
EXPIRED_BEFORE_KEY = "expired_before_s"

BATCH_BYTES = 100 * 2**30

# Maps each probe measure, as named in rollup columns, to its source column in the probe log.
PROBE_MEASURES = {
    "temperature": "temperature",
    "pressure": "air_pressure",
    "height": "height",
    "wind_speed": "wind_speed",
}
STATISTICS = ("min", "max", "avg")
PROBE_STATISTICS = tuple(
    f"{statistic}_{measure}" for measure in PROBE_MEASURES for statistic in STATISTICS
)


@dataclass(frozen=True)
class Table:
    """A Parquet table stored as ``<name>.parquet`` in a data directory."""

    name: str
    columns: Columns
    converted: tuple[str, ...] = ()
    """Columns that some producers write with a different type. They are cast to the declared type on read."""

    def path_in(self, data_dir: str) -> str:
        """Return the table's path in a data directory."""
        return f"{str(data_dir).rstrip('/')}/{self.name}.parquet"

    def load(self, spark: SparkSession, data_dir: str) -> DataFrame:
        """Read the table from a data directory."""
        return self.read(spark, self.path_in(data_dir))

    def read(self, spark: SparkSession, path: str) -> DataFrame:
        """Read a file, a directory or a versioned table with the declared schema."""
        if is_versioned(spark, path):
            return self.conform(Snapshot(spark, path).read())
        return self.conform(
            spark.read.schema(to_ddl_schema(self._as_stored(spark, path))).parquet(path)
        )

    def read_files(self, spark: SparkSession, paths: Sequence[str]) -> DataFrame:
        """Read a subset of the files returned by `list_files`."""
        if not paths:
            return empty_dataframe(spark, self.columns)
        return self.conform(
            spark.read.schema(to_ddl_schema(self._as_stored(spark, paths[0]))).parquet(
                *paths
            )
        )

    def read_or_empty(self, spark: SparkSession, path: str) -> DataFrame:
        """Like `read`, but return an empty DataFrame if the directory has no data, e.g. before the first `append`."""
        return (
            self.read(spark, path)
            if Folder(spark, path).has_data()
            else empty_dataframe(spark, self.columns)
        )

    def conform(self, df: DataFrame) -> DataFrame:
        """Select the declared columns in order and cast them to their declared types."""
        return _cast_columns(df, self.columns)

    def append(self, df: DataFrame, path: str) -> None:
        """Append rows using the column types of any existing files, creating the directory if needed."""
        spark = df.sparkSession
        if is_versioned(spark, path):
            VersionedTable(spark, path, self.columns, F.lit(INCOMING)).append(df)
            return
        columns = (
            self._as_stored(spark, path)
            if Folder(spark, path).has_data()
            else self.columns
        )
        _cast_columns(df, columns).write.mode("append").parquet(path)

    def stream(
        self, spark: SparkSession, inbox: str, *, all_at_once: bool = False
    ) -> DataFrame:
        """Stream files from ``inbox`` and its subdirectories with the declared schema.

        A backlog is processed in micro-batches of about ``BATCH_BYTES``, unless ``all_at_once`` is set. The ``converted``
        columns must match the types of the files present at startup, or the declared types if there are no files yet.
        """
        columns = (
            self._as_stored(spark, inbox)
            if self.converted and _read_file_listing(spark, [inbox]).inputFiles()
            else None
        )
        reader = spark.readStream.schema(to_ddl_schema(columns or self.columns)).option(
            "recursiveFileLookup", True
        )
        reader = (
            reader if all_at_once else reader.option("maxBytesPerTrigger", BATCH_BYTES)
        )
        return self.conform(reader.parquet(inbox))

    def _as_stored(self, spark: SparkSession, path: str) -> Columns:
        stored_types = (
            dict(spark.read.parquet(path, recursiveFileLookup=True).dtypes)
            if self.converted
            else {}
        )
        return {**self.columns, **{name: stored_types[name] for name in self.converted}}


def list_files(spark: SparkSession, path: str) -> DataFrame:
    """List each data ``file`` of a table with a fingerprint, ``stamp``, that changes when the file is rewritten."""
    paths = (
        [f"{path}/{name}" for name in Snapshot(spark, path).folders]
        if is_versioned(spark, path)
        else [path]
    )
    return _read_file_listing(spark, paths).selectExpr(
        "path AS file", "xxhash64(length, modificationTime) AS stamp"
    )


def expired_before(spark: SparkSession, log: str) -> int | None:
    """Return a log's hour-aligned retention cutoff in epoch seconds, or None if no readings have expired."""
    return (
        Snapshot(spark, log).notes.get(EXPIRED_BEFORE_KEY)
        if is_versioned(spark, log)
        else None
    )


def _read_file_listing(spark: SparkSession, paths: list[str]) -> DataFrame:
    return spark.read.load(paths, "binaryFile", recursiveFileLookup=True)


def _cast_columns(df: DataFrame, columns: Columns) -> DataFrame:
    actual_types = dict(df.dtypes)
    casts = {
        name: df[name].cast(data_type)
        for name, data_type in columns.items()
        if actual_types[name] != data_type
    }
    return df.withColumns(casts).selectExpr(*columns)


DEVICE_LOG = Table(
    "devices",
    {
        "device_id": "string",
        "temperature": "int",
        "location": "string",
        "time": "string",
    },
    converted=("time",),
)

PROBE_LOG = Table(
    "probe_readings",
    {
        "device_id": "string",
        "time": "bigint",
        **dict.fromkeys(PROBE_MEASURES.values(), "double"),
        "position": "string",
    },
)

UPLINKS = Table(
    "uplinks",
    {
        "uplink_id": "bigint",
        "received_at": "timestamp",
        "device_id": "string",
        "measured_at": "timestamp",
        "temperature": "int",
        "latitude": "double",
        "longitude": "double",
    },
)

STORED_HOURS = Table(
    "aggregated_data",
    {
        "id": "bigint",
        "device_id": "string",
        "hour": "timestamp",
        "max_temperature": "double",
        "data_points": "bigint",
        "distance": "double",
    },
)

PROBE_ARCHIVE = Table(
    "probe_aggregates",
    {
        "device_id": "string",
        "time_interval_end": "timestamp",
        **dict.fromkeys(PROBE_STATISTICS, "double"),
        "distance_travelled": "double",
        "data_gaps": "int",
        "has_gap": "boolean",
    },
)

ROLLUP_RUNS = Table(
    "rollup_runs",
    {
        "run_id": "bigint",
        "width_s": "int",
        "interval_end": "timestamp",
        "try_number": "int",
        "state": "string",
        "started_at": "timestamp",
    },
)
