"""Versioned Parquet tables with atomic commits.

Spark's built-in overwrite deletes a partition before moving the new files in, so a job that fails in between
loses rows that may not be recomputable. Here, each commit is an ordinary partitioned append into new
``write=...`` directories, followed by a small manifest that lists the directories in the new version::

    day=2024-02-26/write=4be0.../part-....parquet
    day=2024-02-26/write=91c7.../part-....parquet
    _versions/0000000002.json

Nothing is overwritten. A long-running writer, such as a stream, deletes its own directories and manifests a few
versions after they are superseded. Data from earlier runs is never deleted here; `unused_folders` lists what is no
longer referenced. A table supports one writer at a time and any number of readers.
"""

import json
import math
import uuid
from collections.abc import Callable, Iterable, Mapping, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from thermotrail.functions.clock import utc_date
from thermotrail.functions.values import ColumnOrName
from thermotrail.session import fixed_partitions, overridden, estimate_task_count
from thermotrail.sources.files import Folder
from thermotrail.sources.schemas import Columns, empty_dataframe, to_ddl_schema
from thermotrail.sources.scratch import cached

UNDATED = "undated"

# A snapshot stays readable as long as fewer than this many versions have been committed since it was opened.
READABLE_VERSIONS = 4

_VERSION_FILES = "_versions/*.json"

# File creation has a fixed overhead, so even a small write that spans many days should use all cores.
_SMALL_WRITE_CONF = {"spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k"}

CommitMetadata = Mapping[str, Any]


def day_partition(epoch_s: ColumnOrName) -> Column:
    """Return the UTC date as a partition value, or ``UNDATED`` if the time is null."""
    return F.coalesce(utc_date(epoch_s).cast("string"), F.lit(UNDATED))


def _parse_partition_value(folder: str) -> str:
    return folder.split("/")[0].partition("=")[2]


def is_versioned(spark: SparkSession, path: str) -> bool:
    """Return whether a versioned table exists at ``path``."""
    return bool(Folder(spark, path).find("_versions"))


class Snapshot:
    """A view of a table's latest version at the time it was opened, isolated from later commits."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.folder = Folder(spark, path)
        latest_manifest = self.folder.find_last(_VERSION_FILES)
        if latest_manifest is None:
            raise FileNotFoundError(f"there is no versioned table at {path}")
        self._version = json.loads(self.folder.read_text(latest_manifest))

    @property
    def notes(self) -> CommitMetadata:
        """Metadata committed together with the data, such as the last micro-batch applied."""
        return self._version["notes"]

    @property
    def folders(self) -> list[str]:
        """The data directories referenced by this version."""
        return self._version["folders"]

    @property
    def partitions(self) -> list[str]:
        """The sorted values of the non-empty partitions."""
        return sorted({_parse_partition_value(folder) for folder in self.folders})

    def read(self, partitions: Iterable[str] | None = None) -> DataFrame:
        """Read the given partitions, or the whole table by default."""
        selected_partitions = set(self.partitions if partitions is None else partitions)
        folders = [
            folder
            for folder in self.folders
            if _parse_partition_value(folder) in selected_partitions
        ]
        columns = self._version["columns"]
        if not folders:
            return empty_dataframe(self.spark, columns)
        return self.spark.read.schema(to_ddl_schema(columns)).parquet(
            *(self.folder / name for name in folders)
        )


class VersionedTable(Snapshot):
    """A writable versioned table, created empty if it does not exist.

    ``partition`` computes each row's partition value, which must be valid in a directory name without escaping. New
    entries in ``columns`` are added to the table schema, and columns missing from the written data are set to null.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Columns,
        partition: Column,
        partition_by: str = "day",
    ) -> None:
        # Manifests written by this instance, oldest first.
        self._own_versions: list[str] = []
        try:
            super().__init__(spark, path)
        except FileNotFoundError:
            if self.folder.has_data():
                raise FileExistsError(
                    f"{path} holds files, but no versioned table"
                ) from None
            self._save(
                {"number": 0, "columns": dict(columns), "folders": [], "notes": {}}
            )
        self._version["columns"].update(columns)
        self._partition = partition
        self._partition_by = partition_by
        # Maps each directory staged by this instance to the last version that referenced it.
        self._own_folders: dict[str, float] = {}

    def fixed_setting(self, name: str, requested_value: Any) -> Any:
        """Return a table property, which can be set only while the table is empty and is committed with its first rows."""
        if requested_value is not None and not self.folders:
            self._version["notes"][name] = requested_value
        return self.notes.get(name)

    def partitions_of(self, df: DataFrame) -> list[str]:
        """Return the distinct partition values of ``df``."""
        return [value for (value,) in df.select(self._partition).distinct().collect()]

    def stage(self, df: DataFrame, sorted_by: Sequence[str] = ()) -> list[str]:
        """Write rows without committing them, and return the staged directories.

        Large partitions are split across many tasks and files, while small ones are coalesced into a single file.
        """
        write_id = uuid.uuid4().hex
        partition_col = self._partition_by
        cast_exprs = [
            f"CAST({name if name in df.columns else 'NULL'} AS {data_type}) AS {name}"
            for name, data_type in self._version["columns"].items()
        ]
        df = df.withColumn(partition_col, self._partition).selectExpr(
            *cast_exprs, partition_col
        )
        if sorted_by:
            df = df.withColumn("split", F.spark_partition_id())
            num_ranges = fixed_partitions(df.sparkSession, estimate_task_count(df))
            range_cols = [partition_col, *sorted_by, "split"]
            df = (
                df.repartitionByRange(num_ranges, *range_cols)
                if num_ranges
                else df.repartitionByRange(*range_cols)
            )
            df = df.drop("split")
        else:
            df = df.hint("rebalance", partition_col)
        df = (
            self._on_writing(df)
            .withColumn("write", F.lit(write_id))
            .sortWithinPartitions(partition_col, "write", *sorted_by)
        )
        with overridden(df.sparkSession, _SMALL_WRITE_CONF):
            df.write.mode("append").partitionBy(partition_col, "write").parquet(
                self.folder.path
            )
        staged = self.folder.find(f"{partition_col}=*/write={write_id}")
        self._own_folders |= dict.fromkeys(staged, math.inf)
        return staged

    def publish(
        self,
        staged: Sequence[str],
        replacing: Iterable[str] = (),
        notes: CommitMetadata | None = None,
    ) -> None:
        """Atomically clear the ``replacing`` partitions, add the staged directories and update the commit metadata."""
        replaced_partitions = set(replacing)
        retained = [
            folder
            for folder in self.folders
            if _parse_partition_value(folder) not in replaced_partitions
        ]
        self._save(
            {
                **self._version,
                "number": self._version["number"] + 1,
                "folders": [*retained, *staged],
                "notes": {**self.notes, **(notes or {})},
            }
        )
        self._expire_own_folders()

    def append(self, df: DataFrame, notes: CommitMetadata | None = None) -> None:
        """Append ``df`` to the table."""
        self.publish(self.stage(df), notes=notes)

    def replace_all(self, df: DataFrame, notes: CommitMetadata | None = None) -> None:
        """Overwrite the whole table with ``df``."""
        self.publish(self.stage(df), self.partitions, notes)

    def replace_partitions(self, df: DataFrame, sorted_by: Sequence[str] = ()) -> None:
        """Overwrite only the partitions present in ``df`` (dynamic partition overwrite)."""
        staged = self.stage(df, sorted_by)
        self.publish(staged, replacing=map(_parse_partition_value, staged))

    def merge(
        self,
        df: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        notes: CommitMetadata | None = None,
        extra_partitions: Iterable[str] = (),
    ) -> None:
        """Overwrite the partitions in ``df``, plus ``extra_partitions``, with ``merge_fn(their existing rows, df)``."""
        if not self.partitions:
            self.append(merge_fn(self.read(), df), notes)
            return
        with cached(df):
            affected_partitions = {*self.partitions_of(df), *extra_partitions}
            self.publish(
                self.stage(merge_fn(self.read(affected_partitions), df)),
                affected_partitions,
                notes,
            )

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> None:
        """Insert rows, replacing existing rows with the same keys. The keys must determine the partition."""
        self.merge(
            df,
            lambda existing, updates: existing.join(
                updates, list(keys), "left_anti"
            ).unionByName(updates),
        )

    def hide_unused(self) -> None:
        """Prefix unreferenced directories with an underscore so that plain Parquet readers skip them."""
        for name in set(self.folder.find("*=*/write=*")) - set(self.folders):
            self.folder.rename(name, name.replace("/write=", "/_write-"))

    def _on_writing(self, df: DataFrame) -> DataFrame:
        """Hook for subclasses to observe rows in the write tasks."""
        return df

    def _expire_own_folders(self) -> None:
        current_version = self._version["number"]
        referenced_folders = set(self.folders)
        for name, last_referenced_version in list(self._own_folders.items()):
            if name in referenced_folders:
                self._own_folders[name] = current_version
            elif current_version - last_referenced_version >= READABLE_VERSIONS:
                self.folder.remove_own(name)
                del self._own_folders[name]

    def _save(self, manifest: dict[str, Any]) -> None:
        manifest_name = f"_versions/{manifest['number']:010d}.json"
        # An existence check could miss a conflict: another writer may have committed and already expired this version.
        if (self.folder.find_last(_VERSION_FILES) or "") >= manifest_name:
            raise FileExistsError(
                f"another writer has changed the table at {self.folder.path}"
            )
        self.folder.publish_text(manifest_name, json.dumps(manifest))
        self._version = manifest
        self._own_versions.append(manifest_name)
        if len(self._own_versions) > READABLE_VERSIONS:
            self.folder.remove_own(self._own_versions.pop(0))


def read_table(spark: SparkSession, target: str) -> DataFrame:
    """Read the latest snapshot of a table maintained by a job or stream."""
    return Snapshot(spark, target).read()


def unused_folders(spark: SparkSession, target: str) -> list[str]:
    """List a table's unreferenced directories, for a retention job to delete while no writer is active."""
    snapshot = Snapshot(spark, target)
    referenced = set(snapshot.folders)
    return [
        snapshot.folder / name
        for name in snapshot.folder.find("*=*/*write[=-]*")
        if name not in referenced
    ]
