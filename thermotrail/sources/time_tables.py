"""Versioned tables for per-device time series data."""

from collections.abc import Sequence
from datetime import UTC, datetime

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from thermotrail.functions.clock import DAY, HOUR
from thermotrail.sources.schemas import Columns
from thermotrail.sources.versioned import UNDATED, VersionedTable, day_partition


def device_bucket(num_buckets: int) -> Column:
    """Return the hash bucket of ``device_id`` as a string column."""
    return F.pmod(F.xxhash64("device_id"), F.lit(num_buckets)).cast("string")


class TimeTable(VersionedTable):
    """A table partitioned by day or, if ``device_buckets`` is set, by hour and bucket, e.g. ``2024-02-26T09-3``.

    An update rewrites the affected partitions. Daily partitions suit bulk-loaded tables, while the finer layout suits
    tables updated every few minutes. The layout is fixed once the first rows are committed.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        columns: Columns,
        epoch_s: Column,
        device_buckets: int | None = None,
    ) -> None:
        super().__init__(spark, path, columns, day_partition(epoch_s))
        self._buckets = self.fixed_setting("device_buckets", device_buckets)
        if self._buckets:
            hour = F.lpad(
                F.floor(F.pmod(epoch_s, F.lit(DAY)) / HOUR).cast("string"), 2, "0"
            )
            partition_value = F.concat(
                self._partition,
                F.lit("T"),
                hour,
                F.lit("-"),
                device_bucket(self._buckets),
            )
            self._partition = F.coalesce(partition_value, F.lit(UNDATED))
            self._partition_by = "slot"

    def partitions_during(self, periods: Sequence[tuple[int, int]]) -> list[str]:
        """Return the partitions that overlap any of the half-open ``[start, end)`` periods, given in epoch seconds."""
        width_s = HOUR if self._buckets else DAY
        return [
            name
            for name, partition_start_s in self._first_seconds().items()
            if any(
                start_s - width_s < partition_start_s < end_s
                for start_s, end_s in periods
            )
        ]

    def newest_partitions(self) -> list[str]:
        """Return the partitions of the latest day or hour that has rows."""
        start_times = self._first_seconds()
        latest_start_s = max(start_times.values(), default=None)
        return [
            name for name, start_s in start_times.items() if start_s == latest_start_s
        ]

    def _first_seconds(self) -> dict[str, float]:
        dated_partitions = (name for name in self.partitions if name != UNDATED)
        iso_times = {
            name: name.rpartition("-")[0] if self._buckets else name
            for name in dated_partitions
        }
        return {
            name: datetime.fromisoformat(time).replace(tzinfo=UTC).timestamp()
            for name, time in iso_times.items()
        }
