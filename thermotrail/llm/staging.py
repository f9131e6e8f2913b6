"""Read corpus input tables and materialize intermediate tables between operator passes."""

from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from thermotrail.session import overridden
from thermotrail.sources.scratch import materialize


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``documents``, ``labels``, ``pages`` or ``embeddings`` from ``data_dir``."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{table_name}.parquet")


def releasing_shuffles(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager in which Spark cleans up each action's shuffle files as soon as the action ends."""
    return overridden(
        spark, {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"}
    )


def finish_pass(rows: DataFrame, purpose: str) -> DataFrame:
    """Materialize the result of a pass to shared storage and let Spark clean up its shuffle files.

    Losing an executor then affects only the current pass, and local disks hold one pass's shuffle files at a time.
    """
    with releasing_shuffles(rows.sparkSession):
        return materialize(rows, purpose)
