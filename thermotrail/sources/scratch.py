"""Temporary storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from thermotrail.session import overridden
from thermotrail.sources.files import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"


def shared_folder(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It may be left unset only in local mode."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(SHARED_FOLDER_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="thermotrail-"))
    return sc.getCheckpointDir()


def scratch_folder(spark: SparkSession, purpose: str) -> Folder:
    """Create an empty subdirectory of the shared directory that is deleted on application exit."""
    return Folder(
        spark,
        Folder(spark, shared_folder(spark)).make_temporary(
            f"{purpose}-{uuid.uuid4().hex}"
        ),
    )


def materialize(rows: DataFrame, purpose: str) -> DataFrame:
    """Write a DataFrame to the shared directory and read it back.

    This evaluates it once, truncates its lineage and gives the optimizer accurate size statistics.
    """
    path = scratch_folder(rows.sparkSession, purpose) / "rows"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@contextmanager
def stored(rows: DataFrame, purpose: str) -> Iterator[DataFrame]:
    """Like `materialize`, but delete the files after the ``with`` block so long-running streams do not leak storage."""
    shared_dir = Folder(rows.sparkSession, shared_folder(rows.sparkSession))
    name = f"{purpose}-{uuid.uuid4().hex}"
    path = f"{shared_dir.make_temporary(name)}/rows"
    try:
        rows.write.parquet(path)
        yield rows.sparkSession.read.schema(rows.schema).parquet(path)
    finally:
        shared_dir.remove_own(name)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame for the duration of a ``with`` block. Spark recomputes any lost partitions."""
    # Let AQE coalesce the cached plan. Otherwise even a tiny result keeps one partition and task per shuffle partition.
    with overridden(
        rows.sparkSession,
        {"spark.sql.optimizer.canChangeCachedPlanOutputPartitioning": "true"},
    ):
        rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
