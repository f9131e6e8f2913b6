from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from tests.support import BASE_EPOCH_S, frame, location, write_file
from thermotrail.plans.decoding import decode
from thermotrail.sources.scratch import materialize, shared_folder
from thermotrail.sources.tables import DEVICE_LOG, Table
from thermotrail.sources.versioned import (
    READABLE_VERSIONS,
    Snapshot,
    VersionedTable,
    read_table,
    unused_folders,
)

COLUMNS = {"key": "int", "value": "string"}


def open_table(spark, path):
    return VersionedTable(
        spark, str(path), COLUMNS, F.expr("string(key div 10)"), "tens"
    )


def content(spark, path):
    return sorted(read_table(spark, str(path)).collect())


def test_log_accepts_integer_timestamps(spark, tmp_path):
    numeric_log = Table("devices", {**DEVICE_LOG.columns, "time": "bigint"})
    rows = [
        ("a", 20, location(1, 2), time)
        for time in (
            BASE_EPOCH_S,
            999_999_999,
            -BASE_EPOCH_S // 10,
            BASE_EPOCH_S * 1000,
            None,
        )
    ]
    write_file(tmp_path / "old.parquet", numeric_log, rows)
    DEVICE_LOG.append(
        frame(spark, DEVICE_LOG.columns, [("a", 21, None, str(BASE_EPOCH_S + 1))]),
        str(tmp_path),
    )
    decoded = decode(DEVICE_LOG.read(spark, str(tmp_path))).select(
        "epoch_s", "latitude"
    )
    assert sorted(decoded.collect()) == [(BASE_EPOCH_S, 1), (BASE_EPOCH_S + 1, None)]


def test_upsert_rewrites_only_affected_partitions_and_retains_old_files(
    spark, tmp_path
):
    table = open_table(spark, tmp_path)
    table.append(frame(spark, COLUMNS, [(1, "old"), (2, "old"), (11, "old")]))
    old_snapshot = Snapshot(spark, str(tmp_path))
    table.upsert(frame(spark, COLUMNS, [(2, "new"), (3, "new")]), ["key"])

    assert content(spark, tmp_path) == [(1, "old"), (2, "new"), (3, "new"), (11, "old")]
    assert [
        Path(folder).parent.name for folder in unused_folders(spark, str(tmp_path))
    ] == ["tens=0"]
    assert {row.value for row in old_snapshot.read().collect()} == {"old"}


def test_writer_expires_only_its_own_old_versions(spark, tmp_path):
    open_table(spark, tmp_path).append(frame(spark, COLUMNS, [(1, "earlier run")]))
    old_snapshot = Snapshot(spark, str(tmp_path))
    table = open_table(spark, tmp_path)
    table.append(frame(spark, COLUMNS, [(2, "replaced"), (11, "kept")]))
    for version in range(READABLE_VERSIONS + 2):
        table.replace_partitions(frame(spark, COLUMNS, [(1, f"version {version}")]))
    assert content(spark, tmp_path) == [(1, f"version {version}"), (11, "kept")]
    assert len(unused_folders(spark, str(tmp_path))) == READABLE_VERSIONS
    assert old_snapshot.read().collect() == [(1, "earlier run")]


def test_uncommitted_rows_are_never_visible(spark, tmp_path):
    open_table(spark, tmp_path).stage(frame(spark, COLUMNS, [(1, "unpublished")]))
    assert content(spark, tmp_path) == []
    open_table(spark, tmp_path).append(frame(spark, COLUMNS, [(2, "published")]))
    assert content(spark, tmp_path) == [(2, "published")]


def test_writer_retains_recent_version_files_and_those_of_previous_runs(
    spark, tmp_path
):
    open_table(spark, tmp_path).append(frame(spark, COLUMNS, [(1, "earlier run")]))
    table = open_table(spark, tmp_path)
    for batch in range(2, 30):
        table.publish([], notes={"batch": batch})
    versions = sorted(int(path.stem) for path in tmp_path.glob("_versions/*.json"))
    assert versions == [0, 1, *range(30 - READABLE_VERSIONS, 30)]
    assert content(spark, tmp_path) == [(1, "earlier run")]


@pytest.mark.parametrize("further_changes", [0, 2 * READABLE_VERSIONS])
def test_stale_writer_cannot_commit(spark, tmp_path, further_changes):
    current_writer = open_table(spark, tmp_path)
    stale_writer = open_table(spark, tmp_path)
    current_writer.append(frame(spark, COLUMNS, [(1, "first")]))
    for _ in range(further_changes):
        current_writer.publish([])
    with pytest.raises(FileExistsError):
        stale_writer.append(frame(spark, COLUMNS, [(1, "second")]))
    assert content(spark, tmp_path) == [(1, "first")]


def test_opening_folder_of_unversioned_files_raises(spark, tmp_path):
    write_file(tmp_path / "export.parquet", DEVICE_LOG, [])
    with pytest.raises(FileExistsError, match="no versioned table"):
        open_table(spark, tmp_path)


def test_reading_missing_table_raises_without_creating_files(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        read_table(spark, str(tmp_path))
    assert list(tmp_path.iterdir()) == []


def test_materialize_writes_to_checkpoint_dir(spark):
    files = materialize(spark.range(3), "numbers").inputFiles()
    assert files
    assert all(
        file.startswith(Path(spark.conf.get("spark.checkpoint.dir")).as_uri())
        for file in files
    )


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
