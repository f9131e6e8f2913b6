"""Tests for batch job output after an initial run, a rerun and an interrupted run."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.support import (
    KM_PER_DEGREE,
    assert_same_rows,
    frame,
    timestamp_at,
    log_row,
    probe_row,
    collect_rows,
    run_sql,
    select,
    stopped_at,
    uplink_row,
    write_file,
)
from thermotrail.catalog import get_reference_sql, with_shared_ctes
from thermotrail.jobs import hourly, late_data, probes, raw_log
from thermotrail.operators.readings import device_readings
from thermotrail.plans.hourly import roll_up_all_hours
from thermotrail.sources.tables import (
    DEVICE_LOG,
    PROBE_LOG,
    ROLLUP_RUNS,
    STORED_HOURS,
    UPLINKS,
    Table,
)
from thermotrail.sources.versioned import VersionedTable, read_table


def list_files_recursive(directory):
    return sorted(Path(directory).rglob("*"))


def assert_unique_ids(df, column="id"):
    ids = [row[column] for row in df.collect()]
    assert len(set(ids) - {None}) == len(ids)


@pytest.fixture
def stored_table(spark, awkward_dir, tmp_path):
    return hourly.import_hourly(
        spark, STORED_HOURS.path_in(awkward_dir), str(tmp_path / "hourly")
    )


def test_hourly_load_quarantines_invalid_rows_and_is_idempotent(
    spark, awkward_dir, tmp_path
):
    first, second = (
        hourly.load_hourly(spark, DEVICE_LOG.path_in(awkward_dir), str(tmp_path)).read()
        for _ in "12"
    )
    assert_unique_ids(first)
    assert_same_rows(first, second, rel=0, absolute=0)
    invalid_rows = select(
        awkward_dir,
        "FROM decoded_rows WHERE source = 'devices' AND (device_id || epoch_s) IS NULL",
    )
    assert read_table(spark, f"{tmp_path}/_rejected").count() == len(invalid_rows)


@pytest.mark.parametrize(
    ("job", "period", "query"),
    [
        (hourly.refresh_hourly, (), hourly.hourly_rollup_incremental),
        (
            hourly.backfill_hourly,
            (timestamp_at(6 * 3600), timestamp_at(54 * 3600)),
            hourly.hourly_rollup_backfill,
        ),
    ],
)
def test_updates_are_atomic_idempotent_and_preserve_ids(
    spark, awkward_dir, stored_table, job, period, query
):
    job_args = (
        spark,
        DEVICE_LOG.path_in(awkward_dir),
        stored_table.folder.path,
        *period,
    )
    original = stored_table.read()
    with stopped_at(VersionedTable, "publish"):
        job(*job_args)
    assert_same_rows(read_table(spark, stored_table.folder.path), original)

    updated = job(*job_args)
    assert_same_rows(updated.figures(), run_sql(awkward_dir, get_reference_sql(query)))
    assert_unique_ids(updated.read())
    unchanged_filter = "hour IS NULL OR hour < TIMESTAMP '2024-02-26 06:00:00Z'"
    assert_same_rows(
        updated.read().filter(unchanged_filter), original.filter(unchanged_filter)
    )
    assert_same_rows(job(*job_args).read(), updated.read(), rel=0, absolute=0)


def test_incremental_refresh_matches_full_load(spark, tmp_path):
    log = str(tmp_path / "log")
    target = str(tmp_path / "hourly")
    batches = [
        (
            [
                log_row("a", 10, 1, (0, 0)),
                log_row("b", 20, 2, (0, 0)),
                log_row("a", 7300, 3, (0, 1)),
            ],
            0,
        ),
        (
            [
                log_row("a", 7400, 4, (0, 2)),
                log_row("a", 90_000, 5, (0, 3)),
                log_row("c", 8000, 6, (1, 1)),
            ],
            0,
        ),
        ([log_row("a", 86_000, 7, (5, 5))], 7200),
    ]
    for batch_id, (rows, lookback_s) in enumerate(batches):
        write_file(f"{log}/{batch_id}.parquet", DEVICE_LOG, rows)
        table = hourly.refresh_hourly(spark, log, target, lookback_s)
    assert_same_rows(
        table.figures(), roll_up_all_hours(device_readings(DEVICE_LOG.read(spark, log)))
    )
    assert_unique_ids(table.read())


def test_refresh_does_not_require_already_processed_readings(spark, tmp_path):
    rows = [
        log_row("rare", 0),
        log_row("busy", 7200),
        log_row("busy", 14_400),
        log_row("rare", 18_000, 1, (0, 1)),
    ]
    for batch_id, retained_rows in enumerate([rows[:2], rows[:3], rows[1:]]):
        log = write_file(tmp_path / f"{batch_id}.parquet", DEVICE_LOG, retained_rows)
        table = hourly.refresh_hourly(spark, log, str(tmp_path / "hourly"))
    full_df = roll_up_all_hours(device_readings(frame(spark, DEVICE_LOG.columns, rows)))
    pre_watermark_gap = (full_df.device_id == "rare") & full_df.hour.between(
        timestamp_at(3600), timestamp_at(10_800)
    )
    assert_same_rows(table.figures(), full_df.filter(~pre_watermark_gap))


def test_refresh_resumes_from_reading_added_by_late_data_repair(spark, tmp_path):
    log = str(tmp_path / "log")
    target = str(tmp_path / "hourly")
    write_file(
        f"{log}/old.parquet", DEVICE_LOG, [log_row("rare", 0), log_row("busy", 7200)]
    )
    for _ in range(2):
        hourly.refresh_hourly(spark, log, target)
    late_file = write_file(
        tmp_path / "late.parquet",
        UPLINKS,
        [uplink_row(1, "rare", 9000, 60, (0.0, 5.0))],
    )
    late_data.repair_late_data(spark, late_file, log, target)
    write_file(f"{log}/new.parquet", DEVICE_LOG, [log_row("rare", 9999, 1, (0, 6))])
    latest_rows = (
        hourly.refresh_hourly(spark, log, target)
        .read()
        .filter("device_id = 'rare'")
        .orderBy("hour")
        .tail(1)
    )
    assert latest_rows[0].distance == pytest.approx(1000 * KM_PER_DEGREE)


def test_refresh_resumes_from_late_row_older_than_checkpoint(spark, tmp_path):
    log = str(tmp_path / "device log")
    target = str(tmp_path / "hourly")
    write_file(
        f"{log}/old.parquet", DEVICE_LOG, [log_row("rare", 0), log_row("busy", 7200)]
    )
    for _ in range(2):
        hourly.refresh_hourly(spark, log, target)
    write_file(
        f"{log}/new.parquet",
        DEVICE_LOG,
        [log_row("rare", 60, 1, (0, 5)), log_row("rare", 9999, 1, (0, 6))],
    )
    recomputed = "hour >= TIMESTAMP '2024-02-26 02:00:00Z'"
    full_df = roll_up_all_hours(device_readings(DEVICE_LOG.read(spark, log)))
    assert_same_rows(
        hourly.refresh_hourly(spark, log, target).figures().filter(recomputed),
        full_df.filter(recomputed),
    )


def test_catch_up_resumes_from_late_row_older_than_checkpoint(spark, tmp_path):
    log, run_log, target = (str(tmp_path / name) for name in ("log", "runs", "probes"))
    batches = [
        [probe_row("rare", 0), probe_row("busy", 3600)],
        [probe_row("busy", 7200)],
        [
            probe_row("rare", 60, position=(0, 5)),
            probe_row("rare", 7300, position=(0, 6)),
            probe_row("busy", 10_800),
        ],
    ]
    for batch_id, rows in enumerate(batches):
        write_file(f"{log}/{batch_id}.parquet", PROBE_LOG, rows)
        probes.catch_up_probes(spark, log, run_log, target)
    moving_intervals = (
        read_table(spark, target).filter("distance_travelled > 0").orderBy("width_s")
    )
    assert collect_rows(
        moving_intervals.select("time_interval_end", "distance_travelled")
    ) == [
        (timestamp_at(7800), pytest.approx(KM_PER_DEGREE)),
        (timestamp_at(10_800), pytest.approx(KM_PER_DEGREE)),
    ]


def test_repair_finds_adjacent_readings_across_long_gaps(spark, tmp_path):
    year_s = 365 * 86_400
    write_file(
        tmp_path / "log" / "old.parquet",
        DEVICE_LOG,
        [log_row("a", years * year_s) for years in (-2, -1, 1, 2)],
    )
    source = write_file(
        tmp_path / "late.parquet", UPLINKS, [uplink_row(1, "a", 0, 0, (0.0, 1.0))]
    )
    hours = late_data.repair_late_data(
        spark, source, str(tmp_path / "log"), str(tmp_path / "hourly")
    ).orderBy("hour")
    degree_m = pytest.approx(1000 * KM_PER_DEGREE)
    assert collect_rows(hours.select("hour", "distance")) == [
        (timestamp_at(0), degree_m),
        (timestamp_at(year_s), degree_m),
    ]


def test_probe_granularities_load_independently_without_duplicates(
    spark, awkward_dir, tmp_path
):
    for job in (
        probes.load_probe_ten_minutes,
        probes.load_probe_hours,
        probes.load_probe_ten_minutes,
    ):
        table = job(spark, PROBE_LOG.path_in(awkward_dir), str(tmp_path))
    assert_same_rows(
        table.read(), run_sql(awkward_dir, get_reference_sql(probes.probe_rollup_load))
    )
    assert read_table(spark, f"{tmp_path}/_rejected").count() == 5


def test_catch_up_retries_without_duplicates_and_is_noop_when_up_to_date(
    spark, awkward_dir, tmp_path
):
    run_log = str(tmp_path / "runs")
    target = str(tmp_path / "probes")
    job_args = (spark, PROBE_LOG.path_in(awkward_dir), run_log, target)
    ROLLUP_RUNS.append(ROLLUP_RUNS.load(spark, awkward_dir), run_log)
    with stopped_at(Table, "append"):
        probes.catch_up_probes(*job_args)
    new_run_count = probes.catch_up_probes(*job_args)

    assert_same_rows(
        read_table(spark, target),
        run_sql(awkward_dir, get_reference_sql(probes.probe_rollup_catchup)),
    )
    assert (
        ROLLUP_RUNS.read(spark, run_log).count()
        == ROLLUP_RUNS.load(spark, awkward_dir).count() + new_run_count
    )
    assert_unique_ids(ROLLUP_RUNS.read(spark, run_log), "run_id")
    files_before = list_files_recursive(tmp_path)
    assert probes.catch_up_probes(*job_args) == 0
    assert list_files_recursive(tmp_path) == files_before


def test_mid_flight_catch_up_matches_full_load(spark, awkward_dir, tmp_path):
    log, run_log, target = (str(tmp_path / name) for name in ("log", "runs", "probes"))
    for batch_filter in ("time <= 1708992100", "time > 1708992100"):
        PROBE_LOG.append(PROBE_LOG.load(spark, awkward_dir).filter(batch_filter), log)
        probes.catch_up_probes(spark, log, run_log, target)
    write_file(
        f"{log}/tomorrow.parquet", PROBE_LOG, [("next", 1_709_100_001, *[None] * 5)]
    )
    probes.catch_up_probes(spark, log, run_log, target)
    assert_same_rows(
        read_table(spark, target),
        run_sql(awkward_dir, get_reference_sql(probes.probe_rollup_load)),
    )


def test_append_creates_missing_log(spark, awkward_dir, tmp_path):
    raw_log.append_uplinks(spark, UPLINKS.path_in(awkward_dir), f"{tmp_path}/log")
    assert (
        DEVICE_LOG.read(spark, f"{tmp_path}/log").count()
        == UPLINKS.load(spark, awkward_dir).count()
    )


def test_validation_splits_log_without_data_loss(spark, awkward_dir, tmp_path):
    source = DEVICE_LOG.path_in(awkward_dir)
    with pytest.raises(raw_log.InvalidRowsError) as exc_info:
        raw_log.validate_log(spark, source, f"{tmp_path}/split", strict=True)
    assert list_files_recursive(tmp_path) == []

    quarantine = raw_log.validate_log(spark, source, f"{tmp_path}/split")
    clean_dir = f"{tmp_path}/split/verdict=clean"
    assert_same_rows(
        DEVICE_LOG.read(spark, clean_dir).union(quarantine.drop("reason")),
        DEVICE_LOG.read(spark, source),
    )
    assert raw_log.count_rows_by_reason(quarantine) == exc_info.value.counts
    assert len(exc_info.value.counts) == 6
    assert (
        raw_log.validate_log(
            spark, clean_dir, f"{tmp_path}/again", strict=True
        ).collect()
        == []
    )


def test_archive_is_complete_sorted_and_matches_manifest(spark, data_dir, tmp_path):
    for _ in range(2):
        manifest = raw_log.archive_log(
            spark, DEVICE_LOG.path_in(data_dir), str(tmp_path)
        )
    archive = read_table(spark, str(tmp_path))
    assert_same_rows(archive, DEVICE_LOG.load(spark, data_dir))
    assert (
        spark.read.parquet(str(tmp_path)).count()
        == pq.read_table(tmp_path).num_rows
        == archive.count()
    )

    expected = """SELECT ts::DATE AS day, count(*) AS readings, count(DISTINCT device_id) AS devices,
                         min(ts) AS first_time, max(ts) AS last_time, sum(temperature)::BIGINT AS temperature_sum,
                         sum(strlen(location))::BIGINT AS location_bytes
                  FROM readings GROUP BY ALL"""
    assert_same_rows(
        manifest.drop("files"), run_sql(data_dir, with_shared_ctes(expected))
    )
    for day, file_count in collect_rows(manifest.select("day", "files")):
        files = [file for file in archive.inputFiles() if f"/day={day}/" in file]
        assert len(files) == file_count
        for file in files:
            sort_keys = [
                (row["device_id"], row["time"])
                for row in pq.read_table(file).to_pylist()
            ]
            assert sort_keys == sorted(sort_keys)
