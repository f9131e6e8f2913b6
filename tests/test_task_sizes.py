"""Tests that large logs are sorted and aggregated with more tasks than the session default, with identical results."""

import re
from unittest import mock

import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from tests.support import (
    BASE_EPOCH_S,
    as_arrow,
    assert_same_rows,
    log_row,
    run_sql,
    write_file,
    write_tables,
)
from thermotrail.catalog import all_queries, get_reference_sql
from thermotrail.operators.pieces import PIECE_ROWS_SETTING
from thermotrail.operators.readings import device_readings
from thermotrail.plans.temperature import trailing_statistics
from thermotrail.session import TASK_BYTES_SETTING, overridden, task_bytes
from thermotrail.sources.tables import DEVICE_LOG
from thermotrail.sources.versioned import read_table
from thermotrail.streaming.devices import (
    keep_hours_current,
    keep_sliding_windows,
    land_readings,
)

QUERIES = all_queries()
TASKS = 20


@pytest.fixture
def large_dir(spark, tmp_path):
    """Yield a data directory with a 6,006-row log, with the task size set so that it needs ``TASKS`` tasks."""
    rows = [
        log_row(f"d{i % 5}", i * 2, i // 3000, (i / 1e4, i / 7e3)) for i in range(5900)
    ]
    rows += [log_row("stuck clock", 7, i % 3, (i / 100, 0)) for i in range(100)]
    rows += [
        *rows[:2],
        log_row("single", 0),
        log_row(None, 0),
        log_row("d0", 5, None, None),
        ("d1", 1, "{", "soon"),
    ]
    data_dir = write_tables(tmp_path)
    log_path = tmp_path / "devices.parquet"
    pq.write_table(as_arrow(DEVICE_LOG.columns, rows), log_path, row_group_size=200)
    with overridden(
        spark, {TASK_BYTES_SETTING: str(log_path.stat().st_size // TASKS + 1)}
    ):
        yield data_dir


@pytest.fixture
def checked_plan(spark, large_dir, capsys):
    """Return a function that checks a query against its reference SQL and returns its physical plan."""

    def check(name):
        result = QUERIES[name](spark, large_dir)
        result.explain()
        assert_same_rows(result, run_sql(large_dir, get_reference_sql(QUERIES[name])))
        return re.sub(r"#\d+L?", "", capsys.readouterr().out)

    return check


@pytest.mark.parametrize(
    ("piece_rows", "keys"), [("50", ", piece"), ("200", ", piece"), ("1000", "")]
)
def test_leg_window_parallelism_scales_with_log_size(
    spark, checked_plan, piece_rows, keys
):
    with overridden(spark, {PIECE_ROWS_SETTING: piece_rows}):
        plan = checked_plan("leg_distances")
    assert (
        int(re.search(rf"\(device_id, bucket_s{keys}, (\d+)\), REPARTITION", plan)[1])
        > 4
    )


@pytest.mark.parametrize("crowded", [False, True])
def test_chart_downsample_repartitions_before_aggregating(spark, checked_plan, crowded):
    with overridden(spark, {PIECE_ROWS_SETTING: "50" if crowded else "0"}):
        plan = checked_plan("chart_downsample")
    pre_shuffle_plan = plan.partition(
        f"(device_id, epoch_s, {'split, ' * crowded}{TASKS})"
    )[2].partition("FileScan")[0]
    assert pre_shuffle_plan and "Aggregate" not in pre_shuffle_plan
    assert f"(device_id, hour_s, {TASKS})" in plan


@pytest.mark.parametrize("name", ["stuck_sensors", "time_weighted_temperature"])
def test_block_window_parallelism_scales_with_log_size(checked_plan, name):
    assert f"(device_id, block_s, {TASKS})" in checked_plan(name)


@pytest.fixture
def open_file_limits(spark):
    """Record each Parquet write's open-file limit, at which tasks fall back to sorting; 0 means always sort."""
    limits = []
    original_write = DataFrameWriter.parquet

    def spy_write(*args):
        limits.append(int(spark.conf.get("spark.sql.maxConcurrentOutputFileWriters")))
        original_write(*args)

    with mock.patch.object(DataFrameWriter, "parquet", spy_write):
        yield limits


def test_quarantine_uses_concurrent_writers_to_avoid_sort(
    checked_plan, open_file_limits
):
    checked_plan("quarantine_readings")
    assert open_file_limits == [3]


def test_archive_parallelism_scales_with_daily_volume(spark, large_dir):
    (day,) = QUERIES["sorted_archive"](spark, large_dir).collect()
    assert (day.readings, day.devices, day.files) == (6004, 7, TASKS)


def test_large_input_file_is_ingested_in_small_splits(spark, large_dir, tmp_path):
    (tmp_path / "inbox").mkdir()
    (tmp_path / "inbox/log.parquet").write_bytes(
        (tmp_path / "devices.parquet").read_bytes()
    )
    land_readings(spark, f"{large_dir}/inbox", f"{large_dir}/target")
    row_counts = [
        pq.read_metadata(file).num_rows
        for file in tmp_path.glob("target/readings/day=*/*.parquet")
    ]
    assert sum(row_counts) == 6004
    assert max(row_counts) < 2000


@pytest.mark.parametrize("name", ["stream_ingest", "stream_sliding_temperature"])
def test_splitting_log_into_batches_uses_concurrent_writers_to_avoid_sort(
    checked_plan, open_file_limits, name
):
    checked_plan(name)
    assert open_file_limits[0] == 4


@pytest.fixture
def writes(capsys):
    """Record each Parquet write's plan and the advisory size AQE uses to coalesce its shuffle partitions."""
    recorded = []
    original_write = DataFrameWriter.parquet

    def spy_write(writer, path):
        writer._df.explain()
        plan = re.sub(r"#\d+L?", "", capsys.readouterr().out)
        recorded.append(
            (
                plan,
                writer._df.sparkSession.conf.get(
                    "spark.sql.adaptive.advisoryPartitionSizeInBytes"
                ),
            )
        )
        original_write(writer, path)

    with mock.patch.object(DataFrameWriter, "parquet", spy_write):
        yield recorded


def shuffle_partition_count(plan, keys):
    return int(re.search(rf"hashpartitioning\({keys}, (\d+)\)", plan)[1])


def test_sliding_window_parallelism_scales_with_batch_and_table_size(
    spark, large_dir, tmp_path, writes
):
    original_conf = spark.conf.getAll
    input_dir = tmp_path / "inbox"
    target = f"{large_dir}/target"
    input_dir.mkdir()
    (input_dir / "log.parquet").write_bytes((tmp_path / "devices.parquet").read_bytes())
    keep_sliding_windows(spark, str(input_dir), target)
    write_file(
        input_dir / "late.parquet",
        DEVICE_LOG,
        [log_row("d0", hour * 3600, 99) for hour in range(4)],
    )
    late_bytes = (input_dir / "late.parquet").stat().st_size
    stored_bytes = sum(
        file.stat().st_size for file in tmp_path.glob("target/slot=*/*/*.parquet")
    )
    with overridden(spark, {TASK_BYTES_SETTING: str(late_bytes)}):
        keep_sliding_windows(spark, str(input_dir), target)

    (backlog_plan, advisory_bytes), (late_plan, _) = writes
    assert (
        shuffle_partition_count(backlog_plan, "device_id, _groupingexpression") == TASKS
    )
    assert shuffle_partition_count(backlog_plan, "device_id, window_end") >= TASKS
    assert advisory_bytes == str(task_bytes(spark))
    assert (
        shuffle_partition_count(late_plan, "device_id, window_end")
        > stored_bytes / late_bytes
        > 4
    )
    assert spark.conf.getAll == original_conf

    pq.write_table(pq.read_table(input_dir), tmp_path / "devices.parquet")
    expected = run_sql(
        large_dir, get_reference_sql(QUERIES["stream_sliding_temperature"])
    )
    assert_same_rows(read_table(spark, target).drop("sum_temperature"), expected)


def scanned_hours(plan):
    bounds = re.findall(
        r"GreaterThanOrEqual\(epoch_s,(\d+)\), ?LessThanOrEqual\(epoch_s,(\d+)\)", plan
    )
    return {
        (epoch_s - BASE_EPOCH_S) // 3600
        for lower, upper in bounds
        for epoch_s in range(int(lower), int(upper), 3600)
    }


def shuffle_keys(plan):
    return re.findall(r"Exchange hashpartitioning\((.*), \d+\)", plan)


def test_rolling_windows_shuffle_once_before_replicating_rows(checked_plan):
    plan = checked_plan("rolling_temperature")
    assert shuffle_keys(plan) == ["device_id, block_s"]
    assert shuffle_partition_count(plan, "device_id, block_s") == 4 * TASKS
    assert plan.index("stack(") < plan.index("Exchange")
    assert (plan.count("FileScan"), plan.count("Sort "), plan.count("Window ")) == (
        1,
        2,
        2,
    )


@pytest.fixture(params=["no device", "one device", "every device"])
def flooding(request, spark, tmp_path, monkeypatch):
    """Write a log with duplicates and gaps to ``tmp_path`` and yield which devices are treated as skewed."""
    offsets = (
        0,
        1,
        299,
        300,
        3299,
        3300,
        3301,
        3599,
        3600,
        3601,
        3899,
        3900,
        7199,
        7200,
        86_399,
        86_400,
    )
    rows = [
        log_row(device, offset_s, offset_s % 11 or None)
        for device in ("a", "A", "a ", "", "stuck")
        for offset_s in offsets
    ]
    # Synthetic edge cases: a stuck clock and malformed rows.
    rows += [
        log_row("stuck", 3599, i % 7 or None, (i % 40, 0) if i % 3 else None)
        for i in range(300)
    ]
    locations = (None, "", "{", "z", "é")
    temperatures = (None, -(2**31), 2**31 - 1, 2**31 - 1)
    rows += [
        ("a", temperature, location, str(BASE_EPOCH_S + 3599))
        for location in locations
        for temperature in temperatures
    ]
    rows += [("a", None, None, "0000000007")] * 2 + [
        ("a", 1, None, "0000000008"),
        ("a", None, "z", "0000000008"),
    ]
    rows += [log_row(None, 0), ("a", 1, "{", "soon"), ("a", 1, "{", None), *rows[:3]]
    write_tables(tmp_path, devices=rows)
    if request.param == "every device":
        monkeypatch.setattr("thermotrail.operators.pieces._MAX_BUSY_DEVICES", 0)
    with overridden(
        spark, {PIECE_ROWS_SETTING: "0" if request.param == "no device" else "500"}
    ):
        yield request.param


def test_rolling_windows_preaggregate_only_skewed_devices(
    spark, tmp_path, capsys, flooding
):
    result = QUERIES["rolling_temperature"](spark, tmp_path)
    result.explain()
    plan = re.sub(r"#\d+L?", "", capsys.readouterr().out)
    assert_same_rows(
        result, run_sql(tmp_path, get_reference_sql(QUERIES["rolling_temperature"]))
    )
    assert ("device_id, epoch_s" in shuffle_keys(plan)) == (flooding != "no device")
    assert ("device_id = stuck" in plan or "device_id,stuck" in plan) == (
        flooding == "one device"
    )


@pytest.mark.parametrize("flooding", ["one device"], indirect=True)
@pytest.mark.parametrize("span_s", [1, 301, 5000])
def test_rolling_window_duration_need_not_divide_an_hour(
    spark, tmp_path, flooding, span_s
):
    statement = get_reference_sql(QUERIES["rolling_temperature"]).replace(
        "299 PRECEDING", f"{span_s - 1} PRECEDING"
    )
    result = trailing_statistics(
        device_readings(DEVICE_LOG.load(spark, tmp_path)), span_s
    )
    assert_same_rows(result, run_sql(tmp_path, statement))


def test_deduplication_uses_one_shuffle_scaled_to_log_size(checked_plan, writes):
    checked_plan("dedupe_readings")
    ((plan, _),) = writes
    assert shuffle_keys(plan) == ["device_id, bucket_s"]
    assert shuffle_partition_count(plan, "device_id, bucket_s") == TASKS
    assert (plan.count("FileScan"), plan.count("Sort "), plan.count("Window ")) == (
        1,
        1,
        1,
    )


def test_two_stage_deduplication_applies_only_to_skewed_devices(
    spark, tmp_path, writes, flooding
):
    result = QUERIES["dedupe_readings"](spark, tmp_path)
    assert_same_rows(
        result, run_sql(tmp_path, get_reference_sql(QUERIES["dedupe_readings"]))
    )
    ((plan, _),) = writes
    assert ("epoch_s, device_id, temperature, location" in shuffle_keys(plan)) == (
        flooding != "no device"
    )
    assert ("device_id, bucket_s" in shuffle_keys(plan)) == (flooding != "every device")
    assert ("device_id = stuck" in plan or "device_id,stuck" in plan) == (
        flooding == "one device"
    )
