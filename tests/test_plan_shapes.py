"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest

from tests.support import BASE_EPOCH_S, frame, uplink_row
from thermotrail.catalog import all_queries
from thermotrail.jobs.late_data import unlogged_rows
from thermotrail.operators.readings import device_readings, filter_to_period
from thermotrail.operators.trajectory import last_readings, periods_with_context
from thermotrail.session import overridden
from thermotrail.sources.tables import DEVICE_LOG, UPLINKS
from thermotrail.streaming.messages import with_route

QUERIES = all_queries()
ANALYSES = [name for name, query in QUERIES.items() if ".plans." in query.__module__]
PYTHON_UDF_QUERIES = {"geodesic_distance", "simplify_tracks", "speed_gated_distance"}


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df):
        with overridden(spark, {"spark.sql.maxMetadataStringLength": "1000"}):
            df.explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", ANALYSES)
def test_plan_has_no_cross_joins_or_unexpected_python_udfs(
    spark, awkward_dir, plan_of, name
):
    plan = plan_of(QUERIES[name](spark, awkward_dir))
    assert not re.search("CartesianProduct|NestedLoopJoin|BatchEvalPython", plan)
    assert bool(re.search("ArrowEvalPython|MapInPandas", plan)) == (
        name in PYTHON_UDF_QUERIES
    )


def test_hourly_rollup_scans_parses_and_shuffles_log_once(spark, awkward_dir, plan_of):
    plan = plan_of(QUERIES["hourly_rollup"](spark, awkward_dir))
    shuffle_keys = [
        re.findall(r"(\w+)#", keys)
        for keys in re.findall(r"Exchange \w+\((.*?)\)", plan)
    ]
    assert shuffle_keys == [
        ["device_id", "from_s"],
        ["device_id"],
        ["device_id", "bucket_s"],
    ]
    assert (plan.count("FileScan"), plan.count("from_json")) == (1, 1)


@pytest.mark.parametrize(
    "name",
    [
        "leg_distances",
        "device_roster",
        "gps_spikes",
        "probe_outages",
        "geodesic_distance",
    ],
)
def test_cross_chunk_lookups_scan_log_once(spark, awkward_dir, plan_of, name):
    with overridden(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert plan_of(QUERIES[name](spark, awkward_dir)).count("FileScan") == 1


def test_flight_summary_scans_log_once(spark, awkward_dir, plan_of):
    assert plan_of(QUERIES["flight_summary"](spark, awkward_dir)).count("FileScan") == 1


def test_recent_temperature_pushes_down_five_minute_filter(spark, sample_dir, plan_of):
    plan = plan_of(QUERIES["recent_temperature"](spark, sample_dir))
    first_s, last_s = re.search(
        r"GreaterThanOrEqual\(time,(\d+)\).*LessThanOrEqual\(time,(\d+)\)", plan
    ).groups()
    assert int(last_s) - int(first_s) == 299


def test_coordinate_filter_does_not_reparse_json(spark, awkward_dir, plan_of):
    assert plan_of(QUERIES["cell_flows"](spark, awkward_dir)).count("from_json") == 1


def test_temperature_queries_prune_location_column(spark, awkward_dir, plan_of):
    assert (
        "location"
        not in re.search(
            "ReadSchema: .*", plan_of(QUERIES["resample_hourly"](spark, awkward_dir))
        )[0]
    )


def test_leg_distances_use_single_window_over_readings(spark, awkward_dir, plan_of):
    assert (
        len(
            re.findall(
                r"Window .*location#\d+ ASC",
                plan_of(QUERIES["leg_distances"](spark, awkward_dir)),
            )
        )
        == 1
    )


@pytest.mark.parametrize("check", [with_route, unlogged_rows])
def test_disjoint_uplink_hours_are_pushed_down_to_log_scan(
    spark, awkward_dir, plan_of, check
):
    uplinks = frame(
        spark,
        UPLINKS.columns,
        [uplink_row(1, "a", 86_400, 10), uplink_row(2, "a", 86_400, 86_400)],
    )
    plan = plan_of(check(uplinks, DEVICE_LOG.load(spark, awkward_dir)))
    for start_s in (BASE_EPOCH_S, BASE_EPOCH_S + 86_400):
        assert (
            f"And(GreaterThanOrEqual(time,{start_s}),LessThanOrEqual(time,{start_s + 3599}))"
            in plan
        )


def test_pending_rollup_periods_are_pushed_down(spark, awkward_dir, plan_of):
    readings = device_readings(DEVICE_LOG.load(spark, awkward_dir))
    periods = [
        (BASE_EPOCH_S, BASE_EPOCH_S + 600),
        (BASE_EPOCH_S + 7200, BASE_EPOCH_S + 7800),
    ]
    plan = plan_of(
        periods_with_context(readings, periods, last_readings(readings.limit(0)))
    )
    assert all(
        f"GreaterThanOrEqual(time,{start}),LessThanOrEqual(time,{end - 1})" in plan
        for start, end in periods
    )


def test_period_filter_is_pushed_down(spark, awkward_dir, plan_of):
    plan = plan_of(
        filter_to_period(
            device_readings(DEVICE_LOG.load(spark, awkward_dir)),
            BASE_EPOCH_S,
            BASE_EPOCH_S + 60,
        )
    )
    assert f"GreaterThanOrEqual(time,{BASE_EPOCH_S})" in plan
    assert f"LessThanOrEqual(time,{BASE_EPOCH_S + 59})" in plan
