"""Tests that compare sketch-based estimates with exact results."""

import pytest
from pyspark.sql import functions as F

from tests.support import as_pandas, select
from thermotrail.functions.location import encode_location
from thermotrail.plans import sketches


def test_quartile_rank_error_is_within_one_percent(spark, data_dir):
    readings = select(data_dir, "SELECT *, ts::DATE AS day FROM flight_readings")
    values = readings.melt(
        "day", ["temperature", "air_pressure", "height", "wind_speed"], "measure"
    ).dropna()
    groups = dict(iter(values.groupby(["day", "measure"])["value"]))
    estimates = sketches.approx_measure_quartiles(spark, data_dir).collect()
    assert sorted((row.day, row.measure) for row in estimates) == sorted(groups)
    for row in estimates:
        group = groups[row.day, row.measure]
        assert (row.value_count, row.min, row.max) == (
            len(group),
            group.min(),
            group.max(),
        )
        for quantile, estimate in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            assert (group < estimate).sum() <= (quantile + 0.01) * len(group) + 1
            assert (group <= estimate).sum() >= (quantile - 0.01) * len(group) - 1


def test_active_device_counts_are_exact_at_low_cardinality(spark, data_dir):
    readings = select(
        data_dir, "SELECT device_id, epoch_s // 3600 * 3600 AS hour FROM readings"
    )
    estimates = as_pandas(sketches.approx_active_devices(spark, data_dir))
    assert sorted(estimates["hour"]) == sorted(set(readings["hour"]))
    for row in estimates.itertuples():
        ids_1h, ids_24h = (
            readings["device_id"][
                readings["hour"].between(row.hour - lookback_h * 3600, row.hour)
            ]
            for lookback_h in (0, 23)
        )
        assert row.readings == len(ids_1h)
        assert (row.active_devices, row.active_24h) == (
            ids_1h.nunique(),
            ids_24h.nunique(),
        )


def test_active_device_counts_are_within_tolerance_at_high_cardinality(spark):
    readings = spark.range(300_000).selectExpr(
        "string(id % 200000) AS device_id", "id div 150000 * 3600 AS epoch_s"
    )
    first_hour, second_hour = (
        sketches.estimate_active_devices(readings)
        .orderBy("hour")
        .drop("hour")
        .collect()
    )
    assert [*first_hour, *second_hour] == pytest.approx(
        [150_000] * 5 + [200_000], rel=0.03
    )


def assert_finds_heavy_hitters(estimates, exact_counts):
    total = sum(exact_counts.values())
    heavy_hitters = {(row.cell_y, row.cell_x): row for row in estimates.collect()}
    assert {
        cell for cell, count in exact_counts.items() if count >= 0.005 * total
    } <= set(heavy_hitters)
    for cell, row in heavy_hitters.items():
        assert exact_counts[cell] >= 0.004 * total
        assert (row.estimated_readings, row.total) == (
            pytest.approx(exact_counts[cell], abs=0.001 * total),
            total,
        )


def test_busy_cells_finds_heavy_hitters(spark, data_dir):
    cells = select(
        data_dir,
        "SELECT floor(latitude * 1024) AS y, floor(longitude * 1024) AS x FROM readings",
    )
    assert_finds_heavy_hitters(
        sketches.approx_busy_cells(spark, data_dir), cells.value_counts().to_dict()
    )


def test_busy_cells_finds_heavy_hitters_when_cardinality_exceeds_sketch_capacity(spark):
    cells = spark.range(200_000).selectExpr(
        "CASE WHEN id % 200 = 0 THEN 0 WHEN id % 260 = 1 THEN 1 ELSE id END AS n"
    )
    cells = cells.selectExpr("n div 500 - 100 AS y", "n % 500 - 250 AS x")
    readings = cells.select(
        encode_location((F.col("y") + 0.5) / 1024, (F.col("x") + 0.5) / 1024).alias(
            "location"
        )
    )
    assert_finds_heavy_hitters(
        sketches.estimate_busy_cells(readings),
        as_pandas(cells).value_counts().to_dict(),
    )
