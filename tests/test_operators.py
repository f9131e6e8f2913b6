"""Tests that compare operators with brute-force results, using low thresholds to exercise large-input code paths."""

import random
from itertools import combinations, pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    frame,
    log_row,
    metres_between,
    collect_rows,
    run_sql,
)
from thermotrail.catalog import all_queries, get_reference_sql
from thermotrail.operators.components import with_components
from thermotrail.operators.kernels import map_ordered_groups
from thermotrail.operators.lookup import salted_join
from thermotrail.operators.nearest import nearest_devices
from thermotrail.operators.periods import covering_periods
from thermotrail.operators.pieces import PIECE_KEY, PIECE_ROWS_SETTING, split_evenly
from thermotrail.operators.proximity import Neighbourhoods
from thermotrail.operators.quantiles import exact_quantiles
from thermotrail.operators.ranking import fill_ids, with_global_index
from thermotrail.operators.readings import device_readings
from thermotrail.operators.trajectory import READING_ORDER
from thermotrail.session import overridden
from thermotrail.sources.tables import DEVICE_LOG

NO_COALESCE_CONF = {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
SITE = {"device_id": "string", "latitude": "double", "longitude": "double"}


@pytest.mark.parametrize(
    "piece_rows", ["1", "6"], ids=["into ranges", "into slices of time"]
)
@pytest.mark.parametrize(
    "name",
    [
        "hourly_rollup",
        "leg_distances",
        "reporting_sessions",
        "arrival_lag",
        "stream_legs",
    ],
)
def test_splitting_skewed_buckets_preserves_results(
    spark, awkward_dir, name, piece_rows
):
    query = all_queries()[name]
    with overridden(
        spark, {PIECE_ROWS_SETTING: piece_rows, "spark.sql.shuffle.partitions": "13"}
    ):
        assert_same_rows(
            query(spark, awkward_dir), run_sql(awkward_dir, get_reference_sql(query))
        )


@pytest.mark.parametrize(
    ("seconds", "step_degrees", "needs_ranges"),
    [(1, 0, True), (1, 1e-3, True), (200, 1e-3, False)],
    ids=["identical rows", "stuck clock", "many rows a second"],
)
def test_skewed_bucket_is_split_into_small_chunks(
    spark, capsys, seconds, step_degrees, needs_ranges
):
    rows = [
        log_row("hot", i % seconds, position=(i * step_degrees, 0)) for i in range(2000)
    ]
    readings = device_readings(frame(spark, DEVICE_LOG.columns, rows).repartition(20))
    with overridden(spark, {PIECE_ROWS_SETTING: "100"}):
        chunks = split_evenly(readings, 3600, READING_ORDER, read_once=True)
    chunk_sizes = [row["count"] for row in chunks.groupBy(*PIECE_KEY).count().collect()]
    assert sum(chunk_sizes) == 2000
    assert max(chunk_sizes) <= 300
    chunks.explain()
    assert ("rangepartitioning" in capsys.readouterr().out) == needs_ranges


def largest_task_share(df):
    partition_sizes = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_salted_join_spreads_hot_key_across_partitions(spark):
    members = spark.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, id, -1) AS component"
    )
    conf = {
        **NO_COALESCE_CONF,
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.shuffle.partitions": "16",
    }
    with overridden(spark, conf):
        joined = salted_join(
            members,
            members.groupBy("component").agg(F.count("*").alias("size")),
            "component",
            "id",
        )
        assert largest_task_share(joined.where("size > 0")) < 0.15
        assert sorted(joined.groupBy("size").count().collect()) == [
            (1, 10_000),
            (20_000, 20_000),
        ]


def test_covering_periods_merges_contiguous_intervals_and_smallest_gaps(spark):
    intervals = frame(
        spark,
        {"a": "bigint", "b": "bigint"},
        [(0, 50), (10, 20), (50, 60), (70, 80), (200, 210)],
    )
    assert covering_periods(intervals, F.col("a"), F.col("b")) == [
        (0, 60),
        (70, 80),
        (200, 210),
    ]
    assert covering_periods(intervals, F.col("a"), F.col("b"), at_most=2) == [
        (0, 80),
        (200, 210),
    ]


def test_exact_quantiles(spark):
    random_values = np.random.default_rng(2).normal(0, 9, 999).tolist()
    groups = {
        "one": [4.0],
        "two": [-1.0, 50.0],
        "ties": [3.0] * 9 + [7.5],
        "many": random_values,
    }
    df = frame(
        spark,
        {"key": "string", "x": "double"},
        [(key, x) for key, values in groups.items() for x in values],
    )
    quantiles = {"least": 0, "median": 0.5, "high": 0.95, "most": 1}
    actual = {
        key: stats
        for key, *stats in exact_quantiles(
            df, ["key"], "x", quantiles, bin_width=2
        ).collect()
    }
    for key, values in groups.items():
        assert actual.pop(key) == pytest.approx(
            [len(values), *np.quantile(values, [*quantiles.values()])]
        )
    assert not actual


def test_new_ids_are_unique_and_independent_of_partitioning(spark):
    source = spark.range(20_000).selectExpr(
        "id AS key", "if(id % 7 = 0, id, NULL) AS id"
    )
    ids, rerun_ids = (
        dict(collect_rows(fill_ids(df, "id", ["key"], 50_000)))
        for df in (source, source.repartition(3))
    )
    assert ids == rerun_ids
    assert len(set(ids.values())) == 20_000
    assert all(
        row_id == key if key % 7 == 0 else row_id > 50_000
        for key, row_id in ids.items()
    )


def test_kernels_receive_complete_sorted_groups_across_arrow_batches(spark):
    def collect_group_times(pdf, group_starts):
        groups = np.split(pdf["epoch_s"].to_numpy(), group_starts[1:])
        return pd.DataFrame(
            {"key": pdf["key"].to_numpy()[group_starts], "seconds": groups}
        )

    df = spark.range(200).selectExpr("int(sqrt(id)) AS key", "-id AS epoch_s")
    with overridden(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        groups = map_ordered_groups(
            df, ["key"], collect_group_times, "key int, seconds array<bigint>"
        ).collect()
    assert sorted(groups) == [
        (key, sorted(-i for i in range(200) if int(i**0.5) == key)) for key in range(15)
    ]


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for left, right in edges:
        if components[left] is not components[right]:
            merged = components[left] | components[right]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def test_connected_components_of_long_chains_and_hubs(spark):
    nodes = list(range(1500))
    random.Random(3).shuffle(nodes)
    chain = nodes[:900]
    hub = nodes[900]
    spokes = nodes[901:1400]
    edges = [
        *pairwise(chain),
        *((hub, spoke) for spoke in spokes),
        (hub, hub),
        (chain[1], chain[0]),
    ]
    with overridden(spark, NO_COALESCE_CONF):
        labelled = with_components(
            spark.range(1500), "id", frame(spark, {"a": "bigint", "b": "bigint"}, edges)
        )
        assert dict(labelled.collect()) == reference_connected_components(nodes, edges)


def random_sites(rng, prefix, count, centre, max_lat_offset, max_lon_offset):
    return [
        (
            f"{prefix}{i:03}",
            min(90.0, centre[0] + rng.uniform(-max_lat_offset, max_lat_offset)),
            (centre[1] + rng.uniform(-max_lon_offset, max_lon_offset) + 180) % 360
            - 180,
        )
        for i in range(count)
    ]


def test_neighbourhoods_find_all_close_pairs_and_sparse_spanning_links(spark):
    rng = random.Random(4)
    sites = [
        *random_sites(rng, "depot", 150, (48, 11), 3e-4, 3e-4),
        *random_sites(rng, "dateline", 120, (0, 180), 2e-3, 2e-3),
        *random_sites(rng, "pole", 40, (89.999, 0), 1e-3, 180),
    ]
    expected_pairs = {
        (a[0], b[0])
        for a, b in combinations(sorted(sites), 2)
        if metres_between(a[1:], b[1:]) <= 50
    }
    df = frame(
        spark,
        {**SITE, "bucket_s": "bigint"},
        [*((*site, 0) for site in sites), ("later", 48.0, 11.0, 60)],
    )
    neighbourhoods = Neighbourhoods(df, 50, tile_devices=5)

    assert sorted(
        neighbourhoods.close_pairs().select("device_a", "device_b").collect()
    ) == sorted(expected_pairs)
    edges = neighbourhoods.spanning_links().collect()
    ids = [site[0] for site in sites]
    assert reference_connected_components(ids, edges) == reference_connected_components(
        ids, expected_pairs
    )
    assert len(edges) < len(expected_pairs) / 10


@pytest.mark.parametrize("fleet_size", [2, 400])
def test_nearest_devices(spark, fleet_size):
    rng = random.Random(5)
    devices = [
        *random_sites(rng, "far", 40, (0, 0), 90, 180),
        *random_sites(rng, "town", 340, (10, 179.99), 0.05, 0.05),
        *random_sites(rng, "stacked", 20, (-40, 5), 0, 0),
    ][:fleet_size]
    query_points = [
        *random_sites(rng, "any", 25, (0, 0), 90, 180),
        *random_sites(rng, "local", 15, (10, -179.99), 0.1, 0.1),
        ("on the stack", -40.0, 5.0),
    ]
    expected = [
        (query_id, rank, device_id)
        for query_id, *position in query_points
        for rank, (_, device_id) in enumerate(
            sorted((metres_between(position, d[1:]), d[0]) for d in devices)[:3], 1
        )
    ]
    query_df = frame(spark, SITE, query_points).withColumnRenamed("device_id", "seeker")
    actual = nearest_devices(
        query_df, "seeker", frame(spark, SITE, devices), 3, cell_devices=8
    )
    assert sorted(actual.drop("distance_km").collect()) == sorted(expected)


@pytest.mark.parametrize("count", [0, 2, 5000])
def test_global_index_follows_sort_order_across_partitions(spark, count):
    with overridden(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        indexed = with_global_index(spark.range(count).repartition(3), [F.desc("id")])
    assert sorted(map(tuple, indexed.collect())) == [
        (n, count - 1 - n) for n in range(count)
    ]
    assert len(indexed.inputFiles()) > 1 or count < 5000
