"""Geospatial fleet queries: hourly positions, heat maps, cell-to-cell flows and hotspots."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from thermotrail.catalog import query
from thermotrail.functions.clock import HOUR, ceil_to
from thermotrail.functions.sphere import map_cell
from thermotrail.functions.totals import (
    count_agg,
    largest,
    merge_partials,
    aggregate_rows,
    sum_agg,
)
from thermotrail.operators.blocks import with_recent_previous
from thermotrail.operators.components import with_components
from thermotrail.operators.lookup import salted_join
from thermotrail.operators.readings import (
    device_readings,
    last_fix,
    filter_with_coordinates,
    position_fixes,
)
from thermotrail.sources.scratch import materialize
from thermotrail.sources.tables import DEVICE_LOG


def positions_on_the_hour(readings: DataFrame, max_age_s: int = 6 * HOUR) -> DataFrame:
    """Return each device's latest fix as of every hour boundary, if it is at most ``max_age_s`` old.

    No snapshots are generated past the latest fix in the fleet.
    """
    by_hour = filter_with_coordinates(readings).groupBy(
        "device_id", ceil_to("epoch_s", HOUR).alias("known_from_s")
    )
    last_fixes = materialize(
        by_hour.agg(last_fix().alias("fix")).select(
            "device_id", "known_from_s", "fix.*"
        ),
        "fixes",
    )
    superseded_s = F.lead("known_from_s").over(
        Window.partitionBy("device_id").orderBy("known_from_s")
    )
    max_epoch_s = F.lit(last_fixes.agg(F.max("epoch_s")).first()[0])
    intervals = last_fixes.withColumn(
        "until_s", F.least(superseded_s - 1, F.col("epoch_s") + max_age_s, max_epoch_s)
    )
    snapshots = intervals.filter("known_from_s <= until_s").withColumn(
        "as_of_s", F.expr(f"explode(sequence(known_from_s, until_s, {HOUR}L))")
    )
    return snapshots.selectExpr(
        "timestamp_seconds(as_of_s) AS as_of",
        "device_id",
        "timestamp_seconds(epoch_s) AS fix_time",
        "latitude",
        "longitude",
        "as_of_s - epoch_s AS age_s",
    )


@query
def hourly_position_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each device's last known position at every hour boundary, for map playback."""
    return positions_on_the_hour(device_readings(DEVICE_LOG.load(spark, data_dir)))


def heat_map(
    readings: DataFrame, cells_per_degree: Sequence[int] = (1, 8, 64)
) -> DataFrame:
    """Aggregate reading counts, device counts and temperatures per map cell at several zoom levels.

    Readings are aggregated once at the finest level and then rolled up, so every level must divide the finest.
    """
    finest = max(cells_per_degree)
    if any(finest % level for level in cells_per_degree):
        raise ValueError(f"every level must divide the finest, {finest}")
    aggs = {
        "readings": count_agg("epoch_s"),
        "temperatures": count_agg("temperature"),
        "sum_temperature": sum_agg("temperature"),
        "max_temperature": largest("temperature"),
    }
    grouped = (
        filter_with_coordinates(readings)
        .withColumns(map_cell(finest))
        .groupBy("cell_y", "cell_x", "device_id")
    )
    partials_by_level = (
        grouped.agg(*aggregate_rows(aggs))
        .withColumn("cells_per_degree", F.explode(F.lit(list(cells_per_degree))))
        .withColumns(
            {
                c: F.expr(f"int(floor({c} / ({finest} div cells_per_degree)))")
                for c in ("cell_y", "cell_x")
            }
        )
    )
    keys = ["cells_per_degree", "cell_y", "cell_x"]
    cells = partials_by_level.groupBy(*keys).agg(
        F.count_distinct("device_id").alias("devices"), *merge_partials(aggs)
    )
    return cells.selectExpr(
        *keys,
        "readings",
        "devices",
        "try_divide(sum_temperature, temperatures) AS avg_temperature",
        "max_temperature",
    )


@query
def temperature_map_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate activity and temperature per map cell at three zoom levels."""
    return heat_map(device_readings(DEVICE_LOG.load(spark, data_dir)))


def count_flows(
    fixes: DataFrame, cells_per_degree: int = 64, max_gap_s: int = 300
) -> DataFrame:
    """Count direct transitions and distinct devices for each pair of origin and destination cells."""
    cells = fixes.withColumns(map_cell(cells_per_degree)).select(
        "device_id", "epoch_s", "cell_y", "cell_x"
    )
    legs = with_recent_previous(cells, max_gap_s).withColumnsRenamed(
        {
            "prev_cell_y": "from_y",
            "prev_cell_x": "from_x",
            "cell_y": "to_y",
            "cell_x": "to_x",
        }
    )
    transitions = legs.filter("follows AND (from_y != to_y OR from_x != to_x)")
    return transitions.groupBy("from_y", "from_x", "to_y", "to_x").agg(
        F.count("*").alias("moves"), F.count_distinct("device_id").alias("devices")
    )


@query
def cell_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return an origin-destination table of fleet traffic between map cells."""
    return count_flows(
        position_fixes(device_readings(DEVICE_LOG.load(spark, data_dir)))
    )


def find_hotspots(
    fixes: DataFrame, cells_per_degree: int = 1024, min_fixes: int = 30
) -> DataFrame:
    """Label each dense cell with its hotspot, a connected component of adjacent dense cells.

    A hotspot is identified by its lowest-numbered cell and may cross the antimeridian.
    """
    grid_width = 360 * cells_per_degree

    def wrap_x_sql(cell_x: str) -> str:
        return f"pmod({cell_x} + {grid_width // 2}, {grid_width})"

    def cell_id_sql(cell_y: str, cell_x: str) -> str:
        return f"bigint({cell_y}) * {grid_width} + {wrap_x_sql(cell_x)}"

    cells = fixes.withColumns(map_cell(cells_per_degree))
    cells = cells.groupBy(
        "cell_y", F.expr(f"{wrap_x_sql('cell_x')} - {grid_width // 2} AS cell_x")
    )
    dense = cells.agg(F.count("*").alias("fixes")).filter(F.col("fixes") >= min_fixes)
    dense = materialize(
        dense.withColumn("cell", F.expr(cell_id_sql("cell_y", "cell_x"))), "dense-cells"
    )

    neighbours = ", ".join(
        cell_id_sql(f"cell_y + {y}", f"cell_x + {x}")
        for y, x in ((0, 1), (1, -1), (1, 0), (1, 1))
    )
    edges = dense.selectExpr(
        "cell AS origin", f"explode(array({neighbours})) AS cell"
    ).join(dense, "cell", "left_semi")
    members = materialize(with_components(dense, "cell", edges), "members")
    hotspots = members.groupBy("component").agg(
        F.min("cell_y").alias("hotspot_y"),
        F.min_by("cell_x", "cell").alias("hotspot_x"),
        F.count("*").alias("hotspot_cells"),
        F.sum("fixes").alias("hotspot_fixes"),
    )
    return salted_join(members, hotspots, "component", spread_by="cell").drop(
        "component", "cell"
    )


@query
def hotspot_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find depots and other frequently visited locations by clustering adjacent dense cells."""
    return find_hotspots(
        position_fixes(device_readings(DEVICE_LOG.load(spark, data_dir)))
    )
