"""File exports for external tools."""

from pyspark.sql import DataFrame, SparkSession

from thermotrail.catalog import query
from thermotrail.operators.readings import device_readings, position_fixes
from thermotrail.plans.tracks import as_line_strings
from thermotrail.sources.scratch import scratch_folder
from thermotrail.sources.tables import DEVICE_LOG


def export_tracks(spark: SparkSession, source: str, output: str) -> DataFrame:
    """Write each device's hourly track, with its GeoJSON LineString, to a new directory as JSON Lines."""
    tracks = as_line_strings(
        position_fixes(device_readings(DEVICE_LOG.read(spark, source)))
    )
    tracks.write.json(output)
    return spark.read.schema(tracks.schema).json(output, mode="FAILFAST")


@query
def track_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export hourly tracks for mapping tools and return the exported rows."""
    return export_tracks(
        spark, DEVICE_LOG.path_in(data_dir), scratch_folder(spark, "export") / "tracks"
    )
