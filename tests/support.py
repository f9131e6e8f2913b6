"""Helpers for building small inputs and comparing results."""

import json
import math
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame

from thermotrail.catalog import with_shared_ctes
from thermotrail.sources import tables

# 2024-02-26 00:00:00 UTC. Tests specify times as offsets in seconds from this timestamp.
BASE_EPOCH_S = 1_708_905_600

KM_PER_DEGREE = math.radians(6371.009)

TABLES = (
    tables.DEVICE_LOG,
    tables.PROBE_LOG,
    tables.UPLINKS,
    tables.STORED_HOURS,
    tables.PROBE_ARCHIVE,
    tables.ROLLUP_RUNS,
)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def timestamp_at(offset_s):
    return (
        None
        if offset_s is None
        else datetime.fromtimestamp(BASE_EPOCH_S, UTC) + timedelta(seconds=offset_s)
    )


def location(latitude, longitude):
    return json.dumps({"latitude": f"{latitude:.6f}", "longitude": f"{longitude:.6f}"})


def log_row(device_id, offset_s, temperature=20, position=(0, 0)):
    return (
        device_id,
        temperature,
        position and location(*position),
        str(BASE_EPOCH_S + offset_s),
    )


def probe_row(
    device_id,
    offset_s,
    height=100.0,
    position=(0, 0),
    temperature=10.0,
    pressure=9e4,
    wind=5.0,
):
    return (
        device_id,
        BASE_EPOCH_S + offset_s,
        temperature,
        pressure,
        height,
        wind,
        position and location(*position),
    )


def uplink_row(
    uplink_id, device_id, received_s, measured_s, position=(0.0, 0.0), temperature=20
):
    return (
        uplink_id,
        timestamp_at(received_s),
        device_id,
        timestamp_at(measured_s),
        temperature,
        *position,
    )


def as_arrow(columns, rows):
    schema = pa.schema(
        {name: _ARROW_TYPES[data_type] for name, data_type in columns.items()}
    )
    return pa.Table.from_pylist(
        [dict(zip(columns, row, strict=True)) for row in rows], schema
    )


def frame(spark, columns, rows):
    return spark.createDataFrame(as_arrow(columns, rows))


def write_file(path, table, rows):
    Path(path).parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(as_arrow(table.columns, rows), path)
    return str(path)


def write_tables(data_dir, **rows_by_table):
    """Write all tables to ``data_dir`` and return its path. Unspecified tables are written empty."""
    for table in TABLES:
        write_file(table.path_in(data_dir), table, rows_by_table.get(table.name, []))
    return str(data_dir)


@contextmanager
def stopped_at(owner, method):
    """Simulate a node failure by patching ``method`` to raise, and assert that the ``with`` block fails there."""
    with mock.patch.object(
        owner, method, side_effect=RuntimeError("stopped for the test")
    ):
        with pytest.raises(
            (RuntimeError, StreamingQueryException), match="stopped for the test"
        ):
            yield


def remove_last_commits(target):
    """Delete each stream's latest checkpoint commit to simulate a crash between writing and committing a batch."""
    for commits_dir in Path(target).glob("_progress/*/commits"):
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (str(last_batch_id), f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)


def run_sql(data_dir, sql):
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for table in TABLES:
            connection.execute(
                f"CREATE VIEW {table.name} AS FROM '{table.path_in(data_dir)}'"
            )
        return connection.sql(sql).to_arrow_table()


def select(data_dir, sql):
    """Run a SQL query with the shared CTEs and return a pandas DataFrame."""
    return run_sql(data_dir, with_shared_ctes(sql)).to_pandas()


def collect_rows(df):
    """Collect a DataFrame as tuples, preserving row order, with timestamps as timezone-aware UTC datetimes."""
    return [tuple(row.values()) for row in df.toArrow().to_pylist()]


def as_pandas(df):
    """Convert a Spark DataFrame to pandas, with timestamps as epoch seconds."""
    table = df.toArrow()
    timestamp_cols = [
        field.name for field in table.schema if pa.types.is_timestamp(field.type)
    ]
    return table.to_pandas().assign(
        **{
            name: table[name].cast("int64").to_numpy() // 10**6
            for name in timestamp_cols
        }
    )


def assert_same_rows(actual, expected, rel=1e-9, absolute=1e-6):
    """Assert that schemas and rows match, ignoring order. Floating-point values are compared within tolerance."""
    actual = _normalize_result(actual)
    expected = _normalize_result(expected)
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        actual_col, expected_col = actual[name], expected[name]
        if pa.types.is_floating(actual_col.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"nulls differ in {name}"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rel,
                absolute,
                err_msg=name,
            )
        elif not actual_col.equals(expected_col):
            index = next(
                i for i in range(len(actual_col)) if actual_col[i] != expected_col[i]
            )
            raise AssertionError(
                f"{actual.slice(index, 1).to_pylist()} != {expected.slice(index, 1).to_pylist()}"
            )


def _normalize_result(result):
    table = result.toArrow() if isinstance(result, DataFrame) else result
    fields = sorted(
        table.schema, key=lambda field: (pa.types.is_floating(field.type), field.name)
    )
    columns = {
        field.name: table[field.name].cast(
            pa.timestamp("us") if pa.types.is_timestamp(field.type) else field.type
        )
        for field in fields
    }
    return pa.table(columns).sort_by([(name, "ascending") for name in columns])


def unit_vector(latitude, longitude):
    lat_rad = np.radians(latitude)
    lon_rad = np.radians(longitude)
    return np.stack(
        [
            np.cos(lat_rad) * np.cos(lon_rad),
            np.cos(lat_rad) * np.sin(lon_rad),
            np.sin(lat_rad),
        ],
        axis=-1,
    )


def metres_between(start, end):
    """Return the great-circle distance in metres, using a different formula from the code under test."""
    u, v = unit_vector(*start), unit_vector(*end)
    return 6_371_009 * np.arctan2(
        np.linalg.norm(np.cross(u, v), axis=-1), (u * v).sum(axis=-1)
    )
