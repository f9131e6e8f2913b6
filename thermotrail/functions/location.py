"""Parsing and encoding of the JSON location strings reported by devices and probes."""

import re
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from thermotrail.functions.values import ColumnOrName, as_column, fixed_point

# Known producer JSON layouts, most frequent first, with # as the placeholder for a number.
LOG_LAYOUT = '{"latitude": "#", "longitude": "#"}'
_FAST_PATH_LAYOUTS = (
    LOG_LAYOUT,
    '{"longitude": #, "latitude": #}',
    '{"longitude":"#","latitude":"#"}',
)

_PLAIN_NUMBER = r"-?(?!0\d)\d++\.\d++"
_DECIMAL_NUMBER = r"\A\s*+[+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?\s*+\z"
_STRICT_JSON = "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"


def parse_location(column_name: str) -> Column:
    """Parse the named JSON string column into ``struct<latitude, longitude>``, without range validation.

    The struct is null unless the string is a well-formed JSON object. A field is null unless its value is a
    decimal number, quoted or not.

    Nearly all rows match one of a few known layouts and take a fast path that extracts the numbers as substrings,
    which is much cheaper than starting a JSON parser. All other rows fall back to the parser.
    """
    column_sql = f"`{column_name}`"
    fast_paths = " ".join(
        _fast_path_sql(column_sql, layout) for layout in _FAST_PATH_LAYOUTS
    )
    return F.expr(f"CASE {fast_paths} ELSE {_strict_parse_sql(column_sql)} END")


def _fast_path_sql(column_sql: str, layout: str) -> str:
    """Build a CASE branch that extracts coordinates from strings that match the layout exactly."""
    prefix, separator, suffix = layout.split("#")
    pattern = _PLAIN_NUMBER.join(map(re.escape, (prefix, separator, suffix)))
    body = f"string(substr(binary({column_sql}), {len(prefix) + 1}, octet_length({column_sql}) - {len(prefix + suffix)}))"
    first = f"double(substring_index({body}, '{separator[0]}', 1))"
    second = f"double(substring_index({body}, '{separator[-1]}', -1))"
    latitude, longitude = (first, second) if "latitude" in prefix else (second, first)
    return rf"""WHEN startswith({column_sql}, '{prefix}') AND {column_sql} RLIKE r'\A{pattern}\z'
                THEN named_struct('latitude', {latitude}, 'longitude', {longitude})"""


def _strict_parse_sql(column_sql: str) -> str:
    """Build SQL that parses the input as the first element of a JSON array ending in a sentinel.

    On its own, ``from_json`` stops after the first object and ignores trailing content. The sentinel is a
    hash of the input, so the input cannot forge it.
    """
    sentinel = f"sha2({column_sql}, 256)"
    items = f"""from_json(concat('[', {column_sql}, ', {{"latitude": "', {sentinel}, '"}}]'),
                          'array<struct<latitude: string, longitude: string>>', {_STRICT_JSON})"""
    fields = ", ".join(
        f"'{field}', if(items[0].{field} RLIKE r'{_DECIMAL_NUMBER}', double(items[0].{field}), NULL)"
        for field in ("latitude", "longitude")
    )
    is_object = (
        f"size(items) = 2 AND items[0] IS NOT NULL AND items[1].latitude = {sentinel}"
    )
    return f"transform(array({items}), items -> if({is_object}, named_struct({fields}), NULL))[0]"


def is_valid_position(
    latitude: ColumnOrName = "latitude", longitude: ColumnOrName = "longitude"
) -> Column:
    """Check whether latitude and longitude are in range, bounds included. NaN is out of range."""
    return (F.abs(latitude) <= 90) & (F.abs(longitude) <= 180)


def six_decimals(degrees: ColumnOrName) -> Column:
    """Format degrees with six decimal places, matching the device format."""
    return fixed_point(degrees, 6)


def all_decimals(degrees: ColumnOrName) -> Column:
    """Format degrees with six decimal places, or at full precision if rounding would change the value."""
    value = as_column(degrees)
    rounded = six_decimals(degrees)
    return F.when(rounded.cast("double") == value, rounded).otherwise(
        value.cast("string")
    )


def encode_location(
    latitude: ColumnOrName = "latitude",
    longitude: ColumnOrName = "longitude",
    digits: Callable[[ColumnOrName], Column] = six_decimals,
) -> Column:
    """Encode a position in the raw log's JSON format, or return null if the coordinates are invalid."""
    prefix, separator, suffix = map(F.lit, LOG_LAYOUT.split("#"))
    location_json = F.concat(
        prefix, digits(latitude), separator, digits(longitude), suffix
    )
    return F.when(is_valid_position(latitude, longitude), location_json)
