"""Time helpers based on integer UTC epoch seconds.

Buckets and dates are computed with integer arithmetic, so results do not depend on the session time zone.
"""

import math
from datetime import UTC, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from thermotrail.functions.values import ColumnOrName, as_column

MINUTE = 60
TEN_MINUTES = 600
HOUR = 3600
DAY = 86400
MICROS = 1_000_000

# A valid epoch timestamp has ten digits. This excludes millisecond values and clocks that were reset to 1970.
FIRST_EPOCH = 1_000_000_000
LAST_EPOCH = 9_999_999_999


def is_epoch_text(time: ColumnOrName) -> Column:
    """Check whether the value is a string of exactly ten ASCII digits."""
    return as_column(time).rlike(r"\A[0-9]{10}\z")


def is_epoch_number(time: ColumnOrName) -> Column:
    """Check whether the value is a positive ten-digit integer."""
    return as_column(time).between(FIRST_EPOCH, LAST_EPOCH)


def floor_to(epoch_s: ColumnOrName, interval_s: int | Column) -> Column:
    """Round epoch seconds down to a multiple of ``interval_s``."""
    return as_column(epoch_s) - F.pmod(epoch_s, interval_s)


def ceil_to(epoch_s: ColumnOrName, interval_s: int) -> Column:
    """Round epoch seconds up to a multiple of ``interval_s``."""
    return floor_to(as_column(epoch_s) + (interval_s - 1), interval_s)


def utc_date(epoch_s: ColumnOrName) -> Column:
    """Convert epoch seconds to a UTC date."""
    return F.date_from_unix_date(F.floor(as_column(epoch_s) / DAY).cast("int"))


def utc_text(column_name: str) -> Column:
    """Format the named timestamp column as a UTC string such as ``2024-02-26 09:05:00``."""
    return F.expr(
        f"string(TIMESTAMP_NTZ '1970-01-01 00:00:00' + INTERVAL 1 SECOND * unix_seconds(`{column_name}`))"
    )


def from_utc_text(text: ColumnOrName) -> Column:
    """Parse a UTC string into a timestamp; the inverse of `utc_text`."""
    return F.concat(F.trim(text), F.lit("Z")).cast("timestamp")


def epoch_text(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to the raw log format: a string of epoch seconds, rounded down."""
    return F.unix_seconds(timestamp).cast("string")


def ceil_to_hour(epoch_s: int) -> int:
    """Round epoch seconds up to an hour boundary."""
    return epoch_s + -epoch_s % HOUR


def to_epoch_seconds(dt: datetime) -> int:
    """Convert a datetime to epoch seconds, treating naive datetimes as UTC."""
    return math.floor((dt if dt.tzinfo else dt.replace(tzinfo=UTC)).timestamp())
