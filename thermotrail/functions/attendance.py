"""Presence bitmasks that record which seconds of a ten-minute interval have a reading, using 60 bits per minute.

Unlike a distinct count, the masks support partial aggregation before the shuffle and can be merged across
micro-batches. They take 80 bytes per interval regardless of the number of readings.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

from thermotrail.functions.clock import MINUTE, TEN_MINUTES
from thermotrail.functions.totals import MergeableAggregate, bit_or_agg

MASK_COLUMNS = tuple(
    f"heard_in_minute_{minute}" for minute in range(TEN_MINUTES // MINUTE)
)


def presence_bitmasks() -> dict[str, MergeableAggregate]:
    """Return per-minute bitwise OR aggregates that set the bit for each row's ``epoch_s``."""
    minute_index = f"epoch_s % {TEN_MINUTES} div {MINUTE}"
    bit = f"shiftleft(1L, int(epoch_s % {MINUTE}))"
    return {
        name: bit_or_agg(F.expr(f"if({minute_index} = {minute}, {bit}, 0L)"))
        for minute, name in enumerate(MASK_COLUMNS)
    }


def seconds_heard() -> Column:
    """Count the seconds that have at least one reading."""
    return F.expr(" + ".join(f"bit_count({name})" for name in MASK_COLUMNS)).cast(
        "long"
    )


def longest_gap_seconds() -> Column:
    """Return the length of the longest run of seconds without a reading."""
    bit_strings_desc = ", ".join(
        f"lpad(bin({name}), {MINUTE}, '0')" for name in reversed(MASK_COLUMNS)
    )
    return F.expr(f"bigint(length(array_max(split(concat({bit_strings_desc}), '1+'))))")
