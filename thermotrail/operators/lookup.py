"""Skew-resistant join of a large DataFrame to a lookup table with a few rows per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermotrail.session import shuffle_tasks

_SALTS_PER_TASK = 4


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    on: str | Sequence[str],
    spread_by: str | Column,
    how: str = "left",
) -> DataFrame:
    """Join ``df`` to ``lookup_df``, salting the join key by ``spread_by`` to distribute hot keys across all tasks.

    Each ``lookup_df`` row is replicated only to the salts its key uses, so rare keys do not fan out. ``df`` is
    scanned twice and should be cheap to read. ``how`` must be ``left`` or ``inner``.
    """
    num_salts = _SALTS_PER_TASK * shuffle_tasks(df.sparkSession)
    salted_df = df.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(num_salts)))
    join_keys = [on] if isinstance(on, str) else list(on)
    salted_lookup_df = (
        salted_df.select(*join_keys, "_salt").distinct().join(lookup_df, join_keys)
    )
    return salted_df.join(salted_lookup_df, [*join_keys, "_salt"], how).drop("_salt")
