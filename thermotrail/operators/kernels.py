"""Run a NumPy kernel over time-ordered groups, for recurrences that window functions cannot express."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

Kernel = Callable[[pd.DataFrame, np.ndarray], pd.DataFrame]


def map_ordered_groups(
    df: DataFrame, keys: Sequence[str], kernel: Kernel, schema: str
) -> DataFrame:
    """Call ``kernel(pdf, starts)`` on pandas DataFrames of complete groups, each sorted by ``epoch_s``.

    ``starts`` holds the offset of each group's first row. Groups must be bounded in size, such as one device's
    per-second rows for a day. Unlike ``applyInPandas``, this batches many small groups into one Python call.
    """
    keys = list(keys)

    def process_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        pending_group = None
        for batch in batches:
            pdf = pd.concat([pending_group, batch], ignore_index=True)
            starts = _group_starts(pdf, keys)
            if len(starts) > 1:
                yield kernel(pdf.iloc[: starts[-1]], starts[:-1])
            pending_group = pdf.iloc[starts[-1] :].reset_index(drop=True)
        if pending_group is not None:
            yield kernel(pending_group, np.array([0]))

    return (
        df.repartition(*keys)
        .sortWithinPartitions(*keys, "epoch_s")
        .mapInPandas(process_partition, schema)
    )


def _group_starts(pdf: pd.DataFrame, keys: Sequence[str]) -> np.ndarray:
    key_arrays = [pdf[key].to_numpy() for key in keys]
    key_changed = np.any([values[1:] != values[:-1] for values in key_arrays], axis=0)
    return np.concatenate([[0], np.flatnonzero(key_changed) + 1])


def unit_vectors(pdf: pd.DataFrame) -> np.ndarray:
    """Convert each row's latitude and longitude to (x, y, z) on the unit sphere."""
    latitude = np.radians(pdf["latitude"].to_numpy())
    longitude = np.radians(pdf["longitude"].to_numpy())
    cos_latitude = np.cos(latitude)
    return np.column_stack(
        [
            cos_latitude * np.cos(longitude),
            cos_latitude * np.sin(longitude),
            np.sin(latitude),
        ]
    )


def angles_between(u: np.ndarray, v: np.ndarray) -> np.ndarray:
    """Return the angles between unit vectors, using a formula that is numerically stable for small angles."""
    return 2 * np.arctan2(
        np.linalg.norm(u - v, axis=-1), np.linalg.norm(u + v, axis=-1)
    )
