"""K-means over a few standardized columns.

A single k-means run can converge to a poor local optimum, and each restart would scan the data many times. Spark
therefore first aggregates all rows into a fixed-size grid. The restarts run on that summary, and only the best
result is refined on the full dataset.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from thermotrail.functions.values import clamp

# Each column is binned by quantiles, which resolve dense regions, and by steps that widen away from the mean,
# which separate outliers. Together they give at most 48 bins per column.
_QUANTILE_CELLS = 16
_STEPS_PER_SIDE = 16
_STEPS_PER_DEVIATION = 4

_TRIALS = 48
_TRIAL_STEPS = 50
_CONVERGENCE_TOLERANCE = 1e-3


def with_clusters(
    df: DataFrame,
    feature_cols: Sequence[str],
    k: int,
    label_col: str,
    seed: int = 0,
    max_steps: int = 500,
) -> DataFrame:
    """Add ``label_col`` with the zero-based index of the nearest of at most ``k`` cluster centres.

    Raises ``RuntimeError`` if the centres have not converged after ``max_steps`` passes over the data.
    """
    scaled_features = _standardize(df, feature_cols)
    cell_counts, cell_centroids = _centroids(
        df, scaled_features, _grid_cell(df, scaled_features)
    )
    if not len(cell_centroids):
        return df.withColumn(label_col, F.lit(0))

    rng = np.random.default_rng(seed)
    trials = [
        _refine_centres(
            cell_centroids,
            cell_counts,
            _init_kmeans_plus_plus(cell_centroids, cell_counts, k, rng),
        )
        for _ in range(_TRIALS)
    ]
    centres = min(
        trials,
        key=lambda trial: cell_counts
        @ _squared_distances(cell_centroids, trial).min(axis=1),
    )
    for _ in range(max_steps):
        prev_centres = centres
        centres = _centroids(
            df, scaled_features, _nearest_centre(scaled_features, centres)
        )[1]
        if (
            prev_centres.shape == centres.shape
            and np.abs(centres - prev_centres).max() < _CONVERGENCE_TOLERANCE
        ):
            return df.withColumn(label_col, _nearest_centre(scaled_features, centres))
    raise RuntimeError(f"the {k} cluster centres have not settled in {max_steps} steps")


def _standardize(df: DataFrame, feature_cols: Sequence[str]) -> list[Column]:
    """Scale each column to zero mean and unit variance. A column that varies only by rounding error becomes 0."""
    moments = df.agg(
        *(F.array(F.avg(name), F.stddev_pop(name)) for name in feature_cols)
    ).first()
    return [
        (
            (F.col(name) - mean) / stddev
            if stddev and stddev > 1e-12 * abs(mean)
            else F.lit(0.0)
        )
        for name, (mean, stddev) in zip(feature_cols, moments, strict=True)
    ]


def _grid_cell(df: DataFrame, features: Sequence[Column]) -> Column:
    probabilities = [i / _QUANTILE_CELLS for i in range(1, _QUANTILE_CELLS)]
    quantiles = df.agg(
        *(F.percentile_approx(feature, probabilities) for feature in features)
    ).first()

    def bin_index(feature: Column, bin_edges: list[float] | None) -> Column:
        step = clamp(
            F.round(F.asinh(feature) * _STEPS_PER_DEVIATION),
            -_STEPS_PER_SIDE,
            _STEPS_PER_SIDE,
        )
        return step + F.size(
            F.filter(F.lit(bin_edges or [0.0]), lambda edge: edge < feature)
        )

    return F.array(*map(bin_index, features, quantiles))


def _centroids(
    df: DataFrame, features: Sequence[Column], group_key: Column
) -> tuple[np.ndarray, np.ndarray]:
    """Collect each group's row count and centroid, sorted by group key. The number of groups must be bounded."""
    groups = sorted(
        df.groupBy(group_key.alias("group"))
        .agg(F.count("*"), *map(F.avg, features))
        .collect()
    )
    group_stats = np.array([row[1:] for row in groups], float).reshape(
        -1, 1 + len(features)
    )
    return group_stats[:, 0], group_stats[:, 1:]


def _nearest_centre(features: Sequence[Column], centres: np.ndarray) -> Column:
    def squared_distance(centre: list[float]) -> Column:
        return sum(
            (feature - coordinate) ** 2
            for feature, coordinate in zip(features, centre, strict=True)
        )

    distances = F.array(*map(squared_distance, centres.tolist()))
    return (F.array_position(distances, F.array_min(distances)) - 1).cast("int")


def _squared_distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((points[:, None] - centres) ** 2).sum(axis=2)


def _init_kmeans_plus_plus(
    points: np.ndarray, weights: np.ndarray, k: int, rng: np.random.Generator
) -> np.ndarray:
    """Choose initial centres with k-means++ (Arthur and Vassilvitskii, 2007)."""
    centre_indexes, sampling_weights = [], weights
    while len(centre_indexes) < k and sampling_weights.any():
        centre_indexes.append(
            rng.choice(len(points), p=sampling_weights / sampling_weights.sum())
        )
        sampling_weights = weights * _squared_distances(
            points, points[centre_indexes]
        ).min(axis=1)
    return points[centre_indexes]


def _refine_centres(
    points: np.ndarray, weights: np.ndarray, centres: np.ndarray
) -> np.ndarray:
    for _ in range(_TRIAL_STEPS):
        labels = _squared_distances(points, centres).argmin(axis=1)
        prev_centres = centres
        centres = np.array(
            [
                np.average(points[labels == i], 0, weights[labels == i])
                for i in np.unique(labels)
            ]
        )
        if np.array_equal(centres, prev_centres):
            break
    return centres
