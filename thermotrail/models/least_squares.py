"""Ridge regression from sufficient statistics (sums of products).

The sums take a single aggregation, regardless of row count. They are additive across groups, so a
leave-one-group-out model needs no extra pass over the data.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def product_sums(feature_cols: Sequence[str], target_col: str) -> list[Column]:
    """Return aggregates for the augmented normal-equation matrix ``[X'X | X'y]``, in row-major order."""
    return [
        F.expr(f"coalesce(sum({left} * {right}), 0D)")
        for left in feature_cols
        for right in (*feature_cols, target_col)
    ]


def ridge_weights(
    sums: np.ndarray, num_features: int, penalty: float = 1.0
) -> np.ndarray:
    """Solve for the weights of one set of `product_sums` or a batch of them. With little data they stay near zero."""
    matrices = np.asarray(sums, float).reshape(
        *np.shape(sums)[:-1], num_features, num_features + 1
    )
    return np.linalg.solve(
        matrices[..., :-1] + penalty * np.eye(num_features), matrices[..., -1:]
    )[..., 0]
