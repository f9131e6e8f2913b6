"""Filter embedding tables for vector search and convert their vectors to matrices."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermotrail.llm.arrays import flatten_lists

_MAX_MAGNITUDE = 2.0**40


def get_valid_vectors(embeddings: DataFrame) -> DataFrame:
    """Return one row per id with ``vec_id``, ``vector`` and the vector's hash as ``content``.

    Rows are dropped if the id is null, or if the vector is null, empty, all zeros or has a null or non-finite
    component. Duplicate ids are resolved by keeping the lexicographically greatest vector.
    """
    df = embeddings.selectExpr("bigint(vec_id)", "embedding AS vector")
    all_finite = "forall(vector, x -> x IS NOT NULL AND abs(x) < double('inf'))"
    valid_df = df.filter(
        f"vec_id IS NOT NULL AND {all_finite} AND exists(vector, x -> x <> 0)"
    )
    deduped_df = valid_df.groupBy("vec_id").agg(F.max("vector").alias("vector"))
    return deduped_df.withColumn(
        "content",
        F.expr("struct(xxhash64(vector) AS high, xxhash64(1, vector) AS low)"),
    )


def as_matrix(vectors: pa.ChunkedArray, dimensions: int) -> np.ndarray:
    """Stack vectors as matrix rows in their stored precision, zero-padded or truncated to ``dimensions``."""
    values, offsets = flatten_lists(vectors.combine_chunks())
    if (np.diff(offsets) == dimensions).all():
        return values.reshape(len(vectors), dimensions)
    indices = offsets[:-1, None] + np.arange(dimensions)
    return np.where(indices < offsets[1:, None], values.take(indices, mode="clip"), 0)


def to_single_precision(matrix: np.ndarray) -> np.ndarray:
    """Convert to float32 for search. Rows are scaled uniformly unless their products would overflow or underflow."""
    max_abs = np.abs(matrix).max(axis=1, keepdims=True).astype(np.float64)
    max_abs[max_abs == 0] = 1
    scaled = matrix / max_abs
    scaled *= np.clip(max_abs / np.median(max_abs), 1 / _MAX_MAGNITUDE, _MAX_MAGNITUDE)
    return scaled.astype(np.float32)


def inner_products(matrix: np.ndarray, vector: np.ndarray) -> np.ndarray:
    """Return each row's float64 inner product with ``vector``. Summation order does not depend on the other rows."""
    return np.einsum(
        "ij,j->i", matrix.astype(np.float64, copy=False), vector.astype(np.float64)
    )
