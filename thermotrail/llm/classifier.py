"""Logistic regression on hashed word and character n-grams, with probabilities calibrated by Platt scaling."""

import math
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermotrail.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    offsets_to_segment_ids,
    segment_sums,
)
from thermotrail.llm.logistic import calibrate, fit_logistic, sigmoid
from thermotrail.llm.staging import finish_pass
from thermotrail.llm.texts import Words, bounded_batches, code_points, map_texts

WORD_ORDERS = (1, 2)
CHARACTER_ORDERS = (3, 4)
FEATURE_BITS = 18
FEATURES = 2**FEATURE_BITS

_HOLDOUT_MODULUS = 5
_L2_PENALTY = 1.0
_SHARD_BYTES = 2 * 2**20
_POSITIONS_AT_ONCE = 2**16


class Classifier(NamedTuple):
    """A fitted model: one weight per hashed feature, an intercept, and the Platt scaling parameters."""

    weights: np.ndarray
    intercept: float
    slope: float = 1.0
    shift: float = 0.0

    def margins(self, words: Words) -> np.ndarray:
        """Return the uncalibrated log odds of the positive class for each text."""
        weights = np.append(self.weights, 0.0)
        margins = np.full(len(words.counts), self.intercept)
        for features, offsets, length_scale in _ngrams(words):
            margins += segment_sums(weights.take(features), offsets) * length_scale
        return margins

    def probabilities(self, words: Words) -> np.ndarray:
        """Return the calibrated probability of the positive class for each text."""
        return sigmoid(self.slope * self.margins(words) + self.shift)


class _NGrams(NamedTuple):
    """Hashed n-grams of one type and order that start within one chunk of a batch of texts."""

    features: np.ndarray
    """The feature index at each position, or ``FEATURES`` if the n-gram would run past the end of its text."""
    offsets: np.ndarray
    """The start offset of each text in ``features``."""
    percent_each: np.ndarray
    """The value of one n-gram as a percentage of each text's length, which normalizes scores for length."""


def fit_classifier(examples: DataFrame) -> Classifier:
    """Fit a model to a bounded number of rows with a ``text`` and a ``label`` of 0 or 1.

    Rows are hash-partitioned into shards of bounded size, which are fitted in parallel and their weights averaged
    (Mann et al., 2009). A fifth of the texts is held out for calibration. If the training split lacks either class,
    the model predicts the smoothed positive rate for every text, which is 0.5 for empty input.
    """
    labeled_df = finish_pass(
        examples.select(F.col("label").cast("double"), "text"), "examples"
    )
    is_holdout = F.pmod(F.hash("text"), F.lit(_HOLDOUT_MODULUS)) == 0
    train_df = labeled_df.filter(~is_holdout)
    stats_df = train_df.selectExpr(
        "count_if(label = 1)", "count_if(label = 0)", "sum(octet_length(text))"
    )
    num_positive, num_negative, total_bytes = stats_df.first()
    if not num_positive or not num_negative:
        return Classifier(
            np.zeros(FEATURES), math.log((num_positive + 1) / (num_negative + 1))
        )

    num_shards = 1 + total_bytes // _SHARD_BYTES
    sharded_df = train_df.withColumn(
        "shard", F.pmod(F.xxhash64("text"), F.lit(num_shards))
    ).repartition(4 * num_shards, "shard")
    shard_weights_df = sharded_df.groupBy("shard").applyInArrow(
        _fit_shard, "feature long, weight double"
    )
    sums = shard_weights_df.groupBy("feature").sum("weight").toArrow()
    weights = np.zeros(FEATURES + 1)
    weights[sums[0].to_numpy()] = sums[1].to_numpy() / (num_positive + num_negative)
    model = Classifier(weights[:FEATURES], float(weights[FEATURES]))

    def score_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        return pa.record_batch(
            {"margin": model.margins(Words(batch["text"])), "label": batch["label"]}
        )

    scored = map_texts(
        labeled_df.filter(is_holdout), score_batch, "margin double, label double"
    ).toArrow()
    return Classifier(
        model.weights,
        model.intercept,
        *calibrate(scored[0].to_numpy(), scored[1].to_numpy())
    )


def _ngrams(words: Words) -> Iterator[_NGrams]:
    yield from _hash_ngrams(words.hashes()[0], words.offsets, WORD_ORDERS)
    yield from _hash_ngrams(
        code_points(words.spaced),
        lengths_to_offsets(words.characters),
        CHARACTER_ORDERS,
    )


def _hash_ngrams(
    tokens: np.ndarray, offsets: np.ndarray, orders: Sequence[int]
) -> Iterator[_NGrams]:
    """Hash word or character n-grams in chunks of bounded size, regardless of text length."""
    length_scale = 100 / np.maximum(np.diff(offsets), 1)
    for start in range(0, len(tokens), _POSITIONS_AT_ONCE):
        chunk_size = min(_POSITIONS_AT_ONCE, len(tokens) - start)
        hashes = np.zeros(chunk_size, np.uint64)
        for order in range(1, max(orders) + 1):
            next_tokens = tokens[start + order - 1 :][:chunk_size]
            hashes[: len(next_tokens)] ^= next_tokens
            hashes *= GOLDEN_GAMMA
            if order in orders:
                features = (hashes >> (64 - FEATURE_BITS)).view(np.int64)
                invalid_starts = (
                    offsets[1:, None] - start - np.arange(1, order)
                ).ravel()
                features[
                    invalid_starts[
                        (invalid_starts >= 0) & (invalid_starts < chunk_size)
                    ]
                ] = FEATURES
                yield _NGrams(
                    features, np.clip(offsets - start, 0, chunk_size), length_scale
                )


def _fit_shard(shard: pa.Table) -> pa.Table:
    """Fit one shard and return its weights scaled by its row count. Feature index ``FEATURES`` is the intercept."""
    shard = shard.sort_by([("text", "ascending"), ("label", "ascending")])
    parts = zip(
        *(_sparse_rows(batch["text"]) for batch in bounded_batches(shard.to_batches())),
        strict=True
    )
    features, values, row_lengths = map(np.concatenate, parts)
    unique_features, columns = np.unique(features, return_inverse=True)
    weights = fit_logistic(
        columns,
        values,
        lengths_to_offsets(row_lengths),
        shard["label"].to_numpy(),
        _L2_PENALTY,
    )
    return pa.table({"feature": unique_features, "weight": weights * len(shard)})


def _sparse_rows(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sparse feature matrix as feature indices, values and the number of entries per text."""
    width = FEATURES + 1
    flat_indices = [np.arange(len(texts)) * width + FEATURES]
    values = [np.ones(len(texts))]
    for features, offsets, length_scale in _ngrams(Words(texts)):
        distinct, counts = np.unique(
            (offsets_to_segment_ids(offsets) * width + features)[features < FEATURES],
            return_counts=True,
        )
        flat_indices.append(distinct)
        values.append(counts * length_scale[distinct // width])
    flat_indices, inverse = np.unique(np.concatenate(flat_indices), return_inverse=True)
    return (
        flat_indices % width,
        np.bincount(inverse, np.concatenate(values)),
        np.bincount(flat_indices // width),
    )
