"""Evaluate document quality with length and repetition heuristics, followed by a classifier trained on labels.

Both run in a single pass over bounded Arrow batches, without shuffling the corpus text.
"""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermotrail.llm.arrays import (
    segment_counts,
    coverage_mask,
    dense_codes,
    offsets_to_segment_ids,
)
from thermotrail.llm.classifier import Classifier, fit_classifier
from thermotrail.llm.texts import (
    WORD_PATTERN,
    Words,
    select_ids_and_texts,
    map_texts,
    text_or_empty,
)

SYMBOLS = b"#*$%&|<>"

_REPORT_SCHEMA = (
    "doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "base_failed boolean, probability double, kept boolean"
)


class Thresholds(NamedTuple):
    """Quality thresholds that a document must meet to be kept. All bounds are inclusive."""

    min_words: int = 50
    max_repeat_percent: int = 50
    min_probability: float = 0.5

    def base_failed(
        self, n_words: np.ndarray, n_repeat_words: np.ndarray
    ) -> np.ndarray:
        """Return a mask of documents that are too short or too repetitive, regardless of classifier score."""
        return (n_words < self.min_words) | (
            100 * n_repeat_words > self.max_repeat_percent * n_words
        )


DEFAULT_THRESHOLDS = Thresholds()


def train_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 6000,
    thresholds: Thresholds = DEFAULT_THRESHOLDS,
) -> Classifier:
    """Train a classifier from ``labels`` (``doc_id``, ``quality`` as 0 or 1) on documents that pass the heuristics.

    Samples at most ``max_examples`` labelled documents by id hash. Labels with nulls or no matching document are
    dropped, and conflicting labels resolve to 0 (low quality). With no labels, the model accepts every document.
    """
    valid = labels.selectExpr("bigint(doc_id)", "int(quality)").filter(
        "doc_id IS NOT NULL AND quality IN (0, 1)"
    )
    doc_labels = valid.groupBy("doc_id").agg(F.min("quality").alias("label"))
    sample = doc_labels.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    labelled = select_ids_and_texts(docs).join(F.broadcast(sample), "doc_id")
    examples = labelled.groupBy("doc_id", "label").agg(F.max("text").alias("text"))

    def filter_by_heuristics(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = Words(batch["text"])
        return batch.filter(
            ~thresholds.base_failed(words.counts, _count_repeated_words(words))
        )

    return fit_classifier(map_texts(examples, filter_by_heuristics, examples.schema))


def evaluate_quality(
    docs: DataFrame, model: Classifier, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Compute quality metrics and a keep/drop decision for every row of ``docs``.

    Returns ``doc_id``, ``n_words``, ``word_chars`` (code points in words), ``n_symbols`` (characters in ``SYMBOLS``),
    ``n_dup_lines`` (lines with a word that duplicate an earlier line), ``n_repeat_words`` (words covered by a trigram
    that repeats in the text), ``base_failed``, the predicted ``probability`` of high quality, and ``kept``.

    Null or empty text has zero for all counts and fails the length check. Long texts are not truncated. Null ids and
    duplicate rows pass through. Empty input gives an empty result.
    """

    def build_report(batch: pa.RecordBatch) -> pa.RecordBatch:
        words = Words(batch["text"])
        counts = {
            "n_words": words.counts,
            "word_chars": words.characters - words.counts,
            "n_symbols": segment_counts(
                np.isin(range(256), list(SYMBOLS))[words.spaced],
                words.bounds[words.offsets],
            ),
            "n_dup_lines": _count_duplicate_lines(batch["text"]),
        }
        return pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                **counts,
                **_evaluate_batch(words, model, thresholds),
            }
        )

    return map_texts(select_ids_and_texts(docs), build_report, _REPORT_SCHEMA)


def filter_by_quality(
    docs: DataFrame, model: Classifier, thresholds: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """Return the rows that `evaluate_quality` marks as ``kept``, with all their original columns."""

    def filter_batch(batch: pa.RecordBatch) -> pa.RecordBatch:
        return batch.select(["row"]).filter(
            _evaluate_batch(Words(batch["text"]), model, thresholds)["kept"]
        )

    rows = docs.select(F.struct("*").alias("row"), text_or_empty().alias("text"))
    return map_texts(rows, filter_batch, rows.select("row").schema).select("row.*")


def _evaluate_batch(
    words: Words, model: Classifier, thresholds: Thresholds
) -> dict[str, np.ndarray]:
    n_repeat_words = _count_repeated_words(words)
    probability = model.probabilities(words)
    base_failed = thresholds.base_failed(words.counts, n_repeat_words)
    passed = ~base_failed & (probability >= thresholds.min_probability)
    return {
        "n_repeat_words": n_repeat_words,
        "base_failed": base_failed,
        "probability": probability,
        "kept": passed,
    }


def _count_repeated_words(words: Words) -> np.ndarray:
    starts, text_offsets = words.windows(3)
    word_ids = words.encoded.indices.to_numpy()
    vocab_size = len(words.encoded.dictionary)
    trigram_ids = offsets_to_segment_ids(text_offsets)
    for position in range(3):
        if int(trigram_ids.max(initial=0) + 1) * vocab_size >= 2**63:
            trigram_ids = dense_codes(trigram_ids)
        trigram_ids = trigram_ids * vocab_size + word_ids[starts + position]
    trigram_ids = dense_codes(trigram_ids)
    starts = starts[np.bincount(trigram_ids)[trigram_ids] > 1]
    return segment_counts(coverage_mask(starts, starts + 3, len(words)), words.offsets)


def _count_duplicate_lines(texts: pa.Array) -> np.ndarray:
    lines_per_text = pc.split_pattern(texts, "\n")
    lines = lines_per_text.flatten()
    has_word = pc.match_substring_regex(lines, WORD_PATTERN)
    row_indices = pc.list_parent_indices(lines_per_text).filter(has_word).to_numpy()
    distinct = np.unique(
        row_indices * len(lines)
        + lines.filter(has_word).dictionary_encode().indices.to_numpy()
    )
    return np.bincount(row_indices, minlength=len(texts)) - np.bincount(
        distinct // len(lines), minlength=len(texts)
    )
