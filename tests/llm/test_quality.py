from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sorted_rows,
    random_text,
    stored_rows,
    table,
    split_words,
)
from thermotrail.llm.logistic import calibrate
from thermotrail.llm.quality import (
    evaluate_quality,
    filter_by_quality,
    train_quality_model,
)
from thermotrail.llm.staging import read_corpus_table
from thermotrail.llm.texts import Words


def reference_quality_metrics(doc_id, text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    repeated_word_count = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    symbol_count = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 50 or 100 * repeated_word_count > 50 * len(words)
    return (
        doc_id,
        len(words),
        sum(map(len, words)),
        symbol_count,
        len(lines) - len(set(lines)),
        repeated_word_count,
        failed,
    )


@pytest.fixture(scope="module")
def model(spark, large_sample_dir):
    """Train a quality model on a subset of the documents with even ids."""
    labels_df = read_corpus_table(spark, large_sample_dir, "labels").where(
        "doc_id % 2 = 0"
    )
    return train_quality_model(
        read_corpus_table(spark, large_sample_dir, "documents"),
        labels_df,
        max_examples=1000,
    )


def test_model_is_accurate_and_calibrated_on_held_out_documents(
    spark, large_sample_dir, model
):
    labels_df = read_corpus_table(spark, large_sample_dir, "labels").where(
        "doc_id % 2 = 1"
    )
    scored_df = evaluate_quality(
        read_corpus_table(spark, large_sample_dir, "documents").join(
            labels_df, "doc_id"
        ),
        model,
    )
    predictions = (
        scored_df.where("NOT base_failed").join(labels_df, "doc_id").toPandas()
    )
    assert predictions.kept[predictions.quality == 1].mean() > 0.995
    assert predictions.kept[predictions.quality == 0].mean() < 0.03
    assert ((predictions.probability - predictions.quality) ** 2).mean() < 0.005


def test_calibration_corrects_overconfidence():
    rng = np.random.default_rng(1)
    log_odds = rng.normal(size=20_000) * 2
    labels = (rng.random(20_000) < 1 / (1 + np.exp(-log_odds))).astype(float)
    assert calibrate(4 * (log_odds - 1), labels) == pytest.approx((0.25, 1), rel=0.06)


def test_score_is_independent_of_other_texts_in_batch(model):
    texts = [*EDGE_CASE_TEXTS, "a", "b", random_text(1, 80)]
    unbatched_scores = [
        model.probabilities(Words(pa.array([text], pa.string())))[0] for text in texts
    ]
    assert model.probabilities(Words(pa.array(texts))) == pytest.approx(
        unbatched_scores, abs=1e-12
    )


@pytest.mark.parametrize("positions", [1, 3, 50])
def test_score_is_independent_of_chunk_size(model, monkeypatch, positions):
    words = Words(
        pa.array([*EDGE_CASE_TEXTS, random_text(1, 80), "a", random_text(2, 30)])
    )
    unchunked_margins = model.margins(words)
    monkeypatch.setattr("thermotrail.llm.classifier._POSITIONS_AT_ONCE", positions)
    assert model.margins(words) == pytest.approx(unchunked_margins, abs=1e-9)


def test_metrics_match_reference_and_filter_matches_kept_flag(spark, sample_dir, model):
    texts = [
        *EDGE_CASE_TEXTS,
        random_text(1, 49),
        random_text(1, 50),
        random_text(2, 250_000),
        "a a a a",
        "x\n\n \nx\n \nx\r\nx <#>",
    ]
    texts += [
        f"{random_text(3, 25)} {random_text(3, 25)} {random_text(4, num_unique)}"
        for num_unique in (49, 50)
    ]
    rows = [
        *enumerate(texts),
        (None, "one"),
        (3, "one"),
        *stored_rows(sample_dir, "documents", "doc_id", "text"),
    ]
    docs = documents(spark, rows)
    scored_rows = evaluate_quality(docs, model).collect()
    filtered_df = filter_by_quality(docs, model)
    assert sorted_rows(row[:7] for row in scored_rows) == sorted_rows(
        reference_quality_metrics(*row) for row in rows
    )
    assert all(
        row.kept == (not row.base_failed and row.probability >= 0.5)
        for row in scored_rows
    )
    assert filtered_df.columns == docs.columns
    assert Counter(row.doc_id for row in filtered_df.collect()) == Counter(
        row.doc_id for row in scored_rows if row.kept
    )


@pytest.mark.parametrize(
    "labels", [[], [(1, None), (None, 0), (99, 0)], [(1, 1), (1, 1)]]
)
def test_filter_falls_back_to_rules_without_negative_examples(spark, labels):
    docs = documents(spark, [(1, random_text(1, 60)), (2, None)])
    model = train_quality_model(
        docs, table(spark, labels, doc_id=pa.int64(), quality=pa.int32())
    )
    assert [row.doc_id for row in filter_by_quality(docs, model).collect()] == [1]


def test_empty_input_returns_no_rows(spark, model):
    assert evaluate_quality(documents(spark, []), model).collect() == []
