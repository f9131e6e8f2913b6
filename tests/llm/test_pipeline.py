from collections import Counter

import pytest

from corpus_pipeline import STAGES, run
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, stored_rows, split_words
from thermotrail.llm.bpe import decode_documents
from thermotrail.llm.queries import RANKS_FILE, tokenizer_file
from thermotrail.llm.staging import read_corpus_table, finish_pass


def test_each_stage_handles_injected_cases_and_preserves_clean_documents(
    spark, sample_dir
):
    high_quality_ids = {
        doc_id
        for doc_id, quality in stored_rows(sample_dir, "labels", "doc_id", "quality")
        if quality
    }
    texts = [
        text
        for doc_id, text in stored_rows(sample_dir, "documents", "doc_id", "text")
        if doc_id in high_quality_ids
    ]
    clean_texts = [
        text
        for text in texts
        if len(set(split_words(text))) > 150 and "AKIA" not in text and "=" not in text
    ][:20]
    injected = {
        100: clean_texts[0],
        101: clean_texts[1].replace(" ", "  "),
        102: clean_texts[2].replace(" ", "$$$ "),
    }
    # The low-quality text above and this password are synthetic test data.
    injected[None] = clean_texts.pop() + " password=made-up"
    docs = documents(
        spark,
        [
            *enumerate(clean_texts),
            (3, clean_texts[3]),
            *injected.items(),
            *enumerate(EDGE_CASE_TEXTS, 200),
        ],
    )

    input_dtypes, stage_outputs = docs.dtypes, []
    for name, stage in STAGES[:-1]:
        docs = finish_pass(stage(spark, docs, sample_dir), name)
        assert docs.dtypes == input_dtypes
        stage_outputs.append(Counter(row[:2] for row in docs.collect()))
    filtered, deduplicated, redacted, mixed = stage_outputs
    assert deduplicated == Counter([*enumerate(clean_texts), (None, injected[None])])
    assert filtered - deduplicated == Counter(
        [(3, clean_texts[3]), (100, injected[100]), (101, injected[101])]
    )
    assert redacted == Counter(
        [
            *enumerate(clean_texts),
            (None, injected[None].replace("made-up", "[REDACTED]")),
        ]
    )
    assert mixed.keys() == redacted.keys() and set(mixed.values()) == {1, 2}
    words_before, words_after = (
        sum(len(split_words(text)) for _, text in row_counts.elements())
        for row_counts in (redacted, mixed)
    )
    assert words_after == pytest.approx(1.5 * words_before, rel=0.01)

    decoded_df = decode_documents(
        STAGES[-1][1](spark, docs, sample_dir), tokenizer_file(RANKS_FILE)
    )
    assert (
        Counter((row.doc_id, row.decoded.decode()) for row in decoded_df.collect())
        == mixed
    )


def test_empty_input_returns_no_rows(spark, sample_dir, tmp_path):
    for table_name in ("documents", "labels"):
        read_corpus_table(spark, sample_dir, table_name).limit(0).write.parquet(
            f"{tmp_path}/{table_name}.parquet"
        )
    result_df = run(spark, str(tmp_path))
    assert (result_df.columns, result_df.collect()) == (
        ["doc_id", "n_tokens", "token_ids"],
        [],
    )
