import hashlib
import math
import random
from importlib import resources

import duckdb
import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sorted_rows,
    random_text,
    stored_rows,
    split_words,
)
from thermotrail.llm import queries, substrings
from thermotrail.llm.arrays import mix64
from thermotrail.llm.recompression import top_symbols
from thermotrail.llm.substrings import remove_repeated_passages


def brute_force_dedup(rows, window):
    def get_ngrams(text):
        words = split_words(text)
        return [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]

    ranked = [
        (math.inf if doc_id is None else doc_id, doc_id, text) for doc_id, text in rows
    ]
    min_rank = {}
    for rank, _, text in ranked:
        for ngram in get_ngrams(text):
            min_rank[ngram] = min(rank, min_rank.get(ngram, rank))
    for rank, doc_id, text in ranked:
        removed = {
            i + n
            for i, ngram in enumerate(get_ngrams(text))
            if min_rank[ngram] < rank
            for n in range(window)
        }
        words = split_words(text)
        yield doc_id, len(words), len(removed), " ".join(
            word for i, word in enumerate(words) if i not in removed
        )


@pytest.mark.parametrize("window", [1, 2, 5, 13, 50])
@pytest.mark.parametrize("alphabet", [1, 2, 3, 1000])
def test_equal_windows_share_top_symbol_regardless_of_context(window, alphabet):
    rng = np.random.default_rng(alphabet)
    passages = [rng.integers(alphabet, size=rng.integers(1, 90)) for _ in range(30)]
    words = np.concatenate(
        [passages[i][rng.integers(4) :] for i in rng.integers(30, size=200)]
    )
    starts = np.arange(len(words) - window + 1)
    symbols = top_symbols(mix64(words.astype(np.uint64) + 1), starts, window)
    seen = {}
    for start, *symbol in zip(
        starts, symbols.name, symbols.start - starts, symbols.end - starts, strict=True
    ):
        assert 0 <= symbol[1] < symbol[2] <= window
        assert seen.setdefault(tuple(words[start : start + window]), symbol) == symbol
    assert len(seen) < len(starts)


def test_dedup_matches_brute_force_on_edge_cases(spark):
    text_12 = random_text(1, 12)
    text_13 = random_text(2, 13)
    long_text = random_text(3, 250_000)
    rng = random.Random(4)
    texts = [
        *EDGE_CASE_TEXTS,
        *(f"a{n} {text_12} b{n}" for n in range(2)),
        text_13,
        "before\n" + text_13.replace(" ", "\t ") + " after",
        f"{random_text(5, 20)} {random_text(5, 20)}",
        *("ha " * n for n in (12, 13, 40, 14)),
        *("tick tock " * n for n in (30, 7)),
        *(" ".join(rng.choices("xy", k=150)) for _ in range(25)),
        long_text,
        f"start {long_text[1_200_000:]}",
        *[random_text(6, 30)] * 300,
    ]
    rows = [
        *enumerate(texts),
        (-7, random_text(6, 15)),
        (None, text_13),
        (None, random_text(7, 20)),
        (None, random_text(7, 20)),
    ]
    rows += [
        (900, random_text(8, 20)),
        (900, random_text(8, 20)),
        (900, f"{random_text(9, 20)} {text_13}"),
    ]
    assert sorted_rows(
        remove_repeated_passages(documents(spark, rows)).collect()
    ) == sorted_rows(brute_force_dedup(rows, 13))


def test_finds_duplicate_passages_across_chunk_boundaries(spark):
    boundary = substrings._WINDOWS_PER_CHUNK
    words = [f"w{i}" for i in range(boundary + 100)]
    boundary_rows = [
        (i, " ".join(words[boundary + i : boundary + i + 13]))
        for i in (-14, -13, -6, -1, 1, 2, 40)
    ]
    rows = [(0, " ".join(words)), *boundary_rows, (50, " ".join(words[5:]))]
    assert sorted_rows(
        remove_repeated_passages(documents(spark, rows)).collect()
    ) == sorted_rows(brute_force_dedup(rows, 13))


def test_sample_corpus_matches_brute_force_and_reference_sql(spark, sample_dir):
    result = sorted_rows(queries.repeated_passages(spark, sample_dir).collect())
    expected = brute_force_dedup(
        stored_rows(sample_dir, "documents", "doc_id", "text"), 13
    )
    assert result == sorted_rows(
        (*row[:3], hashlib.sha256(row[3].encode()).hexdigest()) for row in expected
    )
    with duckdb.connect() as connection:
        connection.read_parquet(f"{sample_dir}/documents.parquet").create_view(
            "documents"
        )
        sql = (
            resources.files("thermotrail.llm") / "sql" / "repeated_passages.sql"
        ).read_text("utf-8")
        assert result == sorted_rows(connection.sql(sql).fetchall())


@pytest.mark.parametrize("rows", [[], [(1, None), (2, "too short")]])
def test_handles_corpus_without_full_window(spark, rows):
    assert sorted_rows(
        remove_repeated_passages(documents(spark, rows)).collect()
    ) == sorted_rows(brute_force_dedup(rows, 13))
