import hashlib
import random
import string
import sys
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from pyspark.errors import PythonException
from tokenizers import Tokenizer

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sorted_rows,
    random_text,
    stored_rows,
)
from thermotrail.llm import queries
from thermotrail.llm.automata import Transducer
from thermotrail.llm.bpe import (
    PACKED_DTYPE,
    Encoder,
    Vocabulary,
    decode_documents,
    encode_documents,
    read_ranks,
)
from thermotrail.llm.pretokenizer import compile_pretokenizer
from thermotrail.llm.queries import RANKS_FILE, TOKENIZER_FILE, tokenizer_file
from thermotrail.llm.token_counts import compile_tokenizer, count_tokens

SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
SPECIAL = "<|endoftext|>"


def load_tiktoken_encoding(name):
    ranks = read_ranks(tokenizer_file(name))
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def reference_token_counts(texts):
    tokenizer = Tokenizer.from_file(tokenizer_file(TOKENIZER_FILE))
    return [
        len(tokenizer.encode(text or "", add_special_tokens=False)) for text in texts
    ]


@pytest.fixture(scope="module")
def hard_texts():
    """Generate synthetic texts with concatenated tokens, long repeats and a wide range of Unicode code points."""
    rng = random.Random(1)
    tokens = [
        token.decode(errors="ignore")
        for token in read_ranks(tokenizer_file(RANKS_FILE))
    ]
    edge_cases = [
        " ",
        "  ",
        "\n",
        "\x1c",
        "\x85",
        "　",
        "'",
        "'ll",
        "'S",
        "½",
        "٣",
        SPECIAL,
        "<|",
        "a",
    ]
    unicode_chars = [
        chr(code)
        for code in range(0, sys.maxunicode, 13)
        if not 0xD800 <= code < 0xE000
    ]
    return [
        *(text or "" for text in EDGE_CASE_TEXTS),
        *(
            "".join(rng.choices(tokens, k=12)).replace(" ", "", n % 13)
            for n in range(4000)
        ),
        *("".join(rng.choices(edge_cases, k=8)) for _ in range(2000)),
        *(
            unit * count
            for unit in ("a", "=", "0", " ", "ab", "é", "\n")
            for count in (*range(70), 3000)
        ),
        "'s".join(unicode_chars),
    ]


@pytest.fixture(scope="module")
def odd_rows():
    texts = [
        *EDGE_CASE_TEXTS,
        f"a {SPECIAL}{SPECIAL} b",
        random_text(1, 200_000),
        "z" * 50_000,
    ]
    return [*enumerate(texts), (None, "one"), (3, "one")]


@pytest.mark.parametrize("length", [0, 1, 2, 7, 1000])
def test_prefix_scan_matches_sequential_scan_for_non_synchronizing_transducer(length):
    symbols = np.random.default_rng(length).integers(3, size=length)
    adder = Transducer(5, 3, lambda state, symbol: ((state + symbol) % 5, state))
    assert adder.run(symbols).tolist() == ((symbols.cumsum() - symbols) % 5).tolist()


def test_pretokenizer_matches_regex_on_all_short_texts():
    texts = [
        "".join(characters)
        for length in range(6)
        for characters in product("'srleé1! \n", repeat=length)
    ]
    pieces = compile_pretokenizer().split(pa.array(texts))
    actual = pa.ListArray.from_arrays(
        pieces.offsets, pieces.distinct.take(pieces.indices).cast(pa.string())
    )
    assert actual.to_pylist() == list(map(regex.compile(SPLIT_PATTERN).findall, texts))


@pytest.mark.parametrize("name", [RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_token_ids_match_tiktoken_with_cold_and_warm_cache(hard_texts, name):
    encoder = Encoder(
        Vocabulary(read_ranks(tokenizer_file(name))), compile_pretokenizer()
    )
    expected = list(map(load_tiktoken_encoding(name).encode_ordinary, hard_texts))
    for _ in range(2):
        ids, offsets = encoder.encode(pa.array(hard_texts))
        assert pa.ListArray.from_arrays(offsets, ids).to_pylist() == expected


@pytest.mark.parametrize("name", [RANKS_FILE, "byte_bpe_multi_50k.tiktoken"])
def test_token_ids_match_tiktoken_across_chunk_and_window_sizes(hard_texts, name):
    mixed = "".join(hard_texts[3900:4100])
    text = " ".join(
        [
            mixed,
            "".join(filter(str.isalpha, mixed)),
            "=" * 700,
            "ab" * 300,
            "0" * 500,
            "字é" * 100,
        ]
    )
    vocabulary = Vocabulary(read_ranks(tokenizer_file(name)))
    expected = load_tiktoken_encoding(name).encode_ordinary(text)
    for size in (1, 7, 64, 1000):
        ids, offsets = Encoder(vocabulary, compile_pretokenizer(), size, size).encode(
            pa.array([text])
        )
        assert (ids.tolist(), offsets.tolist()) == (expected, [0, len(expected)])


def test_window_reencodes_all_tokens_affected_by_last_byte():
    # In this synthetic vocabulary later pairs merge first, so each appended letter shifts all preceding pairs.
    letters = string.ascii_letters
    pairs = [letters[i : i + 2].encode() for i in reversed(range(len(letters) - 1))]
    ranks = {
        token: rank
        for rank, token in enumerate(
            [*(bytes([value]) for value in range(256)), *pairs]
        )
    }
    reference = tiktoken.Encoding(
        "pairs", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    encoder = Encoder(Vocabulary(ranks), compile_pretokenizer(), window_bytes=3)
    for text in (letters * 2, letters * 2 + letters[:-1]):
        assert encoder.encode(pa.array([text]))[
            0
        ].tolist() == reference.encode_ordinary(text)


def test_token_counts_match_reference_across_chunk_sizes(hard_texts):
    counter = compile_tokenizer(tokenizer_file(TOKENIZER_FILE))
    assert counter.count(
        pa.array(hard_texts), 2**18
    ).tolist() == reference_token_counts(hard_texts)
    texts = ["".join(hard_texts[3995:4030]), "x" * 100]
    for chunk_chars in (1, 7, 64):
        assert counter.count(
            pa.array(texts), chunk_chars
        ).tolist() == reference_token_counts(texts)


def test_rejects_non_byte_level_tokenizer():
    with pytest.raises(ValueError, match="byte-level"):
        compile_tokenizer(tokenizer_file("word_bpe_49k.json"))


def test_edge_case_rows_round_trip_with_correct_offsets(spark, odd_rows):
    encoded_df = encode_documents(
        documents(spark, odd_rows), tokenizer_file(RANKS_FILE)
    )
    reference = load_tiktoken_encoding(RANKS_FILE)
    expected = sorted_rows((n, text or "") for n, text in odd_rows)
    for row in encoded_df.collect():
        ids = reference.encode_ordinary(dict(odd_rows)[row.doc_id] or "")
        offsets = np.cumsum([0, *map(len, reference.decode_tokens_bytes(ids))])[:-1]
        assert row[1:] == (
            len(ids),
            np.array(ids, PACKED_DTYPE).tobytes(),
            offsets.astype(PACKED_DTYPE).tobytes(),
        )
    for input_df in (encoded_df, encoded_df.drop("token_offsets")):
        decoded_rows = decode_documents(input_df, tokenizer_file(RANKS_FILE)).collect()
        assert (
            sorted_rows((row.doc_id, row.decoded.decode()) for row in decoded_rows)
            == expected
        )
    with pytest.raises(PythonException, match="not encoded with"):
        decode_documents(
            encoded_df, tokenizer_file("byte_bpe_multi_50k.tiktoken")
        ).collect()


def test_counts_tokens_in_edge_case_rows(spark, odd_rows):
    doc_ids, texts = zip(*odd_rows, strict=True)
    expected = zip(
        doc_ids,
        (len((text or "").encode()) for text in texts),
        reference_token_counts(texts),
        strict=True,
    )
    counts_df = count_tokens(documents(spark, odd_rows), tokenizer_file(TOKENIZER_FILE))
    assert sorted_rows(counts_df.collect()) == sorted_rows(expected)


def test_sample_corpus_matches_tiktoken(spark, sample_dir):
    reference = load_tiktoken_encoding(RANKS_FILE)
    expected_round_trip = []
    expected_counts = []
    for doc_id, text in stored_rows(sample_dir, "documents", "doc_id", "text"):
        ids = np.array(reference.encode_ordinary(text), "<u4")
        expected_round_trip.append(
            (
                doc_id,
                len(ids),
                hashlib.sha256(ids).hexdigest(),
                hashlib.sha256(text.encode()).hexdigest(),
            )
        )
        expected_counts.append((doc_id, len(text.encode()), len(ids), len(ids) > 1024))
    assert sorted_rows(
        queries.token_round_trip(spark, sample_dir).collect()
    ) == sorted_rows(expected_round_trip)
    assert sorted_rows(
        queries.token_counts(spark, sample_dir).collect()
    ) == sorted_rows(expected_counts)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_corpus_without_tokens(spark, rows):
    docs_df = documents(spark, rows)
    ranks_path = tokenizer_file(RANKS_FILE)
    decoded_df = decode_documents(encode_documents(docs_df, ranks_path), ranks_path)
    assert sorted_rows(decoded_df.collect()) == [(n, b"", b"") for n, _ in rows]
    assert sorted_rows(
        count_tokens(docs_df, tokenizer_file(TOKENIZER_FILE)).collect()
    ) == [(n, 0, 0) for n, _ in rows]
