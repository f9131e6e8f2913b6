import string
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
import xxhash

from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    sorted_rows,
    random_text,
    stored_rows,
    split_words,
)
from thermotrail.llm import queries
from thermotrail.llm.hamming import link_close_codes
from thermotrail.llm.pigeonhole import (
    BitPartitions,
    unpack_bits,
    choose_partition_count,
    group_correlated_bits,
    histograms,
)
from thermotrail.llm.simhash import drop_near_duplicates, group_near_duplicates
from thermotrail.operators.components import star_links


def reference_fingerprint(text):
    words = split_words(
        (text or "").translate(
            str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
        )
    )
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * int((hashes >> bit & 1).sum()) > len(hashes)
    )


def reference_cluster_labels(codes, labels, max_distance=4):
    codes = np.array(codes, np.uint64)
    labels = np.array(labels)
    adjacency = np.bitwise_count(codes[:, None] ^ codes) <= max_distance
    while not np.array_equal(
        labels,
        propagated_labels := np.where(adjacency, labels, labels.max()).min(axis=1),
    ):
        labels = propagated_labels
    return labels.tolist()


def flip_bits(code, bits):
    return code ^ sum(1 << int(bit) for bit in bits)


def test_correlated_bits_share_a_partition():
    rng = np.random.default_rng(1)
    bits = np.tile(rng.integers(2, size=(500, 4)), 16) ^ (rng.random((500, 64)) < 0.1)
    assert [
        len(set(partition % 4))
        for partition in group_correlated_bits(bits.T @ bits, 500, 4)
    ] == [1] * 4


def test_partition_count_decreases_as_code_count_grows():
    assert [
        choose_partition_count(num_codes, 4) for num_codes in (10**5, 10**8, 10**11)
    ] == [4, 3, 2]


def test_thresholds_use_full_budget_and_skip_skewed_partition():
    codes = np.random.default_rng(2).integers(2**48, size=20_000, dtype=np.uint64)
    partitions = np.array_split(np.arange(64), 4)
    thresholds = BitPartitions(partitions, histograms(codes, partitions), 4).thresholds(
        codes
    )
    assert not unpack_bits(codes)[:, partitions[3]].any()
    assert ((thresholds + 1).sum(axis=1) == 5).all()
    assert (thresholds[:, 3] == -1).all() and thresholds.max() == 1


@pytest.mark.parametrize(
    ("partitions", "max_distance"), [(2, 4), (3, 4), (4, 4), (None, 7)]
)
def test_connected_components_match_brute_force_with_tiling(
    spark, partitions, max_distance
):
    rng = np.random.default_rng(3)
    codes = {0, 2**64 - 1}
    for distance, _ in product(range(1, 10), range(30)):
        code = int(rng.integers(2**64, dtype=np.uint64))
        codes |= {code, flip_bits(code, rng.choice(64, distance, replace=False))}
    codes |= {flip_bits(code, rng.choice(30, 6, replace=False)) for _ in range(600)}
    unsigned = np.array(sorted(codes), np.uint64)
    signed = unsigned.view(np.int64)
    edges_df = link_close_codes(
        spark.createDataFrame(pa.table({"code": signed})),
        max_distance,
        partitions,
        tile_codes=16,
    )
    parents = dict(
        zip(
            *star_links(edges_df.toArrow().to_batches()).to_pydict().values(),
            strict=True,
        )
    )
    assert [
        parents.get(code, code) for code in signed.tolist()
    ] == reference_cluster_labels(unsigned, signed, max_distance)


def test_clusters_edge_cases_and_keeps_one_row_per_cluster(spark):
    base_text = random_text(1, 3000)
    texts = [
        *EDGE_CASE_TEXTS,
        "ONE",
        "a b c d e",
        random_text(2, 250_000),
        *(f"{base_text} note {n}" for n in range(20)),
    ]
    rows = [
        *enumerate(texts + ["hot copy"] * 200),
        (500, "repeated row"),
        (500, "repeated row"),
        (500, "other text"),
    ]
    rows += [(None, "one"), (None, "alone")]
    codes = [reference_fingerprint(text) for _, text in rows]
    cluster_labels = reference_cluster_labels(codes, range(len(rows)))
    docs = documents(spark, rows)
    actual = (
        (doc_id, code % 2**64, component)
        for doc_id, code, component in group_near_duplicates(docs).collect()
    )
    assert sorted_rows(actual) == sorted_rows(
        (row[0], codes[i], rows[cluster_labels[i]][0]) for i, row in enumerate(rows)
    )
    deduplicated_df = drop_near_duplicates(docs)
    assert deduplicated_df.columns == docs.columns
    assert sorted_rows(row[:2] for row in deduplicated_df.collect()) == sorted_rows(
        rows[label] for label in set(cluster_labels)
    )


def test_sample_corpus_matches_brute_force(spark, sample_dir):
    ids, texts = zip(
        *stored_rows(sample_dir, "documents", "doc_id", "text"), strict=True
    )
    codes = [reference_fingerprint(text) for text in texts]
    expected = zip(
        ids,
        (f"{code:016x}" for code in codes),
        reference_cluster_labels(codes, ids),
        strict=True,
    )
    assert sorted_rows(
        queries.near_duplicates(spark, sample_dir).collect()
    ) == sorted_rows(expected)


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_and_single_document_corpora(spark, rows):
    assert sorted_rows(group_near_duplicates(documents(spark, rows)).collect()) == [
        (doc_id, 0, doc_id) for doc_id, _ in rows
    ]
