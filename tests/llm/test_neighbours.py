import math
from unittest import mock

import numpy as np
import pyarrow as pa
import pytest

from tests.llm.corpus import sorted_rows, stored_rows, table
from thermotrail.llm import graph_search, queries
from thermotrail.llm.graph_search import exact_neighbours, measure_recall, search_graph
from thermotrail.llm.nn_descent import build_graph


def embeddings(spark, rows):
    return table(spark, list(rows), vec_id=pa.int64(), embedding=pa.list_(pa.float32()))


def brute_force_neighbours(vectors, query_ids, k):
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), np.float32).astype(np.float64)
    for query_id in query_ids:
        scores = (matrix * matrix[ids == query_id]).sum(axis=1)
        top_k = [i for i in np.lexsort((ids, -scores))[: k + 1] if ids[i] != query_id][
            :k
        ]
        yield from (
            (query_id, rank, int(ids[i]), float(scores[i]))
            for rank, i in enumerate(top_k, 1)
        )


def test_sample_search_has_high_recall_and_exact_scores(spark, sample_dir):
    vectors = dict(stored_rows(sample_dir, "embeddings", "vec_id", "embedding"))
    expected = list(
        brute_force_neighbours(
            vectors, [vec_id for vec_id in vectors if vec_id % 20 == 0], 20
        )
    )
    actual = sorted(queries.nearest_embeddings(spark, sample_dir).collect())
    assert [row[:2] for row in actual] == sorted(row[:2] for row in expected)
    assert actual == sorted(
        actual, key=lambda row: (row.query_id, -row.score, row.vec_id)
    )
    dot_products = [
        np.dot(vectors[row.query_id], vectors[row.vec_id]) for row in actual
    ]
    assert [row.score for row in actual] == pytest.approx(dot_products, abs=1e-14)
    assert len(
        {row[0:3:2] for row in actual} & {row[0:3:2] for row in expected}
    ) >= 0.98 * len(expected)


def test_recall_holds_with_clusters_unequal_norms_and_duplicate_vectors(spark):
    rng = np.random.default_rng(1)
    clustered = rng.normal(size=(40, 24))[
        rng.integers(40, size=3000)
    ] + 0.3 * rng.normal(size=(3000, 24))
    near_duplicates = rng.normal(size=24) + 1e-3 * rng.normal(size=(1000, 24))
    clustered *= rng.uniform(0.5, 1.5, (3000, 1))
    matrix = np.vstack(
        [clustered, near_duplicates, np.tile(rng.normal(size=24), (2000, 1))]
    )
    vectors = dict(enumerate(rng.permutation(matrix).tolist()))
    embeddings_df = embeddings(spark, vectors.items())
    query_df = embeddings_df.filter("vec_id % 50 = 0")
    exact_df = exact_neighbours(embeddings_df, query_df, 10)
    expected = brute_force_neighbours(vectors, range(0, 6000, 50), 10)
    assert sorted_rows(row[:3] for row in exact_df.collect()) == sorted_rows(
        row[:3] for row in expected
    )
    graph = build_graph(embeddings_df)
    assert (graph.members.count(), graph.nodes.count()) == (6000, 4001)
    assert measure_recall(search_graph(graph, query_df, 10), exact_df) >= 0.95


def test_search_handles_edge_cases_and_ties(spark):
    valid_vectors = {
        -3: [1, 0],
        0: [1, 0],
        1: [0, 1],
        2: [1, 0],
        3: [2, 0],
        4: [-1, -1],
        5: [0, -1],
        6: [3, 0],
    }
    invalid_vectors = [None, [], [0, 0], [1, None], [math.nan, 1], [-math.inf, 1]]
    rows = [
        *{**valid_vectors, 6: [3]}.items(),
        *enumerate(invalid_vectors, 10),
        (None, [9, 9]),
        (1, [0, 1]),
        (3, [1, 5]),
    ]
    result_df = search_graph(
        build_graph(embeddings(spark, rows)), embeddings(spark, rows)
    )
    assert sorted(map(tuple, result_df.collect())) == sorted(
        brute_force_neighbours(valid_vectors, valid_vectors, 20)
    )


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    assert (
        search_graph(
            build_graph(embeddings(spark, rows)), embeddings(spark, [(1, [1.0])])
        ).collect()
        == []
    )


def test_pass_count_is_independent_of_beam_width(spark):
    embeddings_df = embeddings(
        spark, enumerate(np.random.default_rng(2).normal(size=(6000, 32)).tolist())
    )
    graph = build_graph(embeddings_df)
    query_df = embeddings_df.filter("vec_id = 0")
    pass_counts = []
    for beam_width in (1, 6000):
        with mock.patch.object(
            graph_search, "finish_pass", wraps=graph_search.finish_pass
        ) as finish_pass_spy:
            assert search_graph(graph, query_df, 1, beam_width).count() == 1
        pass_counts.append(finish_pass_spy.call_count)
    assert pass_counts == [2, 2]


def test_query_blocks_search_all_shards_with_extreme_magnitudes(spark):
    rng = np.random.default_rng(3)
    vectors = dict(
        enumerate(
            (
                rng.normal(size=(400, 8)) * rng.choice([1e-30, 1, 1e30], (400, 1))
            ).tolist()
        )
    )
    embeddings_df = embeddings(spark, vectors.items())
    graph = build_graph(embeddings_df, block_nodes=25)
    with mock.patch.object(graph_search, "_BLOCK_QUERIES", 150):
        actual = search_graph(graph, embeddings_df, 5).collect()
    assert graph.shards == 16
    assert sorted(row[:3] for row in actual) == sorted(
        row[:3] for row in brute_force_neighbours(vectors, vectors, 5)
    )


def test_nn_descent_finds_nearest_neighbour_within_shard(spark):
    embeddings_df = embeddings(
        spark, enumerate(np.random.default_rng(4).normal(size=(30_000, 12)).tolist())
    )
    shard = (
        build_graph(embeddings_df).nodes.filter("bucket = 0").orderBy("node").collect()
    )
    matrix = np.array([row.vector for row in shard])
    scores = matrix @ matrix.T
    np.fill_diagonal(scores, -np.inf)
    assert len(shard) < 3000
    assert (
        np.mean(scores.argmax(axis=1) == [row.neighbours[0] for row in shard]) >= 0.98
    )
