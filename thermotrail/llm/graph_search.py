"""Approximate nearest neighbour search using greedy beam search over a sharded neighbour graph.

Each query block is cogrouped with each graph shard and searches it locally to completion. A search therefore takes
one shuffle regardless of the number of hops, plus one to merge the top results across shards. Block and shard sizes
are bounded, which bounds task memory. The cost scales with the number of queries times the number of shards.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from thermotrail.llm.nn_descent import NeighbourGraph, build_graph
from thermotrail.llm.packets import bucket_task_count
from thermotrail.llm.staging import finish_pass
from thermotrail.llm.vectors import (
    as_matrix,
    inner_products,
    to_single_precision,
    get_valid_vectors,
)
from thermotrail.operators.lookup import salted_join
from thermotrail.operators.ranking import first_per_group

DEFAULT_BEAM = 640

_ENTRY_POINTS = 64
_EXPANSIONS_PER_STEP = 32
_BLOCK_QUERIES = 2**14
_EXACT_BLOCK_QUERIES = 160
_EXACT_BLOCK_ROWS = 2**14

_HITS = pa.schema({"query_id": "int64", "node": "int64", "score": "float64"})


def nearest_neighbours(
    embeddings: DataFrame,
    queries: DataFrame,
    k: int = 20,
    min_recall: float = 0.93,
    sample_size: int = 100,
) -> DataFrame:
    """Index ``embeddings`` with `build_graph` and run ``queries`` through `search_graph`, tuned to a target recall.

    The required beam width depends on the data, so a hash-based sample of ``sample_size`` queries is also searched by
    brute force, and the width is doubled until recall on that sample reaches ``min_recall``. All queries are then
    searched once at that width. Raises ``RuntimeError`` if even a beam as large as the graph misses the target.
    """
    graph = build_graph(embeddings)
    sampled_vectors_df = (
        get_valid_vectors(queries).orderBy(F.xxhash64("vec_id")).limit(sample_size)
    )
    sample_df = finish_pass(
        sampled_vectors_df.selectExpr("vec_id", "vector AS embedding"), "sample"
    )
    exact_df = finish_pass(exact_neighbours(embeddings, sample_df, k), "exact")
    beam_width = max(DEFAULT_BEAM, graph.shards * (k + 1))
    while (
        recall := measure_recall(
            search_graph(graph, sample_df, k, beam_width), exact_df
        )
    ) < min_recall:
        if beam_width >= graph.shards * graph.nodes.count():
            raise RuntimeError(
                f"the graph leads to only {recall:.0%} of the true neighbours"
            )
        beam_width *= 2
    return finish_pass(search_graph(graph, queries, k, beam_width), "neighbours")


def search_graph(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int = 20,
    beam_width: int = DEFAULT_BEAM,
) -> DataFrame:
    """Find the approximate top ``k`` rows by inner product for each row of ``queries`` (``vec_id``, ``embedding``).

    Returns ``query_id``, a 1-based ``rank``, ``vec_id`` and the exact ``score``. The row with the query's own id is
    excluded, and ties go to the smaller id. ``beam_width`` is split evenly across shards, and a wider beam improves
    recall; see `measure_recall`.

    Queries rejected by `get_valid_vectors` produce no rows, and repeated queries are deduplicated. The result is empty
    if the graph or ``queries`` is empty.
    """
    valid_queries_df = finish_pass(get_valid_vectors(queries), "queries")
    num_blocks = max(1, math.ceil(valid_queries_df.count() / _BLOCK_QUERIES))
    dimensions = graph.dimensions
    num_shards = graph.shards
    shard_beam_width = max(math.ceil(beam_width / graph.shards), k + 1)
    num_tasks = bucket_task_count(
        valid_queries_df.sparkSession, num_blocks * num_shards
    )

    def group_by_tile(
        df: DataFrame, first_tile: str, step: int, num_replicas: int, *columns: str
    ) -> GroupedData:
        tile_expr = f"explode(sequence({first_tile}, {first_tile} + {step * (num_replicas - 1)}, {step})) AS tile"
        replicated_df = df.selectExpr(
            *columns, "vector", "content.high AS digest", tile_expr
        )
        return replicated_df.repartitionById(num_tasks, "tile").groupBy("tile")

    def search_tile(block: pa.Table, shard: pa.Table) -> pa.Table:
        if not len(block) or not len(shard):
            return _HITS.empty_table()
        columns = zip(
            *_search_shard(
                block, shard.sort_by("node"), dimensions, shard_beam_width, k + 1
            ),
            strict=True,
        )
        return pa.table([np.concatenate(column) for column in columns], schema=_HITS)

    query_tiles = group_by_tile(
        valid_queries_df,
        f"int(pmod(xxhash64(vec_id), {num_blocks})) * {num_shards}",
        1,
        num_shards,
        "vec_id",
    )
    node_tiles = group_by_tile(
        graph.nodes, "bucket", num_shards, num_blocks, "node", "neighbours"
    )
    hits_df = query_tiles.cogroup(node_tiles).applyInArrow(
        search_tile, "query_id long, node long, score double"
    )
    top_hits_df = finish_pass(
        first_per_group(hits_df, ["query_id"], [F.desc("score"), "node"], k + 1), "hits"
    )
    candidates_df = salted_join(
        top_hits_df, _smallest_member_ids(graph, k + 1), "node", spread_by="query_id"
    )
    return _rank_top_k(
        candidates_df.select("query_id", F.explode("members").alias("vec_id"), "score"),
        k,
    )


def exact_neighbours(
    embeddings: DataFrame, queries: DataFrame, k: int = 20
) -> DataFrame:
    """Compute the ground truth for `search_graph` by blockwise brute force. Intended for small query sets."""
    vectors_df = finish_pass(get_valid_vectors(embeddings), "vectors")
    valid_queries_df = finish_pass(get_valid_vectors(queries), "queries")
    count, dimensions = vectors_df.selectExpr(
        "count(*)", "coalesce(max(size(vector)), 0)"
    ).first()
    num_row_blocks = 1 + count // _EXACT_BLOCK_ROWS
    num_query_blocks = 1 + valid_queries_df.count() // _EXACT_BLOCK_QUERIES

    def group_by_tile(
        df: DataFrame,
        block_col: str,
        num_blocks: int,
        replica_col: str,
        num_replicas: int,
    ) -> GroupedData:
        tile_exprs = (
            f"pmod(xxhash64(vec_id), {num_blocks}) AS {block_col}",
            f"explode(sequence(0L, {num_replicas - 1})) AS {replica_col}",
        )
        return df.selectExpr("vec_id", "vector", *tile_exprs).groupBy(
            "query_block", "row_block"
        )

    def search_tile(block: pa.Table, candidates: pa.Table) -> pa.Table:
        ids, hits = candidates["vec_id"].to_numpy(), []
        vectors = as_matrix(candidates["vector"], dimensions).astype(np.float64)
        for query_id, query in zip(
            block["vec_id"].to_numpy(),
            as_matrix(block["vector"], dimensions),
            strict=True,
        ):
            scores = inner_products(vectors, query)
            top_indices = _top_k_indices(ids, scores, k + 1)
            hits += [
                {"query_id": query_id, "vec_id": ids[i], "score": scores[i]}
                for i in top_indices
            ]
        return pa.Table.from_pylist(
            hits,
            pa.schema({"query_id": "int64", "vec_id": "int64", "score": "float64"}),
        )

    tiles = group_by_tile(
        valid_queries_df, "query_block", num_query_blocks, "row_block", num_row_blocks
    ).cogroup(
        group_by_tile(
            vectors_df, "row_block", num_row_blocks, "query_block", num_query_blocks
        )
    )
    return _rank_top_k(
        tiles.applyInArrow(search_tile, "query_id long, vec_id long, score double"), k
    )


def measure_recall(results_df: DataFrame, exact_df: DataFrame) -> float:
    """Return the fraction of the `exact_neighbours` present in the search results, or 1 if there are none."""
    joined_df = exact_df.join(
        results_df.select("query_id", "vec_id", F.lit(1).alias("hit")),
        ["query_id", "vec_id"],
        "left",
    )
    return joined_df.selectExpr("coalesce(avg(zeroifnull(hit)), 1D)").first()[0]


def _search_shard(
    block: pa.Table, shard: pa.Table, dimensions: int, beam_width: int, count: int
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield each query's top ``count`` hits as column arrays, with exact scores.

    Every search starts from the same entry points, plus the node matching the query vector if it is in this shard.
    """
    ids = shard["node"].to_numpy()
    vectors = as_matrix(shard["vector"], dimensions)
    # Short neighbour lists are padded with index 0, which is an entry point and so is never rescored.
    adjacency = as_matrix(
        shard["neighbours"], pc.max(pc.list_value_length(shard["neighbours"])).as_py()
    )
    vectors_f32 = to_single_precision(vectors)
    entry_points = np.linspace(0, len(ids) - 1, _ENTRY_POINTS, dtype=np.int32)
    self_indices = pc.index_in(block["digest"], shard["digest"]).fill_null(0).to_numpy()
    queries = as_matrix(block["vector"], dimensions)
    query_rows = zip(
        block["vec_id"].to_numpy(),
        queries,
        to_single_precision(queries),
        self_indices,
        strict=True,
    )
    for query_id, query, query_f32, self_index in query_rows:
        beam = _beam_search(
            vectors_f32,
            adjacency,
            query_f32,
            np.append(entry_points, self_index),
            beam_width,
        )
        scores = inner_products(vectors.take(beam, axis=0), query)
        top_indices = _top_k_indices(beam, scores, count)
        yield np.full(len(top_indices), query_id), ids[beam[top_indices]], scores[
            top_indices
        ]


def _beam_search(
    vectors: np.ndarray,
    adjacency: np.ndarray,
    query: np.ndarray,
    frontier: np.ndarray,
    beam_width: int,
) -> np.ndarray:
    """Expand the highest-scoring unexpanded nodes in the beam until none remain, then return the beam."""
    unvisited = np.ones(len(vectors), bool)
    unexpanded = np.ones(len(vectors), bool)
    beam, scores = frontier[:0], query[:0]
    while len(frontier):
        frontier = _distinct(frontier.compress(unvisited.take(frontier)))
        unvisited.put(frontier, False)
        new_scores = vectors.take(frontier, axis=0) @ query
        if len(beam) == beam_width:
            meets_cutoff = new_scores >= scores[-1]
            frontier = frontier.compress(meets_cutoff)
            new_scores = new_scores.compress(meets_cutoff)
        beam = np.concatenate((beam, frontier))
        scores = np.concatenate((scores, new_scores))
        top_indices = _top_k_indices(beam, scores, beam_width)
        beam = beam.take(top_indices)
        scores = scores.take(top_indices)
        to_expand = beam.compress(unexpanded.take(beam))[:_EXPANSIONS_PER_STEP]
        unexpanded.put(to_expand, False)
        frontier = adjacency.take(to_expand, axis=0).ravel()
    return beam


def _top_k_indices(ids: np.ndarray, scores: np.ndarray, count: int) -> np.ndarray:
    """Return the indices of the ``count`` highest scores, highest first. Ties go to the smaller id."""
    if len(ids) <= 2 * count:
        return np.lexsort((ids, -scores))[:count]
    candidates = np.flatnonzero(
        ~(scores < -np.partition(-scores, count - 1)[count - 1])
    )
    return candidates[np.lexsort((ids[candidates], -scores[candidates]))[:count]]


def _distinct(values: np.ndarray) -> np.ndarray:
    """Deduplicate by sorting, which is several times faster than ``numpy.unique`` for arrays this small."""
    values = np.sort(values)
    return np.concatenate((values[:1], values[1:][values[1:] != values[:-1]]))


def _smallest_member_ids(graph: NeighbourGraph, count: int) -> DataFrame:
    """Return the ``count`` smallest ids among each node's identical vectors. Larger ids always lose the tie-break."""
    row_number = F.row_number().over(Window.partitionBy("content").orderBy("vec_id"))
    top_members_df = graph.members.withColumn("place", row_number).filter(
        F.col("place") <= count
    )
    return top_members_df.groupBy("content").agg(
        F.min("vec_id").alias("node"), F.collect_list("vec_id").alias("members")
    )


def _rank_top_k(candidates_df: DataFrame, k: int) -> DataFrame:
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    ranked_df = candidates_df.filter("vec_id <> query_id").select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    )
    return ranked_df.filter(F.col("rank") <= k)
