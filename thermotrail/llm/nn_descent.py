"""Build a nearest-neighbour graph over all vectors with NN-descent (Dong, Charikar and Li, 2011).

A neighbour of a neighbour is likely to be a neighbour. Each round compares the forward and reverse neighbours of every
*pivot* node with each other, and each node keeps its best candidates so far.

Nodes are hash-partitioned into shards of bounded size, which are processed independently. Edges never cross shards,
so a vector is shuffled once rather than once per edge per round. Within a shard, nodes are indexed in id order.
"""

import math
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermotrail.llm.arrays import (
    list_array,
    lengths_to_offsets,
    offsets_to_segment_ids,
    run_offsets,
)
from thermotrail.llm.packets import map_buckets
from thermotrail.llm.staging import finish_pass
from thermotrail.llm.vectors import as_matrix, to_single_precision, get_valid_vectors

_MIN_SHARDS = 12
_SHARD_COMPONENTS = 2**23
_RANDOM_GROUP_SIZE = 512
_PIVOT_BATCH_SIZE = 64
_LONG_RANGE_LINKS = 2
_CONVERGENCE_THRESHOLD = 0.05


class NeighbourGraph(NamedTuple):
    """A nearest-neighbour index. Duplicate vectors share one node, identified by their smallest id."""

    nodes: DataFrame
    """``node``, ``content``, ``vector``, ``bucket`` (shard id) and ``neighbours`` (indices within the shard)."""
    members: DataFrame
    """``vec_id`` and ``content`` of every indexed row."""
    dimensions: int
    shards: int


def build_graph(
    embeddings: DataFrame,
    degree: int = 24,
    max_rounds: int = 6,
    block_nodes: int = 2**17,
) -> NeighbourGraph:
    """Index every valid row of ``embeddings`` (``vec_id``, ``embedding``) by inner product.

    A shard holds at most about ``block_nodes`` nodes, and fewer for high-dimensional vectors. Iteration stops when at
    most 5 percent of its edges are new, or after ``max_rounds``. Each node links to its top ``degree`` neighbours, up
    to as many reverse neighbours, and a few random nodes that bridge tight clusters and keep the shard connected.
    See `get_valid_vectors` for null and duplicate handling. Shorter vectors are treated as zero-padded.
    """
    rows = finish_pass(get_valid_vectors(embeddings), "vectors")
    distinct = rows.groupBy("content").agg(
        F.min("vec_id").alias("node"), F.first("vector").alias("vector")
    )
    count, dimensions = rows.selectExpr(
        "count(DISTINCT content)", "coalesce(max(size(vector)), 0)"
    ).first()
    num_shards = max(
        _MIN_SHARDS,
        math.ceil(count / block_nodes),
        math.ceil(count * dimensions / _SHARD_COMPONENTS),
    )
    nodes = distinct.withColumn(
        "bucket", F.expr(f"int(pmod(xxhash64(node), {num_shards}))")
    )
    schema = f"{nodes.schema.toNullable().toDDL()}, neighbours array<int>"
    graph = map_buckets(
        nodes,
        num_shards,
        partial(_build_shard_graph, dimensions, degree, max_rounds),
        schema,
    )
    return NeighbourGraph(
        finish_pass(graph, "graph"),
        rows.select("vec_id", "content"),
        dimensions,
        num_shards,
    )


class _Edges:
    """The current top-k edges of each node. An edge is flagged as new until it has been used in a local join.

    Each edge is packed into a 64-bit integer, so that a single sort ranks all adjacency lists. From the most
    significant bit: the source node, the leading bits of the negated score, the target node and the new flag.
    """

    def __init__(self, count: int, degree: int):
        self.count, self.degree = count, degree
        self.to_beat = np.full(count, -np.inf, np.float32)
        self._bits = count.bit_length()
        self._place_mask, self._node_shift = 2**self._bits - 1, 64 - self._bits
        self._ends_mask = np.uint64(
            self._place_mask << self._node_shift | self._place_mask << 1
        )
        self._kept = np.empty(0, np.uint64)
        self._proposed = []
        self._waiting = 0

    def propose(self, src: np.ndarray, dst: np.ndarray, scores: np.ndarray) -> None:
        raw_bits = scores.view(np.uint32)
        keys = (
            np.where(raw_bits >> 31, raw_bits, raw_bits ^ (2**31 - 1)).astype(np.uint64)
            << 32 - self._bits
        )
        self._proposed.append(keys & ~self._ends_mask | self._packed(src, dst) | 1)
        self._waiting += len(src)
        if self._waiting > self.count * self.degree:
            self.choose()

    def choose(self) -> int:
        """Merge in the proposed edges, keep the top ``degree`` per node, and return how many are flagged as new."""
        edges = np.sort(np.concatenate([self._kept, *self._proposed]))
        self._kept = self._leading(edges[run_offsets(edges & self._ends_mask)[:-1]])
        self._proposed, self._waiting = [], 0
        offsets = run_offsets(self._kept >> self._node_shift)
        worst = self._kept[offsets[1:][np.diff(offsets) == self.degree] - 1]
        keys = ((worst & ~(self._ends_mask | 1)) >> 32 - self._bits).astype(np.uint32)
        self.to_beat[self._ends(worst)[0]] = np.where(
            keys >> 31, keys, keys ^ (2**31 - 1)
        ).view(np.float32)
        return np.count_nonzero(self._kept & 1)

    def introduce(self) -> tuple[np.ndarray, np.ndarray]:
        """Return each node's forward and reverse neighbours (padded with -1) and new flags, then clear the flags."""
        neighbours = np.full((self.count, 2 * self.degree), -1, np.int32)
        is_new = np.zeros(neighbours.shape, bool)
        reverse = self._kept & ~self._ends_mask | self._packed(
            *self._ends(self._kept)[::-1]
        )
        reverse.sort()
        forward = self._kept.take(
            np.searchsorted(self._kept >> 1, reverse >> 1), mode="clip"
        )
        for first_slot, edges in (
            (0, self._kept),
            (self.degree, self._leading(reverse[forward >> 1 != reverse >> 1])),
        ):
            src, dst = self._ends(edges)
            offsets = run_offsets(src)
            slots = (
                first_slot
                + np.arange(len(edges))
                - offsets[offsets_to_segment_ids(offsets)]
            )
            neighbours[src, slots], is_new[src, slots] = dst, edges & 1
        self._kept &= ~np.uint64(1)
        return neighbours, is_new

    def _packed(self, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
        return src.astype(np.uint64) << self._node_shift | dst.astype(np.uint64) << 1

    def _ends(self, edges: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        return (edges >> self._node_shift).view(np.int64), (
            edges >> 1 & self._place_mask
        ).view(np.int64)

    def _leading(self, edges: np.ndarray) -> np.ndarray:
        src = edges >> self._node_shift
        in_top_k = np.ones(len(edges), bool)
        in_top_k[self.degree :] = src[self.degree :] != src[: -self.degree]
        return edges[in_top_k]


def _build_shard_graph(
    dimensions: int, degree: int, max_rounds: int, shard: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if not (batches := list(shard)):
        return
    nodes = pa.Table.from_batches(batches).sort_by("node")
    vectors = to_single_precision(as_matrix(nodes["vector"], dimensions))
    count = len(nodes)
    edges = _Edges(count, degree)
    rng = np.random.default_rng(0)
    long_links = np.empty((count, _LONG_RANGE_LINKS), np.int32)
    for link_idx in range(_LONG_RANGE_LINKS):
        order = rng.permutation(count)
        long_links[order, link_idx] = np.roll(order, 1)
        for group in np.array_split(order, math.ceil(count / _RANDOM_GROUP_SIZE)):
            _join_random_group(edges, vectors, group)
    for _ in range(max_rounds):
        if edges.choose() <= _CONVERGENCE_THRESHOLD * degree * count:
            break
        _local_join(edges, vectors)
    edges.choose()
    links = np.hstack([edges.introduce()[0], long_links])
    adjacency_lists = list_array(
        links[links >= 0], lengths_to_offsets((links >= 0).sum(axis=1))
    )
    yield from nodes.append_column("neighbours", adjacency_lists).to_batches(
        len(batches[0])
    )


def _join_random_group(edges: _Edges, vectors: np.ndarray, group: np.ndarray) -> None:
    """Propose edges from each node to its top-k neighbours within the group."""
    scores = vectors[group] @ vectors[group].T
    k = min(edges.degree, len(group) - 1)
    np.fill_diagonal(scores, -np.inf)
    top_k = np.argpartition(-scores, k, axis=1)[:, :k]
    edges.propose(
        np.repeat(group, k),
        group[top_k].ravel(),
        np.take_along_axis(scores, top_k, axis=1).ravel(),
    )


def _local_join(edges: _Edges, vectors: np.ndarray) -> None:
    """Compare each pivot's neighbours pairwise and propose the new pairs that outscore the source node's worst edge."""
    neighbours, is_new = edges.introduce()
    sizes = (
        (neighbours >= 0) * np.arange(1, neighbours.shape[1] + 1, dtype=np.int32)
    ).max(axis=1)
    # Padding (-1) indexes this trailing NaN row, whose scores never exceed a threshold.
    vectors = np.vstack([vectors, np.full_like(vectors[:1], np.nan)])
    for pivots in np.array_split(
        np.argsort(sizes, kind="stable"), math.ceil(len(sizes) / _PIVOT_BATCH_SIZE)
    ):
        width = sizes[pivots[-1]]
        candidates = neighbours[pivots, :width]
        is_new_candidate = is_new[pivots, :width]
        candidate_vectors = vectors.take(candidates, axis=0)
        scores = candidate_vectors @ candidate_vectors.mT
        improved = np.flatnonzero(scores > edges.to_beat[candidates][:, :, None])
        src_idx = improved // width
        dst_idx = improved // width**2 * width + improved % width
        src = candidates.take(src_idx)
        dst = candidates.take(dst_idx)
        is_new_pair = (
            is_new_candidate.take(src_idx) | is_new_candidate.take(dst_idx)
        ) & (src != dst)
        edges.propose(
            src[is_new_pair], dst[is_new_pair], scores.take(improved[is_new_pair])
        )
