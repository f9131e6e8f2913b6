"""Connected components of a graph given as an edge list.

This alternates the large-star and small-star operations of Kiveris et al. (2014), which converge in a number of
iterations polylogarithmic in the graph's size. Each task also merges its partition's edges in bounded chunks,
which shortens long paths by many hops per iteration.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermotrail.operators.lookup import salted_join
from thermotrail.sources.scratch import materialize

_MAX_EDGES_IN_MEMORY = 1_000_000


def with_components(nodes: DataFrame, id_col: str, edges: DataFrame) -> DataFrame:
    """Add ``component``: the smallest id in the connected component of the node in ``id_col``.

    ``edges`` has two columns of non-null string or integer ids. Direction and duplicates are ignored. Edges are
    merged map-side, so only one forest per task is shuffled.
    """
    links = _merge_within_partitions(edges.toDF("child", "parent"))
    while not _is_star_forest(links):
        links = _merge_within_partitions(
            _link_to_grandparents(links)
            .repartition("child")
            .sortWithinPartitions("child")
        )
    labelled = nodes.join(links.withColumnRenamed("child", id_col), id_col, "left")
    return labelled.withColumn("component", F.coalesce("parent", id_col)).drop("parent")


def _merge_within_partitions(links: DataFrame) -> DataFrame:
    """Merge links locally so every parent id is smaller than its child's, with at most one link per child and chunk."""
    id_type = links.dtypes[0][1]
    return materialize(
        links.mapInArrow(_link_to_smallest, f"child {id_type}, parent {id_type}"),
        "links",
    )


def _link_to_grandparents(links: DataFrame) -> DataFrame:
    grandparents = (
        links.groupBy("child").agg(F.min("parent")).toDF("parent", "grandparent")
    )
    joined = salted_join(links, grandparents, "parent", spread_by="child")
    return joined.selectExpr("child", "coalesce(grandparent, parent) AS parent")


def _is_star_forest(links: DataFrame) -> bool:
    """Return whether each child has exactly one parent and every parent is a root."""
    roles = links.selectExpr("stack(2, child, true, parent, false) AS (id, is_child)")
    node_status = roles.groupBy("id").agg(
        F.expr("count(*) > 1 AND bool_or(is_child) AS unsettled")
    )
    return node_status.filter("unsettled").isEmpty()


def _link_to_smallest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    chunk, num_edges = [], 0
    for batch in batches:
        chunk.append(batch)
        num_edges += batch.num_rows
        if num_edges >= _MAX_EDGES_IN_MEMORY:
            yield star_links(chunk)
            chunk, num_edges = [], 0
    if chunk:
        yield star_links(chunk)


def star_links(edges: Sequence[pa.RecordBatch]) -> pa.RecordBatch:
    """Reduce in-memory edges to one link per non-root node, from ``child`` to the smallest id in its component."""
    endpoints = pa.chunked_array(
        [batch.column(side) for side in (0, 1) for batch in edges]
    )
    ids = endpoints.unique().sort()
    src, dst = pc.index_in(endpoints, ids).to_numpy().reshape(2, -1)

    root = np.arange(len(ids))
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    children = np.flatnonzero(root != np.arange(len(ids)))
    return pa.record_batch(
        {"child": ids.take(children), "parent": ids.take(root[children])}
    )
