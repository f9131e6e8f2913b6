"""Link all 64-bit codes that are within a given Hamming distance of each other.

Two passes over the codes compute the bit partitions and the candidate count estimates. Each code is then shuffled to
the cells that index it and the cells it probes, where candidates are verified. Skewed cells are split into tiles, and
each task reduces its matching pairs to a spanning forest, so a cluster of similar codes never expands into all pairs.
"""

from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from thermotrail.llm.arrays import (
    segment_counts,
    batch_by_budget,
    offsets_to_segment_ids,
    concat_ranges,
    run_offsets,
)
from thermotrail.llm.pigeonhole import (
    BitPartitions,
    unpack_bits,
    choose_partition_count,
    group_correlated_bits,
    histograms,
)
from thermotrail.llm.staging import finish_pass
from thermotrail.operators.components import star_links
from thermotrail.session import shuffle_tasks
from thermotrail.sources.schemas import empty_dataframe

_CANDIDATE_BATCH_SIZE = 2**19


def link_close_codes(
    codes: DataFrame,
    max_distance: int,
    partitions: int | None = None,
    tile_codes: int = 2048,
) -> DataFrame:
    """Return edges (``child``, ``parent``) with the same connected components as all pairs within ``max_distance``.

    ``codes`` must be materialized, with distinct, non-null values in ``code``. The number of bit ``partitions`` defaults
    to a value based on the row count. Neither it nor ``tile_codes`` affects the connected components.
    """
    spark = codes.sparkSession
    codes = codes.select("code")
    if not (num_codes := codes.count()):
        return empty_dataframe(spark, {"child": "long", "parent": "long"})
    partitions = partitions or choose_partition_count(num_codes, max_distance)
    bit_groups = group_correlated_bits(
        _aggregate_counts(codes, _count_bit_cooccurrences), num_codes, partitions
    )
    bit_partitions = BitPartitions(
        bit_groups,
        _aggregate_counts(codes, partial(histograms, partitions=bit_groups)),
        max_distance,
    )

    # Rows are tiny relative to their processing cost, so set the number of tasks explicitly.
    num_tasks = shuffle_tasks(spark)
    repartitioned_df = codes.repartition(num_tasks, "code")
    entries_df = repartitioned_df.mapInArrow(
        partial(_entries, bit_partitions), "cell long, probes boolean, code long"
    )
    tiles_df = (
        _tile_skewed_cells(entries_df, tile_codes)
        .repartition(num_tasks, "tile")
        .sortWithinPartitions("tile")
    )
    return finish_pass(
        tiles_df.mapInArrow(
            partial(_verify_candidates, max_distance), "child long, parent long"
        ),
        "close-codes",
    )


def _aggregate_counts(
    codes: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray]
) -> np.ndarray:
    """Sum the fixed-shape count arrays returned by ``count_fn`` over all codes."""
    total = count_fn(np.empty(0, np.uint64))

    def compute_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        counts = np.ravel(sum(count_fn(_as_uint64(batch["code"])) for batch in batches))
        indices = np.flatnonzero(counts)
        yield pa.record_batch({"place": indices, "count": counts[indices]})

    sums = (
        codes.mapInArrow(compute_partial_counts, "place long, count long")
        .groupBy("place")
        .sum("count")
        .toArrow()
    )
    total.put(sums[0].to_numpy(), sums[1].to_numpy())
    return total


def _count_bit_cooccurrences(codes: np.ndarray) -> np.ndarray:
    bits = unpack_bits(codes).astype(np.float64)
    return (bits.T @ bits).astype(np.int64)


def _as_uint64(column: pa.Array) -> np.ndarray:
    return column.to_numpy().view(np.uint64)


def _entries(
    holes: BitPartitions, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for is_probe, assign_cells in ((False, holes.homes), (True, holes.probes)):
            for cells, codes in assign_cells(_as_uint64(batch["code"])):
                flags = np.full(len(cells), is_probe)
                yield pa.record_batch(
                    {
                        "cell": cells.view(np.int64),
                        "probes": flags,
                        "code": codes.view(np.int64),
                    }
                )


def _tile_skewed_cells(entries_df: DataFrame, tile_codes: int) -> DataFrame:
    """Split skewed cells into tile grids, replicating each indexed code across a row and each probe down a column."""
    axis_filters = {"rows": ~F.col("probes"), "columns": F.col("probes")}
    grid_dims = (
        F.greatest(F.ceil(F.count_if(cond) / tile_codes), F.lit(1)).alias(name)
        for name, cond in axis_filters.items()
    )
    skewed_df = finish_pass(
        entries_df.groupBy("cell").agg(*grid_dims).filter("rows * columns > 1"),
        "crowded-cells",
    )
    # The skewed cells are materialized, so Spark broadcasts them if they are few and splits the skewed join otherwise.
    joined_df = entries_df.join(skewed_df, "cell", "left").fillna(1, list(axis_filters))
    replicated_df = joined_df.selectExpr(
        "*",
        "pmod(xxhash64(code), if(probes, columns, rows)) AS own",
        "explode(sequence(0, if(probes, rows, columns) - 1)) AS other",
    )
    return replicated_df.selectExpr(
        "xxhash64(cell, if(probes, other, own), if(probes, own, other)) AS tile",
        "probes",
        "code",
    )


def _verify_candidates(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in _align_batches_to_tiles(batches):
        tile_offsets = run_offsets(batch["tile"].to_numpy())
        codes = batch["code"].to_numpy()
        is_probe = batch["probes"].to_numpy(zero_copy_only=False)
        probes = codes[is_probe]
        indexed = codes[~is_probe]
        probe_tiles = offsets_to_segment_ids(tile_offsets)[is_probe]
        indexed_counts = segment_counts(~is_probe, tile_offsets)
        starts = (np.cumsum(indexed_counts) - indexed_counts)[probe_tiles]
        candidate_counts = indexed_counts[probe_tiles]
        edges = []
        for chunk in batch_by_budget(candidate_counts, _CANDIDATE_BATCH_SIZE):
            left = np.repeat(probes[chunk], candidate_counts[chunk])
            right = indexed[concat_ranges(starts[chunk], candidate_counts[chunk])]
            # Each pair is found in both directions, so keep only one.
            is_match = (
                np.bitwise_count((left ^ right).view(np.uint64)) <= max_distance
            ) & (left > right)
            if is_match.any():
                edges = [
                    star_links(
                        [
                            *edges,
                            pa.record_batch(
                                {"child": left[is_match], "parent": right[is_match]}
                            ),
                        ]
                    )
                ]
        yield from edges


def _align_batches_to_tiles(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Rebatch sorted rows so that no tile spans a batch boundary."""
    pending = []
    for batch in batches:
        rows = pa.concat_batches([*pending, batch])
        last_tile_start = run_offsets(rows["tile"].to_numpy())[-2]
        yield rows[:last_tile_start]
        pending = [rows[last_tile_start:]]
    yield from pending
