"""Hamming search over in-memory codes using the generalised pigeonhole principle (Qin et al., 2018).

Split the 64 bits into partitions and give partition ``i`` a threshold ``t[i] >= -1``, such that the sum of ``t[i] + 1``
exceeds the search distance. Any code within that distance is then within the threshold in at least one partition.
Thresholds are chosen per code, to avoid the partitions where that code would generate many candidates.
"""

import math
from collections.abc import Iterator, Sequence
from itertools import combinations

import numpy as np

from thermotrail.llm.arrays import mix64

BITS = 64
HISTOGRAM_BITS = 16

# Shuffling one probe costs about as much as verifying this many candidates.
_PROBE_COST = 100
_PROBE_BATCH_SIZE = 2**18


def unpack_bits(codes: np.ndarray) -> np.ndarray:
    """Unpack each code into a row of 64 bits, least significant first."""
    return np.unpackbits(codes.astype("<u8").view(np.uint8), bitorder="little").reshape(
        -1, BITS
    )


def choose_partition_count(codes: int, max_distance: int) -> int:
    """Return the lowest-cost partition count, assuming uniform codes. More codes favour fewer, wider partitions."""

    def estimate_cost(count: int) -> float:
        width = BITS // count
        num_probes = sum(
            _hamming_ball_size(width, len(chunk) - 1)
            for chunk in np.array_split(range(max_distance + 1), count)
        )
        return num_probes * (_PROBE_COST + codes / 2**width)

    return min(range(2, max(2, max_distance) + 1), key=estimate_cost)


def group_correlated_bits(
    cooccurrence: np.ndarray, codes: int, num_partitions: int
) -> list[np.ndarray]:
    """Group bits into equal-width partitions. ``cooccurrence`` counts the codes that have each pair of bits set.

    Correlated bits go into the same partition. This confines skew to a few partitions, which the thresholds can avoid.
    """
    mean = np.diag(cooccurrence) / codes
    std = np.sqrt(mean * (1 - mean))
    covariance = cooccurrence / codes - np.outer(mean, mean)
    scale = np.outer(std, std)
    correlation = np.divide(
        np.abs(covariance), scale, out=np.ones_like(scale), where=scale > 0
    )
    np.fill_diagonal(correlation, 0)
    unassigned, partitions = list(range(BITS)), []
    for slots in np.array_split(range(BITS), num_partitions):
        members = [
            unassigned.pop(
                correlation[np.ix_(unassigned, unassigned)].max(axis=1).argmax()
            )
        ]
        while len(members) < len(slots):
            members.append(
                unassigned.pop(
                    correlation[np.ix_(unassigned, members)].sum(axis=1).argmax()
                )
            )
        partitions.append(np.array(members))
    return partitions


def histograms(codes: np.ndarray, partitions: Sequence[np.ndarray]) -> np.ndarray:
    """Compute a histogram of values for each section, which is up to ``HISTOGRAM_BITS`` bits of a partition."""
    bits = unpack_bits(codes)
    sections = (
        section for partition in partitions for section in _split_partition(partition)
    )
    return np.stack(
        [
            np.bincount(_values(bits, section), minlength=2**HISTOGRAM_BITS)
            for section in sections
        ]
    )


class BitPartitions:
    """Bit partitions with fixed-size lookup tables that estimate the candidate count for each threshold."""

    def __init__(
        self, partitions: Sequence[np.ndarray], counts: np.ndarray, max_distance: int
    ):
        self._partitions = partitions
        self._max_distance = max_distance
        tables = (_counts_by_distance(histogram, max_distance) for histogram in counts)
        self._tables = [
            [(section, next(tables)) for section in _split_partition(partition)]
            for partition in partitions
        ]

    def thresholds(self, codes: np.ndarray) -> np.ndarray:
        """Find each code's lowest-cost thresholds, one column per partition, by dynamic programming over the budget."""
        budget = self._max_distance + 1
        bits = unpack_bits(codes)
        min_costs, choices = np.full((len(codes), budget + 1), np.inf), []
        min_costs[:, 0] = 0
        for partition_idx in range(len(self._partitions)):
            costs = self._costs(bits, partition_idx)
            options = [
                min_costs[:, allocated::-1] + costs[:, : allocated + 1]
                for allocated in range(budget + 1)
            ]
            choices.append(
                np.column_stack([option.argmin(axis=1) for option in options])
            )
            min_costs = np.column_stack([option.min(axis=1) for option in options])
        remaining = np.full(len(codes), budget)
        allocations = []
        for choice in reversed(choices):
            allocations.insert(0, choice[np.arange(len(codes)), remaining])
            remaining = remaining - allocations[0]
        return np.column_stack(allocations) - 1

    def homes(self, codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (cells, codes) arrays for each partition, giving the single cell where each code is indexed."""
        for partition_idx in range(len(self._partitions)):
            yield self._cells(codes, partition_idx), codes

    def probes(self, codes: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Yield (cells, codes) arrays covering every cell within one of a code's thresholds."""
        for partition_idx, thresholds in enumerate(self.thresholds(codes).T):
            for distance in range(thresholds.max(initial=-1) + 1):
                bit_subsets = combinations(
                    self._partitions[partition_idx].tolist(), distance
                )
                masks = np.array(
                    [sum(1 << bit for bit in subset) for subset in bit_subsets],
                    np.uint64,
                )
                query_codes = codes[thresholds >= distance]
                for batch in np.array_split(
                    query_codes, 1 + len(query_codes) * len(masks) // _PROBE_BATCH_SIZE
                ):
                    yield self._cells(
                        (batch[:, None] ^ masks).ravel(), partition_idx
                    ), np.repeat(batch, len(masks))

    def _cells(self, codes: np.ndarray, partition_idx: int) -> np.ndarray:
        mask = np.uint64(
            sum(1 << bit for bit in self._partitions[partition_idx].tolist())
        )
        return mix64(codes & mask) + np.uint64(partition_idx)

    def _costs(self, bits: np.ndarray, partition_idx: int) -> np.ndarray:
        """Estimate the cost of each threshold, starting at -1. Assumes that a partition's sections are independent."""
        (section, table), *other_sections = self._tables[partition_idx]
        candidates = table[_values(bits, section)].astype(np.float64)
        distances = range(self._max_distance + 1)
        for section, table in other_sections:
            probs = table[_values(bits, section)] / table[:, 0].sum()
            candidates = np.column_stack(
                [
                    (candidates[:, d::-1] * probs[:, : d + 1]).sum(axis=1)
                    for d in distances
                ]
            )
        num_probes = np.array(
            [
                _hamming_ball_size(len(self._partitions[partition_idx]), threshold)
                for threshold in distances
            ],
            np.float64,
        )
        return np.column_stack(
            [np.zeros(len(bits)), candidates.cumsum(axis=1) + _PROBE_COST * num_probes]
        )


def _hamming_ball_size(width: int, radius: int) -> int:
    return sum(math.comb(width, distance) for distance in range(radius + 1))


def _split_partition(partition: np.ndarray) -> list[np.ndarray]:
    return np.array_split(partition, math.ceil(len(partition) / HISTOGRAM_BITS))


def _values(bits: np.ndarray, section: np.ndarray) -> np.ndarray:
    return bits[:, section] @ (1 << np.arange(len(section)))


def _counts_by_distance(histogram: np.ndarray, max_distance: int) -> np.ndarray:
    """For each value, count the codes at each exact Hamming distance from 0 to ``max_distance``."""
    table = np.zeros((len(histogram), max_distance + 1), np.float32)
    values = np.arange(len(histogram))
    table[:, 0] = histogram
    for bit in range(HISTOGRAM_BITS):
        table[:, 1:] += table[values ^ (1 << bit), :-1]
    return table
