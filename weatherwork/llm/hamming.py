"""Hamming-distance similarity join on 64-bit codes, using the general pigeonhole principle.

Split the bits into m partitions and assign each a threshold of at least -1, so that the
thresholds sum to d - m + 1. Two codes within distance d are then within the threshold on
at least one partition (Qin et al., 2018). Any such allocation finds every match, so each
code uses the one with the fewest estimated candidates, skipping partitions where it has
many collisions.
"""

from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from weatherwork.llm.arrays import (
    Batches,
    expand_ranges,
    slice_by_weight,
    aggregate_counts,
    rebatch_by_key,
)
from weatherwork.llm.components import find_local_roots
from weatherwork.operators.joins import salt_skewed_keys, repartition_by_row_count

BITS = 64
# Candidate counts are estimated from a histogram per bit partition, XOR-folded to this many bits.
HISTOGRAM_BITS = 16
# Shuffling a probe takes about as long as verifying this many candidates.
PROBE_COST = 20
LARGEST_THRESHOLD = 3
# With at least this many codes, two wide bit partitions are cheaper than three narrow ones.
WIDE_PARTS_FROM = 2**27
TILE_ROWS = 1_000
PAIRS_AT_ONCE = 2**20


class BitPartition(NamedTuple):
    """A subset of the bit positions of a code."""

    positions: list[int]

    @property
    def mask(self) -> np.int64:
        """The bitmask that selects this partition's bits."""
        return np.uint64(sum(1 << position for position in self.positions)).astype(
            np.int64
        )

    def flips(self, threshold: int) -> np.ndarray:
        """Return all XOR masks that flip at most `threshold` of this partition's bits."""
        subsets = (
            subset
            for n in range(threshold + 1)
            for subset in combinations(self.positions, n)
        )
        return np.array(
            [BitPartition(list(subset)).mask for subset in subsets], dtype=np.int64
        )

    def cells(self, codes: np.ndarray) -> np.ndarray:
        """Return each code's histogram bin. Flipping a partition bit flips one bit of the bin."""
        bins = np.zeros(len(codes), dtype=np.int64)
        for bit_idx, position in enumerate(self.positions):
            bins ^= ((codes >> position) & 1) << (bit_idx % HISTOGRAM_BITS)
        return bins

    def costs(self, histogram: np.ndarray) -> np.ndarray:
        """Estimate the search cost per code, indexed by [threshold + 1, histogram bin]."""
        # Unrelated codes are spread uniformly, so counts above the median indicate real clusters.
        baseline = np.median(histogram)
        cost_per_probe = PROBE_COST + baseline * len(histogram) / 2 ** len(
            self.positions
        )
        cost_by_radius = np.zeros((LARGEST_THRESHOLD + 2, len(histogram)))
        cost_by_radius[1] = np.maximum(histogram - baseline, 0) + cost_per_probe
        for bit_idx in range(len(self.positions)):
            neighbor_bins = np.arange(len(histogram)) ^ (
                1 << (bit_idx % HISTOGRAM_BITS)
            )
            cost_by_radius[2:] += cost_by_radius[1:-1].take(neighbor_bins, axis=1)
        return cost_by_radius.cumsum(axis=0).astype(np.float32)


def find_hamming_edges(codes: DataFrame, max_distance: int) -> DataFrame:
    """Return edges (`node`, `other`) that transitively connect codes within `max_distance` bits.

    `codes` must be materialized, with distinct longs in `node`. Skewed buckets are salted
    into tiles, and each task emits a spanning forest of the pairs it verifies.
    """
    if not 0 <= max_distance < BITS:
        raise ValueError(f"max_distance must lie between 0 and {BITS - 1}")
    codes = codes.select("node")
    n_codes, correlations = compute_bit_correlations(codes)
    n_parts = max(3 if n_codes < WIDE_PARTS_FROM else 2, max_distance // 2 + 1)
    parts = partition_bits(correlations, n_parts)
    cost_tables = [
        part.costs(counts)
        for part, counts in zip(parts, _compute_histograms(codes, parts))
    ]
    broadcast_costs = codes.sparkSession.sparkContext.broadcast(cost_tables)
    flip_masks = [
        [part.flips(t) for t in range(LARGEST_THRESHOLD + 1)] for part in parts
    ]

    def emit_probes(batches: Batches) -> Batches:
        for batch in batches:
            nodes = batch["node"].to_numpy()
            costs = [
                table[:, part.cells(nodes)]
                for part, table in zip(parts, broadcast_costs.value)
            ]
            for part_idx, thresholds in enumerate(
                allocate_thresholds(costs, max_distance)
            ):
                for threshold, masks in enumerate(flip_masks[part_idx]):
                    probe_nodes = nodes[thresholds == threshold]
                    yield from _generate_probes(
                        probe_nodes, part_idx, parts[part_idx], masks
                    )

    signatures = F.array(*(F.col("node").bitwiseAND(int(part.mask)) for part in parts))
    index = codes.select(F.posexplode(signatures).alias("part", "signature"), "node")
    probes = codes.mapInArrow(emit_probes, "part int, signature long, node long")
    probes, index, join_keys = salt_skewed_keys(
        probes, index, ["part", "signature"], TILE_ROWS
    )
    tile = F.xxhash64(*join_keys).alias("tile")
    tiles = probes.select(tile, "node", F.lit(True).alias("is_probe")).union(
        index.select(tile, "node", F.lit(False))
    )
    return (
        repartition_by_row_count(tiles, ["tile"])
        .sortWithinPartitions("tile")
        .mapInArrow(
            lambda batches: _verify_candidates(batches, max_distance),
            "node long, other long",
        )
    )


def compute_bit_correlations(codes: DataFrame) -> tuple[int, np.ndarray]:
    """Return the number of codes and the absolute correlation matrix of their bits."""

    def count_cooccurrences(batches: Batches, counts: np.ndarray) -> None:
        for batch in batches:
            bits = np.ones((len(batch), BITS + 1))
            bits[:, :BITS] = (batch["node"].to_numpy()[:, None] >> np.arange(BITS)) & 1
            counts += (bits.T @ bits).astype(np.int64)

    totals = aggregate_counts(codes, count_cooccurrences, (BITS + 1, BITS + 1))
    frequencies = totals / max(totals[-1, -1], 1)
    covariances = frequencies[:BITS, :BITS] - np.outer(
        frequencies[-1, :BITS], frequencies[-1, :BITS]
    )
    std_devs = np.sqrt(np.maximum(covariances.diagonal(), 1e-12))
    return int(totals[-1, -1]), np.abs(covariances) / np.outer(std_devs, std_devs)


def partition_bits(correlations: np.ndarray, n_parts: int) -> list[BitPartition]:
    """Build evenly sized bit partitions by greedily adding the most correlated unassigned bit.

    This concentrates skew in a few partitions, where codes in hot buckets can use a low threshold.
    """
    unassigned, parts = list(range(BITS)), []
    for remaining_parts in range(n_parts, 0, -1):
        selected: list[int] = []
        for _ in range(len(unassigned) // remaining_parts):
            affinity = correlations[np.ix_(unassigned, selected or unassigned)].sum(
                axis=1
            )
            selected.append(unassigned.pop(affinity.argmax()))
        parts.append(BitPartition(selected))
    return parts


def allocate_thresholds(costs: list[np.ndarray], max_distance: int) -> np.ndarray:
    """Return the minimum-cost valid thresholds, indexed by [bit partition, code].

    `costs[part][threshold + 1]` holds the cost for each code. A threshold of t uses t + 1
    units of a budget of `max_distance + 1`. The dynamic programming state `min_cost[u]` is
    the lowest cost of allocating u units to the partitions processed so far.
    """
    budget = max_distance + 1
    n_codes = costs[0].shape[1]
    min_cost = np.full((budget + 1, n_codes), np.inf)
    min_cost[0], backpointers = 0, []
    for part_costs in costs:
        candidate_costs = np.full((len(part_costs), *min_cost.shape), np.inf)
        for units, cost in enumerate(part_costs[: budget + 1]):
            candidate_costs[units, units:] = min_cost[: budget + 1 - units] + cost
        min_cost = candidate_costs.min(axis=0)
        backpointers.append(candidate_costs.argmin(axis=0))
    remaining = np.full(n_codes, budget)
    thresholds = []
    for best_units in reversed(backpointers):
        units = best_units[remaining, np.arange(n_codes)]
        thresholds.append(units - 1)
        remaining -= units
    return np.array(thresholds[::-1])


def _compute_histograms(codes: DataFrame, parts: list[BitPartition]) -> np.ndarray:
    def update_histograms(batches: Batches, histograms: np.ndarray) -> None:
        for batch in batches:
            for part, histogram in zip(parts, histograms):
                np.add.at(histogram, part.cells(batch["node"].to_numpy()), 1)

    return aggregate_counts(codes, update_histograms, (len(parts), 2**HISTOGRAM_BITS))


def _generate_probes(
    nodes: np.ndarray, part_idx: int, part: BitPartition, flip_masks: np.ndarray
) -> Batches:
    chunk_size = max(PAIRS_AT_ONCE // len(flip_masks), 1)
    for start in range(0, len(nodes), chunk_size):
        chunk = nodes[start : start + chunk_size]
        signatures = ((chunk & part.mask)[:, None] ^ flip_masks).ravel()
        part_indices = np.full(len(signatures), part_idx, dtype=np.int32)
        yield pa.record_batch(
            {
                "part": part_indices,
                "signature": signatures,
                "node": np.repeat(chunk, len(flip_masks)),
            }
        )


def _verify_candidates(batches: Batches, max_distance: int) -> Batches:
    """Compare each probe with its tile's indexed codes and emit a spanning forest of the matches."""
    for batch in rebatch_by_key(batches, "tile"):
        tiles = batch["tile"].to_numpy()
        nodes = batch["node"].to_numpy()
        is_probe = batch["is_probe"].to_numpy(zero_copy_only=False)
        probe_nodes = nodes[is_probe]
        index_nodes = nodes[~is_probe]
        starts = np.searchsorted(tiles[~is_probe], tiles[is_probe], side="left")
        counts = (
            np.searchsorted(tiles[~is_probe], tiles[is_probe], side="right") - starts
        )
        for chunk in slice_by_weight(counts, PAIRS_AT_ONCE):
            left = np.repeat(probe_nodes[chunk], counts[chunk])
            right = index_nodes[expand_ranges(starts[chunk], counts[chunk])]
            distance = np.bitwise_count((left ^ right).view(np.uint64))
            is_match = (left > right) & (distance <= max_distance)
            matched_nodes, roots = find_local_roots(left[is_match], right[is_match])
            yield pa.record_batch({"node": matched_nodes, "other": roots})
