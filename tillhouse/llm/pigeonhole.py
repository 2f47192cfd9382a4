"""Hamming-distance similarity join on 64-bit fingerprints using the generalised pigeonhole principle (Qin et al., 2018).

Split the bits into ``m`` parts and assign each a threshold of at least -1, so that they sum to ``distance - m + 1``.
Any two fingerprints within ``distance`` then differ by no more than the threshold in at least one part. Every such
allocation finds all matches, so each fingerprint uses the one with the lowest estimated cost: it skips parts where
it falls in a hot bucket and compensates with a larger search radius in other parts.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import combinations
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    posexplode,
    sequence,
    xxhash64,
)

from tillhouse.llm.tasks import (
    Batches,
    map_arrow_partitions,
    run_ids_and_positions,
    slices_by_weight,
    sum_batch_counts,
)
from tillhouse.operators.joins import skew_join
from tillhouse.scratch import materialize

FINGERPRINT_BITS = 64
TILE_SIZE = 256

# Shuffling a probe costs about as much as verifying this many candidates.
_PROBE_COST = 10
_PAIRS_PER_BATCH = 1 << 20
_HISTOGRAM_BITS = 16


@dataclass(frozen=True)
class SearchPlan:
    """The bit positions of each part, plus per-value neighbour counts by Hamming distance for each half of a part."""

    distance: int
    fingerprints: int
    parts: list[list[int]]
    neighbourhoods: list[np.ndarray]

    @classmethod
    def fit(cls, fingerprints_df: DataFrame, distance: int) -> Self:
        """Build a plan from all ``fingerprint`` values. Collects fixed-size statistics (a few MB) to the driver."""

        def count_bit_pairs(batch: pa.RecordBatch) -> np.ndarray:
            bits = (
                _fingerprints(batch)[:, None]
                >> np.arange(FINGERPRINT_BITS, dtype=np.uint64)
                & 1
            ).astype(np.float64)
            return (bits.T @ bits).astype(np.int64)

        total = fingerprints_df.count()
        cooccurrence = sum_batch_counts(
            fingerprints_df, count_bit_pairs, (FINGERPRINT_BITS, FINGERPRINT_BITS)
        ) / max(total, 1)
        parts = group_correlated_bits(cooccurrence, part_count(total, distance))
        halves = [half for part in parts for half in _split_in_half(part)]

        def count_values(batch: pa.RecordBatch) -> np.ndarray:
            values = _fingerprints(batch)
            return np.stack(
                [
                    np.bincount(_project(values, half), minlength=1 << _HISTOGRAM_BITS)
                    for half in halves
                ]
            )

        histograms = sum_batch_counts(
            fingerprints_df, count_values, (len(halves), 1 << _HISTOGRAM_BITS)
        )
        neighbour_counts = [
            _count_by_hamming_distance(counts[: 1 << len(half)], distance)
            for counts, half in zip(histograms, halves, strict=True)
        ]
        return cls(distance, total, parts, neighbour_counts)

    def costs(self, values: np.ndarray) -> np.ndarray:
        """Estimate the search cost, indexed by ``[part, threshold + 1, value]``.

        This is the probe cost plus the expected candidate count, assuming the two halves of a part are independent.
        """
        costs = np.zeros((len(self.parts), self.distance + 2, len(values)))
        for part_idx, part in enumerate(self.parts):
            low, high = (
                self.neighbourhoods[2 * part_idx + half_idx][:, _project(values, half)]
                for half_idx, half in enumerate(_split_in_half(part))
            )
            for radius in range(self.distance + 1):
                candidates = (
                    sum(
                        low[low_radius] * high[radius - low_radius]
                        for low_radius in range(radius + 1)
                    )
                    / self.fingerprints
                )
                costs[part_idx, radius + 1] = candidates + _PROBE_COST * math.comb(
                    len(part), radius
                )
        return costs.cumsum(axis=1)

    def probes(self, values: np.ndarray) -> Iterator[list]:
        """Yield batches of probes as three columns: part index, bucket and query fingerprint."""
        for part_idx, (part, thresholds) in enumerate(
            zip(self.parts, allocate_thresholds(self.costs(values)), strict=True)
        ):
            for radius in range(thresholds.max(initial=-1) + 1):
                flip_masks = np.array(
                    [_mask(bits) for bits in combinations(part, radius)], np.int64
                )
                queries = values[thresholds >= radius].view(np.int64)
                for chunk in slices_by_weight(
                    np.full(len(queries), len(flip_masks)), _PAIRS_PER_BATCH
                ):
                    buckets = (
                        (queries[chunk, None] & _mask(part)) ^ flip_masks
                    ).ravel()
                    yield [
                        np.full(len(buckets), part_idx),
                        buckets,
                        np.repeat(queries[chunk], len(flip_masks)),
                    ]


def find_near_duplicate_edges(
    fingerprints_df: DataFrame, distance: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return edges with the same connected components as the graph of all fingerprint pairs within ``distance``.

    The input must be materialized and have distinct ``fingerprint`` values. Every candidate pair is verified.
    Buckets with more than ``tile_size`` members are salted into tiles, with their probes replicated to each tile.
    Each task reduces its edges to a spanning forest, so a dense cluster neither overloads a single task nor
    produces a row for every pair.
    """
    if not 0 <= distance < FINGERPRINT_BITS // 2:
        raise ValueError(f"the distance must be from 0 to {FINGERPRINT_BITS // 2 - 1}")
    plan = SearchPlan.fit(fingerprints_df, distance)
    broadcast_plan = fingerprints_df.sparkSession.sparkContext.broadcast(plan)

    def generate_probes(batches: Batches) -> Iterator[list]:
        for batch in batches:
            yield from broadcast_plan.value.probes(_fingerprints(batch))

    fingerprint = col("fingerprint")
    bucket_keys = ["part", "bucket"]
    num_tiles = coalesce("tiles", lit(1))
    buckets = array(*[fingerprint.bitwiseAND(lit(_mask(part))) for part in plan.parts])
    members = fingerprints_df.select(
        posexplode(buckets).alias(*bucket_keys), fingerprint
    )
    tile_counts = members.groupBy(*bucket_keys).agg(
        ceil(count("*") / tile_size).alias("tiles")
    )
    hot_buckets = materialize(tile_counts.filter("tiles > 1"))

    def assign_tiles(df: DataFrame, tile: Column, is_probe: bool) -> DataFrame:
        with_tile_counts = skew_join(
            df,
            hot_buckets,
            bucket_keys,
            skewed_like=members,
            scatter_by=["fingerprint"],
        )
        cell = xxhash64(*bucket_keys, "tile").alias("cell")
        return with_tile_counts.withColumn("tile", tile).select(
            cell, lit(is_probe).alias("is_probe"), fingerprint
        )

    probes = map_arrow_partitions(
        fingerprints_df, generate_probes, "part int, bucket long, fingerprint long"
    )
    members_and_probes = assign_tiles(
        members, pmod(xxhash64(fingerprint), num_tiles), is_probe=False
    ).union(
        assign_tiles(probes, explode(sequence(lit(0), num_tiles - 1)), is_probe=True)
    )
    sorted_df = members_and_probes.repartition("cell").sortWithinPartitions(
        "cell", "is_probe"
    )
    return map_arrow_partitions(
        sorted_df,
        lambda batches: _verify_candidates(batches, distance),
        "node long, root long",
    )


def part_count(num_fingerprints: int, distance: int) -> int:
    """Return the lowest-cost number of parts for uniformly distributed values. More values need fewer, wider parts."""

    def estimate_cost(num_parts: int) -> float:
        width = FINGERPRINT_BITS // num_parts
        radius_limits = [
            (distance + 1 + part_idx) // num_parts for part_idx in range(num_parts)
        ]
        num_probes = sum(
            math.comb(width, radius)
            for limit in radius_limits
            for radius in range(limit)
        )
        return num_probes * (_PROBE_COST + num_fingerprints / 2**width)

    return min(range(2, max(distance, 2) + 1), key=estimate_cost)


def group_correlated_bits(cooccurrence: np.ndarray, num_parts: int) -> list[list[int]]:
    """Greedily group correlated bits into parts of near-equal width.

    ``cooccurrence[i, j]`` is the fraction of fingerprints in which bits ``i`` and ``j`` are both set.
    """
    bit_means = cooccurrence.diagonal()
    stddev = np.sqrt(bit_means * (1 - bit_means)) + 1e-9
    correlation = np.abs(cooccurrence - np.outer(bit_means, bit_means)) / np.outer(
        stddev, stddev
    )
    unassigned = list(range(FINGERPRINT_BITS))
    groups = []
    for remaining_parts in range(num_parts, 0, -1):
        group = []
        for _ in range(len(unassigned) // remaining_parts):
            scores = correlation[np.ix_(unassigned, group or unassigned)].sum(axis=1)
            group.append(unassigned.pop(int(scores.argmax())))
        groups.append(group)
    return groups


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the thresholds that minimise :meth:`SearchPlan.costs`, indexed by ``[part, value]``.

    Uses dynamic programming over the parts. A threshold ``t`` consumes ``t + 1`` units of a budget of
    ``distance + 1``, which must be fully allocated.
    """
    num_parts, num_thresholds, num_values = costs.shape
    min_costs, choices = costs[0], []
    for part_costs in costs[1:]:
        split_costs = [
            part_costs[: budget + 1] + min_costs[budget::-1]
            for budget in range(num_thresholds)
        ]
        choices.append(np.stack([split.argmin(axis=0) for split in split_costs]))
        min_costs = np.stack([split.min(axis=0) for split in split_costs])
    allocation = np.zeros((num_parts, num_values), np.int64)
    allocation[0] = num_thresholds - 1
    for part_idx in range(num_parts - 1, 0, -1):
        allocation[part_idx] = choices[part_idx - 1][
            allocation[0], np.arange(num_values)
        ]
        allocation[0] -= allocation[part_idx]
    return allocation - 1


def _verify_candidates(batches: Batches, distance: int) -> Iterator[list]:
    """Compare each probe with the members of its cell and yield edges connecting the matches.

    Rows must be sorted by cell, with members before probes. Only the last cell's members carry over between batches.
    """
    member_cells = np.empty(0, np.int64)
    members = np.empty(0, np.uint64)
    for batch in batches:
        cells = batch["cell"].to_numpy()
        values = _fingerprints(batch)
        is_probe = batch["is_probe"].to_numpy(zero_copy_only=False)
        carry_over = member_cells == cells[0]
        member_cells = np.append(member_cells[carry_over], cells[~is_probe])
        members = np.append(members[carry_over], values[~is_probe])
        probes = values[is_probe]
        starts = np.searchsorted(member_cells, cells[is_probe])
        candidate_counts = (
            np.searchsorted(member_cells, cells[is_probe], side="right") - starts
        )
        for chunk in slices_by_weight(candidate_counts, _PAIRS_PER_BATCH):
            probe_idx, offsets = run_ids_and_positions(candidate_counts[chunk])
            queries = probes[chunk][probe_idx]
            candidates = members[starts[chunk][probe_idx] + offsets]
            # Each edge is found from both endpoints, so keep only one direction.
            is_match = (np.bitwise_count(queries ^ candidates) <= distance) & (
                candidates < queries
            )
            yield _build_star_forest(
                queries[is_match].view(np.int64), candidates[is_match].view(np.int64)
            )


def _build_star_forest(left: np.ndarray, right: np.ndarray) -> list[np.ndarray]:
    """Return one edge from each non-root node to its root, the smallest node in its connected component."""
    nodes, edges = np.unique(np.stack([left, right]), return_inverse=True)
    parent = np.arange(len(nodes))
    while edges.size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        edges = parent[edges]
        edges = edges[:, edges[0] != edges[1]]
    is_child = parent != np.arange(len(nodes))
    return [nodes[is_child], nodes[parent[is_child]]]


def _count_by_hamming_distance(counts: np.ndarray, distance: int) -> np.ndarray:
    """Count each value's neighbours at each exact Hamming distance, indexed by ``[radius, value]``."""
    neighbour_counts = np.zeros((distance + 1, len(counts)), np.float32)
    neighbour_counts[0] = counts
    for bit in range(len(counts).bit_length() - 1):
        neighbour_counts[1:] += neighbour_counts[
            :-1, np.arange(len(counts)) ^ (1 << bit)
        ]
    return neighbour_counts


def _fingerprints(batch: pa.RecordBatch) -> np.ndarray:
    return batch["fingerprint"].to_numpy().view(np.uint64)


def _split_in_half(part: list[int]) -> tuple[list[int], list[int]]:
    return part[: len(part) // 2], part[len(part) // 2 :]


def _project(values: np.ndarray, bits: Sequence[int]) -> np.ndarray:
    return sum(
        (values >> bit & 1) << position for position, bit in enumerate(bits)
    ).astype(np.intp)


def _mask(bits: Sequence[int]) -> int:
    """Return a signed 64-bit mask with only the given bits set."""
    return sum(-(1 << bit) if bit == FINGERPRINT_BITS - 1 else 1 << bit for bit in bits)
