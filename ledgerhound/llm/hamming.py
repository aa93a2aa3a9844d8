"""Link 64-bit fingerprints within a small Hamming distance using the generalised pigeonhole principle.

Split the bits into m partitions and assign each a threshold of at least -1, such that the thresholds sum to
``distance - m + 1``. Any two fingerprints within the distance are then within the threshold in at least one partition
(Qin et al., "GPH: Similarity search in Hamming space", 2018). Thresholds are chosen per fingerprint to minimise its
estimated candidate count, so it can skip partitions in which its value is a hot key.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    expr,
    posexplode,
    row_number,
    when,
)

from ledgerhound.plans.lineage import stage
from ledgerhound.plans.skew import lookup_join

FINGERPRINT_BITS = 64
MAX_DISTANCE = 4
# Fingerprints that probe a bucket larger than this are linked by midpoints to avoid pairwise comparison.
MAX_BUCKET_SIZE = 64
# Partition values are XOR-folded to this many bits for the histograms that estimate candidate counts.
HISTOGRAM_BITS = 16
_PROBES_PER_BATCH = 1 << 20


def _fingerprints_to_numpy(batch: pa.RecordBatch) -> np.ndarray:
    return batch["fingerprint"].to_numpy().view(np.uint64)


def _bit_flip_masks(bits: Sequence[int], radius: int) -> np.ndarray:
    """Return every mask that sets at most ``radius`` of the given bits."""
    subsets = (
        subset for size in range(radius + 1) for subset in combinations(bits, size)
    )
    return np.array([sum(1 << bit for bit in subset) for subset in subsets], np.uint64)


def _long_array_literal(values: np.ndarray) -> Column:
    return expr(f"array({', '.join(f'{value}L' for value in values.view(np.int64))})")


def _sum_batch_counts(
    prints: DataFrame, count_fn: Callable[[np.ndarray], np.ndarray], size: int
) -> np.ndarray:
    """Sum ``count_fn(fingerprints)``, an integer array of length ``size``, over all batches."""

    def compute_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        totals = sum(
            (count_fn(_fingerprints_to_numpy(batch)) for batch in batches),
            np.zeros(size, np.int64),
        )
        nonzero_indices = np.flatnonzero(totals)
        yield pa.record_batch(
            {"cell": nonzero_indices, "total": totals[nonzero_indices]}
        )

    sums = (
        prints.mapInArrow(compute_partial_sums, "cell long, total long")
        .groupBy("cell")
        .sum("total")
        .toArrow()
    )
    totals = np.zeros(size, np.int64)
    totals[sums[0].to_numpy()] = sums[1].to_numpy()
    return totals


def _count_bit_cooccurrences(prints: np.ndarray) -> np.ndarray:
    """Count how often each pair of bits is set together. An extra always-set bit provides the per-bit counts."""
    bits = np.unpackbits(prints.view(np.uint8), bitorder="little").reshape(
        -1, FINGERPRINT_BITS
    )
    bits = np.hstack([bits, np.ones((len(bits), 1))])
    return (bits.T @ bits).astype(np.int64).ravel()


def group_bits(cooccurrences: np.ndarray, num_parts: int) -> list[list[int]]:
    """Greedily group correlated bits into partitions of nearly equal width.

    This concentrates the skew in a few partitions, which threshold allocation can then skip.
    """
    frequencies = cooccurrences / max(
        cooccurrences[FINGERPRINT_BITS, FINGERPRINT_BITS], 1
    )
    covariance = frequencies[:FINGERPRINT_BITS, :FINGERPRINT_BITS] - np.outer(
        frequencies[FINGERPRINT_BITS, :FINGERPRINT_BITS],
        frequencies[FINGERPRINT_BITS, :FINGERPRINT_BITS],
    )
    std_devs = np.sqrt(np.maximum(np.diag(covariance), 1e-12))
    abs_correlation = np.abs(covariance) / np.outer(std_devs, std_devs)
    unassigned = list(range(FINGERPRINT_BITS))
    groups = []
    for remaining_parts in range(num_parts, 0, -1):
        group: list[int] = []
        for _ in range(len(unassigned) // remaining_parts):
            group.append(
                unassigned.pop(
                    int(
                        abs_correlation[np.ix_(unassigned, group or unassigned)]
                        .sum(axis=1)
                        .argmax()
                    )
                )
            )
        groups.append(sorted(group))
    return groups


def _histogram_bins(prints: np.ndarray, bits: Sequence[int]) -> np.ndarray:
    bins = np.zeros(len(prints), np.uint64)
    for position, bit in enumerate(bits):
        bins ^= (prints >> bit & 1) << (position % HISTOGRAM_BITS)
    return bins.view(np.int64)


def _estimate_probe_costs(
    histogram: np.ndarray, width: int, distance: int
) -> np.ndarray:
    """Estimate probes plus candidates for a ``width``-bit partition, indexed by threshold (from -1) and bin."""
    expected_count = histogram.sum() / 2 ** min(width, HISTOGRAM_BITS)
    # Attribute a bin's excess over random variation to a single value, and spread the rest over all values.
    cost_per_probe = (
        1
        + histogram.sum() / 2.0**width
        + np.maximum(histogram - expected_count - 3 * math.sqrt(expected_count), 0)
    )
    cost_by_radius = np.zeros((distance + 2, len(histogram)), np.float32)
    cost_by_radius[1] = cost_per_probe
    for position in range(width):
        cost_by_radius[2:] += cost_by_radius[
            1:-1, np.arange(len(histogram)) ^ (1 << position % HISTOGRAM_BITS)
        ]
    return np.cumsum(cost_by_radius, axis=0)


def allocate_thresholds(costs: np.ndarray) -> np.ndarray:
    """Return the minimum-cost thresholds, indexed by partition and fingerprint.

    The input is indexed as ``costs[partition, threshold + 1, fingerprint]``. Starting from -1, the thresholds must
    use ``distance + 1`` increments in total. This knapsack problem is solved for all fingerprints at once.
    """
    num_parts, num_levels, num_fingerprints = costs.shape
    min_costs, choices = costs[0], []
    for part in range(1, num_parts):
        options = [
            costs[part, : budget + 1] + min_costs[budget::-1]
            for budget in range(num_levels)
        ]
        min_costs = np.stack([option.min(axis=0) for option in options])
        choices.append(np.stack([option.argmin(axis=0) for option in options]))
    remaining_budget = np.full(num_fingerprints, num_levels - 1)
    increments = []
    for choice in reversed(choices):
        increments.append(choice[remaining_budget, np.arange(num_fingerprints)])
        remaining_budget = remaining_budget - increments[-1]
    return np.stack([remaining_budget, *reversed(increments)]) - 1


def _generate_probes(
    prints: DataFrame, groups: list[list[int]], masks: np.ndarray, distance: int
) -> DataFrame:
    """Generate the bucket keys (``part``, ``key``) within each fingerprint's thresholds."""
    num_bins = 1 << HISTOGRAM_BITS

    def compute_histograms(batch: np.ndarray) -> np.ndarray:
        return np.concatenate(
            [
                np.bincount(_histogram_bins(batch, bits), minlength=num_bins)
                for bits in groups
            ]
        )

    histograms = _sum_batch_counts(
        prints, compute_histograms, len(groups) * num_bins
    ).reshape(-1, num_bins)
    cost_tables = [
        _estimate_probe_costs(histogram, len(bits), distance)
        for histogram, bits in zip(histograms, groups, strict=True)
    ]

    def generate_probe_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in map(_fingerprints_to_numpy, batches):
            costs = [
                table[:, _histogram_bins(batch, bits)]
                for table, bits in zip(cost_tables, groups, strict=True)
            ]
            for part, thresholds in enumerate(allocate_thresholds(np.stack(costs))):
                for radius in np.unique(thresholds[thresholds >= 0]):
                    flip_masks = _bit_flip_masks(groups[part], radius)
                    queries = batch[thresholds == radius]
                    for chunk in np.array_split(
                        queries, len(queries) * len(flip_masks) // _PROBES_PER_BATCH + 1
                    ):
                        keys = (
                            ((chunk[:, None] & masks[part]) ^ flip_masks)
                            .ravel()
                            .view(np.int64)
                        )
                        fingerprints = np.repeat(chunk, len(flip_masks)).view(np.int64)
                        part_ids = np.full(len(keys), part, np.int32)
                        yield pa.record_batch(
                            {"fingerprint": fingerprints, "part": part_ids, "key": keys}
                        )

    return prints.mapInArrow(
        generate_probe_batches, "fingerprint long, part int, key long"
    )


def _link_by_midpoints(prints: DataFrame, distance: int) -> DataFrame:
    """Return edges with the same connected components as all pairs within ``distance``, however dense ``prints`` is.

    Two fingerprints are within the distance if some midpoint is within half of it from both, rounded down for one
    (the inner fingerprint) and up for the other. Linking every fingerprint that reaches a midpoint to that midpoint's
    smallest inner fingerprint therefore preserves connectivity.
    """
    flip_mask = explode(
        _long_array_literal(
            _bit_flip_masks(range(FINGERPRINT_BITS), (distance + 1) // 2)
        )
    ).alias("flip")
    midpoints_df = prints.select("fingerprint", flip_mask).selectExpr(
        "fingerprint", "fingerprint ^ flip AS point"
    )
    inner_fingerprint = when(
        expr("bit_count(fingerprint ^ point)") <= distance // 2, col("fingerprint")
    )
    return midpoints_df.select(
        "fingerprint",
        F.min(inner_fingerprint).over(Window.partitionBy("point")).alias("other"),
    )


def link_fingerprints(
    prints: DataFrame, distance: int, max_bucket_size: int = MAX_BUCKET_SIZE
) -> DataFrame:
    """Return edges (``low`` < ``high``) that connect all fingerprints within ``distance`` bits, and no others.

    ``prints`` must be a materialised table of distinct values in the long column ``fingerprint``. Every fingerprint
    probes for all its neighbours, so probing misses a pair only if both hit an oversized bucket. Those fingerprints
    are linked by midpoints instead.
    """
    if not 0 <= distance <= MAX_DISTANCE:
        raise ValueError(f"the distance must be from 0 to {MAX_DISTANCE} bits")
    cooccurrences = _sum_batch_counts(
        prints, _count_bit_cooccurrences, (FINGERPRINT_BITS + 1) ** 2
    ).reshape(FINGERPRINT_BITS + 1, -1)
    # Use fewer, wider bit partitions for larger corpora to keep buckets small.
    num_parts = min(
        distance + 1,
        max(
            FINGERPRINT_BITS
            // max(
                int(cooccurrences[FINGERPRINT_BITS, FINGERPRINT_BITS]).bit_length() - 2,
                1,
            ),
            2,
        ),
    )
    groups = group_bits(cooccurrences, num_parts)
    masks = np.array([sum(1 << bit for bit in bits) for bits in groups], np.uint64)

    # Keep one extra member to detect oversized buckets. Spark also applies this limit before the shuffle.
    buckets_df = (
        prints.select(
            "fingerprint", posexplode(_long_array_literal(masks)).alias("part", "mask")
        )
        .selectExpr("fingerprint", "part", "fingerprint & mask AS key")
        .withColumn(
            "place",
            row_number().over(Window.partitionBy("part", "key").orderBy("fingerprint")),
        )
        .filter(col("place") <= max_bucket_size + 1)
        .groupBy("part", "key")
        .agg(collect_list("fingerprint").alias("members"))
    )
    neighbours_expr = f"filter(members, other -> other != fingerprint AND bit_count(other ^ fingerprint) <= {distance})"
    candidates_df = lookup_join(
        _generate_probes(prints, groups, masks, distance),
        buckets_df,
        ["part", "key"],
        "inner",
        spread="fingerprint",
    )
    matches_df = stage(
        candidates_df.selectExpr(
            "fingerprint",
            f"explode(if(size(members) > {max_bucket_size}, array(NULL), {neighbours_expr})) AS other",
        )
    )
    overflow_df = matches_df.filter("other IS NULL").select("fingerprint").distinct()
    return (
        matches_df.union(_link_by_midpoints(overflow_df, distance))
        .filter("other != fingerprint")
        .selectExpr(
            "least(fingerprint, other) AS low", "greatest(fingerprint, other) AS high"
        )
    )
