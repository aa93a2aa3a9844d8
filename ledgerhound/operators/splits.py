"""Deterministic stratified splits with exact sizes per label.

Examples are ordered by a seeded hash of their key, so splits are independent of row order and partitioning.
To avoid a global sort, a histogram of the hashes locates the bucket containing each split boundary, and only the
examples in those buckets are ranked. The full input is scanned three times and never shuffled.
"""

from collections.abc import Callable, Sequence
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, lit, row_number, shiftright, struct, xxhash64

from ledgerhound.plans.execution import get_shuffle_partitions
from ledgerhound.schemas import SEED

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"
TEST_SHARE = 0.2
VALIDATION_SHARE_OF_REST = 0.2

# Keeps each hash bucket a small fraction of a shuffle partition, regardless of table size.
BANDS_PER_PARTITION = 16


class _SplitBoundary(NamedTuple):
    """The start of a split for one label: a hash bucket (``band``) and a 1-based rank within it (``place``)."""

    is_fraud: int
    band: int
    place: int


def _find_split_boundaries(
    bucketed_df: DataFrame, get_sizes: Callable[[int], Sequence[int]]
) -> list[_SplitBoundary]:
    histogram = sorted(bucketed_df.groupBy("is_fraud", "band").count().collect())
    boundaries = []
    for label in {row.is_fraud for row in histogram}:
        counts = {
            bucket: count for is_fraud, bucket, count in histogram if is_fraud == label
        }
        split_starts = list(accumulate(get_sizes(sum(counts.values()))))
        offset = 0
        for bucket, count in counts.items():
            boundaries += [
                _SplitBoundary(label, bucket, start - offset + 1)
                for start in split_starts
                if offset <= start < offset + count
            ]
            offset += count
    return boundaries


def _split_index(
    examples: DataFrame, key: str, seed: int, get_sizes: Callable[[int], Sequence[int]]
) -> Column:
    """Return each example's 0-based split index.

    ``get_sizes(n)`` returns the sizes of all splits except the last, for a label with n examples.
    """
    min_buckets = BANDS_PER_PARTITION * get_shuffle_partitions(examples.sparkSession)
    key_hash = xxhash64(lit(seed), key)
    sort_key = struct(key_hash.alias("draw"), col(key).alias("key"))
    bucket = shiftright(key_hash, 64 - min_buckets.bit_length())
    bucketed_df = examples.select(
        "is_fraud", bucket.alias("band"), sort_key.alias("position")
    )
    boundaries = _find_split_boundaries(bucketed_df, get_sizes)
    if not boundaries:
        return lit(0)

    boundary_rows = (
        bucketed_df.filter(col("band").isin([boundary.band for boundary in boundaries]))
        .withColumn(
            "place",
            row_number().over(
                Window.partitionBy("is_fraud", "band").orderBy("position")
            ),
        )
        .filter(
            " OR ".join(
                f"is_fraud = {boundary.is_fraud} AND band = {boundary.band} AND place = {boundary.place}"
                for boundary in boundaries
            )
        )
    )
    boundary_keys = {
        _SplitBoundary(row.is_fraud, row.band, row.place): row.position
        for row in boundary_rows.collect()
    }

    def is_at_or_after(boundary: _SplitBoundary) -> Column:
        boundary_key = struct(
            lit(boundary_keys[boundary].draw).alias("draw"),
            lit(boundary_keys[boundary].key).alias("key"),
        )
        return (col("is_fraud") == boundary.is_fraud) & (sort_key >= boundary_key)

    return sum(
        (is_at_or_after(boundary).cast("int") for boundary in boundaries), lit(0)
    )


def stratified_split(examples: DataFrame, key: str, seed: int = SEED) -> DataFrame:
    """Add ``split``, stratified by ``is_fraud``: 20% test, 20% of the remainder validation, and the rest train."""

    def get_holdout_sizes(count: int) -> list[int]:
        test_size = round(count * TEST_SHARE)
        return [test_size, round((count - test_size) * VALIDATION_SHARE_OF_REST)]

    return examples.withColumn(
        "split",
        lit([TEST, VALIDATION, TRAIN])[
            _split_index(examples, key, seed, get_holdout_sizes)
        ],
    )


def stratified_folds(
    examples: DataFrame, key: str, num_folds: int, seed: int = SEED
) -> DataFrame:
    """Add a 0-based ``fold``, stratified by ``is_fraud``. Within a class, fold sizes differ by at most one."""

    def get_fold_sizes(count: int) -> list[int]:
        return [
            count // num_folds + (fold < count % num_folds)
            for fold in range(num_folds - 1)
        ]

    # Offset the fold by the label so that two single-example classes end up in different folds.
    return examples.withColumn(
        "fold",
        (_split_index(examples, key, seed, get_fold_sizes) + col("is_fraud"))
        % num_folds,
    )
