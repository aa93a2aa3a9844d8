"""Skew handling for joins and windows where one key holds a large share of all rows.

Hot keys are detected from a sample. The sample only affects how rows are partitioned, never the result.
Adaptive query execution is not a substitute: it cannot split a skewed window, or a join whose other side was just
aggregated on the join key.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    desc,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
)

from ledgerhound.plans.execution import get_shuffle_partitions
from ledgerhound.plans.lineage import stage
from ledgerhound.schemas import SEED

SALT = "_salt"
RANGE_BUCKET = "_stretch"

# Buckets are smaller than shuffle partitions, so a partition that receives several stays close to the average size.
BUCKETS_PER_PARTITION = 8
MAX_RANGE_BUCKETS = 16_000

# The sample size scales with the number of buckets, clamped to these sampling fractions.
SAMPLE_BYTES_PER_BUCKET = 16_384
MIN_SAMPLE_SHARE, MAX_SAMPLE_SHARE = 0.0001, 0.01
# A key with at most this many sampled rows is too small to cause a straggler task.
MIN_SAMPLED_ROWS = 20

# The number of transactions that a task can sort or group in memory, even with all columns.
ROWS_PER_TASK = 250_000


def _estimated_bytes(df: DataFrame) -> int:
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the optimizer's size estimate for ``df`` is within the session's broadcast threshold."""
    threshold = (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return _estimated_bytes(df) <= threshold


def repartition_if_small(scan_df: DataFrame, key: str) -> DataFrame:
    """Repartition ``scan_df`` by ``key``, unless it is large enough to give every core its own input split."""
    spark = scan_df.sparkSession
    num_splits = (
        _estimated_bytes(scan_df)
        // spark._jsparkSession.sessionState().conf().filesMaxPartitionBytes()
    )
    return (
        scan_df
        if num_splits >= spark.sparkContext.defaultParallelism
        else scan_df.repartition(key)
    )


def estimate_partition_count(scan_df: DataFrame) -> int:
    """Return a partition count that uses every core and scales with the row count to bound per-task memory."""
    return max(
        scan_df.sparkSession.sparkContext.defaultParallelism,
        math.ceil(scan_df.count() / ROWS_PER_TASK),
    )


def _total_buckets(df: DataFrame) -> int:
    return BUCKETS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)


def _sample(df: DataFrame) -> DataFrame:
    fraction = (
        _total_buckets(df) * SAMPLE_BYTES_PER_BUCKET / max(_estimated_bytes(df), 1)
    )
    return df.sample(min(max(fraction, MIN_SAMPLE_SHARE), MAX_SAMPLE_SHARE), SEED)


def _quantiles(column: str, num_buckets: int) -> Column:
    """Aggregate a column into the approximate boundaries of equal-frequency buckets, or null if it has no values."""
    sketch = f"kll_sketch_agg_double({column}, {max(4 * num_buckets, 1_000)})"
    probabilities = ", ".join(f"{i / num_buckets}D" for i in range(1, num_buckets))
    return expr(
        f"if(count({column}) > 0, kll_sketch_get_quantile_double({sketch}, array({probabilities})), NULL)"
    )


@dataclass(frozen=True)
class HotKeys:
    """The keys of a table that have too many rows for one task, and the number of buckets each is split into.

    A key is hot if it holds more than one bucket's share of the rows, so there are fewer hot keys than
    ``BUCKETS_PER_PARTITION`` times the shuffle partition count, regardless of table size. Keys are identified
    by hash; a collision only splits a key unnecessarily.
    """

    hash_sql: str
    pieces_by_hash: dict[int, int]
    sequence_cuts: Sequence[float]

    @classmethod
    def find(
        cls, df: DataFrame, keys: Sequence[str], sequence_col: str | None = None
    ) -> "HotKeys":
        """Detect hot keys by sampling ``df`` once.

        If a numeric ``sequence_col`` is given, also compute its quantiles for range bucketing with ``stretches``.
        """
        return cls.in_sample(_sample(df), keys, sequence_col)

    @classmethod
    def in_sample(
        cls, sample_df: DataFrame, keys: Sequence[str], sequence_col: str | None = None
    ) -> "HotKeys":
        """Detect hot keys as ``find`` does, using an existing sample."""
        total_buckets = _total_buckets(sample_df)
        # Cast so that the hash matches on the other side of a join, where the keys may have a wider type.
        typed_keys = (
            f"try_cast({name} AS {dtype})"
            for name, dtype in sample_df.select(*keys).dtypes
        )
        hash_sql = f"xxhash64({', '.join(typed_keys)})"
        # Count each row twice: once under its own key, and once under a null key for the sample total.
        per_key_sql = f"{hash_sql}, NULL"
        total_sql = f"NULL, double({sequence_col or 'NULL'})"
        quantiles = (
            _quantiles("position", min(total_buckets, MAX_RANGE_BUCKETS))
            if sequence_col
            else array()
        )
        top_counts = (
            sample_df.selectExpr(
                f"stack(2, {per_key_sql}, {total_sql}) AS (key, position)"
            )
            .groupBy("key")
            .agg(count("*").alias("rows"), quantiles.alias("cuts"))
            .filter(col("rows") > MIN_SAMPLED_ROWS)
            .orderBy(desc("rows"), "key")
            .take(total_buckets + 1)
        )
        if not top_counts:
            return cls(hash_sql, {}, [])
        total_row, *key_rows = top_counts
        bucket_size = total_row.rows / total_buckets
        bucket_counts = {
            row.key: math.ceil(row.rows / bucket_size)
            for row in key_rows
            if row.rows > bucket_size
        }
        return cls(hash_sql, bucket_counts, total_row.cuts)

    def __bool__(self) -> bool:
        return bool(self.pieces_by_hash)

    def is_hot(self) -> Column:
        if not self:
            return lit(False)
        return expr(
            f"{self.hash_sql} IN ({', '.join(f'{key}L' for key in self.pieces_by_hash)})"
        )

    def pieces(self) -> Column:
        """Return the number of salt buckets for each row's key, which is 1 unless the key is hot."""
        if not self:
            return lit(1)
        entries = ", ".join(
            f"{key}L, {num_buckets}" for key, num_buckets in self.pieces_by_hash.items()
        )
        return when(self.is_hot(), expr(f"map({entries})[{self.hash_sql}]")).otherwise(
            1
        )

    def salt(self, df: DataFrame, spread: Column | str) -> DataFrame:
        """Assign each row to a salt bucket by hashing ``spread``, a column that varies within the key."""
        return df.withColumn(SALT, pmod(F.hash(spread), self.pieces()))

    def replicate(self, df: DataFrame) -> DataFrame:
        """Replicate each row once per salt bucket of its key."""
        return df.withColumn(SALT, explode(sequence(lit(0), self.pieces() - 1)))

    def stretches(self, df: DataFrame, sequence_col: str) -> DataFrame:
        """Assign the rows of hot keys to range buckets of the unique ``sequence_col`` that was sampled.

        Each range holds about one bucket's share of all rows and, unlike a salt, preserves order. Other keys get null.
        """
        if not self:
            return df.withColumn(RANGE_BUCKET, lit(None).cast("double"))
        positions_df = df.withColumn(
            "_position", when(self.is_hot(), col(sequence_col).cast("double"))
        )
        splits = [-math.inf, *sorted(set(self.sequence_cuts)), math.inf]
        return (
            Bucketizer(splits=splits, inputCol="_position", outputCol=RANGE_BUCKET)
            .transform(positions_df)
            .drop("_position")
        )


class KeySample:
    """A sample of a table's key columns shared by its lookup joins, computed once and only if hot keys are needed."""

    def __init__(self, keys_df: DataFrame):
        self._key_columns = keys_df

    @cached_property
    def rows(self) -> DataFrame:
        return stage(_sample(self._key_columns))


def lookup_join(
    fact_df: DataFrame,
    dimension_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    spread: str | None = None,
    keys_from: DataFrame | KeySample | None = None,
) -> DataFrame:
    """Join ``fact_df``, whose keys may be skewed, to a ``dimension_df`` with one row per key.

    A dimension within the broadcast threshold is broadcast. Otherwise, the dimension rows of hot keys are replicated
    and their fact rows are salted by the ``spread`` column, or by default by the whole row and its partition ID.
    The salt is never random, so a retried task sends every row to the same partition.

    ``how`` is left, inner, left_semi or left_anti. ``keys_from`` is either a DataFrame with the same keys that is
    cheaper to sample than ``fact_df``, or a shared ``KeySample``.
    """
    if fits_broadcast(dimension_df):
        return fact_df.join(broadcast(dimension_df), list(join_keys), how)
    keys_from = fact_df if keys_from is None else keys_from
    hot_keys = HotKeys.in_sample(
        keys_from.rows if isinstance(keys_from, KeySample) else _sample(keys_from),
        join_keys,
    )
    if not hot_keys:
        return fact_df.join(dimension_df, list(join_keys), how)
    salted_df = hot_keys.salt(fact_df, spread or F.hash("*", spark_partition_id()))
    return salted_df.join(
        hot_keys.replicate(dimension_df), [*join_keys, SALT], how
    ).drop(SALT)
