"""Ranks and running totals over a whole table, or over a few very large groups such as months or features.

A plain window would process each group in a single task. Instead, rows are range-partitioned into partitions of
similar size; each partition is aggregated independently and then offset by the totals of the preceding partitions.
In both functions ``order_by`` must be unique within a group, and group columns must not be null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    count,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from ledgerhound.plans.lineage import materialize
from ledgerhound.schemas import quoted

_RANGE = "_range"


def _materialize_ranges(partitioned_df: DataFrame) -> DataFrame:
    """Tag each row with its partition ID and materialize the result.

    Range bounds are resampled on every execution, so totals and rows must come from the same materialized copy.
    """
    return materialize(partitioned_df.withColumn(_RANGE, spark_partition_id()))


def _compute_range_offsets(
    range_sums_df: DataFrame, amount_cols: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Compute ``<amount>_before`` and ``<amount>_total`` from the per-range sums.

    The ranges are contiguous, so the result has at most one row per partition plus one per group, and is broadcast.
    """
    range_window = Window.partitionBy(*group_cols).orderBy(_RANGE)
    preceding_window = range_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = range_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets = {
        **{
            f"{name}_before": coalesce(F.sum(name).over(preceding_window), lit(0))
            for name in amount_cols
        },
        **{f"{name}_total": F.sum(name).over(full_window) for name in amount_cols},
    }
    return broadcast(range_sums_df.withColumns(offsets).drop(*amount_cols))


def with_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    amount_cols: Sequence[str],
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Add ``<amount>_so_far`` (inclusive running total) and ``<amount>_total`` per group, for non-null amounts."""
    partitioned_df = _materialize_ranges(df.repartitionByRange(*group_cols, *order_by))
    range_keys = [*group_cols, _RANGE]
    range_sums_df = partitioned_df.groupBy(*range_keys).agg(
        *(F.sum(name).alias(name) for name in amount_cols)
    )
    window = (
        Window.partitionBy(*range_keys)
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return (
        partitioned_df.repartitionById(
            max(partitioned_df.rdd.getNumPartitions(), 1), _RANGE
        )
        .withColumns(
            {f"{name}_within": F.sum(name).over(window) for name in amount_cols}
        )
        .join(
            _compute_range_offsets(range_sums_df, amount_cols, group_cols), range_keys
        )
        .selectExpr(
            *map(quoted, df.columns),
            *(
                f"{name}_before + {name}_within AS {name}_so_far"
                for name in amount_cols
            ),
            *(f"{name}_total" for name in amount_cols),
        )
    )


def with_rank(
    df: DataFrame, order_by: Sequence[Column | str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Add ``rank`` (1-based, without gaps) and ``group_size``, using a single sort."""
    sorted_df = df.repartitionByRange(*group_cols, *order_by).sortWithinPartitions(
        *group_cols, *order_by
    )
    indexed_df = _materialize_ranges(
        sorted_df.withColumn("_place", monotonically_increasing_id())
    )
    range_keys = [*group_cols, _RANGE]
    range_sizes_df = indexed_df.groupBy(*range_keys).agg(
        count("*").alias("_rows"), F.min("_place").alias("_first_place")
    )
    return indexed_df.join(
        _compute_range_offsets(range_sizes_df, ["_rows"], group_cols), range_keys
    ).selectExpr(
        *map(quoted, df.columns),
        "_rows_before + _place - _first_place + 1 AS rank",
        "_rows_total AS group_size",
    )
