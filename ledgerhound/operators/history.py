"""Per-transaction history features: previous transaction, daily count and monthly amount statistics per account.

An account's transactions are ordered by date (nulls last), then by ``tx_seq``. A typical account-month is a single
window partition. To handle skew, hot accounts are split into consecutive slices by day and ``tx_seq`` range, and a
table with one row per slice supplies the values that cross slice boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_from_unix_date,
    lag,
    lit,
    max_by,
    pmod,
    row_number,
    shiftleft,
    stddev_samp,
    when,
    xxhash64,
)

from ledgerhound.functions.numeric import money_mean
from ledgerhound.plans.skew import RANGE_BUCKET, HotKeys, lookup_join
from ledgerhound.schemas import ACCOUNT_MONTH, MONEY_TOTAL
from ledgerhound.settings import DEFAULT_SETTINGS, FeatureSettings

HISTORY_INPUTS = ["tx_seq", *ACCOUNT_MONTH, "tx_date", "tx_amt", "channel_code"]

SLICE, IS_BUSY = "_slice", "_is_busy"

_DAY = f"coalesce(bigint(tx_date), {2**31})"
_SLICE = [*ACCOUNT_MONTH, SLICE]


def with_slices(transactions: DataFrame) -> DataFrame:
    """Add the ``SLICE`` ID and the ``IS_BUSY`` hot-key flag. An account-month that is not hot is a single slice."""
    hot_keys = HotKeys.find(transactions, ACCOUNT_MONTH, "tx_seq")
    slice_id = coalesce(
        shiftleft(F.expr(_DAY), 24) + col(RANGE_BUCKET).cast("bigint"), lit(0)
    )
    return (
        hot_keys.stretches(transactions, "tx_seq")
        .withColumns({SLICE: slice_id, IS_BUSY: hot_keys.is_hot()})
        .drop(RANGE_BUCKET)
    )


def slice_aggregates() -> dict[str, Column]:
    """Return the per-slice aggregate expressions needed to build cross-slice context for hot accounts."""
    return {
        "rows": count("*"),
        "day": F.max("tx_date"),
        "last_channel": max_by("channel_code", "tx_seq"),
        "amount_count": count("tx_amt"),
        "amount_sum": F.sum("tx_amt"),
        "amount_min": F.min("tx_amt"),
    }


def _build_slice_context(slice_stats: DataFrame) -> DataFrame:
    """For each hot-account slice, return the previous slice's last date and channel, plus daily and monthly stats."""
    month_window = Window.partitionBy(*ACCOUNT_MONTH)
    ordered_window = month_window.orderBy(SLICE)
    return slice_stats.select(
        *_SLICE,
        lag("day").over(ordered_window).alias("previous_date"),
        lag("last_channel").over(ordered_window).alias("previous_channel"),
        F.sum("rows")
        .over(Window.partitionBy(*ACCOUNT_MONTH, "day"))
        .alias("day_tx_count"),
        F.sum("amount_count").over(month_window).alias("amount_count"),
        F.sum("amount_sum").over(month_window).cast(MONEY_TOTAL).alias("amount_sum"),
        F.min("amount_min").over(month_window).alias("amount_min"),
    )


def _is_large_amount(settings: FeatureSettings) -> Column:
    """Flag large amounts using doubles, falling back to slower decimal division only near the threshold."""
    excess = F.expr(
        f"double(tx_amt) - {settings.large_amount_factor} * try_divide(double(amount_sum), amount_count)"
    )
    exceeds_tolerance = F.abs(excess) > F.expr(
        f"{settings.large_amount_factor} * 1e-2 + 1e-12 * abs(double(tx_amt))"
    )
    exact_result = settings.is_large_amount(
        money_mean(col("amount_sum"), col("amount_count"))
    )
    return when(exceeds_tolerance, excess > 0).otherwise(exact_result)


def with_history(
    transactions: DataFrame, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Add ``gap_hours``, ``channel_changed``, ``day_tx_count``, ``is_large_amount`` and ``above_lowest_amount``.

    The transactions are shuffled once. Columns the caller does not use are pruned from the plan.
    """
    sliced_df = with_slices(transactions)
    agg_exprs = (expr.alias(name) for name, expr in slice_aggregates().items())
    return with_sliced_history(
        sliced_df, sliced_df.filter(IS_BUSY).groupBy(*_SLICE).agg(*agg_exprs), settings
    )


def with_sliced_history(
    sliced_df: DataFrame,
    hot_slice_stats: DataFrame,
    settings: FeatureSettings,
    numbered: Sequence[str] = (),
) -> DataFrame:
    """Add the ``with_history`` columns using precomputed ``slice_aggregates`` for the hot accounts.

    For each column in ``numbered``, also add ``<column>_use``: a 1-based row number per slice and non-null value.
    """
    df = sliced_df.drop(IS_BUSY).repartition(*_SLICE)
    for name in numbered:
        # The value affects only the low bits of the sort prefix, so each sort leaves rows nearly sorted for the next.
        sort_prefix = xxhash64(*_SLICE).bitwiseXOR(pmod(F.hash(name), lit(2**16)))
        value_window = Window.partitionBy(sort_prefix, *_SLICE, name).orderBy(name)
        df = df.withColumn(
            f"{name}_use", when(col(name).isNotNull(), row_number().over(value_window))
        )
    joined_df = df.join(
        _build_slice_context(hot_slice_stats).hint("shuffle_hash"), _SLICE, "left"
    )
    return _compute_history(joined_df, df.drop(SLICE).columns, settings)


def with_history_prepartitioned(
    transactions: DataFrame, settings: FeatureSettings
) -> DataFrame:
    """Add the ``with_history`` columns without a shuffle. Input must be partitioned by account, with no hot keys."""
    context_cols = [
        SLICE,
        "previous_date",
        "previous_channel",
        "day_tx_count",
        "amount_count",
        "amount_sum",
        "amount_min",
    ]
    return _compute_history(
        transactions.withColumns(dict.fromkeys(context_cols, lit(None))),
        transactions.columns,
        settings,
    )


def _compute_history(
    df: DataFrame, columns: list[str], settings: FeatureSettings
) -> DataFrame:
    """Return ``columns`` plus the history features.

    ``df`` must include the ``_build_slice_context`` columns, which are null for unsplit account-months.
    """
    # Account numbers share a common prefix, so sorting on a hash first short-circuits most comparisons.
    df = df.withColumns({"_hash": xxhash64(*_SLICE), "_day": F.expr(_DAY)})
    ordered_window = Window.partitionBy("_hash", *_SLICE).orderBy("_day", "tx_seq")
    unbounded_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    is_first_in_slice = row_number().over(ordered_window) == 1

    def lag_across_slices(context_col: str, value_col: str) -> Column:
        return when(is_first_in_slice, col(context_col)).otherwise(
            lag(value_col).over(ordered_window)
        )

    df = df.withColumns(
        {
            "previous_date": lag_across_slices("previous_date", "tx_date"),
            "previous_channel": lag_across_slices("previous_channel", "channel_code"),
            "amount_count": coalesce(
                "amount_count", count("tx_amt").over(unbounded_window)
            ),
            "amount_sum": coalesce(
                "amount_sum", F.sum("tx_amt").over(unbounded_window)
            ),
            "amount_min": coalesce(
                "amount_min", F.min("tx_amt").over(unbounded_window)
            ),
        }
    )

    day_window = Window.partitionBy("_hash", *_SLICE, "_day")
    return df.select(
        *columns,
        F.expr("24 * (double(tx_date) - previous_date) AS gap_hours"),
        F.expr("coalesce(channel_code != previous_channel, true) AS channel_changed"),
        coalesce("day_tx_count", count("*").over(day_window)).alias("day_tx_count"),
        _is_large_amount(settings).alias("is_large_amount"),
        F.expr("double(tx_amt - amount_min) AS above_lowest_amount"),
    )


def transaction_signals(
    transactions: DataFrame, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each transaction's date, risk flags, and time gap and channel change since the previous transaction."""
    return with_history(transactions).select(
        "tx_seq",
        *ACCOUNT_MONTH,
        date_from_unix_date("tx_date").alias("tx_day"),
        settings.is_night().alias("is_high_risk_hour"),
        settings.is_risky_channel().alias("is_high_risk_channel"),
        "gap_hours",
        "channel_changed",
    )


def _compute_amount_stats(transactions: DataFrame) -> DataFrame:
    """Return the ``mean`` in whole cents, its residual ``offset`` and the sample stddev for each account-month.

    Squares are summed as decimals and mean-centred before casting to double, avoiding catastrophic cancellation
    for large amounts that differ by a cent. Falls back to floating point only when the squares overflow 38 digits.
    """
    sums = transactions.groupBy(*ACCOUNT_MONTH).agg(
        count("tx_amt").alias("peers"),
        F.sum("tx_amt").alias("total"),
        F.expr("try_sum(tx_amt * tx_amt) AS squares"),
        stddev_samp("tx_amt").alias("rough_deviation"),
    )
    centred_squares = "double(squares - mean * (total + rest)) - pow(rest, 2) / peers"
    return (
        sums.filter("peers > 0")
        .withColumn("mean", money_mean(col("total"), col("peers")))
        .withColumn("rest", F.expr("total - mean * peers"))
        .selectExpr(
            *ACCOUNT_MONTH,
            "mean",
            "double(rest) / peers AS offset",
            f"if(peers > 1 AND squares < 1e33, sqrt(({centred_squares}) / (peers - 1)), rough_deviation) AS deviation",
        )
    )


def amount_anomalies(
    transactions: DataFrame, settings: FeatureSettings = DEFAULT_SETTINGS
) -> DataFrame:
    """Return each amount's z-score within its account-month (0 if the variance is zero) and a large-amount flag."""
    return lookup_join(
        transactions,
        _compute_amount_stats(transactions),
        ACCOUNT_MONTH,
        spread="tx_seq",
    ).select(
        "tx_seq",
        *ACCOUNT_MONTH,
        "tx_amt",
        F.expr(
            "(double(tx_amt - mean) - offset) / if(deviation = 0, 1, deviation) AS amount_zscore"
        ),
        settings.is_large_amount(col("mean")).alias("is_large_amount"),
    )
