"""Approximate aggregations using bounded-size sketches, for cases where an exact result would shuffle every value."""

import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    collect_list,
    concat,
    count,
    desc,
    expr,
    flatten,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    kll_merge_agg_bigint,
    kll_sketch_agg_bigint,
    kll_sketch_get_n_bigint,
    lit,
    percentile_approx,
    spark_partition_id,
    when,
)

from ledgerhound.functions.numeric import coalesce_zero
from ledgerhound.schemas import ACCOUNT_MONTH, MONEY

# 2^13 registers: at most 8 KB per sketch, with a standard error of about 1.2%. Nearly exact at low cardinality.
REACH_LOG2_REGISTERS = 13
# Keeps the quantile rank error below about 0.04% of the group size.
QUANTILE_SKETCH_SIZE = 8_192
# Minimum fraction of a month's transfers for a counterparty to count as a hub.
HUB_SHARE = 0.005
# Number of counters in the frequent-items sketch; the count error is below 0.09% of its input rows.
HUB_COUNTERS = 3_072
# Quantile buckets per class; each holds about 0.2% of a class.
BANDS_PER_CLASS = 500
# Parallelism of the intermediate merge. With few groups, one task would otherwise merge every partition's sketch.
MERGE_PARTITIONS = 64


def _merge_partition_id() -> Column:
    return spark_partition_id() % MERGE_PARTITIONS


def _distinct_sketch(column: str) -> Column:
    """Aggregate a column into a HyperLogLog sketch. Values are prefixed because the sketch ignores empty strings."""
    return hll_sketch_agg(concat(lit(":"), column), REACH_LOG2_REGISTERS)


def _distinct_estimate(sketch: Column) -> Column:
    """Estimate the distinct count. The self-union forces a register-only estimate, which is independent of row order."""
    return hll_sketch_estimate(hll_union(sketch, sketch))


def build_counterparty_sketches(transactions: DataFrame) -> DataFrame:
    """Return the transfer count and a HyperLogLog sketch of counterparties for each account-month."""
    return transactions.groupBy(*ACCOUNT_MONTH).agg(
        count("own_trans_acct").alias("total_transactions"),
        _distinct_sketch("own_trans_acct").alias("counterparties"),
    )


def estimate_counterparty_reach(monthly_sketches: DataFrame) -> DataFrame:
    """Estimate each account's distinct counterparty count by merging its monthly sketches."""
    return monthly_sketches.groupBy("acct_nbr").agg(
        F.sum("total_transactions").alias("total_transactions"),
        _distinct_estimate(hll_union_agg("counterparties")).alias(
            "approx_counterparties"
        ),
    )


def estimate_amount_quantiles(transactions: DataFrame) -> DataFrame:
    """Estimate p50, p90 and p99 per month and channel. Sketching integer cents ensures each is an observed amount."""
    group_cols = ["data_month", "channel_code"]
    sketches = (
        transactions.filter("tx_amt IS NOT NULL")
        .select(
            *group_cols,
            _merge_partition_id().alias("task"),
            expr("bigint(tx_amt * 100) AS cents"),
        )
        .groupBy(*group_cols, "task")
        .agg(kll_sketch_agg_bigint("cents", QUANTILE_SKETCH_SIZE).alias("sketch"))
        .groupBy(*group_cols)
        .agg(kll_merge_agg_bigint("sketch", QUANTILE_SKETCH_SIZE).alias("sketch"))
        .withColumn("amount_count", kll_sketch_get_n_bigint("sketch"))
    )
    cents = expr("kll_sketch_get_quantile_bigint(sketch, array(0.5D, 0.9D, 0.99D))")
    quantile_exprs = (
        f"cast(cents[{i}] * 0.01BD AS {MONEY}) AS {name}"
        for i, name in enumerate(["p50", "p90", "p99"])
    )
    return sketches.withColumn("cents", cents).selectExpr(
        *group_cols, "amount_count", *quantile_exprs
    )


def find_hub_counterparties(transactions: DataFrame) -> DataFrame:
    """Find counterparties with at least ``HUB_SHARE`` of a month's transfers and estimate their distinct accounts.

    A hub must reach that share in at least one partition of the month's rows. Each partition's top-k sketch returns
    more items than can reach it, and a second scan counts only these candidates (at most 16,000 per month).
    """
    transfers = transactions.filter("own_trans_acct IS NOT NULL")
    top_k = expr(
        f"approx_top_k(own_trans_acct, {math.ceil(1.25 / HUB_SHARE)}, {HUB_COUNTERS})"
    )
    candidates = (
        transfers.withColumn("task", _merge_partition_id())
        .groupBy("data_month", "task")
        .agg(count("*").alias("rows"), top_k["item"].alias("nominees"))
        .groupBy("data_month")
        .agg(
            F.sum("rows").alias("month_rows"),
            flatten(collect_list("nominees")).alias("nominees"),
        )
        .selectExpr(
            "data_month",
            "month_rows",
            "explode(array_distinct(nominees)) AS own_trans_acct",
        )
    )
    approx_accounts = _distinct_estimate(_distinct_sketch("acct_nbr"))
    return (
        transfers.join(broadcast(candidates), ["data_month", "own_trans_acct"])
        .groupBy("data_month", "own_trans_acct", "month_rows")
        .agg(count("*").alias("approx_rows"), approx_accounts.alias("approx_accounts"))
        .filter(f"approx_rows >= month_rows * {HUB_SHARE}BD")
    )


def estimate_auc_and_threshold(examples: DataFrame) -> DataFrame:
    """Return one row with the class counts, an approximate AUC and a threshold with near-optimal F1.

    Scores are bucketed at the quantiles of each class. Each boundary value also gets its own bucket, which isolates
    heavily tied scores and leaves only a small fraction of either class in any other bucket. The reported F1 is
    exact for the chosen threshold.
    """
    percentiles = expr(
        f"array({', '.join(f'{step / BANDS_PER_CLASS}D' for step in range(BANDS_PER_CLASS + 1))})"
    )
    quantiles = examples.groupBy("is_fraud").agg(
        percentile_approx("fraud_prob", percentiles, 10 * BANDS_PER_CLASS)
    )
    boundaries = {
        value + 0.0
        for _, class_quantiles in quantiles.collect()
        for value in class_quantiles
    } | {0.0}
    splits = [
        -math.inf,
        *sorted(boundaries | {math.nextafter(value, math.inf) for value in boundaries}),
        math.inf,
    ]
    buckets = (
        Bucketizer(splits=splits, inputCol="fraud_prob", outputCol="band")
        .transform(examples)
        .groupBy("band")
        .agg(
            F.min("fraud_prob").alias("lowest"),
            F.sum("is_fraud").alias("fraud"),
            expr("sum(1 - is_fraud) AS other"),
        )
    )
    # Unpartitioned windows are safe here because there is only one row per bucket.
    descending_window = Window.orderBy(desc("band"))
    true_positives = F.sum("fraud").over(descending_window)
    predicted_positives = F.sum(expr("fraud + other")).over(descending_window)
    actual_positives = F.sum("fraud").over(Window.partitionBy())
    curve_points = buckets.withColumns(
        {
            "caught": true_positives,
            "f1": true_positives * 2 / (predicted_positives + actual_positives),
        }
    )
    has_both_classes = expr("sum(fraud) > 0 AND sum(other) > 0")
    return curve_points.agg(
        coalesce_zero(F.sum("fraud")).alias("fraud_rows"),
        coalesce_zero(F.sum("other")).alias("other_rows"),
        when(
            has_both_classes,
            expr("sum(other * (caught - fraud / 2)) / sum(fraud) / sum(other)"),
        ).alias("approx_auc"),
        when(has_both_classes, expr("max_by(lowest, (f1, -lowest))")).alias(
            "threshold"
        ),
        when(has_both_classes, F.max("f1")).alias("approx_f1"),
    )
