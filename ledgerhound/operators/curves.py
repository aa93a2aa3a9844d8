"""Binary classification evaluation: precision-recall curves, ROC AUC, threshold selection, and calibration.

Curves are built from ``score_counts``, which has one row per distinct score, so ties are aggregated before sorting.
"""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr

from ledgerhound.functions import metrics
from ledgerhound.functions.numeric import coalesce_zero, safe_divide
from ledgerhound.plans.execution import get_shuffle_partitions
from ledgerhound.plans.lineage import materialize
from ledgerhound.plans.ordering import with_running_totals
from ledgerhound.plans.skew import BUCKETS_PER_PARTITION

# Avoids division by zero in F1 during threshold selection when precision and recall are both 0.
F1_EPSILON = 1e-8


def score_counts(
    examples: DataFrame, weight: str = "1L", groups: Sequence[str] = ()
) -> DataFrame:
    """Compute the weighted ``fraud`` and non-fraud (``other``) counts per group and distinct ``fraud_prob``."""
    return examples.groupBy(*groups, "fraud_prob").agg(
        expr(f"sum(is_fraud * {weight}) AS fraud"),
        expr(f"sum((1 - is_fraud) * {weight}) AS other"),
    )


def cumulative_counts(counts: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Add the cumulative weights at or above each score (``fraud_so_far``, ``other_so_far``) and their totals."""
    return with_running_totals(counts, [desc("fraud_prob")], ["fraud", "other"], groups)


def _with_curve_metrics(cumulative: DataFrame) -> DataFrame:
    ratios = {
        "precision": safe_divide("fraud_so_far", expr("fraud_so_far + other_so_far")),
        "recall": safe_divide("fraud_so_far", "fraud_total"),
    }
    f1 = expr(f"2 * precision * recall / (precision + recall + {F1_EPSILON})")
    return cumulative.withColumns(ratios).withColumn("curve_f1", f1)


def precision_recall(cumulative: DataFrame) -> DataFrame:
    """Return the precision-recall curve, using each distinct score as an inclusive threshold."""
    return _with_curve_metrics(cumulative).selectExpr(
        "fraud_prob AS threshold",
        "fraud_so_far AS true_positives",
        "other_so_far AS false_positives",
        "precision",
        "recall",
    )


def best_threshold(cumulative: DataFrame) -> DataFrame:
    """Return the score with the best curve F1 (lowest on ties) and the metrics for flagging strictly above it."""
    best = (
        _with_curve_metrics(cumulative).orderBy(desc("curve_f1"), "fraud_prob").limit(1)
    )
    confusion = best.selectExpr(
        "fraud_prob AS threshold",
        "curve_f1",
        "fraud_so_far - fraud AS true_positives",
        "other_so_far - other AS false_positives",
        "fraud_total - fraud_so_far + fraud AS false_negatives",
    )
    return confusion.withColumns(metrics.quality()).selectExpr(
        "threshold",
        "curve_f1",
        "true_positives + false_positives AS flagged_rows",
        *metrics.QUALITY_METRICS,
    )


def curve_summary(cumulative: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    """Compute each group's class counts, ``auc``, and the ``threshold`` that ``best_threshold`` would select.

    The AUC is the fraction of fraud/non-fraud pairs in which fraud scores higher, with ties counting as half.
    It is null if either class is missing.
    """
    concordant_pairs = "sum(fraud * (other_total - other_so_far + other / 2))"
    return (
        _with_curve_metrics(cumulative)
        .groupBy(*groups)
        .agg(
            coalesce_zero(F.sum("fraud")).alias("fraud_rows"),
            coalesce_zero(F.sum("other")).alias("other_rows"),
            expr(
                f"try_divide({concordant_pairs}, double(sum(fraud)) * sum(other)) AS auc"
            ),
            expr("max_by(fraud_prob, (curve_f1, -fraud_prob)) AS threshold"),
        )
    )


def area_under_roc(examples: DataFrame, weight: str = "1L") -> DataFrame:
    """Return one row with the class counts and exact ROC AUC of labelled scores."""
    return curve_summary(cumulative_counts(score_counts(examples, weight))).drop(
        "threshold"
    )


def _count_concordant_pairs(
    counts: DataFrame, groups: Sequence[str], order_col: str
) -> DataFrame:
    """Sum each group's class counts and concordant pairs (``won``), both within rows and against lower-ranked rows."""
    preceding = (
        Window.partitionBy(*groups)
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    concordant_pairs = col("won") + col("fraud").cast("double") * coalesce_zero(
        F.sum("other").over(preceding)
    )
    totals = (F.sum(name).alias(name) for name in ("fraud", "other", "won"))
    return counts.withColumn("won", concordant_pairs).groupBy(*groups).agg(*totals)


def area_under_roc_by_group(
    scores: DataFrame, weight: str, groups: Sequence[str]
) -> DataFrame:
    """Compute the exact ``auc`` for each group of labelled scores without materializing a curve.

    ``scores`` is read twice, so it should already be materialized. Pairs are counted within score buckets and then
    across buckets, so the approximate splits only affect how the work is distributed.
    """
    num_buckets = BUCKETS_PER_PARTITION * get_shuffle_partitions(scores.sparkSession)
    splits = scores.approxQuantile(
        "fraud_prob",
        [i / num_buckets for i in range(1, num_buckets)],
        0.5 / num_buckets,
    )
    bucketizer = Bucketizer(
        splits=sorted({-math.inf, 0.0, *splits, math.inf}),
        inputCol="fraud_prob",
        outputCol="band",
    )
    counts = bucketizer.transform(score_counts(scores, weight, groups)).withColumn(
        "won", expr("fraud * (other / 2)")
    )
    totals = _count_concordant_pairs(
        _count_concordant_pairs(counts, [*groups, "band"], "fraud_prob"), groups, "band"
    )
    return totals.selectExpr(*groups, "try_divide(won, double(fraud) * other) AS auc")


def confusion_metrics(
    examples: DataFrame, threshold: float, weight: str = "1L"
) -> DataFrame:
    """Return one row with the confusion matrix, accuracy, precision, recall and F1 for flagging above the threshold."""
    fraud = expr(f"is_fraud * {weight}")
    non_fraud = expr(f"(1 - is_fraud) * {weight}")
    confusion = examples.agg(
        *metrics.confusion_aggregates(
            metrics.above("fraud_prob", threshold), fraud, non_fraud
        )
    )
    return confusion.withColumns({"accuracy": metrics.accuracy(), **metrics.quality()})


def calibrate(counts: DataFrame) -> DataFrame:
    """Calibrate each distinct score to a non-decreasing observed fraud rate using isotonic regression.

    Score ranges are pooled in parallel, and the model keeps only the boundaries of the pooled segments.
    """
    scores = counts.selectExpr(
        "fraud_prob", "fraud + other AS row_count", "fraud AS fraud_rows"
    )
    rates = materialize(scores.withColumn("rate", col("fraud_rows") / col("row_count")))
    if rates.isEmpty():
        return rates.withColumnRenamed("rate", "calibrated_prob")
    regression = IsotonicRegression(
        featuresCol="fraud_prob",
        labelCol="rate",
        weightCol="row_count",
        predictionCol="calibrated_prob",
    )
    return regression.fit(rates).transform(rates).drop("rate")
