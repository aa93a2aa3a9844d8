"""Binary classification metrics."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit, when

from ledgerhound.functions.numeric import coalesce_zero, safe_divide

# Maps each confusion matrix column to its account outcome label.
OUTCOMES = {
    "true_positives": "caught",
    "false_positives": "false_alarm",
    "false_negatives": "missed",
    "true_negatives": "cleared",
}
CONFUSION_COLUMNS = list(OUTCOMES)
QUALITY_METRICS = ["precision", "recall", "f1_score"]


def above(score_col: str, threshold: float) -> Column:
    """Return whether the score is strictly above the threshold; false for null scores."""
    return coalesce(col(score_col) > float(threshold), lit(False))


def confusion_aggregates(
    flagged: Column, fraud_count: Column, non_fraud_count: Column
) -> list[Column]:
    """Build the ``CONFUSION_COLUMNS`` aggregates from per-row counts of fraud and non-fraud examples."""
    cells = [
        (flagged, fraud_count),
        (flagged, non_fraud_count),
        (~flagged, fraud_count),
        (~flagged, non_fraud_count),
    ]
    return [
        coalesce_zero(F.sum(when(condition, count))).alias(name)
        for name, (condition, count) in zip(CONFUSION_COLUMNS, cells, strict=True)
    ]


def quality() -> dict[str, Column]:
    """Compute precision, recall and F1 from ``CONFUSION_COLUMNS``; each is 0 when its denominator is zero."""
    tp, fp, fn = (col(name) for name in CONFUSION_COLUMNS[:3])
    return {
        "precision": safe_divide(tp, tp + fp),
        "recall": safe_divide(tp, tp + fn),
        "f1_score": safe_divide(tp * 2, tp * 2 + fp + fn),
    }


def accuracy() -> Column:
    """Compute accuracy from ``CONFUSION_COLUMNS``; 0 when there are no examples."""
    return safe_divide(
        expr("true_positives + true_negatives"), expr(" + ".join(CONFUSION_COLUMNS))
    )


def outcome(flagged: Column, is_fraud: Column) -> Column:
    """Return an account's outcome label: caught, missed, false_alarm or cleared."""
    return (
        when(is_fraud & flagged, "caught")
        .when(is_fraud, "missed")
        .when(flagged, "false_alarm")
        .otherwise("cleared")
    )
