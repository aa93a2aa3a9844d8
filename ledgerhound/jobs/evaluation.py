"""Jobs that evaluate account scores (``saved_risk``) and transaction scores (``holdout_scores``) against fraud reports.

``model_dir`` is the directory containing the saved threshold; jobs that write output default to their ``model``
subdirectory. A missing or unreadable threshold falls back to 0.5.
"""

from pyspark.sql import DataFrame, SparkSession

from ledgerhound.jobs.inputs import (
    build_feature_table,
    read_holdout_examples,
    read_watchlist,
)
from ledgerhound.operators import (
    activity,
    comparison,
    curves,
    decisions,
    diagnostics,
    evaluation,
    features,
)
from ledgerhound.operators.distribution import describe_scores
from ledgerhound.operators.prepare import with_label
from ledgerhound.plans.lineage import materialize
from ledgerhound.schemas import ACCOUNT_MONTH, TRAIN_MONTH
from ledgerhound.settings import load_threshold, save_threshold
from ledgerhound.sources import exports
from ledgerhound.sources.sinks import Output
from ledgerhound.sources.tables import read_table


def _read_labelled_risk(spark: SparkSession, data_dir: str) -> DataFrame:
    return with_label(
        read_table(spark, data_dir, "saved_risk"), read_watchlist(spark, data_dir)
    )


def account_outcomes(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """List every account's outcome based on the saved risk table: caught, missed, false alarm or cleared."""
    risk = read_table(spark, data_dir, "saved_risk")
    return evaluation.outcomes(
        risk, read_watchlist(spark, data_dir), load_threshold(spark, model_dir)
    ).drop("is_fraud")


def evaluation_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Compare the saved risk table with the watchlist and write the report as ``evaluation_results.json``.

    Reported accounts that were never scored count as missed, so the four cells can exceed ``total_accounts``.
    """
    output = Output(spark, output_dir)
    risk = read_table(spark, data_dir, "saved_risk")
    threshold = load_threshold(spark, model_dir or output.model_dir)
    report = materialize(
        evaluation.report(
            evaluation.outcomes(risk, read_watchlist(spark, data_dir), threshold)
        )
    )
    exports.write_evaluation_report(output, report.first())
    return report


def money_by_outcome(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Aggregate transaction amounts by account outcome (caught, missed, etc.) based on the saved risk table."""
    transactions = read_table(
        spark, data_dir, "bank_txns", ["acct_nbr", "drcr", "tx_amt"]
    )
    return activity.money_by_outcome(
        account_outcomes(spark, data_dir, model_dir), transactions
    )


def threshold_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute account-level alert volume, precision, recall and F1 for thresholds from 0% to 100%."""
    return evaluation.threshold_sweep(
        read_table(spark, data_dir, "saved_risk"), read_watchlist(spark, data_dir)
    )


def segment_metrics(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    train_month: int = TRAIN_MONTH,
) -> DataFrame:
    """Compute classification metrics for the saved risk table by account type, income band and region."""
    return evaluation.segment_quality(
        _read_labelled_risk(spark, data_dir),
        read_table(spark, data_dir, "bank_accounts"),
        read_table(spark, data_dir, "bank_customers"),
        train_month,
        load_threshold(spark, model_dir),
    )


def gains_by_decile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute cumulative gains: the share of known fraud captured up to each decile of the risk ranking."""
    return evaluation.gains(_read_labelled_risk(spark, data_dir))


def rule_score_backtest(
    spark: SparkSession, data_dir: str, train_month: int = TRAIN_MONTH
) -> DataFrame:
    """Backtest the rule-based score against the watchlist at every threshold, as a baseline for models."""
    month_filter = f"data_month = {train_month:d}"
    indicators = features.risk_indicator_features(
        read_table(
            spark, data_dir, "bank_txns", [*ACCOUNT_MONTH, *features.SHARING_INPUTS]
        ).filter(month_filter),
        read_table(spark, data_dir, "bank_accounts").filter(month_filter),
    )
    return evaluation.rule_backtest(
        with_label(indicators, read_watchlist(spark, data_dir))
    )


def error_feature_profile(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    train_month: int = TRAIN_MONTH,
) -> DataFrame:
    """Profile account features by outcome (caught, missed, false alarm, cleared) for model error analysis."""
    scored = account_outcomes(spark, data_dir, model_dir).filter(
        "fraud_prob IS NOT NULL"
    )
    return diagnostics.profile_by_outcome(
        build_feature_table(spark, data_dir, train_month).join(scored, "acct_nbr")
    )


def pr_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact precision-recall curve of the holdout transaction scores."""
    return curves.precision_recall(
        curves.cumulative_counts(
            curves.score_counts(read_holdout_examples(spark, data_dir))
        )
    )


def best_f1_threshold(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find and apply the threshold that maximises F1, and save it to the output's ``model`` directory for later jobs.

    The curve uses ``score >= threshold`` but predictions use ``score > threshold``, so ``f1_score`` can be lower
    than ``curve_f1``.
    """
    cumulative = curves.cumulative_counts(
        curves.score_counts(read_holdout_examples(spark, data_dir))
    )
    best = materialize(curves.best_threshold(cumulative))
    if best_row := best.first():
        save_threshold(spark, Output(spark, output_dir).model_dir, best_row.threshold)
    return best


def threshold_boundary_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count accounts whose prediction at the tuned threshold changes with strict comparison or four-decimal rounding.

    Tuning flags raw scores at or above the threshold. If the other rules miss substantially more fraud, train with
    ``flag_boundary``.
    """
    cumulative = curves.cumulative_counts(
        curves.score_counts(read_holdout_examples(spark, data_dir))
    )
    accounts = decisions.first_score_per_account(
        read_table(spark, data_dir, "holdout_scores")
    )
    with_threshold = accounts.withColumn(
        "threshold", curves.best_threshold(cumulative).select("threshold").scalar()
    )
    return comparison.boundary_rules(
        with_label(with_threshold, read_watchlist(spark, data_dir))
    )


def holdout_metrics(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Compute the confusion matrix, accuracy, precision, recall and F1 of the holdout transaction scores."""
    return curves.confusion_metrics(
        read_holdout_examples(spark, data_dir), load_threshold(spark, model_dir)
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact area under the ROC curve of the holdout transaction scores."""
    return curves.area_under_roc(read_holdout_examples(spark, data_dir))


def score_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics and exact quartiles of the holdout transaction scores, overall and by fraud label."""
    column_mapping = {
        "count": "row_count",
        **{name: f"{name}_prob" for name in ("mean", "std", "min", "max")},
    }
    return describe_scores(read_holdout_examples(spark, data_dir)).withColumnsRenamed(
        column_mapping
    )


def calibrate_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a calibration mapping from a class-weighted model's inflated scores to observed fraud rates."""
    return curves.calibrate(curves.score_counts(read_holdout_examples(spark, data_dir)))
