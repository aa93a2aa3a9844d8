"""Jobs that split the training month's data, train the classifier and evaluate the model.

Training stops early when validation AUC has not improved for 50 trees, and is capped at ``tree_budget`` trees.
"""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from ledgerhound.jobs.inputs import (
    build_feature_table,
    build_labelled_features,
    read_watchlist,
)
from ledgerhound.model import experiments
from ledgerhound.model.bundle import Bundle, save_bundle
from ledgerhound.model.classifier import DEFAULT_TREE_BUDGET, BoostingParams
from ledgerhound.model.training import (
    Training,
    holdout_report,
    compute_split_metrics,
    train,
)
from ledgerhound.operators import comparison, diagnostics
from ledgerhound.operators.audit import class_shares
from ledgerhound.operators.curves import area_under_roc, confusion_metrics
from ledgerhound.operators.prepare import with_label
from ledgerhound.operators.splits import TEST, stratified_split
from ledgerhound.plans.execution import run_concurrently
from ledgerhound.plans.lineage import materialize, stage
from ledgerhound.plans.skew import fits_broadcast
from ledgerhound.schemas import (
    ACCOUNT_MONTH,
    DEFAULT_THRESHOLD,
    TEST_MONTH,
    TRAIN_MONTH,
)
from ledgerhound.settings import DEFAULT_SETTINGS, FeatureSettings
from ledgerhound.sources.sinks import Output
from ledgerhound.sources.tables import read_table, create_summary_df

log = logging.getLogger(__name__)

TOP_CORRELATIONS = 5
TOP_FEATURES = 10


def _split_examples(spark: SparkSession, data_dir: str, month: int) -> DataFrame:
    return stratified_split(build_labelled_features(spark, data_dir, month), "acct_nbr")


def _build_row_weighted_examples(
    labelled: DataFrame, split_rows: DataFrame
) -> DataFrame:
    """Build one example per (account, split) pair, weighted by the account's transaction count in that split."""
    tx_counts = split_rows.groupBy("acct_nbr", "split").agg(
        count("*").alias("tx_count")
    )
    return materialize(labelled.drop("tx_count").join(tx_counts, "acct_nbr"))


def _report_correlations(labelled: DataFrame) -> list[diagnostics.Correlation]:
    correlations = diagnostics.label_correlations(labelled)
    top_correlations = {
        row.feature: row.correlation for row in correlations[:TOP_CORRELATIONS]
    }
    log.info("Strongest correlations with the label: %s", top_correlations)
    for row in correlations:
        if row.leakage_suspect:
            log.warning(
                "%s may leak the label: its correlation is %.4f",
                row.feature,
                row.correlation,
            )
    return correlations


def train_and_report(
    labelled: DataFrame,
    examples: DataFrame,
    output: Output,
    params: BoostingParams,
    settings: FeatureSettings,
) -> Training:
    """Train on a split of labelled features, test the model, save its bundle and write ``training_report.json``."""
    spark = output.spark
    training, shares, correlations = run_concurrently(
        spark,
        lambda: train(examples, params),
        class_shares(labelled).collect,
        lambda: _report_correlations(labelled),
    )
    test_scores = training.model.score(examples.filter(col("split") == TEST))
    validation_metrics, test_metrics, _ = run_concurrently(
        spark,
        confusion_metrics(
            training.validation_scores, training.threshold, "tx_count"
        ).first,
        lambda: holdout_report(test_scores, training.threshold),
        lambda: save_bundle(spark, output.model_dir, training, settings),
    )
    report = {
        "class_shares": [row.asDict() for row in shares],
        "trees": training.best.trees,
        "threshold": training.threshold,
        "top_features": dict(training.model.importances()[:TOP_FEATURES]),
        "validation": {
            **validation_metrics.asDict(),
            "auc": training.best.validation_auc,
        },
        "test": test_metrics,
    }
    for section, value in report.items():
        log.info("Training result, %s: %s", section, value)
    output.write_report(
        "training_report",
        {**report, "label_correlations": [row._asdict() for row in correlations]},
    )
    return training


def train_fraud_model(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_month: int = TRAIN_MONTH,
    tree_budget: int = DEFAULT_TREE_BUDGET,
    settings: FeatureSettings = DEFAULT_SETTINGS,
    split_by_row: bool = False,
    flag_boundary: bool = False,
) -> DataFrame:
    """Train the class-weighted classifier, tune its threshold for F1, evaluate it and save it as ``model``.

    Writes ``training_report.json`` and returns every account in the training month with its split and probability.
    ``split_by_row`` splits by transaction instead of by account, which inflates the test metrics. ``flag_boundary``
    saves a threshold just below the tuned score, so that accounts with exactly that score are also flagged.
    """
    labelled = build_labelled_features(spark, data_dir, train_month, settings)
    if split_by_row:
        examples = _build_row_weighted_examples(
            labelled, stratified_row_split(spark, data_dir, train_month)
        )
    else:
        examples = stratified_split(labelled, "acct_nbr")
    params = BoostingParams(tree_budget, flag_boundary=flag_boundary)
    training = train_and_report(
        labelled, examples, Output(spark, output_dir), params, settings
    )
    return training.model.score(examples).select(
        "acct_nbr",
        "tx_count",
        "is_fraud",
        "split",
        "fraud_prob",
        lit(training.threshold).alias("threshold"),
    )


def tuned_model_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_month: int = TRAIN_MONTH,
    tree_budget: int = DEFAULT_TREE_BUDGET,
) -> DataFrame:
    """Run ``train_fraud_model`` and report train, validation and test metrics at the tuned threshold.

    Metrics are weighted by transaction count. A large gap between train and test indicates overfitting; a large gap
    between validation and test indicates that the threshold was tuned on too few fraud examples.
    """
    scored = materialize(
        train_fraud_model(spark, data_dir, output_dir, train_month, tree_budget)
    )
    totals = scored.agg(
        F.max("threshold"), F.sum("tx_count"), expr("sum(is_fraud * tx_count)")
    )
    threshold, total_rows, total_fraud_rows = totals.first()
    metrics = compute_split_metrics(scored, threshold)
    return metrics.selectExpr(
        "*", f"{total_rows}L AS total_rows", f"{total_fraud_rows}L AS total_fraud_rows"
    )


def retrain_and_promote(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    train_month: int = TRAIN_MONTH,
    tree_budget: int = DEFAULT_TREE_BUDGET,
    deployed_threshold: float = DEFAULT_THRESHOLD,
) -> DataFrame:
    """Train a ``candidate`` model and promote it to ``model_dir`` only if it beats the ``saved_risk`` scores on F1.

    The comparison uses the test accounts scored by both, and the decision is written to ``promotion.json``. Promotion
    is atomic. If the candidate is rejected, ``model_dir`` (default: ``model`` in the output directory) is unchanged.
    """
    output = Output(spark, output_dir)
    deployed_scores = read_table(spark, data_dir, "saved_risk")
    candidate_output = Output(spark, output.path("candidate"))
    candidate_scores = train_fraud_model(
        spark, data_dir, candidate_output.folder, train_month, tree_budget
    )
    accounts = materialize(
        comparison.side_by_side(candidate_scores, deployed_scores, deployed_threshold)
    )
    decision = comparison.promotion_decision(accounts.filter(col("split") == TEST))
    log.info("Retraining: %s", decision)
    output.write_report("promotion", decision)
    if decision["promoted"]:
        Bundle.load(spark, candidate_output.model_dir).release(
            spark, model_dir or output.model_dir
        )
    return accounts.withColumns({name: lit(value) for name, value in decision.items()})


def label_correlation(
    spark: SparkSession, data_dir: str, train_month: int = TRAIN_MONTH
) -> DataFrame:
    """Rank the features by their correlation with the fraud label, and warn of likely label leakage."""
    rows = _report_correlations(build_labelled_features(spark, data_dir, train_month))
    return create_summary_df(
        spark,
        rows,
        "feature string, correlation double, corr_rank int, leakage_suspect boolean",
    )


def feature_drift(
    spark: SparkSession,
    data_dir: str,
    train_month: int = TRAIN_MONTH,
    test_month: int = TEST_MONTH,
) -> DataFrame:
    """Report feature drift between the training and test months, as a check before scoring the test month."""
    return diagnostics.drift(
        build_feature_table(spark, data_dir), train_month, test_month
    )


def stratified_account_split(
    spark: SparkSession, data_dir: str, train_month: int = TRAIN_MONTH
) -> DataFrame:
    """Split the training month's accounts 64/16/20, stratified by label, so that no account leaks across splits."""
    transactions = read_table(spark, data_dir, "bank_txns", ACCOUNT_MONTH).filter(
        col("data_month") == train_month
    )
    watchlist = read_watchlist(spark, data_dir)
    return stratified_split(
        materialize(with_label(transactions.select("acct_nbr").distinct(), watchlist)),
        "acct_nbr",
    )


def stratified_row_split(
    spark: SparkSession, data_dir: str, train_month: int = TRAIN_MONTH
) -> DataFrame:
    """Split the training month's transactions 64/16/20, stratified by label. An account can span multiple splits."""
    transactions = read_table(spark, data_dir, "bank_txns", ["tx_seq", *ACCOUNT_MONTH])
    month_transactions = transactions.filter(col("data_month") == train_month).drop(
        "data_month"
    )
    watchlist = read_watchlist(spark, data_dir)
    labelled = with_label(month_transactions, watchlist, spread="tx_seq")
    # The split scans its input three times. Recomputing is cheaper than staging unless the label join shuffles.
    return stratified_split(
        labelled if fits_broadcast(watchlist) else stage(labelled), "tx_seq"
    )


def early_stopping_curve(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_month: int = TRAIN_MONTH,
    tree_budget: int = DEFAULT_TREE_BUDGET,
) -> DataFrame:
    """Report validation AUC by number of trees until early stopping, and save the best iteration as ``model``."""
    training = train(
        _split_examples(spark, data_dir, train_month), BoostingParams(tree_budget)
    )
    save_bundle(spark, Output(spark, output_dir).model_dir, training)
    rows = [
        (point.trees, point.validation_auc, point == training.best, tree_budget)
        for point in training.curve
    ]
    return create_summary_df(
        spark,
        rows,
        "trees int, validation_auc double, is_best boolean, tree_budget int",
    )


def feature_importance(
    spark: SparkSession,
    data_dir: str,
    train_month: int = TRAIN_MONTH,
    tree_budget: int = DEFAULT_TREE_BUDGET,
) -> DataFrame:
    """Train the classifier and rank its 32 features by importance."""
    model = train(
        _split_examples(spark, data_dir, train_month), BoostingParams(tree_budget)
    ).model
    rows = [
        (name, score, rank, rank <= TOP_FEATURES)
        for rank, (name, score) in enumerate(model.importances(), 1)
    ]
    return create_summary_df(
        spark,
        rows,
        "feature string, importance double, importance_rank int, in_top_ten boolean",
    )


def cross_validated_scores(
    spark: SparkSession,
    data_dir: str,
    train_month: int = TRAIN_MONTH,
    tree_budget: int = DEFAULT_TREE_BUDGET,
) -> DataFrame:
    """Compute an out-of-fold score for every labelled account, for unbiased evaluation."""
    labelled = build_labelled_features(spark, data_dir, train_month)
    scored = experiments.out_of_fold_scores(labelled, BoostingParams(tree_budget))
    return scored.select("acct_nbr", "is_fraud", "fold", "fraud_prob")


def hyperparameter_search(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    train_month: int = TRAIN_MONTH,
    tree_budget: int = DEFAULT_TREE_BUDGET,
) -> DataFrame:
    """Compare the defaults against shallower trees and no class weighting, and save the best run as ``model``.

    Model selection uses the validation split; only the best model is evaluated on the test split.
    """
    examples = _split_examples(spark, data_dir, train_month)
    best_run, *other_runs = experiments.try_settings(
        examples, BoostingParams(tree_budget)
    )
    test_metrics, _ = run_concurrently(
        spark,
        lambda: area_under_roc(
            best_run.model.score(examples.filter(col("split") == TEST))
        ).first(),
        lambda: save_bundle(spark, Output(spark, output_dir).model_dir, best_run),
    )
    rows = [
        (
            run.params.max_depth,
            run.params.fraud_weight,
            run.best.validation_auc,
            run is best_run,
            auc,
        )
        for run, auc in [
            (best_run, test_metrics.auc),
            *((run, None) for run in other_runs),
        ]
    ]
    schema = "max_depth int, fraud_weight int, validation_auc double, is_best boolean, test_auc double"
    return create_summary_df(spark, rows, schema)


def split_leakage_comparison(
    spark: SparkSession,
    data_dir: str,
    train_month: int = TRAIN_MONTH,
    tree_budget: int = DEFAULT_TREE_BUDGET,
) -> DataFrame:
    """Measure how much leakage inflates the test metrics when splitting by transaction instead of by account."""
    params = BoostingParams(tree_budget)
    labelled, split_rows = run_concurrently(
        spark,
        lambda: build_labelled_features(spark, data_dir, train_month),
        lambda: stratified_row_split(spark, data_dir, train_month),
    )
    by_row, by_account = run_concurrently(
        spark,
        lambda: experiments.split_results(
            _build_row_weighted_examples(labelled, split_rows), params
        ),
        lambda: experiments.split_results(
            stratified_split(labelled, "acct_nbr"), params
        ),
    )
    schema = """split_unit string, total_rows bigint, test_rows bigint, leaked_rows bigint,
                test_auc double, test_f1 double"""
    return create_summary_df(
        spark, [("row", *by_row.values()), ("account", *by_account.values())], schema
    )
