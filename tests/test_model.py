import csv
import json
import logging
import math
import shutil
from collections import Counter
from inspect import signature
from pathlib import Path

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.sql.functions import expr

from ledgerhound.jobs import training
from ledgerhound.jobs.inputs import build_labelled_features
from ledgerhound.model import classifier
from ledgerhound.model.classifier import (
    Booster,
    BoostingParams,
    FraudModel,
    build_training_set,
)
from ledgerhound.model.training import (
    ValidationCheck,
    select_best_check,
    find_early_stopping_point,
    train,
)
from ledgerhound.operators.features import FEATURE_NAMES
from ledgerhound.operators.splits import stratified_split
from ledgerhound.settings import FeatureSettings
from ledgerhound.sources.sinks import Output
from ledgerhound.sources.versions import current_version
from tests.support import (
    pairwise_auc,
    session_settings,
    read_table_rows,
    write_tables,
)

SMALL_MODEL_PARAMS = BoostingParams(tree_budget=4, max_depth=2)


@pytest.fixture(scope="module")
def labelled(spark, sample_dir):
    return build_labelled_features(spark, sample_dir, 202412)


@pytest.fixture(scope="module")
def examples(labelled):
    return stratified_split(labelled, "acct_nbr")


def collect_scores(model, features_df):
    return dict(model.score(features_df).select("acct_nbr", "fraud_prob").collect())


def auc(rows):
    return pairwise_auc([(row.fraud_prob, row.is_fraud, 1) for row in rows])


def best_f1_threshold(rows):
    def f1(threshold):
        flagged = [row for row in rows if row.fraud_prob >= threshold]
        true_positives = sum(row.tx_count * row.is_fraud for row in flagged)
        precision = true_positives / sum(row.tx_count for row in flagged)
        recall = true_positives / sum(row.tx_count * row.is_fraud for row in rows)
        return 2 * precision * recall / (precision + recall + 1e-8)

    return max(sorted(row.fraud_prob for row in rows), key=f1)


def test_model_detects_fraud_in_held_out_accounts(trained, sample_dir):
    tx_counts = Counter(
        row["acct_nbr"]
        for row in read_table_rows(sample_dir, "bank_txns")
        if row["data_month"] == 202412
    )
    assert sorted(row[:2] for row in trained.accounts) == sorted(tx_counts.items())
    assert auc([row for row in trained.accounts if row.split == "test"]) > 0.8


def test_threshold_maximizes_validation_f1(trained):
    validation_rows = [row for row in trained.accounts if row.split == "validation"]
    assert {row.threshold for row in trained.accounts} == {
        best_f1_threshold(validation_rows)
    }


def test_training_report_has_transaction_level_test_metrics(trained):
    report = json.loads((trained.folder / "training_report.json").read_text())
    test_rows = [row for row in trained.accounts if row.split == "test"]
    true_positives = sum(
        row.tx_count
        for row in test_rows
        if row.is_fraud and row.fraud_prob > row.threshold
    )
    weighted_auc = pairwise_auc(
        [(row.fraud_prob, row.is_fraud, row.tx_count) for row in test_rows]
    )
    assert report["test"]["true_positives"] == true_positives
    assert report["test"]["auc"] == pytest.approx(weighted_auc)
    assert report["test"]["score_distribution"]["all"]["count"] == sum(
        row.tx_count for row in test_rows
    )
    assert [
        len(report[section])
        for section in ("class_shares", "top_features", "label_correlations")
    ] == [2, 10, 32]


@pytest.mark.parametrize(
    ("aucs", "best", "stop"),
    [
        ([0.7, 0.8, 0.9], 75, None),
        ([0.8, 0.8, 0.8], 25, 75),
        ([0.8, 0.7, 0.9, 0.8, 0.8], 75, 125),
        ([None, None, None], 25, 75),
    ],
)
def test_early_stopping_rule(aucs, best, stop):
    curve = [ValidationCheck(25 * i, value) for i, value in enumerate(aucs, 1)]
    assert (
        select_best_check(curve).trees,
        find_early_stopping_point(curve, patience=50),
    ) == (best, stop)


def test_early_stopping_keeps_best_tree_count(examples):
    params = BoostingParams(patience=3, max_depth=2, learning_rate=0.5)
    result = train(examples, params)
    assert result.curve[-1].trees == result.best.trees + 3 < params.tree_budget
    refitted = Booster(
        build_training_set(examples.filter("split = 'train'").repartition(5)), params
    )
    assert collect_scores(result.model, examples) == collect_scores(
        refitted.grow_to(result.best.trees), examples
    )


def test_default_early_stopping_patience_is_fifty_trees(examples):
    result = train(
        examples.withColumn("is_fraud", expr("int(total_ip_reuse > 0)")),
        BoostingParams(max_depth=1),
    )
    assert result.params.tree_budget == 1_500
    assert (result.model.size, result.curve) == (25, [(25, 1.0), (50, 1.0), (75, 1.0)])


def test_staged_margins_match_truncated_ensembles(labelled):
    booster = Booster(build_training_set(labelled), BoostingParams())
    staged = booster.grow_to(10).staged_margins(labelled, [3, 6, 10]).collect()
    for num_trees in (3, 6, 10):
        actual = {
            row.acct_nbr: 1 / (1 + math.exp(-2 * row.margin))
            for row in staged
            if row.trees == num_trees
        }
        assert actual == pytest.approx(
            collect_scores(booster.grow_to(num_trees), labelled)
        )


@pytest.mark.parametrize(("fraud_weight", "fraud_rows"), [(1, 1), (10, 1), (10, 3)])
def test_sample_weight_is_tx_count_times_class_weight(spark, fraud_weight, fraud_rows):
    columns = [
        "string(id) AS acct_nbr",
        "int(id < 4) AS is_fraud",
        f"if(id < 4, {fraud_rows}, 2) AS tx_count",
    ]
    constant_df = spark.range(24).selectExpr(
        *columns, *(f"0D AS {name}" for name in FEATURE_NAMES)
    )
    model = Booster(
        build_training_set(constant_df),
        BoostingParams(fraud_weight=fraud_weight, row_share=1.0),
    ).grow_to(1)
    pos_weight = 4 * fraud_rows * fraud_weight
    neg_weight = 20 * 2
    assert model.leaf_margins() == [
        [pytest.approx((pos_weight - neg_weight) / (pos_weight + neg_weight))]
    ]


def test_booster_matches_mllib_with_one_tree_per_round(labelled):
    training_df = build_training_set(labelled)
    model = Booster(
        training_df, BoostingParams(max_depth=3, fraud_weight=1, trees_per_round=1)
    ).grow_to(4)
    sampling = {
        "subsamplingRate": 0.8,
        "featureSubsetStrategy": "0.8",
        "minInstancesPerNode": 10,
        "seed": 42,
    }
    mllib_gbt = GBTClassifier(
        labelCol="is_fraud",
        weightCol="tx_count",
        maxIter=4,
        maxDepth=3,
        stepSize=0.03,
        **sampling,
    )
    assert collect_scores(model, labelled) == pytest.approx(
        collect_scores(FraudModel(mllib_gbt.fit(training_df)), labelled)
    )


def test_model_is_independent_of_shuffle_partition_count(spark, examples, monkeypatch):
    monkeypatch.setattr(classifier, "MIN_ACCOUNTS_PER_TASK", 300)
    models = []
    for num_partitions in ("2", "13"):
        with session_settings(spark, {"spark.sql.shuffle.partitions": num_partitions}):
            models.append(
                Booster(
                    build_training_set(examples.repartition("is_fraud", "tx_count")),
                    SMALL_MODEL_PARAMS,
                ).grow_to(7)
            )
    assert collect_scores(models[0], examples) == pytest.approx(
        collect_scores(models[1], examples), abs=1e-12
    )


def test_training_ignores_test_split_labels(examples):
    flipped_df = examples.withColumn(
        "is_fraud", expr("if(split = 'test', 1 - is_fraud, is_fraud)")
    )
    assert (
        train(flipped_df, SMALL_MODEL_PARAMS).curve
        == train(examples, SMALL_MODEL_PARAMS).curve
    )


@pytest.mark.parametrize("accounts", [2, 60])
def test_training_handles_single_class_or_empty_validation_set(
    spark, labelled, tmp_path, accounts
):
    non_fraud_df = labelled.filter("is_fraud = 0").orderBy("acct_nbr").limit(accounts)
    split_df = stratified_split(non_fraud_df, "acct_nbr")
    result = training.train_and_report(
        non_fraud_df,
        split_df,
        Output(spark, tmp_path),
        SMALL_MODEL_PARAMS,
        FeatureSettings(),
    )
    assert {check.validation_auc for check in result.curve} == {None}
    assert result.model.size == 1
    assert {importance for _, importance in result.model.importances()} == {0}


def test_training_with_row_split_and_inclusive_threshold(spark, tiny_dir):
    rows = training.train_fraud_model(
        spark, tiny_dir, tree_budget=3, split_by_row=True, flag_boundary=True
    ).collect()
    transactions = (
        training.stratified_row_split(spark, tiny_dir)
        .select("acct_nbr", "split")
        .collect()
    )
    assert {(row.acct_nbr, row.split): row.tx_count for row in rows} == Counter(
        transactions
    )
    tuned_threshold = best_f1_threshold(
        [row for row in rows if row.split == "validation"]
    )
    assert (
        0 < min(tuned_threshold, round(tuned_threshold, 4)) - rows[0].threshold < 1e-12
    )


def test_training_raises_on_empty_input(examples):
    with pytest.raises(ValueError, match="no labelled accounts"):
        train(examples.limit(0), SMALL_MODEL_PARAMS)


def test_label_leakage_logs_warning(spark, tmp_path, caplog):
    rows = [
        {
            "tx_seq": n,
            "data_month": 202412,
            "acct_nbr": f"A{n}",
            "same_number_ip": int(n < 3),
        }
        for n in range(9)
    ]
    data_dir = write_tables(
        tmp_path, bank_txns=rows, bank_accounts=[], watchlist=rows[:3]
    )
    with caplog.at_level(logging.WARNING):
        suspects_df = (
            training.label_correlation(spark, data_dir)
            .filter("leakage_suspect")
            .orderBy("corr_rank")
        )
    assert [row.feature for row in suspects_df.collect()] == [
        "max_ip_reuse",
        "total_ip_reuse",
    ]
    assert "total_ip_reuse may leak the label" in caplog.text


def test_feature_importances_are_ranked_and_normalized(spark, tiny_dir):
    rows = (
        training.feature_importance(spark, tiny_dir, tree_budget=4)
        .orderBy("importance_rank")
        .collect()
    )
    assert sorted(row.feature for row in rows) == sorted(FEATURE_NAMES)
    assert rows == sorted(rows, key=lambda row: (-row.importance, row.feature))
    assert sum(row.importance for row in rows) == pytest.approx(1)
    assert [row.in_top_ten for row in rows] == [True] * 10 + [False] * 22


@pytest.mark.parametrize(
    "job",
    ["cross_validated_scores", "hyperparameter_search", "split_leakage_comparison"],
)
def test_model_comparison_jobs_default_to_full_tree_budget(job):
    assert (
        signature(getattr(training, job)).parameters["tree_budget"].default
        == classifier.DEFAULT_TREE_BUDGET
    )


def test_out_of_fold_scores_use_model_trained_on_other_folds(
    spark, sample_dir, labelled
):
    scored_df = training.cross_validated_scores(spark, sample_dir, tree_budget=3)
    rows = scored_df.collect()
    assert len(rows) == labelled.count()
    assert auc(rows) > 0.75
    other_folds_df = scored_df.filter("fold != 2").selectExpr(
        "acct_nbr", "if(fold = 3, 'validation', 'train') AS split"
    )
    expected = collect_scores(
        train(labelled.join(other_folds_df, "acct_nbr"), BoostingParams(3)).model,
        labelled,
    )
    assert all(
        row.fraud_prob == expected[row.acct_nbr] for row in rows if row.fold == 2
    )


def test_hyperparameter_search_tests_and_saves_only_best_model(
    spark, sample_dir, tmp_path
):
    rows = sorted(
        training.hyperparameter_search(
            spark, sample_dir, tmp_path, tree_budget=3
        ).collect()
    )
    assert [row[:2] for row in rows] == [
        (depth, weight) for depth in (3, 5, 7) for weight in (1, 10)
    ]
    best_trial = max(rows, key=lambda row: row.validation_auc)
    assert (
        [row for row in rows if row.is_best]
        == [row for row in rows if row.test_auc is not None]
        == [best_trial]
    )
    assert best_trial.test_auc > 0.7
    saved_params = json.loads(
        Path(current_version(spark, f"{tmp_path}/model"), "training.json").read_text()
    )["params"]
    assert (saved_params["max_depth"], saved_params["fraud_weight"]) == best_trial[:2]


def test_only_row_split_causes_leakage(spark, sample_dir):
    by_row, by_account = training.split_leakage_comparison(
        spark, sample_dir, tree_budget=3
    ).collect()
    rows = training.stratified_row_split(spark, sample_dir).collect()
    train_accounts = {row.acct_nbr for row in rows if row.split == "train"}
    test_rows = [row for row in rows if row.split == "test"]
    assert by_row[:4] == (
        "row",
        len(rows),
        len(test_rows),
        sum(row.acct_nbr in train_accounts for row in test_rows),
    )
    assert (by_account.split_unit, by_account.total_rows, by_account.leaked_rows) == (
        "account",
        len(rows),
        0,
    )
    assert by_row.test_auc > 0.9
