"""Tests for the read, tree traversal and shuffle costs of training, using synthetic accounts."""

from contextlib import closing
from pathlib import Path
from threading import Barrier
from urllib.parse import urlparse

import pytest
from pyspark.ml.regression import DecisionTreeRegressionModel
from pyspark.sql.functions import col, expr

from ledgerhound.jobs.training import train_and_report
from ledgerhound.model import classifier, training
from ledgerhound.model.classifier import (
    Booster,
    BoostingParams,
    FraudModel,
    build_training_set,
)
from ledgerhound.model.training import train
from ledgerhound.operators.features import FEATURE_NAMES
from ledgerhound.plans import lineage, ordering
from ledgerhound.settings import DEFAULT_SETTINGS
from ledgerhound.sources.sinks import Output
from tests.support import with_read_counter, pairwise_auc


def make_synthetic_examples(spark, num_accounts):
    feature_exprs = (
        f"double(pmod(hash(id, {i}), 50)) AS {name}"
        for i, name in enumerate(FEATURE_NAMES)
    )
    split_expr = "CASE id % 5 WHEN 0 THEN 'test' WHEN 1 THEN 'validation' ELSE 'train' END AS split"
    df = spark.range(num_accounts).selectExpr(
        "string(id) AS acct_nbr", "1 + id % 3 AS tx_count", split_expr, *feature_exprs
    )
    return df.withColumn(
        "is_fraud", expr("int(avg_tx_amount + avg_balance + risk_score > 100)")
    )


@pytest.fixture(scope="module")
def examples(spark):
    return make_synthetic_examples(spark, 600)


def test_boosting_reads_training_set_once(examples):
    training_df, rows_read = with_read_counter(build_training_set(examples))
    with closing(Booster(training_df, BoostingParams(max_depth=1))) as booster:
        booster.grow_to(6)
    assert rows_read.value == 600


def test_python_tree_wrappers_are_created_lazily(examples, monkeypatch):
    wrapped_trees = []
    original_init = DecisionTreeRegressionModel.__init__

    def spy_init(tree, java_model):
        wrapped_trees.append(tree)
        original_init(tree, java_model)

    monkeypatch.setattr(DecisionTreeRegressionModel, "__init__", spy_init)
    with closing(
        Booster(build_training_set(examples), BoostingParams(max_depth=1))
    ) as booster:
        model = booster.grow_to(6)
    assert sum(importance for _, importance in model.importances()) == pytest.approx(1)
    assert model.staged_margins(examples, [6]).first().trees == 6
    assert len(wrapped_trees) == 0
    assert [tree.depth for tree in model.ensemble.trees] == [1] * 6


def test_training_leaves_cache_empty(spark, examples):
    spark.catalog.clearCache()
    train(examples, BoostingParams(tree_budget=3, max_depth=1))
    assert spark._jsparkSession.sharedState().cacheManager().isEmpty()


def test_validation_traverses_each_tree_once_and_evaluates_full_ensembles(
    examples, monkeypatch
):
    tree_counts = []
    original_with_leaves = FraudModel.with_leaves

    def spy_with_leaves(model, df):
        tree_counts.append(model.size)
        return original_with_leaves(model, df)

    monkeypatch.setattr(FraudModel, "with_leaves", spy_with_leaves)
    params = BoostingParams(
        tree_budget=8, patience=2, max_depth=2, learning_rate=0.2, trees_per_round=2
    )
    curve = train(examples, params).curve
    assert len(tree_counts) > 1
    assert sum(tree_counts) == curve[-1].trees
    with closing(
        Booster(build_training_set(examples.filter("split = 'train'")), params)
    ) as booster:
        for num_trees, auc in curve:
            scored_df = booster.grow_to(num_trees).score(
                examples.filter("split = 'validation'")
            )
            assert auc == pytest.approx(
                pairwise_auc(
                    scored_df.select("fraud_prob", "is_fraud", "tx_count").collect()
                )
            )


def test_training_partition_count_is_constant_until_max_accounts_per_task(
    spark, monkeypatch
):
    monkeypatch.setattr(classifier, "MIN_ACCOUNTS_PER_TASK", 20)
    monkeypatch.setattr(classifier, "MAX_ACCOUNTS_PER_TASK", 1_000)
    account_counts = [1_200, 7_200, 20_000]
    training_dfs = [
        build_training_set(make_synthetic_examples(spark, num_accounts))
        for num_accounts in account_counts
    ]
    assert [df.rdd.getNumPartitions() for df in training_dfs] == [12, 12, 20]
    assert [df.count() for df in training_dfs] == account_counts


def test_holdout_report_reads_scores_once(examples):
    scored_df, rows_read = with_read_counter(
        examples.withColumn("fraud_prob", col("risk_score") / 50)
    )
    assert (
        training.holdout_report(scored_df, 0.5)["score_distribution"]["all"]["count"]
        == 1_200
    )
    assert rows_read.value == 600


def track_checkpoint_sizes(monkeypatch, module):
    """Patch `module.materialize` and return a list that collects the size in bytes of each subsequent checkpoint."""
    checkpoint_sizes = []
    original_materialize = lineage.materialize

    def spy_materialize(df):
        checkpointed_df = original_materialize(df)
        checkpoint_dir = urlparse(
            checkpointed_df._jdf.queryExecution()
            .logical()
            .rdd()
            .getCheckpointFile()
            .get()
        ).path
        checkpoint_sizes.append(
            sum(
                part_file.stat().st_size
                for part_file in Path(checkpoint_dir).glob("part-*")
            )
        )
        return checkpointed_df

    monkeypatch.setattr(module, "materialize", spy_materialize)
    return checkpoint_sizes


def test_boosting_checkpoints_only_margins_and_produces_same_trees(
    examples, monkeypatch
):
    monkeypatch.setattr(classifier, "MIN_ACCOUNTS_PER_TASK", 300)
    training_set_sizes = track_checkpoint_sizes(monkeypatch, classifier)
    margin_sizes = track_checkpoint_sizes(monkeypatch, lineage)
    training_df = build_training_set(examples)
    leaf_margins = []
    for checkpoint_interval in (2, 100):
        monkeypatch.setattr(lineage, "STEPS_BETWEEN_CUTS", checkpoint_interval)
        with closing(
            Booster(training_df, BoostingParams(max_depth=2, trees_per_round=1))
        ) as booster:
            leaf_margins.append(booster.grow_to(4).leaf_margins())
    assert leaf_margins[0] == leaf_margins[1]
    assert len(margin_sizes) == 2
    assert max(margin_sizes) < training_set_sizes[0] / 5


def test_validation_checkpoints_features_only_once(spark, monkeypatch):
    checkpoint_sizes = track_checkpoint_sizes(monkeypatch, training)
    params = BoostingParams(
        tree_budget=8, patience=2, max_depth=2, learning_rate=0.2, trees_per_round=2
    )
    train(make_synthetic_examples(spark, 6_000), params)
    features_size, *validation_sizes = checkpoint_sizes
    assert validation_sizes
    assert max(validation_sizes) < features_size / 4


def test_boosting_runs_concurrently_with_validation_and_produces_same_trees(
    examples, monkeypatch
):
    training_df = build_training_set(examples)
    params = BoostingParams(tree_budget=4, max_depth=1, trees_per_round=2)
    barrier = Barrier(2, timeout=30)

    def with_barrier(func):
        def wrapper(*args):
            barrier.wait()
            return func(*args)

        return wrapper

    with closing(Booster(training_df, params)) as booster, closing(
        Booster(training_df, params)
    ) as baseline_booster:
        booster.grow_to(1)
        with monkeypatch.context() as patch:
            patch.setattr(booster, "_add_round", with_barrier(booster._add_round))
            patch.setattr(training, "_validate", with_barrier(training._validate))
            assert [
                result.trees
                for result in training._Validator(examples).check(booster, [1])
            ] == [1]
        assert (
            booster.grow_to(4).leaf_margins()
            == baseline_booster.grow_to(4).leaf_margins()
        )


def test_validation_computes_exact_auc_without_materializing_curve(spark, monkeypatch):
    margin_expr = "CASE id % 4 WHEN 0 THEN pmod(hash(id), 7) - 3 WHEN 1 THEN 0 ELSE hash(id) / 1e9 END AS fraud_prob"
    label_expr = "int(id % 4 < 3 AND pmod(hash(id, 1), 3) = 0) AS is_fraud"
    scores_df = spark.range(1_200).selectExpr(
        "id % 4 AS trees", margin_expr, label_expr, "1 + id % 5 AS tx_count"
    )
    rows = scores_df.collect()
    checkpoint_sizes = track_checkpoint_sizes(monkeypatch, ordering)
    expected = {
        num_trees: pairwise_auc([row[1:] for row in rows if row.trees == num_trees])
        for num_trees in range(3)
    }
    actual = {row.trees: row.auc for row in training._validate(scores_df, ["trees"])}
    assert actual == pytest.approx({**expected, 3: None}, abs=1e-15)
    assert training._validate(scores_df.limit(0), ["trees"]) == []
    assert checkpoint_sizes == []


def test_tuning_and_reporting_score_each_held_out_account_once(
    spark, examples, tmp_path, monkeypatch
):
    read_counters = []
    original_score = FraudModel.score

    def spy_score(model, df):
        scored_df, rows_read = with_read_counter(original_score(model, df))
        read_counters.append(rows_read)
        return scored_df

    monkeypatch.setattr(FraudModel, "score", spy_score)
    params = BoostingParams(tree_budget=3, max_depth=1)
    train_and_report(
        examples, examples, Output(spark, tmp_path), params, DEFAULT_SETTINGS
    )
    assert (
        sum(rows_read.value for rows_read in read_counters)
        == examples.filter("split != 'train'").count()
    )
