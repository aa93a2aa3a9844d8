"""Tests for model operations: reporting, model replacement, monthly replay, and file-based workflows."""

import json
import shutil
from itertools import product

import pytest

from ledgerhound.jobs import evaluation, training
from tests.support import pairwise_auc, write_tables


def test_tuned_model_report_matches_account_predictions(spark, tiny_dir, tmp_path):
    accounts = training.train_fraud_model(spark, tiny_dir, tree_budget=3).collect()
    metrics_by_split = {
        row.split: row
        for row in training.tuned_model_report(
            spark, tiny_dir, tmp_path, 202412, 3
        ).collect()
    }
    saved_report = json.loads((tmp_path / "training_report.json").read_text())
    assert set(metrics_by_split) == {"train", "validation", "test"}
    for split, row in metrics_by_split.items():
        split_accounts = [account for account in accounts if account.split == split]
        confusion_counts = [
            sum(
                account.tx_count
                for account in split_accounts
                if (account.fraud_prob > account.threshold, account.is_fraud) == outcome
            )
            for outcome in product((True, False), (1, 0))
        ]
        assert row[1:7] == (
            split_accounts[0].threshold,
            len(split_accounts),
            *confusion_counts,
        )
        assert row.auc == pytest.approx(
            pairwise_auc(
                [
                    (account.fraud_prob, account.is_fraud, account.tx_count)
                    for account in split_accounts
                ]
            )
        )
        assert row.total_rows == sum(account.tx_count for account in accounts)
        assert split == "train" or (
            saved_report[split]["f1_score"],
            saved_report[split]["recall"],
        ) == (row.f1_score, row.recall)


def test_threshold_boundary_report_matches_expected_metrics(spark, tmp_path):
    scores = [("a", 0.9), ("b", 0.60004), ("c", 0.60003), ("d", 0.2), ("d", 0.1)]
    rows = [
        {"tx_seq": tx_seq, "acct_nbr": account, "fraud_prob": score}
        for tx_seq, (account, score) in enumerate(scores)
    ]
    data_dir = write_tables(
        tmp_path,
        holdout_scores=rows,
        watchlist=[{"acct_nbr": account} for account in "abbcz"],
    )
    assert sorted(evaluation.threshold_boundary_report(spark, data_dir).collect()) == [
        ("raw", "inclusive", 0.60003, 3, 3, 0, 0, 0, 0, 1, 1, 1),
        ("raw", "strict", 0.60003, 2, 2, 1, 1, 0, 0, 1, 2 / 3, 0.8),
        ("rounded", "inclusive", 0.60003, 1, 1, 2, 2, 0, 0, 1, 1 / 3, 0.5),
        ("rounded", "strict", 0.60003, 1, 1, 2, 2, 0, 0, 1, 1 / 3, 0.5),
    ]
