"""Test approximate aggregations and score calibration against exact results computed in plain Python."""

import random
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from decimal import Decimal

import numpy as np
import pytest

from ledgerhound.jobs import estimates, evaluation
from ledgerhound.plain_sql import load_sql
from tests.support import read_reported_accounts, run_sql, read_table_rows, write_tables


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory):
    """Write high-cardinality data that no sketch can hold exactly, with amounts beyond double precision."""
    rng = random.Random(5)
    transactions = [
        {
            "tx_seq": tx_seq,
            "data_month": rng.choice([202412, 202412, 202501]),
            "acct_nbr": rng.choice(["HOT", f"A{rng.randrange(9_000)}"]),
            "own_trans_acct": rng.choice(
                [*[f"X{rng.randrange(10**5)}"] * 3, f"H{int(rng.paretovariate(0.7))}"]
            ),
            "tx_amt": Decimal(rng.randrange(10**17, 10**18)).scaleb(-2),
        }
        for tx_seq in range(150_000)
    ]
    scores = []
    for tx_seq in range(60_000):
        is_fraud = rng.random() < 0.05
        score = 0.9 if rng.random() < 0.3 else 0.9 + rng.gauss(2 * is_fraud, 1) * 1e-9
        scores.append(
            {
                "tx_seq": tx_seq,
                "acct_nbr": "HOT" if is_fraud else "other",
                "fraud_prob": score,
            }
        )
    folder = tmp_path_factory.mktemp("crowded")
    return write_tables(
        folder,
        bank_txns=transactions,
        holdout_scores=scores,
        watchlist=[{"acct_nbr": "HOT"}],
    )


@pytest.fixture(params=["sample_dir", "odd_dir", "crowded_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def group_column_values(data_dir, keys, column):
    groups = defaultdict(list)
    for row in run_sql(
        data_dir, f"SELECT {', '.join(keys)}, {column} AS value FROM bank_txns"
    ):
        groups[tuple(row[key] for key in keys)] += (
            [] if row["value"] is None else [row["value"]]
        )
    return groups


def test_counterparty_reach(spark, data_dir):
    exact = group_column_values(data_dir, ["acct_nbr"], "own_trans_acct")
    accounts = estimates.approx_counterparty_reach(spark, data_dir).collect()
    assert len(accounts) == len(exact)
    for account, transfer_count, estimate in accounts:
        assert transfer_count == len(exact[account,])
        assert estimate == pytest.approx(len(set(exact[account,])), rel=0.05)


def test_reach_ignores_duplicates_and_row_order(spark, tmp_path):
    rows = [
        {"data_month": 202412, "acct_nbr": f"A{n % 7 % 4}", "own_trans_acct": f"X{n}"}
        for n in range(30_000)
    ]
    results = [
        estimates.approx_counterparty_reach(
            spark, write_tables(tmp_path / name, bank_txns=input_rows)
        )
        for name, input_rows in {"once": rows, "twice": rows[::-1] + rows}.items()
    ]
    baseline, with_duplicates = (
        dict(df.drop("total_transactions").collect()) for df in results
    )
    assert baseline == with_duplicates


def test_reach_merges_stored_months_without_source_transactions(spark, tmp_path):
    for month, counterparties in {
        202412: ["", "X", "X"],
        202501: ["X", "Y", None],
    }.items():
        rows = [
            {"data_month": month, "acct_nbr": "A", "own_trans_acct": counterparty}
            for counterparty in counterparties
        ]
        data_dir = write_tables(tmp_path / str(month), bank_txns=rows)
        reach_df = estimates.approx_counterparty_reach(
            spark, data_dir, tmp_path / "out"
        )
    assert reach_df.collect() == [("A", 5, 3)]


def test_amount_quantiles(spark, data_dir):
    exact = {
        key: sorted(values)
        for key, values in group_column_values(
            data_dir, ["data_month", "channel_code"], "tx_amt"
        ).items()
    }
    groups = estimates.approx_amount_quantiles(spark, data_dir).collect()
    assert len(groups) == sum(map(bool, exact.values()))
    for month, channel, count, *quantiles in groups:
        amounts = exact[month, channel]
        assert count == len(amounts)
        for probability, estimate in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(amounts, estimate) + 1
            max_rank = bisect_right(amounts, estimate)
            tolerance = count / 1000 + 1
            assert min_rank <= max_rank
            assert min_rank - tolerance <= probability * count <= max_rank + tolerance


def test_heavy_counterparties(spark, data_dir):
    groups = group_column_values(data_dir, ["data_month", "own_trans_acct"], "acct_nbr")
    groups = {key: accounts for key, accounts in groups.items() if key[1] is not None}
    month_rows = Counter(
        month for (month, _), accounts in groups.items() for _ in accounts
    )
    heavy_hitters = estimates.approx_heavy_counterparties(spark, data_dir).collect()
    assert {row[:2] for row in heavy_hitters} == {
        key for key in groups if len(groups[key]) * 200 >= month_rows[key[0]]
    }
    for row in heavy_hitters:
        assert (row.month_rows, row.approx_rows) == (
            month_rows[row.data_month],
            len(groups[row[:2]]),
        )
        assert row.approx_accounts == pytest.approx(len(set(groups[row[:2]])), rel=0.05)


def test_threshold_and_auc(spark, data_dir):
    (estimate,) = estimates.approx_threshold_and_auc(spark, data_dir).collect()
    (exact,) = run_sql(data_dir, load_sql("roc_auc"))
    assert (estimate.fraud_rows, estimate.other_rows) == (
        exact["fraud_rows"],
        exact["other_rows"],
    )
    if exact["auc"] is None:
        assert estimate[2:] == (None, None, None)
        return
    f1_by_threshold = {
        threshold: 2 * tp / (tp + fp + exact["fraud_rows"])
        for threshold, tp, fp, *_ in (
            row.values() for row in run_sql(data_dir, load_sql("pr_curve"))
        )
    }
    assert estimate.approx_auc == pytest.approx(exact["auc"], abs=0.001)
    assert estimate.approx_f1 == pytest.approx(f1_by_threshold[estimate.threshold])
    assert estimate.approx_f1 >= max(f1_by_threshold.values()) - 0.005


@pytest.mark.usefixtures("as_if_large")
def test_calibration_matches_isotonic_regression(spark, data_dir):
    fraud_accounts = read_reported_accounts(data_dir)
    labels_by_score = defaultdict(list)
    for row in read_table_rows(data_dir, "holdout_scores"):
        labels_by_score[row["fraud_prob"]].append(row["acct_nbr"] in fraud_accounts)
    counts = [
        (score, len(labels_by_score[score]), sum(labels_by_score[score]))
        for score in sorted(labels_by_score)
    ]

    pools = []
    for _, row_count, fraud_count in counts:
        pools.append(np.array([fraud_count, row_count, 1]))
        while (
            len(pools) > 1
            and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]
        ):
            pools.append(pools.pop() + pools.pop())
    expected = [
        fraud_count / row_count
        for fraud_count, row_count, score_count in pools
        for _ in range(score_count)
    ]

    mapping = sorted(evaluation.calibrate_scores(spark, data_dir).collect())
    calibrated = [row.calibrated_prob for row in mapping]
    assert [row[:3] for row in mapping] == counts
    assert calibrated == pytest.approx(expected, abs=1e-12)
    assert calibrated == sorted(calibrated)
