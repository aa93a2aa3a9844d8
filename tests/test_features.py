import json
import logging
import random
import statistics
from decimal import Decimal
from fractions import Fraction
from pathlib import Path

import pytest

from ledgerhound.jobs import features as jobs
from ledgerhound.operators import encoding, history
from ledgerhound.operators.features import (
    FEATURE_INPUTS,
    FEATURE_NAMES,
    amount_features,
    build_features,
    time_pattern_features,
)
from ledgerhound.operators.prepare import join_accounts_to_transactions
from ledgerhound.schemas import TRANSACTIONS, MissingColumnsError, to_ddl
from ledgerhound.settings import FeatureSettings
from ledgerhound.sources.tables import read_table
from tests.support import get_executed_plan

MERGED_SCHEMA = {
    **{name: TRANSACTIONS[name] for name in FEATURE_INPUTS},
    "cancel_no_contact": "int",
    "is_digital": "int",
}

EXAMPLE_COLUMNS = """acct_nbr tx_date tx_time tx_amt pb_bal own_trans_acct channel_code
                    same_number_ip same_number_uuid cancel_no_contact is_digital""".split()
EXAMPLE_ROWS = [
    ("A", 18264, 0, Decimal(10), Decimal(100), "X", 17, 1, 0, 0, 1),
    ("A", 18264, 5, Decimal(20), Decimal(80), "X", 17, 0, 0, 0, 1),
    ("A", 18265, 6, Decimal(30), Decimal(50), "Y", 10, 1, 0, 0, 1),
    ("A", 18268, 23, Decimal(140), Decimal(166), None, 10, 0, 0, 0, 1),
    ("B", 18264, 12, Decimal(250), Decimal(-1), None, 15, 0, 1, 1, 0),
    ("C", 18264, 9, Decimal(5), Decimal(0), "Z", None, 0, 0, 0, 0),
    ("C", 18266, 9, Decimal(5), Decimal(0), "Z", 18, 0, 0, 0, 0),
]
# Hand-calculated values for accounts A, B and C.
EXPECTED_FEATURES = {
    "avg_tx_amount": (50, 250, 5),
    "std_tx_amount": (60.55, 0, 0),
    "max_tx_amount": (140, 250, 5),
    "min_tx_amount": (10, 250, 5),
    "total_tx_amount": (200, 250, 10),
    "avg_balance": (99, -1, 0),
    "min_balance": (50, -1, 0),
    "large_tx_ratio": (0.25, 0, 0),
    "balance_usage_ratio": (2, 0, 10),
    "high_risk_hour_ratio": (0.5, 0, 0),
    "high_risk_hour_count": (2, 0, 0),
    "avg_tx_interval_hours": (32, 0, 48),
    "std_tx_interval_hours": (36.66, 0, 0),
    "min_tx_interval_hours": (0, 0, 48),
    "avg_daily_tx_count": (1.33, 1, 1),
    "std_daily_tx_count": (0.58, 0, 0),
    "high_risk_channel_ratio": (0.5, 1, 0.5),
    "high_risk_channel_count": (2, 1, 1),
    "channel_diversity": (2, 1, 1),
    "main_channel": (10, 15, 18),
    "channel_change_ratio": (0.5, 1, 1),
    "unique_counterparties": (2, 0, 1),
    "total_transactions": (3, 0, 2),
    "top_counterparty_ratio": (2 / 3, 0, 1),
    "counterparty_diversity_ratio": (0.6667, 0, 0.5),
    "total_ip_reuse": (2, 0, 0),
    "max_ip_reuse": (1, 0, 0),
    "total_uuid_reuse": (0, 1, 0),
    "max_uuid_reuse": (0, 1, 0),
    "has_cancel_no_contact": (0, 1, 0),
    "digital_service_ratio": (1, 0, 0),
    "risk_score": (0.5, 0.5, 0),
}


def make_merged_df(spark, rows):
    indexed_rows = [
        {"tx_seq": index, "data_month": 202412, **row} for index, row in enumerate(rows)
    ]
    return spark.createDataFrame(indexed_rows, to_ddl(MERGED_SCHEMA))


def test_features_match_hand_calculated_values(spark):
    merged_df = make_merged_df(
        spark, [dict(zip(EXAMPLE_COLUMNS, row, strict=True)) for row in EXAMPLE_ROWS]
    )
    accounts = build_features(merged_df).orderBy("acct_nbr").collect()
    assert list(EXPECTED_FEATURES) == FEATURE_NAMES
    assert {
        name: tuple(account[name] for account in accounts) for name in FEATURE_NAMES
    } == EXPECTED_FEATURES


def test_large_amount_factor_and_rule_weights_are_configurable(spark):
    merged_df = make_merged_df(
        spark, [dict(zip(EXAMPLE_COLUMNS, row, strict=True)) for row in EXAMPLE_ROWS]
    )
    settings = FeatureSettings(
        large_amount_factor=3, shared_address_tenths=7, revived_tenths=1
    )
    features_df = build_features(merged_df, settings=settings).orderBy("acct_nbr")
    assert features_df.select("large_tx_ratio", "risk_score").collect() == [
        (0, 0.9),
        (0, 0.4),
        (0, 0),
    ]


def test_row_level_flags_are_aggregated_per_account(spark):
    rows = [
        *(
            {"acct_nbr": "at the share", "cancel_no_contact": 0, "is_digital": flag}
            for flag in (1, 1, 1, 1, 0, None)
        ),
        *(
            {"acct_nbr": "revived", "cancel_no_contact": flag, "is_digital": 1}
            for flag in (0, 1, None)
        ),
        {
            "acct_nbr": "unknown",
            "same_number_ip": 1,
            "same_number_uuid": 1,
            "is_digital": 1,
        },
    ]
    scores = dict(
        build_features(make_merged_df(spark, rows))
        .select("acct_nbr", "risk_score")
        .collect()
    )
    assert scores == {"at the share": 0, "revived": 0.4, "unknown": 0}


@pytest.fixture(scope="module")
def awkward_amounts():
    """Return edge-case amounts by account: half-cent means, values at the large-amount threshold, and type limits."""
    rng = random.Random(3)
    max_cents = 10**18 - 1
    cents = [
        [1, 2],
        [2, 3],
        [-1, -2],
        [0, 0, 1],
        [1, 1, 4],
        [1, 1, 5],
        [0, max_cents],
        [max_cents] * 200,
        [max_cents, -max_cents] * 80,
    ]
    cents += [
        [10**13 + offset for offset in (0, 1, 1, 3)],
        [10**17, 10**17, 4 * 10**17 + 1],
    ]
    cents += [[10**17 + offset for offset in (1, 2, 6)]]
    cents += [
        [rng.randrange(-20, 60) for _ in range(rng.choice([2, 4, 8]))]
        for _ in range(300)
    ]
    return {
        f"A{i}": [Decimal(value).scaleb(-2) for value in values]
        for i, values in enumerate(cents)
    }


def make_amounts_df(spark, amounts):
    rows = [
        {"acct_nbr": account, "tx_amt": value, "pb_bal": value}
        for account in amounts
        for value in amounts[account]
    ]
    return make_merged_df(spark, rows)


def test_amount_features_match_rounded_exact_values(spark, awkward_amounts):
    for account in amount_features(make_amounts_df(spark, awkward_amounts)).collect():
        amounts = [Fraction(value) for value in awkward_amounts[account.acct_nbr]]
        mean = round(statistics.mean(amounts), 2)
        assert account.avg_tx_amount == float(mean)
        assert account.std_tx_amount == pytest.approx(
            statistics.stdev(amounts), rel=1e-14, abs=0.00501
        )
        assert account.large_tx_ratio == sum(
            value > 2 * mean for value in amounts
        ) / len(amounts)
        assert account.balance_usage_ratio == float(round(sum(amounts) / (mean + 1), 4))


def test_z_scores_preserve_precision_for_large_amounts(spark, awkward_amounts):
    exact = {
        account: [Fraction(value) for value in values]
        for account, values in awkward_amounts.items()
    }
    stats = {
        account: (statistics.mean(values), statistics.stdev(values))
        for account, values in exact.items()
    }
    for row in history.amount_anomalies(
        make_amounts_df(spark, awkward_amounts)
    ).collect():
        mean, stddev = stats[row.acct_nbr]
        assert row.amount_zscore == pytest.approx(
            (Fraction(row.tx_amt) - mean) / (stddev or 1), abs=1e-9
        )
        assert row.is_large_amount == (Fraction(row.tx_amt) > 2 * round(mean, 2))


def test_error_lists_missing_columns(spark):
    with pytest.raises(MissingColumnsError, match="is_digital, tx_amt"):
        build_features(make_merged_df(spark, []).drop("tx_amt", "is_digital"))


def test_feature_plan_runs_in_jvm_and_prunes_columns(spark, sample_dir):
    tables = (
        read_table(spark, sample_dir, name) for name in ("bank_txns", "bank_accounts")
    )
    plan = get_executed_plan(build_features(*tables))
    assert not any(
        token in plan
        for token in (
            "Python",
            "SinglePartition",
            "Cartesian",
            "NestedLoop",
            "branch_no",
        )
    )


@pytest.mark.parametrize(
    ("compute", "passes"), [(build_features, 3), (time_pattern_features, 1)]
)
def test_features_scan_transactions_expected_number_of_times(
    spark, sample_dir, compute, passes
):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    flag_exprs = "0 AS cancel_no_contact", "0 AS is_digital"
    transactions_df = read_table(spark, sample_dir, "bank_txns").selectExpr(
        "*", *flag_exprs
    )
    compute(transactions_df.mapInArrow(count_rows, transactions_df.schema)).collect()
    assert rows_read.value == passes * transactions_df.count()


def test_rerun_overwrites_feature_table_and_saves_settings(spark, tiny_dir, tmp_path):
    initial_count = jobs.account_features(spark, tiny_dir, tmp_path).count()
    no_risk_settings = FeatureSettings(night_hours=(), risky_channels=())
    rerun_df = jobs.account_features(spark, tiny_dir, tmp_path, no_risk_settings)
    assert (
        rerun_df.filter("high_risk_hour_count + high_risk_channel_count = 0").count()
        == rerun_df.count()
        == initial_count
    )
    assert FeatureSettings.load(spark, str(tmp_path)) == no_risk_settings
    transactions_df = read_table(spark, tiny_dir, "bank_txns", ["acct_nbr"])
    expected_counts = {
        "rows": transactions_df.count(),
        "accounts": transactions_df.distinct().count(),
    }
    assert json.loads((tmp_path / "feature_input.json").read_text()) == expected_counts


def test_missing_settings_fall_back_to_defaults_with_warning(spark, tmp_path, caplog):
    with caplog.at_level(logging.WARNING):
        assert FeatureSettings.load(spark, str(tmp_path)) == FeatureSettings()
    assert "using the defaults" in caplog.text


def test_join_raises_for_transaction_without_features(spark):
    transactions_df = make_merged_df(spark, [{"acct_nbr": "A"}, {"acct_nbr": "B"}])
    accounts_df = spark.createDataFrame(
        [(202412, "A", 1)], "data_month int, acct_nbr string, is_fraud int"
    )
    with pytest.raises(Exception, match="no features or label for transaction 1"):
        join_accounts_to_transactions(transactions_df, accounts_df).collect()


def test_fitted_ordinal_encoding_maps_unseen_values_to_minus_one(spark):
    mapping = encoding.fit_ordinal_encoding(
        spark.createDataFrame([("b",), ("a",), ("",), (None,)], "branch string"),
        ["branch"],
    )
    new_df = spark.createDataFrame(
        [(1, "b"), (2, "new"), (3, None), (4, "")], "id int, branch string"
    )
    assert dict(
        encoding.apply_ordinal_encoding(new_df, mapping, ["branch"]).collect()
    ) == {1: 2, 2: -1, 3: -1, 4: 0}
