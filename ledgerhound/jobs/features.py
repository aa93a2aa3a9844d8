"""Jobs that compute behavioural features per account and month, per day, and per transaction."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count_distinct

from ledgerhound.functions.numeric import coalesce_zero
from ledgerhound.jobs.inputs import build_feature_table, read_watchlist
from ledgerhound.operators import activity, decisions, encoding, features, history
from ledgerhound.operators.features import FEATURE_NAMES
from ledgerhound.operators.history import HISTORY_INPUTS
from ledgerhound.operators.incremental import FeatureStore
from ledgerhound.operators.prepare import (
    join_accounts_to_transactions,
    with_training_label,
)
from ledgerhound.schemas import ACCOUNT_MONTH, TRAIN_MONTH
from ledgerhound.settings import DEFAULT_SETTINGS, FeatureSettings
from ledgerhound.sources import files
from ledgerhound.sources.sinks import Output
from ledgerhound.sources.tables import read_table

log = logging.getLogger(__name__)

TEXT_ATTRIBUTES = ["branch_no", "emp_no", "own_trans_id", "day_of_week"]

# Use an earlier night window (22:00 to 04:59) and treat only the online channels as risky.
LATE_NIGHT_ONLINE_SETTINGS = FeatureSettings(
    night_hours=(22, 23, 0, 1, 2, 3, 4), risky_channels=(17, 18)
)


def account_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: FeatureSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build and store the 32 behavioural features for each account and month.

    Writes ``features`` partitioned by month, the feature settings, and the input counts as ``feature_input.json``.
    """
    output = Output(spark, output_dir)
    feature_table = output.write_table(
        "features",
        build_feature_table(spark, data_dir, settings=settings),
        "data_month",
    )
    settings.save(spark, output.folder)
    row_count, account_count = feature_table.agg(
        coalesce_zero(F.sum("tx_count")), count_distinct("acct_nbr")
    ).first()
    log.info(
        "The features cover %d transactions of %d accounts", row_count, account_count
    )
    output.write_report("feature_input", {"rows": row_count, "accounts": account_count})
    return feature_table.selectExpr(*ACCOUNT_MONTH, *FEATURE_NAMES)


def refresh_features(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Incrementally update ``feature_store`` from new Parquet batches in ``data_dir/deliveries``, in name order.

    Each batch is a single commit, so a restart resumes from the first unapplied batch.
    """
    store = FeatureStore(spark, Output(spark, output_dir).path("feature_store"))
    accounts = read_table(spark, data_dir, "bank_accounts")
    applied_batches = set(store.features.applied())
    for name in files.list_names(spark, f"{data_dir}/deliveries"):
        if name not in applied_batches and not name.startswith(("_", ".")):
            store.apply(
                name, spark.read.parquet(f"{data_dir}/deliveries/{name}"), accounts
            )
    return store.features.read().selectExpr(*ACCOUNT_MONTH, *FEATURE_NAMES)


def amount_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute nine features per account covering amounts and balances."""
    return features.amount_features(
        read_table(spark, data_dir, "bank_txns", [*HISTORY_INPUTS, "pb_bal"])
    )


def time_pattern_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute seven features per account covering night activity, gaps between transactions and daily frequency."""
    transactions = read_table(
        spark, data_dir, "bank_txns", [*ACCOUNT_MONTH, "tx_date", "tx_time"]
    )
    return features.time_pattern_features(transactions)


def channel_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute five features per account covering risky channel usage, main channel and channel switching."""
    return features.channel_features(
        read_table(spark, data_dir, "bank_txns", HISTORY_INPUTS)
    )


def counterparty_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute four features per account covering counterparty count and concentration."""
    return features.counterparty_features(
        read_table(spark, data_dir, "bank_txns", [*ACCOUNT_MONTH, "own_trans_acct"])
    )


def risk_indicator_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's IP reuse, device reuse and flags, and combine them into the rule-based score."""
    transactions = read_table(
        spark, data_dir, "bank_txns", [*ACCOUNT_MONTH, *features.SHARING_INPUTS]
    )
    return features.risk_indicator_features(
        transactions, read_table(spark, data_dir, "bank_accounts")
    )


def top_rule_risk_accounts(
    spark: SparkSession, data_dir: str, count: int = decisions.TOP_ACCOUNTS
) -> DataFrame:
    """Return each month's top accounts by rule-based risk score, which requires no model."""
    return decisions.top_per_month(
        risk_indicator_features(spark, data_dir), "risk_score", count
    ).select(
        "data_month",
        "risk_rank",
        "acct_nbr",
        "risk_score",
        "total_ip_reuse",
        "total_uuid_reuse",
        "has_cancel_no_contact",
        "digital_service_ratio",
    )


def features_from_saved_settings(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: FeatureSettings = LATE_NIGHT_ONLINE_SETTINGS,
) -> DataFrame:
    """Save ``settings`` as 'custom' and compare night and channel features under the 'custom' and 'default' settings.

    Both are loaded from the output's ``settings`` directory. If 'default' is missing, the built-in values apply.
    """
    settings_dir = Output(spark, output_dir).path("settings")
    settings.save(spark, f"{settings_dir}/custom")
    settings_by_name = {
        name: FeatureSettings.load(spark, f"{settings_dir}/{name}")
        for name in ("custom", "default")
    }
    transactions = read_table(
        spark, data_dir, "bank_txns", [*ACCOUNT_MONTH, "tx_time", "channel_code"]
    )
    return features.compare_settings(transactions, settings_by_name)


def amount_anomaly_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score how anomalous each transaction amount is for its account and month."""
    return history.amount_anomalies(
        read_table(spark, data_dir, "bank_txns", ["tx_seq", *ACCOUNT_MONTH, "tx_amt"])
    )


def transaction_signals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each transaction's night and channel flags, plus its time gap and channel switch from the prior one."""
    return history.transaction_signals(
        read_table(spark, data_dir, "bank_txns", [*HISTORY_INPUTS, "tx_time"])
    )


def transaction_model_matrix(
    spark: SparkSession, data_dir: str, train_month: int = TRAIN_MONTH
) -> DataFrame:
    """Join each transaction to its account's 32 features and label, for training transaction-level models."""
    accounts = build_feature_table(spark, data_dir).selectExpr(
        *ACCOUNT_MONTH, *FEATURE_NAMES
    )
    labelled = with_training_label(
        accounts, read_watchlist(spark, data_dir), train_month
    )
    return join_accounts_to_transactions(
        read_table(spark, data_dir, "bank_txns", ["tx_seq", *ACCOUNT_MONTH]), labelled
    )


def encode_categoricals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ordinal-encode categorical transaction columns as 0-based indices into each month's sorted values."""
    transactions = read_table(
        spark, data_dir, "bank_txns", ["tx_seq", "data_month", *TEXT_ATTRIBUTES]
    )
    category_mapping = encoding.fit_ordinal_encoding(
        transactions, TEXT_ATTRIBUTES, ["data_month"]
    )
    return encoding.apply_ordinal_encoding(
        transactions, category_mapping, TEXT_ATTRIBUTES, ["data_month"], spread="tx_seq"
    )


def daily_account_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate activity per account and day, giving investigators the series behind the daily frequency features."""
    columns = ["acct_nbr", "tx_date", "tx_time", "drcr", "tx_amt", "pb_bal"]
    return activity.daily_activity(read_table(spark, data_dir, "bank_txns", columns))


def new_counterparty_ratio(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of new counterparties per account and month."""
    return activity.new_counterparties(
        read_table(spark, data_dir, "bank_txns", [*ACCOUNT_MONTH, "own_trans_acct"])
    )


def cross_bank_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each account's monthly transactions with accounts at other banks."""
    transactions = read_table(
        spark,
        data_dir,
        "bank_txns",
        [*ACCOUNT_MONTH, "own_trans_acct", "drcr", "tx_amt"],
    )
    return activity.cross_bank_dealings(
        transactions, read_table(spark, data_dir, "bank_accounts", ["acct_nbr"])
    )


def pass_through_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much of each account's inflow is paid out on the same day, a money mule indicator.

    The model's features cannot capture this because they do not distinguish inflows from outflows.
    """
    columns = [*ACCOUNT_MONTH, "tx_date", "drcr", "tx_amt"]
    return activity.pass_through(read_table(spark, data_dir, "bank_txns", columns))
