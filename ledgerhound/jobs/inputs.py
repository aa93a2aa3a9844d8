"""Derived inputs shared by multiple jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from ledgerhound.operators.features import (
    FEATURE_INPUTS,
    ACCOUNT_FLAG_INPUTS,
    build_features,
)
from ledgerhound.operators.lists import deduplicate_list
from ledgerhound.operators.prepare import with_label, with_training_label
from ledgerhound.plans.lineage import materialize, stage
from ledgerhound.schemas import ACCOUNT_MONTH
from ledgerhound.settings import DEFAULT_SETTINGS, FeatureSettings
from ledgerhound.sources.tables import read_table


def read_watchlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the account numbers from the fraud reports; the report date never affects a label."""
    return read_table(spark, data_dir, "watchlist", ["acct_nbr"])


def build_feature_table(
    spark: SparkSession,
    data_dir: str,
    month: int | None = None,
    settings: FeatureSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build account features from ``data_dir`` for one month, or for all months if ``month`` is None."""
    month_filter = lit(True) if month is None else col("data_month") == month
    transactions = read_table(spark, data_dir, "bank_txns", FEATURE_INPUTS).filter(
        month_filter
    )
    return build_features(
        transactions,
        read_table(spark, data_dir, "bank_accounts").filter(month_filter),
        settings,
    )


def build_labelled_features(
    spark: SparkSession,
    data_dir: str,
    month: int,
    settings: FeatureSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Build one month's features with the ``is_fraud`` label, materialized because training reads them repeatedly."""
    watchlist = read_watchlist(spark, data_dir)
    return materialize(
        with_training_label(
            build_feature_table(spark, data_dir, month, settings), watchlist, month
        )
    )


def read_holdout_examples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the holdout transaction scores, labelling each by whether its account is on the watchlist."""
    return with_label(
        read_table(spark, data_dir, "holdout_scores"),
        read_watchlist(spark, data_dir),
        spread="tx_seq",
    )


def read_account_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshot the current account flags, deduplicated once for reuse across a stream's micro-batches."""
    deduplicated = deduplicate_list(
        read_table(spark, data_dir, "bank_accounts"), "acct_nbr"
    )
    return stage(
        deduplicated.select(*ACCOUNT_MONTH, *ACCOUNT_FLAG_INPUTS, "is_conflicting")
    )
