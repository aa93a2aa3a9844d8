"""Approximate aggregation jobs that trade a small, documented error for much less shuffling."""

from pyspark.sql import DataFrame, SparkSession

from ledgerhound.jobs.inputs import read_holdout_examples
from ledgerhound.operators import sketches
from ledgerhound.schemas import ACCOUNT_MONTH
from ledgerhound.sources.sinks import Output
from ledgerhound.sources.tables import read_table


def approx_counterparty_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate each account's distinct counterparty count across all months by merging monthly sketches.

    The sketches are stored in ``counterparty_summaries``, partitioned by month, so later runs need only the new month.
    """
    transactions = read_table(
        spark, data_dir, "bank_txns", [*ACCOUNT_MONTH, "own_trans_acct"]
    )
    monthly_sketches = sketches.build_counterparty_sketches(transactions)
    return sketches.estimate_counterparty_reach(
        Output(spark, output_dir).write_months(
            "counterparty_summaries", monthly_sketches
        )
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate amount quantiles per month and channel, as a baseline for identifying large transactions."""
    return sketches.estimate_amount_quantiles(
        read_table(
            spark, data_dir, "bank_txns", ["data_month", "channel_code", "tx_amt"]
        )
    )


def approx_heavy_counterparties(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter counterparties (at least 0.5% of a month's transfers) and estimate their distinct accounts."""
    return sketches.find_hub_counterparties(
        read_table(spark, data_dir, "bank_txns", [*ACCOUNT_MONTH, "own_trans_acct"])
    )


def approx_threshold_and_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the AUC and a near-optimal F1 threshold in two scans, without sorting the scores."""
    return sketches.estimate_auc_and_threshold(read_holdout_examples(spark, data_dir))
