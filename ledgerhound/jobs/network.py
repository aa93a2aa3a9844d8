"""Jobs that analyse the account transfer graph across all months, including accounts at other banks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerhound.jobs.inputs import read_watchlist
from ledgerhound.operators import network
from ledgerhound.operators.evaluation import with_truth
from ledgerhound.operators.lists import get_reported_accounts
from ledgerhound.settings import load_threshold
from ledgerhound.sources.tables import read_table


def _read_transfers(spark: SparkSession, data_dir: str) -> DataFrame:
    return network.extract_transfer_edges(
        read_table(spark, data_dir, "bank_txns", ["acct_nbr", "own_trans_acct"])
    )


def suspect_rings(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Group reported and high-risk accounts connected by transfers into suspected rings for joint investigation."""
    high_risk = read_table(spark, data_dir, "saved_risk").filter(
        col("fraud_prob") > load_threshold(spark, model_dir)
    )
    suspects = with_truth(high_risk, read_watchlist(spark, data_dir))
    return network.find_rings(
        _read_transfers(spark, data_dir),
        suspects.selectExpr("acct_nbr", "is_fraud = 1 AS is_reported"),
    )


def watchlist_hop_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each account's hop distance to the nearest reported account in the transfer graph."""
    return network.compute_hop_distances(
        _read_transfers(spark, data_dir),
        get_reported_accounts(read_watchlist(spark, data_dir)),
    )


def risk_propagation(
    spark: SparkSession, data_dir: str, steps: int = network.PROPAGATION_STEPS
) -> DataFrame:
    """Propagate risk from reported accounts along transfer edges to score each account's exposure to known fraud."""
    return network.compute_exposure(
        _read_transfers(spark, data_dir),
        get_reported_accounts(read_watchlist(spark, data_dir)),
        steps,
    )
