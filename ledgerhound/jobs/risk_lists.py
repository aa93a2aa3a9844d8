"""Jobs that build manual review lists from saved scores, without running a model.

``model_dir`` is the directory containing the saved threshold; jobs that write output default to their ``model``
subdirectory. A missing or unreadable threshold falls back to 0.5.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from ledgerhound.jobs.inputs import read_watchlist
from ledgerhound.operators import decisions
from ledgerhound.plans.execution import run_concurrently
from ledgerhound.settings import load_threshold
from ledgerhound.sources import exports
from ledgerhound.sources.sinks import Output
from ledgerhound.sources.tables import read_answer_sheet, read_table


def collapse_row_scores(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Return one risk row per account, classified by the score of its first transaction."""
    accounts = decisions.first_score_per_account(
        read_table(spark, data_dir, "holdout_scores")
    )
    return decisions.classify(accounts, load_threshold(spark, model_dir)).drop(
        "raw_prob", "threshold"
    )


def risk_ranking_export(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Rank all scored accounts by descending risk, flag the high-risk ones, and export as CSV to ``risk_ranking``."""
    risk = read_table(spark, data_dir, "saved_risk")
    output = Output(spark, output_dir)
    threshold = load_threshold(spark, model_dir or output.model_dir)
    ranking, _ = run_concurrently(
        spark,
        lambda: decisions.with_risk_rank(risk),
        lambda: exports.write_risk_list(output, "risk_ranking", risk, threshold),
    )
    return ranking.select(
        "acct_nbr",
        "fraud_prob",
        decisions.high_risk_flag(threshold).alias("y"),
        "risk_rank",
    )


def top_risk_accounts(
    spark: SparkSession,
    data_dir: str,
    model_dir: str | None = None,
    count: int = decisions.TOP_ACCOUNTS,
) -> DataFrame:
    """Return the highest-scoring accounts above the threshold, along with the total number of accounts above it."""
    return decisions.top_high_risk(
        read_table(spark, data_dir, "saved_risk"),
        load_threshold(spark, model_dir),
        count,
    )


def mark_answer_sheet(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    sheet: str = "answer_sheet",
) -> DataFrame:
    """Add predictions from the saved risk table to a sheet of accounts and write it as CSV to ``SHEET_predicted``."""
    sheet_accounts = read_answer_sheet(spark, data_dir, sheet)
    output = Output(spark, output_dir)
    threshold = load_threshold(spark, model_dir or output.model_dir)
    high_risk = read_table(spark, data_dir, "saved_risk").filter(
        col("fraud_prob") > threshold
    )
    predictions = decisions.flag_sheet_accounts(sheet_accounts, high_risk, threshold)
    exports.write_marked_sheet(output, sheet, predictions)
    return predictions.drop("fraud_prob")


def high_risk_case_list(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """List every high-risk account with its activity, customer details and watchlist status."""
    return decisions.build_case_list(
        read_table(spark, data_dir, "saved_risk").filter(
            col("fraud_prob") > load_threshold(spark, model_dir)
        ),
        read_table(
            spark, data_dir, "bank_txns", ["acct_nbr", "tx_date", "tx_time", "tx_amt"]
        ),
        read_table(spark, data_dir, "bank_accounts"),
        read_table(spark, data_dir, "bank_customers"),
        read_watchlist(spark, data_dir),
    )


def customer_risk_rollup(
    spark: SparkSession, data_dir: str, model_dir: str | None = None
) -> DataFrame:
    """Aggregate account scores by customer to find customers with multiple high-risk or reported accounts."""
    return decisions.customer_rollup(
        read_table(spark, data_dir, "bank_accounts", ["cust_id", "acct_nbr"]),
        read_table(spark, data_dir, "saved_risk"),
        read_watchlist(spark, data_dir),
        load_threshold(spark, model_dir),
    )
