"""Convert fraud scores into risk flags, rankings, flagged sheets and case lists.

A risk table has one row per account, with ``acct_nbr`` and ``fraud_prob``. Rank ties are broken by account number.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    count_if,
    desc,
    expr,
    lit,
    min_by,
    row_number,
    struct,
    when,
)

from ledgerhound.functions.metrics import above
from ledgerhound.functions.numeric import money_total, round_score
from ledgerhound.operators.evaluation import with_truth
from ledgerhound.operators.lists import get_valid_rows
from ledgerhound.operators.prepare import with_label
from ledgerhound.plans.ordering import with_rank
from ledgerhound.plans.skew import fits_broadcast, lookup_join
from ledgerhound.schemas import quoted
from ledgerhound.settings import DEFAULT_SETTINGS, FeatureSettings

HIGH_RISK_FLAG = "Y"
TOP_ACCOUNTS = 10


def risk_sort_order() -> list[Column]:
    return [desc("fraud_prob"), col("acct_nbr")]


def high_risk_flag(threshold: float) -> Column:
    return when(above("fraud_prob", threshold), HIGH_RISK_FLAG).otherwise("")


def classify(scores: DataFrame, threshold: float) -> DataFrame:
    """Round ``raw_prob`` to ``fraud_prob`` and apply the threshold to both. The two flags can disagree."""
    return scores.withColumn("fraud_prob", round_score("raw_prob")).withColumns(
        {
            "threshold": lit(float(threshold)),
            "is_fraud_predicted": above("raw_prob", threshold).cast("int"),
            "high_risk": above("fraud_prob", threshold),
        }
    )


def first_score_per_account(tx_scores: DataFrame) -> DataFrame:
    """Return each account's ``row_count`` and the score of its first transaction as ``raw_prob``."""
    return tx_scores.groupBy("acct_nbr").agg(
        count("*").alias("row_count"), min_by("fraud_prob", "tx_seq").alias("raw_prob")
    )


def with_risk_rank(risk: DataFrame, groups: Sequence[str] = ()) -> DataFrame:
    return with_rank(risk, risk_sort_order(), groups).selectExpr(
        *risk.columns, "rank AS risk_rank"
    )


def top_high_risk(
    risk: DataFrame, threshold: float, top_n: int = TOP_ACCOUNTS
) -> DataFrame:
    """Rank the top N accounts above the threshold, adding the total high-risk account count to each row."""
    high_risk = risk.filter(col("fraud_prob") > threshold)
    top_accounts = high_risk.orderBy(*risk_sort_order()).limit(top_n)
    ranked = top_accounts.agg(
        expr(
            "sort_array(collect_list(struct(-fraud_prob, acct_nbr, fraud_prob))) AS accounts"
        )
    )
    return ranked.selectExpr("posexplode(accounts) AS (place, account)").select(
        expr("place + 1 AS risk_rank"),
        "account.acct_nbr",
        "account.fraud_prob",
        high_risk.agg(count("*")).scalar().alias("high_risk_count"),
    )


def top_per_month(
    accounts: DataFrame, score_col: str, top_n: int = TOP_ACCOUNTS
) -> DataFrame:
    """Return each month's top N accounts by ``score_col``. Spark applies the limit per partition before the shuffle."""
    window = Window.partitionBy("data_month").orderBy(desc(score_col), "acct_nbr")
    return accounts.withColumn("risk_rank", row_number().over(window)).filter(
        col("risk_rank") <= top_n
    )


def flag_sheet_accounts(
    sheet: DataFrame, risk: DataFrame, threshold: float
) -> DataFrame:
    """Add the account's ``fraud_prob`` to each sheet row and overwrite the ``y`` flag. Other columns pass through."""
    sheet = sheet.withColumnRenamed("Y", "y").drop("fraud_prob")
    scored = lookup_join(sheet, risk.select("acct_nbr", "fraud_prob"), ["acct_nbr"])
    columns = dict.fromkeys([*sheet.columns, "y", "fraud_prob"])
    return scored.withColumn("y", high_risk_flag(threshold)).selectExpr(
        *map(quoted, columns)
    )


def build_case_list(
    high_risk: DataFrame,
    transactions: DataFrame,
    account_list: DataFrame,
    customer_list: DataFrame,
    watchlist: DataFrame,
    settings: FeatureSettings = DEFAULT_SETTINGS,
) -> DataFrame:
    """Enrich each high-risk account with its activity across all months and its latest known owner."""
    high_risk_keys = high_risk.select("acct_nbr")
    if fits_broadcast(high_risk_keys):
        transactions = transactions.join(
            broadcast(high_risk_keys), "acct_nbr", "left_semi"
        )
    activity = transactions.groupBy("acct_nbr").agg(
        count("*").alias("tx_count"),
        count_if(settings.is_night()).alias("night_count"),
        money_total("tx_amt").alias("total_amount"),
        F.max("tx_date").alias("last_tx_date"),
    )
    latest_records = (
        get_valid_rows(account_list, "acct_nbr")
        .join(high_risk_keys, "acct_nbr")
        .groupBy("acct_nbr")
        .agg(F.max(struct("data_month", "cust_id", "is_digital")).alias("latest"))
        .select("acct_nbr", "latest.*")
    )
    customers = get_valid_rows(customer_list, "cust_id").select(
        "data_month", "cust_id", "aum_amt", "cnty_cd"
    )
    owners = lookup_join(
        latest_records,
        customers,
        ["data_month", "cust_id"],
        spread="acct_nbr",
        keys_from=account_list,
    )
    return (
        with_label(high_risk, watchlist)
        .selectExpr("acct_nbr", "fraud_prob", "is_fraud = 1 AS already_reported")
        .join(activity, "acct_nbr", "left")
        .join(owners.drop("data_month"), "acct_nbr", "left")
        .fillna(0, ["tx_count", "night_count", "total_amount"])
    )


def customer_rollup(
    account_list: DataFrame, risk: DataFrame, watchlist: DataFrame, threshold: float
) -> DataFrame:
    """Count each customer's scored, high-risk and reported accounts, and identify the riskiest one."""
    ownership = account_list.filter("cust_id IS NOT NULL").select("cust_id", "acct_nbr")
    labelled_scores = with_truth(risk, watchlist)
    accounts = lookup_join(
        ownership.distinct(),
        labelled_scores,
        ["acct_nbr"],
        spread="cust_id",
        keys_from=ownership,
    )
    return accounts.groupBy("cust_id").agg(
        count("*").alias("account_count"),
        count("fraud_prob").alias("scored_count"),
        count_if(above("fraud_prob", threshold)).alias("high_risk_count"),
        count_if(col("is_fraud") == 1).alias("reported_count"),
        F.max("fraud_prob").alias("max_fraud_prob"),
        expr(
            "min_by(acct_nbr, (-fraud_prob, acct_nbr)) FILTER (WHERE fraud_prob IS NOT NULL) AS riskiest_account"
        ),
    )
