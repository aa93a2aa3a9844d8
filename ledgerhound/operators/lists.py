"""Deduplicate the monthly account and customer lists and the fraud reports to one row per key."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, count, expr, lit, max_by, struct

from ledgerhound.plans.lineage import stage
from ledgerhound.plans.skew import lookup_join

MASTER_ATTRIBUTES = ["cust_id", "cancel_no_contact", "is_digital", "acct_open_dt"]


def deduplicate_list(df: DataFrame, key: str) -> DataFrame:
    """Return one row per month and key. If duplicates differ, set ``is_conflicting`` and null out the attributes.

    Rows are compared by a 64-bit hash, so the aggregation state per key is constant regardless of row count.
    """
    keys = ["data_month", key]
    attributes = [name for name in df.columns if name not in keys]
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = (
        f"xxhash64({', '.join(f'{name}, {name} IS NULL' for name in attributes)})"
    )
    aggregated_df = df.groupBy(*keys).agg(
        expr(f"min({row_hash}) != max({row_hash}) AS is_conflicting"),
        *(expr(f"max({name}) AS {name}") for name in attributes),
    )
    attribute_exprs = (
        f"if(is_conflicting, NULL, {name}) AS {name}" for name in attributes
    )
    return aggregated_df.selectExpr(*keys, *attribute_exprs, "is_conflicting")


def get_valid_rows(df: DataFrame, key: str) -> DataFrame:
    """Deduplicate the list, excluding a key from any month in which its rows conflict."""
    return deduplicate_list(df, key).filter("NOT is_conflicting").drop("is_conflicting")


def get_conflicting_rows(df: DataFrame, key: str) -> DataFrame:
    """Return the distinct rows of every key that has conflicting rows within a month."""
    keys = ["data_month", key]
    # Staging provides size statistics, so a small set of conflicts is broadcast instead of sort-merge joined.
    conflicting_keys = stage(
        deduplicate_list(df, key).filter("is_conflicting").select(*keys)
    )
    return lookup_join(df, conflicting_keys, keys, "left_semi").distinct()


def get_reported_accounts(watchlist: DataFrame) -> DataFrame:
    """Return the distinct accounts that were ever reported. These are treated as fraudulent."""
    return watchlist.select("acct_nbr").filter("acct_nbr IS NOT NULL").distinct()


def summarize_report_history(watchlist: DataFrame) -> DataFrame:
    """Return the report count and the first and last report dates for each account."""
    return (
        watchlist.filter("acct_nbr IS NOT NULL")
        .groupBy("acct_nbr")
        .agg(
            count("*").alias("report_count"),
            F.min("data_dt").alias("first_report_day"),
            F.max("data_dt").alias("last_report_day"),
        )
    )


def compute_master_changes(master: DataFrame, account_list: DataFrame) -> DataFrame:
    """Return the master rows to upsert for the accounts in ``account_list``. Lists may arrive out of order."""
    incoming_df = get_valid_rows(account_list, "acct_nbr").selectExpr(
        "acct_nbr",
        *MASTER_ATTRIBUTES,
        "data_month AS first_month",
        "data_month AS last_month",
        "true AS is_listed",
    )
    candidates = incoming_df.unionByName(master.withColumn("is_listed", lit(False)))
    merged_df = candidates.groupBy("acct_nbr").agg(
        max_by(struct(*MASTER_ATTRIBUTES), struct("last_month", "is_listed")).alias(
            "latest"
        ),
        F.min("first_month").alias("first_month"),
        F.max("last_month").alias("last_month"),
        bool_or("is_listed").alias("is_listed"),
    )
    return merged_df.filter("is_listed").select(
        "acct_nbr", "latest.*", "first_month", "last_month"
    )
