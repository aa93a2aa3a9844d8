"""Enrich transactions with account attributes, customer attributes and fraud labels."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, explode, lit, struct, unix_date, when

from ledgerhound.operators.lists import get_valid_rows, get_reported_accounts
from ledgerhound.plans.lineage import stage
from ledgerhound.plans.ordering import with_running_totals
from ledgerhound.plans.skew import KeySample, fits_broadcast, lookup_join
from ledgerhound.schemas import ACCOUNT_MONTH

ACCOUNT_ATTRIBUTES = ["cancel_no_contact", "is_digital", "acct_open_dt"]
CUSTOMER_ATTRIBUTES = ["aum_amt", "date_of_birth", "yearlyincomelevel", "cnty_cd"]

# Manually merged files have no month. These batch IDs are used instead, so features are computed per batch.
TRAIN_BATCH, PREDICT_BATCH = 0, 1

_PAIR = "_pair"


def with_label(
    df: DataFrame, watchlist: DataFrame, spread: str | None = None
) -> DataFrame:
    """Add ``is_fraud``: 1 if the account was ever reported, else 0.

    If an account can have many rows, set ``spread`` to a column that varies across them to salt the join.
    """
    labels = get_reported_accounts(watchlist).withColumn("is_fraud", lit(1))
    joined_df = (
        lookup_join(df, labels, ["acct_nbr"], spread=spread)
        if spread
        else df.join(labels, "acct_nbr", "left")
    )
    return joined_df.selectExpr(*df.columns, "coalesce(is_fraud, 0) AS is_fraud")


def with_training_label(
    accounts: DataFrame, watchlist: DataFrame, train_month: int
) -> DataFrame:
    """Add ``is_fraud`` to a table with one row per account-month. The label is null outside the training month.

    Input that was just grouped by month and account is not shuffled again.
    """
    # The optimizer would drop a literal month from the join keys and then reshuffle the accounts by the remaining key.
    month = explode(lit([train_month])).alias("data_month")
    labels = get_reported_accounts(watchlist).select(
        month, "acct_nbr", lit(1).alias("is_fraud")
    )
    label_expr = when(col("data_month") == train_month, coalesce("is_fraud", lit(0)))
    return accounts.join(labels, ACCOUNT_MONTH, "left").select(
        *accounts.columns, label_expr.alias("is_fraud")
    )


def merge_sources(
    transactions: DataFrame,
    account_list: DataFrame,
    customer_list: DataFrame,
    watchlist: DataFrame,
    train_month: int,
) -> DataFrame:
    """Return one row per transaction, with that month's account and customer attributes and the fraud label."""
    accounts = get_valid_rows(account_list, "acct_nbr").select(
        *ACCOUNT_MONTH, *ACCOUNT_ATTRIBUTES
    )
    labels = get_reported_accounts(watchlist).withColumns(
        {"data_month": lit(train_month), "is_fraud": lit(1)}
    )
    # If the labels are too large to broadcast, join them to the accounts first to save a shuffle of the transactions.
    account_dims = (
        [accounts, labels]
        if fits_broadcast(labels)
        else [accounts.join(labels, ACCOUNT_MONTH, "full")]
    )
    dimensions = [(dim_df, ACCOUNT_MONTH) for dim_df in account_dims]
    dimensions.append(
        (get_valid_rows(customer_list, "cust_id"), ["data_month", "cust_id"])
    )

    # Wrap account and customer in a struct to get a null-safe join key.
    keyed_df = transactions.withColumn(_PAIR, struct("acct_nbr", "cust_id"))
    key_sample = KeySample(keyed_df.select(*ACCOUNT_MONTH, "cust_id", _PAIR))

    def join_dimensions(df: DataFrame, spread: str) -> DataFrame:
        for dim_df, join_keys in dimensions:
            df = lookup_join(df, dim_df, join_keys, spread=spread, keys_from=key_sample)
        return df

    if sum(not fits_broadcast(dim_df) for dim_df, _ in dimensions) < 2:
        merged_df = join_dimensions(transactions, "tx_seq")
    else:
        # Join the dimensions to the distinct key pairs first, so the wide fact table is shuffled only once.
        pairs = transactions.select(*ACCOUNT_MONTH, "cust_id").distinct()
        pairs = join_dimensions(
            pairs.withColumn("_spread", F.hash("acct_nbr", "cust_id")), "_spread"
        )
        pairs = pairs.withColumn(_PAIR, struct("acct_nbr", "cust_id")).drop(
            "acct_nbr", "cust_id", "_spread"
        )
        facts = keyed_df.drop("acct_nbr", "cust_id")
        merged_df = lookup_join(
            facts, pairs, ["data_month", _PAIR], spread="tx_seq", keys_from=key_sample
        )
        merged_df = merged_df.select("*", f"{_PAIR}.*")
    label_expr = (
        f"if(data_month = {train_month:d}, coalesce(is_fraud, 0), NULL) AS is_fraud"
    )
    return merged_df.selectExpr(
        *transactions.columns, *ACCOUNT_ATTRIBUTES, *CUSTOMER_ATTRIBUTES, label_expr
    )


def with_account_flags(
    transactions: DataFrame, deduplicated_accounts: DataFrame
) -> DataFrame:
    """Add the two account flags and that month's ``account_status``: 'listed', 'conflicting' or 'unlisted'."""
    flags = deduplicated_accounts.select(
        *ACCOUNT_MONTH, "cancel_no_contact", "is_digital", "is_conflicting"
    )
    status_expr = "CASE is_conflicting WHEN true THEN 'conflicting' WHEN false THEN 'listed' ELSE 'unlisted' END"
    return lookup_join(transactions, flags, ACCOUNT_MONTH, spread="tx_seq").selectExpr(
        *transactions.columns,
        "cancel_no_contact",
        "is_digital",
        f"{status_expr} AS account_status",
    )


def join_accounts_to_transactions(
    transactions: DataFrame, accounts: DataFrame
) -> DataFrame:
    """Return the matching account row for each transaction. An unmatched transaction fails the job."""
    tx_keys = transactions.select("tx_seq", *ACCOUNT_MONTH)
    joined_df = lookup_join(
        tx_keys,
        accounts.withColumn("is_covered", lit(True)),
        ACCOUNT_MONTH,
        spread="tx_seq",
    )
    validated_tx_seq = "if(is_covered, tx_seq, raise_error(concat('no features or label for transaction ', tx_seq)))"
    value_cols = [name for name in accounts.columns if name not in ACCOUNT_MONTH]
    return joined_df.selectExpr(
        f"{validated_tx_seq} AS tx_seq", *ACCOUNT_MONTH, *value_cols
    )


def records_to_transactions(records: DataFrame) -> DataFrame:
    """Convert loaded CSV records to transactions, assigning ``tx_seq`` in file and record order."""
    file_lengths = records.groupBy("file_id").agg(F.max("record_no").alias("records"))
    end_offsets = with_running_totals(file_lengths, ["file_id"], ["records"])
    start_offsets = stage(
        end_offsets.selectExpr("file_id", "records_so_far - records AS start")
    )
    return lookup_join(
        records, start_offsets, ["file_id"], spread="record_no"
    ).withColumns(
        {
            "tx_seq": col("start") + col("record_no"),
            "data_month": when(col("file_kind") == "train", TRAIN_BATCH).otherwise(
                PREDICT_BATCH
            ),
            "tx_date": unix_date("tx_date"),
        }
    )
