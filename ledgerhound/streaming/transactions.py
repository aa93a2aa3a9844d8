"""Streaming jobs for bank transactions.

Late-arriving rows must always be counted, so no job sets a watermark. Each job maintains a table in its output
directory and returns it on termination. The result is independent of arrival order, batch boundaries and restarts.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, expr, isnull

from ledgerhound.functions.numeric import money_total, coalesce_zero
from ledgerhound.jobs.inputs import read_account_flags
from ledgerhound.operators.activity import merge_bursts, single_day_bursts
from ledgerhound.operators.features import SHARING_INPUTS
from ledgerhound.operators.prepare import with_account_flags
from ledgerhound.plans.lineage import stage
from ledgerhound.schemas import ACCOUNT_MONTH, MONEY_TOTAL, TRANSACTIONS, to_ddl
from ledgerhound.settings import DEFAULT_SETTINGS
from ledgerhound.sources.live_table import LiveTable
from ledgerhound.sources.sinks import Output
from ledgerhound.streaming.runner import (
    CATCH_UP,
    Pace,
    first_sightings,
    run_appends,
    run_updates,
    watch_table,
)

_BEHAVIOUR_COLUMNS = [
    "tx_time",
    "tx_amt",
    "pb_bal",
    "own_trans_acct",
    "channel_code",
    *SHARING_INPUTS,
]


def stream_prepare_transactions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Enrich incoming transactions with account flags and append them to ``prepared_stream``, partitioned by month."""
    output = Output(spark, output_dir)
    columns = ["tx_seq", *ACCOUNT_MONTH, "tx_date", *_BEHAVIOUR_COLUMNS]
    transactions_df = watch_table(spark, data_dir, "bank_txns", columns, pace)
    flags_df = read_account_flags(spark, data_dir)
    flag_types = {
        "cancel_no_contact": "int",
        "is_digital": "int",
        "account_status": "string",
    }
    schema = to_ddl({name: TRANSACTIONS[name] for name in columns} | flag_types)
    prepared_table = LiveTable(
        spark, output.path("prepared_stream"), schema, partition_by=["data_month"]
    )

    def append_batch(df: DataFrame, batch_id: str) -> None:
        prepared_table.commit(batch_id, with_account_flags(df, flags_df))

    run_appends(transactions_df, output, "prepared_stream", append_batch, pace)
    return prepared_table.read()


def _upsert_totals(
    totals_df: DataFrame, keys: list[str], output: Output, table_name: str, pace: Pace
) -> DataFrame:
    table = LiveTable(output.spark, output.path(table_name), totals_df.schema, keys)
    run_updates(
        totals_df,
        output,
        table_name,
        lambda df, batch_id: table.commit(batch_id, df),
        pace,
    )
    return table.read()


def stream_account_totals(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Upsert each account's month-to-date totals into ``account_totals``."""
    transactions_df = watch_table(
        spark, data_dir, "bank_txns", [*ACCOUNT_MONTH, *_BEHAVIOUR_COLUMNS], pace
    )
    # Deduplicate with one state row per counterparty, so high-degree accounts don't accumulate a large set in state.
    counterparties_df = transactions_df.selectExpr(
        *ACCOUNT_MONTH, "own_trans_acct AS new_counterparty"
    ).dropna()
    totals_df = (
        transactions_df.drop("own_trans_acct")
        .unionByName(
            first_sightings(counterparties_df, counterparties_df.columns),
            allowMissingColumns=True,
        )
        .groupBy(*ACCOUNT_MONTH)
        .agg(
            count_if(isnull("new_counterparty")).alias("tx_count"),
            money_total("tx_amt").alias("total_tx_amount"),
            coalesce_zero(F.max("tx_amt")).alias("max_tx_amount"),
            coalesce_zero(F.min("pb_bal")).alias("min_balance"),
            count_if(DEFAULT_SETTINGS.is_night()).alias("high_risk_hour_count"),
            count_if(DEFAULT_SETTINGS.is_risky_channel()).alias(
                "high_risk_channel_count"
            ),
            coalesce_zero(F.sum("same_number_ip")).alias("total_ip_reuse"),
            coalesce_zero(F.sum("same_number_uuid")).alias("total_uuid_reuse"),
            count("new_counterparty").alias("unique_counterparties"),
        )
    )
    return _upsert_totals(
        totals_df, ACCOUNT_MONTH, Output(spark, output_dir), "account_totals", pace
    )


def stream_daily_channel_activity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Upsert daily volume, night activity and shared-device counts per channel into ``channel_days``.

    Late-arriving rows update the totals of past days.
    """
    keys = ["tx_date", "channel_code"]
    daily_totals_df = (
        watch_table(
            spark,
            data_dir,
            "bank_txns",
            [*keys, "tx_time", "tx_amt", *SHARING_INPUTS],
            pace,
        )
        .filter("tx_date IS NOT NULL")
        .groupBy(*keys)
        .agg(
            count("*").alias("tx_count"),
            money_total("tx_amt").alias("total_amount"),
            count_if(DEFAULT_SETTINGS.is_night()).alias("night_count"),
            expr(
                "count_if(same_number_ip > 0 OR same_number_uuid > 0) AS shared_count"
            ),
        )
    )
    return _upsert_totals(
        daily_totals_df, keys, Output(spark, output_dir), "channel_days", pace
    )


def stream_activity_bursts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Track each account's runs of consecutive active days in ``bursts`` to detect rapid movement of large amounts.

    Session windows are finalised once the watermark passes, but a late row here may still merge two bursts. The output
    table therefore serves as the state: each batch merges its days with the affected accounts' bursts and replaces them.
    """
    output = Output(spark, output_dir)
    schema = f"acct_nbr string, first_day int, last_day int, tx_count bigint, total_amount {MONEY_TOTAL}"
    bursts_table = LiveTable(spark, output.path("bursts"), schema, ["acct_nbr"])

    def merge_batch(df: DataFrame, batch_id: str) -> None:
        daily_bursts_df = stage(single_day_bursts(df))
        bursts_table.commit(
            batch_id,
            merge_bursts(
                daily_bursts_df.union(bursts_table.read(matching=daily_bursts_df))
            ),
        )

    transactions_df = watch_table(
        spark, data_dir, "bank_txns", ["acct_nbr", "tx_date", "tx_amt"], pace
    )
    run_appends(transactions_df, output, "bursts", merge_batch, pace)
    return bursts_table.read()
