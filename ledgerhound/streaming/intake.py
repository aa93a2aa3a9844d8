"""Streaming jobs for CSV deliveries, fraud reports and LLM responses."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_if, isnull

from ledgerhound.functions.metrics import above
from ledgerhound.functions.numeric import coalesce_zero
from ledgerhound.jobs.ingestion import FILE_COLUMNS
from ledgerhound.operators import responses
from ledgerhound.plans.execution import run_concurrently
from ledgerhound.settings import load_threshold
from ledgerhound.sources import csv_deliveries
from ledgerhound.sources.live_table import LiveTable
from ledgerhound.sources.sinks import Output
from ledgerhound.sources.tables import read_table
from ledgerhound.streaming.runner import (
    CATCH_UP,
    Pace,
    first_sightings,
    run_appends,
    run_updates,
    watch_table,
)

# Maps each daily metric to the per-response SQL expression it sums.
_RESPONSE_METRICS = {
    "response_count": "1",
    "total_chars": "char_count",
    "total_tokens": "token_count",
    "positive_hits": "positive_count",
    "negative_hits": "negative_count",
}


def stream_csv_intake(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Ingest CSV files as they arrive and return the ledger of per-file load statuses.

    Valid records go to ``intake/KIND`` (or, untyped, to ``intake/other`` if the kind is unknown). Invalid records and
    rejected files go to ``intake/quarantine``. A file is added to ``intake/ledger`` only after its records are written.
    """
    output = Output(spark, output_dir)
    schema = """file_id bigint, file_kind string, encoding string, status string,
                loaded_records bigint, quarantined_records bigint"""
    ledger_table = LiveTable(spark, output.path("intake/ledger"), schema)

    def process_batch(files_df: DataFrame, batch_id: str) -> None:
        def append_records(table_name: str, df: DataFrame) -> None:
            LiveTable(spark, output.path(f"intake/{table_name}"), df.schema).commit(
                batch_id, df
            )

        chunks_df = csv_deliveries.stored_chunks(files_df)
        dfs_by_table = {
            **{
                kind: csv_deliveries.typed_records(chunks_df, [kind])
                for kind in csv_deliveries.LAYOUTS
            },
            "other": csv_deliveries.untyped_records(chunks_df),
            "quarantine": csv_deliveries.quarantine(chunks_df),
        }
        run_concurrently(
            spark,
            *(
                partial(append_records, table_name, df)
                for table_name, df in dfs_by_table.items()
            ),
        )
        ledger_table.commit(batch_id, csv_deliveries.ledger(chunks_df))

    run_appends(
        watch_table(spark, data_dir, "csv_files", FILE_COLUMNS, pace),
        output,
        "intake",
        process_batch,
        pace,
    )
    return ledger_table.read()


def stream_report_outcomes(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    model_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Track the saved risk table's recall in ``report_days``, grouped by each account's first report day.

    A late-arriving report with an earlier date reassigns its account to that day.
    """
    output = Output(spark, output_dir)
    risk_df = read_table(spark, data_dir, "saved_risk")
    is_detected = above("fraud_prob", load_threshold(spark, model_dir))
    first_reports_df = (
        watch_table(spark, data_dir, "watchlist", ["acct_nbr", "data_dt"], pace)
        .filter("acct_nbr IS NOT NULL")
        .groupBy("acct_nbr")
        .agg(F.min("data_dt").alias("report_day"))
    )
    account_schema = "acct_nbr string, report_day int, fraud_prob double"
    accounts_table = LiveTable(
        spark, output.path("reported_accounts"), account_schema, ["acct_nbr"]
    )

    def compute_daily_recall() -> DataFrame:
        return (
            accounts_table.read()
            .groupBy("report_day")
            .agg(
                count("*").alias("reported_accounts"),
                count_if(is_detected).alias("caught"),
                (count("fraud_prob") - count_if(is_detected)).alias("scored_low"),
                count_if(isnull("fraud_prob")).alias("unscored"),
                (count_if(is_detected) / count("*")).alias("recall"),
            )
        )

    daily_table = LiveTable(
        spark, output.path("report_days"), compute_daily_recall().schema
    )

    def process_batch(df: DataFrame, batch_id: str) -> None:
        # Semi-join down to the few scores this batch needs to avoid shuffling the whole risk table.
        accounts_table.commit(
            batch_id,
            df.join(risk_df.join(df, "acct_nbr", "left_semi"), "acct_nbr", "left"),
        )
        daily_table.replace(batch_id, compute_daily_recall())

    run_updates(first_reports_df, output, "report_days", process_batch, pace)
    return daily_table.read()


def stream_response_summary(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pace: Pace = CATCH_UP,
) -> DataFrame:
    """Analyse deduplicated responses and maintain daily metrics per category in ``reply_days``.

    Each analysis is written as JSON to ``reply_analyses``. A response's category is its error if it has one,
    otherwise its sentiment.
    """
    output = Output(spark, output_dir)
    responses_df = watch_table(
        spark, data_dir, "llm_responses", ["response_id", "received_at", "body"], pace
    )
    analyses_df = responses.analyse_responses(
        first_sightings(responses_df, ["response_id"])
    )
    analysis_schema = responses.nest_sentiment(analyses_df).schema
    analyses_table = LiveTable(
        spark, output.path("reply_analyses"), analysis_schema, file_format="json"
    )
    keys = ["received_day", "category"]
    metrics_ddl = ", ".join(f"{name} bigint" for name in _RESPONSE_METRICS)
    daily_table = LiveTable(
        spark,
        output.path("reply_days"),
        f"received_day date, category string, {metrics_ddl}",
    )

    def process_batch(df: DataFrame, batch_id: str) -> None:
        analyses_table.commit(batch_id, responses.nest_sentiment(df))
        increments_df = df.selectExpr(
            "date(received_at)",
            "coalesce(error, sentiment)",
            *_RESPONSE_METRICS.values(),
        )
        agg_exprs = (
            coalesce_zero(F.sum(name)).alias(name) for name in _RESPONSE_METRICS
        )
        daily_table.replace(
            batch_id,
            daily_table.read().union(increments_df).groupBy(*keys).agg(*agg_exprs),
        )

    run_updates(analyses_df, output, "reply_days", process_batch, pace)
    return daily_table.read()
