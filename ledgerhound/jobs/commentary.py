"""Jobs that request and analyse LLM commentary on evaluation results."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from ledgerhound.jobs.evaluation import evaluation_report
from ledgerhound.operators import responses
from ledgerhound.plans.lineage import materialize
from ledgerhound.sources.sinks import Output
from ledgerhound.sources.tables import read_table, create_summary_df

# The prompt contains only aggregates: account numbers must not leave the bank.
PROMPT_TEMPLATE = """A bank ranks accounts by their risk of fraud and checks the ranking against confirmed fraud reports.
Of {total_accounts} scored accounts it flagged {predicted_fraud_count}; {actual_fraud_count} accounts were reported.
Caught: {true_positives}. Missed: {false_negatives}. False alarms: {false_positives}. Cleared: {true_negatives}.
Precision {precision:.4f}, recall {recall:.4f}, F1 {f1_score:.4f}.
Judge whether this is fit for daily use, name likely causes of its errors, and list the changes you would try first.
Answer in Traditional Chinese."""


def _read_llm_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    # Rows with the same id are exact duplicates, so distinct() deduplicates them without a sort.
    return read_table(
        spark, data_dir, "llm_responses", ["response_id", "body"]
    ).distinct()


def extract_response_content(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the text from stored LLM responses with varying schemas, or record why extraction failed."""
    return responses.with_content(_read_llm_responses(spark, data_dir)).drop("body")


def analyze_responses(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute text statistics and sentiment for stored responses and write them as JSON Lines to ``response_analyses``.

    An invalid response produces an error record that preserves the raw text.
    """
    analyses = materialize(
        responses.analyse_responses(_read_llm_responses(spark, data_dir))
    )
    Output(spark, output_dir).write_json_lines(
        "response_analyses", responses.nest_sentiment(analyses)
    )
    return analyses


def evaluation_commentary(
    spark: SparkSession,
    data_dir: str,
    ask: Callable[[str], str],
    output_dir: str | None = None,
    model_dir: str | None = None,
) -> DataFrame:
    """Send the evaluation metrics to a hosted LLM, analyse its response and write the result to ``commentary``.

    ``ask`` is a callable, such as a ``ChatEndpoint``, that takes the prompt and returns the raw response. It is called
    once on the driver, so task retries cannot repeat the request.
    """
    output = Output(spark, output_dir)
    prompt = PROMPT_TEMPLATE.format(
        **evaluation_report(spark, data_dir, output.folder, model_dir).first().asDict()
    )
    prompt_response = create_summary_df(
        spark, [(prompt, ask(prompt))], "prompt string, body string"
    )
    analysis = materialize(responses.analyse_responses(prompt_response))
    output.write_json_lines("commentary", responses.nest_sentiment(analysis))
    return analysis
