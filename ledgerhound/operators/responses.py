"""Parse stored LLM responses and compute their length and sentiment."""

import re
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, length, struct, when

from ledgerhound.functions import text
from ledgerhound.functions.json_text import compact, parse
from ledgerhound.plans.execution import pickle_module_by_value

pickle_module_by_value(__name__)

INVALID_JSON = "invalid_json"
REPORTED = "reported"
BAD_SHAPE = "bad_shape"
SENTIMENT_FIELDS = ["sentiment", "score", "positive_count", "negative_count"]

_LONE_SURROGATE = re.compile(r"[\ud800-\udfff]")


def _extract_text_parts(response: dict) -> list | None:
    """Return a response's text parts, or None if its structure is invalid. The first matching key takes precedence."""
    match response:
        case {"content": list(items)} if all(isinstance(item, dict) for item in items):
            return [
                item.get("text", "") for item in items if item.get("type") == "text"
            ]
        case {"content": list()}:
            return None
        case {"content": content}:
            return [content if isinstance(content, str) else compact(content)]
        case {"completion": completion}:
            return [completion]
        case {"message": message}:
            return [message.get("content", "")] if isinstance(message, dict) else None
    return [compact(response)]


def _parse_response(body: str | None) -> tuple[str | None, str | None]:
    """Parse a response body into ``(error, content)``. Exactly one of the two is set."""
    try:
        response = parse(body or "")
        if not isinstance(response, dict):
            return INVALID_JSON, None
        if "error" in response:
            return REPORTED, None
        parts = _extract_text_parts(response)
    except ValueError:
        return INVALID_JSON, None
    if parts is None or not all(isinstance(part, str) for part in parts):
        return BAD_SHAPE, None
    # A JSON escape can produce a lone surrogate, which cannot be encoded as UTF-8.
    return None, _LONE_SURROGATE.sub("\N{REPLACEMENT CHARACTER}", "\n".join(parts))


def with_content(responses: DataFrame) -> DataFrame:
    """Add ``error`` and ``content`` by parsing ``body``.

    Uses a Python UDF because Spark's JSON functions accept trailing text and either reject or retain duplicate keys.
    """

    @arrow_udf("error string, content string")
    def parse_responses(bodies: pa.Array) -> pa.Array:
        result_type = pa.struct([("error", pa.string()), ("content", pa.string())])
        return pa.array(
            [_parse_response(body) for body in bodies.to_pylist()], result_type
        )

    return responses.withColumn("reply", parse_responses("body")).select(
        *responses.columns, "reply.*"
    )


def analyse_responses(
    responses: DataFrame,
    positive_keywords: Sequence[str] = text.POSITIVE_KEYWORDS,
    negative_keywords: Sequence[str] = text.NEGATIVE_KEYWORDS,
) -> DataFrame:
    """Add the error or parsed content with its statistics, and move ``body`` to a final ``raw_response`` column."""
    content = col("content")
    counts = {
        "char_count": length(content).cast("bigint"),
        "token_count": text.estimate_tokens(content),
        "positive_count": text.keyword_hits(content, positive_keywords),
        "negative_count": text.keyword_hits(content, negative_keywords),
    }
    return (
        with_content(responses)
        .withColumns(counts)
        .withColumn(
            "score", text.sentiment_score(col("positive_count"), col("negative_count"))
        )
        .withColumns(
            {
                "sentiment": text.sentiment_label(col("score")),
                "raw_response": col("body"),
            }
        )
        .drop("body")
    )


def nest_sentiment(analyses: DataFrame) -> DataFrame:
    """Nest the four sentiment fields in a ``sentiment_analysis`` struct to match the output schema."""
    sentiment_struct = when(col("error").isNull(), struct(*SENTIMENT_FIELDS)).alias(
        "sentiment_analysis"
    )
    return analyses.select(
        *analyses.drop(*SENTIMENT_FIELDS, "raw_response").columns,
        sentiment_struct,
        "raw_response",
    )
