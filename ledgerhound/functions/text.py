"""Token count estimation and keyword-based sentiment analysis for Traditional Chinese text."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import floor, length, regexp_replace, when

from ledgerhound.functions.numeric import safe_divide

# Sentiment keywords and the labels for positive, negative and neutral text.
POSITIVE_KEYWORDS = ("優點", "好處", "有利", "優勢", "便利", "效能", "優化", "成功")
NEGATIVE_KEYWORDS = ("問題", "缺點", "限制", "困難", "風險", "失敗", "錯誤")
POSITIVE = "正面"
NEGATIVE = "負面"
NEUTRAL = "中性"

# Estimated tokens per code point, for common CJK ideographs and for all other characters.
CJK_IDEOGRAPH_RANGE = r"\x{4E00}-\x{9FFF}"
TOKENS_PER_IDEOGRAPH = 1.5
TOKENS_PER_OTHER_CHAR = 0.5


def estimate_tokens(text: Column) -> Column:
    """Estimate the number of LLM tokens in the text."""
    non_cjk_count = length(regexp_replace(text, f"[{CJK_IDEOGRAPH_RANGE}]+", ""))
    return floor(
        (length(text) - non_cjk_count) * TOKENS_PER_IDEOGRAPH
        + non_cjk_count * TOKENS_PER_OTHER_CHAR
    )


def keyword_hits(text: Column, keywords: Sequence[str]) -> Column:
    """Count the distinct keywords that occur in the text; null for null text."""
    return sum(
        (text.contains(word).cast("int") for word in dict.fromkeys(keywords)),
        when(text.isNotNull(), 0),
    )


def sentiment_score(positive_hits: Column, negative_hits: Column) -> Column:
    """Score sentiment from -1 (only negative keywords) to 1 (only positive keywords); 0 if none match."""
    return when(
        positive_hits.isNotNull(),
        safe_divide(positive_hits - negative_hits, positive_hits + negative_hits),
    )


def sentiment_label(score: Column) -> Column:
    return when(score > 0, POSITIVE).when(score < 0, NEGATIVE).when(score == 0, NEUTRAL)
