"""Jobs that apply the operators to the tables in a data directory, using production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    concat_ws,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
    transform,
    xxhash64,
)

from ledgerhound.llm import (
    chat_format,
    chat_layouts,
    decontamination,
    html_text,
    language_id,
    licenses,
    mixing,
    quality,
    simhash,
    suffix_dedup,
)
from ledgerhound.schemas import require_columns
from ledgerhound.sources.tables import table_path

TABLES = {
    "documents": ["doc_id", "text", "lang", "source", "n_chars"],
    "labels": ["doc_id", "quality", "toxic"],
    "benchmark": ["item_id", "text"],
    "pages": ["page_id", "url", "html"],
    "conversations": ["conv_id", "turn", "role", "text"],
}

# Target shares scale with the square root of each group's token count, upweighting small sources, languages and topics.
MIXTURE_TARGETS = {"topic": 0.5, "lang": 0.5, "source": 0.5}
MIXTURE_TOKEN_SHARE = 0.5


def read(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a full table from a data directory, raising an error that lists any missing required columns."""
    df = spark.read.parquet(table_path(data_dir, table_name))
    require_columns(df, TABLES[table_name], table_name)
    return df


def fit_quality(
    docs_df: DataFrame, labels_df: DataFrame, max_rows: int = quality.MAX_TRAINING_ROWS
) -> quality.QualityModel:
    """Fit the quality model on at most ``max_rows`` labelled documents, sampled by id to avoid shuffling text."""
    labels_df = labels_df.select(*TABLES["labels"]).dropna(
        "all", subset=["quality", "toxic"]
    )
    matched_labels_df = labels_df.join(docs_df.select("doc_id"), "doc_id", "left_semi")
    sampled_labels_df = matched_labels_df.orderBy(
        xxhash64("doc_id"), "quality", "toxic"
    ).limit(max_rows)
    training_df = docs_df.select("doc_id", "text").join(
        broadcast(sampled_labels_df), "doc_id"
    )
    return quality.fit_quality_model(training_df, max_rows=max_rows)


def apply_default_mixture(docs_df: DataFrame) -> DataFrame:
    """Add ``n_tokens``, ``topic``, ``keep_prob`` and ``sampled`` using the production mixture targets."""
    docs_df = mixing.with_tokens_and_topic(docs_df)
    return mixing.sample_mixture(
        docs_df, mixing.fit_mixture(docs_df, MIXTURE_TARGETS, MIXTURE_TOKEN_SHARE)
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document metrics and score quality and toxicity, using fixed rules and a model fitted on ``labels``."""
    docs_df = read(spark, data_dir, "documents").select("doc_id", "text")
    return quality.score_quality(
        docs_df, fit_quality(docs_df, read(spark, data_dir, "labels"))
    ).drop("text")


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash and the smallest id in its connected component of near-duplicates."""
    groups_df = simhash.near_duplicate_groups(read(spark, data_dir, "documents"))
    return groups_df.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's sampling probability and flag a sample balanced by source, language and topic."""
    mixture_df = apply_default_mixture(read(spark, data_dir, "documents"))
    return mixture_df.select(
        "doc_id", "source", "lang", "topic", "n_tokens", "keep_prob", "sampled"
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain ``benchmark`` text, and report the matching items and their positions."""
    docs_df = read(spark, data_dir, "documents").select("doc_id", "text")
    flagged_df = decontamination.flag_contamination(
        docs_df, read(spark, data_dir, "benchmark")
    )
    return flagged_df.select(
        "doc_id", "contaminated", size("matches").alias("n_items"), "matches"
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    return html_text.extract_main_text(read(spark, data_dir, "pages")).select(
        "page_id", "url", "text", "n_chars"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language. The quarter of documents marked ``held_out`` is excluded from training."""
    held_out_expr = "crc32(string(doc_id)) % 4 <=> 2 AS held_out"
    docs_df = read(spark, data_dir, "documents").selectExpr(
        "doc_id", held_out_expr, "text", "lang"
    )
    model = language_id.fit_language_model(docs_df.filter("NOT held_out"))
    return language_id.identify_languages(docs_df.drop("lang"), model).drop("text")


def repeated_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove spans duplicated from earlier documents, and report per-document counts and a hash of the retained text."""
    deduplicated_df = suffix_dedup.remove_repeated_spans(
        read(spark, data_dir, "documents").select("doc_id", "text")
    )
    return deduplicated_df.selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def chat_digests(records_df: DataFrame) -> DataFrame:
    """Format the conversations in ``records_df`` (``conv_id``, ``turn``, ``record``) and return audit metrics.

    All metrics are parsed back from the formatted text and its loss mask, to verify that nothing was lost or injected.
    """
    template = chat_format.ChatTemplate()
    formatted_df = chat_format.format_conversations(
        chat_layouts.normalize_turns(records_df), template
    )
    parsed_columns = {
        "turns": template.parse(col("formatted")),
        "learned": array_join(
            template.learned_texts(col("formatted"), col("loss_spans")), ""
        ),
    }
    serialized_turns = transform(
        "turns", lambda turn: concat_ws("\n", turn["role"], turn["text"], lit(""))
    )
    return formatted_df.withColumns(parsed_columns).select(
        "conv_id",
        size("turns").cast("long").alias("n_turns"),
        sha2(array_join(serialized_turns, ""), 256).alias("turns_sha256"),
        length("learned").cast("long").alias("loss_chars"),
        sha2("learned", 256).alias("loss_sha256"),
        length("formatted").cast("long").alias("formatted_chars"),
    )


def license_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label every document with its licences. ``score`` is the highest notice containment, or 1 for a phrase match."""
    return licenses.scan_licenses(read(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        "n_words",
        "bigint(size(places)) AS n_base",
        "array_min(places.word) AS first_word",
        "array_max(places.word) AS last_word",
        "array_join(sort_array(array_distinct(places.label)), ',') AS base_labels",
        "array_join(sort_array(array_union(places.label, notices.label)), ',') AS labels",
        "greatest(double(size(places) > 0), array_max(notices.containment)) AS score",
    )
