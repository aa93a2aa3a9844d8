"""Build a training corpus from raw documents: filter, deduplicate documents and spans, decontaminate and mix.

Each stage consumes the full output of the previous one. All but the last return the ``documents`` columns plus any
extra input columns. Null and empty texts are dropped in the first stage and duplicate rows in the second; a stage run
in isolation handles them as its underlying operator does. Every stage accepts an empty DataFrame.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from ledgerhound.llm import jobs
from ledgerhound.llm.decontamination import flag_contamination
from ledgerhound.llm.quality import score_quality
from ledgerhound.llm.simhash import drop_near_duplicates
from ledgerhound.llm.suffix_dedup import remove_repeated_spans
from ledgerhound.schemas import quoted
from ledgerhound.sources.sinks import Output


def _pack_metadata(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text``, nesting non-text columns in ``row`` to avoid collisions with operator output."""
    return docs.select(
        "doc_id", "text", struct(*map(quoted, docs.drop("text").columns)).alias("row")
    )


def _unpack_metadata(packed: DataFrame, docs: DataFrame) -> DataFrame:
    return packed.select("row.*", "text").select(*map(quoted, docs.columns))


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short, repetitive, or rated low-quality or toxic by a model fitted on ``labels``."""
    model = jobs.fit_quality(docs, jobs.read(spark, sf_dir, "labels"))
    return _unpack_metadata(
        score_quality(_pack_metadata(docs), model).filter("kept AND NOT toxic"), docs
    )


def keep_one_of_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document per transitive SimHash cluster (3-word shingles, Hamming distance at most 2)."""
    return drop_near_duplicates(docs, shingle_words=3, distance=2)


def cut_repeated_spans(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove spans of 50 bytes or more that occur in an earlier document, dropping documents this leaves blank."""
    deduplicated = remove_repeated_spans(_pack_metadata(docs)).filter(
        (col("n_removed") == 0) | col("text").rlike(r"\S")
    )
    return _unpack_metadata(deduplicated, docs).withColumn(
        "n_chars", length("text").cast("long")
    )


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an exact or edited passage from the ``benchmark`` table."""
    flagged = flag_contamination(
        _pack_metadata(docs), jobs.read(spark, sf_dir, "benchmark")
    )
    return _unpack_metadata(flagged.filter("NOT contaminated"), docs)


def sample_to_target_weights(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Draw a sample balanced by source, language and topic. Adds ``n_tokens``, ``topic`` and ``keep_prob``."""
    return jobs.apply_default_mixture(docs).filter("sampled").drop("sampled")


STAGES = [
    ("quality_rules", keep_good_documents),
    ("simhash_near_dedup", keep_one_of_near_duplicates),
    ("suffix_array_dedup", cut_repeated_spans),
    ("benchmark_decontamination", drop_contaminated),
    ("source_mixing", sample_to_target_weights),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Apply ``STAGES`` to the ``documents`` table in ``sf_dir`` and return the corpus.

    Each stage's output is written as Parquet under the stage's name and read back by the next stage.
    """
    output = Output(spark, output_dir)
    docs = jobs.read(spark, sf_dir, "documents")
    for name, apply_stage in STAGES:
        docs = output.write_table(name, apply_stage(spark, docs, sf_dir))
    return docs
