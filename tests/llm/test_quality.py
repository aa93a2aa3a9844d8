import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import lit

from ledgerhound.llm import jobs
from ledgerhound.llm.quality import (
    QualityThresholds,
    fit_quality_model,
    score_quality,
    platt_scaling,
)
from ledgerhound.llm.samples import collect_examples
from tests.llm.support import make_documents_df, random_text, with_clashing_columns
from tests.support import read_table_rows

METRIC_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]
WORD_PATTERN = re.compile(r"[^\x20\x09-\x0D]+")


def reference_metrics(text):
    words = WORD_PATTERN.findall(text := text or "")
    lines = [line for line in text.split("\n") if WORD_PATTERN.search(line)]
    ngrams = [tuple(words[start : start + 8]) for start in range(len(words) - 7)]
    counts = Counter(ngrams)
    num_repeated = len(
        {
            start + i
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for i in range(8)
        }
    )
    sizes = len(words), len("".join(words)), len(re.findall("[#*$%&|<>]", text))
    return (
        *sizes,
        len(lines) - len(set(lines)),
        num_repeated,
        len(words) < 20 or 100 * num_repeated > 30 * len(words),
    )


@pytest.fixture(scope="module")
def labelled(spark, sample_dir):
    return jobs.read(spark, sample_dir, "documents").join(
        jobs.read(spark, sample_dir, "labels"), "doc_id"
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_quality_model(labelled.filter("crc32(text) % 3 > 0"))


def test_model_is_accurate_and_calibrated_on_held_out_documents(labelled, model):
    rows = (
        score_quality(labelled.filter("crc32(text) % 3 = 0"), model)
        .filter("NOT base_failed")
        .collect()
    )
    assert {row.quality for row in rows} == {0, 1}
    assert np.mean([row.kept == row.quality for row in rows]) > 0.97
    assert np.mean([(row.quality_prob - row.quality) ** 2 for row in rows]) < 0.03


def test_detects_toxicity_from_a_few_keywords(spark):
    # The toxic keywords are synthetic.
    def make_text(doc_id):
        return f"{random_text(doc_id, 120)} {'grobnik zlorp grobnik' if doc_id % 8 == 0 else ''} {random_text(doc_id + 600, 40)}"

    docs_df = make_documents_df(
        spark, [(doc_id, make_text(doc_id)) for doc_id in range(600)]
    )
    fitted_model = fit_quality_model(
        docs_df.filter("doc_id < 400").selectExpr(
            "text", "1 AS quality", "doc_id % 8 = 0 AS toxic"
        )
    )
    held_out_rows = score_quality(
        docs_df.filter("doc_id >= 400"), fitted_model
    ).collect()
    assert all(row.kept and row.toxic == (row.doc_id % 8 == 0) for row in held_out_rows)


def test_platt_scaling_recovers_true_probabilities():
    rng = np.random.default_rng(0)
    margins = rng.normal(0, 6, 20_000)
    labels = rng.random(len(margins)) < 1 / (1 + np.exp(-(0.3 * margins + 1)))
    assert platt_scaling(margins, labels) == pytest.approx((0.3, 1), rel=0.1)


def test_metrics_match_reference_for_edge_cases_and_boundary_values(
    spark, model, odd_rows
):
    phrase = random_text("nine", 9)
    texts = [
        random_text(1, 19),
        random_text(1, 20),
        f"{phrase} {random_text(2, 42)} {phrase}",
        f"{phrase} {random_text(2, 41)} {phrase}",
        "a " * 9,
    ]
    rows = odd_rows + list(enumerate([*texts, "a\n\n \n \na\na\r\na #*$%&|<>\x1c!"]))
    docs_df = with_clashing_columns(make_documents_df(spark, rows), "kept", "N_WORDS")
    scored_rows = score_quality(
        docs_df, model, QualityThresholds(min_probability=0)
    ).collect()
    assert len(scored_rows) == len(rows)
    for row in scored_rows:
        assert tuple(row[name] for name in METRIC_COLUMNS) == reference_metrics(
            row.text
        )
        assert row.kept == (not row.base_failed)
        assert 0 <= row.quality_prob <= 1


@pytest.mark.parametrize(("label", "kept"), [(None, True), (1, True), (0, False)])
def test_handles_single_class_or_unlabelled_training_data(spark, label, kept):
    docs_df = make_documents_df(
        spark, [(0, None), *((doc_id, random_text(doc_id)) for doc_id in range(12))]
    )
    fitted_model = fit_quality_model(
        docs_df.withColumns({"quality": lit(label).cast("int"), "toxic": lit(0)})
    )
    assert score_quality(
        make_documents_df(spark, [(1, random_text("new"))]), fitted_model
    ).select("kept", "toxic").first() == (kept, False)
    assert score_quality(docs_df.limit(0), fitted_model).collect() == []


def test_sample_respects_limits_regardless_of_partitioning(labelled):
    sample = collect_examples(labelled, "quality", max_rows=50, max_bytes=40_000)
    assert 5 < len(set(sample)) == len(sample) <= 50
    assert sum(len(text) for text, _ in sample) <= 40_000
    assert (
        collect_examples(labelled.union(labelled).repartition(5), "quality", 50, 40_000)
        == sample
    )


def test_job_computes_metrics_for_every_document(spark, tiny_dir):
    expected = [
        (row["doc_id"], *reference_metrics(row["text"]))
        for row in read_table_rows(tiny_dir, "documents")
    ]
    assert sorted(
        jobs.quality_rules(spark, tiny_dir).select("doc_id", *METRIC_COLUMNS).collect()
    ) == sorted(expected)
