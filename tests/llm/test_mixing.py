import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, expr, xxhash64

from ledgerhound.llm import jobs, mixing
from ledgerhound.llm.mixing import OTHER, UNKNOWN, fit_mixture, rake, sample_mixture
from tests.llm.support import make_documents_df, with_clashing_columns


@pytest.fixture
def corpus(spark):
    """Return a skewed corpus where one source has half the documents and language is correlated with source."""
    return spark.range(60_000).selectExpr(
        "id AS doc_id",
        "if(id % 2 = 0, 'web', if(id % 3 = 0, 'books', 'code')) AS source",
        "if(id % 4 = 0 OR id % 5 = 0, 'de', 'en') AS lang",
        "nullif(id % 7 div 3, 2) AS topic",
        "10 + id % 11 AS n_tokens",
    )


def sampled_shares(sample_df, dimension):
    totals = dict(
        sample_df.filter("sampled").groupBy(dimension).sum("n_tokens").collect()
    )
    return {level: tokens / sum(totals.values()) for level, tokens in totals.items()}


def test_raking_matches_marginals_and_preserves_odds_ratio():
    tokens = np.array([400.0, 100, 200, 300])
    levels = [np.array([0, 0, 1, 1]), np.array([0, 1, 0, 1])]
    a, b, c, d = tokens * rake(
        tokens, levels, [np.array([30.0, 70]), np.array([50.0, 50])]
    )
    assert (a + b, a + c, a + b + c + d, a * d / (b * c)) == pytest.approx(
        (30, 50, 100, 6), rel=1e-5
    )


def test_sample_matches_targets_on_three_dimensions(corpus):
    targets = {
        "source": {"web": 2, "books": 1, "code": 1},
        "lang": 0.0,
        "topic": {"0": 3, "1": 5, UNKNOWN: 2},
    }
    sample_df = sample_mixture(corpus, fit_mixture(corpus, targets, token_share=0.4))
    assert sampled_shares(sample_df, "source") == pytest.approx(
        {"web": 0.5, "books": 0.25, "code": 0.25}, abs=0.01
    )
    assert sampled_shares(sample_df, "lang") == pytest.approx(
        {"de": 0.5, "en": 0.5}, abs=0.01
    )
    assert sampled_shares(sample_df, "topic") == pytest.approx(
        {0: 0.3, 1: 0.5, None: 0.2}, abs=0.01
    )
    token_share, max_prob = sample_df.selectExpr(
        "sum(keep_prob * n_tokens) / sum(n_tokens)", "max(keep_prob)"
    ).first()
    assert (token_share, max_prob) == pytest.approx((0.4, 1))


def test_explicit_shares_shrink_sample_and_exclude_unlisted_levels(corpus):
    book_tokens = corpus.filter("source = 'books'").select(F.sum("n_tokens")).first()[0]
    mixture = fit_mixture(corpus, {"source": {"books": 0.8, "web": 0.2, "absent": 0.5}})
    assert mixture.expected_tokens("source") == pytest.approx(
        {"books": book_tokens, "web": book_tokens / 4, OTHER: 0}
    )


def test_temperature_sampling_fully_includes_small_levels(spark):
    docs_df = spark.createDataFrame(
        [("a", 900), ("b", 700), ("c", 10), ("d", 10)], "source string, n_tokens long"
    )
    expected_tokens = fit_mixture(docs_df, {"source": 0.0}).expected_tokens("source")
    assert expected_tokens == pytest.approx({"a": 395, "b": 395, "c": 10, "d": 10})


def test_assigns_per_source_shares_at_high_cardinality(spark):
    docs_df = spark.range(1, 1_001).selectExpr(
        "id AS doc_id", "string(id) AS source", "1000000 div id AS n_tokens"
    )
    sample_df = sample_mixture(docs_df, fit_mixture(docs_df, {"source": 0.5})).orderBy(
        "doc_id"
    )
    tokens, keep_probs = np.array(sample_df.select("n_tokens", "keep_prob").collect()).T
    assert keep_probs == pytest.approx(
        np.minimum(keep_probs[0] * np.sqrt(tokens[0] / tokens), 1)
    )
    assert tokens @ keep_probs == pytest.approx(tokens.sum() / 2)


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("lang", [0.5, {"0": 3, UNKNOWN: 2, "absent": 1}])
def test_distributed_raking_matches_in_memory_after_same_iterations(
    spark, monkeypatch, lang
):
    monkeypatch.setattr(mixing, "MAX_SWEEPS", 2)
    docs_df = spark.range(700).selectExpr(
        "id AS doc_id",
        "id % 100 AS source",
        "nullif(id % 3, 2) AS lang",
        "9000 div (1 + id % 100) AS n_tokens",
    )

    def compute_keep_probs():
        sample_df = sample_mixture(
            docs_df,
            fit_mixture(docs_df, {"lang": lang, "source": 0.5}, token_share=0.7),
        )
        return dict(sample_df.select("doc_id", "keep_prob").collect())

    in_memory_probs = compute_keep_probs()
    monkeypatch.setattr(mixing, "IN_MEMORY_CELLS", 10)
    assert compute_keep_probs() == pytest.approx(in_memory_probs, rel=1e-9)


def test_sample_depends_on_seed_but_not_partitioning(corpus):
    mixture = fit_mixture(corpus, {"source": 0.5})

    def hash_sample(docs_df, seed):
        return (
            sample_mixture(docs_df, mixture, seed=seed)
            .filter("sampled")
            .select(bit_xor(xxhash64("doc_id")))
            .first()
        )

    assert (
        hash_sample(corpus, 1)
        == hash_sample(corpus.repartition(5), 1)
        != hash_sample(corpus, 2)
    )


def test_handles_edge_case_rows_and_empty_input(spark, odd_rows):
    docs_df = make_documents_df(spark, odd_rows).selectExpr(
        "*", "string(doc_id % 2) AS source", "string(NULL) AS lang"
    )
    docs_df = with_clashing_columns(
        docs_df, "cell", "chance", "tokens", "topic", "sampled"
    )
    rows = jobs.apply_default_mixture(docs_df).collect()
    assert len(rows) == len(odd_rows)
    assert all(
        (0 < row.keep_prob <= 1) == (row.n_tokens > 0) and row.cell == "theirs"
        for row in rows
    )
    assert jobs.apply_default_mixture(docs_df.limit(0)).collect() == []


def test_job_upweights_low_resource_languages(spark, sample_dir):
    agg_exprs = F.sum("n_tokens"), expr("sum(n_tokens * keep_prob)")
    totals_df = (
        jobs.source_mixture(spark, sample_dir)
        .groupBy("lang")
        .agg(*agg_exprs)
        .drop("lang")
    )
    tokens, expected_tokens = np.array(totals_df.collect()).T
    assert expected_tokens == pytest.approx(
        tokens.sum() / 2 * np.sqrt(tokens) / np.sqrt(tokens).sum(), rel=1e-4
    )
