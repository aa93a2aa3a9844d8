"""Corpus sampling that matches target token shares by source, language and topic simultaneously.

Iterative proportional fitting, or raking (Deming and Stephan, 1940), assigns a factor to each level of each dimension.
A document's sampling probability is the product of its levels' factors, capped at 1 so that no document is repeated.
"""

import zlib
from collections import Counter
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    expr,
    greatest,
    isnull,
    least,
    lit,
    shiftrightunsigned,
    try_divide,
    when,
    xxhash64,
)

from ledgerhound.llm.columns import other_columns, unique_column_name, with_text_fields
from ledgerhound.plans.lineage import materialize, stage, staging_scope
from ledgerhound.plans.skew import lookup_join
from ledgerhound.schemas import SEED, quoted
from ledgerhound.sources.tables import create_summary_df

# Placeholder levels for nulls and for values not listed in a target.
UNKNOWN, OTHER = "(unknown)", "(other)"
# Maximum number of cells to rake in memory and broadcast. Larger tables are raked with joins, with the same results.
IN_MEMORY_CELLS = 250_000
MAX_SWEEPS = 500
TOLERANCE = 1e-7
MAX_FACTOR = 1e12
TOPICS, MIN_KEYWORD_BYTES = 8, 6

# Either explicit shares by level, or an exponent applied to each level's token count (temperature sampling):
# 1 preserves the original distribution and 0 makes it uniform.
Target = Mapping[str, float] | float


def _tokens_and_topic(text: bytes, n_topics: int) -> tuple[int, str | None]:
    words = text.lower().split()
    counts = Counter([word for word in words if len(word) >= MIN_KEYWORD_BYTES])
    return len(words), (
        f"topic-{zlib.crc32(max(counts, key=counts.get)) % n_topics}"
        if counts
        else None
    )


def with_tokens_and_topic(docs: DataFrame, n_topics: int = TOPICS) -> DataFrame:
    """Add ``n_tokens`` (the word count of ``text``) and a heuristic ``topic``, for corpora that lack these columns.

    The topic is a hash bucket of the text's most frequent long word, or null if there is none. Ties go to the word
    that appears first.
    """

    def annotate_texts(texts: Iterator[bytes]) -> Iterator[tuple]:
        return (_tokens_and_topic(text, n_topics) for text in texts)

    return with_text_fields(docs, annotate_texts, "n_tokens long, topic string")


def _token_count(column: str) -> Column:
    return greatest(col(quoted(column)).cast("long"), lit(0))


def _dimension_value(dimension: str) -> Column:
    return coalesce(col(quoted(dimension)).cast("string"), lit(UNKNOWN))


def _dimension_level(dimension: str, target: Target) -> Column:
    value = _dimension_value(dimension)
    return (
        when(value.isin(*target), value).otherwise(OTHER)
        if isinstance(target, Mapping)
        else value
    )


def _cell_key(targets: Mapping[str, Target]) -> Column:
    return array(
        *(_dimension_level(dimension, target) for dimension, target in targets.items())
    )


def rake(
    tokens: np.ndarray,
    levels: Sequence[np.ndarray],
    target_marginals: Sequence[np.ndarray],
) -> np.ndarray:
    """Compute per-cell sampling probabilities so that expected token counts per level match ``target_marginals``.

    ``levels`` gives each cell's level in each dimension. If the targets conflict, the last dimension takes precedence.
    """
    factors = np.ones(len(tokens))
    for _ in range(MAX_SWEEPS):
        max_change = 0.0
        for level, target in zip(levels, target_marginals, strict=True):
            marginals = np.bincount(level, tokens * np.minimum(factors, 1), len(target))
            ratios = np.divide(
                target, marginals, out=np.ones(len(target)), where=marginals > 0
            )
            factors = np.minimum(factors * ratios[level], MAX_FACTOR)
            max_change = max(max_change, np.abs(ratios - 1).max(initial=0))
        if max_change < TOLERANCE:
            break
    return np.minimum(factors, 1)


@dataclass(frozen=True)
class Mixture:
    """A sampling mixture fitted to ``targets``.

    ``cells`` holds the ``tokens`` and sampling probability (``chance``) of each ``cell``, a combination of levels.
    """

    targets: dict[str, Target]
    cells: DataFrame
    n_cells: int

    def expected_tokens(self, dimension: str) -> dict[str, float]:
        """Return the expected number of sampled tokens per level, for comparison with the targets."""
        level = col("cell")[list(self.targets).index(dimension)]
        return dict(
            self.cells.groupBy(level).agg(expr("sum(tokens * chance)")).collect()
        )


def _allocate_budget(
    budget: float, shares: np.ndarray, available: np.ndarray
) -> np.ndarray:
    """Allocate ``budget`` by ``shares``, capping each level at ``available`` and redistributing the shortfall."""
    order = np.flatnonzero(shares)
    order = order[np.argsort(available[order] / shares[order])]
    remaining = budget - (np.cumsum(available[order]) - available[order])
    rates = remaining / np.cumsum(shares[order][::-1])[::-1]
    return np.minimum(available, rates.max(initial=0) * shares)


def _fit_in_memory(
    totals: DataFrame, targets: Sequence[Target], budget: float
) -> DataFrame:
    rows = sorted(totals.collect())
    counts = np.array([row.tokens for row in rows], float)
    levels = []
    dimensions = []
    for dim_index, target in enumerate(targets):
        level_values, level = np.unique(
            np.array([row.cell[dim_index] for row in rows], object), return_inverse=True
        )
        available = np.bincount(level, counts)
        if isinstance(target, Mapping):
            share = np.array([target.get(value, 0.0) for value in level_values], float)
            share /= share.sum() or 1
            budget = (available[share > 0] / share[share > 0]).min(
                initial=budget if share.any() else 0
            )
        else:
            share = available ** float(target)
        levels.append(level)
        dimensions.append((share, available))
    probs = rake(
        counts,
        levels,
        [_allocate_budget(budget, share, available) for share, available in dimensions],
    )
    fitted_rows = [(*row, prob) for row, prob in zip(rows, probs.tolist(), strict=True)]
    return create_summary_df(
        totals.sparkSession,
        fitted_rows,
        "cell array<string>, tokens long, chance double",
    )


def _level_weights(totals: DataFrame, place: int, target: Target) -> DataFrame:
    """Return the ``available`` tokens and target ``weight`` for each ``level`` of the dimension at index ``place``."""
    levels = totals.groupBy(col("cell")[place].alias("level")).agg(
        F.sum("tokens").alias("available")
    )
    if not isinstance(target, Mapping):
        return levels.withColumn("weight", F.pow("available", float(target)))
    shares = [(level, float(share)) for level, share in target.items()]
    target_weights = create_summary_df(
        totals.sparkSession, shares, "level string, weight double"
    )
    return levels.join(broadcast(target_weights), "level", "left").fillna(0.0, "weight")


def _allocate_budget_distributed(budget: float, levels: DataFrame) -> DataFrame:
    """Distributed ``_allocate_budget``: raise the tokens per unit of weight until no more levels hit their cap."""
    rate, prev_n_capped = 0.0, -1
    while True:
        is_capped = col("available") <= rate * col("weight")
        sums = F.sum(when(is_capped, col("available"))), F.sum(
            when(~is_capped, col("weight"))
        )
        n_capped, capped_tokens, uncapped_weight = levels.select(
            count_if(is_capped), *sums
        ).first()
        if n_capped == prev_n_capped or not uncapped_weight:
            return levels.select(
                "level", least("available", rate * col("weight")).alias("goal")
            )
        rate = max(rate, (budget - (capped_tokens or 0)) / uncapped_weight)
        prev_n_capped = n_capped


def _rake_distributed(
    totals: DataFrame, target_marginals: Sequence[DataFrame]
) -> DataFrame:
    """Distributed ``rake``: fit a DataFrame of cells to each dimension's ``goal`` per ``level``."""
    cells = totals.withColumn("factor", lit(1.0))
    prob = least("factor", lit(1.0))
    ratio = coalesce(try_divide("goal", "reached"), lit(1.0)).alias("ratio")
    factor = least(col("factor") * col("ratio"), lit(MAX_FACTOR)).alias("factor")
    for _ in range(MAX_SWEEPS):
        max_change = 0.0
        with staging_scope(totals.sparkSession):
            for dim_index, level_targets in enumerate(target_marginals):
                cells = cells.withColumn("level", col("cell")[dim_index])
                marginals = cells.groupBy("level").agg(
                    F.sum(col("tokens") * prob).alias("reached")
                )
                ratios = stage(
                    marginals.join(level_targets, "level").select("level", ratio)
                )
                cells = stage(
                    lookup_join(cells, ratios, ["level"], spread="cell").select(
                        "cell", "tokens", factor
                    )
                )
                max_change = max(
                    max_change, ratios.selectExpr("max(abs(ratio - 1))").first()[0]
                )
            cells = materialize(cells)
        if max_change < TOLERANCE:
            break
    return cells.select("cell", "tokens", prob.alias("chance"))


def _fit_distributed(
    totals: DataFrame, targets: Sequence[Target], budget: float
) -> DataFrame:
    dimensions = [
        stage(_level_weights(totals, dim_index, target))
        for dim_index, target in enumerate(targets)
    ]
    for levels, target in zip(dimensions, targets, strict=True):
        if isinstance(target, Mapping):
            max_budget = (
                levels.filter("weight > 0")
                .selectExpr("min(available / weight) * sum(weight)")
                .first()[0]
            )
            budget = min(budget, max_budget or 0.0)
    return _rake_distributed(
        totals, [_allocate_budget_distributed(budget, levels) for levels in dimensions]
    )


def fit_mixture(
    docs: DataFrame,
    targets: Mapping[str, Target],
    token_share: float = 0.5,
    tokens_col: str = "n_tokens",
) -> Mixture:
    """Fit sampling probabilities to per-column ``targets``, for a sample of ``token_share`` of all tokens in ``docs``.

    Shares are normalized to sum to 1 over the levels that have tokens. Nulls map to ``UNKNOWN``. An exponent target
    gives every level its own share, regardless of cardinality. With explicit shares, unlisted levels are grouped into
    ``OTHER``, whose share is 0 unless it is listed. If a level has too few tokens for its explicit share, the whole
    sample shrinks to fit; a level with too few for an exponent-based share is included in full.
    Null or negative token counts are treated as 0, and rows are not deduplicated. Empty input produces no cells.
    """
    if not targets or not 0 < token_share <= 1:
        raise ValueError(
            "a mixture needs a target and a token share above 0 and at most 1"
        )
    for name, target in targets.items():
        if isinstance(target, Mapping) and min(target.values(), default=0) < 0:
            raise ValueError(f"the target for {name} has a negative share")
    with staging_scope(docs.sparkSession):
        cell_tokens = docs.select(
            _cell_key(targets).alias("cell"), _token_count(tokens_col).alias("tokens")
        )
        totals = stage(
            cell_tokens.groupBy("cell")
            .agg(F.sum("tokens").alias("tokens"))
            .filter("tokens > 0")
        )
        n_cells, total_tokens = totals.select(count("*"), F.sum("tokens")).first()
        fit = _fit_in_memory if n_cells <= IN_MEMORY_CELLS else _fit_distributed
        return Mixture(
            dict(targets),
            fit(totals, list(targets.values()), token_share * (total_tokens or 0)),
            n_cells,
        )


def sample_mixture(
    docs: DataFrame, mixture: Mixture, tokens_col: str = "n_tokens", seed: int = SEED
) -> DataFrame:
    """Add each document's sampling probability (``keep_prob``) under a fitted mixture, and a ``sampled`` flag.

    Sampling hashes ``doc_id`` with the seed, so it is deterministic across retries and reruns, and rows with the same
    id get the same random value. Rows with a null id fall back to hashing ``text``. Documents with no tokens, or in a
    cell unseen during fitting, have probability 0. Returns one row per input row, and shuffles the documents only if
    the cell table is too large to broadcast.
    """
    cell_col = unique_column_name(docs, "cell")
    prob_col = unique_column_name(docs, "chance")
    cell_probs = mixture.cells.select(
        col("cell").alias(cell_col), col("chance").alias(prob_col)
    )
    keyed_docs = docs.withColumn(cell_col, _cell_key(mixture.targets))
    if mixture.n_cells <= IN_MEMORY_CELLS:
        joined = keyed_docs.join(broadcast(cell_probs), cell_col, "left")
    else:
        joined = lookup_join(keyed_docs, cell_probs, [cell_col], spread="doc_id")
    keep_prob = coalesce(when(_token_count(tokens_col) > 0, col(prob_col)), lit(0.0))
    fallback_key = (
        [when(isnull("doc_id"), col("text"))] if "text" in docs.columns else []
    )
    random_value = (
        shiftrightunsigned(xxhash64(lit(seed), "doc_id", *fallback_key), 11) / 2.0**53
    )
    return joined.select(
        *other_columns(docs, ["keep_prob", "sampled"]),
        keep_prob.alias("keep_prob"),
        (random_value < keep_prob).alias("sampled"),
    )
