"""Classifier training with early stopping, threshold tuning, and evaluation.

Examples are feature rows with ``is_fraud``, ``tx_count`` and ``split``. Validation and test metrics weight each
example by ``tx_count``, so they are transaction-level metrics.
"""

import logging
import math
from bisect import bisect_left
from collections.abc import Sequence
from contextlib import closing
from dataclasses import dataclass, field
from typing import NamedTuple

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from ledgerhound.functions import metrics
from ledgerhound.functions.numeric import SCORE_PLACES
from ledgerhound.model.classifier import (
    Booster,
    BoostingParams,
    FraudModel,
    as_vectors,
    build_training_set,
)
from ledgerhound.operators import curves
from ledgerhound.operators.distribution import STATISTICS, describe_scores
from ledgerhound.operators.splits import TEST, TRAIN, VALIDATION
from ledgerhound.plans.execution import run_concurrently
from ledgerhound.plans.lineage import materialize, zip_columns
from ledgerhound.schemas import DEFAULT_THRESHOLD
from ledgerhound.sources.tables import create_summary_df

log = logging.getLogger(__name__)

MAX_TREES_BETWEEN_CHECKS = 25
MIN_CHECKS = 3


class ValidationCheck(NamedTuple):
    """Validation AUC of the first ``trees`` trees. The AUC is None if the validation set lacks either class."""

    trees: int
    validation_auc: float | None = None


@dataclass(frozen=True)
class Training:
    model: FraudModel
    params: BoostingParams
    curve: list[ValidationCheck]
    tuned_score: float
    # The materialized ``fraud_prob``, ``is_fraud`` and ``tx_count`` used to tune the threshold.
    validation_scores: DataFrame = field(compare=False, repr=False)

    @property
    def best(self) -> ValidationCheck:
        return select_best_check(self.curve)

    @property
    def threshold(self) -> float:
        """The tuned score or, with ``flag_boundary``, the largest float below both its raw and rounded values."""
        score = self.tuned_score
        return (
            math.nextafter(min(score, round(score, SCORE_PLACES)), -1)
            if self.params.flag_boundary
            else score
        )


def select_best_check(curve: Sequence[ValidationCheck]) -> ValidationCheck:
    """Return the check with the highest AUC, breaking ties by fewest trees."""
    return max(curve, key=lambda check: (check.validation_auc or 0.0, -check.trees))


def find_early_stopping_point(
    curve: Sequence[ValidationCheck], patience: int
) -> int | None:
    """Return the first tree count at least ``patience`` trees past the best check so far, or None."""
    for index, check in enumerate(curve):
        if check.trees - select_best_check(curve[: index + 1]).trees >= patience:
            return check.trees
    return None


def _validate(scores: DataFrame, groups: Sequence[str]) -> list[Row]:
    return curves.area_under_roc_by_group(scores, "tx_count", groups).collect()


def _tune_f1_threshold(scores: DataFrame) -> float:
    summary = curves.curve_summary(
        curves.cumulative_counts(curves.score_counts(scores, "tx_count"))
    ).first()
    return DEFAULT_THRESHOLD if summary.threshold is None else summary.threshold


class _Validator:
    """Incremental validator that caches margins, so each check evaluates only the newly added trees.

    Features are materialized once, separately from each check's margins.
    """

    def __init__(self, validation: DataFrame):
        self._examples = materialize(as_vectors(validation))
        self._rows = self._examples.withColumn("base", lit(0.0))
        self._walked = 0

    def check(self, booster: Booster, sizes: Sequence[int]) -> list[ValidationCheck]:
        """Validate the next ensemble sizes while the booster trains its next round concurrently."""
        new_trees = booster.grow_to(sizes[-1], skip=self._walked)
        checks, _ = run_concurrently(
            self._rows.sparkSession,
            lambda: self._rate(new_trees, sizes),
            booster.grow_ahead,
        )
        return checks

    def _rate(
        self, new_trees: FraudModel, sizes: Sequence[int]
    ) -> list[ValidationCheck]:
        """Compute the AUC for all sizes in one pass. Margins rank like probabilities, so their AUC is the same."""
        counts = [size - self._walked for size in sizes]
        margins = materialize(
            new_trees.staged_margins(self._rows, counts, "base").drop(
                "base", "features"
            )
        )
        aucs = {
            row.trees: row.auc
            for row in _validate(
                margins.withColumnRenamed("margin", "fraud_prob"), ["trees"]
            )
        }
        latest = margins.filter(col("trees") == counts[-1]).selectExpr("margin AS base")
        self._rows = zip_columns(self._examples, latest)
        self._walked = sizes[-1]
        return [
            ValidationCheck(size, aucs.get(count))
            for size, count in zip(sizes, counts, strict=True)
        ]


def build_train_vectors(examples: DataFrame) -> DataFrame:
    """Apply ``build_training_set`` to the train split."""
    return build_training_set(examples.filter(col("split") == TRAIN))


def train(
    examples: DataFrame, params: BoostingParams, vectors: DataFrame | None = None
) -> Training:
    """Train with early stopping on validation AUC, and return the best model with its tuned threshold.

    The ensemble grows to the earliest possible stopping point before the intermediate sizes are validated.
    Runs on the same examples can reuse the output of ``build_train_vectors`` by passing it as ``vectors``.
    """
    booster = Booster(
        build_train_vectors(examples) if vectors is None else vectors, params
    )
    validation = examples.filter(col("split") == VALIDATION)
    step = max(
        1,
        min(
            MAX_TREES_BETWEEN_CHECKS, params.patience, params.tree_budget // MIN_CHECKS
        ),
    )
    all_sizes = [*range(step, params.tree_budget, step), params.tree_budget]

    validator, curve, stop = _Validator(validation), [], None
    with closing(booster):
        while stop is None and len(curve) < len(all_sizes):
            earliest_stop = (
                select_best_check(curve).trees if curve else step
            ) + params.patience
            curve += validator.check(
                booster,
                all_sizes[len(curve) : bisect_left(all_sizes, earliest_stop) + 1],
            )
            stop = find_early_stopping_point(curve, params.patience)

    if stop is None:
        log.info(
            "Used the whole budget of %d trees; a larger one may give a better model",
            params.tree_budget,
        )
    curve = [check for check in curve if check.trees <= (stop or params.tree_budget)]
    model = booster.grow_to(select_best_check(curve).trees)
    scores = materialize(
        model.score(validation).select("fraud_prob", "is_fraud", "tx_count")
    )
    return Training(model, params, curve, _tune_f1_threshold(scores), scores)


def compute_split_metrics(scored: DataFrame, threshold: float) -> DataFrame:
    """Compute the account count, confusion matrix, quality metrics and AUC for all three splits, even empty ones."""
    counts = curves.cumulative_counts(
        curves.score_counts(scored, "tx_count", ["split"]), ["split"]
    )
    fraud = expr("is_fraud * tx_count")
    non_fraud = expr("(1 - is_fraud) * tx_count")
    confusion_aggs = metrics.confusion_aggregates(
        metrics.above("fraud_prob", threshold), fraud, non_fraud
    )
    return (
        create_summary_df(
            scored.sparkSession, zip((TRAIN, VALIDATION, TEST)), "split string"
        )
        .withColumn("threshold", lit(threshold))
        .join(
            scored.groupBy("split").agg(
                F.count("*").alias("account_count"), *confusion_aggs
            ),
            "split",
            "left",
        )
        .fillna(0)
        .withColumns(metrics.quality())
        .join(
            curves.curve_summary(counts, ["split"]).select("split", "auc"),
            "split",
            "left",
        )
    )


def holdout_report(scored: DataFrame, threshold: float) -> dict:
    """Return the confusion matrix, accuracy, precision, recall, F1, AUC and score distribution of scored examples."""
    scored = materialize(scored.select("fraud_prob", "is_fraud", "tx_count"))
    confusion, roc, population_stats = run_concurrently(
        scored.sparkSession,
        lambda: curves.confusion_metrics(scored, threshold, "tx_count").first(),
        lambda: curves.area_under_roc(scored, "tx_count").first(),
        lambda: describe_scores(scored, weight="tx_count").collect(),
    )
    distribution = {
        row.population: {name: row[name] for name in STATISTICS}
        for row in population_stats
    }
    return {**confusion.asDict(), "auc": roc.auc, "score_distribution": distribution}
