"""The fraud classifier: gradient-boosted MLlib trees over the 32 account features."""

import json
import math
import re
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import pairwise

from py4j.java_gateway import JavaObject
from pyspark.ml.classification import GBTClassificationModel
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import (
    DecisionTreeRegressionModel,
    RandomForestRegressionModel,
    RandomForestRegressor,
)
from pyspark.ml.wrapper import JavaWrapper
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, expr, from_json, lit, when, zip_with

from ledgerhound.operators.features import FEATURE_NAMES, feature_array
from ledgerhound.plans.lineage import LoopCache, materialize
from ledgerhound.schemas import SEED, require_columns
from ledgerhound.sources import files

DEFAULT_TREE_BUDGET = 1_500

# Each partition shuffles about 1 MB of histograms per tree regardless of its row count, so prefer larger partitions.
# The partition count exceeds the default only once partitions reach the maximum size.
MIN_ACCOUNTS_PER_TASK = 20_000
MAX_ACCOUNTS_PER_TASK = 1_000_000
DEFAULT_NUM_TASKS = 12

# The margin of an MLlib ensemble is half the log-odds.
LOG_ODDS_PER_MARGIN = 2
# The negative gradient of MLlib's logistic loss with respect to the margin.
_NEGATIVE_GRADIENT_SQL = "4 * (is_fraud - 1 / (1 + exp(-2 * margin)))"


@dataclass(frozen=True)
class BoostingParams:
    tree_budget: int = DEFAULT_TREE_BUDGET
    patience: int = 50
    max_depth: int = 7
    learning_rate: float = 0.03
    row_share: float = 0.8
    feature_share: float = 0.8
    fraud_weight: int = 10
    # MLlib does not regularize leaf values, so without this minimum one high-volume account would get its own leaf.
    min_leaf_accounts: int = 10
    seed: int = SEED
    # Thresholds are tuned with >= but applied with >. Enabling this removes the mismatch.
    flag_boundary: bool = False
    # Trees in a round share data passes and gradients. 1 is classic boosting, which takes five times as many passes.
    trees_per_round: int = 5


def _with_feature_vector(features: DataFrame) -> DataFrame:
    require_columns(features, FEATURE_NAMES, "the feature table")
    return features.withColumn("features", array_to_vector(feature_array()))


def as_vectors(examples: DataFrame) -> DataFrame:
    """Assemble labelled feature rows into a ``features`` vector column, keeping ``is_fraud`` and ``tx_count``."""
    return _with_feature_vector(examples).select("features", "is_fraud", "tx_count")


# PySpark evaluates a new model's cached properties during param discovery. For ``trees``, that costs dozens of JVM
# calls per tree while the executors sit idle. A plain property is evaluated only on access.
class _Ensemble(GBTClassificationModel):
    @property
    def trees(self) -> list[DecisionTreeRegressionModel]:
        return super().trees


class _Forest(RandomForestRegressionModel):
    @property
    def trees(self) -> list[DecisionTreeRegressionModel]:
        return super().trees


class _ForestRegressor(RandomForestRegressor):
    def _create_model(self, java_model: JavaObject) -> _Forest:
        return _Forest(java_model)


class FraudModel:
    """A trained gradient-boosted tree ensemble."""

    def __init__(self, ensemble: GBTClassificationModel):
        self.ensemble = ensemble

    @classmethod
    def of(cls, trees: Sequence[JavaObject], weights: Sequence[float]) -> "FraudModel":
        """Build an ensemble from weighted regression trees. MLlib exposes this constructor only on the JVM."""
        gateway = SparkSession.active().sparkContext._gateway
        ml = gateway.jvm.org.apache.spark.ml
        tree_array = JavaWrapper._new_java_array(
            list(trees), ml.regression.DecisionTreeRegressionModel
        )
        weight_array = JavaWrapper._new_java_array(list(weights), gateway.jvm.double)
        return cls(
            _Ensemble(
                ml.classification.GBTClassificationModel(
                    "fraud", tree_array, weight_array
                )
            )
        )

    @property
    def size(self) -> int:
        return self.ensemble.getNumTrees

    def score(self, features: DataFrame, output_col: str = "fraud_prob") -> DataFrame:
        """Add each row's unrounded fraud probability as ``output_col``."""
        predictions = self.ensemble.transform(_with_feature_vector(features))
        # Use a generator (explode) to stop filters on the score from being pushed below the 32 feature expressions,
        # where the optimizer would infer a constraint for every subset of them and run out of memory.
        scored = predictions.withColumn(
            output_col, explode(F.slice(vector_to_array("probability"), 2, 1))
        )
        return scored.drop("features", "rawPrediction", "probability", "prediction")

    def with_leaves(self, features: DataFrame) -> DataFrame:
        """Add ``leaves``, the row's left-to-right leaf index in each tree. Accepts raw or ``as_vectors`` features."""
        vectors = (
            features
            if "features" in features.columns
            else _with_feature_vector(features)
        )
        predictions = self.ensemble.transform(
            vectors, {self.ensemble.leafCol: "leaves"}
        )
        return predictions.select(
            *features.columns,
            vector_to_array("leaves").cast("array<int>").alias("leaves"),
        )

    def leaf_margins(self) -> list[list[float]]:
        """Return each leaf's margin contribution, by tree. MLlib exposes leaves in bulk only via the debug string."""
        trees = re.split(
            r"^\s*Tree \d+ ", self.ensemble.toDebugString, flags=re.MULTILINE
        )[1:]
        weighted_trees = zip(trees, self.ensemble.treeWeights, strict=True)
        return [
            [weight * float(value) for value in re.findall(r"Predict: (\S+)", tree)]
            for tree, weight in weighted_trees
        ]

    def staged_margins(
        self, features: DataFrame, tree_counts: Sequence[int], base_margin: str = "0D"
    ) -> DataFrame:
        """Return one row per input row and tree count (``trees``), with the cumulative ``margin`` at that count.

        ``tree_counts`` must be ascending. Each tree is evaluated only once, regardless of the number of counts.
        ``base_margin`` is a SQL expression for the margin from earlier trees.
        """
        margin_lookup = from_json(
            lit(json.dumps(self.leaf_margins())), "array<array<double>>"
        )
        tree_margins = zip_with(
            "leaves", margin_lookup, lambda leaf, margins: margins[leaf]
        )
        sum_template = "aggregate(slice({}, {}, {}), {}, (total, part) -> total + part)"
        step_exprs = (
            sum_template.format("by_tree", start + 1, end - start, "0D")
            for start, end in pairwise([0, *tree_counts])
        )
        cumulative_sql = f"transform(by_step, (part, step) -> {sum_template.format('by_step', 1, 'step + 1', base_margin)})"
        return (
            self.with_leaves(features)
            .withColumn("by_tree", tree_margins)
            .withColumn("by_step", expr(f"array({', '.join(step_exprs)})"))
            .selectExpr(
                *features.columns, f"posexplode({cumulative_sql}) AS (trees, margin)"
            )
            .withColumn("trees", lit(list(tree_counts))[col("trees")])
        )

    def importances(self) -> list[tuple[str, float]]:
        """Return normalized feature importances in descending order. All are 0 if the ensemble has no splits."""
        has_splits = self.ensemble.totalNumNodes > self.size
        importance_by_index = (
            dict(enumerate(self.ensemble.featureImportances.toArray().tolist()))
            if has_splits
            else {}
        )
        feature_importances = [
            (name, importance_by_index.get(index, 0.0))
            for index, name in enumerate(FEATURE_NAMES)
        ]
        return sorted(feature_importances, key=lambda entry: (-entry[1], entry[0]))

    def save(self, path: str) -> None:
        self.ensemble.write().save(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FraudModel":
        if not files.exists(spark, f"{path}/metadata"):
            raise FileNotFoundError(f"no saved model at {path}")
        return cls(GBTClassificationModel.load(path))


def build_training_set(examples: DataFrame) -> DataFrame:
    """Vectorize labelled feature rows, partitioned and sorted deterministically so row sampling is reproducible."""
    num_accounts = examples.count()
    if num_accounts == 0:
        raise ValueError("there are no labelled accounts to train on")
    min_tasks = math.ceil(num_accounts / MAX_ACCOUNTS_PER_TASK)
    max_tasks = math.ceil(num_accounts / MIN_ACCOUNTS_PER_TASK)
    ordered = examples.repartition(
        max(min_tasks, min(DEFAULT_NUM_TASKS, max_tasks)), "acct_nbr"
    ).sortWithinPartitions("acct_nbr")
    return materialize(as_vectors(ordered))


class Booster:
    """Resumable gradient boosting with logistic loss on the output of ``build_training_set``.

    MLlib's own booster cannot be resumed, which early stopping requires, and makes one pass over the data per level of
    each tree. Here, the trees in a round share data passes and gradients, and each uses its own sample of rows and
    features. With one tree per round the model matches MLlib's, where the first tree is the initial model with weight 1.

    Each account represents all of its transactions, so its sample weight is ``tx_count``, multiplied by
    ``fraud_weight`` for fraudulent accounts.
    """

    def __init__(self, vectors: DataFrame, params: BoostingParams):
        weight = col("tx_count") * when(
            col("is_fraud") == 1, params.fraud_weight
        ).otherwise(1)
        weighted = vectors.withColumn("weight", weight)
        self._rows = weighted.withColumn("margin", lit(0.0))
        self._params = params
        self._cache = LoopCache(weighted)
        self._trees: list[JavaObject] = []
        self._tree_weights: list[float] = []

    def grow_to(self, size: int, skip: int = 0) -> FraudModel:
        """Train until there are at least ``size`` trees, and return the ensemble of trees ``[skip:size]``."""
        if not self._trees:
            self._add_round(1, "2D * is_fraud - 1", tree_weight=1.0)
        # Only the tree budget truncates a round, so the trees do not depend on the intermediate sizes requested.
        while len(self._trees) < size:
            remaining = max(self._params.tree_budget, size) - len(self._trees)
            self._add_round(
                min(self._params.trees_per_round, remaining),
                _NEGATIVE_GRADIENT_SQL,
                self._params.learning_rate,
            )
        return FraudModel.of(self._trees[skip:size], self._tree_weights[skip:size])

    def grow_ahead(self) -> None:
        """Train the next boosting round, unless the tree budget is exhausted."""
        if (size := len(self._trees)) < self._params.tree_budget:
            self.grow_to(size + 1, skip=size)

    def close(self) -> None:
        """Release the cached training data."""
        self._cache.close()

    def _add_round(self, trees: int, label_sql: str, tree_weight: float) -> None:
        params = self._params
        # Cache the input: fit() scans it three times and would otherwise re-evaluate the earlier trees on each scan.
        self._rows = self._cache.advance(self._rows)
        forest = _ForestRegressor(
            weightCol="weight",
            numTrees=trees,
            maxDepth=params.max_depth,
            subsamplingRate=params.row_share,
            bootstrap=False,
            featureSubsetStrategy=str(float(params.feature_share)),
            minInstancesPerNode=params.min_leaf_accounts,
            seed=params.seed + len(self._trees),
        ).fit(self._rows.withColumn("label", expr(label_sql)))
        self._trees += forest._java_obj.trees()
        self._tree_weights += [tree_weight] * trees
        updated_margin = col("margin") + tree_weight * trees * col("prediction")
        self._rows = (
            forest.transform(self._rows)
            .withColumn("margin", updated_margin)
            .drop("prediction")
        )
