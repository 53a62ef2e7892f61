"""Linear SVM classification with cross-validated cost tuning and probability calibration.

The objective is half the squared L2 norm of the weights plus ``cost`` times the total hinge loss.
Features are not rescaled. The ``label`` column is 1 for the positive class and 0 otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, when

from tablecast.functions.numbers import sigmoid
from tablecast.models.newton import HINGE, MAX_STEPS, Design, minimize
from tablecast.models.search import Trial, rank_trials, best_candidate
from tablecast.models.shards import Shards
from tablecast.operators.columns import require_columns
from tablecast.preprocessing.assembly import FeatureAssembler, feature_values
from tablecast.preprocessing.stage import Learner, Stage

_NO_FOLD = -1


@dataclass(eq=False)
class LinearSvmModel(Stage):
    """Fitted linear SVM that adds ``margin`` and ``predicted`` using native column expressions."""

    features: Sequence[str]
    weights: list[float]
    intercept: float
    cost: float
    objective: float

    def margin(self) -> Column:
        """Return the decision function value; a positive value predicts the positive class."""
        terms = zip(feature_values(self.features), self.weights, strict=True)
        return sum((value * weight for value, weight in terms), lit(self.intercept))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset, self.features)
        scored_df = dataset.withColumn("margin", self.margin())
        return scored_df.withColumn("predicted", (col("margin") > 0).cast("int"))


def _fit_models(
    shards: Shards,
    features: Sequence[str],
    configs: Sequence[tuple[float, int]],
    max_steps: int,
) -> list[LinearSvmModel]:
    """Fit one model per (cost, held-out fold) pair on shards of the features, label and fold."""
    costs, held_out_folds = (np.array(values) for values in zip(*configs))

    def build_design(matrix: np.ndarray) -> Design:
        return Design(
            matrix[:, :-2],
            2 * matrix[:, -2] - 1,
            matrix[:, -1] != held_out_folds[:, None],
        )

    penalties = np.eye(len(features)) / costs[:, None, None]
    solutions, objectives = minimize(
        shards, build_design, HINGE, penalties, max_steps=max_steps
    )
    results = zip(solutions.tolist(), costs.tolist(), (costs * objectives).tolist())
    return [
        LinearSvmModel(features, weights, intercept, cost, objective)
        for (*weights, intercept), cost, objective in results
    ]


@dataclass(eq=False)
class LinearSvm(Learner):
    """Estimator that fits a single linear SVM on the full dataset."""

    features: Sequence[str]
    cost: float = 1.0
    max_steps: int = MAX_STEPS

    def _fit(self, dataset: DataFrame) -> LinearSvmModel:
        train_df = dataset.withColumn("fold", lit(0))
        with Shards(train_df, [*self.features, "label", "fold"]) as shards:
            return _fit_models(
                shards, self.features, [(self.cost, _NO_FOLD)], self.max_steps
            )[0]


@dataclass(frozen=True)
class CostSearch:
    """Cost search results: ranked trials, plus the full-data and per-fold models for the best cost."""

    trials: list[Trial]
    model: LinearSvmModel
    fold_models: list[LinearSvmModel]

    def held_out_margin(self) -> Column:
        """Return each row's out-of-fold margin, from the model trained without its ``fold``."""
        fold = col("fold")
        return coalesce(
            *[when(fold == k, m.margin()) for k, m in enumerate(self.fold_models)]
        )


def search_cost(
    df: DataFrame,
    features: Sequence[str],
    costs: Sequence[float],
    folds: int,
    max_steps: int = MAX_STEPS,
) -> CostSearch:
    """Rank ``costs`` by mean cross-validation accuracy over ``fold``, breaking ties by input order.

    The per-fold and full-data models for all costs are trained in the same passes, so the whole
    search scans the data about as often as a single fit does.
    """
    configs = [(cost, fold) for cost in costs for fold in (*range(folds), _NO_FOLD)]
    with Shards(df, [*features, "label", "fold"]) as shards:
        models = dict(zip(configs, _fit_models(shards, features, configs, max_steps)))
        fold_models = {
            cost: [models[cost, fold] for fold in range(folds)] for cost in costs
        }
        accuracies = _held_out_accuracies(shards, [fold_models[cost] for cost in costs])
    trials = rank_trials([{"cost": cost} for cost in costs], accuracies)
    best_cost = best_candidate(trials)["cost"]
    return CostSearch(trials, models[best_cost, _NO_FOLD], fold_models[best_cost])


def _held_out_accuracies(
    shards: Shards, models: list[list[LinearSvmModel]]
) -> list[list[float]]:
    """Return the accuracy of each ``models[c][k]`` on fold k, skipping empty folds."""
    weights = np.array(
        [[model.weights for model in fold_models] for fold_models in models]
    )
    intercepts = np.array(
        [[model.intercept for model in fold_models] for fold_models in models]
    )
    num_folds = len(models[0])

    def count_correct(matrix: np.ndarray, _shard_id: int) -> np.ndarray:
        counts = []
        for fold in range(num_folds):
            fold_rows = matrix[matrix[:, -1] == fold]
            predicted = fold_rows[:, :-2] @ weights[:, fold].T + intercepts[:, fold] > 0
            counts.append(
                [len(fold_rows), *(predicted == fold_rows[:, [-2]]).sum(axis=0)]
            )
        return np.array(counts)

    counts = shards.sum(count_correct).reshape(num_folds, -1)
    counts = counts[counts[:, 0] > 0]
    return (counts[:, 1:] / counts[:, :1]).T.tolist()


@dataclass(eq=False)
class SigmoidCalibrator(Learner):
    """Platt scaling estimator that fits a sigmoid to ``margin`` by minimising log loss (Platt 1999).

    Fit it on held-out margins, because a model is overconfident on its training data.
    """

    def _fit(self, dataset: DataFrame) -> SigmoidCalibration:
        train_df = FeatureAssembler(["margin"]).transform(
            dataset.select("margin", "label")
        )
        model = LogisticRegression(family="binomial").fit(train_df)
        return SigmoidCalibration(float(model.coefficients[0]), model.intercept)


@dataclass(eq=False)
class SigmoidCalibration(Stage):
    """Fitted calibration that adds the positive-class ``probability`` from ``margin``."""

    slope: float
    intercept: float

    def _transform(self, dataset: DataFrame) -> DataFrame:
        probability = sigmoid(self.slope * col("margin") + self.intercept)
        return dataset.withColumn("probability", probability)
