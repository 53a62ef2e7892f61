"""Training and tuning of the gradient-boosted forecaster, which predicts log visitor counts.

Every job first cross-validates the number of trees, unless ``rounds`` is given. Jobs with the same
output directory and settings reuse each other's results.
"""

from __future__ import annotations

import math
import statistics
from collections.abc import Mapping, Sequence
from contextlib import closing
from dataclasses import dataclass
from functools import cached_property

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from tablecast.functions.numbers import count_from_log
from tablecast.models import boosting, search, trees
from tablecast.models.boosting import (
    BoostedTrees,
    BoostingData,
    BoostingSettings,
    RoundErrors,
)
from tablecast.models.settings import override_settings, require_whole
from tablecast.operators import metrics
from tablecast.operators.sampling import shuffled_folds
from tablecast.plans.forecast.features import ExtraFeatures, FeatureTables
from tablecast.plans.reservations.totals import Reservations
from tablecast.plans.visits.history import (
    HORIZON_DAYS,
    STORE_DAY_KEY,
    backtest_cutoff,
    filter_labelled_visits,
    with_time_folds,
)
from tablecast.plans.visits.splits import NUM_FOLDS, SEED
from tablecast.sources.inputs import InputTables
from tablecast.sources.literals import literal_table
from tablecast.sources.workspace import Workspace

MODEL = "boosted_model"
TRAINING_SCORE = "training_score"
SEARCH_GRID = {"max_depth": (3, 5, 7, 9), "min_child_weight": (1, 3, 5)}
SAMPLING_GRID = {
    "row_share": (0.7, 1.0),
    "feature_share": (0.5, 1.0),
    "min_split_gain": (0.0, 2.5),
}
RANDOM_SEARCH_SPACE = {"max_depth": range(3, 10)}
# With fewer trees, feature importances and the effect of random sampling are unreliable.
MIN_TUNING_ROUNDS = 10


def predict_visitors(
    model: Transformer, df: DataFrame, output_col: str = "visitors"
) -> DataFrame:
    """Add the model's prediction as ``output_col``, converted back from the log scale."""
    predictions = model.transform(df).withColumn(
        output_col, count_from_log(col("prediction"))
    )
    return predictions.drop("prediction")


def split_importance(spark: SparkSession, model: BoostedTrees) -> DataFrame:
    """Return the features used by the model, ranked by split count."""
    model_size = len(model.trees), trees.leaf_count(model.trees)
    return literal_table(
        spark,
        [
            (*feature_splits, rank, *model_size)
            for rank, feature_splits in enumerate(model.split_counts(), start=1)
        ],
        "feature string, split_count bigint, importance_rank int, rounds int, leaf_count bigint",
    )


@dataclass(frozen=True)
class BoostingTrainingConfig:
    """Training configuration, validated on construction so that invalid settings fail fast.

    If ``rounds`` is omitted, the number of trees is cross-validated. ``candidates`` are optional
    hyperparameter overrides; the best one is applied to ``settings``.
    """

    settings: BoostingSettings = BoostingSettings()
    rounds: int | None = None
    candidates: Sequence[search.Candidate] = ()

    def __post_init__(self) -> None:
        if self.rounds is not None:
            require_whole(1, boosting.MAX_ROUNDS, rounds=self.rounds)
        for candidate in self.candidates:
            override_settings(self.settings, candidate)


@dataclass
class BoostingTrainer:
    """Training steps shared by the boosting jobs.

    Each step checkpoints its result in the workspace, so a job rerun with the same directories and
    settings resumes after its last completed tree or candidate.
    """

    workspace: Workspace
    tables: FeatureTables
    visits: DataFrame
    plan: BoostingTrainingConfig

    @classmethod
    def from_inputs(
        cls,
        inputs: InputTables,
        output_dir: str | None,
        config: BoostingTrainingConfig,
        extras: ExtraFeatures = ExtraFeatures(),
    ) -> BoostingTrainer:
        """Create a trainer from the full input tables."""
        dependencies = (inputs.signature(extras.inputs()), config, extras)
        workspace = Workspace(inputs.spark, output_dir, dependencies)
        tables = FeatureTables.from_inputs(workspace, inputs, extras)
        return cls(workspace, tables, inputs["air_visit_data"], config)

    @cached_property
    def history(self) -> DataFrame:
        """The labelled visit rows with their features."""
        return self.tables.history(filter_labelled_visits(self.visits))

    def _data(self, history: DataFrame, folds: int) -> BoostingData:
        rows_per_shard = self.plan.settings.rows_per_shard
        return BoostingData(
            history, self.tables.features, "label", folds, rows_per_shard
        )

    @cached_property
    def error_curve(self) -> list[RoundErrors]:
        """Training and validation error per boosting round, over random folds."""

        def cross_validate() -> list[RoundErrors]:
            folds_df = shuffled_folds(
                filter_labelled_visits(self.visits), NUM_FOLDS, SEED
            )
            with closing(self._data(self.tables.history(folds_df), NUM_FOLDS)) as data:
                return boosting.cross_validate_rounds(
                    data, self.plan.settings, self.workspace
                )

        curve = self.workspace.compute_once("error_curve", cross_validate)
        return [RoundErrors(*point) for point in curve]

    @property
    def rounds(self) -> int:
        """The configured number of trees or, if unset, the best one found by cross-validation."""
        return self.plan.rounds or boosting.best_round(self.error_curve)

    @cached_property
    def _fold_results(self) -> list[list[tuple[float, int]]]:
        rounds, settings = self.rounds, self.plan.settings
        folds_df = with_time_folds(filter_labelled_visits(self.visits), NUM_FOLDS)
        with closing(
            self._data(self.tables.history(folds_df), NUM_FOLDS)
        ) as data, data:
            return search.evaluate_candidates(
                self.workspace,
                self.plan.candidates,
                lambda candidate: data.fold_results(
                    override_settings(settings, candidate), rounds
                ),
            )

    @property
    def trials(self) -> list[search.Trial]:
        """The candidates, ranked by negative MSE on the same contiguous time-based folds."""
        scores = [[-error for error, _ in folds] for folds in self._fold_results]
        return search.rank_trials(self.plan.candidates, scores)

    def fit(self, with_score: bool = False) -> BoostedTrees:
        """Fit a model with the selected settings on all labelled rows and save it.

        ``with_score`` evaluates the model while the pooled training data is still available, so
        :meth:`report_training_score` does not have to recompute the history features.
        """

        def refit() -> PipelineModel:
            overrides = (
                search.best_candidate(self.trials) if self.plan.candidates else {}
            )
            settings = override_settings(self.plan.settings, overrides)
            rounds = self.rounds
            with closing(self._data(self.history, folds=1)) as data:
                model = data.fit(settings, rounds, self.workspace)
                if with_score and (score := data.score(model)):
                    self._store_score(*score)
            return PipelineModel([model])

        return self.workspace.fit_once(MODEL, refit).stages[0]

    def _store_score(self, row_count: int, mse: float, r_squared: float) -> None:
        row = row_count, mse, math.sqrt(mse), r_squared
        schema = "row_count bigint, mse double, rmse double, r_squared double"
        self.workspace.write(
            TRAINING_SCORE, literal_table(self.workspace.spark, [row], schema)
        )

    def report_training_score(self, model: BoostedTrees) -> DataFrame:
        """Write and return the model's MSE, RMSE and R-squared on the training data."""
        metric_exprs = metrics.regression_metrics(col("label"), col("prediction"))
        return self.workspace.write_once(
            TRAINING_SCORE, lambda: model.transform(self.history).agg(*metric_exprs)
        )

    def report_search(self) -> DataFrame:
        """Write and return each candidate's index, settings, leaves per tree, scores and rank."""
        param_types = {
            name: type(getattr(BoostingSettings, name))
            for name in self.plan.candidates[0]
        }
        rows = []
        for index, (candidate, *scores_and_rank) in enumerate(self.trials):
            param_values = [
                param_type(candidate[name]) for name, param_type in param_types.items()
            ]
            mean_leaf_count = statistics.fmean(
                count for _, count in self._fold_results[index]
            )
            rows.append(
                (
                    index,
                    *param_values,
                    self.rounds,
                    mean_leaf_count / self.rounds,
                    *scores_and_rank,
                )
            )
        param_fields = [
            f"{name} {'int' if param_type is int else 'double'}"
            for name, param_type in param_types.items()
        ]
        schema = (
            f"candidate_no int, {', '.join(param_fields)}, rounds int, mean_leaves double,"
            " mean_score double, std_score double, score_rank int"
        )
        report = literal_table(self.workspace.spark, rows, schema)
        return self.workspace.write("search_report", report)


def _validate_tuning_rounds(rounds: int | None) -> None:
    if rounds is not None:
        require_whole(MIN_TUNING_ROUNDS, boosting.MAX_ROUNDS, rounds=rounds)


def boosted_trees_fit(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: BoostingSettings = BoostingSettings(),
    rounds: int | None = None,
) -> DataFrame:
    """Fit boosted trees to the log visitor counts and score the training rows.

    ``predicted`` is on the log scale. Saves ``boosted_model`` and the table ``training_score``.
    """
    config = BoostingTrainingConfig(settings, rounds)
    trainer = BoostingTrainer.from_inputs(
        InputTables(spark, input_dir), output_dir, config
    )
    model = trainer.fit()
    r_squared = trainer.report_training_score(model).first()["r_squared"]
    return model.transform(trainer.history).select(
        *STORE_DAY_KEY,
        "visitors",
        "label",
        col("prediction").alias("predicted"),
        lit(len(model.trees)).alias("rounds"),
        lit(r_squared).cast("double").alias("r_squared"),
    )


def boosting_split_importance(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: BoostingSettings = BoostingSettings(),
    rounds: int | None = None,
) -> DataFrame:
    """Rank features by split count in the boosted trees, omitting unused features.

    Given the output directory of :func:`boosted_trees_fit`, reuses that job's saved model.
    """
    _validate_tuning_rounds(rounds)
    config = BoostingTrainingConfig(settings, rounds)
    trainer = BoostingTrainer.from_inputs(
        InputTables(spark, input_dir), output_dir, config
    )
    return split_importance(spark, trainer.fit())


def boosting_rounds_cv(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: BoostingSettings = BoostingSettings(),
) -> DataFrame:
    """Select the number of trees by five-fold cross-validation and return the error curve.

    Stops early ten rounds after the lowest validation error (flagged by ``is_best``), or at
    ``settings.max_rounds``. Refits with the best number of trees and saves ``boosted_model``.
    """
    config = BoostingTrainingConfig(settings)
    trainer = BoostingTrainer.from_inputs(
        InputTables(spark, input_dir), output_dir, config
    )
    trainer.fit()
    return literal_table(
        spark,
        [(*point, point.round_no == trainer.rounds) for point in trainer.error_curve],
        "round_no int, train_rmse double, test_rmse double, test_rmse_std double, is_best boolean",
    )


def boosting_grid_search(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: BoostingSettings = BoostingSettings(),
    rounds: int | None = None,
    grid: Mapping[str, Sequence] = SEARCH_GRID,
) -> DataFrame:
    """Rank every combination of tree depth and minimum leaf size by cross-validation.

    Writes ``search_report`` and saves the refitted best model as ``boosted_model`` with its
    ``training_score``.
    """
    config = BoostingTrainingConfig(settings, rounds, search.grid_candidates(**grid))
    trainer = BoostingTrainer.from_inputs(
        InputTables(spark, input_dir), output_dir, config
    )
    trainer.report_training_score(trainer.fit())
    return trainer.report_search().drop("candidate_no", "mean_leaves")


def boosting_custom_search(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: BoostingSettings = BoostingSettings(max_depth=6, learning_rate=0.1),
    rounds: int | None = None,
    grid: Mapping[str, Sequence] = SAMPLING_GRID,
) -> DataFrame:
    """Grid-search any hyperparameters, by default row and feature sampling and minimum split gain.

    ``mean_leaves`` shows each candidate's effect on tree size. Writes ``search_report`` and saves
    the refitted best model with its settings as ``boosted_model``.
    """
    _validate_tuning_rounds(rounds)
    config = BoostingTrainingConfig(settings, rounds, search.grid_candidates(**grid))
    trainer = BoostingTrainer.from_inputs(
        InputTables(spark, input_dir), output_dir, config
    )
    trainer.fit()
    return trainer.report_search().drop("candidate_no")


def boosting_random_search(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: BoostingSettings = BoostingSettings(),
    rounds: int | None = None,
    space: Mapping[str, Sequence] = RANDOM_SEARCH_SPACE,
    draws: int = 5,
    draw_seed: int = 565,
) -> DataFrame:
    """Rank randomly sampled tree depths by cross-validation, fitting duplicates only once.

    Writes ``search_report`` and saves the refitted best model as ``boosted_model``.
    """
    config = BoostingTrainingConfig(
        settings, rounds, search.random_candidates(draws, draw_seed, **space)
    )
    trainer = BoostingTrainer.from_inputs(
        InputTables(spark, input_dir), output_dir, config
    )
    trainer.fit()
    return (
        trainer.report_search()
        .withColumnRenamed("candidate_no", "draw_no")
        .drop("mean_leaves")
    )


def boosted_forecast_backtest(
    spark: SparkSession,
    input_dir: str,
    *,
    settings: BoostingSettings = BoostingSettings(),
    rounds: int | None = None,
    horizon_days: int = HORIZON_DAYS,
) -> DataFrame:
    """Backtest the model on the last ``horizon_days``, returning actual and predicted counts.

    The features, model and number of trees use only visits and reservations known at the cutoff.
    Visits after the cutoff serve as the forecast requests.
    """
    config = BoostingTrainingConfig(settings, rounds)
    inputs = InputTables(spark, input_dir)
    workspace = Workspace(spark)
    visits = inputs["air_visit_data"]
    cutoff = backtest_cutoff(visits, horizon_days)
    is_train = col("visit_date") <= cutoff
    train_df = visits.where(is_train)
    test_df = visits.where(~is_train)
    reservations = Reservations.read(inputs).booked_by(cutoff)
    tables = FeatureTables.build(
        workspace, test_df, train_df, inputs["air_store_info"], reservations
    )
    model = BoostingTrainer(workspace, tables, train_df, config).fit()
    forecast = predict_visitors(
        model, tables.with_features(filter_labelled_visits(test_df)), "predicted"
    )
    return forecast.select(*STORE_DAY_KEY, "visitors", "predicted")
