"""Linear SVM survival classifier: cost tuning, weights and probability calibration."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tablecast.models.newton import MAX_STEPS
from tablecast.models.search import log_spaced
from tablecast.models.svm import CostSearch, LinearSvm, SigmoidCalibrator, search_cost
from tablecast.plans.passengers.features import FEATURES
from tablecast.plans.passengers.splits import NUM_FOLDS, PASSENGER_KEY, with_folds
from tablecast.plans.survival.training import (
    build_pipeline_model,
    prepare_features,
    prepare_features_with_split,
    filter_training_rows,
)
from tablecast.session import run_concurrently
from tablecast.sources.inputs import InputTables
from tablecast.sources.literals import literal_table
from tablecast.sources.workspace import Workspace

MODEL_NAME = "svm_model"
COST_GRID = tuple(log_spaced(-2, 2, 10))


def _cost_report(spark: SparkSession, search: CostSearch) -> DataFrame:
    return literal_table(
        spark,
        [
            (
                candidate_no,
                trial.candidate["cost"],
                trial.mean_score,
                trial.std_score,
                trial.rank,
            )
            for candidate_no, trial in enumerate(search.trials)
        ],
        "candidate_no int, cost double, mean_accuracy double, std_accuracy double, score_rank int",
    )


def survival_linear_svm(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    costs: Sequence[float] = COST_GRID,
    max_steps: int = MAX_STEPS,
) -> DataFrame:
    """Predict survival from raw passenger data with a tuned and calibrated linear SVM.

    Cost tuning and probability calibration use cross-validation on the training rows. Saves
    ``svm_model`` with its preprocessing and calibration stages, and writes the table
    ``cost_scores``.
    """
    workspace = Workspace(spark, output_dir)
    preprocessing, features_df = prepare_features_with_split(
        InputTables(spark, input_dir)["passengers"]
    )
    cv_df = with_folds(filter_training_rows(features_df))
    search = search_cost(cv_df, FEATURES, costs, NUM_FOLDS, max_steps)
    calibrator, _ = run_concurrently(
        spark,
        lambda: SigmoidCalibrator().fit(
            cv_df.withColumn("margin", search.held_out_margin())
        ),
        lambda: workspace.write("cost_scores", _cost_report(spark, search)),
    )
    workspace.save_model(
        MODEL_NAME, build_pipeline_model(preprocessing, search.model, calibrator)
    )
    scored_df = calibrator.transform(search.model.transform(features_df))
    best_cost = lit(search.model.cost).alias("cost")
    return scored_df.select(
        *PASSENGER_KEY,
        "split",
        "survived",
        best_cost,
        "margin",
        "probability",
        "predicted",
    )


def svm_cost_search(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    costs: Sequence[float] = COST_GRID,
    max_steps: int = MAX_STEPS,
) -> DataFrame:
    """Rank the candidate costs by five-fold cross-validation accuracy on all passengers.

    Saves the best model, fitted on all rows, as ``svm_model``.
    """
    preprocessing, features_df = prepare_features(
        InputTables(spark, input_dir)["passengers"]
    )
    search = search_cost(with_folds(features_df), FEATURES, costs, NUM_FOLDS, max_steps)
    Workspace(spark, output_dir).save_model(
        MODEL_NAME, build_pipeline_model(preprocessing, search.model)
    )
    return _cost_report(spark, search)


def svm_linear_weights(
    spark: SparkSession,
    input_dir: str,
    *,
    cost: float = 1.0,
    max_steps: int = MAX_STEPS,
) -> DataFrame:
    """Fit the SVM on all passengers and return its weights, intercept and final objective value."""
    _, features_df = prepare_features(InputTables(spark, input_dir)["passengers"])
    model = LinearSvm(FEATURES, cost, max_steps).fit(features_df)
    terms = [*zip(FEATURES, model.weights), ("intercept", model.intercept)]
    row_count = features_df.count()
    return literal_table(
        spark,
        [
            (term, position, weight, model.objective, row_count)
            for position, (term, weight) in enumerate(terms)
        ],
        "term string, term_position int, weight double, objective double, row_count bigint",
    )


def svm_probability_calibration(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    cost: float = 1.0,
    max_steps: int = MAX_STEPS,
) -> DataFrame:
    """Convert margins to probabilities with a single sigmoid fitted on out-of-fold margins.

    Each passenger's margin comes from the model trained without their fold. Saves the
    stage ``calibration``.
    """
    _, features_df = prepare_features(InputTables(spark, input_dir)["passengers"])
    cv_df = with_folds(features_df)
    search = search_cost(cv_df, FEATURES, [cost], NUM_FOLDS, max_steps)
    margins = cv_df.withColumn("margin", search.held_out_margin())
    calibrator = SigmoidCalibrator().fit(margins)
    Workspace(spark, output_dir).save_model("calibration", calibrator)
    return calibrator.transform(margins).select(
        *PASSENGER_KEY,
        "survived",
        "fold",
        "margin",
        "probability",
        lit(calibrator.slope).alias("slope"),
        lit(calibrator.intercept).alias("intercept"),
    )
