"""Random forest survival classifier: out-of-bag tuning, reports, and scoring of new passengers."""

from __future__ import annotations

from dataclasses import replace
from typing import NamedTuple

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, try_divide

from tablecast.models.forest import ForestData, ForestSettings, impurity_importance
from tablecast.operators.curves import ScoreCurves
from tablecast.plans.passengers.features import (
    FEATURES,
    PREPROCESSING_MODEL_NAME,
    fit_preprocessing,
    is_survivor,
)
from tablecast.plans.passengers.splits import PASSENGER_KEY, TEST_SPLIT, with_split
from tablecast.plans.survival.training import (
    accuracy_by,
    build_pipeline_model,
    labelled_features,
    prepare_features,
    prepare_features_with_split,
    filter_training_rows,
)
from tablecast.session import map_concurrently
from tablecast.sources.inputs import InputTables
from tablecast.sources.literals import literal_table
from tablecast.sources.scratch import materialize
from tablecast.sources.workspace import Workspace

MODEL_NAME = "forest_model"
DEFAULT_FOREST_SETTINGS = ForestSettings()


class SweepResult(NamedTuple):
    """Out-of-bag metrics for one ``features_per_split`` value."""

    features_per_split: int
    train_rows: int
    scored_rows: int
    wrong_rows: int
    oob_error: float | None


def build_forest_data(features_df: DataFrame, settings: ForestSettings) -> ForestData:
    """Build the random forest training data from labelled features."""
    return ForestData(
        features_df,
        FEATURES,
        "label",
        PASSENGER_KEY,
        ["survived"],
        settings.rows_per_shard,
    )


def _out_of_bag_errors(scores: DataFrame) -> tuple[int, int, float | None]:
    scored_count = count("predicted")
    error_count = count_if(col("predicted") != col("label"))
    return scores.agg(
        scored_count, error_count, try_divide(error_count, scored_count)
    ).first()


def _sweep_features_per_split(
    workspace: Workspace, data: ForestData, settings: ForestSettings
) -> list[SweepResult]:
    """Evaluate every ``features_per_split`` value, checkpointing each trial as it completes."""

    def run_trial(features_per_split: int) -> SweepResult:
        trial_settings = replace(settings, features_per_split=features_per_split)
        oob_metrics = workspace.compute_once(
            f"trials/features_per_split_{features_per_split}",
            lambda: _out_of_bag_errors(data.out_of_bag_scores(trial_settings)),
        )
        return SweepResult(features_per_split, data.row_count, *oob_metrics)

    # Each trial trains several trees in parallel; a second concurrent trial uses the idle capacity.
    with data:
        return map_concurrently(
            data.spark, run_trial, range(1, len(FEATURES) + 1), at_once=2
        )


def _best_features_per_split(sweep_results: list[SweepResult]) -> int:
    """Return the ``features_per_split`` with the lowest error, preferring the smallest on a tie.

    Error counts are comparable because all forests use the same bootstrap samples.
    """
    return min(sweep_results, key=lambda result: result.wrong_rows).features_per_split


def _sweep_report(spark: SparkSession, sweep_results: list[SweepResult]) -> DataFrame:
    return literal_table(
        spark,
        [
            (
                *result,
                result.features_per_split == _best_features_per_split(sweep_results),
            )
            for result in sweep_results
        ],
        "features_per_split int, train_rows bigint, scored_rows bigint, wrong_rows bigint,"
        " oob_error double, is_best boolean",
    )


def _importance_report(spark: SparkSession, model: PipelineModel) -> DataFrame:
    importance = impurity_importance(model)
    ranking = sorted(FEATURES, key=lambda name: -importance[name])
    return literal_table(
        spark,
        [
            (name, position, importance[name], ranking.index(name) + 1)
            for position, name in enumerate(FEATURES)
        ],
        "feature string, feature_position int, importance double, importance_rank int",
    )


def _test_curves(scored_df: DataFrame) -> ScoreCurves:
    return ScoreCurves(
        scored_df.where(col("split") == TEST_SPLIT), col("probability_1"), is_survivor()
    )


def survival_forest_classifier(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
    tuning_trees: int | None = None,
) -> DataFrame:
    """Predict survival from raw passenger data with a random forest tuned by out-of-bag error.

    Test rows are not used to tune or fit the forest. Saves ``forest_model`` with its preprocessing,
    and writes the tables ``scores``, ``oob_errors``, ``precision_recall``, ``roc``, ``importance``
    and ``accuracy``. A rerun with the same directories skips completed fits. Tuning uses the same
    number of trees as the final model unless ``tuning_trees`` is set.
    """
    inputs = InputTables(spark, input_dir)
    dependencies = (inputs.signature(["passengers"]), settings, tuning_trees)
    workspace = Workspace(spark, output_dir, dependencies)
    passengers = inputs["passengers"]

    preprocessing = workspace.fit_once(
        PREPROCESSING_MODEL_NAME, lambda: fit_preprocessing(passengers)
    )
    features_df = workspace.write_once(
        "labelled_features",
        lambda: labelled_features(preprocessing, with_split(passengers)),
    )
    data = build_forest_data(filter_training_rows(features_df), settings)
    sweep_results = _sweep_features_per_split(
        workspace, data, replace(settings, trees=tuning_trees or settings.trees)
    )
    best_settings = replace(
        settings, features_per_split=_best_features_per_split(sweep_results)
    )
    model = workspace.fit_once(
        MODEL_NAME,
        lambda: build_pipeline_model(
            preprocessing, *data.fit_classifier(best_settings).stages
        ),
    )

    forest = PipelineModel(model.stages[len(preprocessing.stages) :])
    scored_df = workspace.write_once(
        "scores", lambda: forest.transform(features_df).drop(*FEATURES)
    )
    curves = _test_curves(scored_df)
    report_builders = {
        "oob_errors": lambda: _sweep_report(spark, sweep_results),
        "precision_recall": curves.precision_recall,
        "roc": curves.roc,
        "importance": lambda: _importance_report(spark, forest),
        "accuracy": lambda: accuracy_by(scored_df, "split"),
    }
    map_concurrently(
        spark,
        lambda name: workspace.write_once(name, report_builders[name]),
        report_builders,
    )
    return scored_df.select(
        *PASSENGER_KEY,
        "split",
        "survived",
        lit(best_settings.features_per_split).alias("features_per_split"),
        col("probability_1").alias("probability"),
        "predicted",
    )


def forest_oob_predictions(
    spark: SparkSession,
    input_dir: str,
    *,
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
) -> DataFrame:
    """Score each passenger out-of-bag, using only the trees not trained on that row.

    ``oob_error`` estimates the generalisation error without reserving a hold-out set.
    """
    _, features_df = prepare_features(InputTables(spark, input_dir)["passengers"])
    with build_forest_data(features_df, settings) as data:
        scores = materialize(data.out_of_bag_scores(settings))
    *_, oob_error = _out_of_bag_errors(scores)
    return scores.select(
        *PASSENGER_KEY,
        "survived",
        lit(settings.trees).alias("tree_count"),
        "oob_trees",
        "oob_probability",
        "predicted",
        lit(oob_error).cast("double").alias("oob_error"),
    )


def forest_feature_sweep(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
) -> DataFrame:
    """Find the best number of candidate features per split by out-of-bag error on training rows."""
    inputs = InputTables(spark, input_dir)
    workspace = Workspace(
        spark, output_dir, (inputs.signature(["passengers"]), settings)
    )
    _, features_df = prepare_features_with_split(inputs["passengers"])
    data = build_forest_data(filter_training_rows(features_df), settings)
    return _sweep_report(spark, _sweep_features_per_split(workspace, data, settings))


def forest_impurity_importance(
    spark: SparkSession,
    input_dir: str,
    *,
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
) -> DataFrame:
    """Rank the features by Gini importance, their share of the forest's total impurity decrease."""
    _, features_df = prepare_features_with_split(
        InputTables(spark, input_dir)["passengers"]
    )
    forest = build_forest_data(
        filter_training_rows(features_df), settings
    ).fit_classifier(settings)
    return _importance_report(spark, forest)


def forest_test_curves(
    spark: SparkSession,
    input_dir: str,
    *,
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
) -> DataFrame:
    """Compute the forest's test-set precision, recall and false-positive rate per threshold."""
    _, features_df = prepare_features_with_split(
        InputTables(spark, input_dir)["passengers"]
    )
    forest = build_forest_data(
        filter_training_rows(features_df), settings
    ).fit_classifier(settings)
    return _test_curves(forest.transform(features_df)).thresholds().drop("point_no")


def new_passenger_scoring(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    settings: ForestSettings = DEFAULT_FOREST_SETTINGS,
) -> DataFrame:
    """Predict class probabilities for new passengers with the saved ``forest_model``.

    If the output directory has no model yet, one is fitted with ``settings`` on all known
    passengers. Rows with unseen categories or missing values are never dropped. Writes the table
    ``new_passenger_scores``.
    """
    inputs = InputTables(spark, input_dir)
    workspace = Workspace(spark, output_dir)
    if not workspace.has(MODEL_NAME):
        preprocessing, features_df = prepare_features(inputs["passengers"])
        forest = build_forest_data(features_df, settings).fit_classifier(settings)
        workspace.save_model(
            MODEL_NAME, build_pipeline_model(preprocessing, *forest.stages)
        )
    scored_df = workspace.load_model(MODEL_NAME).transform(inputs["new_passengers"])
    scores = scored_df.select(
        *PASSENGER_KEY, "probability_0", "probability_1", "predicted"
    )
    return workspace.write("new_passenger_scores", scores)
