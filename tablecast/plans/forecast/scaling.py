"""Standardisation of the forecast features, required by the neural network and kernel models."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablecast.plans.forecast.features import FEATURES, FeatureTables
from tablecast.preprocessing.scaling import (
    ScalerModel,
    ZScoreScaler,
    compute_column_statistics,
)
from tablecast.sources.inputs import InputTables
from tablecast.sources.literals import literal_table
from tablecast.sources.workspace import Workspace


def forecast_feature_scaler(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit a z-score scaler on the full history and return summary statistics per feature.

    The missing-value sentinel -1 is treated as a number, as in the models. Saves stage ``scaling``.
    """
    inputs = InputTables(spark, input_dir)
    workspace = Workspace(spark, output_dir)
    history = FeatureTables.from_inputs(workspace, inputs).history(
        inputs["air_visit_data"]
    )
    statistics = compute_column_statistics(history, FEATURES)
    workspace.save_model("scaling", ScalerModel.z_score(statistics))
    return literal_table(
        spark,
        [(name, position, *statistics[name]) for position, name in enumerate(FEATURES)],
        "feature string, feature_position int, row_count bigint, mean_value double,"
        " deviation double, min_value double, max_value double",
    )


def request_features_standardized(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Standardise the features of every valid request with a scaler fitted on the history."""
    inputs = InputTables(spark, input_dir)
    tables = FeatureTables.from_inputs(Workspace(spark, output_dir), inputs)
    scaler_model = ZScoreScaler(FEATURES).fit(tables.history(inputs["air_visit_data"]))
    return scaler_model.transform(tables.requests(inputs["sample_submission"])).select(
        "id", *FEATURES
    )
