"""The passenger preprocessing pipeline, from raw columns to nine model features."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col

from tablecast.operators.columns import column_names_at
from tablecast.plans.passengers.cleaning import (
    IMPUTED_COLUMNS,
    SCALED_COLUMNS,
    NameFeatureExtractor,
)
from tablecast.plans.passengers.profile import missing_value_report
from tablecast.preprocessing.assembly import feature_values
from tablecast.preprocessing.encoding import CategoryEncoder
from tablecast.preprocessing.imputation import ModeImputer
from tablecast.preprocessing.scaling import RangeScaler
from tablecast.session import run_concurrently
from tablecast.sources.inputs import InputTables
from tablecast.sources.workspace import Workspace

PREPROCESSING_MODEL_NAME = "preprocessing"
ENCODED_COLUMNS = ["sex", "cabin", "embarked", "title"]
FEATURES = [
    "pclass",
    "sex_code",
    "age_scaled",
    "sibsp",
    "parch",
    "fare_scaled",
    "cabin_code",
    "embarked_code",
    "title_code",
]
# Column indices of FEATURES in the preprocessed table of known passengers.
FEATURE_POSITIONS = [2, 4, 5, 6, 7, 9, 10, 11, -1]


def is_survivor() -> Column:
    """Return whether a passenger belongs to the positive class."""
    return col("survived").eqNullSafe(1)


def fit_preprocessing(passengers: DataFrame) -> PipelineModel:
    """Fit the imputation values, scaling ranges and first-seen category codes.

    The fitted pipeline transforms columns in place, and appends ``name_tokens`` and ``title_code``.
    """
    stages = [
        NameFeatureExtractor(),
        ModeImputer(IMPUTED_COLUMNS),
        RangeScaler(SCALED_COLUMNS, "_scaled"),
        CategoryEncoder(ENCODED_COLUMNS, seen_at="passenger_id"),
    ]
    return Pipeline(stages=stages).fit(passengers)


def passenger_features(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build model features from raw passenger data: extract titles, impute, encode and scale.

    A missing sex or title is encoded as -1, and a missing fare stays null. Writes the tables
    ``passenger_features`` and ``missing_values``, and saves the fitted ``preprocessing`` pipeline.
    """
    passengers = InputTables(spark, input_dir)["passengers"]
    workspace = Workspace(spark, output_dir)
    preprocessing, _ = run_concurrently(
        spark,
        lambda: fit_preprocessing(passengers),
        lambda: workspace.write("missing_values", missing_value_report(passengers)),
    )
    features_df = preprocessing.transform(passengers).select(
        "passenger_id", "survived", "name_tokens", *FEATURES
    )
    output_df, _ = run_concurrently(
        spark,
        lambda: workspace.write("passenger_features", features_df),
        lambda: workspace.save_model(PREPROCESSING_MODEL_NAME, preprocessing),
    )
    return output_df


def passenger_feature_vectors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build each passenger's 0/1 label and array of nine features, selected by column index.

    Missing values become -1.
    """
    passengers = InputTables(spark, input_dir)["passengers"]
    preprocessed_df = fit_preprocessing(passengers).transform(passengers)
    features = array(
        *feature_values(column_names_at(preprocessed_df, FEATURE_POSITIONS))
    )
    label = is_survivor().cast("double")
    return preprocessed_df.select(
        "passenger_id", features.alias("features"), label.alias("label")
    )


def new_passenger_features(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply the saved ``preprocessing`` pipeline to new passengers; unseen categories get code -1.

    The pipeline is fitted on the known passengers only if the output directory has none yet. Later
    runs read only the new passengers.
    """
    inputs = InputTables(spark, input_dir)
    workspace = Workspace(spark, output_dir)
    if not workspace.has(PREPROCESSING_MODEL_NAME):
        workspace.save_model(
            PREPROCESSING_MODEL_NAME, fit_preprocessing(inputs["passengers"])
        )
    preprocessed_df = workspace.load_model(PREPROCESSING_MODEL_NAME).transform(
        inputs["new_passengers"]
    )
    return preprocessed_df.select("passenger_id", "name_tokens", *FEATURES)
