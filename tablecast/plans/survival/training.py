"""Labelled feature preparation shared by all survival classifiers."""

from __future__ import annotations

from pyspark.ml import PipelineModel, Transformer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tablecast.operators import metrics
from tablecast.operators.sampling import TRAIN
from tablecast.plans.passengers.features import FEATURES, fit_preprocessing, is_survivor
from tablecast.plans.passengers.splits import PASSENGER_KEY, with_split
from tablecast.session import run_concurrently
from tablecast.sources.scratch import materialize


def labelled_features(preprocessing: PipelineModel, passengers: DataFrame) -> DataFrame:
    """Return the ID, ``survived``, binary ``label`` and features, plus ``split`` if present."""
    passthrough_cols = [
        name
        for name in (*PASSENGER_KEY, "split", "survived")
        if name in passengers.columns
    ]
    label = is_survivor().cast("double").alias("label")
    return preprocessing.transform(passengers).select(
        *passthrough_cols, label, *FEATURES
    )


def prepare_features(passengers: DataFrame) -> tuple[PipelineModel, DataFrame]:
    """Return the fitted preprocessing model and the materialized :func:`labelled_features`."""
    preprocessing = fit_preprocessing(passengers)
    return preprocessing, materialize(labelled_features(preprocessing, passengers))


def prepare_features_with_split(
    passengers: DataFrame,
) -> tuple[PipelineModel, DataFrame]:
    """Like :func:`prepare_features`, plus the shared ``split``. Preprocessing never uses labels."""
    preprocessing, split_df = run_concurrently(
        passengers.sparkSession,
        lambda: fit_preprocessing(passengers),
        lambda: with_split(passengers),
    )
    return preprocessing, materialize(labelled_features(preprocessing, split_df))


def filter_training_rows(df: DataFrame) -> DataFrame:
    """Return the training split, used for tuning and fitting."""
    return df.where(col("split") == TRAIN)


def build_pipeline_model(
    preprocessing: PipelineModel, *stages: Transformer
) -> PipelineModel:
    """Combine preprocessing and classifier stages into one model that takes raw passenger rows."""
    return PipelineModel([*preprocessing.stages, *stages])


def accuracy_by(predictions: DataFrame, *keys: str) -> DataFrame:
    """Compute the accuracy of ``predicted`` against ``label`` for each group."""
    return predictions.groupBy(*keys).agg(
        *metrics.accuracy_metrics(col("label"), col("predicted"))
    )
