"""Accuracy comparison of the survival classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, lit

from tablecast.models.svm import LinearSvm
from tablecast.plans.passengers.features import FEATURES
from tablecast.plans.survival.forest import DEFAULT_FOREST_SETTINGS, build_forest_data
from tablecast.plans.survival.training import (
    accuracy_by,
    prepare_features_with_split,
    filter_training_rows,
)
from tablecast.session import run_concurrently
from tablecast.sources.inputs import InputTables


def classifier_comparison(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compare the accuracy of the random forest, the linear SVM and a majority-class baseline.

    All three are fitted on the same training rows and scored on both splits in one pass.
    """
    _, features_df = prepare_features_with_split(
        InputTables(spark, input_dir)["passengers"]
    )
    train_df = filter_training_rows(features_df)
    forest, svm, majority_class = run_concurrently(
        spark,
        lambda: build_forest_data(train_df, DEFAULT_FOREST_SETTINGS).fit_classifier(
            DEFAULT_FOREST_SETTINGS
        ),
        lambda: LinearSvm(FEATURES).fit(train_df),
        lambda: train_df.agg(avg("label") > 0.5).first()[0],
    )
    scored_df = features_df.withColumn("majority", lit(majority_class).cast("int"))
    for name, model in {"forest": forest, "linear_svm": svm}.items():
        scored_df = model.transform(scored_df).withColumnRenamed("predicted", name)
    model_names = ["forest", "linear_svm", "majority"]
    predictions = scored_df.unpivot(
        ["split", "label"], model_names, "model_name", "predicted"
    )
    return accuracy_by(predictions, "model_name", "split")
