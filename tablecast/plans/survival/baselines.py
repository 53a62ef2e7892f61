"""Baseline predictors that need no model fitting, used to benchmark the classifiers."""

from __future__ import annotations

from itertools import product

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, try_divide, when, zeroifnull

from tablecast.operators.columns import union_all
from tablecast.operators.curves import ScoreCurves, approximate_roc
from tablecast.operators.joins import dense_grid
from tablecast.operators.sampling import TRAIN
from tablecast.plans.passengers.features import is_survivor
from tablecast.plans.passengers.splits import (
    NUM_FOLDS,
    PASSENGER_KEY,
    TEST_SPLIT,
    with_folds,
)
from tablecast.sources.inputs import InputTables
from tablecast.sources.literals import literal_table

RULE_COLUMNS = ["sex", "pclass"]


def rule_classifier_accuracy(
    spark: SparkSession, input_dir: str, *, folds: int = NUM_FOLDS
) -> DataFrame:
    """Cross-validate a baseline that predicts the majority outcome per sex and passenger class.

    Returns the training and test accuracy of every fold. Ties and groups without training rows
    predict non-survival. Rows are counted once per group and fold; all metrics use those counts.
    """
    passengers = InputTables(spark, input_dir)["passengers"].select(
        *PASSENGER_KEY, "survived", *RULE_COLUMNS
    )
    group_counts = (
        with_folds(passengers, folds)
        .groupBy(*RULE_COLUMNS, col("fold").alias("own_fold"))
        .agg(count("*").alias("rows"), count_if(is_survivor()).alias("survivors"))
    )
    group_size = col("rows")
    survivor_count = col("survivors")
    is_training = col("own_fold") != col("fold")
    vote_margin = F.sum(when(is_training, 2 * survivor_count - group_size))
    predicts_survival = vote_margin.over(Window.partitionBy(*RULE_COLUMNS, "fold")) > 0
    scored_df = dense_grid(group_counts, "fold", range(folds)).withColumns(
        {
            "split": when(is_training, TRAIN).otherwise(TEST_SPLIT),
            "correct": when(predicts_survival, survivor_count).otherwise(
                group_size - survivor_count
            ),
        }
    )
    # Placeholder rows keep empty folds in the report.
    placeholders = literal_table(
        spark, product(range(folds), (TRAIN, TEST_SPLIT)), "fold int, split string"
    )
    row_count = zeroifnull(F.sum(group_size))
    correct_rows = zeroifnull(F.sum("correct"))
    return (
        union_all([scored_df, placeholders])
        .groupBy("fold", "split")
        .agg(
            row_count.alias("row_count"),
            correct_rows.alias("correct_rows"),
            try_divide(correct_rows, row_count).alias("accuracy"),
        )
    )


def fare_precision_recall_points(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the precision-recall curve of fare as a survival score, at every distinct fare."""
    passengers = InputTables(spark, input_dir)["passengers"]
    return ScoreCurves(passengers, col("fare"), is_survivor()).precision_recall()


def fare_roc_points(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the ROC curve of fare as a survival score, dropping redundant points."""
    passengers = InputTables(spark, input_dir)["passengers"]
    return ScoreCurves(passengers, col("fare"), is_survivor()).roc()


def fare_roc_points_approx(
    spark: SparkSession, input_dir: str, *, points: int = 100
) -> DataFrame:
    """Summarise the ROC curve of fare in a fixed number of points at approximate quantiles."""
    passengers = InputTables(spark, input_dir)["passengers"]
    return approximate_roc(passengers, col("fare"), is_survivor(), points)
