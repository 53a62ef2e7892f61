"""Data profiling of the passenger table: preview, missing values, modes and cardinality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from tablecast.operators.ordering import top_n_rows
from tablecast.operators.profiling import (
    approximate_vocabulary,
    column_profile,
    missing_counts,
)
from tablecast.plans.passengers.cleaning import IMPUTED_COLUMNS, TEXT_COLUMNS
from tablecast.sources.inputs import InputTables

NUMERIC_COLUMNS = ["pclass", "age", "sibsp", "parch", "fare"]


def missing_value_report(passengers: DataFrame) -> DataFrame:
    """Count missing values per column, before and after mode imputation.

    One pass gives both counts: an imputed column keeps missing values only if all are missing.
    """
    missing_count = col("missing_count")
    is_imputed = col("column_name").isin(IMPUTED_COLUMNS) & (
        missing_count < col("row_count")
    )
    return missing_counts(passengers).select(
        "column_name",
        "column_position",
        "row_count",
        missing_count.alias("missing_before"),
        when(is_imputed, 0).otherwise(missing_count).alias("missing_after"),
    )


def passenger_first_rows(
    spark: SparkSession, input_dir: str, *, count: int = 6
) -> DataFrame:
    """Preview the first ``count`` passengers, ordered by ``passenger_id``."""
    return top_n_rows(
        InputTables(spark, input_dir)["passengers"], ["passenger_id"], count
    )


def passenger_missing_counts(spark: SparkSession, input_dir: str) -> DataFrame:
    """Count null and NaN values per column, before and after imputation.

    Empty strings do not count as missing.
    """
    return missing_value_report(InputTables(spark, input_dir)["passengers"])


def passenger_column_modes(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute each column's mode and distinct count. Ties resolve to the smallest value."""
    passengers = InputTables(spark, input_dir)["passengers"].select(
        *NUMERIC_COLUMNS, *TEXT_COLUMNS
    )
    numeric_modes = [col(f"mode.{name}").cast("double") for name in NUMERIC_COLUMNS]
    return column_profile(passengers).select(
        "column_name",
        coalesce(*numeric_modes).alias("mode_number"),
        coalesce(*[f"mode.{name}" for name in TEXT_COLUMNS]).alias("mode_text"),
        "mode_count",
        "distinct_count",
    )


def passenger_vocabulary_approx(spark: SparkSession, input_dir: str) -> DataFrame:
    """Approximate each text column's cardinality and mode, to estimate encoding size cheaply."""
    return approximate_vocabulary(
        InputTables(spark, input_dir)["passengers"], TEXT_COLUMNS
    )
