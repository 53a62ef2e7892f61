"""Regression and classification metrics as aggregate expressions over labels and predictions.

Use them in ``agg`` with any grouping. Rows with a null label or prediction are skipped, and a
metric is null if there are no rows to evaluate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    count_if,
    lit,
    log1p,
    sqrt,
    try_divide,
    var_pop,
    when,
)


def mse(label: Column, predicted: Column) -> Column:
    """Return the mean squared error."""
    error = label.cast("double") - predicted
    return avg(error * error)


def rmse(label: Column, predicted: Column) -> Column:
    """Return the root mean squared error."""
    return sqrt(mse(label, predicted))


def rmsle(label: Column, predicted: Column) -> Column:
    """Return the root mean squared error of ``ln(1 + x)``, which measures relative error."""
    return rmse(log1p(label), log1p(predicted))


def r_squared(label: Column, predicted: Column) -> Column:
    """Return the coefficient of determination, or null if the labels have zero variance."""
    variance = var_pop(when(predicted.isNotNull(), label))
    return 1 - try_divide(mse(label, predicted), variance)


def regression_metrics(label: Column, predicted: Column) -> list[Column]:
    """Return the ``row_count``, ``mse``, ``rmse`` and ``r_squared`` aggregates."""
    return [
        count_if(label.isNotNull() & predicted.isNotNull()).alias("row_count"),
        mse(label, predicted).alias("mse"),
        rmse(label, predicted).alias("rmse"),
        r_squared(label, predicted).alias("r_squared"),
    ]


def accuracy_metrics(label: Column, predicted: Column) -> list[Column]:
    """Return the ``row_count``, ``correct_rows`` and ``accuracy`` aggregates."""
    row_count = count(label == predicted)
    correct_rows = count_if(label == predicted)
    return [
        row_count.alias("row_count"),
        correct_rows.alias("correct_rows"),
        try_divide(correct_rows, row_count).alias("accuracy"),
    ]


def with_identity_line(df: DataFrame, label_col: str) -> DataFrame:
    """Add ``line_min`` and ``line_max``, the identity line's endpoints in a predicted vs. actual plot."""
    bounds = df.agg(F.min(label_col), F.max(label_col)).first()
    dtype = df.schema[label_col].dataType
    return df.withColumns(
        {
            name: lit(bound).cast(dtype)
            for name, bound in zip(("line_min", "line_max"), bounds)
        }
    )
