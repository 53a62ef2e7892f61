"""Precision-recall and ROC curves for any score column.

A row is predicted positive if its score is at or above the threshold. Rows with a missing score are
excluded, and a rate is null if its class has no rows.
"""

from __future__ import annotations

from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    desc,
    isnotnull,
    lit,
    percentile_approx,
    try_divide,
    when,
)

from tablecast.functions.numbers import nan_to_null
from tablecast.operators.ordering import (
    sort_into_ranges,
    with_next_values,
    with_running_totals,
)
from tablecast.sources.literals import literal_table

# The rank error of an approximate threshold is at most 1/10,000 of the row count.
QUANTILE_ACCURACY = 10_000

_COUNT_COLUMNS = ("point_no", "threshold", "true_positives", "false_positives")
_COUNT_SCHEMA = (
    "point_no bigint, threshold double, true_positives bigint, false_positives bigint"
)


def _scored_rows(df: DataFrame, score: Column, is_positive: Column) -> DataFrame:
    return df.select(
        nan_to_null(score.cast("double")).alias("threshold"),
        coalesce(is_positive, lit(False)).alias("is_positive"),
    ).where(isnotnull("threshold"))


def _class_counts() -> list[Column]:
    is_positive = col("is_positive")
    return [
        count_if(is_positive).alias("positives"),
        count_if(~is_positive).alias("negatives"),
    ]


def _rate(count_col: str, total: int | None) -> Column:
    return try_divide(col(count_col), lit(total or 0))


class ScoreCurves:
    """Exact precision-recall and ROC curves that share one aggregation and sort of the scores."""

    def __init__(self, df: DataFrame, score: Column, is_positive: Column):
        counts_df = (
            _scored_rows(df, score, is_positive)
            .groupBy("threshold")
            .agg(*_class_counts())
        )
        self._steps = sort_into_ranges(counts_df, [desc("threshold")])
        self._positives, self._negatives, self._highest = self._steps.agg(
            F.sum("positives"), F.sum("negatives"), F.max("threshold")
        ).first()

    def _accumulate(self, counts_df: DataFrame, is_point: Column) -> DataFrame:
        increments = {
            "point_no": is_point.cast("int"),
            "true_positives": col("positives"),
            "false_positives": col("negatives"),
        }
        true_positives = col("true_positives")
        false_positives = col("false_positives")
        rates = {
            "precision_value": true_positives / (true_positives + false_positives),
            "recall_value": _rate("true_positives", self._positives),
            "true_positive_rate": _rate("true_positives", self._positives),
            "false_positive_rate": _rate("false_positives", self._negatives),
        }
        return (
            with_running_totals(counts_df, increments)
            .where(is_point)
            .withColumns(rates)
        )

    def _from_origin(self, points_df: DataFrame, **rates: float | None) -> DataFrame:
        """Add point 0, representing a threshold above all scores with no positive predictions."""
        schema = ", ".join([_COUNT_SCHEMA, *[f"{name} double" for name in rates]])
        origin_df = literal_table(
            points_df.sparkSession, [(0, None, 0, 0, *rates.values())], schema
        )
        return origin_df.unionByName(points_df.select(*_COUNT_COLUMNS, *rates))

    def thresholds(self) -> DataFrame:
        """Return counts, precision, recall and false-positive rate at every distinct score."""
        return self._accumulate(self._steps, lit(True)).select(
            *_COUNT_COLUMNS, "precision_value", "recall_value", "false_positive_rate"
        )

    def precision_recall(self) -> DataFrame:
        """Return one point per distinct score, plus an initial point at precision 1 and recall 0."""
        return self._from_origin(
            self.thresholds(), precision_value=1.0, recall_value=0.0
        )

    def roc(self) -> DataFrame:
        """Return the ROC curve from (0, 0), dropping intermediate points midway between neighbours."""
        counts_df = with_next_values(
            self._steps, {"next_positives": "positives", "next_negatives": "negatives"}
        )
        same_positives = col("positives").eqNullSafe(col("next_positives"))
        same_negatives = col("negatives").eqNullSafe(col("next_negatives"))
        is_first = col("threshold").eqNullSafe(self._highest)
        return self._from_origin(
            self._accumulate(counts_df, is_first | ~(same_positives & same_negatives)),
            true_positive_rate=0.0 if self._positives else None,
            false_positive_rate=0.0 if self._negatives else None,
        )


def approximate_roc(
    df: DataFrame, score: Column, is_positive: Column, num_points: int
) -> DataFrame:
    """Compute a ROC curve at a few evenly spaced score quantiles, in two passes without sorting.

    The thresholds are observed scores at approximate quantiles; the rates at them are exact.
    """
    schema = "point_no int, threshold double, true_positive_rate double, false_positive_rate double"
    scored_df = _scored_rows(df, score, is_positive)
    probabilities = [point / num_points for point in range(1, num_points + 1)]
    negated_quantiles, min_score = scored_df.agg(
        percentile_approx(-col("threshold"), probabilities, QUANTILE_ACCURACY),
        F.min("threshold"),
    ).first()
    if min_score is None:
        return literal_table(df.sparkSession, [], schema)

    thresholds = [*[-value for value in negated_quantiles[:-1]], min_score]
    buckets = scored_df.groupBy(
        _first_reached(col("threshold"), thresholds, 0, num_points - 1)
    )
    counts = {
        index: class_counts
        for index, *class_counts in buckets.agg(*_class_counts()).collect()
    }
    rates = []
    for bucket_counts in zip(
        *[counts.get(index, (0, 0)) for index in range(num_points)]
    ):
        total = sum(bucket_counts)
        rates.append(
            [
                cumulative / total if total else None
                for cumulative in accumulate(bucket_counts)
            ]
        )
    return literal_table(
        df.sparkSession, zip(range(1, num_points + 1), thresholds, *rates), schema
    )


def _first_reached(
    score: Column, thresholds: list[float], low: int, high: int
) -> Column:
    """Binary search descending ``thresholds`` for the first index in [low, high] that ``score`` meets."""
    if low == high:
        return lit(low)
    mid = (low + high) // 2
    left = _first_reached(score, thresholds, low, mid)
    right = _first_reached(score, thresholds, mid + 1, high)
    return when(score >= thresholds[mid], left).otherwise(right)
