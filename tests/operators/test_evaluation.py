from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql.functions import col

from tablecast.operators import metrics
from tablecast.operators.curves import ScoreCurves, approximate_roc
from tablecast.sources.literals import literal_table
from tests.support import assert_rows_equal, sorted_rows


@pytest.fixture
def pairs(spark):
    return lambda rows: literal_table(spark, rows, "label double, score double")


def test_regression_metrics_ignore_null_scores(pairs):
    metric_exprs = metrics.regression_metrics(col("label"), col("score"))
    actual_df = pairs([(1, 1), (2, 2), (3, 5), (50, None)]).agg(*metric_exprs)
    assert_rows_equal(actual_df, [(3, 4 / 3, (4 / 3) ** 0.5, -1)])
    assert_rows_equal(pairs([(2, 1), (2, 3)]).agg(*metric_exprs), [(2, 1, 1, None)])
    assert_rows_equal(pairs([]).agg(*metric_exprs), [(0, None, None, None)])


def test_accuracy(pairs):
    metric_exprs = metrics.accuracy_metrics(col("label"), col("score"))
    assert_rows_equal(
        pairs([(1, 1), (0, 1), (0, None)]).agg(*metric_exprs), [(2, 1, 0.5)]
    )
    assert_rows_equal(pairs([]).agg(*metric_exprs), [(0, 0, None)])


def build_score_curves(df):
    return ScoreCurves(df, col("score"), col("label") == 1)


def test_tied_scores_produce_one_curve_point(pairs):
    curves = build_score_curves(
        pairs([(1, 0.9), (0, 0.7), (1, 0.7), (0, 0.2), (1, None), (1, np.nan)])
    )
    precision_recall_df = curves.precision_recall()["recall_value", "precision_value"]
    assert_rows_equal(precision_recall_df, [(0, 1), (0.5, 1), (1, 2 / 3), (1, 0.5)])
    roc_df = curves.roc()["false_positive_rate", "true_positive_rate"]
    assert_rows_equal(roc_df, [(0, 0), (0, 0.5), (0.5, 1), (1, 1)])


def test_roc_drops_collinear_points_across_range_partitions(pairs, as_if_large):
    assert_rows_equal(
        build_score_curves(pairs([(1, score) for score in range(100)])).roc(),
        [(0, None, 0, 0, 0, None), (1, 99, 1, 0, 0.01, None), (2, 0, 100, 0, 1, None)],
    )


@pytest.mark.parametrize("size", [7, 30_000])
def test_approximate_roc_has_bounded_rank_error_and_exact_rates(pairs, size):
    rng = np.random.default_rng(3)
    labels = np.arange(size) % 2
    scores = np.round(rng.exponential(1 + labels), 2)
    df = pairs(zip(labels.tolist(), scores.tolist()))
    points = sorted_rows(approximate_roc(df, col("score"), col("label") == 1, 100))
    assert [point[0] for point in points] == list(range(1, 101))
    assert points[-1][1] == scores.min()
    for point_no, threshold, tpr, fpr in points:
        assert threshold in scores
        assert np.mean(scores > threshold) <= point_no / 100 + 0.001
        assert np.mean(scores >= threshold) >= point_no / 100 - 0.001
        assert tpr == pytest.approx(np.mean(scores[labels == 1] >= threshold))
        assert fpr == pytest.approx(np.mean(scores[labels == 0] >= threshold))


def test_curves_handle_all_null_scores(pairs):
    df = pairs([(1, None)])
    assert_rows_equal(build_score_curves(df).roc(), [(0, None, 0, 0, None, None)])
    assert_rows_equal(approximate_roc(df, col("score"), col("label") == 1, 100), [])
