"""End-to-end tests for the survival classifiers, evaluated on held-out passengers."""

from __future__ import annotations

import math

import numpy as np
import pytest

from tablecast import jobs
from tablecast.plans.passengers.features import FEATURES
from tablecast.sources.inputs import InputTables
from tablecast.sources.workspace import Workspace
from tests.support import (
    assert_rows_equal,
    run_reference_sql,
    to_pandas,
    read_input,
    roc_auc,
    sorted_rows,
    write_inputs,
)


@pytest.fixture(scope="module")
def split(spark, data_dir):
    return sorted_rows(jobs.passenger_holdout_split(spark, data_dir))


def assert_classifies_well(result, expected_split):
    assert_rows_equal(result["passenger_id", "survived", "split"], expected_split)
    test_pdf = to_pandas(result.where("split = 'test'"))
    assert (test_pdf.predicted == test_pdf.survived).mean() > 0.65
    assert roc_auc(test_pdf.survived, test_pdf.probability) > 0.72


def test_linear_svm_has_no_test_label_leakage(spark, data_dir, tmp_path, split):
    result = jobs.survival_linear_svm(spark, data_dir, tmp_path)
    assert_classifies_well(result, split)
    pdf = to_pandas(result).sort_values("margin")
    workspace = Workspace(spark, tmp_path)
    assert pdf.probability.is_monotonic_increasing
    assert (
        workspace.read("cost_scores").where("score_rank = 1").first().cost
        == pdf.cost[0]
    )
    score_cols = ["passenger_id", "margin", "probability"]
    reloaded_result = workspace.load_model("svm_model").transform(
        InputTables(spark, data_dir)["passengers"]
    )
    assert_rows_equal(reloaded_result[score_cols], sorted_rows(result[score_cols]))

    passengers = read_input(data_dir, "passengers")
    is_test = np.isin(passengers["passenger_id"], pdf.passenger_id[pdf.split == "test"])
    flipped = passengers.set_column(
        1, "survived", [passengers["survived"].to_numpy() ^ is_test]
    )
    flipped_result = jobs.survival_linear_svm(
        spark, write_inputs(tmp_path, {"passengers": flipped})
    )
    assert_rows_equal(flipped_result[score_cols], sorted_rows(result[score_cols]))


def test_svm_cost_search(spark, data_dir):
    pdf = to_pandas(jobs.svm_cost_search(spark, data_dir))
    assert pdf.cost.tolist() == pytest.approx(np.logspace(-2, 2, 10))
    ranked = pdf.sort_values(["mean_accuracy", "cost"], ascending=[False, True])
    assert ranked.score_rank.tolist() == list(range(1, 11))
    assert ranked.mean_accuracy.iloc[0] > 0.7


@pytest.mark.parametrize("folder", ["data_dir", "awkward_dir"])
def test_svm_weights_approximately_minimize_objective(spark, request, folder):
    folder = request.getfixturevalue(folder)
    pdf = to_pandas(jobs.svm_linear_weights(spark, folder))
    features = run_reference_sql("passenger_features", folder).to_pandas().fillna(-1)
    inputs = features[FEATURES].to_numpy()
    signed_labels = 2 * features.survived.to_numpy() - 1

    def objective(weights):
        margins = signed_labels * (inputs @ weights[:-1] + weights[-1])
        return weights[:-1] @ weights[:-1] / 2 + np.maximum(1 - margins, 0).sum()

    weights = pdf.weight.to_numpy()
    assert pdf.term.tolist() == [*FEATURES, "intercept"]
    assert pdf.objective[0] == pytest.approx(objective(weights), rel=1e-9)
    perturbations = np.random.default_rng(8).normal(0, 0.05, (2000, 10))
    assert min(
        objective(weights * (1 + delta)) for delta in perturbations
    ) > 0.995 * objective(weights)


def test_probability_calibration(spark, data_dir, tmp_path):
    result = jobs.svm_probability_calibration(spark, data_dir, tmp_path)
    expected_folds = run_reference_sql(
        "passenger_contiguous_folds", data_dir
    ).drop_columns("row_no")
    assert_rows_equal(result["passenger_id", "fold"], expected_folds)
    pdf = to_pandas(result)
    assert roc_auc(pdf.survived, pdf.margin) > 0.75
    # At the log loss minimum, residuals have zero mean and are uncorrelated with the margin.
    residuals = pdf.probability - pdf.survived
    assert [residuals.mean(), (residuals * pdf.margin).mean()] == pytest.approx(
        [0, 0], abs=1e-4
    )
    (calibrator,) = Workspace(spark, tmp_path).load_model("calibration").stages
    assert calibrator.slope == pdf.slope[0] > 0


def test_both_classifiers_outperform_majority_baseline(spark, data_dir):
    pdf = to_pandas(jobs.classifier_comparison(spark, data_dir)).set_index(
        ["split", "model_name"]
    )
    accuracy = pdf.accuracy["test"]
    assert min(accuracy["forest"], accuracy["linear_svm"]) > max(
        accuracy["majority"], 0.65
    )
    class_counts = np.bincount(read_input(data_dir, "passengers")["survived"])
    assert pdf.correct_rows[:, "majority"].sum() == class_counts.max()
