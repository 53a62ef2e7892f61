"""End-to-end accuracy tests for the forecasting jobs."""

from __future__ import annotations

import math
import re
from datetime import timedelta

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tablecast import jobs
from tablecast.models.boosting import BoostingSettings
from tablecast.models.shards import Shards
from tablecast.plans.forecast.features import FEATURE_INPUTS
from tablecast.sources.workspace import Workspace
from tests.support import (
    assert_rows_equal,
    run_reference_sql,
    to_pandas,
    read_input,
    rms,
    sorted_rows,
    write_inputs,
)


@pytest.fixture(scope="module")
def requests(data_dir):
    return run_reference_sql("forecast_request_features", data_dir).to_pandas()


@pytest.fixture(scope="module")
def labelled(data_dir):
    return (
        run_reference_sql("forecast_history_features", data_dir)
        .to_pandas()
        .dropna(subset="label")
    )


def assert_near_weekday_means(forecast, requests):
    assert sorted(forecast.id) == sorted(requests.id)
    assert np.isfinite(forecast.visitors).all()
    with_history = forecast.merge(requests.query("count_observations >= 10"), on="id")
    assert (
        0.02
        < rms(np.log1p(with_history.visitors) - np.log1p(with_history.mean_visitors))
        < 0.35
    )


@pytest.mark.parametrize(
    ("job", "options"),
    [
        (jobs.boosted_trees_fit, {"rounds": 0}),
        (jobs.boosting_split_importance, {"rounds": 9}),
        (jobs.boosting_custom_search, {"grid": {"row_share": [0.5, 1.5]}}),
        (jobs.boosting_custom_search, {"grid": {"max_depth": [2.5]}}),
        (jobs.boosting_custom_search, {"grid": {"depth": [2]}}),
    ],
)
def test_invalid_hyperparameters_fail_fast(job, options):
    with pytest.raises(ValueError, match="must|Unknown"):
        job(None, "no such folder", **options)


def test_random_search_scores_duplicate_candidates_equally(spark, data_dir):
    report = to_pandas(jobs.boosting_random_search(spark, data_dir, rounds=2))
    ranked = report.sort_values(["mean_score", "draw_no"], ascending=[False, True])
    assert ranked.score_rank.tolist() == [1, 2, 3, 4, 5]
    assert report.max_depth.between(3, 9).all()
    assert report.mean_score.nunique() == report.max_depth.nunique() < 5


def test_search_accepts_fractional_settings_and_grid_values(
    spark, data_dir, tmp_path, labelled
):
    settings = BoostingSettings(max_depth=4, learning_rate=0.1, row_share=0.7)
    options = {"settings": settings, "rounds": 10, "grid": {"min_split_gain": [0, 2.5]}}
    report = to_pandas(
        jobs.boosting_custom_search(spark, data_dir, tmp_path, **options)
    )
    assert report.min_split_gain.tolist() == [0, 2.5]
    assert 16 >= report.mean_leaves[0] > report.mean_leaves[1]
    assert (-report.mean_score / labelled.label.var()).between(0.1, 0.7).all()
    saved_settings = (
        Workspace(spark, tmp_path).load_model("boosted_model").stages[0].settings
    )
    assert (
        saved_settings["min_split_gain"]
        == report.min_split_gain[report.score_rank.argmin()]
    )


def test_backtest_does_not_leak_future_visits_or_reservations(
    spark, data_dir, tmp_path
):
    tables = {name: read_input(data_dir, name) for name in FEATURE_INPUTS}
    cutoff = pc.max(tables["air_visit_data"]["visit_date"]).as_py() - timedelta(days=39)
    for name, event_time_col, count_col in [
        ("air_visit_data", "visit_date", "visitors"),
        ("air_reserve", "reserve_datetime", "reserve_visitors"),
        ("hpg_reserve", "reserve_datetime", "reserve_visitors"),
    ]:
        table = tables[name]
        is_after_cutoff = pc.greater(
            table[event_time_col].cast("date32"), cutoff
        ).fill_null(False)
        inflated = pc.if_else(
            is_after_cutoff, pc.multiply(table[count_col], 9), table[count_col]
        )
        tables[name] = table.drop_columns(count_col).append_column(count_col, inflated)

    baseline_df, perturbed_df = (
        jobs.boosted_forecast_backtest(spark, input_dir, rounds=2)
        for input_dir in (data_dir, write_inputs(tmp_path, tables))
    )
    assert_rows_equal(
        perturbed_df.drop("visitors"), sorted_rows(baseline_df.drop("visitors"))
    )


def assert_beats_mean_baseline(scored, labelled):
    train = scored[scored.split == "train"]
    validation = scored[scored.split == "validation"]
    assert len(validation) == math.ceil(len(labelled) / 5) == len(labelled) - len(train)
    assert np.isfinite(scored.predicted).all()
    assert (
        scored.groupby(["air_store_id", "visit_date"]).predicted.nunique() == 1
    ).all()
    rmse = rms(validation.visitors - validation.predicted)
    assert rmse < 0.85 * rms(validation.visitors - train.visitors.mean())
    return train, rmse
