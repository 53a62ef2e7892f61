"""Test randomized and approximate jobs against exact values computed without Spark."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
import pytest

from tablecast import jobs
from tablecast.sources.workspace import Workspace
from tests.support import assert_rows_equal, to_pandas, read_input


@pytest.fixture(params=["data_dir", "awkward_dir"])
def folder(request):
    return request.getfixturevalue(request.param)


def assert_balanced_sample(is_sampled: pd.Series, groups: pd.Series, fraction: float):
    for _, group in is_sampled.groupby(groups):
        assert abs(group.mean() - fraction) <= 2.5 / math.sqrt(len(group))


def visit_months(pdf: pd.DataFrame) -> pd.Series:
    return pd.to_datetime(pdf.visit_date).dt.to_period("M")


def test_visit_holdout_split(spark, folder, tmp_path):
    result = jobs.visit_holdout_split(spark, folder, tmp_path)
    assert_rows_equal(result.drop("split"), read_input(folder, "air_visit_data"))
    pdf = to_pandas(result)
    is_validation = pdf.split == "validation"
    assert is_validation.sum() == math.ceil(len(pdf) / 5)
    assert_balanced_sample(is_validation, pdf.air_store_id, 0.2)
    assert_balanced_sample(is_validation, visit_months(pdf), 0.2)
    for split in ("train", "validation"):
        saved_df = Workspace(spark, tmp_path).read(f"{split}_visits")
        assert_rows_equal(saved_df, result.where(result.split == split).toArrow())


def test_visit_shuffled_folds(spark, folder):
    result = jobs.visit_shuffled_folds(spark, folder)
    assert_rows_equal(result.drop("fold"), read_input(folder, "air_visit_data"))
    pdf = to_pandas(result)
    expected_sizes = [len(indices) for indices in np.array_split(range(len(pdf)), 5)]
    assert np.bincount(pdf.fold).tolist() == expected_sizes
    for fold in range(5):
        assert_balanced_sample(pdf.fold == fold, visit_months(pdf), 0.2)


def test_visit_minibatches(spark, folder):
    result = jobs.visit_minibatches(spark, folder)
    for epoch in (0, 1):
        epoch_df = result.where(f"epoch = {epoch}")
        assert_rows_equal(
            epoch_df.drop("epoch", "row_no", "batch_id"),
            read_input(folder, "air_visit_data"),
        )
        pdf = to_pandas(epoch_df)
        assert sorted(pdf.row_no) == list(range(len(pdf)))
        assert (pdf.batch_id == pdf.row_no // 128).all()
        date_ordinals = pdf.visit_date.map(lambda day: day.toordinal())
        assert abs(pdf.row_no.corr(date_ordinals)) < 5 / math.sqrt(len(pdf))


def test_passenger_holdout_split(spark, folder):
    result = jobs.passenger_holdout_split(spark, folder)
    assert_rows_equal(
        result.drop("split"), read_input(folder, "passengers").select([0, 1])
    )
    pdf = to_pandas(result)
    assert (pdf.split == "test").sum() == math.ceil(3 * len(pdf) / 10)
    assert_balanced_sample(
        pdf.split == "test", pd.qcut(pdf.passenger_id, 4, labels=False), 0.3
    )


def test_reservation_holdout_approx(spark, folder):
    result = jobs.reservation_holdout_approx(spark, folder)
    assert_rows_equal(result.drop("split"), read_input(folder, "hpg_reserve"))
    distinct_pdf = to_pandas(result).drop_duplicates()
    assert not distinct_pdf.drop(columns="split").duplicated().any()
    assert_balanced_sample(
        distinct_pdf.split == "validation", distinct_pdf.hpg_store_id, 0.2
    )


def test_booking_median_approx(spark, folder):
    bookings = read_input(folder, "hpg_reserve").to_pandas()
    bookings = bookings.dropna(subset=["visit_datetime", "reserve_datetime"])
    visit_dt = bookings.visit_datetime.dt
    reserve_dt = bookings.reserve_datetime.dt
    lead_days = (visit_dt.normalize() - reserve_dt.normalize()).dt.days
    groups = lead_days.groupby([bookings.hpg_store_id, visit_dt.weekday])
    result = jobs.booking_median_approx(spark, folder).collect()
    assert len(result) == groups.ngroups
    for store_id, dow, count, min_days, median, max_days in result:
        group = groups.get_group((store_id, dow))
        assert (count, min_days, max_days) == (len(group), group.min(), group.max())
        assert median in group.to_numpy()
        assert max((group < median).mean(), (group > median).mean()) <= 0.51


def test_passenger_vocabulary_approx(spark, folder):
    passengers = read_input(folder, "passengers").to_pandas()
    result = jobs.passenger_vocabulary_approx(spark, folder).collect()
    assert len(result) == 4
    for column, value_count, distinct_count, mode, mode_count in result:
        counts = passengers[column].value_counts()
        assert value_count == counts.sum()
        assert distinct_count == pytest.approx(len(counts), rel=0.05)
        assert mode_count == counts[mode] == counts.max()


def test_fare_roc_points_approx(spark, folder):
    passengers = read_input(folder, "passengers").to_pandas().dropna(subset="fare")
    result = jobs.fare_roc_points_approx(spark, folder).collect()
    assert len(result) == 100
    for point_no, threshold, tpr, fpr in result:
        predicted_positive = passengers.fare >= threshold
        assert (passengers.fare > threshold).mean() <= point_no / 100 + 0.005
        assert predicted_positive.mean() >= point_no / 100 - 0.005
        positive_rates = predicted_positive.groupby(passengers.survived).mean()
        assert (tpr, fpr) == pytest.approx((positive_rates[1], positive_rates[0]))
