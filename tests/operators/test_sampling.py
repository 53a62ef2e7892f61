from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, desc, lit, nullif, rand, when

from tablecast.operators import sampling
from tablecast.sources.literals import literal_table
from tests.support import (
    to_pandas,
    largest_partition_fraction,
    physical_plan,
    sorted_rows,
)


def count_rows_by(df, column):
    return dict(df.groupBy(column).count().collect())


@pytest.mark.parametrize(
    ("rows", "fraction", "expected"),
    [
        (11, 0.3, {"test": 4, "train": 7}),
        (100, 0.07, {"test": 7, "train": 93}),
        (20_001, 0.2, {"test": 4001, "train": 16_000}),
        (1, 0.3, {"test": 1}),
        (0, 0.3, {}),
    ],
)
def test_holdout_sizes_are_exact(spark, rows, fraction, expected):
    split_df = sampling.holdout_split(spark.range(rows), fraction, 0, ["id"])
    assert count_rows_by(split_df, "split") == expected


def test_keyed_split_depends_only_on_seed_and_keys(spark):
    def get_split_assignments(df, seed):
        return sorted_rows(sampling.holdout_split(df, 0.3, seed, ["id"])["id", "split"])

    ids_df = spark.range(200)
    assert get_split_assignments(ids_df, 0) == get_split_assignments(
        ids_df.repartition(3).withColumn("other", rand()), 0
    )
    assert get_split_assignments(ids_df, 0) != get_split_assignments(ids_df, 1)
    assert "Exchange" not in physical_plan(
        sampling.holdout_split(ids_df, 0.3, 0, ["id"])
    )


@pytest.mark.parametrize(
    "operator",
    [
        lambda df: sampling.holdout_split(df, 0.2, 23),
        lambda df: sampling.shuffled_folds(df, 5, 23),
        lambda df: sampling.minibatches(df, 16, 2, 24),
    ],
    ids=["holdout", "folds", "minibatches"],
)
def test_unkeyed_sampling_is_independent_of_row_order_and_partitioning(
    spark, as_if_large, operator
):
    df = spark.range(300).select(nullif(col("id") % 40, lit(0)).alias("x"))
    assert sorted_rows(operator(df)) == sorted_rows(
        operator(df.orderBy(desc("x")).repartition(3))
    )


def test_duplicate_indexing_avoids_partition_skew(spark, as_if_large, monkeypatch):
    monkeypatch.setattr(sampling, "COPIES_PER_TASK", 100)
    df = spark.range(10_050).select(when(col("id") < 100, 1).alias("x"))
    indexed_df = sampling.with_duplicate_index(df)
    assert sorted_rows(indexed_df) == [(1, n) for n in range(100)] + [
        (None, n) for n in range(9950)
    ]
    assert largest_partition_fraction(indexed_df) < 0.3


def test_duplicate_rows_are_assigned_to_folds_independently(spark):
    folds_pdf = to_pandas(
        sampling.shuffled_folds(spark.range(6000).select(col("id") % 2), 5, seed=1)
    )
    assert folds_pdf.value_counts().between(520, 680).all()


@pytest.mark.parametrize(("rows", "expected"), [(12, [3, 3, 2, 2, 2]), (3, [1, 1, 1])])
def test_remainder_rows_are_assigned_to_first_folds(spark, rows, expected):
    shuffled_df = sampling.shuffled_folds(spark.range(rows), 5, 0, ["id"])
    assert count_rows_by(shuffled_df, "fold") == dict(enumerate(expected))
    contiguous_df = sampling.assign_contiguous_folds(spark.range(rows), 5, ["id"])
    expected_folds = np.repeat(range(len(expected)), expected).tolist()
    assert [fold for *_, fold in sorted_rows(contiguous_df)] == expected_folds


@pytest.mark.parametrize("rows", [0, 3, 203])
def test_period_folds_match_full_sort(spark, as_if_large, rows):
    # Day 7 contains half of the rows, so its duplicates span several fold boundaries.
    visits_df = spark.range(rows).selectExpr(
        "if(id % 2 = 0, 7, id % 19) AS day", "id % 3 AS store"
    )
    expected_df = sampling.assign_contiguous_folds(visits_df, 5, ["day", "store"]).drop(
        "row_no"
    )
    assert sorted_rows(
        sampling.assign_period_folds(visits_df, 5, "day", ["store"])
    ) == sorted_rows(expected_df)


def test_period_folds_materialize_only_periods_spanning_fold_boundaries(spark):
    visits_df = spark.range(1000).withColumn("day", col("id") % 100)
    materialized_files = sampling.assign_period_folds(
        visits_df, 3, "day", ["id"]
    ).inputFiles()
    assert count_rows_by(spark.read.parquet(*materialized_files), "day") == {
        33: 10,
        66: 10,
    }


@settings(database=None, deadline=None)
@given(st.integers(0, 500), st.integers(2, 12))
def test_fold_starts_match_numpy_array_split(num_rows, num_folds):
    fold_sizes = [len(fold) for fold in np.array_split(range(num_rows), num_folds)]
    assert sampling.fold_starts(num_rows, num_folds) == list(np.cumsum(fold_sizes)[:-1])


@pytest.mark.parametrize(
    ("rows", "expected"), [(300, [128, 128, 44]), (256, [128, 128])]
)
def test_only_last_batch_is_partial_and_epochs_are_reshuffled(spark, rows, expected):
    batch_rows = sorted_rows(sampling.minibatches(spark.range(rows), 128, 2, seed=24))
    first_epoch, second_epoch = (
        [row[-1] for row in batch_rows if row[0] == epoch] for epoch in (0, 1)
    )
    assert (
        list(Counter((row[0], row[2]) for row in batch_rows).values()) == expected * 2
    )
    assert sorted(first_epoch) == sorted(second_epoch) == list(range(rows))
    assert first_epoch != second_epoch


def test_stable_split_preserves_assignments_when_rows_are_added(spark):
    small_df, large_df = (
        sampling.stable_holdout_split(spark.range(n), 0.2, 23) for n in (500, 20_000)
    )
    assert sorted_rows(small_df) == sorted_rows(large_df.where("id < 500"))
    assert count_rows_by(large_df, "split")["test"] == pytest.approx(4000, abs=200)


def test_uniform_draw_depends_on_null_position(spark):
    df = literal_table(spark, [(1, None), (None, 1)], "a int, b int")
    assert df.select(sampling.uniform_draw(0, ["a", "b"])).distinct().count() == 2


def test_rejects_invalid_size_arguments(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        sampling.holdout_split(spark.range(5), 20, 0)
    with pytest.raises(ValueError, match="two folds"):
        sampling.fold_starts(5, 1)
    with pytest.raises(ValueError, match="at least one row"):
        sampling.minibatches(spark.range(5), 0, 1, 0)
