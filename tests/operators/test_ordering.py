from __future__ import annotations

import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, desc, lit, pmod

from tablecast.operators import ordering
from tablecast.sources.literals import literal_table
from tests.support import largest_partition_fraction, physical_plan, sorted_rows

pytestmark = pytest.mark.usefixtures("as_if_large")

VALUES = random.Random(1).sample(range(-500, 500), 300)


@pytest.fixture
def values(spark):
    return literal_table(spark, [(value,) for value in VALUES], "x bigint")


def test_row_numbers_are_consecutive_across_range_partitions(values):
    numbered_df = ordering.with_row_number(values, [desc("x")])
    assert sorted_rows(numbered_df["row_no", "x"]) == list(
        enumerate(sorted(VALUES, reverse=True))
    )
    assert largest_partition_fraction(numbered_df) < 0.3


def test_each_group_is_numbered_from_zero(values):
    grouped_df = values.withColumn("group", pmod("x", lit(3)))
    numbered_df = ordering.with_row_number(grouped_df, ["x"], within="group")
    assert sorted_rows(numbered_df["group", "row_no", "x"]) == [
        (group, *pair)
        for group in range(3)
        for pair in enumerate(sorted(value for value in VALUES if value % 3 == group))
    ]


def test_duplicate_rows_are_distributed_across_partitions(spark):
    duplicates_df = spark.range(0, 4000, numPartitions=16).select(
        (col("id") < 0).alias("x")
    )
    numbered_df = ordering.with_row_number(duplicates_df, ["x"])
    assert sorted_rows(numbered_df["row_no",]) == [(row_no,) for row_no in range(4000)]
    assert largest_partition_fraction(numbered_df) < 0.3


def test_running_totals_and_next_values_skip_empty_partitions(values):
    sorted_df = ordering.sort_into_ranges(values, ["x"]).where("abs(x) > 200")
    actual_df = ordering.with_running_totals(
        ordering.with_next_values(sorted_df, {"next": "x"}), {"total": col("x")}
    )
    filtered_values = sorted(value for value in VALUES if abs(value) > 200)
    expected = zip(
        filtered_values, [*filtered_values[1:], None], accumulate(filtered_values)
    )
    assert sorted_rows(actual_df["x", "next", "total"]) == list(expected)
    assert "SinglePartition" not in physical_plan(actual_df)


def test_with_row_number_handles_empty_input(values):
    assert ordering.with_row_number(values.where("x > 500"), ["x"]).count() == 0


def test_top_n_rows_avoids_full_sort(values):
    top_df = ordering.top_n_rows(values, ["x"], 5)
    assert sorted_rows(top_df) == list(enumerate(sorted(VALUES)[:5]))
    assert "TakeOrderedAndProject" in physical_plan(top_df)
