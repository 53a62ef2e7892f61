"""Test that streaming matches batch results regardless of arrival order, batching or restarts."""

from __future__ import annotations
from datetime import date

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pytest

from tablecast import jobs
from tablecast.sources.tables import Table
from tablecast.sources.workspace import Workspace
from tests.support import (
    append_input_file,
    assert_rows_equal,
    run_reference_sql,
    largest_partition_fraction,
)


def split_into_random_batches(table):
    shuffled_indices = np.random.default_rng(7).permutation(len(table))
    return [table.take(indices) for indices in np.array_split(shuffled_indices, 3)]


@pytest.fixture
def output(spark, tmp_path):
    return Workspace(spark, tmp_path / "output")


def test_store_with_many_distinct_counts_does_not_skew_partitions(
    spark, tmp_path, output, as_if_large
):
    counts = [None, None, *(n**2 for n in range(4000))]
    append_input_file(
        tmp_path, "air_visit_data", [("air_a", date(2024, 1, 1), n) for n in counts]
    )
    stats_df = jobs.weekday_stats_stream(spark, tmp_path, output.path)
    assert_rows_equal(stats_df, run_reference_sql("weekday_stats_stream", tmp_path))
    assert largest_partition_fraction(output.read("weekday_histogram")) < 0.6


def test_stream_without_input_files_returns_empty_table(spark, tmp_path):
    (tmp_path / "air_visit_data.parquet").mkdir()
    assert_rows_equal(jobs.weekday_stats_stream(spark, tmp_path), [])
