from __future__ import annotations

import numpy as np
import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, when

from tablecast.models import shards
from tablecast.sources.schemas import InputError
from tests.support import configured


def test_many_shards_are_summed_with_tree_aggregation(spark, monkeypatch):
    monkeypatch.setattr(shards, "MAX_ROWS_PER_SHARD", 100)
    monkeypatch.setattr(shards, "FAN_IN", 3)
    skewed_df = spark.range(1000).select(when(col("id") < 400, col("id")).alias("x"))

    def compute_shard_stats(matrix, _shard_id):
        return np.array([1, len(matrix), matrix.sum(), len(matrix) > 150])

    with shards.Shards(skewed_df, ["x"]) as data:
        assert data.sum(compute_shard_stats).tolist() == [
            10,
            1000,
            sum(range(400)) - 600,
            0,
        ]


def test_shards_are_unchanged_after_cache_is_cleared(spark, steps):
    def compute_checksum(matrix, shard_id):
        return (shard_id + 1) * np.arange(len(matrix)) @ matrix

    with shards.Shards(steps, ["x1", "y"]) as data:
        expected = data.sum(compute_checksum)
        spark.catalog.clearCache()
        assert data.sum(compute_checksum) == pytest.approx(expected)


def test_rejects_empty_input(spark):
    with pytest.raises(InputError, match="no rows"):
        shards.Shards(spark.range(0), ["id"])


@pytest.mark.parametrize(
    ("rows", "tasks"),
    [(1, 1), (60_000, 6), (600_000, 24), (12_000_000, 24), (36_000_000, 72)],
)
def test_task_size_increases_before_more_tasks_are_added(rows, tasks):
    assert shards.task_count(rows, 10_000) == tasks


def test_grouping_small_shards_into_tasks_preserves_shard_contents(spark, monkeypatch):
    def compute_shard_stats(matrix, shard_id):
        stats = np.zeros((2, 10))
        stats[:, shard_id] = (
            np.arange(len(matrix)) @ matrix[:, 0],
            TaskContext.get().partitionId(),
        )
        return stats.ravel()

    def collect_shard_stats():
        with shards.Shards(spark.range(1000), ["id"], rows_per_shard=100) as data:
            return data.sum(compute_shard_stats).reshape(2, 10).tolist()

    expected_checksums, _ = collect_shard_stats()
    monkeypatch.setattr(shards, "TASK_GROUP", 3)
    with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        grouped_checksums, partition_ids = collect_shard_stats()
    assert grouped_checksums == expected_checksums
    assert len(set(partition_ids)) == 3
