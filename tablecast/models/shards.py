"""Shard training data across tasks and run NumPy computations on each shard.

An iterative fit sends its current weights to every shard and aggregates the results into one
fixed-size array. Rows stay on the executors; if an executor is lost, its shards are reloaded from
the checkpoint.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, spark_partition_id, struct

from tablecast.operators.sampling import with_duplicate_index
from tablecast.preprocessing.assembly import feature_values
from tablecast.sources.schemas import InputError
from tablecast.sources.scratch import checkpoint, unpersist_and_delete

MIN_ROWS_PER_SHARD = 8_192
# NumPy holds a whole shard in memory.
MAX_ROWS_PER_SHARD = 500_000
# Maximum number of partial sums that one process combines during tree aggregation.
FAN_IN = 64
# Large fits use a multiple of this many tasks, as it is divisible by most common core counts.
TASK_GROUP = 24


def shard_count(row_count: int, rows_per_shard: int) -> int:
    """Return the shard count, ignoring cluster size so that every cluster fits the same model."""
    if row_count == 0:
        raise InputError("There are no rows to train on")
    return math.ceil(row_count / rows_per_shard)


def task_count(row_count: int, rows_per_shard: int) -> int:
    """Return the task count: :func:`shard_count`, capped at a multiple of :data:`TASK_GROUP`.

    Larger tasks are preferred to more tasks. Each task has a fixed overhead per pass for starting up
    and returning its sums, which dominates when many small tasks run for hundreds of passes.
    """
    num_groups = shard_count(row_count, TASK_GROUP * MAX_ROWS_PER_SHARD)
    return min(shard_count(row_count, rows_per_shard), num_groups * TASK_GROUP)


def spread_rows(
    df: DataFrame, shards: int, key: Sequence[str] | None = None
) -> DataFrame:
    """Hash-partition rows evenly into ``shards`` partitions, independently of the input layout.

    ``key`` uniquely identifies a row. Without one, duplicate rows are indexed to avoid skew.
    """
    keyed_df = df if key else with_duplicate_index(df)
    key_cols = key or keyed_df.columns
    return keyed_df.repartition(shards, *key_cols).sortWithinPartitions(*key_cols)[
        df.columns
    ]


def _sort_into_shards(df: DataFrame, shards: int) -> DataFrame:
    """Sort rows into balanced range partitions. Duplicate rows may span a partition boundary."""
    indexed_df = with_duplicate_index(df)
    sort_cols = indexed_df.columns
    return indexed_df.repartitionByRange(shards, *sort_cols).sortWithinPartitions(
        *sort_cols
    )[df.columns]


def _serialize_array(values: np.ndarray, dtype: type = np.float64) -> pa.RecordBatch:
    payload = np.asarray(values, dtype=dtype).tobytes()
    return pa.record_batch([pa.array([payload], pa.binary())], ["numbers"])


def _deserialize_arrays(batches: Iterator[pa.RecordBatch]) -> list[np.ndarray]:
    return [
        np.frombuffer(payload.as_buffer())
        for batch in batches
        for payload in batch.column(0)
    ]


def _as_matrix(columns: Sequence[pa.Array]) -> np.ndarray:
    return np.column_stack([column.to_numpy() for column in columns])


def _pack_shards(
    dtype: type, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    shard_id = pa.array([TaskContext.get().partitionId()], pa.int32())
    for batch in batches:
        yield _serialize_array(_as_matrix(batch.columns), dtype).append_column(
            "shard", shard_id
        )


def _unpack_shards(
    dtype: type, batches: Iterator[pa.RecordBatch]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield ``(shard_id, values)`` for each shard in a task, loading one shard at a time."""
    blocks = (block for batch in batches for block in zip(*batch.columns))
    for shard_id, group in groupby(blocks, key=lambda block: block[1].as_py()):
        yield shard_id, np.concatenate(
            [np.frombuffer(payload.as_buffer(), dtype) for payload, _ in group]
        )


def _sum_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    partial_sums = _deserialize_arrays(batches)
    if partial_sums:
        yield _serialize_array(sum(partial_sums))


class Shards:
    """Context manager that caches a DataFrame's numeric ``columns`` as matrices of ``dtype``.

    Set ``rows_per_shard`` if the fit depends on how rows are partitioned. The default varies with
    cluster size, which is safe for a plain sum over rows. When there are many small shards, each
    task processes several sequentially. ``in_order`` sorts the rows so that those with equal leading
    columns are adjacent; shard boundaries are then sampled, so use it only for plain sums. The
    checkpointed shards are deleted on exit.
    """

    def __init__(
        self,
        df: DataFrame,
        columns: Sequence[str],
        rows_per_shard: int | None = None,
        dtype: type = np.float64,
        in_order: bool = False,
    ):
        self.row_count = df.count()
        self._width, self._dtype = len(columns), dtype
        if rows_per_shard is None:
            rows_per_core = math.ceil(
                self.row_count / df.sparkSession.sparkContext.defaultParallelism
            )
            rows_per_shard = min(
                max(rows_per_core, MIN_ROWS_PER_SHARD), MAX_ROWS_PER_SHARD
            )
        num_shards = shard_count(self.row_count, rows_per_shard)
        partition_fn = _sort_into_shards if in_order else spread_rows
        sharded_df = partition_fn(df.select(*feature_values(columns)), num_shards)
        blocks_df = sharded_df.mapInArrow(
            lambda batches: _pack_shards(dtype, batches), "numbers binary, shard int"
        )
        self._tasks = task_count(self.row_count, rows_per_shard)
        self._stored = checkpoint(blocks_df)
        self._blocks = self._stored.coalesce(self._tasks)

    def __enter__(self) -> Shards:
        self._blocks.persist()
        return self

    def __exit__(self, *exc_info: object) -> None:
        self._blocks.unpersist()
        unpersist_and_delete(self._stored)

    def sum(self, map_fn: Callable[[np.ndarray, int], np.ndarray]) -> np.ndarray:
        """Apply ``map_fn(matrix, shard_id)`` to each shard and sum the results into a flat array."""
        num_cols = self._width
        dtype = self._dtype
        schema = "numbers binary"

        def sum_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            shards = _unpack_shards(dtype, batches)
            partial_sums = [
                map_fn(values.reshape(-1, num_cols), shard_id)
                for shard_id, values in shards
            ]
            if partial_sums:
                yield _serialize_array(sum(partial_sums))

        sums_df, num_partitions = (
            self._blocks.mapInArrow(sum_partition, schema),
            self._tasks,
        )
        while num_partitions > FAN_IN:
            num_partitions = math.ceil(num_partitions / FAN_IN)
            sums_df = sums_df.repartition(
                num_partitions, spark_partition_id()
            ).mapInArrow(_sum_batches, schema)
        return sum(np.frombuffer(row.numbers) for row in sums_df.collect())


def predict_scalar(
    predict: Callable[[np.ndarray], np.ndarray], features: Sequence[str]
) -> Column:
    """Return a scalar column computed by applying ``predict`` to batches of features.

    Each row in a batch is a separate 1-by-d matrix. Matrix products then run the same instructions
    for every row, so identical features produce bitwise-identical predictions.
    """

    def predict_batch(batch: pa.Array) -> pa.Array:
        return pa.array(predict(_as_matrix(batch.flatten())[:, None, :]).ravel())

    return arrow_udf(predict_batch, "double")(struct(*feature_values(features)))


def predict_array(
    predict: Callable[[np.ndarray], np.ndarray], features: Column
) -> Column:
    """Return an array column, using ``predict`` to map each batch's matrix to an output matrix."""

    def predict_batch(batch: pa.Array) -> pa.Array:
        values = predict(batch.flatten().to_numpy().reshape(len(batch), -1))
        offsets = np.arange(0, values.size + 1, values.shape[1], dtype=np.int32)
        return pa.ListArray.from_arrays(offsets, values.ravel())

    return arrow_udf(predict_batch, "array<double>")(features)
