"""Scratch storage in the cluster's shared checkpoint directory, which survives executor loss."""

from __future__ import annotations

import tempfile
import threading
import uuid
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tablecast.sources.files import Folder

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_scratch_roots: dict[tuple[str, str], str] = {}
_scratch_roots_lock = threading.Lock()
_materialized_paths: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def _get_checkpoint_dir(spark: SparkSession) -> str:
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if configured_dir:
        return configured_dir
    if spark.sparkContext.master.startswith("local"):
        return tempfile.gettempdir()
    raise RuntimeError(
        f"Set {CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
    )


def _get_scratch_root(spark: SparkSession) -> str:
    """Get or create this application's scratch directory under the checkpoint directory."""
    checkpoint_dir = _get_checkpoint_dir(spark)
    key = (spark.sparkContext.applicationId, checkpoint_dir)
    with _scratch_roots_lock:
        if key not in _scratch_roots:
            _scratch_roots[key] = Folder(spark, checkpoint_dir).temporary_child(
                "tablecast"
            )
        return _scratch_roots[key]


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique temporary path whose contents are deleted when the application exits."""
    return f"{_get_scratch_root(spark)}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a temporary Parquet table and read it back.

    Downstream steps see the same rows on every evaluation, benefit from column pruning, and
    are planned with accurate size statistics.
    """
    path = scratch_path(df.sparkSession, "table")
    df.write.parquet(path)
    materialized = df.sparkSession.read.schema(df.schema).parquet(path)
    _materialized_paths[materialized] = path
    return materialized


def checkpoint(df: DataFrame) -> DataFrame:
    """Truncate lineage with a reliable checkpoint, preserving partitions and their row order."""
    sc = df.sparkSession.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(scratch_path(df.sparkSession, "checkpoints"))
    checkpointed = df.checkpoint()
    checkpoint_path = (
        checkpointed._jdf.queryExecution().logical().rdd().getCheckpointFile()
    )
    if checkpoint_path.isDefined():
        _materialized_paths[checkpointed] = checkpoint_path.get()
    return checkpointed


def unpersist_and_delete(df: DataFrame) -> None:
    """Unpersist ``df`` and delete its files from :func:`materialize` or :func:`checkpoint`."""
    df.unpersist()
    if path := _materialized_paths.pop(df, None):
        Folder(df.sparkSession, path).remove()
