from __future__ import annotations

from types import SimpleNamespace

import pytest

from tablecast.sources.scratch import CHECKPOINT_DIR_KEY, materialize, scratch_path


def test_materialize_writes_to_checkpoint_dir(spark):
    materialized_df = materialize(spark.range(5))
    assert materialized_df.count() == 5
    assert all(
        spark.conf.get(CHECKPOINT_DIR_KEY) in file
        for file in materialized_df.inputFiles()
    )


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    cluster_session = SimpleNamespace(
        conf={}, sparkContext=SimpleNamespace(master="yarn")
    )
    with pytest.raises(RuntimeError, match=CHECKPOINT_DIR_KEY):
        scratch_path(cluster_session, "table")
