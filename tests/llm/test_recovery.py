"""Test that task attempts that fail after producing output do not affect the results."""

from __future__ import annotations

import pytest
from pyspark import TaskContext

from tablecast.llm import jobs
from tablecast.llm.token_store import open_store
from tablecast.llm.warc import MANIFEST
from tests.support import assert_rows_equal, run_reference_sql, sorted_rows


@pytest.fixture
def lose_tasks(spark, monkeypatch):
    """Yield a function that makes every mapInArrow task fail at the end of its first attempt."""
    dataframe_cls = type(spark.range(0))
    original_map_in_arrow = dataframe_cls.mapInArrow

    def map_and_fail_once(df, func, schema):
        def fail_first_attempt(batches):
            yield from func(batches)
            if TaskContext.get().attemptNumber() == 0:
                raise ConnectionError("The task is lost")

        return original_map_in_arrow(df, fail_first_attempt, schema)

    spark.sparkContext.setLogLevel("OFF")
    yield lambda: monkeypatch.setattr(dataframe_cls, "mapInArrow", map_and_fail_once)
    spark.sparkContext.setLogLevel("ERROR")


def test_ignores_archives_from_failed_attempts(spark, data_dir, tmp_path, lose_tasks):
    expected = run_reference_sql("archived_pages", data_dir)
    lose_tasks()
    result = jobs.archived_pages(spark, data_dir, str(tmp_path))
    assert_rows_equal(result.select(*expected.column_names), expected)
    assert_rows_equal(result.select("capture_no"), [(n,) for n in range(len(expected))])
    committed_count = spark.read.parquet(f"{tmp_path}/{MANIFEST}").count()
    assert len(list(tmp_path.glob("archives/*.warc.gz"))) == 2 * committed_count


def test_ignores_shards_from_failed_attempts(spark, data_dir, tmp_path, lose_tasks):
    expected = sorted_rows(jobs.stored_tokens(spark, data_dir))
    lose_tasks()
    assert_rows_equal(jobs.stored_tokens(spark, data_dir, str(tmp_path)), expected)
    committed_count = len(open_store(spark, str(tmp_path)).shards)
    assert len(list(tmp_path.glob("shards/*.bin"))) == 2 * committed_count


@pytest.mark.parametrize("job", [jobs.language_predictions, jobs.packed_pieces])
def test_task_retries_do_not_double_count_rows(spark, data_dir, lose_tasks, job):
    expected = sorted_rows(job(spark, data_dir))
    lose_tasks()
    assert_rows_equal(job(spark, data_dir), expected)
