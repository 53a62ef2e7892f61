from __future__ import annotations

import os
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql.functions import assert_true, col

from tablecast.operators.merging import MergeRule, add_up, keep_latest
from tablecast.sources import tables
from tablecast.sources.inputs import InputTables
from tablecast.sources.literals import literal_table
from tablecast.sources.tables import VersionedOutput, Table
from tablecast.sources.workspace import Workspace
from tests.support import append_input_file, assert_rows_equal


@pytest.fixture
def amounts(spark):
    return lambda *rows: literal_table(spark, rows, "key string, amount bigint")


def test_rerun_overwrites_table_without_affecting_existing_reader(
    spark, tmp_path, amounts
):
    original_df = Workspace(spark, tmp_path).write(
        "t", amounts(("a", 1)), partition_by=["key"]
    )
    Workspace(spark, tmp_path).write("t", amounts(("b", 2)), partition_by=["key"])
    assert_rows_equal(Workspace(spark, tmp_path).read("t"), [("b", 2)])
    assert_rows_equal(original_df, [("a", 1)])


def test_failed_write_preserves_last_committed_version(spark, tmp_path, amounts):
    table = Table(spark, str(tmp_path))
    table.replace(amounts(("a", 1)))
    failing_df = spark.range(8).select("id", assert_true(col("id") < 7).cast("bigint"))
    with pytest.raises(Exception, match="is not true"):
        table.append(failing_df.toDF("key", "amount"))
    with pytest.raises(ValueError, match="got 1 rows, expected 2"):
        table.replace(amounts(("b", 2)), expected_rows=2)
    assert_rows_equal(Table(spark, str(tmp_path)).read(), [("a", 1)])


def test_skips_append_with_last_committed_token(spark, tmp_path, amounts):
    for token in (0, 0, 1):
        Table(spark, str(tmp_path)).append(amounts(("a", token)), token=token)
    assert_rows_equal(Table(spark, str(tmp_path)).read(), [("a", 0), ("a", 1)])


@pytest.mark.parametrize(
    ("merge", "expected"),
    [
        (add_up, [("a", 12), ("b", 3)]),
        (partial(keep_latest, order_by=["amount"]), [("a", 5), ("b", 2)]),
    ],
)
def test_compaction_preserves_upserts(
    spark, tmp_path, amounts, monkeypatch, merge, expected
):
    monkeypatch.setattr(tables, "MAX_UNMERGED_WRITES", 3)
    table = Table(spark, str(tmp_path), MergeRule(["key"], merge))
    for row in [("a", 5), ("b", 1), ("a", 3), ("b", 2), ("a", 4)]:
        table.append(amounts(row))
    assert_rows_equal(table.read(), expected)
    assert len(table.folders()) == 2
    assert [Path(folder).is_dir() for folder in table.superseded()] == [True] * 3


def test_latest_returns_most_recent_commit(spark, tmp_path):
    for version in range(1, 12):
        VersionedOutput(spark, str(tmp_path)).commit(content=version)
        assert VersionedOutput(spark, str(tmp_path)).latest().content == version


def test_detects_concurrent_writer(spark, tmp_path):
    def commit_from_other_writer(_path):
        VersionedOutput(spark, str(tmp_path)).commit(content="faster")

    with pytest.raises(FileExistsError):
        VersionedOutput(spark, str(tmp_path)).commit(commit_from_other_writer)
    assert VersionedOutput(spark, str(tmp_path)).latest().content == "faster"


def test_read_before_first_write_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="Nothing complete"):
        Workspace(spark, tmp_path).read("t")


def test_skips_step_only_when_dependencies_match(spark, tmp_path):
    def run_step(depends_on, result):
        return Workspace(spark, tmp_path, depends_on).compute_once(
            "step", lambda: result
        )

    runs = [("depth 3", 1), ("depth 3", 2), ("depth 4", 3), (None, 4), (None, 5)]
    assert [run_step(*args) for args in runs] == [1, 1, 3, 4, 5]


def test_input_signature_changes_when_file_is_added(spark, tmp_path):
    inputs = InputTables(spark, tmp_path)
    names = ["store_id_relation"]
    append_input_file(tmp_path, names[0], [("a", "h")])
    original_signature = inputs.signature(names)
    assert inputs.signature(names) == original_signature
    append_input_file(tmp_path, names[0], [("b", "i")])
    assert inputs.signature(names) != original_signature


def test_input_signature_changes_when_part_file_is_modified(spark, tmp_path):
    file = tmp_path / "air_visit_data.csv" / "part-0.csv"
    file.parent.mkdir()
    file.write_text("a,2024-01-01,11")
    os.utime(file, (0, 0))
    original_signature = InputTables(spark, tmp_path).signature(["air_visit_data"])
    file.write_text("a,2024-01-01,99")
    assert (
        InputTables(spark, tmp_path).signature(["air_visit_data"]) != original_signature
    )


def test_small_upserts_do_not_rewrite_large_base(spark, tmp_path, amounts):
    table = Table(spark, str(tmp_path), MergeRule(["key"], add_up))
    table.replace(
        spark.range(50_000).selectExpr("string(id) AS key", "xxhash64(id) AS amount")
    )
    (base_dir,) = table.folders()
    for _ in range(40):
        table.append(amounts(("new", 1)))
    assert table.folders()[0] == base_dir
    assert len(table.folders()) <= tables.MAX_UNMERGED_WRITES
    assert_rows_equal(table.read().where("key = 'new'"), [("new", 40)])
    assert table.read().count() == 50_001


def test_commit_record_size_is_constant_across_appends(spark, tmp_path):
    output = VersionedOutput(spark, str(tmp_path))
    for _ in range(9):
        output.commit(os.makedirs, after=output.latest())
    assert len(VersionedOutput(spark, str(tmp_path)).folders()) == 9
    assert (
        len({record.stat().st_size for record in tmp_path.glob("_commits/[0-9]*.json")})
        == 1
    )
