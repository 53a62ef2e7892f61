from __future__ import annotations

import pytest

from tablecast.operators import columns
from tablecast.sources.literals import literal_table
from tablecast.sources.schemas import InputError
from tests.support import assert_rows_equal


@pytest.fixture
def table(spark):
    return literal_table(
        spark, [("NaN", float("nan"), 0.1)], "a string, b double, c double"
    )


def test_column_names_at_supports_negative_indices(table):
    assert columns.column_names_at(table, [1, -1, 0]) == ["b", "c", "a"]


def test_nans_to_null_only_affects_numeric_columns(table):
    assert_rows_equal(columns.nans_to_null(table), [("NaN", None, 0.1)])


def test_double_columns_are_cast_to_float(table):
    assert dict(columns.to_single_precision(table).dtypes)["c"] == "float"
    partially_cast_df = columns.to_single_precision(table, ["a", "b"])
    assert partially_cast_df.dtypes == [
        ("a", "string"),
        ("b", "float"),
        ("c", "double"),
    ]


def test_union_aligns_by_name_and_keeps_duplicates(table):
    union_df = columns.union_labelled(
        "from", {"x": table["a", "c"], "y": table["c", "a"]}
    )
    assert_rows_equal(union_df, [("x", "NaN", 0.1), ("y", "NaN", 0.1)])


def test_require_columns_reports_all_missing_columns(table):
    with pytest.raises(InputError, match=r"\['x', 'y'\]"):
        columns.require_columns(table, ["x", "a", "y"])
