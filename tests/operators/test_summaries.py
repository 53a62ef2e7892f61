from __future__ import annotations

import random
import statistics

import pytest

from tablecast.operators.summaries import exact_summary, has_narrow_range
from tablecast.sources.literals import literal_table
from tests.support import assert_rows_equal


@pytest.mark.parametrize("narrow", [True, False])
def test_both_summary_strategies_match_python_reference(spark, as_if_large, narrow):
    rng = random.Random(2)
    groups = {
        size: [float(rng.randint(-3, 6)) for _ in range(size)] for size in range(1, 12)
    }
    groups[None] = [rng.random() for _ in range(2000)]
    rows = [(key, value) for key, values in groups.items() for value in values]
    missing_value_rows = [
        (key, value) for key in (0, 4) for value in (None, float("nan"))
    ]
    df = literal_table(spark, rows + missing_value_rows, "k int, x double")
    expected = [
        (key, min(xs), statistics.mean(xs), statistics.median(xs), max(xs), len(xs))
        for key, xs in groups.items()
    ]
    assert_rows_equal(
        exact_summary(df, ["k"], "x", narrow), [*expected, (0, *[None] * 4, 0)]
    )


def test_has_narrow_range_requires_integer_column_with_small_range(spark):
    rows = [(1, 1, 1.0, None), (900, 10**12, 2.0, None)]
    df = literal_table(spark, rows, "close int, far bigint, real double, empty int")
    assert [has_narrow_range(df, name) for name in df.columns] == [
        True,
        False,
        False,
        True,
    ]
