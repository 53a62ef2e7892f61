"""Minimum, mean, exact median, maximum and count per group.

All statistics are derived from a histogram of (group, value, frequency). Rows are pre-aggregated
before the shuffle, so a group's cost scales with its distinct values rather than its row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, struct, try_divide, when
from pyspark.sql.types import IntegralType

from tablecast.operators.columns import nans_to_null
from tablecast.operators.joins import Lookup, join_lookups
from tablecast.operators.ordering import sort_into_ranges, with_running_totals
from tablecast.sources.scratch import materialize

FREQUENCY_COLUMN = "frequency"
# Maximum number of distinct values per group to process in a single task.
MAX_VALUES_PER_TASK = 10_000_000


def summary_columns(value: str) -> list[str]:
    """Return the output column names for the five statistics of the column ``value``."""
    return [
        *[f"{stat}_{value}" for stat in ("min", "mean", "median", "max")],
        "count_observations",
    ]


def has_narrow_range(df: DataFrame, value: str) -> bool:
    """Return whether ``value`` is an integer column whose range lets any histogram fit one task."""
    if not isinstance(df.schema[value].dataType, IntegralType):
        return False
    min_value, max_value = df.agg(F.min(value), F.max(value)).first()
    return min_value is None or max_value - min_value < MAX_VALUES_PER_TASK


def exact_summary(
    df: DataFrame, keys: Sequence[str], value: str, narrow: bool | None = None
) -> DataFrame:
    """Compute the :func:`summary_columns` of ``value`` for each group, ignoring missing values.

    For an even count, the median is the mean of the two middle values. A group with only missing
    values has a count of 0. Pass ``narrow`` if the result of :func:`has_narrow_range` is known.
    """
    values = nans_to_null(df.select(*keys, value))
    histogram = values.groupBy(*keys, value).agg(count(value).alias(FREQUENCY_COLUMN))
    if narrow is None:
        narrow = has_narrow_range(values, value)
    return summarize_histogram(histogram, keys, value, narrow)


def summarize_histogram(
    histogram: DataFrame, keys: Sequence[str], value: str, narrow: bool
) -> DataFrame:
    """Compute :func:`exact_summary` from a histogram. Only null values may have frequency 0."""
    add_cumulative_counts = (
        _add_cumulative_counts_by_group if narrow else _add_cumulative_counts_by_range
    )
    numeric_value = col(value).cast("double")
    frequency = col(FREQUENCY_COLUMN)
    lower_median = F.min(when(2 * col("_through") >= col("_total"), numeric_value))
    upper_median = F.min(when(2 * col("_through") > col("_total"), numeric_value))
    statistics = [
        F.min(value),
        try_divide(F.sum(numeric_value * frequency), F.sum(frequency)),
        (lower_median + upper_median) / 2,
        F.max(value),
        F.sum(frequency),
    ]
    agg_exprs = [
        column.alias(name) for column, name in zip(statistics, summary_columns(value))
    ]
    return add_cumulative_counts(histogram, keys, value).groupBy(*keys).agg(*agg_exprs)


def _add_cumulative_counts_by_group(
    histogram: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Add each group's inclusive cumulative count (``_through``) and total count (``_total``)."""
    window = Window.partitionBy(*keys).orderBy(value)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return histogram.withColumns(
        {
            "_through": F.sum(FREQUENCY_COLUMN).over(running_window),
            "_total": F.sum(FREQUENCY_COLUMN).over(full_window),
        }
    )


def _add_cumulative_counts_by_range(
    histogram: DataFrame, keys: Sequence[str], value: str
) -> DataFrame:
    """Like :func:`_add_cumulative_counts_by_group`, for groups too large for a single task."""
    sorted_df = sort_into_ranges(histogram, [*keys, value])
    cumulative_df = with_running_totals(sorted_df, {"_through": col(FREQUENCY_COLUMN)})
    # Struct fields compare null-safely, so a struct join key keeps groups with null keys.
    cumulative_df = materialize(cumulative_df.withColumn("_group", struct(*keys)))
    group_totals = cumulative_df.groupBy("_group").agg(
        F.min(col("_through") - col(FREQUENCY_COLUMN)).alias("_before"),
        F.sum(FREQUENCY_COLUMN).alias("_total"),
    )
    joined_df = join_lookups(
        cumulative_df, Lookup(materialize(group_totals), ["_group"])
    )
    return joined_df.withColumn("_through", col("_through") - col("_before"))
