"""Column profiling: missing counts, distinct counts and modes. Null and NaN count as missing."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    get,
    grouping,
    hll_sketch_agg,
    hll_sketch_estimate,
    isnotnull,
    isnull,
    lit,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tablecast.operators.columns import aggregate_to_rows, nans_to_null, union_all
from tablecast.sources.literals import literal_table

# 2^14 HyperLogLog registers give distinct counts a standard error of 0.8%.
DISTINCT_SKETCH_BITS = 14
# Keeps the error of a frequency estimate below 0.05% of the column's value count.
FREQUENT_ITEMS_TRACKED = 6000


def missing_counts(df: DataFrame) -> DataFrame:
    """Return one row per column with its ``missing_count`` and the table's shape, in one pass."""
    columns = df.columns
    column_stats = [
        struct(
            lit(name).alias("column_name"),
            lit(position).alias("column_position"),
            lit(len(columns)).alias("column_count"),
            count("*").alias("row_count"),
            count_if(isnull(name)).alias("missing_count"),
        )
        for position, name in enumerate(columns)
    ]
    return aggregate_to_rows(nans_to_null(df), column_stats)


def column_profile(df: DataFrame) -> DataFrame:
    """Return :func:`missing_counts` plus the exact ``distinct_count``, mode and ``mode_count``.

    ``mode`` is a struct with the schema of ``df`` in which only the profiled column is set, so
    values keep their types. Ties resolve to the smallest value. All columns share one scan, and
    counting is distributed across tasks, so columns of any cardinality are supported.
    """
    columns = df.columns
    position = coalesce(
        *[when(grouping(name) == 0, i) for i, name in enumerate(columns)]
    )
    value_counts = (
        nans_to_null(df)
        .groupingSets([[name] for name in columns], *columns)
        .agg(position.alias("_position"), count("*").alias("_frequency"))
    )
    # Zero-count placeholders keep every column in the report when the table is empty.
    zero_counts = [(i, 0) for i in range(len(columns))]
    placeholders = literal_table(
        df.sparkSession, zero_counts, "_position int, _frequency bigint"
    )

    frequency = col("_frequency")
    has_value = array_contains(array(*[isnotnull(name) for name in columns]), True)
    mode_candidate = struct(
        (-frequency).alias("rarity"), struct(*columns).alias("value")
    )
    profile = (
        union_all([value_counts, placeholders])
        .groupBy("_position")
        .agg(
            F.sum(frequency).alias("row_count"),
            F.sum(when(~has_value, frequency)).alias("missing_count"),
            count_if(has_value).alias("distinct_count"),
            F.min(when(has_value, mode_candidate)).alias("commonest"),
        )
    )
    return profile.select(
        lit(columns)[col("_position")].alias("column_name"),
        col("_position").alias("column_position"),
        lit(len(columns)).alias("column_count"),
        "row_count",
        "missing_count",
        "distinct_count",
        col("commonest.value").alias("mode"),
        zeroifnull(-col("commonest.rarity")).alias("mode_count"),
    )


def approximate_vocabulary(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Estimate the distinct count and mode of string columns using fixed-size sketches.

    Runs in one pass and shuffles only the sketches. ``value_count`` is exact.
    """
    values = df.unpivot([], list(columns), "column_name", "value").where(
        isnotnull("value")
    )
    top_items = call_function(
        "approx_top_k", col("value"), lit(1), lit(FREQUENT_ITEMS_TRACKED)
    )
    # Hash the values first, because the HLL sketch ignores empty strings.
    cardinality = hll_sketch_estimate(
        hll_sketch_agg(xxhash64("value"), DISTINCT_SKETCH_BITS)
    )
    aggregated = values.groupBy("column_name").agg(
        count("*").alias("value_count"),
        cardinality.alias("distinct_estimate"),
        get(top_items, 0).alias("top"),
        F.min("value").alias("smallest"),
    )
    # The top-k sketch may be empty when all values are equally rare; any value is then a mode.
    estimates = aggregated.select(
        "column_name",
        "value_count",
        "distinct_estimate",
        coalesce("top.item", "smallest").alias("mode_value"),
        coalesce("top.count", lit(1)).alias("mode_count_estimate"),
    )
    columns_df = literal_table(
        df.sparkSession, [(name,) for name in columns], "column_name string"
    )
    return columns_df.join(estimates, "column_name", "left").fillna(0)
