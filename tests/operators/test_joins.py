from __future__ import annotations

import pytest
from pyspark.sql.functions import col, lit, md5, when

from tablecast.operators.joins import Lookup, join_lookups, dense_grid, fits_broadcast
from tablecast.sources.literals import literal_table
from tablecast.sources.scratch import materialize
from tests.support import (
    assert_rows_equal,
    configured,
    largest_partition_fraction,
    physical_plan,
    sorted_rows,
)


def test_join_lookups_keeps_left_columns_first_and_applies_suffixes(spark):
    left_df = literal_table(
        spark, [("r", 1), ("s", 2), ("t", None)], "name string, k int"
    )
    lookup_df = literal_table(spark, [(1, 10), (None, 99)], "k int, v int")
    joined_df = join_lookups(
        left_df,
        Lookup(lookup_df, ["k"], suffix="_x"),
        Lookup(lookup_df, ["k"], suffix="_y"),
    )
    assert joined_df.columns == ["name", "k", "v_x", "v_y"]
    assert_rows_equal(
        joined_df, [("r", 1, 10, 10), ("s", 2, None, None), ("t", None, None, None)]
    )
    assert "Exchange hashpartitioning" not in physical_plan(joined_df)


def test_only_tables_within_threshold_are_broadcast(spark):
    df = materialize(
        spark.range(20_000).withColumn("text", md5(col("id").cast("string")))
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "50000"}):
        assert not fits_broadcast(df)
        assert fits_broadcast(df.where("id < 100"))
        assert "Broadcast" not in physical_plan(
            join_lookups(df["id",], Lookup(df, ["id"]))
        )


def test_broadcast_size_estimate_uses_uncompressed_size(spark):
    compressible_df = spark.range(0, 20_000, numPartitions=1).withColumn(
        "text", lit("x" * 1000)
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "200000"}):
        assert not fits_broadcast(materialize(compressible_df))


@pytest.mark.parametrize(
    ("hot_key", "how"), [(7, "left"), (7, "inner"), (None, "left")]
)
def test_hot_key_skew_is_reduced_without_changing_results(
    spark, as_if_large, hot_key, how
):
    join_key = when(col("id") % 2 == 0, lit(hot_key)).otherwise(col("id") % 5000)
    left_df = spark.range(0, 60_000, numPartitions=16).select(join_key.alias("k"))
    lookup_df = spark.range(4000).select(col("id").alias("k"), (-col("id")).alias("v"))
    joined_df = join_lookups(left_df, Lookup(lookup_df, ["k"], how))
    baseline_df = left_df.join(lookup_df, "k", how)
    assert sorted_rows(joined_df) == sorted_rows(baseline_df)
    assert largest_partition_fraction(baseline_df) > 0.5
    assert largest_partition_fraction(joined_df) < 0.25


def test_large_lookups_on_same_join_keys_shuffle_left_side_once(spark, as_if_large):
    left_df = spark.range(5000).select((col("id") % 3).alias("id"))
    lookup_df = spark.range(3).withColumn("v", -col("id"))
    filtered_df = lookup_df.where("id > 0")
    joined_df = join_lookups(
        left_df,
        Lookup(lookup_df, ["id"], suffix="_x"),
        Lookup(filtered_df, ["id"], suffix="_y"),
    )
    assert physical_plan(joined_df).count("Exchange hashpartitioning") == 3
    assert_rows_equal(joined_df.distinct(), [(0, 0, None), (1, -1, -1), (2, -2, -2)])


def test_dense_grid_avoids_join(spark):
    grid_df = dense_grid(spark.range(2), "dow", range(3))
    assert sorted_rows(grid_df) == [
        (store, dow) for store in range(2) for dow in range(3)
    ]
    assert "Join" not in physical_plan(grid_df)


@pytest.mark.parametrize(
    "nested", ["struct(text)", "array(struct(text))", "map(1, text)"]
)
def test_broadcast_size_estimate_includes_nested_values(spark, nested):
    text_df = spark.range(0, 20_000, numPartitions=1).withColumn(
        "text", lit("x" * 1000)
    )
    with configured(spark, {"spark.sql.autoBroadcastJoinThreshold": "200000"}):
        assert not fits_broadcast(
            materialize(text_df.selectExpr("id", f"{nested} AS nested"))
        )
