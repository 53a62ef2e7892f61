"""Streaming aggregations for reservation totals, weekday statistics and forecast errors."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, sqrt, struct, to_date, try_divide

from tablecast.operators.joins import Lookup, join_lookups
from tablecast.operators.merging import MergeRule, add_up
from tablecast.operators.summaries import (
    FREQUENCY_COLUMN,
    has_narrow_range,
    summarize_histogram,
)
from tablecast.plans.reservations.totals import (
    TOTALS_KEY,
    Reservations,
    reservation_measures,
)
from tablecast.plans.visits.baselines import (
    forecast_error_metrics,
    weekday_means,
    with_forecast,
)
from tablecast.plans.visits.history import (
    HORIZON_DAYS,
    STORE_WEEKDAY_KEY,
    backtest_cutoff,
    with_weekday,
)
from tablecast.sources.inputs import InputTables
from tablecast.sources.workspace import Workspace
from tablecast.streaming.runner import Pace, append_stream, upsert_aggregate

_FORECAST = "weekday_forecast"
_CUTOFF = "forecast_cutoff"


def reservation_rollup_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Incrementally update each store's daily reservation totals.

    Maintains the table ``live_reservation_totals``.
    """
    inputs = InputTables(spark, input_dir)
    reservations = Reservations.combine(
        inputs.stream("air_reserve", pace.files_per_batch),
        inputs.stream("hpg_reserve", pace.files_per_batch),
        inputs["store_id_relation"],
    )
    return upsert_aggregate(
        reservations.totals_by_own_id(
            {"reservations": lit(1), **reservation_measures()}
        ),
        TOTALS_KEY,
        Workspace(spark, output_dir),
        "live_reservation_totals",
        pace,
        finish=reservations.under_air_ids,
    )


def _merge_max_values(names: list[str]) -> dict[str, Column]:
    """Merge monotonically increasing values with ``max``, so replaying a batch is idempotent."""
    return {name: F.max(name) for name in names}


def weekday_stats_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    pace: Pace = Pace(),
) -> DataFrame:
    """Incrementally update each store's weekday statistics, including the exact median.

    The state holds one fixed-size entry per store, weekday and visitor count, so even a store with
    high-cardinality counts is distributed across tasks. The table ``weekday_histogram`` mirrors the
    state, and each micro-batch recomputes the affected groups in the table ``weekday_statistics``.
    """
    visits = with_weekday(
        InputTables(spark, input_dir).stream("air_visit_data", pace.files_per_batch)
    )
    # Merge keys must be non-null, so wrap the nullable visitor count in a struct.
    bin_counts = visits.groupBy(
        *STORE_WEEKDAY_KEY, struct("visitors").alias("bin")
    ).agg(
        count("visitors").alias(FREQUENCY_COLUMN), F.max("visit_date").alias("latest")
    )
    workspace = Workspace(spark, output_dir)
    keys = list(STORE_WEEKDAY_KEY)
    merge_rule = MergeRule([*keys, "bin"], _merge_max_values)
    histogram = workspace.table("weekday_histogram", merge_rule)

    def summarize(updates_df: DataFrame) -> DataFrame:
        histogram.append(updates_df)
        # Read the rows back, since reusing ``updates_df`` would recompute the batch's aggregation.
        written_df = histogram.read_writes(skip=histogram.latest().part_count - 1)
        affected_groups = Lookup(written_df.select(*keys).distinct(), keys, "inner")
        versions_df = join_lookups(histogram.read_writes(), affected_groups)
        is_narrow = has_narrow_range(versions_df.select("bin.visitors"), "visitors")
        bins_df = merge_rule.reduce(versions_df).withColumn(
            "visitors", col("bin.visitors")
        )
        last_visit_df = versions_df.groupBy(*keys).agg(
            F.max("latest").alias("last_visit_date")
        )
        return summarize_histogram(bins_df, keys, "visitors", is_narrow).join(
            last_visit_df, keys
        )

    return upsert_aggregate(
        bin_counts, keys, workspace, "weekday_statistics", pace, summarize
    )


def _merge_error_metrics(names: list[str]) -> dict[str, Column]:
    """Return aggregate expressions that merge a day's error metrics across micro-batches."""
    row_count = col("scored_rows")
    pooled_metrics = {
        name: sqrt(try_divide(F.sum(row_count * col(name) ** 2), F.sum(row_count)))
        for name in ("rmse", "rmsle")
    }
    return {**add_up(names), **pooled_metrics}


def forecast_error_stream(
    spark: SparkSession,
    input_dir: str,
    output_dir: str | None = None,
    *,
    horizon_days: int = HORIZON_DAYS,
    pace: Pace = Pace(),
) -> DataFrame:
    """Monitor the daily error of the weekday-mean forecast as the actual counts arrive.

    The first run saves a cutoff ``horizon_days`` before the latest visit, and the forecast as of
    that date. Maintains the table ``daily_errors`` for all dates after the cutoff.
    """
    inputs = InputTables(spark, input_dir)
    workspace = Workspace(spark, output_dir)
    if not workspace.has(_CUTOFF):
        history = inputs["air_visit_data"]
        cutoff = backtest_cutoff(history, horizon_days)
        workspace.write(
            _FORECAST, weekday_means(history.where(col("visit_date") <= cutoff))
        )
        workspace.save_value(_CUTOFF, cutoff and cutoff.isoformat())
    is_after_cutoff = col("visit_date") > to_date(lit(workspace.load_value(_CUTOFF)))
    forecast = Lookup(workspace.read(_FORECAST), STORE_WEEKDAY_KEY)
    table = workspace.table(
        "daily_errors", MergeRule(["visit_date"], _merge_error_metrics)
    )

    def build_outputs(batch_df: DataFrame) -> dict:
        scored_df = with_forecast(batch_df, forecast)
        return {table: scored_df.groupBy("visit_date").agg(*forecast_error_metrics())}

    visits = inputs.stream("air_visit_data", pace.files_per_batch).where(
        is_after_cutoff
    )
    append_stream(visits, build_outputs, workspace, "daily_errors", pace)
    return table.read()
