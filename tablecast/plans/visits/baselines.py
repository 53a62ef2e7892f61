"""Baseline forecasts from per-store weekday statistics, used to benchmark other models.

All metrics use only visit rows with a non-negative visitor count.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    count,
    count_if,
    isnotnull,
    lit,
    log1p,
    struct,
    when,
)

from tablecast.models.search import rank_trials
from tablecast.operators import metrics
from tablecast.operators.columns import aggregate_to_rows
from tablecast.operators.joins import (
    Lookup,
    join_lookups,
    dense_grid,
    materialize_if_large,
)
from tablecast.operators.ordering import with_row_number
from tablecast.operators.summaries import (
    FREQUENCY_COLUMN,
    exact_summary,
    has_narrow_range,
    summarize_histogram,
)
from tablecast.plans.visits.history import (
    HORIZON_DAYS,
    STORE_DAY_KEY,
    STORE_WEEKDAY_KEY,
    backtest_cutoff,
    filter_labelled_visits,
    with_time_folds,
    with_weekday,
)
from tablecast.plans.visits.splits import NUM_FOLDS
from tablecast.sources.inputs import InputTables
from tablecast.sources.literals import literal_table
from tablecast.sources.scratch import materialize

STATISTICS = ("max", "mean", "median", "min")
# Round errors before ranking so that floating-point noise from summation order cannot break ties.
_RANK_DECIMALS = 9


def weekday_means(visits: DataFrame) -> DataFrame:
    """Return the mean visitor count per store and weekday as ``forecast``."""
    by_weekday = with_weekday(filter_labelled_visits(visits)).groupBy(
        *STORE_WEEKDAY_KEY
    )
    return by_weekday.agg(avg("visitors").alias("forecast"))


def with_forecast(visits: DataFrame, means: Lookup) -> DataFrame:
    """Join ``forecast`` from :func:`weekday_means` to labelled visits; unmatched rows get null."""
    return join_lookups(with_weekday(filter_labelled_visits(visits)), means)


def forecast_error_metrics() -> list[Column]:
    """Return aggregate expressions for scored and unscored row counts, RMSE and RMSLE."""
    actual = col("visitors")
    forecast = col("forecast")
    return [
        count(forecast).alias("scored_rows"),
        count_if(forecast.isNull()).alias("unscored_rows"),
        metrics.rmse(actual, forecast).alias("rmse"),
        metrics.rmsle(actual, forecast).alias("rmsle"),
    ]


def baseline_forecast_errors(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute in-sample metrics for the weekday-mean baseline on the raw and log scales."""
    visits = InputTables(spark, input_dir)["air_visit_data"]
    scored = with_forecast(
        visits, Lookup(materialize_if_large(weekday_means(visits)), STORE_WEEKDAY_KEY)
    )
    metric_structs = [
        struct(
            lit(name).alias("scale_name"),
            *metrics.regression_metrics(scale("visitors"), scale("forecast")),
        )
        for name, scale in {"raw": col, "log": log1p}.items()
    ]
    return aggregate_to_rows(scored, metric_structs)


def backtest_store_errors(
    spark: SparkSession, input_dir: str, *, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Backtest the weekday-mean baseline on the last ``horizon_days`` and rank stores by error.

    ``error_rank`` 1 has the highest RMSLE. Stores with no scored rows get null error metrics
    and a null rank.
    """
    visits = InputTables(spark, input_dir)["air_visit_data"]
    is_training = col("visit_date") <= backtest_cutoff(visits, horizon_days)
    means = materialize_if_large(weekday_means(visits.where(is_training)))
    scored = with_forecast(visits.where(~is_training), Lookup(means, STORE_WEEKDAY_KEY))
    errors = scored.groupBy("air_store_id").agg(*forecast_error_metrics())
    order_by = [F.round("rmsle", _RANK_DECIMALS).desc_nulls_last(), "air_store_id"]
    ranked = with_row_number(errors, order_by, "error_rank")
    return ranked.withColumn(
        "error_rank", when(isnotnull("rmsle"), col("error_rank") + 1)
    )


def measured_vs_predicted(spark: SparkSession, input_dir: str) -> DataFrame:
    """Return scatter plot data comparing each visitor count with its store's weekday median."""
    visits = with_weekday(
        filter_labelled_visits(InputTables(spark, input_dir)["air_visit_data"])
    )
    medians = exact_summary(visits, STORE_WEEKDAY_KEY, "visitors").select(
        *STORE_WEEKDAY_KEY, col("median_visitors").alias("predicted")
    )
    points = join_lookups(
        metrics.with_identity_line(visits, "visitors"),
        Lookup(materialize_if_large(medians), STORE_WEEKDAY_KEY),
    )
    return points.select(
        *STORE_DAY_KEY,
        col("visitors").alias("measured"),
        "predicted",
        (col("visitors") - col("predicted")).alias("residual"),
        "line_min",
        "line_max",
    )


def _weighted_mean(value: Column) -> Column:
    return F.sum(value.cast("double") * col(FREQUENCY_COLUMN)) / F.sum(FREQUENCY_COLUMN)


def baseline_statistic_search(
    spark: SparkSession, input_dir: str, *, folds: int = NUM_FOLDS
) -> DataFrame:
    """Rank the candidate weekday statistics by cross-validation over contiguous time folds.

    Each fold is scored by negative mean squared error. If a store and weekday pair is missing from
    the training folds, the forecast falls back to their overall mean.
    """
    visits = filter_labelled_visits(InputTables(spark, input_dir)["air_visit_data"])
    group_keys = [*STORE_WEEKDAY_KEY, "fold"]
    held_out = materialize(
        with_weekday(with_time_folds(visits, folds))
        .groupBy(*group_keys, "visitors")
        .agg(count("*").alias(FREQUENCY_COLUMN))
    )
    training = dense_grid(
        held_out.withColumnRenamed("fold", "origin"), "fold", range(folds)
    )
    training = training.where(col("origin") != col("fold"))
    is_narrow_range = has_narrow_range(held_out, "visitors")
    summary = summarize_histogram(training, group_keys, "visitors", is_narrow_range)
    overall_means = training.groupBy("fold").agg(
        _weighted_mean(col("visitors")).alias("overall_mean")
    )

    scored = join_lookups(held_out, Lookup(materialize_if_large(summary), group_keys))
    errors = [
        col("visitors") - coalesce(f"{statistic}_visitors", "overall_mean")
        for statistic in STATISTICS
    ]
    fold_scores = (
        scored.join(
            broadcast(overall_means), "fold"
        )  # Safe to broadcast: one row per fold
        .groupBy("fold")
        .agg(
            *[
                (-_weighted_mean(e * e)).alias(name)
                for name, e in zip(STATISTICS, errors)
            ]
        )
        .collect()
    )
    trials = rank_trials(
        [{"statistic": name} for name in STATISTICS],
        [[fold[name] for fold in fold_scores] for name in STATISTICS],
    )
    return literal_table(
        spark,
        [(t.candidate["statistic"], t.mean_score, t.std_score, t.rank) for t in trials],
        "candidate string, mean_score double, std_score double, score_rank int",
    )
