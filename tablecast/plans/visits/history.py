"""Keys, sort order, calendar features and backtest cutoff for the visit history."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import asc, asc_nulls_last, col, date_sub, weekday

from tablecast.functions.dates import calendar_parts
from tablecast.operators.joins import Lookup, join_lookups
from tablecast.operators.ordering import top_n_rows
from tablecast.operators.sampling import assign_period_folds
from tablecast.preprocessing.encoding import CategoryEncoder
from tablecast.sources.inputs import InputTables

STORE_DAY_KEY = ["air_store_id", "visit_date"]
STORE_WEEKDAY_KEY = ["air_store_id", "dow"]
# The forecast horizon; backtests hold out the same number of days.
HORIZON_DAYS = 39


def chronological_sort_keys() -> list[Column]:
    """Return chronological sort keys under which only exact duplicate rows tie."""
    return [asc("visit_date"), asc("air_store_id"), asc_nulls_last("visitors")]


def with_time_folds(visits: DataFrame, folds: int) -> DataFrame:
    """Add ``fold``: contiguous in :func:`chronological_sort_keys` order, sizes within one row."""
    return assign_period_folds(
        visits, folds, "visit_date", chronological_sort_keys()[1:]
    )


def filter_labelled_visits(visits: DataFrame) -> DataFrame:
    """Return rows with a valid label, i.e. a non-negative visitor count."""
    return visits.where(col("visitors") >= 0)


def with_weekday(df: DataFrame) -> DataFrame:
    """Add ``dow``, the weekday of ``visit_date`` with Monday as 0."""
    return df.withColumn("dow", weekday("visit_date"))


def backtest_cutoff(visits: DataFrame, horizon_days: int) -> date | None:
    """Return the backtest's last training date as a constant, to allow predicate pushdown."""
    return visits.agg(date_sub(F.max("visit_date"), horizon_days)).first()[0]


def build_calendar_lookup(date_info: DataFrame) -> Lookup:
    """Build a date lookup of ``holiday_flg`` and ``day_of_week_code`` (encoded alphabetically)."""
    encoded = CategoryEncoder(["day_of_week"]).fit(date_info).transform(date_info)
    calendar_df = encoded.select(
        col("calendar_date").alias("visit_date"),
        "holiday_flg",
        col("day_of_week_code").cast("int"),
    )
    return Lookup(calendar_df, ["visit_date"])


def visit_calendar_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Add date parts, the holiday flag and the encoded weekday name to every visit row.

    The last two are null for dates missing from ``date_info``.
    """
    inputs = InputTables(spark, input_dir)
    visits = inputs["air_visit_data"].withColumns(calendar_parts("visit_date"))
    return join_lookups(visits, build_calendar_lookup(inputs["date_info"]))


def visit_first_rows(
    spark: SparkSession, input_dir: str, *, count: int = 2000
) -> DataFrame:
    """Return the earliest visit rows, numbered from 0, for a preview or a quick trial fit."""
    return top_n_rows(
        InputTables(spark, input_dir)["air_visit_data"],
        chronological_sort_keys(),
        count,
    )
