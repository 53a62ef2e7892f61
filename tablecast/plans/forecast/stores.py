"""Store features: encoded genre and area, location, and visitor statistics per weekday."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from tablecast.functions.dates import WEEKDAYS
from tablecast.operators.columns import nans_to_null, union_all
from tablecast.operators.joins import dense_grid
from tablecast.operators.summaries import exact_summary, summary_columns
from tablecast.plans.forecast.requests import get_valid_requests
from tablecast.plans.reservations.totals import SYSTEM_SUFFIXES
from tablecast.plans.visits.history import STORE_WEEKDAY_KEY, with_weekday
from tablecast.preprocessing.encoding import (
    CategoryEncoderModel,
    CategoryEncoder,
    assign_codes,
    get_distinct_categories,
)
from tablecast.session import map_concurrently, run_concurrently
from tablecast.sources.inputs import InputTables
from tablecast.sources.scratch import materialize
from tablecast.sources.workspace import Workspace

PROFILE_TABLE = "store_weekday_profile"
STORE_ATTRIBUTE_COLUMNS = ["genre_code", "area_code", "latitude", "longitude"]
PROFILE_FEATURES = [*summary_columns("visitors"), *STORE_ATTRIBUTE_COLUMNS]


class StoreProfile(NamedTuple):
    """One row per store and weekday, with the fitted genre and area encoder."""

    rows: DataFrame
    codes: CategoryEncoderModel


def build_store_profile(
    requests: DataFrame, visits: DataFrame, store_info: DataFrame
) -> StoreProfile:
    """Build the weekday profile of each store in ``requests``. Missing values stay null.

    Genres and areas are encoded in lexicographic order over these stores only. Statistics are
    aggregated before the join to the grid, so a weekday without history has a null count, not 0.
    """
    attributes = nans_to_null(store_info).withColumnsRenamed(
        {"air_genre_name": "genre", "air_area_name": "area"}
    )
    stores = (
        requests.select("air_store_id")
        .distinct()
        .join(attributes, "air_store_id", "left")
    )

    def build_weekday_stats() -> DataFrame:
        summary = exact_summary(with_weekday(visits), STORE_WEEKDAY_KEY, "visitors")
        return materialize(
            dense_grid(stores, "dow", WEEKDAYS).join(summary, STORE_WEEKDAY_KEY, "left")
        )

    weekday_stats, encoder = run_concurrently(
        visits.sparkSession,
        build_weekday_stats,
        lambda: CategoryEncoder(["genre", "area"], unknown=None).fit(stores),
    )
    encoded_df = encoder.transform(weekday_stats).select(
        *STORE_WEEKDAY_KEY, *PROFILE_FEATURES
    )
    return StoreProfile(encoded_df, encoder)


def refresh_profile_statistics(profile: DataFrame, visits: DataFrame) -> DataFrame:
    """Recompute the weekday statistics from ``visits``, keeping the stores and their attributes."""
    summary = exact_summary(with_weekday(visits), STORE_WEEKDAY_KEY, "visitors")
    refreshed_df = profile.select(*STORE_WEEKDAY_KEY, *STORE_ATTRIBUTE_COLUMNS).join(
        summary, STORE_WEEKDAY_KEY, "left"
    )
    return refreshed_df.select(*profile.columns)


def store_weekday_profile(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build seven weekday rows per requested store, with visitor statistics and store attributes.

    Writes the tables ``store_weekday_profile``, ``genre_codes`` and ``area_codes``.
    """
    inputs = InputTables(spark, input_dir)
    workspace = Workspace(spark, output_dir)
    requests = get_valid_requests(inputs["sample_submission"])
    profile = build_store_profile(
        requests, inputs["air_visit_data"], inputs["air_store_info"]
    )
    tables = {PROFILE_TABLE: profile.rows}
    tables |= {
        f"{name}_codes": profile.codes.table_for(name) for name in profile.codes.columns
    }
    return map_concurrently(
        spark, lambda name: workspace.write(name, tables[name]), tables
    )[0]


def store_category_codes(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Encode both booking systems' genres and areas in lexicographic order, with store counts.

    Writes the table ``store_category_codes``.
    """
    inputs = InputTables(spark, input_dir)
    categories = union_all(
        get_distinct_categories(
            inputs[f"{system}_store_info"],
            [f"{system}_genre_name", f"{system}_area_name"],
        )
        for system in SYSTEM_SUFFIXES
    )
    codes = assign_codes(categories).withColumnRenamed("row_count", "store_count")
    return Workspace(spark, output_dir).write("store_category_codes", codes)
