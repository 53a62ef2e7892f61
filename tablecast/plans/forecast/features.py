"""The sixteen features per store and day, computed identically for training and scoring."""

from __future__ import annotations

from dataclasses import dataclass, replace
from functools import cache, cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, to_date

from tablecast.functions.dates import calendar_parts
from tablecast.functions.numbers import log_count
from tablecast.operators.columns import MISSING, to_single_precision
from tablecast.operators.joins import Lookup, join_lookups
from tablecast.operators.summaries import exact_summary
from tablecast.plans.forecast.requests import (
    QUARANTINE_TABLE,
    get_malformed_requests,
    get_valid_requests,
)
from tablecast.plans.forecast.stores import (
    PROFILE_TABLE,
    PROFILE_FEATURES,
    build_store_profile,
)
from tablecast.plans.reservations.totals import (
    Reservations,
    reservation_measures,
    lead_powers,
    build_reservation_lookups,
)
from tablecast.plans.visits.history import (
    HORIZON_DAYS,
    STORE_DAY_KEY,
    STORE_WEEKDAY_KEY,
    backtest_cutoff,
    build_calendar_lookup,
    with_weekday,
)
from tablecast.session import run_concurrently
from tablecast.sources.inputs import InputTables
from tablecast.sources.scratch import materialize
from tablecast.sources.workspace import Workspace

RESERVATION_FEATURES = [
    "reserve_datetime_diff_x",
    "reserve_visitors_x",
    "reserve_datetime_diff_y",
    "reserve_visitors_y",
]
FEATURES = ["dow", "year", "month", *PROFILE_FEATURES, *RESERVATION_FEATURES]
CALENDAR_FEATURES = ["holiday_flg", "day_of_week_code"]
LEAD_POWER_FEATURES = [
    "lead_power_2_x",
    "lead_power_3_x",
    "lead_power_2_y",
    "lead_power_3_y",
]
FEATURE_INPUTS = (
    "air_visit_data",
    "air_store_info",
    "air_reserve",
    "hpg_reserve",
    "store_id_relation",
    "sample_submission",
)
TOTALS = "reservation_totals"
CALENDAR = "coded_calendar"


@dataclass(frozen=True)
class ExtraFeatures:
    """Optional features to include in addition to the sixteen standard ones."""

    calendar: bool = False
    lead_powers: bool = False

    def inputs(self) -> tuple[str, ...]:
        """Return the names of the input tables required by the enabled features."""
        return (*FEATURE_INPUTS, "date_info") if self.calendar else FEATURE_INPUTS


@dataclass(frozen=True)
class FeatureTables:
    """Stored lookup tables that provide the features for any store and day."""

    profile: DataFrame
    reservation_totals: DataFrame
    calendar: DataFrame | None = None

    @classmethod
    def build(
        cls,
        workspace: Workspace,
        requests: DataFrame,
        visits: DataFrame,
        store_info: DataFrame,
        reservations: Reservations,
        with_lead_powers: bool = False,
    ) -> FeatureTables:
        """Compute and write the tables, reusing any that are already complete in the workspace."""

        def build_profile() -> DataFrame:
            return build_store_profile(requests, visits, store_info).rows

        def build_totals() -> DataFrame:
            power_measures = lead_powers() if with_lead_powers else {}
            return reservations.daily_totals(reservation_measures() | power_measures)

        tables = run_concurrently(
            workspace.spark,
            lambda: workspace.write_once(PROFILE_TABLE, build_profile),
            lambda: workspace.write_once(TOTALS, build_totals, ["source"]),
        )
        return cls(*tables)

    @classmethod
    def from_inputs(
        cls,
        workspace: Workspace,
        inputs: InputTables,
        extras: ExtraFeatures = ExtraFeatures(),
    ) -> FeatureTables:
        """Build the feature tables from the full input tables. See :meth:`build`."""
        requests = get_valid_requests(inputs["sample_submission"])
        reservations = Reservations.read(inputs)
        visits = inputs["air_visit_data"]
        store_info = inputs["air_store_info"]
        tables = cls.build(
            workspace, requests, visits, store_info, reservations, extras.lead_powers
        )
        if not extras.calendar:
            return tables
        calendar = workspace.write_once(
            CALENDAR, lambda: build_calendar_lookup(inputs["date_info"]).table
        )
        return replace(tables, calendar=calendar)

    @classmethod
    def load(cls, workspace: Workspace) -> FeatureTables:
        """Load the tables written by an earlier job."""
        has_calendar = workspace.has(CALENDAR) and workspace.from_one_run(
            PROFILE_TABLE, CALENDAR
        )
        calendar = workspace.read(CALENDAR) if has_calendar else None
        return cls(workspace.read(PROFILE_TABLE), workspace.read(TOTALS), calendar)

    @property
    def features(self) -> list[str]:
        """:data:`FEATURES`, followed by any extra features available in these tables."""
        has_lead_powers = "lead_power_2" in self.reservation_totals.columns
        calendar_features = CALENDAR_FEATURES if self.calendar is not None else []
        return [
            *FEATURES,
            *calendar_features,
            *(LEAD_POWER_FEATURES if has_lead_powers else []),
        ]

    @cached_property
    def _lookups(self) -> list[Lookup]:
        # Cached so that each table's size is measured only once across all scored batches.
        calendar_lookups = (
            [Lookup(self.calendar, ["visit_date"])] if self.calendar is not None else []
        )
        reservation_lookups = build_reservation_lookups(self.reservation_totals)
        return [
            Lookup(self.profile, STORE_WEEKDAY_KEY),
            *reservation_lookups,
            *calendar_lookups,
        ]

    def _looked_up(self, df: DataFrame, lookups: list[Lookup]) -> DataFrame:
        joined_df = join_lookups(df.withColumns(calendar_parts("visit_date")), *lookups)
        filled_df = joined_df.fillna(MISSING, self.features).select(
            *df.columns, *self.features
        )
        return to_single_precision(filled_df, self.features)

    def with_features(self, df: DataFrame) -> DataFrame:
        """Add feature columns to rows with a store and a date, filling missing features with -1.

        Date-keyed lookups that are too large to broadcast are filtered to the date range of ``df``.
        """

        @cache
        def get_date_filter() -> Column:
            min_date, max_date = df.agg(
                F.min("visit_date"), F.max("visit_date")
            ).first()
            return col("visit_date").between(min_date, max_date)

        def filter_to_date_range(lookup: Lookup) -> Lookup:
            if "visit_date" not in lookup.keys or lookup.is_small:
                return lookup
            return lookup.where(get_date_filter())

        return self._looked_up(
            df, [filter_to_date_range(lookup) for lookup in self._lookups]
        )

    def history(self, visits: DataFrame) -> DataFrame:
        """Return the visits with their features and ``label``, the log visitor count."""
        labelled = visits.withColumn("label", log_count(col("visitors")))
        return self._looked_up(labelled, self._lookups)

    def requests(self, requests: DataFrame) -> DataFrame:
        """Return the valid requests with their store, date and features."""
        return self.with_features(get_valid_requests(requests))


def forecast_history_features(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the training table: every visit row with its log label and sixteen features.

    Only requested stores are profiled, so other stores get -1 for the profile features. Writes the
    table ``history_features``, and fails if the lookup joins change the row count.
    """
    inputs = InputTables(spark, input_dir)
    workspace = Workspace(spark, output_dir)
    visits = inputs["air_visit_data"]
    tables, expected_rows = run_concurrently(
        spark, lambda: FeatureTables.from_inputs(workspace, inputs), visits.count
    )
    table = workspace.table("history_features")
    table.replace(tables.history(visits), expected_rows=expected_rows)
    return table.read()


def forecast_request_features(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Build the scoring table: every valid request with the same features as the training table.

    Only reservations in the requested date range are read. Writes the tables
    ``request_features`` and ``malformed_requests``.
    """
    inputs = InputTables(spark, input_dir)
    workspace = Workspace(spark, output_dir)
    requests = get_valid_requests(inputs["sample_submission"])

    def write_features() -> DataFrame:
        date_range = requests.agg(F.min("visit_date"), F.max("visit_date")).first()
        reservations = Reservations.read(inputs).where(
            to_date("visit_datetime").between(*date_range)
        )
        visits = inputs["air_visit_data"]
        store_info = inputs["air_store_info"]
        tables = FeatureTables.build(
            Workspace(spark), requests, visits, store_info, reservations
        )
        return workspace.write("request_features", tables.with_features(requests))

    malformed = get_malformed_requests(inputs["sample_submission"])
    features, _ = run_concurrently(
        spark, write_features, lambda: workspace.write(QUARANTINE_TABLE, malformed)
    )
    return features


def forecast_extra_features(spark: SparkSession, input_dir: str) -> DataFrame:
    """Build the optional features for every store and day in the history or the requests.

    These are the holiday flag, the encoded weekday name and the summed powers of the lead time per
    booking system; missing values are -1. Join the result to a feature table on store and date.
    """
    inputs = InputTables(spark, input_dir)
    request_keys = get_valid_requests(inputs["sample_submission"]).select(
        *STORE_DAY_KEY
    )
    store_days = (
        inputs["air_visit_data"].select(*STORE_DAY_KEY).union(request_keys).distinct()
    )
    calendar, lead_power_totals = run_concurrently(
        spark,
        lambda: build_calendar_lookup(inputs["date_info"]),
        lambda: materialize(Reservations.read(inputs).daily_totals(lead_powers())),
    )
    return join_lookups(
        store_days, calendar, *build_reservation_lookups(lead_power_totals)
    ).fillna(MISSING)


def forecast_backtest_features(
    spark: SparkSession, input_dir: str, *, horizon_days: int = HORIZON_DAYS
) -> DataFrame:
    """Build point-in-time features for the last ``horizon_days`` of the history.

    To prevent label leakage, the weekday statistics and reserved visitor totals use only visits and
    reservations known at the cutoff. Missing features are -1.
    """
    inputs = InputTables(spark, input_dir)
    visits = with_weekday(inputs["air_visit_data"])
    cutoff = backtest_cutoff(visits, horizon_days)
    train_df = visits.where((col("visit_date") <= cutoff) & isnotnull("visitors"))
    reservations = (
        Reservations.read(inputs).booked_by(cutoff).where(isnotnull("reserve_visitors"))
    )
    weekday_stats, reservation_totals = run_concurrently(
        spark,
        lambda: materialize(exact_summary(train_df, STORE_WEEKDAY_KEY, "visitors")),
        lambda: materialize(
            reservations.where(to_date("visit_datetime") > cutoff).daily_totals(
                {"reserve_visitors": col("reserve_visitors")}
            )
        ),
    )
    test_df = visits.where(col("visit_date") > cutoff)
    features_df = join_lookups(
        test_df,
        Lookup(weekday_stats, STORE_WEEKDAY_KEY),
        *build_reservation_lookups(reservation_totals),
    )
    return features_df.fillna(MISSING, features_df.drop(*test_df.columns).columns)
