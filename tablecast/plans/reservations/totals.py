"""Lead times and daily totals of both booking systems, keyed by ``air`` store id."""

from __future__ import annotations

from dataclasses import dataclass, replace
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    isnotnull,
    lit,
    to_date,
    when,
    zeroifnull,
)

from tablecast.functions.dates import days_between
from tablecast.functions.numbers import fractional_power
from tablecast.operators.columns import union_labelled
from tablecast.operators.joins import Lookup, join_lookups, fits_broadcast
from tablecast.plans.visits.history import STORE_DAY_KEY
from tablecast.sources.inputs import InputTables
from tablecast.sources.workspace import Workspace

TOTALS_KEY = ["source", *STORE_DAY_KEY]
# Each booking system's column suffix in the feature tables.
SYSTEM_SUFFIXES = {"air": "_x", "hpg": "_y"}
# Lead time exponents, which give extra weight to bookings made far in advance.
LEAD_EXPONENTS = {"lead_power_2": 2.1, "lead_power_3": 3.2}


def lead_time_days() -> Column:
    """Return the calendar days from booking to visit; negative if booked after the visit date."""
    return days_between("reserve_datetime", "visit_datetime")


def lead_powers() -> dict[str, Column]:
    """Raise the lead time to each of :data:`LEAD_EXPONENTS`; negative lead times yield null."""
    return {
        name: fractional_power(lead_time_days(), exponent)
        for name, exponent in LEAD_EXPONENTS.items()
    }


def reservation_measures() -> dict[str, Column]:
    """Return the measures that the forecast sums per store and day: lead time and guest count."""
    return {
        "reserve_datetime_diff": lead_time_days(),
        "reserve_visitors": col("reserve_visitors"),
    }


def union_reservations(air: DataFrame, hpg: DataFrame) -> DataFrame:
    """Union both systems' reservations, with ``source`` and the source system's ``store_id``."""
    return union_labelled(
        "source",
        {
            "air": air.withColumnRenamed("air_store_id", "store_id"),
            "hpg": hpg.withColumnRenamed("hpg_store_id", "store_id"),
        },
    )


@dataclass(frozen=True)
class Reservations:
    """Batch or streaming rows in the :func:`union_reservations` schema, with the store id mapping.

    Rows are aggregated by source store id before being mapped to ``air`` ids. This avoids join
    skew: even the busiest store contributes one row per day instead of one per reservation.
    """

    rows: DataFrame
    relation: DataFrame

    @classmethod
    def combine(
        cls, air: DataFrame, hpg: DataFrame, relation: DataFrame
    ) -> Reservations:
        """Union both systems, dropping unmapped ``hpg`` stores early if that needs no shuffle."""
        if fits_broadcast(relation):
            hpg = hpg.join(broadcast(relation), "hpg_store_id", "left_semi")
        return cls(union_reservations(air, hpg), relation)

    @classmethod
    def read(cls, inputs: InputTables) -> Reservations:
        """Read the reservations from the input tables."""
        air = inputs["air_reserve"]
        hpg = inputs["hpg_reserve"]
        return cls.combine(air, hpg, inputs["store_id_relation"])

    def where(self, condition: Column) -> Reservations:
        """Filter the reservations by ``condition``."""
        return replace(self, rows=self.rows.where(condition))

    def booked_by(self, cutoff_date: date | None) -> Reservations:
        """Filter to reservations made on or before ``cutoff_date``."""
        return self.where(to_date("reserve_datetime") <= cutoff_date)

    def totals_by_own_id(self, measures: dict[str, Column]) -> DataFrame:
        """Sum each measure per system, ``store_id`` and visit date, treating nulls as 0."""
        return (
            self.rows.where(isnotnull("visit_datetime"))
            .groupBy(
                "source", "store_id", to_date("visit_datetime").alias("visit_date")
            )
            .agg(
                *[
                    zeroifnull(F.sum(measure)).alias(name)
                    for name, measure in measures.items()
                ]
            )
        )

    def under_air_ids(self, totals: DataFrame) -> DataFrame:
        """Map the output of :meth:`totals_by_own_id` to ``air`` ids, dropping unmapped stores."""
        id_mapping = self.relation.select(
            lit("hpg").alias("source"),
            col("hpg_store_id").alias("store_id"),
            "air_store_id",
        )
        native_air_id = when(col("source") == "air", col("store_id"))
        return (
            totals.join(id_mapping, ["source", "store_id"], "left")
            .withColumn("air_store_id", coalesce(native_air_id, "air_store_id"))
            .where(isnotnull("air_store_id"))
            .select(*TOTALS_KEY, *totals.drop("store_id", *TOTALS_KEY).columns)
        )

    def daily_totals(self, measures: dict[str, Column] | None = None) -> DataFrame:
        """Sum each measure per system, ``air`` store and visit date.

        ``measures`` defaults to :func:`reservation_measures`.
        """
        return self.under_air_ids(
            self.totals_by_own_id(measures or reservation_measures())
        )


def build_reservation_lookups(totals: DataFrame) -> list[Lookup]:
    """Build one lookup of daily totals per system, keyed by store and day, with its suffix."""
    return [
        Lookup(
            totals.where(col("source") == source).drop("source"),
            STORE_DAY_KEY,
            suffix=suffix,
        )
        for source, suffix in SYSTEM_SUFFIXES.items()
    ]


def reservation_daily_rollup(
    spark: SparkSession, input_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sum the lead days and reserved guests per booking system, store and visit date.

    Excludes reservations without a visit time and those of ``hpg`` stores that have no ``air`` id.
    Writes the table ``reservation_totals``.
    """
    totals = Reservations.read(InputTables(spark, input_dir)).daily_totals()
    return Workspace(spark, output_dir).write("reservation_totals", totals, ["source"])


def reservation_lead_times(spark: SparkSession, input_dir: str) -> DataFrame:
    """Compute the lead time and its two powers per reservation, for stores with an ``air`` id."""
    inputs = InputTables(spark, input_dir)
    air_id_lookup = Lookup(inputs["store_id_relation"], ["hpg_store_id"], how="inner")
    reservations_by_source = {
        "air": inputs["air_reserve"],
        "hpg": join_lookups(inputs["hpg_reserve"], air_id_lookup),
    }
    return union_labelled("source", reservations_by_source).select(
        "source",
        "air_store_id",
        to_date("visit_datetime").alias("visit_date"),
        to_date("reserve_datetime").alias("reserve_date"),
        "reserve_visitors",
        lead_time_days().alias("lead_days"),
        *[power.alias(name) for name, power in lead_powers().items()],
    )
