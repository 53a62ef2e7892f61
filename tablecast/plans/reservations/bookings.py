"""Reports on the ``hpg`` reservations, the largest and most skewed input."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    isnotnull,
    lit,
    percentile_approx,
    weekday,
    when,
    zeroifnull,
)

from tablecast.functions.dates import WEEKDAYS
from tablecast.operators.joins import dense_grid
from tablecast.operators.sampling import stable_holdout_split
from tablecast.operators.summaries import exact_summary
from tablecast.plans.reservations.totals import lead_time_days
from tablecast.plans.visits.splits import SEED, VALIDATION_SPLIT, VALIDATION_FRACTION
from tablecast.sources.inputs import InputTables

_HPG_STORE_WEEKDAY_KEY = ["hpg_store_id", "dow"]
# Bounds the rank error of an approximate median to 1/1,000 of the group's row count.
MEDIAN_ACCURACY = 1000


def _get_weekday_lead_times(bookings: DataFrame) -> DataFrame:
    return bookings.where(isnotnull("visit_datetime")).select(
        "hpg_store_id",
        weekday("visit_datetime").alias("dow"),
        lead_time_days().alias("lead"),
    )


def booking_weekday_profile(spark: SparkSession, input_dir: str) -> DataFrame:
    """Profile booking lead times per store and visit weekday, with exact medians.

    Every store gets all seven weekdays; a weekday without reservations has null statistics.
    """
    bookings = InputTables(spark, input_dir)["hpg_reserve"]
    grid = dense_grid(bookings.select("hpg_store_id").distinct(), "dow", WEEKDAYS)
    # Lead times are whole days, so the date range bounds their cardinality.
    summary = exact_summary(
        _get_weekday_lead_times(bookings), _HPG_STORE_WEEKDAY_KEY, "lead", narrow=True
    )
    return grid.join(summary, _HPG_STORE_WEEKDAY_KEY, "left")


def booking_median_approx(spark: SparkSession, input_dir: str) -> DataFrame:
    """Estimate the median lead time per store and weekday in one shuffle of small sketches.

    The estimate is a lead time observed in the group. Count, minimum and maximum are exact.
    """
    lead_times = _get_weekday_lead_times(
        InputTables(spark, input_dir)["hpg_reserve"]
    ).where(isnotnull("lead"))
    return lead_times.groupBy(*_HPG_STORE_WEEKDAY_KEY).agg(
        count("*").alias("count_observations"),
        F.min("lead").alias("min_lead"),
        percentile_approx("lead", 0.5, MEDIAN_ACCURACY).alias("median_lead"),
        F.max("lead").alias("max_lead"),
    )


def crosswalk_coverage(spark: SparkSession, input_dir: str) -> DataFrame:
    """Report per genre how many stores, reservations and guests the store id mapping covers.

    The forecast uses only stores mapped to an ``air`` id; they are counted in the ``mapped_``
    columns. Stores of unknown genre are grouped into one row.
    """
    inputs = InputTables(spark, input_dir)
    mapped_stores = inputs["store_id_relation"].select(
        "hpg_store_id", lit(True).alias("is_mapped")
    )
    store_totals = (
        inputs["hpg_reserve"]
        .groupBy("hpg_store_id")
        .agg(
            count("*").alias("reservations"), F.sum("reserve_visitors").alias("guests")
        )
        .join(inputs["hpg_store_info"], "hpg_store_id", "left")
        .join(mapped_stores.distinct(), "hpg_store_id", "left")
    )
    measures = {
        "stores": lit(1),
        "reservations": col("reservations"),
        "guests": zeroifnull("guests"),
    }
    measures |= {
        f"mapped_{name}": when(col("is_mapped"), measure).otherwise(0)
        for name, measure in measures.items()
    }
    genre_totals = store_totals.groupBy("hpg_genre_name").agg(
        *[F.sum(measure).alias(name) for name, measure in measures.items()]
    )
    return genre_totals.withColumn(
        "mapped_share", col("mapped_reservations") / col("reservations")
    )


def reservation_holdout_approx(
    spark: SparkSession,
    input_dir: str,
    *,
    fraction: float = VALIDATION_FRACTION,
    seed: int = SEED,
) -> DataFrame:
    """Hold out about ``fraction`` of the reservations; assignments are stable as more arrive."""
    bookings = InputTables(spark, input_dir)["hpg_reserve"]
    return stable_holdout_split(bookings, fraction, seed, held_out=VALIDATION_SPLIT)
