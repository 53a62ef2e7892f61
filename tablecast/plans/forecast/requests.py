"""Parsing of forecast requests, whose IDs have the form ``<system>_<store>_<yyyy-MM-dd>``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, isnotnull, when

from tablecast.functions.dates import calendar_parts
from tablecast.functions.parsing import parse_as
from tablecast.functions.text import leading_parts, split_part
from tablecast.sources.inputs import InputTables

QUARANTINE_TABLE = "malformed_requests"


def _parse_request_date() -> Column:
    return parse_as(split_part(col("id"), "_", 2), "date")


def _parse_request_store_id() -> Column:
    return leading_parts(col("id"), "_", 2)


def get_valid_requests(requests: DataFrame) -> DataFrame:
    """Return the ``id``, store and date of requests whose third ID segment is a valid date."""
    return requests.select(
        "id",
        _parse_request_store_id().alias("air_store_id"),
        _parse_request_date().alias("visit_date"),
    ).where(isnotnull("visit_date"))


def get_malformed_requests(requests: DataFrame) -> DataFrame:
    """Return the IDs rejected by :func:`get_valid_requests`."""
    return requests.where(_parse_request_date().isNull()).select("id")


def parse_requests(requests: DataFrame) -> DataFrame:
    """Return every ``id`` with an ``is_valid`` flag and, if valid, its store and date."""
    is_valid = isnotnull("visit_date")
    return requests.withColumn("visit_date", _parse_request_date()).select(
        "id",
        is_valid.alias("is_valid"),
        when(is_valid, _parse_request_store_id()).alias("air_store_id"),
        "visit_date",
    )


def request_id_parse(spark: SparkSession, input_dir: str) -> DataFrame:
    """Parse every request ID into store, date and calendar parts, flagging malformed IDs.

    Segments after the date are ignored.
    """
    parsed = parse_requests(InputTables(spark, input_dir)["sample_submission"])
    return parsed.withColumns(calendar_parts("visit_date"))
