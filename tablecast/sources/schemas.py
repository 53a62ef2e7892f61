"""Schema definitions for all input tables."""

from __future__ import annotations

from pyspark.sql.types import (
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TEXT = StringType()
_INT = IntegerType()
_LONG = LongType()
_DOUBLE = DoubleType()
_DATE, _TIME = DateType(), TimestampNTZType()


class InputError(ValueError):
    """Raised when an input is missing or lacks the required columns or types."""


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


_RESERVATION_FIELDS = {
    "visit_datetime": _TIME,
    "reserve_datetime": _TIME,
    "reserve_visitors": _LONG,
}
_LOCATION_FIELDS = {"latitude": _DOUBLE, "longitude": _DOUBLE}
_PASSENGER_FIELDS = {
    "pclass": _INT,
    "full_name": _TEXT,
    "sex": _TEXT,
    "age": _DOUBLE,
    "sibsp": _INT,
    "parch": _INT,
    "ticket": _TEXT,
    "fare": _DOUBLE,
    "cabin": _TEXT,
    "embarked": _TEXT,
}

SCHEMAS = {
    "air_visit_data": _build_schema(
        air_store_id=_TEXT, visit_date=_DATE, visitors=_LONG
    ),
    "air_store_info": _build_schema(
        air_store_id=_TEXT,
        air_genre_name=_TEXT,
        air_area_name=_TEXT,
        **_LOCATION_FIELDS,
    ),
    "hpg_store_info": _build_schema(
        hpg_store_id=_TEXT,
        hpg_genre_name=_TEXT,
        hpg_area_name=_TEXT,
        **_LOCATION_FIELDS,
    ),
    "air_reserve": _build_schema(air_store_id=_TEXT, **_RESERVATION_FIELDS),
    "hpg_reserve": _build_schema(hpg_store_id=_TEXT, **_RESERVATION_FIELDS),
    "store_id_relation": _build_schema(air_store_id=_TEXT, hpg_store_id=_TEXT),
    "sample_submission": _build_schema(id=_TEXT, visitors=_LONG),
    "date_info": _build_schema(
        calendar_date=_DATE, day_of_week=_TEXT, holiday_flg=_INT
    ),
    "passengers": _build_schema(passenger_id=_LONG, survived=_INT, **_PASSENGER_FIELDS),
    "new_passengers": _build_schema(passenger_id=_LONG, **_PASSENGER_FIELDS),
    "csv_lines": _build_schema(
        line_id=_LONG,
        feed=_TEXT,
        file_name=_TEXT,
        landed_at=_TIME,
        line_no=_INT,
        line_text=_TEXT,
    ),
}

FORECAST_INPUTS = (
    "air_visit_data",
    "air_store_info",
    "hpg_store_info",
    "air_reserve",
    "hpg_reserve",
    "store_id_relation",
    "sample_submission",
    "date_info",
)
