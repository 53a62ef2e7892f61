"""Calendar parts and booking lead times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import datediff, month, to_date, weekday, year

WEEKDAYS = range(7)


def calendar_parts(date: Column | str) -> dict[str, Column]:
    """Return ``dow`` (Monday is 0), ``year`` and ``month`` expressions for ``withColumns``."""
    return {"dow": weekday(date), "year": year(date), "month": month(date)}


def days_between(start: Column | str, end: Column | str) -> Column:
    """Count calendar days from ``start`` to ``end``: 23:00 to 01:00 the next day is one day."""
    return datediff(to_date(end), to_date(start))
