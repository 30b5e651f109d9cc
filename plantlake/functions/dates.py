"""Date and time expressions for the calendar dimension and period keys."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def year_end(c: Column) -> Column:
    """31 December of the year of a date."""
    return F.make_date(F.year(c), F.lit(12), F.lit(31))


def local_stamp(instant: Column, zone: str) -> Column:
    """Wall-clock time in ``zone`` of an instant, as TIMESTAMP_NTZ.

    The result does not depend on the session time zone; when daylight saving ends,
    one local hour occurs twice.
    """
    return F.convert_timezone(None, F.lit(zone), instant)


def month_key(c: Column) -> Column:
    """'yyyy-MM' text of a date or timestamp; NULL stays NULL."""
    return F.date_format(c, "yyyy-MM")
