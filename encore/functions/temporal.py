"""Time helpers.  Every result is a UTC wall-clock value that does not depend
on the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from encore.functions.text import _col


def _epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def epoch_millis_to_timestamp(c) -> Column:
    """Epoch milliseconds (UTC) to a ``timestamp_ntz`` holding the UTC wall clock."""
    return F.timestamp_add("MILLISECOND", _col(c), _epoch())


def utc_date(c) -> Column:
    """Calendar date of a ``timestamp_ntz``."""
    return _col(c).cast("date")


def weekday_flag(c) -> Column:
    """True Monday to Friday, false on Saturday and Sunday (dayofweek is 1 on Sunday)."""
    return F.dayofweek(_col(c)).between(2, 6)


def calendar_parts(c) -> dict[str, Column]:
    """The time dimension's columns derived from one timestamp.

    ``week`` is the ISO 8601 week number while ``year`` is the calendar year of
    the date, so 2018-12-31 falls in week 1 of 2018.
    """
    ts = _col(c)
    return {
        "hour": F.hour(ts).cast("smallint"),
        "day": F.dayofmonth(ts).cast("smallint"),
        "week": F.weekofyear(ts).cast("smallint"),
        "month": F.month(ts).cast("smallint"),
        "year": F.year(ts).cast("smallint"),
        "weekday": weekday_flag(ts),
    }
