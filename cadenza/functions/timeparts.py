"""Epoch-millisecond conversions and calendar parts, free of any time zone.

The log stamps events in epoch milliseconds (UTC).  Every conversion here goes
through ``TIMESTAMP_NTZ`` arithmetic, so results never depend on the session
time zone, daylight-saving gaps or the 2038 boundary.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from cadenza.schemas import WHOLE


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch() -> Column:
    return F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'")


def ms_to_timestamp(ms: Column | str) -> Column:
    """Epoch milliseconds to a zone-free timestamp, milliseconds kept."""
    return F.timestamp_add("MILLISECOND", _col(ms), epoch())


def ms_to_second(ms: Column | str) -> Column:
    """Epoch milliseconds to a zone-free timestamp truncated to the second.

    The seconds are ``ts div 1000``: integral division truncating toward zero,
    computed in decimal so that no value loses precision.
    """
    seconds = (_col(ms).cast("decimal(20,0)") / F.lit(1000)).cast("long")
    return F.timestamp_add("SECOND", seconds, epoch())


def utc_day(ms: Column | str) -> Column:
    """Calendar date of epoch milliseconds read as UTC."""
    return ms_to_timestamp(ms).cast("date")


def weekday_sunday0(ts: Column | str) -> Column:
    """Day of week with Sunday 0 through Saturday 6."""
    return F.dayofweek(_col(ts)) - F.lit(1)


def time_parts(ts: Column | str) -> list[Column]:
    """The six calendar parts of the time dimension, as DECIMAL(18,0).

    ``week`` is the ISO-8601 week number while ``year`` is the calendar year,
    so 2018-12-31 is week 1 of year 2018.
    """
    t = _col(ts)
    return [
        F.hour(t).cast(WHOLE).alias("hour"),
        F.dayofmonth(t).cast(WHOLE).alias("day"),
        F.weekofyear(t).cast(WHOLE).alias("week"),
        F.month(t).cast(WHOLE).alias("month"),
        F.year(t).cast(WHOLE).alias("year"),
        weekday_sunday0(t).cast(WHOLE).alias("weekday"),
    ]
