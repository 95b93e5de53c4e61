"""Date and time-of-day keys of the dimensional model."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def date_key(c: str | Column) -> Column:
    """``yyyymmdd`` of a date or timestamp as an integer (the calendar's ``sk_date``)."""
    d = F.to_date(_col(c))
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def minute_of_day(c: str | Column) -> Column:
    """``hour * 60 + minute`` of a timestamp; seconds are dropped (``sk_time_of_day``)."""
    ts = _col(c)
    return (F.hour(ts) * 60 + F.minute(ts)).cast("int")


def minute_floor(c: str | Column) -> Column:
    """A timestamp without time zone cut to its minute, computed from its fields so the session
    time zone plays no part."""
    ts = _col(c)
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.minute(ts), F.lit(0))


def month_start(c: str | Column) -> Column:
    """First day of the month of a date or timestamp."""
    return F.trunc(F.to_date(_col(c)), "month")


def key_date(c: str | Column) -> Column:
    """The date back from a ``yyyymmdd`` integer key."""
    return F.to_date(_col(c).cast("string"), "yyyyMMdd")


def ts_text(c: str | Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` text of a timestamp."""
    return F.date_format(_col(c), "yyyy-MM-dd HH:mm:ss")
