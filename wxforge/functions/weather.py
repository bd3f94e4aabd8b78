"""Weather unit conversions, time conversions and daily-page cell parsing."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from wxforge.functions.text import drop_last_char, strip_text

DEFAULT_TZ = "Asia/Shanghai"


def _half_even_int(c: Column) -> Column:
    return F.bround(c, 0).cast("int")


def fahrenheit_to_celsius(f: Column) -> Column:
    """(f - 32) / 1.8 in double precision, rounded half to even, as an integer."""
    return _half_even_int((f.cast("double") - F.lit(32.0)) / F.lit(1.8))


def mph_to_kmh(v: Column) -> Column:
    """v * 1.609344 in double precision, rounded half to even, as an integer."""
    return _half_even_int(v.cast("double") * F.lit(1.609344))


def wall_clock(value: dt.datetime) -> Column:
    """A wall-clock literal without zone; independent of the session and the Python process zones."""
    return F.lit(value.strftime("%Y-%m-%d %H:%M:%S.%f")).cast("timestamp_ntz")


def _ntz_epoch() -> Column:
    return wall_clock(dt.datetime(1970, 1, 1))


def epoch_to_local(seconds: Column, tz: str = DEFAULT_TZ) -> Column:
    """Epoch seconds to the wall-clock time of ``tz``, without a zone.

    Independent of the session time zone: the instant is built as UTC wall
    clock, then moved to ``tz``.
    """
    utc = F.timestamp_add("SECOND", seconds.cast("long"), _ntz_epoch())
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def instant_to_local(ts: Column, tz: str = DEFAULT_TZ) -> Column:
    """A zoned timestamp (an instant) as the wall-clock time of ``tz``."""
    utc = F.timestamp_add("MICROSECOND", F.unix_micros(ts), _ntz_epoch())
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc)


def hour_start(ts: Column) -> Column:
    """The start of a wall-clock hour.  ``date_trunc`` would read the time in the session's zone, where summer time skips hours."""
    return F.to_date(ts).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.hour(ts))


def wall_micros(ts: Column) -> Column:
    """Microseconds of a wall-clock time since 1970, for differences that the session's summer time must not change."""
    days = F.datediff(F.to_date(ts), F.lit("1970-01-01")).cast("long")
    seconds = (days * 24 + F.hour(ts)) * 3600 + F.minute(ts) * 60
    return seconds * 1_000_000 + (F.extract(F.lit("SECOND"), ts) * 1_000_000).cast("long")


def offset_time_to_local(s: Column) -> Column:
    """A minute-precision ISO time with an offset: the wall clock is kept, the offset dropped."""
    return F.left(s, F.lit(16)).try_cast("timestamp_ntz")


def date_cell(s: Column) -> Column:
    """A daily-page date cell: stripped, first space-separated token, read as year-month-day.

    Month and day may be unpadded; an impossible date such as February 30 is null.
    """
    token = F.split(strip_text(s), " ").getItem(0)
    return F.try_to_date(token, "yyyy-M-d")


def temperature_cell(s: Column) -> Column:
    """A daily-page temperature: stripped, last character dropped whatever it is, then an integer.

    So ``12℃`` gives 12, ``℃`` gives null and ``12`` gives 1.
    """
    return drop_last_char(strip_text(s)).try_cast("int")


def days_in_month(month: Column) -> Column:
    """Calendar days of the month that ``month`` falls in."""
    return F.dayofmonth(F.last_day(month))
