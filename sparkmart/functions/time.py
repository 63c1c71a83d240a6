"""Time conversion that never depends on the session or host time zone.

Raw exports store zone-less wall-clock values that are meant as UTC.  The clean layer
stores instants (``TimestampType``).  Every calendar part derived from an instant is
computed from epoch seconds, so results are the same whatever
``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def naive_to_utc(c: Column | str, zone: str = "UTC") -> Column:
    """Read a zone-less wall-clock value as an instant in ``zone``; drop the fraction of a second.

    NULL stays NULL.  The explicit zone makes the result independent of the session zone.
    """
    t = _col(c)
    return F.make_timestamp(
        F.year(t), F.month(t), F.dayofmonth(t), F.hour(t), F.minute(t), F.second(t), F.lit(zone)
    )


def date_to_utc(c: Column | str) -> Column:
    """A date becomes its midnight in UTC."""
    return F.timestamp_seconds(F.unix_date(_col(c)).cast("long") * SECONDS_PER_DAY)


def utc_offset(c: Column | str, zone: str) -> Column:
    """Signed seconds ``zone`` is ahead of UTC at the instant ``c`` (daylight saving included)."""
    t = _col(c)
    return (F.unix_seconds(F.from_utc_timestamp(t, zone)) - F.unix_seconds(t)).cast("int")


def utc_date(c: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    secs = F.unix_seconds(_col(c))
    return F.date_from_unix_date(F.floor(secs / SECONDS_PER_DAY).cast("int"))


def utc_hour(c: Column | str) -> Column:
    secs = F.unix_seconds(_col(c))
    return F.floor(F.pmod(secs, F.lit(SECONDS_PER_DAY)) / 3600).cast("int")


def utc_minute(c: Column | str) -> Column:
    secs = F.unix_seconds(_col(c))
    return F.floor(F.pmod(secs, F.lit(3600)) / 60).cast("int")


def utc_month_label(c: Column | str) -> Column:
    """'yyyy-MM' of an instant's UTC date."""
    return F.date_format(utc_date(c), "yyyy-MM")


def utc_date_key(c: Column | str) -> Column:
    """yyyyMMdd integer of an instant's UTC date."""
    d = utc_date(c)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def minutes_between(start: Column | str, end: Column | str) -> Column:
    """Whole elapsed seconds from start to end divided by 60, rounded toward zero.

    NULL when either end is NULL; negative values are kept.
    """
    secs = F.unix_seconds(_col(end)) - F.unix_seconds(_col(start))
    # '%' keeps the sign of the dividend, so this truncates toward zero.
    return ((secs - secs % 60) / 60).cast("long")
