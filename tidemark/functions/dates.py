"""Calendar expressions on zone-free dates.

Weeks run Monday to Sunday.  ``date_trunc``-style helpers are used instead
of ``window``, whose 7-day windows start on Thursdays and which has no
calendar months.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# interval_type codes of the period-average table: week, month, year.
WEEK, MONTH, YEAR = 2, 3, 4


def _c(col):
    return F.col(col) if isinstance(col, str) else col


def week_start(d) -> Column:
    return F.trunc(_c(d), "week")


def week_end(d) -> Column:
    return F.date_add(F.trunc(_c(d), "week"), 6)


def month_start(d) -> Column:
    return F.trunc(_c(d), "month")


def month_end(d) -> Column:
    return F.last_day(_c(d))


def year_start(d) -> Column:
    return F.trunc(_c(d), "year")


def year_end(d) -> Column:
    return F.make_date(F.year(_c(d)), F.lit(12), F.lit(31))


def period_starts(d) -> Column:
    """Array of (interval_type, period start) for the week, month and year of ``d``."""
    d = _c(d)
    return F.array(
        F.struct(F.lit(WEEK).alias("interval_type"), week_start(d).alias("date")),
        F.struct(F.lit(MONTH).alias("interval_type"), month_start(d).alias("date")),
        F.struct(F.lit(YEAR).alias("interval_type"), year_start(d).alias("date")),
    )


def epoch_days_to_date(n) -> Column:
    """Epoch day number (day 0 = 1970-01-01) to a DATE, with no time zone."""
    return F.date_from_unix_date(_c(n))


def date_text(d) -> Column:
    return F.date_format(_c(d), "yyyy-MM-dd")


def parse_date_text(s) -> Column:
    """``yyyy-MM-dd`` text to a DATE; an invalid date such as 2021-02-30 is null."""
    return F.try_to_date(_c(s), "yyyy-MM-dd")


def utc_midnight(d) -> Column:
    """The instant of 00:00 UTC on date ``d``."""
    return F.timestamp_seconds(F.unix_date(_c(d)).cast("long") * 86400)


def date_at_offset(epoch_ms, offset: str = "+08:00") -> Column:
    """Calendar date of an epoch-millisecond instant at a fixed UTC offset.

    Computed on the epoch value itself, so the session time zone plays no part.
    """
    sign = -1 if offset.startswith("-") else 1
    hh, mm = offset.lstrip("+-").split(":")
    shift_ms = sign * (int(hh) * 3600 + int(mm) * 60) * 1000
    days = F.floor((_c(epoch_ms) + F.lit(shift_ms)) / F.lit(86400000)).cast("int")
    return F.date_from_unix_date(days)


def utc_day(epoch_ms) -> Column:
    """UTC calendar date of an epoch-millisecond instant (zone-independent)."""
    return date_at_offset(epoch_ms, "+00:00")


def utc_hour(epoch_ms) -> Column:
    """Start of the UTC hour holding an epoch-millisecond instant."""
    ms = _c(epoch_ms)
    return F.timestamp_millis(ms - F.pmod(ms, F.lit(3600000)))


def hour_of(ts) -> Column:
    """Start of the UTC hour holding a timestamp (zone-independent)."""
    us = F.unix_micros(_c(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(3600 * 1000000)))


def day_of(ts) -> Column:
    """UTC calendar date of a timestamp (zone-independent)."""
    return F.date_from_unix_date(F.floor(F.unix_micros(_c(ts)) / F.lit(86400 * 1000000)).cast("int"))
