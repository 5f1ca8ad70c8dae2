"""Scrape-time parsing, day and week buckets, and growth percentages."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 date and time: date, then 'T' or one space and HH:mm[:ss[.f{1,6}]],
# then an optional offset (Z, +hh, +hhmm, +hh:mm). A date alone is allowed.
ISO_TIMESTAMP = (
    r"^\d{4}-\d{2}-\d{2}"
    r"(?:[T ]\d{2}:\d{2}(?::\d{2}(?:\.\d{1,6})?)?(?:Z|[+-]\d{2}(?::?\d{2})?)?)?\z"
)


def _c(col) -> Column:
    return F.col(col) if isinstance(col, str) else col


def parse_scraped_at(col) -> Column:
    """Parse ISO-8601 text to a UTC timestamp; anything else gives NULL.

    The text is first checked against the strict ISO layout, so that the
    lenient string-to-timestamp cast cannot accept other layouts; the cast
    then rejects impossible dates (2024-02-30) by returning NULL. An offset
    converts the time to UTC; without one the time is read as UTC (session
    time zone).
    """
    text = _c(col)
    # The cast reads an offset only behind seconds.
    full = F.regexp_replace(text, r"^(.{10}[T ]\d{2}:\d{2})(?!:)", "$1:00")
    return F.when(text.rlike(ISO_TIMESTAMP), full.try_cast("timestamp"))


def post_date(ts) -> Column:
    """UTC calendar day of a timestamp."""
    return F.to_date(_c(ts))


def week_start(ts) -> Column:
    """Monday 00:00 UTC of the ISO week holding the timestamp."""
    return F.date_trunc("week", _c(ts))


def day_floor(as_of, days: int) -> Column:
    """00:00 UTC of ``as_of`` minus ``days`` days, as a timestamp."""
    if isinstance(as_of, (dt.date, dt.datetime)):
        as_of = as_of.isoformat()[:10]
    return F.to_timestamp(F.date_sub(F.to_date(F.lit(as_of)), days))


def growth_pct(current, previous) -> Column:
    """``(current - previous) / previous * 100`` rounded to 2 places, halves away from zero.

    Integer arithmetic keeps the rounding exact at any count size; the result
    is given as a double. NULL unless ``previous > 0``.
    """
    cur, prev = _c(current).cast("long"), _c(previous).cast("long")
    diff = cur - prev
    num = F.abs(diff) * F.lit(20000) + prev
    den = F.lit(2) * prev
    # Integer floor division: subtract the remainder, then divide exactly.
    hundredths = ((num - F.pmod(num, den)) / den).cast("long")
    # '/' on two longs divides as doubles; both operands are exact, so the
    # quotient is the double nearest to the exact decimal value.
    value = (F.signum(diff) * hundredths) / F.lit(100.0)
    return F.when(prev > 0, value.cast("double"))
