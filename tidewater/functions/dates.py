"""Date and time Column helpers.

All parsing uses the ``try_`` forms so a malformed value becomes NULL instead of
failing the job (ANSI mode raises on bad casts).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Month/day/year with one- or two-digit month and day, and hour:minute.
SALES_DATE_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}\z"
SALES_TIME_PATTERN = r"^[0-9]{1,2}:[0-9]{2}\z"
# Year-month-day with a four-digit year and one- or two-digit month and day.
ISO_DAY_PATTERN = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}\z"

# The three long English renderings of a date.
LONG_DATE_STYLES = ("EEEE, MMMM d, yyyy", "EEEE, dd.MM.yy", "EEEE, dd MMMM yyyy")


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sales_datetime(date_col="date", time_col="time") -> Column:
    """Instant of a ``M/d/yyyy`` date plus an ``H:mm`` time; NULL unless both parse
    and form a real calendar date and clock time."""
    d, t = _col(date_col), _col(time_col)
    ok = d.rlike(SALES_DATE_PATTERN) & t.rlike(SALES_TIME_PATTERN)
    return F.when(ok, F.try_to_timestamp(F.concat_ws(" ", d, t), F.lit("M/d/yyyy H:mm")))


def parse_iso_day(c) -> Column:
    """A real Gregorian date written ``yyyy-M-d`` (the whole value); else NULL.

    ``try_to_date`` with an explicit pattern is used rather than a cast, which would
    accept a bare year such as ``2021``."""
    c = _col(c)
    return F.when(c.rlike(ISO_DAY_PATTERN), F.try_to_date(c, "yyyy-M-d"))


def day_range(start, end) -> Column:
    """Inclusive ascending list of the days from ``start`` to ``end`` (dates).

    Empty when either bound is NULL or the range is reversed; ``sequence`` alone would
    count down for a reversed range."""
    s, e = _col(start), _col(end)
    empty = F.array().cast("array<date>")
    return F.when(
        s.isNotNull() & e.isNotNull() & (s <= e),
        F.sequence(s, e, F.expr("INTERVAL 1 DAY")),
    ).otherwise(empty)


def long_date_styles(c) -> list[Column]:
    """The date rendered in each of ``LONG_DATE_STYLES``, English names."""
    c = _col(c)
    return [F.date_format(c, style) for style in LONG_DATE_STYLES]


def month_start(ts) -> Column:
    """Midnight of the first day of the timestamp's month."""
    return F.date_trunc("month", _col(ts))


def utc_text(ts) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` plus a fraction without trailing zeros when the
    microseconds are non-zero (the session time zone must be UTC)."""
    ts = _col(ts)
    base = F.date_format(ts, "yyyy-MM-dd HH:mm:ss")
    frac = F.regexp_replace(F.date_format(ts, "SSSSSS"), "0+$", "")
    return F.when(ts.isNull(), F.lit(None).cast("string")).when(
        frac == "", base
    ).otherwise(F.concat(base, F.lit("."), frac))
