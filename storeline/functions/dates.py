"""Date and time parsing and calendar attributes.

Parsing is strict: a value must have exactly the digit layout of its format
(two-digit day and month, four-digit year, ...) and name a real calendar day,
otherwise it becomes NULL. Timestamps are read as UTC; run jobs with the
session time zone set to UTC (see ``storeline.session``).
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from storeline.functions._util import as_col

CALENDAR_DATE_FORMAT = "dd-MM-yyyy"
ORDER_DATE_FORMAT = "yyyy-MM-dd"
# Order time layouts, tried in this order.
ORDER_TS_FORMATS = ("yyyy-MM-dd HH:mm:ss", "dd-MM-yyyy HH:mm")

WEEKEND_DAYS = ("Saturday", "Sunday")

_MICROS_PER_DAY = 86_400_000_000
_MICROS_PER_HOUR = 3_600_000_000


def format_shape(fmt: str) -> str:
    """Regular expression for the exact digit layout of a datetime pattern:
    each run of n pattern letters becomes n digits, other characters are literal."""
    parts = []
    for run in re.finditer(r"([A-Za-z])\1*|[^A-Za-z]+", fmt):
        text = run.group(0)
        parts.append(r"\d{%d}" % len(text) if text[0].isalpha() else re.escape(text))
    return "^" + "".join(parts) + "$"


def parse_date(c, fmt: str) -> Column:
    """Parse a date in exactly the layout ``fmt``; NULL otherwise."""
    c = as_col(c)
    return F.when(c.rlike(format_shape(fmt)), F.try_to_date(c, fmt))


def parse_timestamp(c, fmt: str) -> Column:
    """Parse a timestamp in exactly the layout ``fmt``; NULL otherwise."""
    c = as_col(c)
    return F.when(c.rlike(format_shape(fmt)), F.try_to_timestamp(c, F.lit(fmt)))


def parse_timestamp_multi(c, fmts: Sequence[str] = ORDER_TS_FORMATS) -> Column:
    """The first format that fits wins; NULL when none does."""
    c = as_col(c)
    return F.coalesce(*[parse_timestamp(c, f) for f in fmts])


def date_key(d) -> Column:
    """The date as the integer yyyyMMdd."""
    d = as_col(d)
    return F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)


def month_name(d) -> Column:
    """Full English month name ('March')."""
    return F.date_format(as_col(d), "MMMM")


def month_start(d) -> Column:
    """First day of the date's month."""
    return F.trunc(as_col(d), "month")


def weekend_flag(day_name) -> Column:
    """1 when the day name is exactly 'Saturday' or 'Sunday', else 0 (NULL included)."""
    return F.when(as_col(day_name).isin(*WEEKEND_DAYS), F.lit(1)).otherwise(F.lit(0))


def is_weekend_date(d) -> Column:
    """True when the calendar date falls on a Saturday or Sunday."""
    return F.dayofweek(as_col(d)).isin(1, 7)


def quarter_label(quarter, year) -> Column:
    """'Q3-2025'; '' when either part is NULL."""
    return F.coalesce(F.concat(F.lit("Q"), as_col(quarter), F.lit("-"), as_col(year)), F.lit(""))


def week_label(week, year) -> Column:
    """'Week5-2025' from the absolute week number, unpadded; '' when a part is NULL."""
    from storeline.functions.numbers import abs_value

    return F.coalesce(F.concat(F.lit("Week"), abs_value(week), F.lit("-"), as_col(year)), F.lit(""))


def utc_date(ts) -> Column:
    """Calendar day of an instant in UTC, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(as_col(ts)) / F.lit(_MICROS_PER_DAY)).cast("int"))


def hours_between(later, earlier) -> Column:
    """Whole hours from ``earlier`` to ``later``, rounded down."""
    diff = F.unix_micros(as_col(later)) - F.unix_micros(as_col(earlier))
    return F.floor(diff / F.lit(_MICROS_PER_HOUR))
