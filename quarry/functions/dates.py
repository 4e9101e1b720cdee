"""Dates and times from text.

With ANSI mode on, ``to_date`` raises on text that does not read; the
``try_`` forms give null instead, which is what a report over dirty input
wants. ``strict=True`` keeps the raising form for fail-fast loads.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-month-year dates as invoices carry them, e.g. '01-12-2010 8.26'.
INVOICE_DATE_FORMAT = "dd-MM-yyyy H.mm"
# The same with optional padding of day and month.
INVOICE_DATE_LOOSE_FORMAT = "d-M-yyyy H.mm"
# Month-first dates as flight files carry them, e.g. '4/5/2000' or '04/05/2000'.
MONTH_FIRST_FORMAT = "M/d/y"
# A leading day-month-year token with up to nine digits a part and a year from 1 to 9999.
_DAY_MONTH_YEAR = r"^\s*([0-9]{1,9}-[0-9]{1,9}-(?=0*[1-9])0{0,5}[0-9]{1,4})(?!\S)"


def parse_date(text: Column, pattern: str, strict: bool = False) -> Column:
    """Date from text in ``pattern``; null for text that does not read unless strict."""
    return F.to_date(text, pattern) if strict else F.try_to_date(text, pattern)


def parse_wall_clock(text: Column, pattern: str) -> Column:
    """Wall-clock timestamp (no zone) from text, null when it does not read."""
    readable = F.try_to_timestamp(text, F.lit(pattern)).isNotNull()
    return F.when(readable, F.to_timestamp_ntz(text, F.lit(pattern)))


def day_month_year(text: Column) -> Column:
    """Date from the first white-space separated token of ``text`` read as
    day-month-year with '-' between the parts, padding optional.

    '01-01-2010 9.00', '1-1-2010' and '01-01-2010' all give 2010-01-01. Anything
    else, impossible dates such as '31-02-2011' included, gives null. The text
    is read once: filters on the date repeat this expression for every line.
    """
    date = F.get(F.regexp_extract_all(text, F.lit(_DAY_MONTH_YEAR), F.lit(1)), F.lit(0))
    return F.try_to_date(date, "d-M-y")


def iso_week(date: Column) -> Column:
    """ISO-8601 week number (1-53); early January may belong to week 52 or 53."""
    return F.weekofyear(date)


def month_start(date: Column) -> Column:
    """First day of the date's month."""
    return F.trunc(date, "month")
