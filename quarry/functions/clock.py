"""Clock times stored as HHmm integers (830 is 08:30; 2400 is midnight)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def clock_minutes(hhmm: Column) -> Column:
    """Minutes after midnight of an HHmm value; 2400 means 0."""
    minutes = F.floor(hhmm / 100) * 60 + F.pmod(hhmm, F.lit(100))
    return F.when(hhmm == 2400, F.lit(0)).otherwise(minutes).cast("int")


def clock_delay(scheduled: Column, actual: Column) -> Column:
    """Minutes from scheduled to actual clock time, in [-720, 719].

    Taken modulo a day and centred, so a departure shortly after midnight for
    a late-evening slot is a small positive delay, not a day early.
    """
    diff = clock_minutes(actual) - clock_minutes(scheduled) + 720
    return F.pmod(diff, F.lit(1440)) - 720


def valid_clock(hhmm: Column) -> Column:
    """True when an HHmm value is a real clock time (0..2400, minutes below 60)."""
    return hhmm.between(0, 2400) & (F.pmod(hhmm, F.lit(100)) < 60)
