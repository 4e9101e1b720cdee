"""Web access logs in the combined log format.

    host ident user [dd/MMM/yyyy:HH:mm:ss +zzzz] "METHOD path PROTOCOL" status bytes "referrer" "agent"

A line is matched once: the pattern rewrites a matching line into its eleven
groups joined by a separator that no group can contain, and one split yields
them all. That is one regular-expression pass per line instead of one per
extracted field.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The combined log format, as the project's log job matches it (not anchored at
# the end). Groups: 1 host, 2 ident, 3 user, 4 time, 5 method, 6 path,
# 7 protocol, 8 status, 9 bytes, 10 referrer, 11 agent.
COMBINED_LOG_PATTERN = r'^(\S+) (\S+) (\S+) \[([\w:/]+\s[+\-]\d{4})\] "(\S+) (\S+) (\S+)" (\d{3}) (\S+) "(\S+)" "([^"]*)'

LOG_FIELDS = ("host", "ident", "user", "time", "method", "path", "protocol",
              "status", "bytes", "referrer", "agent")

# Time of a log line: day/English month abbreviation/year:clock and a UTC offset.
LOG_TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"

# Groups 1-10 hold no white space and group 4 only one character of it, so two
# line feeds never occur inside them; group 11 comes last and keeps the rest.
_SEPARATOR = "\n\n"
_PACK = _SEPARATOR.join(f"${i}" for i in range(1, 12))


def log_groups(line: Column) -> Column:
    """The eleven groups of a combined-format line as an array, or null when
    the line does not match."""
    packed = F.regexp_replace(line, COMBINED_LOG_PATTERN + r"[\s\S]*", _PACK)
    # A matching line always changes (its spaces become separators).
    return F.when(packed != line, F.split(packed, _SEPARATOR, 11))


def with_log_fields(lines: DataFrame, column: str = "value") -> DataFrame:
    """Add ``matched`` and one string column per group (null when unmatched)."""
    groups = log_groups(F.col(column))
    out = lines.withColumn("_g", groups)
    fields = out.select(
        "*", F.col("_g").isNotNull().alias("matched"),
        *[F.get(F.col("_g"), i).alias(name) for i, name in enumerate(LOG_FIELDS)]).drop("_g")
    # Filters on the fields would otherwise be pushed below this projection,
    # each repeating the regular-expression pass; a generator is a boundary
    # the optimizer does not push them through, so every line is matched once.
    return fields.select(F.inline(F.array(F.struct(*fields.columns))))


def log_time(text: Column) -> Column:
    """The instant of a log time text, or null when it does not read."""
    return F.try_to_timestamp(text, F.lit(LOG_TIME_FORMAT))


def utc_day(ts: Column) -> Column:
    """UTC calendar date of an instant, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_hour(ts: Column) -> Column:
    """The instant truncated to its UTC hour."""
    secs = F.unix_seconds(ts)
    return F.timestamp_seconds(secs - F.pmod(secs, F.lit(3600)))


def bytes_or_zero(text: Column) -> Column:
    """Response size; '-' (nothing sent) counts as 0."""
    return F.when(text == "-", F.lit(0).cast("bigint")).otherwise(text.try_cast("bigint"))


def url_origin(url: Column) -> Column:
    """A URL cut before its third '/': scheme, host and port stay."""
    return F.substring_index(url, "/", 3)


def is_direct(referrer: Column) -> Column:
    """A direct visit has referrer '-' (surrounding spaces ignored)."""
    return F.trim(referrer) == "-"
