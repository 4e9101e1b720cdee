"""Window operators: running totals, trailing means, previous values and
inactivity sessions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quarry.functions.money import exact_cents


def running_total(df: DataFrame, value: str, partition_by: Sequence[str],
                  order_by: Sequence[str], name: str = "RunningTotal") -> DataFrame:
    """Append the cumulative sum of a cent-valued column within each partition.

    The frame is ROWS from the first row to the current one, so the order
    must be unique within a partition. Sums are exact decimals, returned as
    doubles. Aggregate before calling this: the window shuffles on
    ``partition_by`` and sorts each partition.
    """
    w = (Window.partitionBy(*partition_by).orderBy(*order_by)
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return df.withColumn(name, F.sum(exact_cents(F.col(value))).over(w).cast("double"))


def trailing_mean(df: DataFrame, value: str, partition_by: Sequence[str], date: str,
                  days: int, name: str) -> DataFrame:
    """Unweighted mean of ``value`` over the rows dated within the last
    ``days`` calendar days (inclusive) of the same partition."""
    day_number = F.unix_date(F.col(date))
    w = (Window.partitionBy(*partition_by).orderBy(day_number)
         .rangeBetween(-(days - 1), 0))
    return df.withColumn(name, F.avg(value).over(w))


def previous_value(df: DataFrame, value: str, partition_by: Sequence[str],
                   order_by: Sequence[str], name: str) -> DataFrame:
    """The value of the previous row (by ``order_by``) in the same partition."""
    w = Window.partitionBy(*partition_by).orderBy(*order_by)
    return df.withColumn(name, F.lag(value).over(w))


def sessionize(events: DataFrame, key: str, ts: str, gap_seconds: int,
               chunk_seconds: int = 300) -> DataFrame:
    """Inactivity sessions per key: one row per session with ``session_start``,
    ``session_end`` and ``requests``.

    A session starts at a key's first event and at every event more than
    ``gap_seconds`` after the previous event of the same key.

    A key that holds a large share of all events must not land in one task.
    So events are first summed up per key and slice of time, before they are
    shuffled. Slices are no longer than the gap, so no session breaks inside
    one, and joining up a key's slices takes one row per slice.
    """
    secs = F.unix_seconds(F.col(ts))
    chunk = max(1, min(chunk_seconds, gap_seconds))
    slices = (events.groupBy(F.col(key).alias("_k"), F.floor(secs / chunk).alias("_c"))
              .agg(F.min(ts).alias("_first"), F.max(ts).alias("_last"), F.count(F.lit(1)).alias("_n")))
    in_order = Window.partitionBy("_k").orderBy("_c")
    idle = F.unix_seconds("_first") - F.lag(F.unix_seconds("_last")).over(in_order)
    starts = F.coalesce(idle > gap_seconds, F.lit(True)).cast("int")
    sessions = slices.withColumn("_starts", starts).withColumn("_session", F.sum("_starts").over(in_order))
    return (sessions.groupBy("_k", "_session")
            .agg(F.min("_first").alias("session_start"), F.max("_last").alias("session_end"), F.sum("_n").alias("requests"))
            .select(F.col("_k").alias(key), "session_start", "session_end", "requests"))
