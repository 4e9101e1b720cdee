"""Data layout: spreading rows over partitions and measuring the spread."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def rebalance(df: DataFrame, partitions: int) -> DataFrame:
    """Exactly ``partitions`` partitions of about equal size, rows unchanged
    (round-robin; adaptive execution leaves an explicit count alone)."""
    return df.repartition(partitions)


def partition_profile(df: DataFrame) -> DataFrame:
    """Rows per partition of ``df``: ``partition_id`` and ``rows``.

    Empty partitions give no row. Counting happens per partition before the
    (tiny) shuffle of one partial count per task.
    """
    return (df.groupBy(F.spark_partition_id().alias("partition_id"))
            .agg(F.count(F.lit(1)).alias("rows")))
