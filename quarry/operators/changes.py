"""Differences between two versions of a keyed table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def table_changes(old: DataFrame, new: DataFrame, key: str, value: str) -> DataFrame:
    """What turns ``old`` into ``new``, tables with one row per ``key``.

    Returns the key, ``change`` ('added', 'removed' or 'changed') and the
    value in both versions, ``old_<value>`` and ``new_<value>``; keys with the
    same value in both have no row.
    """
    before, after = f"old_{value}", f"new_{value}"
    both = (old.select(key, F.col(value).alias(before), F.lit(True).alias("_was"))
            .join(new.select(key, F.col(value).alias(after), F.lit(True).alias("_is")), key, "full_outer"))
    change = (F.when(F.col("_was").isNull(), "added").when(F.col("_is").isNull(), "removed")
              .when(~F.col(before).eqNullSafe(F.col(after)), "changed"))
    return both.select(key, change.alias("change"), before, after).where("change is not null")


def apply_changes(old: DataFrame, changes: DataFrame, key: str, value: str) -> DataFrame:
    """``old`` (key and value) brought up to date by the rows of ``table_changes``."""
    current = changes.where("change <> 'removed'").select(key, F.col(f"new_{value}").alias(value))
    return old.select(key, value).join(changes.select(key), key, "left_anti").unionByName(current)
