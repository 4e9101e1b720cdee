"""Joins: size-checked broadcast, explicit shuffle, bucketed, and enrichment
with fallbacks.

All are equi-joins: a null key never matches and repeated keys multiply rows.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import stage

# Largest side, in bytes, that may be copied to every task. Every executor holds
# it in memory, so it needs a bound that does not grow with the data.
DEFAULT_BROADCAST_BYTES = 1 << 30
# Rows, in bytes of memory, that pass the driver at once on their way to the tasks.
SLICE_BYTES = 1 << 25


def planned_bytes(df: DataFrame) -> int:
    """The planner's upper estimate of the size of ``df``; runs no job."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))


def shuffle_join(left: DataFrame, right: DataFrame, on: Sequence[str] | str,
                 how: str = "inner", partitions: int | None = None) -> DataFrame:
    """Both sides repartitioned on the key, then a sort-merge join; nothing is
    broadcast. Adaptive execution may still split skewed partitions."""
    keys = [on] if isinstance(on, str) else list(on)
    if partitions:
        lhs, rhs = left.repartition(partitions, *keys), right.repartition(partitions, *keys)
    else:
        lhs, rhs = left.repartition(*keys), right.repartition(*keys)
    return lhs.join(rhs.hint("shuffle_merge"), keys, how)


def held_bytes(df: DataFrame) -> int:
    """About the memory that the rows of ``df`` take in a join's lookup table; runs a job."""
    varied = [F.coalesce(F.octet_length(F.col(f"`{c}`").cast("string")), F.lit(0)).cast("long")
              for c, kind in df.dtypes if kind in ("string", "binary") or "<" in kind]
    return df.agg(F.sum(sum(varied, F.lit(8 * len(df.columns) + 32).cast("long")))).first()[0] or 0


def broadcast_join(left: DataFrame, right: DataFrame, on: Sequence[str] | str,
                   how: str = "inner", max_bytes: int = DEFAULT_BROADCAST_BYTES,
                   slice_bytes: int = SLICE_BYTES) -> DataFrame:
    """Copy ``right`` to every task; the left side stays where it is. A right
    side planned at more than ``max_bytes`` is an error: use ``shuffle_join``.

    Copies pass through the driver. For an inner join, a right side that takes
    more than ``slice_bytes`` there is cut by its keys into slices, copied one
    after the other. The left side is read once for each slice, and the joined
    rows are kept in the shared folder.
    """
    size = planned_bytes(right)
    if size > max_bytes:
        raise ValueError(f"the right side has up to {size} bytes, more than the {max_bytes} that may be broadcast")
    slices = -(-held_bytes(right) // slice_bytes) if how == "inner" else 1
    if slices <= 1:
        return left.join(F.broadcast(right), on, how)
    own = F.pmod(F.xxhash64(*([on] if isinstance(on, str) else on)), F.lit(slices))
    joined = [left.join(F.broadcast(right.where(own == i)), on, how) for i in range(slices)]
    # Numbered columns, as both sides may have columns of one name.
    kept = [stage(part.toDF(*(f"c{i}" for i in range(len(part.columns)))), "broadcast-join") for part in joined]
    return reduce(DataFrame.union, kept).toDF(*joined[0].columns)


def bucketed_join(spark: SparkSession, left_table: str, right_table: str,
                  on: Sequence[str] | str, how: str = "inner") -> DataFrame:
    """Join two catalog tables bucketed alike on ``on``.

    Both sides are already hash-partitioned on the key, so the sort-merge
    join runs bucket by bucket with no exchange and no broadcast.
    """
    return spark.table(left_table).join(spark.table(right_table).hint("shuffle_merge"), on, how)


def enrich(left: DataFrame, right: DataFrame, on: str,
           fallbacks: Mapping[str, str] | None = None,
           renames: Mapping[str, str] | None = None) -> DataFrame:
    """Left join ``right`` onto ``left``, keeping every left row.

    ``renames`` gives right columns a new name (to avoid clashes);
    ``fallbacks`` maps a right column to the left column used when the right
    value is null or the row is unmatched. The planner copies ``right`` to
    every task if its size allows, and splits skewed keys otherwise.
    """
    renames = dict(renames or {})
    rhs = right.select(*[F.col(c).alias(renames.get(c, c)) for c in right.columns])
    joined = left.join(rhs, on, "left")
    for col, fallback in (fallbacks or {}).items():
        joined = joined.withColumn(col, F.coalesce(F.col(col), F.col(fallback)))
    return joined
