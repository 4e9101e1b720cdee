"""Grouped summaries, roll-ups with levels, and top-k reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def count_by(df: DataFrame, keys: Sequence[str], where: Column | str | None = None,
             name: str = "count") -> DataFrame:
    """Rows per key combination, optionally after a filter."""
    if where is not None:
        df = df.where(where)
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def summarize(df: DataFrame, *expressions: str) -> DataFrame:
    """One row from SQL aggregate expressions such as ``"count(1) as n"``."""
    return df.selectExpr(*expressions)


def aggregate_by(df: DataFrame, keys: Sequence[str], measures: dict[str, Column]) -> DataFrame:
    """Named measures per key combination, in the order given."""
    return df.groupBy(*keys).agg(*[expr.alias(name) for name, expr in measures.items()])


def rollup_levels(df: DataFrame, keys: Sequence[str], measures: dict[str, Column],
                  level: str = "level") -> DataFrame:
    """Hierarchical subtotals: level 0 per full key, level k with the last k
    keys rolled up (null), up to one grand-total row."""
    lvl = sum((F.grouping(k).cast("int") for k in keys[1:]), F.grouping(keys[0]).cast("int"))
    return (df.rollup(*keys)
            .agg(*[expr.alias(name) for name, expr in measures.items()], lvl.alias(level))
            .select(*keys, level, *measures.keys()))


def top_n(df: DataFrame, order: Sequence[Column], n: int, rank: str = "rank") -> DataFrame:
    """The first ``n`` rows by ``order`` (a total order), numbered 1..n.

    Planned as a bounded top-k per task and one merge of at most ``n`` rows
    per task; the full input is never sorted.
    """
    head = df.orderBy(*order).limit(n)
    numbered = head.withColumn(rank, F.row_number().over(Window.orderBy(*order)))
    return numbered.select(rank, *df.columns)


def top_n_per_group(df: DataFrame, group: Sequence[str], order: Sequence[Column], n: int,
                    rank: str = "rank", dense: bool = False) -> DataFrame:
    """Rows ranked within each group by ``order``, keeping ranks 1..n.

    ``dense=True`` gives tied rows the same rank and keeps every row whose
    dense rank is at most ``n``. Meant for aggregated input (one row per item
    and group), so a group holds at most its item vocabulary.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    fn = F.dense_rank() if dense else F.row_number()
    return df.withColumn(rank, fn.over(w)).where(F.col(rank) <= n)
