"""Compare the rows that share a key without one task ever holding all of
them: large groups are cut into blocks, and each pair of blocks is one group."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def paired_blocks(rows: DataFrame, key: str, spread: Column, block_rows: int = 1024,
                  having: Column | None = None) -> DataFrame:
    """Rows of equal ``key``, dealt into groups in which every two of them meet.

    A key with up to ``block_rows`` rows is one group. A larger one is split by
    the hash ``spread`` and each pair of blocks becomes a group of its own, so
    groups stay bounded however frequent a key is. Keys with one row, and those
    that fail the aggregate condition ``having``, have nothing to compare.

    Returns ``left`` and ``right``, arrays of the rows' other columns. A block
    that meets itself stands in ``left`` and has an empty ``right``; otherwise
    only pairs across the two arrays are new. Null keys match nothing.
    """
    payload = F.struct(*(c for c in rows.columns if c != key))
    sizes = (rows.where(F.col(key).isNotNull()).groupBy(key)
             .agg(F.count(F.lit(1)).alias("_n"), (F.lit(True) if having is None else having).alias("_ok"))
             .where("_n > 1 and _ok").select(key, F.ceil(F.col("_n") / block_rows).cast("int").alias("_blocks")))
    own = F.pmod(spread, F.col("_blocks")).cast("int")
    # Spark plans exploded rows at the size they had before, and would send them all through the driver.
    dealt = (rows.join(sizes.hint("merge"), key)
             .select(key, payload.alias("row"), own.alias("own"),
                     F.explode(F.sequence(F.lit(0), F.col("_blocks") - 1)).alias("other"))
             .select(key, "row", (F.col("own") > F.col("other")).alias("high"),
                     F.least("own", "other").alias("first"), F.greatest("own", "other").alias("second"))
             .groupBy(key, "first", "second")
             .agg(F.collect_list(F.when(~F.col("high"), F.col("row"))).alias("left"),
                  F.collect_list(F.when(F.col("high"), F.col("row"))).alias("right")))
    return dealt.select("left", "right")


def block_pairs(rows: DataFrame, keys: list[str], spread: Column, block_rows: int = 1024) -> DataFrame:
    """Rows of equal ``keys`` in groups in which every two of them meet, as rows.

    Adds ``first`` and ``second``, which with ``keys`` name the group, and
    ``high``. A key with up to ``block_rows`` rows is one group. A larger one is
    split by the hash ``spread`` and each pair of blocks is a group of its own,
    in which only rows with different ``high`` are new unless ``first`` equals
    ``second``. The groups lie whole and in order in the partitions, for
    ``whole_groups``.
    """
    large = (rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > block_rows)
             .select(*keys, F.ceil(F.col("_n") / block_rows).cast("int").alias("_blocks")))
    blocks = F.coalesce("_blocks", F.lit(1))
    groups = [*keys, "first", "second"]
    return (rows.join(large, keys, "left")
            .select(*rows.columns, F.pmod(spread, blocks).cast("int").alias("_own"), F.explode(F.sequence(F.lit(0), blocks - 1)).alias("_other"))
            .select(*rows.columns, F.least("_own", "_other").alias("first"), F.greatest("_own", "_other").alias("second"),
                    (F.col("_own") > F.col("_other")).alias("high"))
            .repartition(*groups).sortWithinPartitions(*groups))


def whole_groups(batches: Iterator[pa.RecordBatch], keys: list[str]) -> Iterator[tuple[pa.RecordBatch, list[int]]]:
    """Cut sorted batches anew so that each holds whole groups of equal
    ``keys``, none of them null. Yields it with the groups' starts and its length."""
    rest = None
    for batch in batches:
        rest = batch if rest is None else pa.concat_batches([rest, batch])
        starts = _starts(rest, keys)
        if len(starts) > 1:
            yield rest.slice(0, starts[-1]), starts
            rest = rest.slice(starts[-1])
    if rest is not None and rest.num_rows:
        yield rest, [0, rest.num_rows]


def _starts(rows: pa.RecordBatch, keys: list[str]) -> list[int]:
    """First row of every group of a sorted batch."""
    if not rows.num_rows:
        return []
    new = np.zeros(rows.num_rows - 1, bool)
    for key in keys:
        values = rows.column(key)
        new |= pc.not_equal(values.slice(1), values.slice(0, len(values) - 1)).to_numpy(zero_copy_only=False)
    return [0, *(np.flatnonzero(new) + 1).tolist()]


def spanning_links(count: int, linked: Callable[[int, np.ndarray], np.ndarray]) -> Iterator[tuple[int, int]]:
    """Just enough links to connect what is connected among ``count`` items.
    ``linked(i, others)`` says which of the items ``others`` link with ``i``."""
    open_ = np.ones(count, bool)
    for root in range(count):
        if not open_[root]:
            continue
        open_[root] = False
        reached = [root]
        while reached:
            at = reached.pop()
            others = np.flatnonzero(open_)
            found = others[linked(at, others)].tolist() if len(others) else []
            open_[found] = False
            for other in found:
                yield at, other
            reached += found
