"""Connected components of very large link tables.

Links alternate between two rewrites, each a shuffle join: every node hands
its larger neighbours (then its smaller ones) to the smallest node it knows.
Paths shorten by a constant factor per round, so the number of rounds follows
the logarithm of the longest path. Each round is written to the shared folder
and the one before it is deleted, so a lost executor rereads files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import discard, stage


def _point_at_smallest(links: DataFrame, larger: bool) -> DataFrame:
    """One rewrite of links ``a > b``. Nodes look at all their neighbours if
    ``larger``, else only at the smaller ones."""
    seen = links.union(links.select("b", "a").toDF("a", "b")) if larger else links
    smallest = seen.groupBy("a").agg(F.min("b").alias("m")).withColumn("m", F.least("a", "m"))
    known = seen.join(smallest, "a")
    moved = known.where("b > a" if larger else "b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    if not larger:
        moved = moved.union(smallest.select("a", F.col("m").alias("b")))
    return moved.where("a <> b").distinct()


def _state(links: DataFrame) -> tuple:
    """Number and checksum of the links, which stay the same once all is settled."""
    return tuple(links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def components(links: DataFrame) -> DataFrame:
    """Smallest reachable node of every linked node.

    ``links`` has two columns of long node numbers; direction, repeats, self
    links and nulls don't matter. Returns ``node, component`` for the nodes
    that have a link to another node, components' smallest nodes included.
    """
    a, b = (F.col(c) for c in links.columns)
    current = stage(links.where(a.isNotNull() & b.isNotNull() & (a != b))
                    .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), "links")
    state = _state(current)
    while state[0]:
        rewritten = stage(_point_at_smallest(_point_at_smallest(current, True), False), "links")
        discard(current)
        current, last, state = rewritten, state, _state(rewritten)
        if state == last:
            break
    roots = current.select(F.col("b").alias("node")).distinct()
    return current.toDF("node", "component").union(roots.select("node", F.col("node").alias("component")))
