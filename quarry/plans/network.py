"""The route network of the flights: reachability, components and PageRank.

The network is reduced from the flights in one distributed aggregation to
its distinct edges; the graph algorithms then iterate over that edge list
(see ``quarry.operators.graph``).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.operators.graph import bfs_hops, connected_components, pagerank
from quarry.plans.flights import flights


def route_edges(df: DataFrame, flown_only: bool = False) -> DataFrame:
    """Distinct directed (ORIGIN, DEST) edges, optionally of flights not cancelled."""
    if flown_only:
        df = df.where(F.col("CANCELLED") == 0)
    return df.select(F.col("ORIGIN").alias("src"), F.col("DEST").alias("dst")).distinct()


def busiest_origin(df: DataFrame) -> DataFrame:
    """One row: the origin with the most rows, ties to the smallest code."""
    counts = df.groupBy(F.col("ORIGIN").alias("node")).agg(F.count(F.lit(1)).alias("_n"))
    return counts.orderBy(F.col("_n").desc(), F.col("node").asc()).limit(1).select("node")


def airport_reachability_hops(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fewest legs from the busiest origin to every reachable airport."""
    df = flights(spark, data_dir)
    hops = bfs_hops(route_edges(df, flown_only=True), busiest_origin(df))
    return hops.select(F.col("node").alias("airport"), F.col("hops").cast("int").alias("hops"))


AIRPORT_REACHABILITY_HOPS_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT ORIGIN AS s, DEST AS d FROM flights WHERE CANCELLED = 0),
src AS (SELECT ORIGIN AS node FROM flights GROUP BY ORIGIN ORDER BY count(*) DESC, ORIGIN LIMIT 1),
bfs(node, hops) AS (SELECT node, 0 FROM src UNION SELECT e.d, bfs.hops + 1 FROM bfs JOIN e ON e.s = bfs.node WHERE bfs.hops < 64)
SELECT node AS airport, CAST(min(hops) AS INTEGER) AS hops FROM bfs GROUP BY node
"""


def route_connected_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each airport's network: the smallest airport code linked to it by any
    chain of flights, direction ignored."""
    comps = connected_components(route_edges(flights(spark, data_dir)))
    return comps.select(F.col("node").alias("airport"), "component")


def airport_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank (damping 0.85) of every airport over the distinct routes."""
    ranks = pagerank(route_edges(flights(spark, data_dir)))
    return ranks.select(F.col("node").alias("airport"), "rank")


ROUTE_CONNECTED_COMPONENTS_SQL = """
WITH RECURSIVE e AS (SELECT DISTINCT ORIGIN AS a, DEST AS b FROM flights
                     UNION SELECT DISTINCT DEST, ORIGIN FROM flights),
n AS (SELECT a AS node FROM e UNION SELECT b FROM e),
r(node, reach) AS (SELECT node, node FROM n UNION SELECT r.node, e.b FROM r JOIN e ON e.a = r.reach)
SELECT node AS airport, min(reach) AS component FROM r GROUP BY node
"""
