"""Graph algorithms over edge DataFrames (``src``, ``dst``).

Each is an iterative Spark job: every round is a join and an aggregation over
the distributed edge list. Rounds are checkpointed to the shared checkpoint
folder, which keeps the lineage short and lets a round that loses an
executor recompute from the last checkpoint instead of from the start.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.session import ensure_checkpoint_dir


def _freeze(df: DataFrame) -> DataFrame:
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def nodes_of(edges: DataFrame) -> DataFrame:
    """Every node that appears on either end of an edge."""
    return (edges.select(F.col("src").alias("node"))
            .union(edges.select(F.col("dst").alias("node"))).distinct())


def bfs_hops(edges: DataFrame, source: DataFrame) -> DataFrame:
    """Fewest edges from the source node to every reachable node.

    ``source`` is a one-row DataFrame with column ``node``, so the source can
    itself be computed by Spark. Returns ``node, hops`` (the source has 0).
    """
    edges = _freeze(edges.select("src", "dst").distinct())
    visited = _freeze(source.select("node", F.lit(0).alias("hops")))
    frontier = visited
    hop = 0
    while True:
        hop += 1
        reached = (frontier.join(edges, frontier["node"] == edges["src"])
                   .select(F.col("dst").alias("node")).distinct()
                   .join(visited, "node", "left_anti")
                   .withColumn("hops", F.lit(hop)))
        reached = _freeze(reached)
        if reached.isEmpty():
            return visited
        visited = _freeze(visited.union(reached))
        frontier = reached


def connected_components(edges: DataFrame) -> DataFrame:
    """Label every node with the smallest node of its undirected component.

    Min-label propagation: each round every node takes the smallest label
    among itself and its neighbours; rounds stop when no label changes.
    Returns ``node, component``.
    """
    both = edges.select("src", "dst").union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    links = _freeze(both.where(F.col("src") != F.col("dst")).distinct())
    labels = _freeze(nodes_of(edges).select("node", F.col("node").alias("component")))
    while True:
        offered = (labels.join(links, labels["node"] == links["src"])
                   .select(F.col("dst").alias("node"), F.col("component")))
        best = (labels.union(offered).groupBy("node")
                .agg(F.min("component").alias("component")))
        best = _freeze(best)
        changed = (best.join(labels.withColumnRenamed("component", "_old"), "node")
                   .where(F.col("component") != F.col("_old")).limit(1).count())
        labels = best
        if changed == 0:
            return labels


def pagerank(edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-10,
             max_rounds: int = 200) -> DataFrame:
    """PageRank of every node, with the mass of nodes without out-edges spread
    evenly over all nodes. Ranks are positive and sum to 1.

    Power iteration until the total absolute change of a round is below
    ``tolerance``; an error if ``max_rounds`` rounds don't get there. Returns
    ``node, rank``.
    """
    links = edges.select("src", "dst").distinct()
    out_degree = links.groupBy("src").agg(F.count(F.lit(1)).alias("_deg"))
    weighted = _freeze(links.join(out_degree, "src")
                       .select("src", "dst", (1.0 / F.col("_deg")).alias("_w")))
    nodes = nodes_of(links).join(out_degree.select(F.col("src").alias("node"), F.lit(False).alias("_sink")),
                                 "node", "left").select("node", F.col("_sink").isNull().alias("_sink"))
    nodes = _freeze(nodes)
    n = nodes.count()
    ranks = _freeze(nodes.select("node", "_sink", F.lit(1.0 / n).alias("rank")))
    sink_mass = ranks.where("_sink").agg(F.coalesce(F.sum("rank"), F.lit(0.0))).first()[0]
    for _ in range(max_rounds):
        incoming = (ranks.join(weighted, ranks["node"] == weighted["src"])
                    .groupBy(F.col("dst").alias("node"))
                    .agg(F.sum(F.col("rank") * F.col("_w")).alias("_in")))
        base = (1.0 - damping) / n + damping * sink_mass / n
        new = (nodes.join(incoming, "node", "left")
               .select("node", "_sink",
                       (F.lit(base) + damping * F.coalesce(F.col("_in"), F.lit(0.0))).alias("rank")))
        new = _freeze(new)
        stats = (new.join(ranks.select("node", F.col("rank").alias("_old")), "node")
                 .agg(F.sum(F.abs(F.col("rank") - F.col("_old"))).alias("delta"),
                      F.coalesce(F.sum(F.when(F.col("_sink"), F.col("rank"))), F.lit(0.0)).alias("sink")))
        row = stats.first()
        ranks, sink_mass = new, row["sink"]
        if row["delta"] < tolerance:
            break
    else:
        raise RuntimeError(f"ranks still change by {row['delta']} after {max_rounds} rounds")
    return ranks.select("node", "rank")
