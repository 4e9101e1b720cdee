"""Operators against brute-force versions on small built inputs."""

from __future__ import annotations

import datetime as dt
import random
from collections import defaultdict

import numpy as np
from pyspark.sql import functions as F

from quarry.operators.aggregates import rollup_levels, top_n, top_n_per_group
from quarry.operators.graph import bfs_hops, connected_components, pagerank
from quarry.operators.layout import partition_profile, rebalance
from quarry.operators.sampling import stratified_sample
from quarry.operators.windows import sessionize
from quarry.plans.invoices import basket_pair_support


def brute_sessions(events, gap):
    by_key = defaultdict(list)
    for k, t in events:
        by_key[k].append(t)
    out = set()
    for k, ts in by_key.items():
        ts.sort()
        start = prev = ts[0]
        n = 1
        for t in ts[1:]:
            if (t - prev).total_seconds() > gap:
                out.add((k, start, prev, n))
                start, n = t, 0
            n += 1
            prev = t
        out.add((k, start, prev, n))
    return out


def test_sessionize_matches_brute_force(spark):
    rnd = random.Random(3)
    base = dt.datetime(2021, 3, 1)
    events = []
    # One hot host with many events, ties and gaps of exactly the limit.
    t = base
    for _ in range(600):
        t += dt.timedelta(seconds=rnd.choice([0, 1, 60, 1799, 1800, 1801, 3000, 7200]))
        events.append(("hot", t))
    for h in range(20):
        for _ in range(rnd.randint(1, 15)):
            events.append((f"h{h}", base + dt.timedelta(seconds=rnd.randint(0, 5 * 86400))))
    df = spark.createDataFrame(events, "host string, ts timestamp")
    for chunk in (60, 300, 3600, 86400):
        got = {tuple(r) for r in sessionize(df, "host", "ts", 1800, chunk_seconds=chunk).collect()}
        assert got == brute_sessions(events, 1800)


def graph_edges(spark, pairs):
    return spark.createDataFrame(pairs, "src string, dst string")


PAIRS = [("A", "B"), ("B", "C"), ("C", "A"), ("C", "D"), ("E", "F"), ("G", "G"), ("H", "D"), ("D", "I")]


def test_bfs_hops(spark):
    source = spark.createDataFrame([("A",)], "node string")
    got = dict(map(tuple, bfs_hops(graph_edges(spark, PAIRS), source).collect()))
    assert got == {"A": 0, "B": 1, "C": 2, "D": 3, "I": 4}


def test_connected_components(spark):
    got = dict(map(tuple, connected_components(graph_edges(spark, PAIRS)).collect()))
    assert got == {"A": "A", "B": "A", "C": "A", "D": "A", "H": "A", "I": "A", "E": "E", "F": "E", "G": "G"}


def test_pagerank_against_dense_power_iteration(spark):
    ranks = dict(map(tuple, pagerank(graph_edges(spark, PAIRS), tolerance=1e-12).collect()))
    nodes = sorted({n for p in PAIRS for n in p})
    idx = {n: i for i, n in enumerate(nodes)}
    n = len(nodes)
    out = defaultdict(set)
    for s, d in PAIRS:
        out[s].add(d)
    m = np.zeros((n, n))
    for s in nodes:
        if out[s]:
            for d in out[s]:
                m[idx[d], idx[s]] = 1 / len(out[s])
        else:
            m[:, idx[s]] = 1 / n
    r = np.full(n, 1 / n)
    for _ in range(1000):
        r = 0.15 / n + 0.85 * m @ r
    assert abs(sum(ranks.values()) - 1) < 1e-9
    for node in nodes:
        assert abs(ranks[node] - r[idx[node]]) < 1e-9


def test_pair_support_matches_brute_force(spark):
    rnd = random.Random(5)
    baskets = {f"b{i}": {f"c{rnd.randint(0, 12)}" for _ in range(rnd.randint(1, 6))} for i in range(300)}
    rows = [(b, c) for b, items in baskets.items() for c in items]
    df = spark.createDataFrame(rows, "basket string, item string")
    got = {(r.code_a, r.code_b): r.invoices for r in basket_pair_support(df, 0.05).collect()}
    # Every basket treated as hot exercises the split pairing.
    salted = {(r.code_a, r.code_b): r.invoices for r in basket_pair_support(df, 0.05, hot_items=2, salts=3).collect()}
    counts = defaultdict(int)
    for items in baskets.values():
        for a in items:
            for b in items:
                if a < b:
                    counts[(a, b)] += 1
    assert got == salted == {k: v for k, v in counts.items() if v / len(baskets) >= 0.05}


def test_rollup_levels(spark):
    df = spark.createDataFrame([("a", "x", 1), ("a", "y", 2), ("b", "x", 3)], "k1 string, k2 string, v int")
    got = {tuple(r) for r in rollup_levels(df, ["k1", "k2"], {"n": F.count(F.lit(1)), "s": F.sum("v")}).collect()}
    assert got == {("a", "x", 0, 1, 1), ("a", "y", 0, 1, 2), ("b", "x", 0, 1, 3), ("a", None, 1, 2, 3),
                   ("b", None, 1, 1, 3), (None, None, 2, 3, 6)}


def test_top_n_and_per_group(spark):
    df = spark.createDataFrame([("g", "a", 3), ("g", "b", 3), ("g", "c", 1), ("h", "d", 5)], "g string, k string, v int")
    top = [tuple(r) for r in top_n(df, [F.col("v").desc(), F.col("k")], 2).orderBy("rank").collect()]
    assert top == [(1, "h", "d", 5), (2, "g", "a", 3)]
    dense = {tuple(r) for r in top_n_per_group(df, ["g"], [F.col("v").desc()], 1, dense=True).collect()}
    assert dense == {("g", "a", 3, 1), ("g", "b", 3, 1), ("h", "d", 5, 1)}


def test_stratified_sample_is_reproducible(spark):
    df = spark.range(0, 20000).withColumn("s", (F.col("id") % 3).cast("string"))
    a = {r.id for r in stratified_sample(df, "s", 0.05, 11, ["id"]).collect()}
    b = {r.id for r in stratified_sample(df.repartition(7), "s", 0.05, 11, ["id"]).collect()}
    assert a == b and 800 < len(a) < 1200
    only = stratified_sample(df, "s", {"1": 1.0}, 11, ["id"]).select("s").distinct().collect()
    assert [r.s for r in only] == ["1"]


def test_rebalance_and_profile(spark):
    df = spark.range(0, 1000)
    spread = rebalance(df, 8)
    assert spread.rdd.getNumPartitions() == 8
    prof = partition_profile(spread).collect()
    assert sum(r.rows for r in prof) == 1000 and len(prof) <= 8
