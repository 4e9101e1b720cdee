"""Exact copies, integer clusters and filter orders against brute force.
All texts, labels and vectors here are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict
from itertools import permutations

import numpy as np
import pytest

from quarry.llm import exact_copies, filter_audit, lookup_clusters

DOCS = "doc_id long, text string, source string, length int, piece string, part string, failed int, n long"


def table(spark, texts, sources=("a", "b", None, "")):
    return spark.createDataFrame([(i, t, sources[i % len(sources)], 1, "x", "y", 3, 4) for i, t in texts], DOCS).repartition(3)


def made_up_texts():
    pick = random.Random(5)
    words = ["oak", "Elm", "ash", "IVY", "fir", "yew", "box", "may", "50%", "é"]
    texts = [None, "", " ", "\t\n", "a b", "a  b", "a\tb", "a b", "b a", " a b", "x" * 200 + "1", "x" * 200 + "2", "A" * 60, "$"]
    texts += [" ".join(pick.choice(words) for _ in range(pick.choice([3, 49, 50, 51, 80]))) for _ in range(60)]
    texts += [" ".join(f"w{i}" for i in range(n)) for n in (49, 50, 51, 30_000)]
    texts += ["the same long text " * 20] * 40 + [t for t in texts[5:30]]
    ids = list(range(len(texts)))
    pick.shuffle(ids)
    return list(zip(ids, texts))


def test_exact_copies_against_brute_force(spark):
    texts = made_up_texts()
    same = lambda t: re.sub(r"[\x20\x09-\x0D]+", " ", t or "")
    ids = defaultdict(list)
    for i, t in texts:
        ids[same(t)].append(i)
    expected = {(i, min(ids[same(t)]), len(ids[same(t)]), i == min(ids[same(t)]), hashlib.sha256(same(t).encode()).hexdigest()) for i, t in texts}
    found = exact_copies.exact_copies(table(spark, texts), with_digest=True)
    assert found.columns == ["doc_id", "keep_id", "group_size", "kept", "text_sha256"]
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(texts) and set(rows) == expected


def test_exact_copies_of_repeated_rows_and_no_rows(spark):
    found = exact_copies.exact_copies(table(spark, [(1, "a"), (1, "a"), (2, "a"), (3, "b")])).collect()
    assert sorted(tuple(r) for r in found) == [(1, 1, 3, True), (1, 1, 3, True), (2, 1, 3, False), (3, 3, 1, True)]
    assert exact_copies.exact_copies(table(spark, [])).collect() == []


def test_full_hashes_only_where_starts_agree(spark):
    """Texts alone in their length or start are never hashed in full."""
    texts = [(1, "ab"), (2, "cd"), (3, "alone"), (4, "x" * 200 + "1"), (5, "x" * 200 + "2")]
    starts = table(spark, texts).selectExpr("doc_id", "length(text) as size", "left(text, 128) as start")
    by_size = exact_copies._marked(starts, exact_copies._shared(starts, "size"), "size")
    assert {r.doc_id for r in by_size.where("alike").collect()} == {1, 2, 4, 5}
    by_start = exact_copies._marked(starts, exact_copies._shared(starts, "size", "start"), "size", "start")
    assert {r.doc_id for r in by_start.where("alike").collect()} == {4, 5}


def clusters_of(vectors, clusters, rounds, dims, scale=256):
    kept = [(i, [math.floor(scale * float(np.float32(x))) for x in v]) for i, v in vectors
            if v is not None and len(v) == dims and all(x is not None and math.isfinite(x) for x in v)]
    means = [v for _, v in sorted(kept, key=lambda r: hashlib.sha256(f"2:{r[0]}".encode()).hexdigest())[:clusters]]

    def assign():
        out = []
        for i, v in kept:
            distances = [sum((a - b) ** 2 for a, b in zip(v, m)) for m in means]
            out.append((i, distances.index(min(distances)), min(distances)))
        return out

    for _ in range(rounds):
        own = defaultdict(list)
        for (_, k, _), (_, v) in zip(assign(), kept):
            own[k].append(v)
        means = [[sum(c) // len(own[k]) for c in zip(*own[k])] if k in own else m for k, m in enumerate(means)]
    return assign(), means


@pytest.mark.parametrize("count", [0, 3, 400])
def test_clusters_against_brute_force(spark, count):
    pick = np.random.default_rng(count)
    vectors = [(i, pick.normal(size=4).round(1).tolist()) for i in range(count)]
    vectors += [(1000, None), (1001, []), (1002, [0.1] * 3), (1003, [0.1, None, 0.1, 0.1]), (1004, [0.1, math.nan, 0.1, 0.1]), (1005, [math.inf] * 4)]
    rows = spark.createDataFrame([(i, v, 1, 2, 3) for i, v in vectors], "vec_id long, embedding array<float>, label int, cluster int, whole int").repartition(3)
    found, centroids = lookup_clusters.cluster_vectors(rows, clusters=7, rounds=5, dims=4)
    expected, means = clusters_of(vectors, 7, 5, 4)
    assert sorted(tuple(r) for r in found.collect()) == sorted(expected)
    assert centroids.tolist() == means


def test_huge_components_dont_overflow(spark):
    rows = spark.createDataFrame([(1, [3e38] * 64), (2, [-3e38] * 64), (3, [0.0] * 64)], "vec_id long, embedding array<float>")
    found, _ = lookup_clusters.cluster_vectors(rows, clusters=2, rounds=1)
    assert all(r.distance >= 0 for r in found.collect()) and found.count() == 3


def interactions_of(texts, sources, labels):
    first, failed = {}, {}
    for i, t in texts:
        first[t or ""] = min(i, first.get(t or "", i))
    for i, t in texts:
        t = t or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", t)
        tests = {"A": len(words) < 50, "B": 100 * len(set(words)) < 65 * len(words), "C": 100 * len(re.findall("[A-Z]", t)) > 5 * len(t),
                 "D": bool(re.search(r"[#$%&*|]", t)), "E": first[t] != i}
        failed[i] = {f for f, bad in tests.items() if bad}
    parts = defaultdict(list)
    for i, _ in texts:
        parts[sources[i % len(sources)] or ""].append(i)
    rows, removed_by = [], Counter()
    for part, ids in parts.items():
        for order in permutations("ABCDE"):
            left = set(ids)
            for step, f in enumerate(order, 1):
                failing = {i for i in ids if f in failed[i]}
                gone, earlier = failing & left, failing - left
                left -= gone
                removed_by[part, f] += len(gone)
                rows.append([part, "".join(order), step, len(left), len(gone), len(earlier), sum(failed[i] == {f} for i in ids),
                             sum(labels.get(i, (0, 0))[0] == 1 for i in gone), sum(labels.get(i, (0, 0))[1] == 1 for i in gone)])
    return [tuple(r) + (removed_by[r[0], r[1][r[2] - 1]],) for r in rows]


def test_filter_orders_against_brute_force(spark):
    texts = made_up_texts()
    labels = {i: (i % 2, i % 3 // 2) for i, _ in texts if i % 4}
    marks = spark.createDataFrame([(i, *v, "z") for i, v in labels.items()] + [(1, None, None, "z"), (9999, 1, 1, "z")],
                                  "doc_id long, quality int, toxic int, part string")
    found = filter_audit.filter_interactions(table(spark, texts), marks)
    assert found.columns == ["part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley"]
    assert sorted(tuple(r) for r in found.collect()) == sorted(interactions_of(texts, ("a", "b", None, ""), labels))


def test_filter_orders_without_documents_and_with_many_sources(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    assert filter_audit.filter_interactions(table(spark, []), labels).count() == 0
    many = spark.range(4000).selectExpr("id as doc_id", "cast(id as string) as text", "cast(id as string) as source")
    assert filter_audit.filter_interactions(many, labels).count() == 4000 * 600
