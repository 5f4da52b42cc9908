"""Clusters by the pivot table against plain k-means on small made-up vectors."""

from __future__ import annotations

import hashlib
import math
import random

import numpy as np

from tributary.llm.pivot_clusters import ClusterRules, choose_pivots, cluster_vectors

RULES = ClusterRules(clusters=6, rounds=3, size=4, pivots=3)
SCHEMA = "vec_id long, embedding array<float>, cluster string"


def _plain(vectors: dict[int, list[int]], rules: ClusterRules) -> dict[int, tuple]:
    ids = sorted(vectors, key=lambda i: hashlib.sha256(f"{rules.seed}:{i}".encode()).hexdigest())
    centroids = [vectors[i] for i in ids[:rules.clusters]]
    for turn in range(rules.rounds + 1):
        best = {i: min((sum((a - b) ** 2 for a, b in zip(v, c)), n) for n, c in enumerate(centroids)) for i, v in vectors.items()}
        if turn < rules.rounds:
            for n in range(len(centroids)):
                own = [vectors[i] for i, (_, c) in best.items() if c == n]
                if own:
                    centroids[n] = [sum(x) // len(own) for x in zip(*own)]
    inertia = sum(d for d, _ in best.values())
    return {i: (c, d, sum(x for x, y in best.values() if y == c), inertia, centroids[c]) for i, (d, c) in best.items()}


def test_same_clusters_as_plain_k_means(spark):
    pick = random.Random(3)
    rows = [(i, [pick.choice((0.0, 1.0)) + pick.gauss(0, 0.05) for _ in range(4)], "x") for i in range(300)]
    rows += [(i, [0.5, -0.5, 0.5, 0.25], "x") for i in range(300, 450)]  # one vector many times over
    odd = [None, [], [0.1] * 3, [0.1] * 5, [0.1, None, 0.1, 0.1], [0.1, math.nan, 0, 0], [0.1, math.inf, 0, 0], [1e30, 0.0, 0.0, 0.0]]
    frame = spark.createDataFrame(rows + [(1000 + i, v if v is None else [x if x is None else float(x) for x in v], "x")
                                          for i, v in enumerate(odd)], SCHEMA)
    expected = _plain({i: [math.floor(256 * float(np.float32(x))) for x in v] for i, v, _ in rows}, RULES)
    got = cluster_vectors(frame, RULES).collect()
    assert {r["vec_id"]: (r["cluster"], r["distance"], r["cluster_inertia"], r["inertia"], r["centroid"]) for r in got} == expected
    assert len(got) == 450


def test_fewer_vectors_than_clusters_and_none(spark):
    few = spark.createDataFrame([(1, [0.5] * 4, ""), (2, [0.5] * 4, ""), (None, [-0.5] * 4, "")], SCHEMA)
    assert {(r["vec_id"], r["distance"]) for r in cluster_vectors(few, RULES).collect()} == {(1, 0), (2, 0), (None, 0)}
    assert cluster_vectors(few.where("vec_id = 7"), RULES).collect() == []


def test_pivots_lie_apart():
    assert choose_pivots(np.array([[0, 0], [1, 0], [9, 9], [0, 0]]), 2).tolist() == [[0, 0], [9, 9]]
    assert choose_pivots(np.array([[5, 5], [5, 5]]), 2).tolist() == [[5, 5]]
