import hashlib
import math

import numpy as np

from duesbook.llm import centroids
from duesbook.llm.centroids import cluster_vectors

NAN, INF = float("nan"), float("inf")
SCHEMA = "vec_id long, embedding array<float>, cluster string, block int"


def brute_force(rows, clusters, rounds):
    """Lloyd's rounds in plain integers."""
    x = {i: [math.floor(256 * c) for c in v] for i, v in rows}
    centres = [x[i] for i in sorted(x, key=lambda i: hashlib.sha256(f"2:{i}".encode()).hexdigest())[:clusters]]
    distance = lambda a, b: sum((p - q) ** 2 for p, q in zip(a, b, strict=True))
    assign = lambda: {i: min((distance(v, c), k) for k, c in enumerate(centres)) for i, v in x.items()}
    for _ in range(rounds):
        own = assign()
        for k in range(len(centres)):
            members = [x[i] for i in x if own[i][1] == k]
            if members:
                centres[k] = [sum(c) // len(members) for c in zip(*members, strict=True)]
    own = assign()
    inertia = [sum(d for d, k in own.values() if k == c) for c in range(len(centres))]
    sha = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centres]
    return {i: (k, d, inertia[k], sum(inertia), sha[k]) for i, (d, k) in own.items()}


def test_equals_brute_force(spark, monkeypatch):
    """Vectors made up for the test, with ties and repeated rows, beside rows that can't be used."""
    r = np.random.default_rng(4)
    x = (r.normal(size=(5, 20))[r.integers(0, 5, 250)] + r.normal(size=(250, 20)) * 0.4).round(1).astype(np.float32)
    x[200:] = x[0]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(900, None), (901, [None] + [1.0] * 19), (902, [NAN] * 20), (903, [INF] * 20), (904, []), (905, [1.0] * 5), (906, [1e30] * 20), (None, [1.0] * 20)]
    df = spark.createDataFrame([(i, v, "x", 7) for i, v in rows + odd], SCHEMA).repartition(3)
    monkeypatch.setattr(centroids, "BLOCK", 40)
    found = {r.vec_id: tuple(r)[1:] for r in cluster_vectors(df, 12, 3, dimensions=20).collect()}
    assert found == brute_force(rows, 12, 3)


def test_few_and_no_vectors(spark):
    df = spark.createDataFrame([(1, [1.0, 2.0], "", 0), (2, [3.0, 2.0], "", 0)], SCHEMA)
    assert sorted((r.vec_id, r.distance, r.inertia) for r in cluster_vectors(df, 5, 2, dimensions=2).collect()) == [(1, 0, 0), (2, 0, 0)]
    assert cluster_vectors(df, dimensions=3).collect() == []
