import numpy as np
import pytest

from duesbook.llm.near_vectors import audit_recall, link_near_vectors
from duesbook.llm.nearest import nearest_neighbours

NAN, INF = float("nan"), float("inf")
ODD = [(9001, None), (9002, [0.0] * 16), (9003, [1.0] * 15 + [NAN]), (9004, [INF] + [1.0] * 15), (9005, [None] + [1.0] * 15), (9006, []), (9007, [1.0] * 3), (None, [1.0] * 16)]
SCHEMA = "vec_id long, embedding array<float>, id string"


@pytest.fixture(scope="module")
def made():
    """Clusters, groups of near copies and repeated vectors, made up for the test."""
    r = np.random.default_rng(3)
    x = r.normal(size=(8, 16))[r.integers(0, 8, 1500)] * 0.7 + r.normal(size=(1500, 16))
    for size in (2, 3, 10, 300):
        at = r.choice(1500, size, replace=False)
        x[at] = x[at[0]] * r.uniform(0.5, 2, (size, 1)) + r.normal(size=(size, 16)) * 0.03
    x[r.choice(1500, 40, replace=False)] = x[7]
    return x.astype(np.float32)


def frame(spark, x):
    return spark.createDataFrame([(i, v.tolist(), "x") for i, v in enumerate(x)] + [(i, v, "x") for i, v in ODD], SCHEMA)


def test_links_equal_brute_force(spark, made):
    x = made.astype(float)
    x /= np.linalg.norm(x, axis=1, keepdims=True)
    near = x @ x.T >= 0.9
    np.fill_diagonal(near, False)
    component = np.arange(len(x))
    while True:
        new = np.array([min(component[i], component[near[i]].min(initial=len(x))) for i in range(len(x))])
        if (new == component).all():
            break
        component = new
    df = frame(spark, made)
    linked = link_near_vectors(df)
    found = {r.vec_id: r for r in linked.collect()}
    assert len(found) == len(made) + len(ODD)
    assert all(found[i][1:] == (0, i, None if i is None else True) for i, _ in ODD)
    links = np.array([found[i].n_links for i in range(len(x))])
    assert (links <= near.sum(1)).all() and links.sum() >= 0.99 * near.sum()
    assert np.mean([found[i].component_id == component[i] for i in range(len(x))]) >= 0.99
    assert audit_recall(df, linked, 5) >= 0.98
    assert link_near_vectors(df.limit(0)).collect() == []


def test_neighbours_have_high_recall_and_exact_scores(spark, made):
    df = frame(spark, made)
    found = nearest_neighbours(df, df.where("vec_id % 20 = 0"), 10).collect()
    x, hits = made.astype(float), 0
    for q in range(0, len(x), 20):
        own = sorted((r.rank, r.vec_id, r.score) for r in found if r.query_id == q)
        assert [r[0] for r in own] == list(range(1, 11))
        assert own == sorted(own, key=lambda r: (-r[2], r[1])) and q not in [r[1] for r in own]
        assert all(abs(r[2] - x[q] @ x[r[1]]) < 1e-9 for r in own)
        tenth = np.sort(np.delete(x @ x[q], q))[-10]
        hits += sum(r[2] >= tenth - 1e-9 for r in own)
    assert hits >= 0.95 * 10 * len(range(0, len(x), 20))
    few = nearest_neighbours(df.where("vec_id < 4 or vec_id > 9000"), df.where("vec_id = 0"), 10).collect()
    assert sorted(r.vec_id for r in few) == [1, 2, 3]
    assert nearest_neighbours(df.limit(0), df).collect() == []
    # Queries that are mostly of another length than the table's vectors.
    assert {r.query_id for r in nearest_neighbours(df, df.where("vec_id in (0, 9006, 9007)").unionAll(df.where("vec_id = 9007"))).collect()} == {0}
