import re

import pytest

from duesbook.llm.jaccard import jaccard_join
from made_up import documents


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]+", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def brute_force(rows):
    sets = [(i, shingles(t)) for i, t in rows]
    n_links, reach = [0] * len(sets), list(range(len(sets)))

    def root(k):
        while reach[k] != k:
            k = reach[k]
        return k

    for a, (_, x) in enumerate(sets):
        for b, (_, y) in enumerate(sets[:a]):
            if x and y and 100 * len(x & y) >= 80 * len(x | y):
                n_links[a] += 1
                n_links[b] += 1
                reach[max(root(a), root(b))] = min(root(a), root(b))
    least = {}
    for k, (i, _) in enumerate(sets):
        least[root(k)] = min(i, least.get(root(k), i))
    return sorted((i, len(s), least[root(k)], n_links[k]) for k, (i, s) in enumerate(sets))


def run(spark, rows):
    df = spark.createDataFrame([(i, t, "made up") for i, t in rows], "doc_id long, text string, key string")
    return sorted(tuple(r) for r in jaccard_join(df).select("doc_id", "n_shingles", "component_id", "n_links").collect())


def test_equals_brute_force_on_edited_copies_and_odd_texts(spark):
    rows = documents(seed=5, originals=25, copies=6)
    assert run(spark, rows) == brute_force(rows)


@pytest.mark.parametrize("shared, linked", [(80, True), (79, False)])
def test_threshold_is_exact(spark, shared, linked):
    """Sets of 90 shingles that share 80 have similarity 0.8; with 79 it is 0.78."""
    a = [f"w{i}" for i in range(94)]
    b = a[: shared + 4] + [f"v{i}" for i in range(90 - shared)]
    found = run(spark, [(1, " ".join(a)), (2, " ".join(b))])
    assert found == [(1, 90, 1, int(linked)), (2, 90, 1 if linked else 2, int(linked))]


def test_empty_table(spark):
    assert run(spark, []) == []
