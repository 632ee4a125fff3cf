import random
import statistics

from duesbook.operators.medians import exact_medians


def test_medians_equal_a_sort(spark):
    """Groups of odd and even size, with many equal, negative, tiny and null values."""
    r = random.Random(1)
    groups = {k: [r.choice([r.gauss(0, 10**r.randint(-9, 9)), 0.0, 5.0, 5.5, -5.0]) for _ in range(n)] for k, n in enumerate([1, 2, 3, 10, 11, 200, 501])}
    groups[99] = [7.0] * 100 + [8.0] * 100
    df = spark.createDataFrame([(k, v) for k, vs in groups.items() for v in [*vs, None]], "k int, x double")
    found = {r.k: (r.n, r["median"]) for r in exact_medians(df, ["k"], "x").collect()}
    assert found == {k: (len(v), statistics.median(v)) for k, v in groups.items()}
