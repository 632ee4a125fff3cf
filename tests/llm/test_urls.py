import random

from pyspark.sql import functions as F

from duesbook.llm import urls

RULES = [urls.Rule("block", "net"), urls.Rule("allow", "example.net", "/en/")]


def test_host_path_and_longest_rule(spark):
    cases = {
        "http://a.EXAMPLE.net/en/x?q=/y#z": ("a.example.net", "/en/x", "example.net/en/", "allow"), "x://b.net/en/": ("b.net", "/en/", "net/", "block"),
        "x://net": ("net", "", None, None), "x://net?a://b/c": ("net", "", None, None), "x://bnet/": ("bnet", "/", None, None), "no address": ("", "", None, None),
        "x://ÄB.net/\n/c": ("Äb.net", "/\n/c", "net/", "block"), "": ("", "", None, None), None: ("", "", None, None),
    }
    df = spark.createDataFrame([(u,) for u in cases], "url string")
    found = urls.apply_rules(df.withColumns({"host": urls.host_of(F.col("url")), "path": urls.path_of(F.col("url"))}), RULES)
    assert {r.url: (r.host, r.path, r.rule, r.ruled) for r in found.collect()} == cases


def test_trees_tell_held_out_addresses_apart(spark):
    """Addresses made up for the test: the blocked ones are longer and full of digits and parameters."""
    r = random.Random(2)
    word = lambda letters, n: "".join(r.choice(letters) for _ in range(n))
    good = [f"https://www.{word('abcdefgh', 7)}.example/{word('abcdefgh', 5)}/{r.randint(1, 99)}" for _ in range(300)]
    bad = [f"http://{word('abc0123456789', 15)}.example/{word('abc0123456789', 9)}?id={r.randint(1, 9**9)}&s=1" for _ in range(300)]
    rows = [(u, "allow") for u in good] + [(u, "block") for u in bad]
    r.shuffle(rows)
    learn = spark.createDataFrame([*rows[:400], (None, "block"), ("x", None)], "url string, verdict string")
    held_out = spark.createDataFrame([*rows[400:], (None, "allow"), ("", "allow")], "url string, label string")
    found = urls.judge_urls(held_out, learn).collect()
    assert len(found) == 202
    assert sum((x.blocked >= 0.5) == (x.label == "block") for x in found if x.url) >= 190
    nothing = urls.judge_urls(held_out, learn.limit(0)).collect()
    assert len(nothing) == 202 and not any(x.blocked for x in nothing)
