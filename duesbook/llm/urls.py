"""Filtering of web addresses by rules and, where none fits, by their lexical form.

Gradient-boosted trees learn from labelled addresses: length, depth, shares of
digits and other signs, entropy, parameters, and how often addresses of the
same suffix are blocked.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ALLOW, BLOCK = "allow", "block"
#: Labelled addresses that the trees are trained on, at most about so many.
TRAINING_ROWS = 20_000

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """`verdict` for a host with all its subdomains, where the path begins with `path`."""

    verdict: str
    host: str
    path: str = "/"


def host_of(url: Column) -> Column:
    """From behind the first `://` up to `/`, `?`, `#` or the end; A-Z in lower case; empty without `://`."""
    return F.coalesce(F.translate(F.regexp_extract(url, "(?s)^.*?://([^/?#]*)", 1), _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """From the end of the host up to `?`, `#` or the end."""
    return F.coalesce(F.regexp_extract(url, "(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def apply_rules(urls: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add rule (host and path of the longest one that fits, else null) and ruled (its verdict); needs host and path."""
    name, verdict = F.lit(None).cast("string"), F.lit(None).cast("string")
    for r in sorted(rules, key=lambda r: (len(r.host) + len(r.path), r.host, r.path)):
        fits = ((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path)
        name, verdict = F.when(fits, r.host + r.path).otherwise(name), F.when(fits, r.verdict).otherwise(verdict)
    return urls.withColumns({"rule": name, "ruled": verdict})


def _features(url: Column, host: Column, path: Column) -> dict[str, Column]:
    n = F.greatest(F.length(url), F.lit(1))
    share = lambda pattern: (F.length(F.regexp_replace(url, pattern, "")) / n).cast("double")
    part = lambda c: (F.length(url) - F.length(F.replace(url, c))) / n
    entropy = F.aggregate(F.array_distinct(F.split(url, "")), F.lit(0.0), lambda h, c: F.when(c == "", h).otherwise(h - part(c) * F.log2(part(c))))
    count = lambda text, c: (F.length(text) - F.length(F.translate(text, c, ""))).cast("double")
    return {
        "url_length": F.length(url).cast("double"), "host_length": F.length(host).cast("double"), "host_parts": count(host, "."), "host_hyphens": count(host, "-"),
        "depth": count(path, "/"), "digits": share("[^0-9]"), "signs": share("[A-Za-z0-9/.:]"), "parameters": count(url, "=&"), "entropy": entropy,
    }


def judge_urls(urls: DataFrame, labelled: DataFrame, url_column: str = "url", training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Add `blocked`, the probability (0 to 1) that an address should be blocked.

    `labelled` has columns url and verdict; about `training_rows` of them train
    the trees.  Rows with a null address or verdict are not learned from.  A
    null address is judged as an empty one.  With labels of one kind only, that
    kind decides; with none, nothing is blocked.  Every row stays.
    """
    suffix_of = lambda url: F.regexp_extract(host_of(url), r"([^.]*)$", 1)
    known = labelled.select("url", (F.col("verdict") == BLOCK).cast("double").alias("label")).where("url is not null and label is not null")
    n, n_blocked = known.agg(F.count("*"), F.coalesce(F.sum("label"), F.lit(0.0))).first()
    if n_blocked in (0, n):
        return urls.withColumn("blocked", F.lit(1.0 if n and n_blocked else 0.0))
    usual = n_blocked / n
    suffixes = known.groupBy(suffix_of(F.col("url")).alias("_suffix")).agg(((F.sum("label") + 10 * usual) / (F.count("*") + 10)).alias("_suffix_blocked"))

    def described(rows: DataFrame, url: str) -> DataFrame:
        text = F.coalesce(F.col(url), F.lit(""))
        values = _features(text, host_of(text), path_of(text))
        rows = rows.withColumn("_suffix", suffix_of(text)).join(suffixes, "_suffix", "left")
        rows = rows.withColumns({f"_{k}": v for k, v in values.items()} | {"_suffix_blocked": F.coalesce("_suffix_blocked", F.lit(usual))})
        return VectorAssembler(inputCols=[*(f"_{k}" for k in values), "_suffix_blocked"], outputCol="_features").transform(rows)

    sample = known.where(F.pmod(F.xxhash64("url", F.monotonically_increasing_id()), F.lit(1_000_000)) < int(1e6 * training_rows / n))
    trees = GBTClassifier(featuresCol="_features", labelCol="label", maxIter=10, maxDepth=4, seed=1, cacheNodeIds=False)
    model = trees.fit(described(sample, "url").select("_features", "label").coalesce(4))
    model.setPredictionCol("").setRawPredictionCol("").setProbabilityCol("_probability")
    judged = model.transform(described(urls, url_column))
    return judged.select(*[judged[c] for c in urls.columns if c != "blocked"], vector_to_array("_probability")[1].alias("blocked"))
