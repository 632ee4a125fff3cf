"""Nearest neighbours by inner product, by counting hash collisions.

Vectors are projected onto single directions, each a sorted array.  Around a
query's own projections windows grow (virtual rehashing) until enough vectors
have fallen into the windows of most directions; only these are compared
exactly.  Vectors are searched in blocks of bounded size, each with the whole
set of queries in chunks, and the best of all blocks are kept.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duesbook.llm import vectors

#: Vectors and queries compared in one task.
BLOCK, QUERIES = 16_384, 4_096
#: Directions, and the share of them in which a vector must collide with the query.
DIRECTIONS, COLLISIONS = 64, 0.8
#: Share of a block that is compared exactly, and how much windows grow at a time.
VERIFIED, GROWTH = 0.12, 1.3


def collision_search(base: np.ndarray, queries: np.ndarray, k: int) -> list[np.ndarray]:
    """For each query, positions of likely neighbours of largest inner product: at least k, if there are so many."""
    n, d = base.shape
    # One more component makes all vectors equally long: the largest product is then the least distance.
    square = (base * base).sum(1)
    base = np.column_stack((base, np.sqrt(np.maximum(0, square.max() - square))))
    queries = np.column_stack((queries * (np.sqrt(square.max()) / np.sqrt((queries * queries).sum(1)))[:, None], np.zeros(len(queries))))
    r = np.random.default_rng(0)
    axes = np.concatenate([np.linalg.qr(r.normal(size=(d + 1, d + 1)))[0] for _ in range(-(-DIRECTIONS // (d + 1)))], axis=1)[:, :DIRECTIONS]
    projected = (base @ axes).T
    order = np.argsort(projected, axis=1)
    ordered = np.take_along_axis(projected, order, 1)
    m, enough, first_width = len(order), min(n, max(10 * k, int(VERIFIED * n))), max(1e-12, float(projected.std()))
    out = []
    for at in queries @ axes:
        count, width = np.zeros(n, np.int64), first_width
        low = high = np.array([np.searchsorted(x, p) for x, p in zip(ordered, at, strict=True)])
        while True:
            new_low = np.array([np.searchsorted(x, p - width) for x, p in zip(ordered, at, strict=True)])
            new_high = np.array([np.searchsorted(x, p + width, side="right") for x, p in zip(ordered, at, strict=True)])
            rings = [order[j, a:b] for j in range(m) for a, b in ((new_low[j], low[j]), (high[j], new_high[j])) if a < b]
            if rings:
                count += np.bincount(np.concatenate(rings), minlength=n)
            low, high = new_low, new_high
            found = np.flatnonzero(count >= COLLISIONS * m)
            if len(found) >= enough:
                out.append(found)
                break
            width *= GROWTH
    return out


def _search(k: int):
    def run(table: pa.Table) -> pa.Table:
        ids, asks, x = table.column("id").to_numpy(), table.column("asks").to_numpy(), vectors.matrix(table.column("vector"))
        base_ids, base, query_ids, queries = ids[~asks], x[~asks], ids[asks], x[asks]
        found = []
        if len(base) and len(queries):
            for query, q, near in zip(query_ids, queries, collision_search(base, queries, k + 1), strict=True):
                near = near[base_ids[near] != query]
                score = base[near] @ q
                best = np.lexsort((base_ids[near], -score))[:k]
                found.append((np.full(len(best), query), base_ids[near][best], score[best]))
        query, near, score = (np.concatenate(c) for c in zip(*found, strict=True)) if found else (np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))
        return pa.table([pa.array(query), pa.array(near), pa.array(score)], names=["query_id", "id", "score"])
    return run


def nearest_neighbours(embeddings: DataFrame, queries: DataFrame, k: int = 20, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """For each query its k nearest rows of another id, by inner product in double precision.

    Returns query_id, rank (from 1), the id column and score, ties to the smaller
    id.  Vectors that can't be compared (null, zero, not finite, of another
    length than most of `embeddings`) take no part.  A repeated row is a candidate once for each copy; a
    repeated query is answered once.  Other columns are ignored.
    """
    length = vectors.usual_length(embeddings, id_column, vector_column)
    base, asked = (vectors.comparable(x, id_column, vector_column, length) for x in (embeddings, queries))
    asked = asked.dropDuplicates(["id"])
    blocks, chunks = 1 + base.count() // BLOCK, 1 + asked.count() // QUERIES
    spread = lambda rows, own, n_own, other, n_other, asks: rows.select(
        "*", F.pmod(F.xxhash64("id"), F.lit(n_own)).alias(own), F.lit(asks).alias("asks"), F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_other - 1).cast("long"))).alias(other)
    )
    dealt = spread(base, "block", blocks, "chunk", chunks, False).unionByName(spread(asked, "chunk", chunks, "block", blocks, True))
    found = dealt.groupBy("block", "chunk").applyInArrow(_search(k), "query_id long, id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", F.col("id").alias(id_column), "score")
