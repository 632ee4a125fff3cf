"""Centroid clustering of embeddings, dealt out by dimensions.

Vectors are cut into blocks of rows and each block into slices of dimensions.
A task that holds one slice needs only the same slice of the centroids: it
gives exact partial distances, which `reduceByKey` adds up per block before the
nearest centroid is taken.  With the assignments, each slice then finds its own
part of the new centroids.  All numbers are whole, so no result depends on the
order of additions.

Only centroids, counts and sums (their number times the dimensions) reach the
driver.  The slices are read from shared storage in every round, so a lost
executor costs its own tasks only.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import RDD, TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duesbook.llm.scratch import Scratch

#: Vectors in a block, and dimensions in a slice.
BLOCK, SLICE = 4_096, 16
#: Whole-number entries of this size and more would make squared distances too large for a long.
TOO_LARGE = 2**27


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Cut a task's vectors into blocks and slices; the first slice of a block carries the ids."""
    block = TaskContext.get().partitionId() << 32
    for batch in batches:
        for begin in range(0, batch.num_rows, BLOCK):
            part = batch.slice(begin, BLOCK)
            x = part.column("x").flatten().to_numpy().reshape(part.num_rows, -1)
            firsts = range(0, x.shape[1], SLICE)
            yield pa.record_batch(
                [
                    pa.array([block] * len(firsts)), pa.array(list(firsts), pa.int32()), pa.array([np.ascontiguousarray(x[:, k : k + SLICE]).tobytes() for k in firsts]),
                    pa.array([part.column("id").to_pylist(), *[None] * (len(firsts) - 1)], pa.list_(pa.int64())),
                ],
                names=["block", "first", "entries", "ids"],
            )
            block += 1


def _assign(slices: RDD, centroids: np.ndarray) -> RDD:
    """Per block: the nearest centroid of each vector (the smaller number among equals) and the squared distance."""

    def partial(row: tuple[int, tuple[int, np.ndarray]]) -> tuple[int, np.ndarray]:
        block, (first, x) = row
        own = centroids[:, first : first + x.shape[1]]
        return block, (x * x).sum(1)[:, None] - 2 * (x @ own.T) + (own * own).sum(1)

    def nearest(distances: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        best = distances.argmin(1)
        return best, distances[np.arange(len(best)), best]

    return slices.map(partial).reduceByKey(np.add).mapValues(nearest)


def _move(slices: RDD, assigned: RDD, centroids: np.ndarray) -> np.ndarray:
    """Each slice of the centroids becomes the mean of its vectors' slices, rounded down; empty ones stay."""
    k = len(centroids)

    def sums(row: tuple) -> tuple[int, np.ndarray]:
        (first, x), (best, _) = row[1]
        total = np.zeros((k, x.shape[1] + 1), np.int64)
        np.add.at(total, best, np.column_stack((np.ones(len(x), np.int64), x)))
        return first, total

    moved = centroids.copy()
    for first, total in slices.join(assigned).map(sums).reduceByKey(np.add).collect():
        full = total[:, 0] > 0
        moved[full, first : first + total.shape[1] - 1] = total[full, 1:] // total[full, :1]
    return moved


def cluster_vectors(
    embeddings: DataFrame, clusters: int = 40, rounds: int = 5, dimensions: int = 64, scale: int = 256, seed: int = 2, id_column: str = "vec_id", vector_column: str = "embedding"
) -> DataFrame:
    """Assign every vector to one of `clusters` centroids after so many rounds of moving these.

    Entries are multiplied by `scale` and rounded down.  The first centroids are
    the vectors whose ids have the smallest hashes (sha256 of seed:id).  Returns
    one row per vector: the id column, cluster (from 0), distance (squared),
    cluster_inertia and inertia (distances summed over the cluster and over
    all), and centroid_sha256 (of the centroid's entries, joined by commas).

    Vectors that are null, of another length, or hold null, non-finite or very
    large entries (2**27 and more after scaling) are left out, as are null ids.
    With fewer vectors than clusters, each is its own first centroid.  Repeated
    rows count each; other columns are ignored.  An empty table gives no rows.
    """
    spark = embeddings.sparkSession
    entries = F.col(vector_column).cast("array<double>")
    good = F.forall(entries, lambda c: c.isNotNull() & ~F.isnan(c) & (F.abs(c * scale) < TOO_LARGE))
    rows = embeddings.where((F.size(entries) == dimensions) & good & F.col(id_column).isNotNull())
    rows = rows.select(F.col(id_column).cast("long").alias("id"), F.transform(entries, lambda c: F.floor(c * scale)).alias("x"))
    first = rows.orderBy(F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256), "x").select("x").limit(clusters).collect()
    out = f"{id_column} long, cluster int, distance long"
    if first:
        centroids = np.array([r.x for r in first], dtype=np.int64)
        table = Scratch(spark).write(rows.mapInArrow(_slices, "block long, first int, entries binary, ids array<long>"), "vector-slices")

        def read(r) -> tuple[int, tuple[int, np.ndarray]]:
            width = min(SLICE, dimensions - r.first)
            return r.block, (r.first, np.frombuffer(r.entries, np.int64).reshape(-1, width))

        slices = table.select("block", "first", "entries").rdd.map(read)
        for _ in range(rounds):
            centroids = _move(slices, _assign(slices, centroids), centroids)
        ids = table.where("first = 0").select("block", "ids").rdd.map(tuple)
        assigned = ids.join(_assign(slices, centroids)).flatMap(lambda r: zip(r[1][0], r[1][1][0].tolist(), r[1][1][1].tolist(), strict=True))
        found = Scratch(spark).write(spark.createDataFrame(assigned, out), "assigned-vectors")
    else:
        centroids, found = np.zeros((0, dimensions), np.int64), spark.createDataFrame([], out)
    inertia = {r.cluster: r.inertia for r in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    hashes = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    # One row per centroid, so the join's other side is never larger than their number.
    totals = spark.createDataFrame([(c, v, sum(inertia.values()), hashes[c]) for c, v in inertia.items()], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(totals), "cluster").select(id_column, "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
