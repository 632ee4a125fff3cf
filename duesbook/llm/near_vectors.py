"""Near copies among embeddings, found through a pruned neighbourhood graph.

Vectors are dealt to the shards of several near cluster centres.  Each shard
builds a graph in which a vector keeps only neighbours that no kept neighbour
leads to; the adjacency lists of all shards are united.  Each vector then
searches the graph of its nearest centre greedily from entry points and, once
among its near copies, goes on through all that are within range.  What it
finds is verified in double precision.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duesbook.llm import vectors
from duesbook.llm.components import connected_components
from duesbook.llm.scratch import Scratch

#: Vectors for each centre, centres at most, vectors sampled for each, and centres that a vector is dealt to.
CENTRE_VECTORS, CENTRES, SAMPLED, OVERLAP = 500, 2000, 20, 3
#: Members of a shard that one task takes together with as many others.
BLOCK = 1024
#: Neighbours considered and kept, random ones among those considered, and how much nearer a kept one must lead.
CONSIDERED, KEPT, FAR, ALPHA = 32, 16, 16, 1.2
#: Best vectors held during a search, and its entry points.
BEAM, ENTRIES = 32, 32


def find_centres(sample: np.ndarray, n: int) -> np.ndarray:
    """Unit centres of n clusters of unit vectors."""
    r = np.random.default_rng(0)
    centres = sample[r.choice(len(sample), n, replace=False)]
    for _ in range(6):
        nearest = (sample @ centres.T).argmax(1)
        total = np.zeros_like(centres)
        np.add.at(total, nearest, sample)
        length = np.linalg.norm(total, axis=1, keepdims=True)
        centres = np.where(length > 1e-9, total / np.maximum(length, 1e-9), centres)
    return centres


def build_graph(x: np.ndarray) -> np.ndarray:
    """Neighbours of each unit vector after robust pruning, -1 where there are fewer than KEPT."""
    n, r = len(x), np.random.default_rng(0)
    near = x @ x.T
    np.fill_diagonal(near, -2)
    k = min(CONSIDERED, n - 1)
    options = np.argpartition(-near, k - 1, axis=1)[:, :k] if k else np.empty((n, 0), np.int64)
    options = np.concatenate((options, r.integers(0, n, (n, FAR))), axis=1)
    rows = np.arange(n)[:, None]
    options = np.take_along_axis(options, np.argsort(-near[rows, options], axis=1), 1)
    mine = 1 - near[rows, options]
    open_, kept = options != rows, np.full((n, KEPT), -1)
    count = np.zeros(n, np.int64)
    for j in range(options.shape[1]):
        take = np.flatnonzero(open_[:, j] & (count < KEPT))
        chosen = options[take, j]
        kept[take, count[take]] = chosen
        count[take] += 1
        led_to = ALPHA * (1 - near[chosen[:, None], options[take]]) <= mine[take]
        open_[take] &= ~led_to & (options[take] != chosen[:, None])
    return kept


def search_graph(x: np.ndarray, graph: np.ndarray, asks: np.ndarray, least: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (position in `asks`, vector) whose cosine is at least `least`, as far as the graph leads there."""
    n, q = len(x), x[asks]
    seen = np.zeros((len(asks), n + 1), bool)
    seen[:, n] = True  # where a list has ended
    graph = np.where(graph < 0, n, graph)
    padded = np.concatenate((x, np.zeros((1, x.shape[1]), x.dtype)))
    entries = np.unique(np.append(np.random.default_rng(1).integers(0, n, ENTRIES - 1), (x @ x.sum(0)).argmax()))
    rows = np.arange(len(asks))[:, None]
    beam = np.tile(entries, (len(asks), 1))
    score, done = q @ x[entries].T, np.zeros(beam.shape, bool)
    seen[:, entries] = True
    pairs = [np.argwhere(score >= least)]
    pairs[0][:, 1] = entries[pairs[0][:, 1]]
    while True:
        best = np.where(done, -np.inf, score).argmax(1)
        active = np.flatnonzero(~done[rows[:, 0], best] & (score[rows[:, 0], best] > -np.inf))
        if not len(active):
            break
        done[active, best[active]] = True
        new = graph[beam[active, best[active]]]
        value = np.einsum("qd,qkd->qk", q[active], padded[new])
        value[seen[active[:, None], new]] = -np.inf
        seen[active[:, None], new] = True
        i, j = np.nonzero(value >= least)
        pairs.append(np.column_stack((active[i], new[i, j])))
        all_score = np.concatenate((score[active], value), axis=1)
        top = np.argpartition(-all_score, min(BEAM, all_score.shape[1]) - 1, axis=1)[:, : score.shape[1]]
        score[active] = np.take_along_axis(all_score, top, 1)
        beam[active] = np.take_along_axis(np.concatenate((beam[active], new), axis=1), top, 1)
        done[active] = np.take_along_axis(np.concatenate((done[active], np.zeros(new.shape, bool)), axis=1), top, 1)
    waiting, found = [np.concatenate(pairs)], []
    while waiting:
        part = waiting.pop()
        if len(part) > 50_000:
            waiting += [part[50_000:], part[:50_000]]
            continue
        found.append(part)
        a, b = np.repeat(part[:, 0], graph.shape[1]), graph[part[:, 1]].ravel()
        a, b = np.divmod(np.unique((a * (n + 1) + b)[~seen[a, b]]), n + 1)
        seen[a, b] = True
        near = np.einsum("ij,ij->i", q[a], x[b]) >= least
        if near.any():
            waiting.append(np.column_stack((a[near], b[near])))
    return tuple(np.concatenate(found).T)


def _deal(centres: np.ndarray):
    def run(batches):
        for b in batches:
            if b.num_rows:
                x = vectors.matrix(b.column("vector"))
                x = x / np.abs(x).max(1, keepdims=True)
                x /= np.linalg.norm(x, axis=1, keepdims=True)
                shards = np.argsort(-(x @ centres.T), axis=1, kind="stable")[:, :OVERLAP]
                unit = pa.ListArray.from_arrays(pa.array(np.arange(0, x.size + 1, x.shape[1], dtype=np.int32)), pa.array(x.ravel()))
                repeat = pa.array(np.repeat(np.arange(b.num_rows), shards.shape[1]))
                home = np.tile(np.arange(shards.shape[1]) == 0, b.num_rows)
                yield pa.record_batch([b.column("id").take(repeat), b.column("copies").take(repeat), unit.take(repeat), pa.array(shards.ravel()), pa.array(home)], names=["id", "copies", "unit", "shard", "home"])
    return run


def _build(table: pa.Table) -> pa.Table:
    ids, x = table.column("id").to_numpy(), vectors.matrix(table.column("unit")).astype(np.float32)
    kept = build_graph(x)
    a, b = np.nonzero(kept >= 0)
    b = kept[a, b]
    return pa.table([pa.array(ids[np.concatenate((a, b))]), pa.array(ids[np.concatenate((b, a))])], names=["id", "neighbour"])


def _link(least: float):
    def run(table: pa.Table) -> pa.Table:
        ids, order = np.unique(table.column("id").to_numpy(), return_index=True)
        table = table.take(pa.array(order))
        copies, home, left, right = (table.column(c).to_numpy() for c in ("copies", "home", "left", "right"))
        exact = vectors.matrix(table.column("unit"))
        lists = table.column("neighbours").combine_chunks()
        owner, to = np.repeat(np.arange(len(ids)), np.diff(lists.offsets.to_numpy())), lists.flatten().to_numpy()
        at = np.minimum(np.searchsorted(ids, to), len(ids) - 1)
        owner, at = owner[ids[at] == to], at[ids[at] == to]
        place = np.arange(len(owner)) - np.searchsorted(owner, owner)
        graph = np.full((len(ids), int(place.max(initial=0)) + 1), -1)
        graph[owner, place] = at
        links, label = np.zeros(len(ids), np.int64), np.arange(len(ids))
        asks = np.flatnonzero(home)
        for part in np.array_split(asks, -(-len(asks) // 512)) if len(asks) else []:
            a, b = search_graph(exact.astype(np.float32), graph, part, least - 1e-4)
            a = part[a]
            # Two blocks of one shard meet in one task for each pair; links inside a block count where it is by itself.
            counts = (a != b) & ((left[a] & right[b]) | (right[a] & left[b]))
            a, b = a[counts], b[counts]
            sure = np.concatenate([np.einsum("ij,ij->i", exact[a[k : k + 100_000]], exact[b[k : k + 100_000]]) >= least for k in range(0, len(a), 100_000)] or [np.empty(0, bool)])
            a, b = a[sure], b[sure]
            np.add.at(links, a, copies[b])
            while len(a) and (label[a] != label[b]).any():
                low = np.minimum(label[a], label[b])
                np.minimum.at(label, a, low), np.minimum.at(label, b, low)
                np.minimum.at(label, label[a], low), np.minimum.at(label, label[b], low)
                label = label[label]
        for _ in range(len(ids)):
            if (label == label[label]).all():
                break
            label = label[label]
        some = (links > 0) | (label != np.arange(len(ids)))
        return pa.table([pa.array(ids[some]), pa.array(ids[label[some]]), pa.array(links[some])], names=["id", "reaches", "links"])
    return run


def link_near_vectors(embeddings: DataFrame, cosine: float = 0.9, id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """Link vectors whose cosine is at least `cosine`.

    Returns one row per input row: the id column, n_links (other rows linked
    directly), component_id (smallest id reachable by links, its own included)
    and kept (whether that is its own).  Vectors that can't be compared (null,
    zero, not finite, of another length) and rows with a null id link with
    nothing.  Equal vectors are compared once.  Other columns are ignored.
    """
    scratch = Scratch(embeddings.sparkSession)
    rows = vectors.comparable(embeddings, id_column, vector_column).withColumn("key", F.xxhash64("vector"))
    distinct = scratch.write(rows.groupBy("key").agg(F.min("id").alias("id"), F.count("*").alias("copies"), F.first("vector").alias("vector")), "vectors")
    n = distinct.count()
    n_centres = min(CENTRES, 1 + n // CENTRE_VECTORS)
    chosen = distinct.where(F.pmod(F.xxhash64("key", F.lit(1)), F.lit(1_000_000)) < int(1e6 * min(1, 2 * SAMPLED * n_centres / max(n, 1)))).select("vector").toArrow()
    sample = vectors.matrix(chosen.column("vector")) if chosen.num_rows else np.ones((1, 1))
    sample = sample / np.abs(sample).max(1, keepdims=True)
    centres = find_centres(sample / np.linalg.norm(sample, axis=1, keepdims=True), min(n_centres, len(sample)))

    dealt = scratch.write(distinct.select("id", "copies", "vector").mapInArrow(_deal(centres), "id long, copies long, unit array<double>, shard long, home boolean"), "vector-shards")
    blocks = dealt.groupBy("shard").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("n_blocks"))
    placed = dealt.join(blocks, "shard").withColumn("block", F.pmod(F.xxhash64("id"), "n_blocks").cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)))
    placed = placed.select(
        "id", "copies", "unit", "home", "shard", F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
        (F.col("block") <= F.col("other")).alias("left"), (F.col("block") >= F.col("other")).alias("right"),
    )
    edges = placed.select("id", "unit", "shard", "low", "high").groupBy("shard", "low", "high").applyInArrow(_build, "id long, neighbour long")
    graph = scratch.write(edges.groupBy("id").agg(F.collect_set("neighbour").alias("neighbours")), "vector-graph")
    groups = placed.join(graph, "id", "left").withColumn("neighbours", F.coalesce("neighbours", F.array().cast("array<long>")))
    links = scratch.write(groups.groupBy("shard", "low", "high").applyInArrow(_link(cosine), "id long, reaches long, links long"), "vector-links")

    scratch.remove(dealt, graph)
    reached = connected_components(links, "id", "reaches")
    found = distinct.select("key", "id", "copies").join(links.groupBy("id").agg(F.sum("links").alias("links")), "id", "left").join(reached, F.col("id") == F.col("node"), "left")
    found = found.select("key", F.coalesce("component", "id").alias("component"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"))
    # A row is told from others of its id by its vector.
    own = embeddings.select(F.col(id_column).cast("long").alias("id"), F.xxhash64(F.col(vector_column).cast("array<double>")).alias("key"))
    keys = rows.select("key").distinct().join(found, "key")
    joined = own.join(keys, (own["key"] == keys["key"]) & own["id"].isNotNull(), "left")
    component = F.coalesce("component", "id")
    return joined.select(F.col("id").alias(id_column), F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"), (component == F.col("id")).alias("kept"))


def audit_recall(embeddings: DataFrame, linked: DataFrame, one_in: int = 100, cosine: float = 0.9, id_column: str = "vec_id", vector_column: str = "embedding") -> float:
    """Share of the links of one in so many vectors that `linked` has, by comparing these with all vectors."""
    rows = vectors.comparable(embeddings, id_column, vector_column)
    sample = rows.where(F.pmod(F.xxhash64("id"), F.lit(one_in)) == 0).toArrow()
    if not sample.num_rows:
        return 1.0
    ids, x = sample.column("id").to_numpy(), vectors.matrix(sample.column("vector"))
    x = x / np.linalg.norm(x, axis=1, keepdims=True)

    def count(batches):
        for b in batches:
            y = vectors.matrix(b.column("vector")) if b.num_rows else np.ones((0, x.shape[1]))
            near = x @ (y / np.linalg.norm(y, axis=1, keepdims=True)).T >= cosine
            yield pa.record_batch([pa.array(ids), pa.array(near.sum(1))], names=["id", "n"])

    true = rows.mapInArrow(count, "id long, n long").groupBy("id").agg((F.sum("n") - 1).alias("n"))
    both = true.join(linked.select(F.col(id_column).alias("id"), "n_links"), "id").agg(F.sum("n"), F.sum(F.least("n", "n_links"))).first()
    return both[1] / both[0] if both[0] else 1.0
