"""Exact Jaccard join of whole texts on word shingles, by T-occurrence search.

Texts with the same shingle set form one class and are compared once.  A
distributed inverted index (postings grouped by shingle range) finds which
shingles occur in more than one class; a class can only have a partner if at
least the required share of its shingles does, which leaves the near copies.
These are ordered rare shingles first, gathered into cells of texts that share
a shingle in their prefixes, and compared inside the cells with DivideSkip: the
short inverted lists are merged and counted, the long ones only probed by
binary search, and texts that reach the required overlap are kept.

Skew: copies cost one comparison whatever their number; shingles found in a
large share of the texts skip the index (they are known to be shared); a large
cell is cut into blocks whose pairs are separate groups.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duesbook.llm import words
from duesbook.llm.components import connected_components
from duesbook.llm.scratch import Scratch

#: Postings that one index task holds, those of the classes that one task collects, postings sent at once, and texts in one block of a cell.
INDEX_POSTINGS, CLASS_POSTINGS, SEND_POSTINGS, BLOCK_TEXTS = 1_500_000, 3_000_000, 1_500_000, 256
#: A shingle is common if it is in one of this many texts; at most so many times the mean set size are.
COMMON_SHARE = 200


def _sets(batch: pa.RecordBatch, size: int) -> list[np.ndarray]:
    """Sorted distinct shingle hashes of each text; a text of fewer words is one shingle."""
    data, at = words.text_bytes(batch.column("text"))
    hashes, _, _, row = words.word_hashes(data, at)
    shingles = words.shingle_hashes(hashes, size)
    out = []
    for a, b in zip(row[:-1], row[1:], strict=True):
        if b - a >= size:
            s = np.sort(shingles[a : b - size + 1])
            out.append(s[np.concatenate(([True], s[1:] != s[:-1]))])
        else:
            out.append(words.shingle_hashes(hashes[a:b], b - a) if b > a else np.empty(0, np.uint64))
    return out


def _set_key(s: np.ndarray) -> int:
    return int(words.mix(s ^ np.uint64(0x5851F42D4C957F2D)).sum(dtype=np.uint64).astype(np.int64))


def _classes_of(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for b in words.blocks(whole, "text"):
                sets = _sets(b, size)
                keys = [_set_key(s) if len(s) else None for s in sets]
                once = {k: s for k, s in zip(keys, sets, strict=True) if k is not None}
                frequent: list = [None] * len(sets)
                if once:
                    h, n = np.unique(np.concatenate(list(once.values())), return_counts=True)
                    often = n >= max(8, len(once) // (COMMON_SHARE // 2))
                    frequent[0] = [{"shingle": int(x), "n": int(c)} for x, c in zip(h[often].view(np.int64), n[often], strict=True)]
                yield pa.record_batch(
                    [b.column("id"), pa.array([len(s) for s in sets], pa.int64()), pa.array(keys, pa.int64()),
                     pa.array(frequent, pa.list_(pa.struct([("shingle", pa.int64()), ("n", pa.int64())])))],
                    names=["id", "n_shingles", "key", "frequent"],
                )
    return run


def _postings(size: int, ranges: int, common: np.ndarray):
    """Rows of packed postings by shingle range; ranges from `ranges` on hold the common shingles, by class."""
    def pack(part: np.ndarray, key: np.ndarray, n: np.ndarray, shingle: np.ndarray) -> Iterator[pa.RecordBatch]:
        order = np.argsort(part, kind="stable")
        part, key, n, shingle = part[order], key[order], n[order], shingle[order]
        cut = np.flatnonzero(np.concatenate(([True], part[1:] != part[:-1], [True])))
        for a, b in zip(cut[:-1], cut[1:], strict=True):
            start = np.flatnonzero(np.concatenate(([True], key[a + 1 : b] != key[a : b - 1])))
            yield pa.record_batch(
                [pa.array([int(part[a])], pa.int64()), pa.array([key[a:b][start].tobytes()]), pa.array([n[a:b][start].tobytes()]),
                 pa.array([np.diff(np.append(start, b - a)).astype(np.int32).tobytes()]), pa.array([shingle[a:b].tobytes()])],
                names=["range", "keys", "sizes", "counts", "shingles"],
            )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()
        held: list[tuple] = []
        waiting = 0
        for whole in batches:
            for b in words.blocks(whole, "text"):
                for s in _sets(b, size):
                    if len(s) and (key := _set_key(s)) not in seen:
                        seen.add(key)
                        held.append((key, s))
                        waiting += len(s)
                if waiting >= SEND_POSTINGS:
                    yield from flush(held)
                    held, waiting = [], 0
        if held:
            yield from flush(held)

    def flush(held: list[tuple]) -> Iterator[pa.RecordBatch]:
        length = np.array([len(s) for _, s in held])
        key, n = np.repeat(np.array([k for k, _ in held], np.int64), length), np.repeat(length.astype(np.int32), length)
        shingle = np.concatenate([s for _, s in held])
        part = ((shingle >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32)).astype(np.int64)
        if len(common):
            at = np.minimum(np.searchsorted(common, shingle), len(common) - 1)
            by_class = ranges + (key.view(np.uint64) % np.uint64(ranges)).astype(np.int64)
            part = np.where(common[at] == shingle, by_class, part)
        yield from pack(part, key, n, shingle)
    return run


def _unpacked(table: pa.Table, name: str, kind: type) -> np.ndarray:
    return np.concatenate([np.frombuffer(x.as_buffer(), kind) for x in table.column(name)])


def _shared(ranges: int, buckets: int, common: np.ndarray, common_n: np.ndarray):
    """For one range: each class's shingles that other classes have too, with the number of classes.

    Classes are packed into a row for each bucket, so that rows do not grow with classes times ranges.
    """
    def run(table: pa.Table) -> pa.Table:
        keys, sizes, counts, shingles = (_unpacked(table, *x) for x in (("keys", np.int64), ("sizes", np.int32), ("counts", np.int32), ("shingles", np.uint64)))
        first = np.zeros(len(keys), bool)
        first[np.unique(keys, return_index=True)[1]] = True
        shingles, owner = shingles[np.repeat(first, counts)], np.repeat(np.arange(first.sum()), counts[first])
        keys, sizes = keys[first], sizes[first]
        if table.column("range")[0].as_py() >= ranges:
            n = common_n[np.searchsorted(common, shingles)]
        else:
            order = np.argsort(shingles)
            shingles, owner = shingles[order], owner[order]
            cut = np.flatnonzero(np.concatenate(([True], shingles[1:] != shingles[:-1], [True])))
            n = np.repeat(np.diff(cut), np.diff(cut))
            keep = n > 1
            shingles, owner, n = shingles[keep], owner[keep], n[keep]
        bucket = (words.mix(keys.view(np.uint64)) % np.uint64(buckets)).astype(np.int64)
        order = np.lexsort((owner, bucket[owner]))
        shingles, owner, n = shingles[order], owner[order], n[order].astype(np.int32)
        start = np.flatnonzero(np.concatenate(([True], owner[1:] != owner[:-1]))) if len(owner) else np.empty(0, np.int64)
        who, length = owner[start], np.diff(np.append(start, len(owner))).astype(np.int32)
        cut = np.flatnonzero(np.concatenate(([True], bucket[who][1:] != bucket[who][:-1]))) if len(who) else np.empty(0, np.int64)
        by_class, by_shingle = np.append(cut, len(who)), np.append(start[cut], len(owner))
        packed = lambda x, at: pa.array([x[a:b].tobytes() for a, b in zip(at[:-1], at[1:], strict=True)], pa.binary())
        return pa.table(
            [pa.array(bucket[who][cut]), packed(keys[who], by_class), packed(sizes[who], by_class), packed(length, by_class), packed(shingles, by_shingle), packed(n, by_shingle)],
            names=["bucket", "keys", "sizes", "counts", "shingles", "n"],
        )
    return run


def _hopeful(percent: int):
    """For one bucket: the classes that share enough shingles to have a partner.

    Their shared shingles are ordered rare first; any partner shares one of the prefix.
    """
    def run(table: pa.Table) -> pa.Table:
        keys, sizes, counts, shingles, n = (_unpacked(table, *x) for x in (("keys", np.int64), ("sizes", np.int32), ("counts", np.int32), ("shingles", np.uint64), ("n", np.int32)))
        owner = np.repeat(keys, counts)
        order = np.lexsort((shingles, n, owner))
        shingles, owner = shingles[order], owner[order]
        names, first = np.unique(keys, return_index=True)
        at = np.append(np.searchsorted(owner, names), len(owner))
        size, shared = sizes[first].astype(np.int64), np.diff(at)
        near = np.flatnonzero(shared * 100 >= size * percent)
        reach = shared - -(-percent * size // 100) + 1
        return pa.table(
            [pa.array(names[near]), pa.array(size[near]), pa.array([shingles[at[i] : at[i + 1]].tobytes() for i in near], pa.binary()),
             pa.array([shingles[at[i] : at[i] + reach[i]].view(np.int64) for i in near], pa.list_(pa.int64()))],
            names=["key", "size", "shingles", "prefix"],
        )
    return run


def t_occurrence(sets: list[np.ndarray], sizes: np.ndarray, queries: list[np.ndarray], query_sizes: np.ndarray, percent: int) -> Iterator[np.ndarray]:
    """For each query, the positions of the sets whose Jaccard similarity with it is at least percent/100.

    `sets` and `queries` hold only shingles that can match; the sizes count all.
    """
    n = len(sets)
    shingle, owner = np.concatenate(sets), np.repeat(np.arange(n), [len(s) for s in sets])
    order = np.lexsort((owner, shingle))
    shingle, owner = shingle[order], owner[order]
    start = np.flatnonzero(np.concatenate(([True], shingle[1:] != shingle[:-1])))
    names, length = shingle[start], np.diff(np.append(start, len(shingle)))
    # Each posting as list * n + text: sorted, so one binary search probes any list for any text.
    posting = np.repeat(np.arange(len(names)), length) * n + owner
    for q, size in zip(queries, query_sizes, strict=True):
        lists = np.minimum(np.searchsorted(names, q), len(names) - 1)
        lists = lists[names[lists] == q]
        need = -(-percent * int(size) // 100)
        if len(lists) < need or not need:
            yield np.empty(0, np.int64)
            continue
        lists = lists[np.argsort(length[lists], kind="stable")]
        n_long = min(need - 1, int(need / (1 + 0.01 * np.log2(length[lists[-1]] + 1))))
        short, long = lists[: len(lists) - n_long], lists[len(lists) - n_long :]
        merged = np.sort(np.concatenate([owner[start[i] : start[i] + length[i]] for i in short]), kind="stable")
        cut = np.flatnonzero(np.concatenate(([True], merged[1:] != merged[:-1])))
        found, count = merged[cut], np.diff(np.append(cut, len(merged)))
        enough = (count >= need - n_long) & (100 * np.minimum(sizes[found], size) >= percent * np.maximum(sizes[found], size))
        found, count = found[enough], count[enough]
        if n_long and len(found):
            probe = long[:, None] * n + found[None, :]
            count = count + (posting[np.minimum(np.searchsorted(posting, probe), len(posting) - 1)] == probe).sum(0)
        yield found[100 * count >= percent * (size + sizes[found] - count)]


def _compare(percent: int):
    """Links inside one pair of blocks: per text, the copies it links with and the smallest id it reaches here."""
    def run(table: pa.Table) -> pa.Table:
        ids, sizes, copies, left, right = (table.column(c).to_numpy() for c in ("id", "size", "copies", "left", "right"))
        sets = [np.frombuffer(x.as_buffer(), np.uint64) for x in table.column("shingles")]
        index, ask = np.flatnonzero(right), np.flatnonzero(left)
        label, links = np.arange(len(ids)), np.zeros(len(ids), np.int64)
        if len(index) and len(ask):
            near = t_occurrence([sets[i] for i in index], sizes[index], [sets[i] for i in ask], sizes[ask], percent)
            for x, found in zip(ask, near, strict=True):
                found = index[found]
                found = found[found > x] if left[x] and right[x] else found
                if len(found):
                    links[x] += copies[found].sum()
                    links[found] += copies[x]
                    merge = np.unique(np.append(label[found], label[x]))
                    if len(merge) > 1:
                        label[np.isin(label, merge)] = merge[0]
        least = np.full(len(ids), np.iinfo(np.int64).max)
        np.minimum.at(least, label, ids)
        some = links > 0
        return pa.table([pa.array(ids[some]), pa.array(least[label][some]), pa.array(links[some])], names=["id", "reaches", "links"])
    return run


def jaccard_join(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 5, percent: int = 80) -> DataFrame:
    """Link texts whose shingle sets have a Jaccard similarity of at least percent/100.

    Returns one row per input row: the id column, n_shingles (size of the set),
    component_id (smallest id reachable by links, its own included) and n_links
    (other rows linked directly).  A text of fewer than `shingle_words` words is
    one shingle.  Null, empty and blank texts have an empty set and link with
    nothing, not even each other.  Rows with a null id take part as texts; their
    component_id is null if no linked row has an id.  Other columns are ignored.
    """
    scratch = Scratch(documents.sparkSession)
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    rows = scratch.write(
        texts.mapInArrow(_classes_of(shingle_words), "id long, n_shingles long, key long, frequent array<struct<shingle:long,n:long>>"), "shingle-sets"
    )
    members = rows.select("id", "n_shingles", "key")
    classes = members.where("key is not null").groupBy("key").agg(F.min("id").alias("first"), F.count("*").alias("copies"), F.max("n_shingles").alias("n"))
    n_texts, n_postings = classes.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    frequent = rows.select(F.inline("frequent")).groupBy("shingle").agg(F.sum("n").alias("n")).where(F.col("n") >= max(64, n_texts // COMMON_SHARE)).toPandas()
    order = np.argsort(frequent.shingle.to_numpy(np.int64).view(np.uint64))
    common, common_n = frequent.shingle.to_numpy(np.int64).view(np.uint64)[order], frequent.n.to_numpy(np.int64)[order]

    ranges, buckets = 1 + n_postings // INDEX_POSTINGS, 1 + n_postings // CLASS_POSTINGS
    postings = texts.mapInArrow(_postings(shingle_words, ranges, common), "range long, keys binary, sizes binary, counts binary, shingles binary")
    shared = postings.groupBy("range").applyInArrow(
        _shared(ranges, buckets, common, common_n), "bucket long, keys binary, sizes binary, counts binary, shingles binary, n binary"
    )
    hopeful = shared.groupBy("bucket").applyInArrow(_hopeful(percent), "key long, size long, shingles binary, prefix array<long>")
    first = classes.where("first is not null").select("key", F.col("first").alias("id"), "copies")
    hopeful = scratch.write(hopeful.join(first, "key").drop("key"), "near-copies")

    keys = hopeful.select("id", F.explode("prefix").alias("shingle"))
    hubs = keys.groupBy("shingle").agg(F.min("id").alias("hub"), F.max("id").alias("last")).where("hub < last")
    cells = connected_components(keys.join(hubs, "shingle").select("id", "hub"), "id", "hub")
    cells = scratch.write(
        cells.select(F.col("node").alias("id"), F.col("component").alias("cell")).unionByName(cells.select(F.col("component").alias("id"), F.col("component").alias("cell")).distinct()), "cells"
    )
    n_blocks = cells.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK_TEXTS).cast("int").alias("n_blocks"))
    n_groups = 1 + cells.count() // BLOCK_TEXTS
    placed = hopeful.drop("prefix").join(cells.join(n_blocks, "cell"), "id")
    placed = placed.withColumn("block", F.pmod(F.xxhash64("id"), "n_blocks").cast("int")).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
    )
    # Small cells share a group: texts of different cells never link.
    placed = placed.select(
        "id", "size", "copies", "shingles", (F.col("block") <= F.col("other")).alias("left"), (F.col("block") >= F.col("other")).alias("right"),
        F.when(F.col("n_blocks") > 1, F.col("cell")).otherwise(-1 - F.pmod(F.xxhash64("cell"), F.lit(n_groups))).alias("cell"),
        F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high"),
    )
    links = scratch.write(
        placed.groupBy("cell", "low", "high").applyInArrow(_compare(percent), "id long, reaches long, links long"), "text-links"
    )
    scratch.remove(hopeful, cells)
    reached = connected_components(links, "id", "reaches")
    n_links = links.groupBy("id").agg(F.sum("links").alias("links"))
    found = classes.select("key", "first", "copies").join(n_links, F.col("first") == n_links["id"], "left").drop("id").join(
        reached, F.col("first") == F.col("node"), "left"
    ).select("key", F.coalesce("component", "first").alias("component"), (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("links"))
    return members.join(found, "key", "left").select(
        F.col("id").alias(id_column), "n_shingles", F.when(F.col("key").isNull(), F.col("id")).otherwise(F.col("component")).alias("component_id"),
        F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
    )
