"""Removal of byte strings that repeat, by distributed prefix doubling.

A position's rank at 100 bytes is the rank of a pair: that of its first 50
bytes and that of the 50 after them.  Spark sorts position-rank pairs at both
lengths, and a position leaves as soon as its rank is unique:

1. At the first length only sampled positions are ranked.  Each 100-byte string
   is sampled where its smallest 50-byte name lies, so equal strings are sampled
   alike, and one whose sample is unique repeats nowhere.  Neighbours with one
   sample travel as a run; a run that an earlier one equals is settled whole.
2. The positions of the runs that are left are ranked one by one by their pairs.

Names are 64-bit fingerprints, so a match rests on 128 bits.  Before each sort a
task settles what repeats within its own few megabytes: a string that a third of
all documents share reaches the sort once per block, not once per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duesbook.llm import words
from duesbook.llm.scratch import Scratch

#: What is known about a run: nothing yet, that an earlier one equals it, or that others share its sample.
OPEN, REPEATED, SHARED = 0, 1, 2
#: Runs with one sample that a block sends to be ranked; the rest are known to be shared and go on.
RANKED_PER_BLOCK = 4
NO_ID = -(2**63)

_PLACE = ["id", "version", "start"]
_ROW = "head long, tail long, id long, version int, start long, run int, state int"


def _windows_of(data: pa.Array, length: int) -> Iterator[tuple[np.ndarray, int, np.ndarray, np.ndarray]]:
    """Blocks of a text column: bytes, their place in the column, and the row and offset of each `length`-byte string."""
    whole, at = words.text_bytes(data)
    step = words.BLOCK_BYTES - length
    for low in range(0, len(whole), step):
        block = whole[low : low + step + length - 1]
        first = np.arange(low, min(low + step, len(whole)))
        row = np.repeat(np.arange(len(at) - 1), np.diff(np.clip(at, low, low + len(first))))
        fits = first + length <= at[row + 1]
        yield block, low, row[fits], first[fits]


def _smallest(names: np.ndarray, width: int) -> np.ndarray:
    """Where the smallest of each `width` neighbouring names lies, the first of equal ones."""
    at = np.uint64((1 << 24) - 1)
    best = (names & ~at) | np.arange(len(names), dtype=np.uint64)
    size = 1
    while size < width:
        more = min(size, width - size)
        best = np.minimum(best[:-more], best[more:])
        size += more
    return (best & at).astype(np.int64)


def _settle(rows: dict[str, np.ndarray], most: int | None) -> pa.RecordBatch:
    """Mark what repeats within the block, and what shares its sample with more than `most` others."""
    order = np.lexsort([rows[c] for c in ("start", "version", "id", "tail", "head")])
    rows = {k: v[order] for k, v in rows.items()}
    n = len(order)
    new_head = np.ones(n, bool)
    new_head[1:] = rows["head"][1:] != rows["head"][:-1]
    new = new_head.copy()
    new[1:] |= rows["tail"][1:] != rows["tail"][:-1]
    state = np.where(new, OPEN, REPEATED).astype(np.int32)
    if most is not None:
        nth = np.cumsum(new)
        nth -= np.maximum.accumulate(np.where(new_head, nth, 0))
        state[new & (nth >= most)] = SHARED
    # Settled rows are dealt out by themselves, not with their string.
    head = np.where(state == OPEN, rows["head"], words.mix(rows["head"] + np.arange(n, dtype=np.uint64)))
    rows |= {"head": head, "state": state, "run": rows["run"].astype(np.int32)}
    as_long = {"head", "tail"}
    names = [c.split()[0] for c in _ROW.split(", ")]
    return pa.record_batch([pa.array(rows[c].view(np.int64) if c in as_long else rows[c]) for c in names], names=names)


def _runs(length: int):
    """Rank pairs at the first length: a run's sample, and the string that the whole run spans."""
    half = -(-length // 2)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids, versions = b.column("id").to_numpy(), b.column("version").to_numpy()
            at = words.text_bytes(b.column("text"))[1]
            for block, low, row, first in _windows_of(b.column("text"), length):
                if not len(first):
                    continue
                where = np.arange(len(block) - half + 1)
                names = words.hash_spans(block, where, where + half, fold=False)
                sample = _smallest(names, length - half + 1)[first - low]
                cut = np.ones(len(first), bool)
                cut[1:] = (sample[1:] != sample[:-1]) | (row[1:] != row[:-1])
                begin = np.flatnonzero(cut)
                end = np.append(begin[1:], len(first)) - 1
                yield _settle({
                    "head": names[sample[begin]], "tail": words.hash_spans(block, first[begin] - low, first[end] - low + length, fold=False),
                    "id": ids[row[begin]], "version": versions[row[begin]], "start": first[begin] - at[row[begin]], "run": end - begin + 1,
                }, RANKED_PER_BLOCK)

    return run


def _pairs(length: int):
    """Rank pairs at the full length, for every position of the runs that are left."""
    half = -(-length // 2)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids, versions = b.column("id").to_numpy(), b.column("version").to_numpy()
            at = words.text_bytes(b.column("text"))[1]
            left = _covered(at, b.column("runs"), 0)
            for block, low, row, first in _windows_of(b.column("text"), length):
                chosen = left[first]
                row, first = row[chosen], first[chosen]
                if not len(first):
                    continue
                p = first - low
                yield _settle({
                    "head": words.hash_spans(block, p, p + half, fold=False), "tail": words.hash_spans(block, p + length - half, p + length, fold=False),
                    "id": ids[row], "version": versions[row], "start": first - at[row], "run": np.ones(len(row), np.int32),
                }, None)

    return run


def _covered(at: np.ndarray, runs: pa.Array, more: int) -> np.ndarray:
    """Which bytes of a text column lie in the rows' runs, each taken `more` bytes longer."""
    edges = np.zeros(at[-1] + 1, np.int32)
    row = np.repeat(np.arange(len(runs)), runs.value_lengths().fill_null(0).to_numpy())
    flat = runs.flatten()
    start = flat.field("start").to_numpy() + at[row]
    np.add.at(edges, start, 1)
    np.add.at(edges, start + flat.field("run").to_numpy() + more, -1)
    return np.cumsum(edges[:-1]) > 0


def _cut(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            data, at = words.text_bytes(b.column("text"))
            gone = _covered(at, b.column("runs"), length - 1)
            begins = gone.copy()
            begins[1:] &= ~gone[:-1]
            firsts = at[:-1][at[:-1] < at[1:]]
            begins[firsts] = gone[firsts]
            total = lambda flags: np.diff(np.append(0, np.cumsum(flags))[at])
            kept = np.append(0, np.cumsum(~gone))[at]
            texts = pa.Array.from_buffers(pa.large_binary(), b.num_rows, [None, pa.py_buffer(kept.astype(np.int64)), pa.py_buffer(data[~gone])])
            yield pa.record_batch([b.column("id"), texts.cast(pa.binary()), pa.array(np.diff(at)), pa.array(total(gone)), pa.array(total(begins))], names=["id", "kept", "n_bytes", "n_removed", "n_spans"])

    return run


def _by_document(rows: DataFrame) -> DataFrame:
    return rows.groupBy("id", "version").agg(F.collect_list(F.struct("start", "run")).alias("runs"))


def remove_repeated_strings(documents: DataFrame, length: int = 100, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove each byte that a `length`-byte string covers which also starts earlier.

    Earlier means in a document with a smaller id, or before in the same one.
    Strings don't cross documents, may overlap, and are judged on the texts as
    given.  Returns one row per document: the id column, kept (binary: what is
    left, which can begin or end inside a character), n_bytes, n_removed and
    n_spans (unbroken removed stretches).

    A null text is empty, and texts shorter than `length` stay whole.  Documents
    with a null id come before all others.  Equal rows (id and text) count as one
    document and get equal results; texts that share an id are ordered by a hash.
    Other columns are ignored.
    """
    scratch = Scratch(documents.sparkSession)
    key = F.coalesce(F.col(id_column).cast("long"), F.lit(NO_ID))
    text = F.coalesce(F.col(text_column), F.lit(""))
    docs = documents.select(key.alias("id"), F.hash(text).alias("version"), text.alias("text"))
    same_string = Window.partitionBy("head", "tail").orderBy(*_PLACE)

    rows = docs.mapInArrow(_runs(length), _ROW).repartition("head")
    earlier = F.rank().over(same_string) > 1
    same_sample = Window.partitionBy("head")
    shared = F.min("tail").over(same_sample) != F.max("tail").over(same_sample)
    found = rows.withColumns({"earlier": earlier, "shared": shared})
    state = F.when(F.col("state") != OPEN, F.col("state")).when(F.col("earlier"), REPEATED).when(F.col("shared"), SHARED)
    runs = scratch.write(found.select(*_PLACE, "run", state.alias("state")).where("state is not null"), "sampled-runs")

    left = docs.join(_by_document(runs.where(F.col("state") == SHARED)), ["id", "version"])
    rows = left.mapInArrow(_pairs(length), _ROW).withColumn("earlier", F.rank().over(same_string) > 1)
    positions = scratch.write(rows.where(F.col("earlier") | (F.col("state") == REPEATED)).select(*_PLACE, "run"), "repeated-positions")

    gone = runs.where(F.col("state") == REPEATED).select(*_PLACE, "run").unionByName(positions)
    cut = docs.join(_by_document(gone), ["id", "version"], "left").select("id", "text", "runs")
    out = cut.mapInArrow(_cut(length), "id long, kept binary, n_bytes long, n_removed long, n_spans long")
    return out.select(F.when(F.col("id") != NO_ID, F.col("id")).alias(id_column), "kept", "n_bytes", "n_removed", "n_spans")
