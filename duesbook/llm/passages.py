"""Passages that repeat across documents, exactly or with small edits.

Every sequence of five words is a seed.  Each seed is matched with its first
occurrence only (smallest document id), which keeps a passage of thousands of
copies linear.  So that frequent phrases don't hide a passage they are part of,
each seed together with the one behind it is matched with the first occurrence
of both, too.  Seeds that repeat within a few words are numbered, so that a
repeated line meets the same repetition elsewhere.  The matches of two documents
are chained in order, with costs for gaps, through a Fenwick tree; then the words
along each chain are aligned, further and further out, to find where the passage
begins and ends.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from duesbook.llm import words
from duesbook.llm.scratch import Scratch
from duesbook.llm.sequences import equal_places

#: Words in a seed, and words from a seed to the one it is paired with: three words between them may differ.
SEED_WORDS, PAIR_STEP = 5, 8
#: Seeds that come again within so many words are numbered, beginning anew after as many.
REPEAT_WORDS = 50
#: Words that a chain may skip, and words that a single aligned piece has at least.
MAX_GAP, PIECE_WORDS = 32, 16
#: What a word of a gap costs a chain; a seed earns 1.
GAP_COST = 1 / 64
#: Words aligned on each side of a chain at first, how many times as many each time that isn't enough, and how near to the edge it isn't.
MARGIN, WIDER, EDGE = 64, 8, 16
#: Words whose seeds are dealt out at once, and seeds that are matched at once in large inputs.
BLOCK_WORDS, GROUP_SEEDS = 1 << 19, 1 << 20


def _spell(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per text, two bytes for every word."""
    for whole in batches:
        for b in words.blocks(whole, "text"):
            data, at = words.text_bytes(b.column("text"))
            hashes, _, _, row = words.word_hashes(data, at)
            short = hashes.astype(np.uint16)
            yield pa.record_batch([b.column("id"), pa.array([short[i:j].tobytes() for i, j in zip(row[:-1], row[1:], strict=True)], pa.binary())], names=["id", "words"])


def number_repeats(value: np.ndarray, place: np.ndarray, text: np.ndarray) -> np.ndarray:
    """How many times each value came before in its text, counting while it comes again within REPEAT_WORDS.

    Counting begins anew every REPEAT_WORDS, so that a longer run of repetitions matches a shorter one all along.
    """
    if not len(value):
        return np.empty(0, np.int64)
    order = np.argsort(value ^ words.mix(text.astype(np.uint64) + np.uint64(1)), kind="stable")
    v, t, p = value[order], text[order], place[order]
    every = np.arange(len(p))
    new = np.concatenate(([True], (v[1:] != v[:-1]) | (t[1:] != t[:-1]) | (np.diff(p) >= REPEAT_WORDS)))
    part = (p - p[np.maximum.accumulate(np.where(new, every, 0))]) // REPEAT_WORDS
    new[1:] |= part[1:] != part[:-1]
    out = np.empty(len(p), np.int64)
    out[order] = every - np.maximum.accumulate(np.where(new, every, 0))
    return out


def _pack(*columns: np.ndarray) -> bytes:
    """Columns of numbers, compressed byte by byte."""
    return pa.compress(b"".join(np.ascontiguousarray(c.view(np.uint8).reshape(len(c), -1).T).tobytes() for c in columns), "zstd", asbytes=True)


def _unpack(data: bytes, n: int, kinds: list[type]) -> list[np.ndarray]:
    sizes = [np.dtype(k).itemsize for k in kinds]
    planes = np.frombuffer(pa.decompress(data, n * sum(sizes), "zstd", asbytes=True), np.uint8).reshape(-1, n)
    return [np.ascontiguousarray(x.T).view(k).ravel() for x, k in zip(np.split(planes, np.cumsum(sizes)[:-1]), kinds, strict=True)]


#: Seed, seed and the one behind it, place, and document id less the one before it.
PACKED = [np.uint32, np.uint32, np.uint32, np.int64]


def _deal(n_groups: int):
    """Deal the seeds of the texts to groups by their hash."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            ids, texts = b.column("id").to_numpy(), b.column("words").to_pylist()
            total = np.cumsum([len(x) // 2 for x in texts])
            for rows in np.split(np.arange(len(ids)), np.flatnonzero(np.diff(total // BLOCK_WORDS)) + 1):
                if len(rows):
                    yield from deal([texts[k] for k in rows], ids[rows])

    def deal(texts: list[bytes], ids: np.ndarray) -> Iterator[pa.RecordBatch]:
        length = np.array([len(x) // 2 for x in texts])
        seed = words.shingle_hashes(words.mix(np.frombuffer(b"".join(texts), np.uint16).astype(np.uint64) + np.uint64(1)), SEED_WORDS)
        text = np.repeat(np.arange(len(texts)), length)
        at = np.flatnonzero(text[: len(seed)] == text[SEED_WORDS - 1 :]) if len(seed) else np.empty(0, np.int64)
        if not len(at):
            return
        seed, text = seed[at], text[at]
        place = at - (np.cumsum(length) - length)[text]
        seed = words.mix(seed + number_repeats(seed, place, text).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
        both = seed.copy()
        paired = np.flatnonzero(text[:-PAIR_STEP] == text[PAIR_STEP:])
        both[paired] = words.mix(seed[paired] * np.uint64(3) + seed[paired + PAIR_STEP])
        group = (seed % np.uint64(n_groups)).astype(np.int64)
        order = np.argsort(group, kind="stable")
        begin = np.flatnonzero(np.diff(group[order], prepend=-1))
        # 24 bits tell pairs of the same seed apart; more would only be shuffled.
        columns = [(seed >> np.uint64(32)).astype(np.uint32)[order], (both >> np.uint64(40)).astype(np.uint32)[order], place.astype(np.uint32)[order], ids[text][order]]
        end = np.append(begin[1:], len(order))
        packed = [_pack(*(c[i:j] for c in columns[:3]), np.diff(columns[3][i:j], prepend=0)) for i, j in zip(begin.tolist(), end.tolist(), strict=True)]
        yield pa.record_batch([pa.array(group[order][begin]), pa.array((end - begin).astype(np.int32)), pa.array(packed, pa.binary())], names=["group", "n", "seeds"])
    return run


def _match(table: pa.Table) -> pa.Table:
    """Match the seeds of a group with their first occurrences."""
    parts = [_unpack(x, n, PACKED) for x, n in zip(table.column("seeds").to_pylist(), table.column("n").to_pylist(), strict=True)]
    seed, both, place, _ = (np.concatenate(c) for c in zip(*parts, strict=True))
    ids = np.concatenate([np.cumsum(p[3]) for p in parts])
    order = np.argsort(seed)
    again = seed[order][1:] == seed[order][:-1]
    order = order[np.append(again, False) | np.append(False, again)]  # others match nothing
    order = order[np.lexsort((place[order], ids[order]))]
    seed, both, place, ids = seed[order], both[order], place[order].astype(np.int32), ids[order]

    def first(key: np.ndarray) -> np.ndarray:
        _, where, which = np.unique(key, return_index=True, return_inverse=True)
        return where[which]

    one, two = first(seed), first(seed.astype(np.uint64) << np.uint64(32) | both)
    a, b = np.flatnonzero(ids[one] < ids), np.flatnonzero((ids[two] < ids) & (one != two))
    own, other = np.concatenate((a, b)), np.concatenate((one[a], two[b]))
    return pa.table([pa.array(x) for x in (ids[own], ids[other], place[own], place[other])], names=["id", "first_id", "place", "first_place"])


def chain(p0: list[int], p1: list[int], q0: list[int], q1: list[int], seeds: list[int]) -> list[list[int]]:
    """Chain runs of matches that follow each other in both texts; returns the runs of each chain in order.

    Runs begin at p0 in one text and q0 in the other, end at p1 and q1, and are ordered by p0 without overlap.
    """
    ranks = {q: r for r, q in enumerate(sorted(set(q1)), 1)}
    ordered = sorted(ranks)
    tree: list[tuple[float, int]] = [(0.0, -1)] * (len(ranks) + 1)  # best score with its gap share added, by end in the other text
    score, before = [], []
    for i in range(len(p0)):
        low, r = 0, len(ordered)
        while low < r:  # ends before q0[i]
            mid = (low + r) // 2
            low, r = (mid + 1, r) if ordered[mid] < q0[i] else (low, mid)
        best = (0.0, -1)
        while r:
            best = max(best, tree[r])
            r &= r - 1
        j = best[1]
        gain = best[0] - GAP_COST * (p0[i] + q0[i])
        if j < 0 or gain <= 0 or p0[i] - p1[j] > MAX_GAP or q0[i] - q1[j] > MAX_GAP:
            gain, j = 0.0, -1
        score.append(seeds[i] + gain)
        before.append(j)
        mine, r = (score[i] + GAP_COST * (p1[i] + q1[i]), i), ranks[q1[i]]
        while r < len(tree):
            tree[r] = max(tree[r], mine)
            r += r & -r
    used, out = [False] * len(p0), []
    for i in sorted(range(len(p0)), key=lambda i: -score[i]):
        path = []
        while i >= 0 and not used[i]:
            used[i] = True
            path.append(i)
            i = before[i]
        if path:
            out.append(path[::-1])
    return out


def _chain_all(table: pa.Table) -> pa.Table:
    """Chains of all pairs of texts in a table that is ordered by pair."""
    a, b, p, q = (table.column(c).to_numpy() for c in ("id", "first_id", "place", "first_place"))
    pair = np.cumsum(np.concatenate(([False], (a[1:] != a[:-1]) | (b[1:] != b[:-1]))))
    order = np.lexsort((p, p - q, pair))
    a, b, p, q, pair = a[order], b[order], p[order], q[order], pair[order]
    new = np.flatnonzero(np.concatenate(([True], (np.diff(pair) != 0) | (np.diff(p - q) != 0) | (np.diff(p) > MAX_GAP))))
    end = np.append(new[1:], len(p)) - 1
    order = np.lexsort((q[new], p[new], pair[new]))
    new, end = new[order], end[order]
    group = np.append(np.flatnonzero(np.diff(pair[new], prepend=-1)), len(new))
    alone = group[:-1][np.diff(group) == 1]
    found = [np.stack((new[alone], end[alone]))]
    for i, j in zip(group[:-1].tolist(), group[1:].tolist(), strict=True):
        if j - i > 1:
            s, e = new[i:j], end[i:j]
            chains = chain(p[s].tolist(), p[e].tolist(), q[s].tolist(), q[e].tolist(), (e - s + 1).tolist())
            found.append(np.array([(s[c[0]], e[c[-1]]) for c in chains]).T)
    first, last = np.concatenate(found, axis=1)
    order = np.lexsort((p[first], pair[first]))
    first, last = first[order], last[order]
    # Where the next chain of the same texts goes on, the one before it need not.
    long = p[last] - p[first] + SEED_WORDS >= PIECE_WORDS
    goes_on = (pair[first[1:]] == pair[first[:-1]]) & (np.abs(p[first[1:]] - p[last[:-1]]) <= 2 * SEED_WORDS) & long[1:] & long[:-1]
    left, right = ~np.concatenate(([False], goes_on)), ~np.concatenate((goes_on, [False]))
    return pa.table([pa.array(x) for x in (a[first], b[first], p[first], p[last], q[first], q[last], left, right)], names=["id", "first_id", "p0", "p1", "q0", "q1", "left", "right"])


def _chains(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    held: pa.Table | None = None
    for b in batches:
        t = pa.concat_tables([held, pa.Table.from_batches([b])]) if held else pa.Table.from_batches([b])
        if not t.num_rows:
            continue
        a, first = t.column("id").to_numpy(), t.column("first_id").to_numpy()
        whole = np.flatnonzero((a != a[-1]) | (first != first[-1]))
        cut = int(whole[-1]) + 1 if len(whole) else 0
        held = t.slice(cut)
        if cut:
            yield from _chain_all(t.slice(0, cut)).to_batches()
    if held:
        yield from _chain_all(held).to_batches()


def _best_part(i: np.ndarray, j: np.ndarray, cost: float) -> tuple[float, tuple[int, int, int, int, int]]:
    if not len(i):
        return 0, (0, 0, 0, 0, 0)
    skipped = np.maximum(np.diff(i, prepend=i[0] - 1), np.diff(j, prepend=j[0] - 1)) - 1
    total = np.arange(len(i)) - cost * np.cumsum(skipped)
    least = np.minimum.accumulate(total)
    last = int(np.argmax(total - least))
    first = int(np.flatnonzero(total[: last + 1] == least[last])[-1])
    return total[last] - least[last] + 1, (int(i[first]), int(i[last]) + 1, int(j[first]), int(j[last]) + 1, last - first + 1)


def most_to_earn(a: np.ndarray, b: np.ndarray, cost: float) -> float:
    """What no alignment of the texts exceeds, if each word skipped costs 2 or more.

    One or two equal words alone earn less than the gap beside them costs.  So only words in
    threes that `b` has too count, and what lies between these costs at least one word skipped.
    """
    threes = [(x[:-2] * np.uint32(0x9E3779B1) ^ x[1:-1] * np.uint32(0x85EBCA77) ^ x[2:] * np.uint32(0xC2B2AE3D)) * np.uint32(0x27D4EB2F) >> np.uint32(14) for x in (a.astype(np.uint32), b.astype(np.uint32))]
    known = np.zeros(1 << 18, bool)
    known[threes[1]] = True
    covered = np.zeros(len(a), bool)
    for k in range(3 if len(a) > 2 else 0):
        covered[k : len(a) - 2 + k] |= known[threes[0]]
    total = np.cumsum(np.where(covered, 1.0, np.where(np.append(False, covered[:-1]), -cost, 0.0)))
    return max(2.0, (total - np.minimum.accumulate(np.append(0, total[:-1]))).max(initial=0))


def align(a: np.ndarray, b: np.ndarray, shift: int = 0, cost: float = 2) -> tuple[int, int, int, int, int]:
    """Begin and end of the part of `a` that `b` has too, the same in `b`, and the number of equal words in it.

    Each equal word earns 1 and each word skipped between two of them costs `cost`; the part that earns most is taken,
    either word by word with `b` read from `shift` on, or with words left out.
    """
    low, high = max(0, -shift), max(0, -shift, min(len(a), len(b) - shift))
    i = np.flatnonzero(a[low:high] == b[low + shift : high + shift]) + low
    gain, part = _best_part(i, i + shift, cost)
    if most_to_earn(a, b, cost) > gain:
        i, j = equal_places(a, b)
        other, with_gaps = _best_part(i, j, cost)
        if other > gain:
            return with_gaps
    return part


def _align_all(similarity: float, margin: int):
    """Align the words around each chain; left and right tell where the piece may go on beyond them."""
    strict = similarity / max(1 - similarity, 1e-3)  # what earns anything at this cost is similar enough

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = np.zeros(1 << 16, bool)
        for batch in batches:
            rows = []
            names = ("id", "first_id", "p", "q", "p0", "p1", "q0", "q1", "left", "right", "words", "first_words")
            for i, first, p, q, p0, p1, q0, q1, left, right, x, y in zip(*(batch.column(c).to_pylist() for c in names), strict=True):
                a, b = np.frombuffer(x, np.uint16), np.frombuffer(y, np.uint16)
                known[b] = True
                total = np.cumsum(np.where(known[a], 1, -strict))
                known[b] = False
                # Without so many words of which enough are in the other text at all, there is no piece.
                least = np.minimum.accumulate(np.append(0, total))[: max(0, len(a) - PIECE_WORDS + 1)]
                for cost in (2, strict) if (total[PIECE_WORDS - 1 :] - least).max(initial=-1) > -1e-6 else ():
                    begin, end, first_begin, first_end, equal = align(a, b, q0 - q - p0 + p, cost)
                    if equal < PIECE_WORDS:
                        break
                    if equal >= similarity * max(end - begin, first_end - first_begin):
                        left = left and p > 0 and q > 0 and min(begin, first_begin) < EDGE
                        # Shorter than asked for: the text ends there.
                        more = len(a) == p1 + SEED_WORDS + margin - p and len(b) == q1 + SEED_WORDS + margin - q
                        right = right and more and min(len(a) - end, len(b) - first_end) < EDGE
                        rows.append((i, p + begin, p + end, equal, first, q + first_begin, q + first_end, left, right))
                        break
            columns = list(zip(*rows, strict=True)) or [()] * 9
            kinds = [pa.int64()] * 7 + [pa.bool_()] * 2
            yield pa.record_batch([pa.array(c, k) for c, k in zip(columns, kinds, strict=True)], names=["id", "begin", "end", "equal", "first_id", "first_begin", "first_end", "left", "right"])
    return run


def _pieces(chains: DataFrame, rows: DataFrame, similarity: float, margin: int) -> DataFrame:
    for own, a, b, name in (("id", "p0", "p1", "words"), ("first_id", "q0", "q1", "first_words")):
        # The same columns both times, so that Spark shuffles the words once.
        spelled = rows.select(F.col("id").alias("text_id"), F.col("words").alias("all_words"))
        begin = F.greatest(F.col(a) - margin, F.lit(0)).cast("int")
        part = F.substring("all_words", 2 * begin + 1, (2 * (F.col(b) + SEED_WORDS + margin - begin)).cast("int"))
        chains = chains.join(spelled, F.col(own) == F.col("text_id")).withColumns({a[0]: begin, name: part}).drop("text_id", "all_words")
    schema = "id long, begin long, end long, equal long, first_id long, first_begin long, first_end long, left boolean, right boolean"
    return chains.mapInArrow(_align_all(similarity, margin), schema)


def repeated_passages(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", min_words: int = 50, similarity: float = 0.8) -> DataFrame:
    """Passages of at least `min_words` words that a document of a smaller id has too.

    Returns one row per passage: the id column, begin and end (words of the
    text, end not included), equal_words (words that the earlier documents have
    at their places) and earlier, an array of the earlier documents' id, begin
    and end.  Pieces of a passage that come from several documents are joined.
    A passage is found if five words in a row are equal somewhere in it.
    Words are compared with A-Z in lower case.  Null texts and rows with a null
    id have no passages; rows that share an id count as one document.  Other
    columns are ignored.
    """
    scratch = Scratch(documents.sparkSession)
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text")).where("id is not null and text is not null")
    rows = scratch.write(texts.mapInArrow(_spell, "id long, words binary"), "passage-words")
    n = rows.agg(F.sum(F.length("words"))).first()[0] or 0
    n_groups = max(min(1024, 1 + n // 10_000), n // 2 // GROUP_SEEDS)
    matches = rows.mapInArrow(_deal(n_groups), "group long, n int, seeds binary").groupBy("group").applyInArrow(_match, "id long, first_id long, place int, first_place int")
    schema = "id long, first_id long, p0 int, p1 int, q0 int, q1 int, left boolean, right boolean"
    chains = scratch.write(matches.repartition("id", "first_id").sortWithinPartitions("id", "first_id").mapInArrow(_chains, schema), "passage-chains")

    margin, found = MARGIN, [scratch.write(_pieces(chains, rows, similarity, MARGIN), "passage-pieces")]
    while not (more := found[-1].where("left or right")).isEmpty():
        margin *= WIDER
        longer = more.select("id", "first_id", F.col("begin").alias("p0"), (F.col("end") - SEED_WORDS).alias("p1"), F.col("first_begin").alias("q0"), (F.col("first_end") - SEED_WORDS).alias("q1"), "left", "right")
        found.append(scratch.write(_pieces(longer, rows, similarity, margin), "passage-pieces"))
    scratch.remove(rows, chains)
    pieces = reduce(DataFrame.unionAll, found)

    order = Window.partitionBy("id").orderBy("begin", F.desc("end"), "first_id", "first_begin")
    before, upto = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    pieces = pieces.withColumn("reached", F.coalesce(F.max("end").over(before), F.lit(-1)))
    # A piece adds the words behind those that earlier pieces have covered.
    pieces = pieces.withColumn("new_words", F.greatest(F.lit(0), F.least("equal", F.col("end") - F.col("reached"))))
    pieces = pieces.withColumn("passage", F.sum((F.col("begin") > F.col("reached") + 2).cast("int")).over(upto))
    passages = pieces.groupBy("id", "passage").agg(
        F.min("begin").alias("begin"), F.max("end").alias("end"), F.sum("new_words").alias("equal_words"),
        F.sort_array(F.collect_set(F.struct(F.col("first_id").alias("id"), F.col("first_begin").alias("begin"), F.col("first_end").alias("end")))).alias("earlier"),
    )
    return passages.where(F.col("end") - F.col("begin") >= min_words).select(F.col("id").alias(id_column), "begin", "end", "equal_words", "earlier")


def _cut(text_column: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for b in words.blocks(whole, text_column):
                columns = dict(zip(b.schema.names, b.columns, strict=True))
                spans = columns.pop("_spans")
                if spans.null_count < len(spans):
                    columns[text_column] = without(b.column(text_column), spans.to_pylist())
                yield pa.record_batch(list(columns.values()), names=list(columns))

    def without(column: pa.Array, spans: list[list[dict] | None]) -> pa.Array:
        data, at = words.text_bytes(column)
        begin, end, row = words.word_places(data, at)
        texts = column.to_pylist()
        for k, own in enumerate(spans):
            if own:
                kept, done = [], int(at[k])
                for s in sorted(own, key=lambda s: s["begin"]):
                    i, j = row[k] + s["begin"], min(row[k] + s["end"], row[k + 1])
                    if i < j:
                        kept.append(data[done : max(done, begin[i])].tobytes())
                        done = max(done, int(end[j - 1]))
                texts[k] = b"".join([*kept, data[done : at[k + 1]].tobytes()]).decode()
        return pa.array(texts, pa.string())
    return run


def remove_passages(documents: DataFrame, passages: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """The documents without these passages; every row and column stays."""
    spans = passages.groupBy(F.col(id_column).alias("_id")).agg(F.collect_list(F.struct("begin", "end")).alias("_spans"))
    rows = documents.join(spans, documents[id_column] == spans["_id"], "left").drop("_id")
    return rows.mapInArrow(_cut(text_column), documents.schema)
