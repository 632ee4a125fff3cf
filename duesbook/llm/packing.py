"""Packing of tokenised documents into training sequences of a fixed length.

Documents become token ids plus an end id; only those longer than a sequence
are cut.  Pieces shorter than a sequence are dealt into groups of bounded size,
placed best-fit, and then improved by a local search that exchanges or moves
pieces between underfull sequences.  Each exchange fills the fuller of two
sequences further, so the sum of squared fills grows until sequences run empty.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from duesbook import session
from duesbook.llm import words

#: Pieces packed together in one task; distinct words a worker remembers, and their ids in all; words encoded at once.
GROUP_PIECES, REMEMBERED, REMEMBERED_IDS, AT_ONCE = 20_000, 1_000_000, 8_000_000, 2_000
PIECES = "id long, piece int, start long, length long, ids_crc32 long"


@cache
def _tokenizer(path: str) -> Tokenizer:
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    return Tokenizer.from_file(path)


class WordEncoder:
    """Token ids of texts with a byte-level BPE whose split pattern never joins a space to the non-space before it.

    Texts are cut at such spaces and every distinct part is encoded once.
    """

    def __init__(self, path: str) -> None:
        self.tokenizer = _tokenizer(path)
        self.clear()

    def clear(self) -> None:
        self.ids = np.empty(0, np.int32)
        # By rising hash: the words known, and where their ids lie.
        self.known, self.begin, self.length = np.empty(0, np.uint64), np.empty(0, np.int64), np.empty(0, np.int32)

    def _learn(self, keys: np.ndarray, texts: list[str]) -> None:
        """Encode words that are new; a few at a time, as the tokenizer's answers take far more memory than their ids."""
        ids, length = [], []
        for k in range(0, len(texts), AT_ONCE):
            found = [e.ids for e in self.tokenizer.encode_batch_fast(texts[k : k + AT_ONCE], add_special_tokens=False)]
            length.append(np.fromiter(map(len, found), np.int32, len(found)))
            ids.append(np.fromiter(chain.from_iterable(found), np.int32, int(length[-1].sum())))
        lengths = np.concatenate(length)
        begin = len(self.ids) + np.cumsum(lengths, dtype=np.int64) - lengths
        self.ids = np.concatenate((self.ids, *ids))
        order = np.argsort(keys)
        at = np.searchsorted(self.known, keys[order])
        self.known = np.insert(self.known, at, keys[order])
        self.begin, self.length = np.insert(self.begin, at, begin[order]), np.insert(self.length, at, lengths[order])

    def encode(self, column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of a text column, and where each row's begin (one more entry than rows)."""
        data, at = words.text_bytes(column)
        if len(data) == 0:
            return np.empty(0, np.int32), np.zeros(len(at), np.int64)
        before, last = np.concatenate(([0x20, 0x20], data[:-2])), np.concatenate(([0x20], data[:-1]))
        # Bytes that end a white-space character beyond ASCII are left alone, as are control characters.
        wide = np.isin(before, (0xC2, 0x80, 0x81, 0x9A)) & (last >= 0x80)
        cut = (data == 0x20) & (last > 0x20) & (last != 0x7F) & ~wide[: len(data)]
        cut[at[:-1][at[:-1] < len(data)]] = True
        begin = np.flatnonzero(cut)
        end = np.append(begin[1:], len(data))
        code, keys = pd.factorize(words.hash_spans(data, begin, end, fold=False))
        first = np.empty(len(keys), np.int64)
        first[code[::-1]] = np.arange(len(code))[::-1]
        if len(self.known) > REMEMBERED or len(self.ids) > REMEMBERED_IDS:
            self.clear()
        new = np.flatnonzero(np.searchsorted(self.known, keys) == np.searchsorted(self.known, keys, "right"))
        if len(new):
            raw = data.tobytes()
            self._learn(keys[new], [raw[begin[j] : end[j]].decode() for j in first[new]])
        word = np.searchsorted(self.known, keys)[code]
        length = self.length[word]
        total = np.concatenate(([0], np.cumsum(length)))
        ids = self.ids[np.repeat(self.begin[word] - total[:-1], length) + np.arange(total[-1])]
        return ids, total[np.searchsorted(begin, at)]


@cache
def _encoder(path: str) -> WordEncoder:
    """One encoder for all tasks of a worker, so that later tasks know the words of earlier ones."""
    return WordEncoder(path)


def _pieces(path: str, size: int, end_id: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _encoder(path), np.array([end_id], "<u4").tobytes()
        for whole in batches:
            for b in words.blocks(whole, "text"):
                ids, at = encoder.encode(b.column("text"))
                raw = memoryview(ids.astype("<u4").tobytes())
                row, piece, start, length, crc = [], [], [], [], []
                for i, (a, z) in enumerate(zip(at[:-1].tolist(), at[1:].tolist(), strict=True)):
                    n = z - a + 1
                    first = n % size or size
                    for k, begin in enumerate([0, *range(first, n, size)]):
                        stop = min(n, begin + (size if k else first))
                        c = zlib.crc32(raw[4 * (a + begin) : 4 * min(z, a + stop)])
                        row.append(i), piece.append(k), start.append(begin), length.append(stop - begin)
                        crc.append(zlib.crc32(end, c) if stop == n else c)
                yield pa.record_batch(
                    [b.column("id").take(pa.array(row, pa.int64())), pa.array(piece, pa.int32()), pa.array(start, pa.int64()), pa.array(length, pa.int64()), pa.array(crc, pa.int64())],
                    names=["id", "piece", "start", "length", "ids_crc32"],
                )
    return run


def best_fit(lengths: list[int], size: int) -> list[list[int]]:
    """Place pieces, longest first, where the least room is left; returns the positions in each sequence."""
    bins: list[list[int]] = []
    with_room: list[list[int]] = [[] for _ in range(size + 1)]
    rooms = 0  # bit r is set if some sequence has room r
    for i in sorted(range(len(lengths)), key=lambda i: -lengths[i]):
        n = lengths[i]
        fitting = rooms >> n << n
        if fitting:
            room = (fitting & -fitting).bit_length() - 1
            k = with_room[room].pop()
            if not with_room[room]:
                rooms ^= 1 << room
        else:
            room, k = size, len(bins)
            bins.append([])
        bins[k].append(i)
        if left := room - n:
            with_room[left].append(k)
            rooms |= 1 << left
    return bins


def _offers(lengths: list[int], size: int) -> dict[int, tuple[int, ...]]:
    """What a sequence can give in an exchange: one piece or two, by their total length."""
    pairs = {a + b: (a, b) for k, a in enumerate(lengths) for b in lengths[k + 1 :] if a + b <= size}
    return pairs | {n: (n,) for n in lengths}


def _exchange(give: dict[int, tuple[int, ...]], bits: int, take: dict[int, tuple[int, ...]], room: int) -> tuple[int, tuple[int, ...], tuple[int, ...]]:
    """The pieces to exchange that fill most of `room`: a move, one for one, two for one or one for two.

    `bits` has a bit for each total that `give` offers, so that the best partner of
    each total in `take` is found without trying them all.
    """
    best: tuple[int, tuple[int, ...], tuple[int, ...]] = (0, (), ())
    for back, pieces in ({0: ()} | take).items():
        fitting = (bits >> back + 1) & ((1 << room) - 1)
        while (gain := fitting.bit_length()) > best[0]:
            got = give[back + gain]
            if len(got) + len(pieces) <= 3 and (pieces or len(got) == 1):
                best = (gain, got, pieces)
            fitting ^= 1 << gain - 1
    return best


def local_search(bins: list[list[int]], lengths: list[int], size: int) -> list[list[int]]:
    """Exchange pieces between any two underfull sequences, each time filling the fuller one further.

    The sum of squared fills grows with every exchange, and what empties is
    dropped.  The search ends when no exchange is left, or when there are as few
    sequences as the pieces' total length allows.
    """
    fill = [sum(lengths[i] for i in b) for b in bins]
    fewest = -(-sum(fill) // size)
    offers = [_offers([lengths[i] for i in b], size) if f < size else {} for b, f in zip(bins, fill, strict=True)]
    bits = [sum(1 << n for n in o) for o in offers]
    used, changed = sum(f > 0 for f in fill), True
    while changed and used > fewest:
        changed = False
        order = sorted((k for k in range(len(bins)) if 0 < fill[k] < size), key=lambda k: -fill[k])
        for place, k in enumerate(order):
            for other in reversed(order[place + 1 :]):
                if not 0 < fill[other] <= fill[k] < size:
                    continue
                gain, got, given = _exchange(offers[other], bits[other], offers[k], size - fill[k])
                if not gain:
                    continue
                for source, target, pieces in ((other, k, got), (k, other, given)):
                    for n in pieces:
                        i = next(i for i in bins[source] if lengths[i] == n)
                        bins[source].remove(i)
                        bins[target].append(i)
                for j, change in ((k, gain), (other, -gain)):
                    fill[j] += change
                    offers[j] = _offers([lengths[i] for i in bins[j]], size)
                    bits[j] = sum(1 << n for n in offers[j])
                changed = True
                used -= not fill[other]
    return [b for b in bins if b]


def _place(size: int):
    def run(table: pa.Table) -> pa.Table:
        lengths = table.column("length").to_pylist()
        bins = local_search(best_fit(lengths, size), lengths, size)
        sequence, offset = np.empty(len(lengths), np.int64), np.empty(len(lengths), np.int64)
        for k, b in enumerate(bins):
            at = 0
            for i in b:
                sequence[i], offset[i] = k, at
                at += lengths[i]
        base = table.column("group")[0].as_py() << 32
        return table.drop_columns(["group"]).append_column("sequence_id", pa.array(base + sequence)).append_column("offset", pa.array(offset))
    return run


def pack_documents(documents: DataFrame, tokenizer_file: str, end_id: int, sequence_tokens: int = 1024, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Assign every document to training sequences of at most `sequence_tokens` tokens.

    Returns one row per piece: the id column, piece (from 0), start (tokens of
    the document before it), length, ids_crc32 (checksum of its ids as
    little-endian 32-bit numbers), sequence_id and offset (its place there; a
    sequence has no gaps).  A null or empty text is one piece holding only
    `end_id`.  Repeated rows and null ids are packed like any other.  Other
    columns are ignored; an empty table gives an empty result.
    """
    texts = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).cast("string").alias("text"))
    pieces = session.materialize(texts.mapInArrow(_pieces(tokenizer_file, sequence_tokens, end_id), PIECES), "token-pieces")
    short = pieces.where(F.col("length") < sequence_tokens)
    groups = 1 + short.count() // GROUP_PIECES
    # The group is drawn from all columns of a piece and its place in the files, so that copies spread.
    dealt = short.withColumn("group", F.pmod(F.xxhash64(F.monotonically_increasing_id()), F.lit(groups)))
    placed = dealt.groupBy("group").applyInArrow(_place(sequence_tokens), PIECES + ", sequence_id long, offset long")
    full = pieces.where(F.col("length") == sequence_tokens).select(
        "*", (-1 - F.monotonically_increasing_id()).alias("sequence_id"), F.lit(0).cast("long").alias("offset")
    )
    return placed.unionByName(full).withColumnRenamed("id", id_column)
