"""Encoding of texts with a SentencePiece BPE vocabulary by suffix-array matching, and decoding.

The words of a batch that are new are put into one text with a suffix array.
Binary searches find where every piece of the vocabulary occurs; each occurrence
is an edge.  Edges are relaxed in the order of their ends: a piece follows the
one that ends where it begins if merging by score would leave the border between
them alone.  Exactly one piece can end at each place, so the path back from the
end of a word is what merging gives.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Iterator
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

SPACE = "▁"
#: Characters indexed at once; bytes that the words a worker remembers may take, and those of a word besides its text and ids.
INDEX_CHARS, REMEMBERED, WORD_BYTES = 200_000, 100 << 20, 200
#: Pairs of pieces whose answer is remembered, as a power of 2.
MEMO_BITS = 20
_START, _NONE, _NEVER = -1, -2, 2**31


class Vocabulary:
    """Pieces of a model file, how each comes about by merging, and which can stand next to each other."""

    def __init__(self, path: str) -> None:
        model = SentencePieceProcessor(model_file=path)
        self.n = model.vocab_size()
        self.text = [model.id_to_piece(i) for i in range(self.n)]
        self.bytes = {int(self.text[i][1:-1], 16): i for i in range(self.n) if model.is_byte(i)}
        usual = [i for i in range(self.n) if not (model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))]
        self.id = {self.text[i]: i for i in usual}
        if any(re.search(f"[^{SPACE}]{SPACE}", self.text[i]) for i in usual):
            raise ValueError(f"{path} has pieces that go beyond a word")
        self.rank = np.array([-model.get_score(i) for i in range(self.n)])
        pairs = sorted(
            (self.id[t[:k]] * self.n + self.id[t[k:]], i) for t, i in self.id.items() for k in range(1, len(t)) if t[:k] in self.id and t[k:] in self.id
        )
        self.pair, self.merged = (np.array(x, np.int64) for x in zip(*pairs, strict=True))
        made_of = {i: self._last_merge(self.text[i]) for i in usual}
        self.pieces = [i for i in usual if made_of[i] is not None]
        self.right, self.left = self._borders(made_of, 1), self._borders(made_of, 0)
        self.known, self.fits = np.full(1 << MEMO_BITS, -1), np.zeros(1 << MEMO_BITS, bool)

    def _last_merge(self, text: str) -> tuple[int, ...] | None:
        """The two pieces last merged into this one; none for a character; null if merging doesn't end in it."""
        parts, last = list(text), ()
        while len(parts) > 1:
            options = [(self.rank[self.id[a + b]], k) for k, (a, b) in enumerate(zip(parts, parts[1:], strict=False)) if a + b in self.id]
            if not options:
                return None
            k = min(options)[1]
            last = self.id[parts[k]], self.id[parts[k + 1]]
            parts[k : k + 2] = [parts[k] + parts[k + 1]]
        return last

    def _borders(self, made_of: dict, side: int) -> tuple[np.ndarray, np.ndarray]:
        """For every piece, what stands at one of its borders in the course of merging, and the rank that ends it."""
        depth = max(map(len, self.id))
        parts, until = np.full((self.n, depth), _NONE, np.int64), np.full((self.n, depth), -1.0)
        for i in self.pieces:
            k, part, end = 0, i, float(_NEVER)
            while True:
                parts[i, k], until[i, k] = part, end
                if not made_of[part]:
                    break
                k, part, end = k + 1, made_of[part][side], self.rank[part]
        return parts, until

    def can_meet(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Whether no merge crosses the border between pieces a and b."""
        keys = a * self.n + b
        slot = (keys.view(np.uint64) * np.uint64(0x9E3779B97F4A7C15) >> np.uint64(64 - MEMO_BITS)).view(np.int64)
        missing = np.flatnonzero(self.known[slot] != keys)
        out = self.fits[slot]
        if len(missing):
            new, back = np.unique(keys[missing], return_inverse=True)
            fits = self._no_merge_between(new // self.n, new % self.n)
            out[missing] = fits[back]
            place = np.empty(len(new), np.int64)
            place[back] = slot[missing]
            self.known[place] = new
            at = self.known[place] == new
            self.fits[place[at]] = fits[at]
        return out

    def _no_merge_between(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        fits = np.ones(len(a), bool)
        for x, x_until in zip(self.right[0][a].T, self.right[1][a].T, strict=True):
            for y, y_until in zip(self.left[0][b].T, self.left[1][b].T, strict=True):
                rows = np.flatnonzero(fits & (x >= 0) & (y >= 0))
                if not len(rows):
                    break
                key = x[rows] * self.n + y[rows]
                k = np.minimum(np.searchsorted(self.pair, key), len(self.pair) - 1)
                rows, k = rows[self.pair[k] == key], k[self.pair[k] == key]
                when = np.maximum(self.rank[self.merged[k]], np.maximum(self._born(x[rows]), self._born(y[rows])))
                fits[rows[(when < x_until[rows]) & (when <= y_until[rows])]] = False
        return fits

    def _born(self, part: np.ndarray) -> np.ndarray:
        return np.where(self.left[0][part, 1] >= 0, self.rank[part], -1.0)


class Encoder:
    def __init__(self, path: str) -> None:
        self.vocabulary = v = Vocabulary(path)
        self.names = np.array([v.text[i] for i in v.pieces])
        self.width = self.names.dtype.itemsize // 4
        self.ends = np.array([v.text[i] + "\U0010ffff" for i in v.pieces])
        self.ids, self.lengths = np.array(v.pieces, np.int64), np.char.str_len(self.names)
        self.known: dict[str, bytes] = {}
        self.held = 0

    def learn(self, words: list[str]) -> None:
        """Encode words that are new and remember them."""
        text = np.frombuffer(("\0".join(words) + "\0" * (self.width + 1)).encode("utf-32-le"), np.uint32)
        length = np.fromiter(map(len, words), np.int64, len(words))
        begin = np.cumsum(length + 1) - length - 1
        size = int(begin[-1] + length[-1])
        suffixes = np.ascontiguousarray(np.lib.stride_tricks.sliding_window_view(text, self.width + 1)[:size]).view(f"<U{self.width + 1}").ravel()
        order = np.argsort(suffixes)
        suffixes = suffixes[order]
        low, high = np.searchsorted(suffixes, self.names), np.searchsorted(suffixes, self.ends)
        count = high - low
        start = order[np.repeat(low - np.cumsum(count) + count, count) + np.arange(count.sum())]
        piece, end = np.repeat(self.ids, count), start + np.repeat(self.lengths, count)
        # Characters without a piece are edges too; they become bytes.
        covered = np.zeros(size + 1, bool)
        covered[start[end == start + 1]] = True
        covered[begin[1:] - 1] = True
        rest = np.flatnonzero(~covered[:size])
        start, end, piece = np.concatenate((start, rest)), np.concatenate((end, rest + 1)), np.concatenate((piece, np.full(len(rest), _NONE)))

        word_begin = np.repeat(begin, length + 1)[: size + 1]
        depth = end - word_begin[start]
        by_end = np.argsort(depth.astype(np.int16) if depth.max(initial=0) < 2**15 else depth, kind="stable")
        start, end, piece, depth = start[by_end], end[by_end], piece[by_end], depth[by_end]
        last, came = np.full(size + 1, _NEVER, np.int64), np.zeros(size + 1, np.int64)
        first = np.zeros(size + 1, bool)
        first[begin] = True
        for i, j in zip(cut := np.flatnonzero(np.diff(depth, prepend=0)), [*cut[1:], len(depth)], strict=True):
            s, e, p = start[i:j], end[i:j], piece[i:j]
            before = np.where(first[s], _START, last[s])
            ok = (before < 0) | ((p == _NONE) & (before != _NEVER))
            ask = np.flatnonzero(~ok & (before != _NEVER))
            ok[ask] = self.vocabulary.can_meet(before[ask], p[ask])
            last[e[ok]], came[e[ok]] = p[ok], s[ok]
        for word, a, n in zip(words, begin.tolist(), length.tolist(), strict=True):
            ids, at = [], a + n
            while at > a:
                i = int(last[at])
                ids += [i] if i >= 0 else [self.vocabulary.bytes[x] for x in reversed(chr(text[at - 1]).encode())]
                at = int(came[at])
            self.known[word] = array("i", ids[::-1]).tobytes()
            self.held += WORD_BYTES + 2 * n + 4 * len(ids)

    def encode(self, texts: list[str | None]) -> list[np.ndarray]:
        words = [re.findall(f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+", SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        if self.held > REMEMBERED:
            self.known.clear()
            self.held = 0
        new, size = [], 0
        for word in set(chain.from_iterable(words)) - self.known.keys():
            new.append(word)
            size += len(word)
            if size > INDEX_CHARS:
                self.learn(new)
                new, size = [], 0
        if new:
            self.learn(new)
        return [np.frombuffer(b"".join(map(self.known.__getitem__, w)), np.int32) for w in words]


@cache
def _encoder(path: str) -> Encoder:
    return Encoder(path)


@cache
def _spelled(path: str) -> list[bytes]:
    """What each id stands for; decoding needs nothing else of the vocabulary."""
    model = SentencePieceProcessor(model_file=path)

    def spell(i: int) -> bytes:
        if model.is_control(i):
            return b""
        text = model.id_to_piece(i)
        return bytes([int(text[1:-1], 16)]) if model.is_byte(i) else text.replace(SPACE, " ").encode()

    return [spell(i) for i in range(model.vocab_size())]


def _replace(batch: pa.RecordBatch, name: str, new: pa.Array) -> pa.RecordBatch:
    columns = {k: c for k, c in zip(batch.schema.names, batch.columns, strict=True) if k != name} | {name: new}
    return pa.record_batch(list(columns.values()), names=list(columns))


def encode_texts(documents: DataFrame, model_file: str, text_column: str = "text") -> DataFrame:
    """Add token_ids (in place of a column of that name), what merging by score gives for the whole text.

    Null and empty texts have no ids.  Characters without a piece become bytes.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(model_file)
        for whole in batches:
            for k in range(0, whole.num_rows, 500):
                b = whole.slice(k, 500)
                yield _replace(b, "token_ids", pa.array(encoder.encode(b.column(text_column).to_pylist()), pa.list_(pa.int32())))

    rows = documents.drop("token_ids")
    return rows.mapInArrow(run, rows.select("*", F.array(F.lit(0)).alias("token_ids")).schema)


def decode_texts(tokens: DataFrame, model_file: str, ids_column: str = "token_ids") -> DataFrame:
    """Add decoded (in place of a column of that name), the text of each row's ids; null for null ids.

    It equals the text that was encoded, but for U+2581, which becomes a space.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spelled = _spelled(model_file)
        for b in batches:
            texts = [
                b"".join(map(spelled.__getitem__, ids.values.to_numpy().tolist())).removeprefix(b" ").decode("utf-8", "replace") if ids.is_valid else None
                for ids in b.column(ids_column)
            ]
            yield _replace(b, "decoded", pa.array(texts, pa.string()))

    rows = tokens.drop("decoded")
    return rows.mapInArrow(run, rows.select("*", F.lit("").alias("decoded")).schema)
