"""Vectorised word hashing over Arrow text columns.

Words are runs of characters other than ASCII white space, compared with A-Z
lower-cased.  A word's 64-bit hash is a polynomial over its bytes, so the
hashes of all words of a batch come from one running sum; no Python loop runs
over words or documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Text bytes handled at once; a longer document is handled by itself.
BLOCK_BYTES = 2 << 20

_rng = np.random.default_rng(20240611)
_BYTE = _rng.integers(1, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_FOLDED = _BYTE.copy()
_FOLDED[ord("A") : ord("Z") + 1] = _BYTE[ord("a") : ord("z") + 1]
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_BASE = int(_rng.integers(1, 2**62)) * 4 + 3
_INVERSE = pow(_BASE, -1, 2**64)
_powers: dict[int, np.ndarray] = {}


def _power(base: int, n: int) -> np.ndarray:
    """base**0, base**1, ... modulo 2**64, at least n of them."""
    have = _powers.get(base)
    if have is None or len(have) < n:
        have = np.full(max(n, BLOCK_BYTES + 1), base, dtype=np.uint64)
        have[0] = 1
        have = np.multiply.accumulate(have)
        if n <= BLOCK_BYTES + 1:
            _powers[base] = have
    return have[:n]


def mix(h: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every output bit depends on every input bit."""
    h = h ^ (h >> np.uint64(30))
    h = h * np.uint64(0xBF58476D1CE4E5B9)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_bytes(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """UTF-8 bytes of a text column, and where each row begins in them (one more entry than rows).

    Null rows have no bytes.
    """
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
        if isinstance(column, pa.ChunkedArray):
            column = pa.concat_arrays(column.chunks) if column.num_chunks else pa.array([], pa.string())
    column = column.fill_null("").cast(pa.large_binary())
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if len(at) == 0:
        return np.empty(0, np.uint8), np.zeros(1, np.int64)
    whole = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.empty(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


def blocks(batch: pa.RecordBatch, text: str) -> Iterator[pa.RecordBatch]:
    """Cut a batch into row ranges of about BLOCK_BYTES of text."""
    _, at = text_bytes(batch.column(text))
    begin = 0
    while begin < batch.num_rows:
        end = max(begin + 1, int(np.searchsorted(at, at[begin] + BLOCK_BYTES, side="right")) - 1)
        yield batch.slice(begin, end - begin)
        begin = end


def hash_spans(data: np.ndarray, begin: np.ndarray, end: np.ndarray, fold: bool = True) -> np.ndarray:
    """Hashes of the byte ranges; fold ignores the case of A-Z."""
    if len(begin) == 0:
        return np.empty(0, np.uint64)
    running = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((_FOLDED if fold else _BYTE)[data] * _power(_BASE, len(data)), out=running[1:])
    return mix((running[end] - running[begin]) * _power(_INVERSE, len(data))[begin])


def word_places(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First byte and end byte of every word, and where each row's words begin (one more entry than rows)."""
    if len(data) == 0:
        none = np.empty(0, np.int64)
        return none, none, np.zeros(len(at), np.int64)
    word = ~_SPACE[data]
    edge = word.copy()
    edge[1:] &= ~word[:-1]
    firsts = at[:-1][at[:-1] < len(data)]
    edge[firsts] = word[firsts]
    begin = np.flatnonzero(edge)
    stop = word.copy()
    stop[:-1] &= ~word[1:]
    lasts = at[1:][at[1:] > 0] - 1
    stop[lasts] = word[lasts]
    return begin, np.flatnonzero(stop) + 1, np.searchsorted(begin, at)


def word_hashes(data: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Hash of every word, and the word places as above."""
    begin, end, row = word_places(data, at)
    return hash_spans(data, begin, end), begin, end, row


def shingle_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of the `size` words that begin at each word; the last size-1 are missing."""
    n = len(words) - size + 1
    if n <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(n, dtype=np.uint64)
    for i in range(size):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[i : i + n]
    return mix(total)
