import os
import random
import tracemalloc
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from duesbook.llm.packing import WordEncoder, best_fit, local_search, pack_documents
from made_up import documents

FILE = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
SIZE = 128


@pytest.fixture(scope="module")
def tokenizer():
    return Tokenizer.from_file(FILE)


def pack(spark, rows):
    df = spark.createDataFrame([(i, t, 0) for i, t in rows], "doc_id long, text string, length int")
    return pack_documents(df, FILE, 2, SIZE).collect()


def test_pieces_restore_the_token_ids_and_fill_sequences_without_gaps(spark, tokenizer):
    rows = documents(seed=3, originals=30, copies=3) + [(9000, "a b  c  d\x85 e\x1c f<|endoftext|> g's  "), (9000, "  x ﻿ y 12 3\n\n z")]
    found = pack(spark, rows)
    expected = defaultdict(int)
    for i, t in rows:
        ids = tokenizer.encode(t or "", add_special_tokens=False).ids + [2]
        first = len(ids) % SIZE or SIZE
        for k, start in enumerate([0, *range(first, len(ids), SIZE)]):
            piece = ids[start : start + (SIZE if k else first)]
            expected[i, k, start, len(piece), zlib.crc32(np.array(piece, "<u4").tobytes())] += 1
    got = defaultdict(int)
    for r in found:
        got[r.doc_id, r.piece, r.start, r.length, r.ids_crc32] += 1
    assert got == expected
    sequences = defaultdict(list)
    for r in found:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= SIZE
    assert len(sequences) <= 1.01 * sum(r.length for r in found) / SIZE


def test_local_search_saves_a_sequence():
    """Best fit leaves 6+3 and 5+2+2 underfull with a third sequence; exchanges empty it."""
    lengths = [6, 5, 3, 2, 2, 2]
    bins = local_search([[0, 2], [1, 3, 4], [5]], lengths, 10)
    assert len(bins) == 2
    assert sorted(i for b in bins for i in b) == list(range(6))


def test_local_search_saves_sequences_on_random_lengths():
    r, saved = random.Random(1), 0
    for _ in range(200):
        lengths = [r.randint(15, 60) for _ in range(60)]
        before = len(best_fit(lengths, 100))
        bins = local_search(best_fit(lengths, 100), lengths, 100)
        assert sorted(i for b in bins for i in b) == list(range(60))
        assert all(sum(lengths[i] for i in b) <= 100 for b in bins)
        assert len(bins) <= before
        saved += before - len(bins)
    assert saved >= 10


def test_equal_lengths_and_no_pieces():
    assert len(local_search(best_fit([5] * 9, 10), [5] * 9, 10)) == 5
    assert local_search(best_fit([], 10), [], 10) == []


def test_empty_table(spark):
    assert pack(spark, []) == []


def test_known_words_take_little_memory_and_keep_their_ids(tokenizer):
    encoder = WordEncoder(FILE)
    encoder.encode(pa.array(["warm up"]))
    texts = [" ".join(f"w{i * 7919 % 100_003}" for i in range(k, k + 20_000)) for k in range(0, 100_000, 20_000)]
    tracemalloc.start()
    for text in texts:
        encoder.encode(pa.array([text]))
    held = tracemalloc.get_traced_memory()[0]
    tracemalloc.stop()
    assert held < 60 * 100_000
    ids, at = encoder.encode(pa.array([texts[1], None, texts[0]]))
    assert ids.tolist() == [i for t in (texts[1], texts[0]) for i in tokenizer.encode(t, add_special_tokens=False).ids]
    assert at.tolist()[1] == at.tolist()[2]
