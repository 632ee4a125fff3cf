import random

import pytest

from duesbook.llm.repeated_strings import remove_repeated_strings


def brute_force(docs, length):
    """Kept bytes, removed bytes and spans per document, by a table of all strings."""
    seen, out = set(), {}
    for i, text in sorted(docs, key=lambda d: d[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for p in range(len(data) - length + 1):
            s = data[p : p + length]
            if s in seen:
                gone[p : p + length] = b"\1" * length
            seen.add(s)
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out[i] = (bytes(c for c, g in zip(data, gone, strict=True) if not g), len(data), sum(gone), spans)
    return out


def made_up(seed):
    """Texts with copies, edited copies, shared lines, passages that repeat within themselves, and odd rows."""
    r = random.Random(seed)
    word = lambda: r.choice(["a", "be", "sea", "été", "漢字", "lorem", "ipsum", "🙂"])
    text = lambda n: " ".join(word() for _ in range(n))
    line, passage = text(12), text(80)
    texts = [text(r.choice((5, 40, 200))) for _ in range(30)]
    for t in list(texts[:20]):
        k = r.randrange(len(t))
        texts += [t, t[:k] + "#" + t[k:], t[k:] + line + t[:k]]
    texts += [passage * 3, line * 20, "x" * 500, "x" * 99, "ab" * 300, passage[5:] + line, text(3000) + passage, None, "", " "]
    r.shuffle(texts)
    return list(zip(r.sample(range(-500, 10_000), len(texts)), texts, strict=True))


@pytest.mark.parametrize("length", [100, 31])
def test_equals_brute_force(spark, length):
    docs = made_up(length)
    df = spark.createDataFrame([(i, t, 0, "x") for i, t in docs], "doc_id long, text string, start int, head string").repartition(5)
    found = {r.doc_id: (bytes(r.kept), r.n_bytes, r.n_removed, r.n_spans) for r in remove_repeated_strings(df, length).collect()}
    assert found == brute_force(docs, length)


def test_blocks_are_cut_anywhere(spark, monkeypatch):
    """Small blocks cut texts and runs in the middle; the result stays the same."""
    from duesbook.llm import repeated_strings, words

    docs = made_up(5)
    df = spark.createDataFrame(docs, "doc_id long, text string")
    expected = brute_force(docs, 100)
    rows = [(i, 0, t or "") for i, t in docs]
    import pyarrow as pa
    batch = pa.record_batch([pa.array(c) for c in zip(*rows, strict=True)], names=["id", "version", "text"])
    monkeypatch.setattr(words, "BLOCK_BYTES", 700)
    starts = sum(b.column("run").to_numpy().sum() for b in repeated_strings._runs(100)([batch]))
    assert starts == sum(max(0, len((t or "").encode()) - 99) for _, t in docs)
    monkeypatch.undo()
    assert {r.doc_id: r.n_removed for r in remove_repeated_strings(df).collect()} == {i: v[2] for i, v in expected.items()}


def test_odd_rows(spark):
    text = "0123456789" * 3 + "abcdefghij" * 9
    rows = [(None, text), (1, text), (1, text), (2, None), (None, None), (3, "short")]
    df = spark.createDataFrame(rows, "doc_id long, text string")
    found = sorted(((r.doc_id or 0, r.n_removed, bytes(r.kept)) for r in remove_repeated_strings(df).collect()))
    own = brute_force([(0, text)], 100)[0]
    assert found == sorted([(0, own[2], own[0]), (1, 120, b""), (1, 120, b""), (2, 0, b""), (0, 0, b""), (3, 0, b"short")])
    assert remove_repeated_strings(df.limit(0)).collect() == []
