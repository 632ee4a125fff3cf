import random

import numpy as np
from pyspark.sql import functions as F

from duesbook.llm.passages import _best_part, align, chain, most_to_earn, remove_passages, repeated_passages
from duesbook.llm.sequences import equal_places


def test_finds_exact_and_edited_passages_and_leaves_the_rest(spark):
    r = random.Random(7)
    word = lambda: "".join(r.choice("abcdefgh") for _ in range(r.randint(2, 7)))
    text = lambda n: [word() for _ in range(n)]
    shared, short, edited = text(80), text(40), text(120)
    changed = [*edited[:40], "new", "words", *edited[41:90], *edited[91:]]
    rows = {
        1: text(30) + shared + text(50), 2: text(200) + shared, 3: shared + text(9), 4: text(60) + short + text(60), 5: short + text(100),
        6: text(25) + edited + text(25), 7: text(70) + changed + text(20), 8: text(300), 9: ["ha"] * 400, 10: shared[:40] + short + text(5), 11: [],
    }
    data = [(i, "  ".join(t).upper() if i == 2 else "\n".join(t)) for i, t in rows.items()] + [(12, None), (None, " ".join(shared)), (13, "one"), (14, " ".join(text(9000)))]
    df = spark.createDataFrame(data, "doc_id long, text string").withColumns({"begin": F.lit("x"), "words": F.lit(None).cast("int")})
    passages = repeated_passages(df)
    found = {(p.doc_id, p.begin, p.end): {e.id for e in p.earlier} for p in passages.collect()}
    assert found == {(2, 200, 280): {1}, (3, 0, 80): {1}, (7, 70, 190): {6}, (10, 0, 80): {1, 4}}

    left = {x.doc_id: x.text for x in remove_passages(df, passages).collect()}
    assert left[2].split() == [w.upper() for w in rows[2][:200]]
    assert left[3].split() == rows[3][80:] and left[7].split() == rows[7][:70] + rows[7][190:]
    for i in (1, 4, 5, 6, 8, 9, 11, 12, None, 13, 14):
        assert left[i] == dict(data)[i]
    assert repeated_passages(df.limit(0)).collect() == []


def test_documents_of_one_text_repeat_the_first(spark):
    text = " ".join(f"w{i}" for i in range(100))
    df = spark.createDataFrame([(i, text) for i in range(50)], "doc_id long, text string")
    found = repeated_passages(df).collect()
    assert sorted((p.doc_id, p.begin, p.end, p.equal_words, p.earlier[0].id) for p in found) == [(i, 0, 100, 100, 0) for i in range(1, 50)]


def test_chain_skips_runs_out_of_order():
    assert sorted(chain([0, 10, 20, 30], [9, 19, 29, 39], [0, 500, 21, 31], [9, 509, 30, 40], [9, 2, 9, 9])) == [[0, 2, 3], [1]]


def test_alignment():
    a = np.array([1, 2, 3, 4, 5, 6, 7, 8, 9], np.uint16)
    assert align(a, a) == (0, 9, 0, 9, 9)
    assert align(a, np.array([0, 0, 3, 4, 5, 5, 6, 7, 8], np.uint16)) == (2, 8, 2, 9, 6)
    assert align(a[:0], a) == (0, 0, 0, 0, 0)
    i, j = equal_places(np.array([9, 1, 1, 2]), np.array([1, 1, 2, 8]))
    assert list(zip(i, j, strict=True)) == [(1, 0), (2, 1), (3, 2)]


def made_up_words(seed, n):
    r = random.Random(seed)
    return ["".join(r.choice("abcdefgh") for _ in range(r.randint(3, 8))) for _ in range(n)]


def spans(spark, texts):
    df = spark.createDataFrame([(i, " ".join(t)) for i, t in texts.items()], "doc_id long, text string")
    return {(p.doc_id, p.begin, p.end): {e.id for e in p.earlier} for p in repeated_passages(df).collect()}


def test_finds_passages_with_a_word_changed_in_every_few(spark):
    texts, expected = {}, {}
    for k, every in enumerate((6, 8, 9, 10, 11, 12)):
        shared = made_up_words(k, every * (60 // every) + every - 1)
        changed = [f"new{i}" if i % every == every - 1 else w for i, w in enumerate(shared)]
        texts |= {2 * k: made_up_words(100 + k, 90) + shared + made_up_words(200 + k, 90), 2 * k + 1: made_up_words(300 + k, 70) + changed + made_up_words(400 + k, 80)}
        expected[2 * k + 1, 70, 70 + len(shared)] = {2 * k}
    assert spans(spark, texts) == expected


def test_follows_a_passage_as_far_as_it_goes(spark):
    # Earlier documents have every other 100 words of it, so only a part of its seeds leads to the one that has all.
    shared = made_up_words(1, 900)
    texts = {k: made_up_words(10 + k, 20) + shared[200 * k + 100 : 200 * k + 200] for k in range(4)}
    texts |= {8: made_up_words(2, 30) + shared, 9: made_up_words(3, 40) + shared + made_up_words(4, 50)}
    assert 8 in spans(spark, texts)[9, 40, 940]


def test_finds_runs_of_a_repeated_line(spark):
    line = made_up_words(1, 12)
    middle = made_up_words(5, 60) + ["the"] * 300 + made_up_words(6, 60)
    texts = {
        1: made_up_words(2, 40) + line * 20 + made_up_words(3, 40), 2: made_up_words(4, 90) + line * 20 + made_up_words(7, 30), 3: line * 33 + made_up_words(8, 30),
        4: made_up_words(9, 25) + middle, 5: middle + made_up_words(10, 25),
    }
    assert spans(spark, texts) == {(2, 90, 330): {1}, (3, 0, 396): {1}, (5, 0, 420): {4}}


def test_finds_passages_whose_phrases_earlier_documents_have_singly(spark):
    texts, expected = {}, {}
    for k in range(8):
        shared = made_up_words(k, 60)
        # Every five words in a row stand in one of these, but never more than twelve.
        texts |= {10 * k + j: made_up_words(100 + 10 * k + j, 50) + shared[8 * j : 8 * j + 12] + made_up_words(200 + 10 * k + j, 50) for j in range(8)}
        texts |= {100 + k: made_up_words(300 + k, 30) + shared + made_up_words(400 + k, 30), 200 + k: made_up_words(500 + k, 45) + shared + made_up_words(600 + k, 45)}
        expected[200 + k, 45, 105] = {100 + k}
    assert spans(spark, texts) == expected


def test_no_alignment_earns_more_than_the_bound():
    """Small random texts made up for the test, which share much; edited copies too."""
    r = np.random.default_rng(5)
    for _ in range(500):
        a, b = (r.integers(0, r.integers(2, 9), r.integers(0, 40)).astype(np.uint16) for _ in range(2))
        b = np.concatenate((b[:5], np.delete(a, r.integers(0, len(a), 2)), b[5:])) if len(a) else b
        for cost in (2, 4):
            assert _best_part(*equal_places(a, b), cost)[0] <= most_to_earn(a, b, cost)
