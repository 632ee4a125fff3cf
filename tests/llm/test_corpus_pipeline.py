import random

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def run(spark, docs):
    """What every stage returns."""
    out = []
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "").cache()
        out.append(docs)
    return out


def test_stages_drop_copies_and_passages_and_keep_clean_documents(spark):
    """The languages and documents are made up for the test."""
    r = random.Random(6)
    syllables = {"aa": ["ka", "lo", "min", "ter", "os", "ru"], "bb": ["schu", "wei", "ung", "ge", "zt", "fli"]}
    text = lambda lang, n: " ".join("".join(r.choice(syllables[lang]) for _ in range(r.randint(2, 4))) for _ in range(n))
    rows = [(i, text(lang := r.choice(["aa", "bb"]), 150), lang, None, 1) for i in range(60)]
    passage = text("aa", 70)
    rows += [(100, rows[0][1], None, "s", 1), (101, rows[1][1].replace(" ", "  ", 9) + " new", "bb", "s", 1), rows[2]]
    rows += [(102, f"{text('aa', 100)} {passage}", "aa", "s", 1), (103, f"{passage} {text('aa', 100)}", "aa", "s", None), (104, None, "aa", "s", 0), (105, "", "aa", "s", 0), (None, text("aa", 90), "aa", None, 0)]
    known, single, rest, packed = run(spark, spark.createDataFrame(rows, SCHEMA))
    ids = lambda df: sorted(x.doc_id if x.doc_id is not None else -1 for x in df.collect())
    assert ids(known) == sorted([-1, *range(60), 2, 100, 101, 102, 103])
    assert ids(single) == [-1, *range(60), 102, 103]
    assert ids(rest) == ids(single)
    left = {x.doc_id: x for x in rest.collect()}
    assert left[103].text.split() == rows[-4][1].split()[70:] and left[103].n_chars == len(left[103].text)
    assert all(left[i].text == rows[i][1] for i in range(60)) and left[102].text == rows[-5][1]
    assert all(df.columns == ["doc_id", "text", "lang", "source", "n_chars"] for df in (known, single, rest))
    assert {x.doc_id for x in packed.collect()} == set(left)


def test_empty_table(spark):
    assert [df.count() for df in run(spark, spark.createDataFrame([], SCHEMA))] == [0, 0, 0, 0]
