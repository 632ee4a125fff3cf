import random

from duesbook.llm.language import identify_language, learn_languages

SYLLABLES = {"aa": ["ka", "lo", "min", "ter", "os"], "bb": ["schu", "wei", "ung", "ge", "zt"], "cc": ["água", "ção", "nho", "lhe", "em"]}


def text(r, lang, words):
    return " ".join("".join(r.choice(SYLLABLES[lang]) for _ in range(r.randint(1, 3))) for _ in range(words))


def test_held_out_texts_odd_texts_and_other_languages(spark):
    """The languages are made up for the test."""
    r = random.Random(1)
    labelled = [(text(r, lang, 60), lang) for lang in SYLLABLES for _ in range(40)] + [(None, "aa"), ("ka", None)]
    languages = learn_languages(spark.createDataFrame(labelled, "text string, lang string"))
    assert sorted(x for x, _ in languages) == ["aa", "bb", "cc"]
    rows = [(text(r, lang, n), lang) for lang in SYLLABLES for n in (8, 100, 5000) for _ in range(5)]
    foreign = "".join(chr(r.randrange(0x4E00, 0x9000)) for _ in range(2000))
    rows += [(None, "und"), ("", "und"), ("12 !? 34", "und"), ("½ ² Ⅷ _", "und"), ("\u0301 1\u0301", "und"), (foreign, "none")]
    found = identify_language(spark.createDataFrame(rows, "text string, language string").withColumnRenamed("language", "lang"), languages).collect()
    assert len(found) == len(rows)
    for x in found:
        assert 0 <= x.margin <= 1
        assert x.accepted == (x.lang in SYLLABLES)
        assert x.lang in (x.language, "none")


def test_nothing_learned_and_empty_table(spark):
    df = spark.createDataFrame([("abc", "x")], "text string, margin string")
    languages = learn_languages(df.selectExpr("text", "cast(null as string) lang"))
    assert [tuple(r) for r in identify_language(df, languages).collect()] == [("abc", "und", 0.0, False)]
    assert identify_language(df.limit(0), languages).collect() == []


def test_every_part_of_a_training_text_counts(spark):
    r = random.Random(2)
    late = [("x" * 20_000 + " " + text(r, lang, 3000), lang) for lang in SYLLABLES]
    languages = learn_languages(spark.createDataFrame(late, "text string, lang string"))
    rows = [(text(r, lang, 100), lang) for lang in SYLLABLES for _ in range(5)]
    found = identify_language(spark.createDataFrame(rows, "text string, own string"), languages).collect()
    assert all(x.language == x.own and x.accepted for x in found)
