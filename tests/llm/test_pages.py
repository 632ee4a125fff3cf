import pytest

from duesbook.llm.pages import extract_text, lines_of, main_text, shared_lines

ARTICLE = """<!DOCTYPE html><html><head><title>No</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header>Site <b>name</b></header><nav><ul><li><a href="/x">Menu</a></li></ul></nav><div class="ad">Buy</div>
<article class='post'><header><h1>A &amp;  B&nbsp;</h1></header><p>One<b> two</b>three<br>four<p>2 &lt; 3 &#x1F600; a
<!-- no > --><form><input name=q>Find</form><div id="cookie-notice">We use cookies</div><table><tr><td>x</td><td>y</td></tr></table>
<section class="comments"><article>First!</article></section></article><aside>More</aside><p>Outside</p><footer>&copy; me</footer>"""


def text_of(page):
    return main_text(lines_of(page), set())


def test_article_without_what_markup_sets_aside():
    assert text_of(ARTICLE) == "A & B One twothree four 2 < 3 😀 a x y"


@pytest.mark.parametrize("page, text", [
    ("", ""), ("plain  text\n", "plain text"), ("<p>cut off <b>here", "cut off here"), ("<p>a</p><script>x", "a"), ("<div class=ad>x</div><p>y", "y"),
    ("a < b <p>c > d", "a < b c > d"), ("<p>x</p><a href='", "x"), ("</div></p>x", "x"), ("<div title='a>b'>x</div>", "x"), ("<p>" * 3000 + "x", "x"), ("<" * 3000, "<" * 3000), ('<a "' * 3000, ""), ('<a "' * 2999 + ">x", "x"),
])
def test_odd_markup(page, text):
    assert text_of(page) == text


def test_longest_common_subsequence():
    lines = lambda s: [(c, False, False) for c in s]
    assert shared_lines(lines("abcxd"), lines("aybdxc")) in (({0, 1, 2}, {0, 2, 5}), ({0, 1, 3}, {0, 2, 4}), ({0, 1, 4}, {0, 2, 3}))
    assert shared_lines(lines("aab"), lines("ab")) == ({0, 2}, {0, 1})
    assert shared_lines([], lines("ab")) == (set(), set())


def test_neighbours_of_a_host_give_the_template_away(spark):
    page = lambda *own: "<div>Shop</div><div>" + "".join(f"<p>{x}</p>" for x in own) + "</div><div>All rights kept</div>"
    rows = [
        (1, "http://a.example/x/1", page("one"), "k"), (2, "http://a.example/x/2", page("two", "more"), "k"), (3, "http://b.example/x/1", page("alone"), None),
        (4, None, None, "k"), (5, "http://c.example/", page("copy"), "k"), (5, "http://c.example/", page("copy"), "k"),
    ]
    df = spark.createDataFrame(rows, "page_id long, url string, html string, text string").coalesce(1)
    spark.conf.set("spark.sql.shuffle.partitions", "1")
    try:
        found = sorted((r.page_id, r.text) for r in extract_text(df).collect())
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    whole = lambda x: f"Shop {x} All rights kept"
    assert found == [(1, "one"), (2, "two more"), (3, whole("alone")), (4, ""), (5, whole("copy")), (5, whole("copy"))]
    assert extract_text(df.limit(0)).collect() == []
