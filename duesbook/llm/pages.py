"""Main text of web pages, by differencing pages of neighbouring addresses.

Pages of a host that are next to each other in the order of their paths come
from the same template.  Their lines are aligned by longest common subsequence,
and what both have is the template's, not the page's.  Lines inside the
`article` or `main` element stay even if shared, because articles quote each
other; parts that the markup itself names as menus, adverts, forms or comments
go even if they differ from page to page.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from duesbook.llm.sequences import common_subsequence
from duesbook.llm.urls import host_of, path_of

#: Elements that end no line.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark q s samp small span strike strong sub sup time tt u var wbr".split())
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
#: Elements whose content is not markup.
RAW = frozenset("iframe noembed noframes script style textarea title xmp".split())
#: Elements that hold no part of an article.
ASIDE = frozenset("aside button canvas datalist dialog embed fieldset footer form head iframe menu nav noscript object script select style svg template textarea title".split())
#: Words of class, id or role that mark such parts.
ASIDE_WORDS = frozenset(
    "ad ads advert advertisement adverts alert banner breadcrumb breadcrumbs comment comments complementary consent contentinfo cookie cookies disqus footer masthead menu modal nav navbar "
    "navigation newsletter notice notices popup promo related respond search share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
ARTICLE = frozenset(("article", "main"))

_TAG = re.compile(r"""<!--.*?(?:-->|\Z)|<[!?][^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)((?:[^>"']++|"[^"]*"|'[^']*')*+(?:["'][^>]*+)?)>""", re.S)
_NAMED = re.compile(r"""(?:^|\s)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.I)
_HIDDEN = re.compile(r"""(?:^|\s)(?:hidden(?=[\s=/]|$)|aria-hidden\s*=\s*["']?true)""", re.I)
_SPACE = re.compile(r"\s+")

Line = tuple[str, bool, bool]


def _is_aside(name: str, attributes: str, in_article: bool) -> bool:
    if name in ASIDE or name == "header" and not in_article:
        return True
    if not attributes or name in ("html", "body"):
        return False
    words = {w for value in _NAMED.findall(attributes) for w in re.split(r"[^a-z]+", value.lower())}
    return bool(words & ASIDE_WORDS) or bool(_HIDDEN.search(attributes))


def lines_of(page: str) -> list[Line]:
    """The lines of a page's text: text, whether it lies in the article, and whether the markup sets it aside."""
    out: list[Line] = []
    parts: list[str] = []
    opened: list[tuple[str, bool, bool]] = []  # name, in the article, aside
    at, state = 0, (False, False)

    def end_line() -> None:
        text = _SPACE.sub(" ", html.unescape("".join(parts))).strip()
        parts.clear()
        if text:
            out.append((text, *state))

    while page.find(">", at) >= 0 and (m := _TAG.search(page, at)):
        parts.append(page[at : m.start()])
        at = m.end()
        if not m[2]:
            continue
        name = m[2].lower()
        if name not in INLINE:
            end_line()
        if m[1]:
            if any(x[0] == name for x in reversed(opened)):
                while opened.pop()[0] != name:
                    pass
        elif name not in EMPTY:
            aside = state[1] or _is_aside(name, m[3], state[0])
            if name in RAW:
                close = re.compile(rf"</{name}\s*>", re.I).search(page, at)
                at = close.end() if close else len(page)
                continue
            if name == "p" or name == "li":  # one ends the one before it
                while opened and opened[-1][0] in INLINE | {name}:
                    opened.pop()
                aside = (opened[-1][2] if opened else False) or _is_aside(name, m[3], state[0])
            if aside and not state[1] and name in INLINE:
                end_line()
            opened.append((name, state[0] or name in ARTICLE, aside))
        new = opened[-1][1:] if opened else (False, False)
        if new != state:
            end_line()
            state = new
    parts.append(re.split("<[!?/a-zA-Z]", page[at:], maxsplit=1)[0])  # without a tag that is cut off
    end_line()
    return out


def shared_lines(a: list[Line], b: list[Line]) -> tuple[set[int], set[int]]:
    """Positions in either of the lines in a longest common subsequence."""
    pairs = common_subsequence([x[0] for x in a], [x[0] for x in b])
    return {i for i, _ in pairs}, {j for _, j in pairs}


def main_text(lines: list[Line], shared: set[int]) -> str:
    """Join the lines that are neither the template's nor set aside; of a page with an article, only its lines."""
    has_article = any(inside and not aside for _, inside, aside in lines)
    return " ".join(text for k, (text, inside, aside) in enumerate(lines) if not aside and (inside if has_article else k not in shared))


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare every page with the one before it and the one behind it."""
    held: tuple[pa.RecordBatch, str, list[Line], set[int]] | None = None

    def finished(row: pa.RecordBatch, lines: list[Line], shared: set[int]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([*row.columns[:-2], pa.array([main_text(lines, shared)], pa.string())], names=[*row.schema.names[:-2], "text"])

    for batch in batches:
        done = []
        for k, (host, page) in enumerate(zip(batch.column("_host").to_pylist(), batch.column("_html"), strict=True)):
            lines, shared = lines_of(page.as_py() or ""), set()
            if held and held[1] == host:
                before, now = shared_lines(held[2], lines)
                if len(before) < len(held[2]) or len(now) < len(lines):  # else they are copies, which tell nothing
                    held[3].update(before)
                    shared = now
            if held:
                done.append(finished(held[0], held[2], held[3]))
            held = batch.slice(k, 1), host, lines, shared
        if done:
            yield from pa.Table.from_batches(done).combine_chunks().to_batches()
    if held:
        yield finished(held[0], held[2], held[3])


def extract_text(pages: DataFrame, url_column: str = "url", html_column: str = "html") -> DataFrame:
    """Replace the html column by `text`, the main text of each page.

    White space inside a line becomes one space, and lines are joined by one.  A
    null page has an empty text.  Null addresses count as one host without a
    name.  Repeated rows stay; copies of a page aren't compared with each other.
    A page whose neighbours went to another task, at most two for each task, is
    compared with the other neighbour only.
    """
    url = F.col(url_column)
    keep = [c for c in pages.columns if c not in (html_column, "text")]
    rows = pages.select(*keep, host_of(url).alias("_host"), F.col(html_column).alias("_html"))
    # The hash spreads a host or an address with very many pages over tasks.
    order = [F.col("_host"), path_of(url), F.xxhash64(url, "_html")]
    schema = pages.select(*keep, F.lit("").alias("text")).schema
    return rows.repartitionByRange(*order).sortWithinPartitions(*order).mapInArrow(_extract, schema)
