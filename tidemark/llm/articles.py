"""The main text of web pages, found by how text is distributed over a page's lines.

Markup is stripped so that each block element gives a line. Lines of menus,
adverts, forms, comments and the like count as empty. Summed over windows of
neighbouring lines, text surges where the article begins and dives to nothing
where it ends; what lies between is kept.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache
from html import unescape

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A comment, an element whose content is no text of the page, a tag with its name and attributes, other markup.
MARKUP = re.compile(r"""<!--.*?(?:-->|\Z)
    | <(script|style|title|textarea|noscript|template|iframe)\b.*?(?:</\1\s*>|\Z)
    | <(/?)([a-z][^\s/>]*)((?:"[^"<]*"|'[^'<]*'|[^"'<>])*+|[^>]*)>
    | <[a-z/!?][^>]*(?:>|\Z)""", re.S | re.I | re.X)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"']+))""", re.I)
HIDDEN = re.compile(r"display\s*:\s*none", re.I)

BLOCKS = frozenset("""address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption
    figure footer form h1 h2 h3 h4 h5 h6 header hr html legend li main menu nav ol p pre section summary table tbody td tfoot
    th thead tr ul""".split())
# Elements that never hold the article; those that do where it is marked as such within them, as in a form
# around a whole page; and words that name such parts in a block's class, id or role.
BOILERPLATE = frozenset("aside button dialog footer menu object select svg".split())
AROUND = frozenset("form header nav".split())
BOILERPLATE_WORDS = frozenset("""ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment
    comments complementary consent contentinfo cookie cookies copyright disclaimer discussion disqus feedback footer gdpr login
    masthead menu menubar modal nav navbar navigation newsletter notice notification pager pagination paywall popup promo
    promotion recommended related replies reply respond search share sharing sidebar signup social sponsor sponsored subscribe
    subscription toolbar widget widgets""".split())
# Words that say of a whole page what it has, as in "with-sidebar".
ABOUT_PAGE = frozenset("has hide no with without".split())
WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
# Other elements only carry letters of their line.
KNOWN = BLOCKS | BOILERPLATE | AROUND | {"a", "br"}


@lru_cache(10_000)
def part_named(attributes: str, whole: bool) -> str:
    """``boilerplate``, ``article`` or nothing, by an element's class, id and role; ``whole`` takes whole names only."""
    if HIDDEN.search(attributes):
        return "boilerplate"
    names = " ".join(map("".join, NAMES.findall(attributes))).split()
    for name in names:
        words = {name.lower()} if whole else {w.lower() for w in WORD.findall(name)}
        if words & BOILERPLATE_WORDS and not words & ABOUT_PAGE:
            return "boilerplate"
    return "article" if "main" in names or "articleBody" in attributes else ""


def line_text(pieces: list[str]) -> str:
    """Character references decoded, white space as single spaces."""
    return " ".join(unescape("".join(pieces)).split())


def page_lines(html: str) -> Iterator[tuple[str, int, bool, int]]:
    """``(text, letters outside links, in an article, boilerplate if not 0)`` for each line of a page."""
    tags, states, opened = [], [(False, 0, False)], Counter()
    pieces, plain, at = [], 0, 0

    def close(size: int) -> None:
        for tag in tags[size:]:
            opened[tag] -= 1
        del tags[size:], states[size + 1:]

    for m in MARKUP.finditer(html):
        article, boilerplate, link = states[-1]
        if m.start() > at:
            pieces.append(html[at:m.start()])
            plain += 0 if link else m.start() - at
        at, end, tag = m.end(), m[2], (m[3] or "").lower()
        if tag not in KNOWN:
            continue
        if tag == "br":
            pieces.append(" ")
        if tag in BLOCKS:
            if text := line_text(pieces):
                yield text, plain, article, boilerplate
            pieces, plain = [], 0
        if end:
            if opened[tag] > 0:
                close(len(tags) - 1 - (tags[-1] != tag and tags[::-1].index(tag)))
        elif tag not in ("br", "hr"):
            if tag in BLOCKS and opened["p"] > 0:  # a paragraph ends where the next block begins
                close(len(tags) - 1 - tags[::-1].index("p"))
            elif tag == "li" and tags and tags[-1] == "li":
                close(len(tags) - 1)
            article, boilerplate, link = states[-1]
            named = part_named(m[4], tag == "article") if tag in BLOCKS and tag not in ("html", "body", "main") else ""
            begins = tag in ("article", "main")
            if named == "boilerplate" or tag in BOILERPLATE:
                boilerplate = 2
            elif tag in AROUND and not (article and tag == "header"):
                boilerplate = max(boilerplate, 1)
            elif begins and boilerplate == 1:
                boilerplate = 0
            tags.append(tag)
            opened[tag] += 1
            states.append((article or begins or named == "article", boilerplate, link or tag == "a"))
    if text := line_text([*pieces, html[at:]]):
        article, boilerplate, link = states[-1]
        yield text, plain + (0 if link else len(html) - at), article, boilerplate


def article_text(html: str | None, width: int = 3) -> str:
    """The main text of one page, its blocks parted by an empty line (see :func:`extract_articles`)."""
    lines = list(page_lines(html or ""))
    inside = sum(len(text) for text, _, article, boilerplate in lines if article and not boilerplate)
    outside = sum(plain for _, plain, article, boilerplate in lines if not article and not boilerplate)
    marked = inside > 0 and inside * 20 >= outside
    if marked:  # what interrupts an article doesn't end it
        lines = [line for line in lines if not (line[2] and line[3])]
    length = np.array([0 if boilerplate or marked and not article else len(text) if marked else plain
                       for text, plain, article, boilerplate in lines], dtype=np.int64)
    if not length.any():
        return ""
    total = np.concatenate([[0], np.cumsum(length)])
    window = total[np.minimum(np.arange(len(length)) + width, len(length))] - total[:-1]
    full = np.concatenate([[False], window > 0, [False]])
    surges, dives = np.flatnonzero(full[1:] & ~full[:-1]), np.flatnonzero(full[:-1] & ~full[1:])
    filled = np.flatnonzero(length)
    surges = filled[np.searchsorted(filled, surges)]  # the first windows reach over empty lines
    if not marked:
        best = int(np.argmax(total[dives] - total[surges]))
        surges, dives = surges[best:best + 1], dives[best:best + 1]
    return "\n\n".join(lines[i][0] for a, b in zip(surges, dives) for i in range(a, b)
                       if not lines[i][3] and (lines[i][2] or not marked))


def extract_articles(pages: DataFrame, html: str, width: int = 3) -> DataFrame:
    """Add ``text``, the main text of each page, and ``n_chars``, its length (columns of these names are replaced).

    Every block element gives a line: its character references are decoded and
    white space is made single spaces. Menus, headers, footers, sidebars,
    notices, adverts, forms and comments, told by their elements or by the names
    in their class, id or role, count as empty lines. The text of each ``width``
    neighbouring lines is summed; the article lies between the point where
    the sums leave zero and the one where they return to it. Links don't count,
    and of several such stretches the longest is the article. In pages that mark
    their article as such, only marked lines count, links too, and all stretches
    stay, unless 20 times as much text lies outside.

    Null and empty pages and those without an article give an empty text. Every
    row stays, repeated rows too. Pages are read whole, whatever their length.
    """
    @F.pandas_udf("string")
    def texts(column: pd.Series) -> pd.Series:
        return column.map(lambda page: article_text(page, width))

    return pages.withColumn("text", texts(F.col(html))).withColumn("n_chars", F.length("text").cast("long"))
