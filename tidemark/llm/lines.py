"""Boilerplate lines: those that a large share of a site's pages repeat."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.columns import free_name

# What parts lines: elements whose content is never text, comments, and elements that begin or end a line.
LINE_BREAKS = (r"(?is)<(?:(script|style|noscript|template)\b.*?</\1\s*>|!--.*?-->"
               r"|/?(?:address|article|aside|blockquote|br|dd|div|dl|dt|footer|form|h[1-6]|header|hr|li|main|nav"
               r"|ol|p|pre|section|table|td|th|title|tr|ul)\b[^>]*+>)")


def page_text(html: Column) -> Column:
    """The visible text of a page, one line per block element."""
    text = F.regexp_replace(F.regexp_replace(html, LINE_BREAKS, "\n"), r"<[^>]*+>", "")
    for entity, letter in (("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&nbsp;", " "), ("&amp;", "&")):
        text = F.replace(text, F.lit(entity), F.lit(letter))
    return F.btrim(F.regexp_replace(text, r"\n\s++", "\n"), F.lit(" \n"))


def page_host(url: Column) -> Column:
    """The host of a URL in lower case; null if there is none."""
    return F.nullif(F.lower(F.regexp_extract(url, r"^[a-zA-Z][a-zA-Z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1)), F.lit(""))


def drop_site_lines(pages: DataFrame, text: str, site: str, ratio: float = 0.3, min_pages: int = 5,
                    most_broadcast: int = 1_000_000, counted: DataFrame | None = None) -> DataFrame:
    """Drop from each page the lines that over ``ratio`` of its site's pages hold.

    ``text`` is replaced by the lines kept; ``lines`` and ``lines_dropped`` are
    added (columns of these names are replaced). Lines are compared without
    outer white space; a line repeated on one page counts once for it, and
    blank lines always stay. On sites with fewer than ``min_pages`` pages, and
    on pages without a site, nothing tells boilerplate apart, so nothing is
    dropped. A null text stays null with 0 lines. Every row stays, repeated rows
    too, each as a page of its own. ``counted`` are the pages that tell which lines are
    common, by default all: without a page's copies, these don't make it boilerplate.

    A site has at most (mean lines per page / ``ratio``) such lines, so they
    travel to its pages as one short array. Up to ``most_broadcast`` lines of all
    sites together are broadcast; more are joined, each site's pages in 16 parts,
    so that a very large site does not meet in one task.
    """
    def keys(lines: Column) -> Column:
        return F.transform(lines, lambda line: F.xxhash64(F.trim(line)))

    site_lines, site_key = free_name(pages, "site_lines"), free_name(pages, "site_of_lines")
    split = F.split(F.col(text), "\n")
    full = F.filter(split, lambda line: F.trim(line) != "")
    own = (pages if counted is None else counted).filter(F.col(site).isNotNull()).select(F.col(site).alias("site"), F.array_distinct(keys(full)).alias("line_keys"))
    if counted is not None:
        own = own.checkpoint()  # what chose the pages shall not run once per count
    totals = own.groupBy("site").agg(F.count("*").alias("pages_of_site")).filter(F.col("pages_of_site") >= min_pages)
    held = own.select("site", F.explode("line_keys").alias("line_key")).groupBy("site", "line_key").agg(F.count("*").alias("pages"))
    common = (held.filter(F.col("pages") >= min_pages * ratio).join(totals, "site")
              .filter(F.col("pages") > F.col("pages_of_site") * ratio)
              .groupBy(F.col("site").alias(site_key)).agg(F.collect_list("line_key").alias(site_lines))
              .checkpoint())
    if (common.agg(F.sum(F.size(site_lines))).first()[0] or 0) <= most_broadcast:
        joined = pages.join(F.broadcast(common), F.col(site) == F.col(site_key), "left")
    else:
        part = free_name(pages, "site_part")
        common = common.withColumn(part, F.explode(F.sequence(F.lit(0), F.lit(15))))
        of_page = F.pmod(F.xxhash64(text), F.lit(16))
        joined = pages.join(common, (F.col(site) == F.col(site_key)) & (of_page == F.col(part)), "left").drop(part)
    kept = F.filter(split, lambda line: (F.trim(line) == "") | ~F.array_contains(site_lines, F.xxhash64(F.trim(line))))
    kept = F.when(F.col(site_lines).isNull(), split).otherwise(kept)
    count = F.coalesce(F.size(split), F.lit(0))
    return (joined.withColumns({"lines": F.when(F.col(text).isNull(), 0).otherwise(count),
                                "lines_dropped": F.when(F.col(text).isNull(), 0).otherwise(count - F.size(kept)),
                                text: F.array_join(kept, "\n")})
            .drop(site_key, site_lines))
