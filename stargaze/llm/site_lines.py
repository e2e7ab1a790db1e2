"""Removing boilerplate lines by their frequency on a site.

A line is boilerplate where a large share of its host's pages contain it.
Pages are counted per host and line hash, which folds hot hosts and lines in
every task before the shuffle. A page holds few distinct lines, and each
boilerplate line is on a fixed share of pages, so the lines to drop are few
for every host, however many pages it has. They join the pages as one row
per host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stargaze.sources.storage import stored
from stargaze.sources.tables import read_table

MAX_SHARE = 0.2
MIN_PAGES = 3

#: What is left open is unseen up to the page's end, a head up to the body, as in browsers.
UNSEEN = r"(?is)<(?:(script|style)\b.*?(?:</\1\s*>|\z)|head\b.*?(?:</head\s*>|(?=<body\b)|\z)|!--.*?(?:-->|\z))"
#: The place before a tag that starts or ends a block.
BLOCK_EDGE = (
    r"(?i)<(?=/?(?:address|article|aside|blockquote|br|dd|div|dl|dt|fieldset|figure|footer|form|h[1-6]|header|hr|li|main"
    r"|nav|ol|p|pre|section|table|tbody|td|th|thead|tr|ul)\b)"
)
#: A tag, or as group 1 all that follows a "<" which no ">" closes.
TAG = r"<[^>]*+>|(<[^>]*+)"


def host_of(url: Column) -> Column:
    """Lower-case host of a URL; null without one."""
    host = F.lower(F.regexp_extract(url, r"^[A-Za-z][A-Za-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:]+)", 1))
    return F.when(host != "", host)


def page_lines(html: Column) -> Column:
    """Visible text of an HTML page: one line per block element, none empty.

    A ``<`` that no ``>`` follows is text. Every pattern passes over the page
    once, however broken it is.
    """
    text = F.regexp_replace(F.regexp_replace(html, UNSEEN, " "), r"[\r\n\t]+", " ")
    text = F.regexp_replace(F.regexp_replace(text, BLOCK_EDGE, "\n<"), TAG, "$1")
    text = F.regexp_replace(text, " {2,}", " ")
    return F.filter(F.transform(F.split(text, "\n"), lambda line: F.trim(line)), lambda line: line != "")


def drop_site_lines(pages: DataFrame, max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES) -> DataFrame:
    """``pages`` without the lines that are boilerplate on their host.

    ``pages`` has columns ``host`` and ``lines`` (array of strings). A line is
    dropped if more than ``max_share`` of the host's pages, and at least
    ``min_pages``, contain it; repeats within a page count once. Adds
    ``n_dropped``. Null lines are kept. Pages without a host belong to no site
    and keep all lines, as do null arrays; repeated rows are separate pages.
    Lines are told apart by a 64-bit hash.
    """
    sited = pages.where("host IS NOT NULL").select("host", "lines")
    totals = sited.groupBy("host").agg(F.count("*").alias("pages"))
    seen = F.explode(F.array_distinct(F.transform("lines", lambda line: F.xxhash64(line)))).alias("line")
    common = (
        sited.select("host", seen).groupBy("host", "line").agg(F.count("*").alias("n"))
        .where(F.col("n") >= min_pages)
        .join(totals, "host")
        .where(F.col("n") > max_share * F.col("pages"))
        .groupBy("host").agg(F.collect_list("line").alias("__common"))
    )
    # Of known size, so that the planner can tell whether the pages must move.
    joined = pages.join(stored(common, "site-lines"), "host", "left")
    keep = lambda line: line.isNull() | ~F.array_contains(F.col("__common"), F.xxhash64(line))
    kept = F.when(F.col("__common").isNull(), F.col("lines")).otherwise(F.filter("lines", keep))
    dropped = F.coalesce(F.size("lines") - F.size(kept), F.lit(0))
    return joined.withColumns({"n_dropped": dropped, "lines": kept}).select(
        *[f"`{c}`" for c in pages.columns if c != "n_dropped"], "n_dropped"
    )


def clean_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Text of every page without its site's boilerplate lines."""
    pages = read_table(spark, tables_dir, "pages")
    lines = pages.select("page_id", host_of(F.col("url")).alias("host"), page_lines(F.col("html")).alias("lines"))
    # Lines are read twice, to count and to filter them; pages are parsed once.
    return drop_site_lines(stored(lines, "page-lines")).select(
        "page_id", "host", F.array_join("lines", "\n").alias("text"), F.size("lines").alias("n_kept"), "n_dropped"
    )
