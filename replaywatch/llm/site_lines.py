"""Boilerplate lines by their frequency within a site.

A line is boilerplate on a host when the share of the host's pages that contain
it exceeds a ratio: navigation, notices and slogans recur on most pages of one
site and nowhere else. Pages with the same text count once, so that copies of a
page do not make its own lines frequent. Everything here is DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from replaywatch.llm.storage import store

MAX_SHARE = 0.1
# Pages taken off a line's count, as a few may share it by chance; this only matters on small hosts.
CHANCE_PAGES = 1.5


def _key(line: Column) -> Column:
    return F.xxhash64(F.regexp_replace(line, r"^[ \t-\r]+|[ \t-\r]+$", ""))


def _keys(lines: Column) -> Column:
    """Identifiers of the distinct non-blank lines."""
    return F.array_distinct(F.transform(F.filter(lines, lambda line: line.rlike(r"[^ \t-\r]")), _key))


def frequent_lines(pages: DataFrame, host: str, text: str) -> DataFrame:
    """Boilerplate of each host: ``site`` and the array ``frequent`` of line identifiers.

    A host's array has at most (mean distinct lines per page) / ``MAX_SHARE``
    entries, because shares of one line sum to the lines per page. Counts combine
    before the shuffle, so a host with most of the pages is no hot spot.
    """
    pages = pages.select(F.col(host).alias("site"), F.xxhash64(text).alias("page"),
                         _keys(F.split(F.col(text), "\n")).alias("lines")).filter("site is not null")
    # A null entry on every page counts the pages of a host along with its lines, in one reading of the texts.
    entries = F.concat(F.array(F.lit(None).cast("long")), "lines")
    counts = store(pages.dropDuplicates(["site", "page"]).select("site", F.explode(entries).alias("line"))
                   .groupBy("site", "line").agg(F.count("*").alias("n"))
                   .filter(F.col("line").isNull() | (F.col("n") > CHANCE_PAGES)), "line-counts")
    totals = counts.filter("line is null").select("site", F.col("n").alias("n_pages"))
    recurring = counts.filter("line is not null").join(totals, "site").filter(
        F.col("n") - CHANCE_PAGES > MAX_SHARE * F.col("n_pages"))
    # Stored, its size is known before the pages are joined: a small table spares them the shuffle by host.
    return store(recurring.groupBy("site").agg(F.collect_list("line").alias("frequent")), "frequent-lines")


def drop_boilerplate(pages: DataFrame, host: str = "source", text: str = "text") -> DataFrame:
    """``pages`` with the boilerplate lines of each host removed from the text column.

    All rows and columns stay, in their order; lines are compared without the
    blanks around them, and blank lines stay. Pages without a host or text are
    unchanged; a page of nothing but boilerplate is left empty.
    """
    frequent = frequent_lines(pages, host, text)
    lines = F.split(pages[text], "\n")
    rest = F.array_join(F.filter(lines, lambda line: ~F.array_contains(frequent["frequent"], _key(line))), "\n")
    cleaned = F.when(frequent["frequent"].isNull(), pages[text]).otherwise(rest)
    joined = pages.join(frequent, pages[host] == frequent["site"], "left")
    return joined.select(*(cleaned.alias(c) if c == text else pages[c] for c in pages.columns))


def visible_lines(html: Column) -> Column:
    """The text of a web page, with a line for each block; markup, scripts, styles and comments go."""
    text = F.regexp_replace(html, r"(?is)<!--.*?-->|<(script|style)\b.*?</\1\s*>", "")
    text = F.regexp_replace(text, r"(?i)</?(?:a|b|i|em|strong|span|code|small|sub|sup)\b[^>]*>", "")
    return F.regexp_replace(text, r"(?:\s*<[^>]*>\s*)+", "\n")
