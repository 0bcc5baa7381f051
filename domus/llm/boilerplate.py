"""Removal of lines that a site repeats on many of its pages: menus, notices, footers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from domus.llm.near_duplicates import near_duplicates
from domus.session import materialize

_BLOCKS = "address|article|aside|blockquote|br|dd|div|dl|dt|footer|form|h[1-6]|head|header|hr|li|main|nav|ol|p|pre|section|table|td|th|title|tr|ul"


def visible_text(html: str | Column) -> Column:
    """The text that a page shows, a line for each block element; scripts, styles, comments and blank lines go."""
    html = F.col(html) if isinstance(html, str) else html
    unseen = rf"(?is)<(?:(script|style)\b.*?</\1\s*>|!--.*?-->|(?!/?(?:{_BLOCKS})\b)[a-z/!][^>]*>)"
    text = F.regexp_replace(F.regexp_replace(html, unseen, ""), r"</?[a-zA-Z][^>]*>", "\n")
    for entity, sign in (("&nbsp;", " "), ("&lt;", "<"), ("&gt;", ">"), ("&quot;", '"'), ("&#39;", "'"), ("&amp;", "&")):
        text = F.replace(text, F.lit(entity), F.lit(sign))
    lines = F.transform(F.split(text, "\n", -1), lambda line: F.btrim(line, F.lit(" \t\r\f")))
    return F.array_join(F.filter(lines, lambda line: line != ""), "\n")


def _line_key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _without(text: str | Column, frame: str) -> Column:
    """The lines of a text that are not in the list `frame`."""
    return F.filter(F.split(text, "\n", -1), lambda line: ~F.array_contains(frame, _line_key(line)))


def _copies_of_lines(sited: DataFrame, lines: DataFrame) -> DataFrame:
    """How many pages with each of a site's frequent lines are near copies of another one: `site`, `key`, `copies`.

    Only pages that would lose most of their text with these lines can be copies that make them frequent.
    """
    frames = lines.groupBy("site").agg(F.collect_set("key").alias("frame"))
    emptied = sited.join(frames, "site").where(2 * F.length(F.array_join(_without("text", "frame"), "\n")) < F.length("text"))
    # Equal pages are one row from here on.
    texts = materialize(emptied.groupBy(F.xxhash64("site", "text").alias("copy"), "site").agg(
        F.first("text").alias("text"), F.first("frame").alias("frame"), F.count(F.lit(1)).alias("pages")), "emptied-pages")
    groups = near_duplicates(texts, "copy").select("copy", F.col("component_id").alias("group"))
    keys = F.array_intersect(F.transform(F.split("text", "\n", -1), _line_key), "frame")
    return texts.join(groups, "copy").select("site", "group", "pages", F.explode(keys).alias("key")).groupBy("site", "key").agg(
        (F.sum("pages") - F.countDistinct("group")).alias("copies"))


def drop_site_lines(pages: DataFrame, site: str, text: str = "text", max_ratio: float = 0.1, min_pages: int = 3) -> DataFrame:
    """Drop the lines of `text` that stand on more than `max_ratio` of a site's pages and on `min_pages` at least.

    Lines are compared without outer blanks; blank lines stay. Where such
    lines are most of a page, the page may itself have been copied many times.
    Near copies among these pages then count as one, or else a page copied often
    would lose all its text.
    A site has a bounded number of such lines, no more than its pages' mean
    number of lines divided by `max_ratio`, so they travel as one list per site.
    Pages whose site is null form one site. A null text stays null. Adds
    `lines_dropped`; a column of that name is replaced, all others stay.
    """
    own_site = F.coalesce(F.col(site).cast("string"), F.lit("")).alias("site")
    sited = pages.select(own_site, F.col(text).alias("text")).where(F.col("text").isNotNull())
    totals = sited.groupBy("site").agg(F.count(F.lit(1)).alias("total"))
    keys = F.array_distinct(F.transform(F.split("text", "\n", -1), _line_key))
    counts = sited.select("site", F.explode(keys).alias("key")).where(F.col("key") != _line_key(F.lit(""))).groupBy("site", "key").agg(
        F.count(F.lit(1)).alias("n")).where(F.col("n") >= min_pages)
    frequent = materialize(counts.join(totals, "site").where(F.col("n") > max_ratio * F.col("total")), "frequent-lines")
    left = F.col("n") - F.coalesce("copies", F.lit(0))
    frames = frequent.join(_copies_of_lines(sited, frequent), ["site", "key"], "left").where(
        (left >= min_pages) & (left > max_ratio * F.col("total"))).groupBy("site").agg(F.collect_set("key").alias("frame"))
    # Read back from a table, the lists meet the pages in a join that adaptive execution can split at a large site.
    frames = materialize(frames, "site-lines")
    # The pages' own columns travel in one, so that none of their names can clash.
    columns = [c for c in pages.columns if c != "lines_dropped"]
    joined = pages.select(F.struct(*[F.col(f"`{c}`") for c in columns]).alias("page"), own_site).join(frames, "site", "left")
    own_text = F.col("page").getField(text)
    kept = joined.withColumn("kept", F.when(F.col("frame").isNotNull(), _without(own_text, "frame")))
    return kept.select(
        *[(F.coalesce(F.array_join("kept", "\n"), own_text) if c == text else F.col("page").getField(c)).alias(c) for c in columns],
        F.coalesce(F.size(F.split(own_text, "\n", -1)) - F.size("kept"), F.lit(0)).alias("lines_dropped"))
