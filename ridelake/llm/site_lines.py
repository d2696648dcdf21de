"""Remove the lines that a site repeats on many of its pages.

Menus, footers and notices stand on a large share of one site's pages and carry
no text worth learning. A line's share is counted within its host: pages of the
host with the line, divided by all pages of the host.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridelake.llm.common import broadcast_up_to
from ridelake.session import cut_lineage

BROADCAST_HOSTS = 10_000

# What starts a new line when a page is shown.
LINE_TAGS = ("address|article|aside|blockquote|br|dd|div|dl|dt|figcaption|footer|form|h[1-6]|head|header|hr|li|"
             "main|nav|ol|option|p|pre|section|table|td|th|title|tr|ul")


def page_lines(html: Column) -> Column:
    """The lines of text that an HTML page shows, as an array without empty ones.
    Scripts, styles and comments are left out; entities stay as they are."""
    shown = F.regexp_replace(html, r"(?is)<(script|style)\b.*?</\1\s*>|<!--.*?-->", " ")
    broken = F.split(F.regexp_replace(shown, rf"(?i)</?(?:{LINE_TAGS})\b[^>]*>", "\n"), "\n")
    clean = F.transform(broken, lambda line: F.trim(F.regexp_replace(
        F.regexp_replace(line, "<[^>]*>", ""), r"\s+", " ")))
    return F.filter(clean, lambda line: line != "")


def drop_boilerplate_lines(pages: DataFrame, max_ratio: float = 0.2, min_pages: int = 5) -> DataFrame:
    """Per row of ``pages`` (page_id, url, html): ``page_id``, ``host``, ``n_lines``,
    ``n_dropped`` and ``text``, the kept lines joined by line feeds.

    A line goes if more than ``max_ratio`` of its host's pages have it and these
    are at least ``min_pages`` pages, since on a site of a few pages every line
    is frequent. Lines are compared by a 64-bit hash. A page counts a line once,
    however often it stands there; repeated rows count as pages of their own.
    A page without a readable host keeps all its lines; NULL html has none.
    Further columns are ignored.
    """
    lines = pages.select(
        "page_id", F.lower(F.try_parse_url("url", F.lit("HOST"))).alias("host"),
        F.coalesce(page_lines(F.col("html")), F.array().cast("array<string>")).alias("lines"))
    hashed = lines.where("host IS NOT NULL").select(
        "host", F.explode(F.array_distinct(F.transform("lines", lambda x: F.xxhash64(x)))).alias("line"))
    hosts = pages.groupBy(F.lower(F.try_parse_url("url", F.lit("HOST"))).alias("host")).agg(
        F.count("*").alias("host_pages"))
    frequent = hashed.groupBy("host", "line").agg(F.count("*").alias("with_line")).where(
        F.col("with_line") >= min_pages)
    # A host has at most (lines a page) / max_ratio such lines, however many pages it has.
    repeated = cut_lineage(frequent.join(hosts, "host").where(F.col("with_line") > max_ratio * F.col("host_pages"))
                           .groupBy("host").agg(F.collect_set("line").alias("boilerplate")))
    judged = lines.join(broadcast_up_to(repeated, BROADCAST_HOSTS), "host", "left")
    kept = F.when(F.col("boilerplate").isNull(), F.col("lines")).otherwise(F.filter(
        "lines", lambda x: ~F.array_contains("boilerplate", F.xxhash64(x))))
    return judged.withColumn("kept", kept).select(
        "page_id", "host", F.size("lines").alias("n_lines"),
        (F.size("lines") - F.size("kept")).alias("n_dropped"), F.array_join("kept", "\n").alias("text"))
