"""Boilerplate line removal by site-relative frequency.

A line that a large share of a site's pages carry is template text, not content.
For every site, the pages containing each line are divided by the site's pages,
and lines above a ratio are dropped from its pages.  Everything is a DataFrame
expression; texts themselves are never shuffled for the counting, only hashes of
their lines.

Copies of a page count once, and so do pages with nearly the same lines that make
up less than half of a site: what they share, and the rest of the site lacks, is
content, and which of them to keep is for document deduplication to settle.  Where
most of a site's pages are alike, what they share is its template.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm.storage import stored
from cinerank.sources.tables import read_table

MAX_RATIO = 0.05
MIN_PAGES = 5
NEAR_COPY = 8 / 9  # two pages that share this much of their lines have 0.8 of all their lines in common


def _lines(text: Column) -> Column:
    return F.split(F.coalesce(text, F.lit("")), "\n")


def _key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def boilerplate_lines(pages: DataFrame, site: str, text: str = "text", max_ratio: float = MAX_RATIO,
                      min_pages: int = MIN_PAGES) -> DataFrame:
    """``site, line_keys``: hashes of each site's boilerplate lines.

    A line counts when at least ``min_pages`` different pages and more than
    ``max_ratio`` of the site's different pages have it; blank lines never do.
    Pages that consist of such lines but for a ninth are near copies: those with
    the same smallest and largest hash of such lines count as one page, unless they
    are half of the site or more.
    One site has at most (mean lines per page / ``max_ratio``) such lines.
    """
    page = pages.select(F.col(site).alias("site"), F.xxhash64(text).alias("page"),
                        F.array_distinct(F.transform(F.filter(_lines(F.col(text)), lambda x: F.trim(x) != ""), _key)
                                         ).alias("keys"))
    totals = page.groupBy("site").agg(F.count_distinct("page").alias("n_pages"))
    lines = page.select("site", "page", F.size("keys").alias("n_lines"), F.explode("keys").alias("key")).distinct()
    often = _above(lines.groupBy("site", "key").agg(F.count("*").alias("n_with")), totals, max_ratio, min_pages)

    found = lines.alias("l").join(often.alias("o"), F.expr("l.site <=> o.site and l.key = o.key")).select("l.*")
    copies = found.groupBy("site", "page").agg(
        F.when(F.count("*") >= NEAR_COPY * F.first("n_lines"), F.xxhash64(F.min("key"), F.max("key"))).alias("like"),
        F.collect_list("key").alias("keys"))
    copies = stored(copies, "pages-with-frequent-lines")
    alike = copies.where("like is not null").groupBy("site", "like").agg(F.count("*").alias("n_alike"))
    groups = alike.alias("g").join(totals.alias("t"), F.expr("g.site <=> t.site")).where(
        "2 * n_alike < n_pages").select("g.*")
    copies = copies.alias("c").join(groups.alias("g"), F.expr("c.site <=> g.site and c.like = g.like"), "left").select(
        "c.site", "c.page", "g.like", "c.keys")
    extra = groups.groupBy("site").agg(F.sum(F.col("n_alike") - 1).alias("n_extra"))
    totals = totals.alias("t").join(extra.alias("e"), F.expr("t.site <=> e.site"), "left").select(
        "t.site", (F.col("n_pages") - F.coalesce("n_extra", F.lit(0))).alias("n_pages"))
    unit = F.struct(F.col("like").isNull(), F.coalesce("like", "page")).alias("unit")
    counts = copies.select("site", unit, F.explode("keys").alias("key")).distinct().groupBy("site", "key").agg(
        F.count("*").alias("n_with"))
    return _above(counts, totals, max_ratio, min_pages).groupBy("site").agg(F.collect_set("key").alias("line_keys"))


def _above(counts: DataFrame, totals: DataFrame, max_ratio: float, min_pages: int) -> DataFrame:
    """``site, key`` of the lines that enough pages have."""
    return counts.where(F.col("n_with") >= min_pages).alias("c").join(
        totals.alias("t"), F.expr("c.site <=> t.site")).where(
        F.col("n_with") > max_ratio * F.col("n_pages")).select("c.site", "c.key")


def drop_boilerplate(pages: DataFrame, boilerplate: DataFrame, site: str, text: str = "text") -> DataFrame:
    """Remove each site's boilerplate lines; all rows and columns stay.

    Adds ``n_lines`` and ``n_dropped`` (replacing columns of those names).  A null
    text stays null, and a null site is a site of its own.
    """
    keys = boilerplate.select(F.col("site").alias("__site"), F.col("line_keys").alias("__keys"))
    lines = _lines(F.col(text))
    kept = F.filter(lines, lambda x: ~F.array_contains(F.col("__keys"), _key(x)))
    joined = pages.join(keys, F.col(site).eqNullSafe(F.col("__site")), "left")
    cleaned = joined.withColumn("__kept", F.when(F.col("__keys").isNotNull(), F.array_join(kept, "\n")))
    new_text = F.when(F.col(text).isNotNull(), F.coalesce("__kept", text))
    n_kept = F.when(F.col("__keys").isNotNull(), F.size(kept)).otherwise(F.size(lines))
    return cleaned.withColumn("n_lines", F.size(lines)).withColumn("n_dropped", F.col("n_lines") - n_kept).withColumn(
        text, new_text).drop("__site", "__keys", "__kept")


def dedup_lines(pages: DataFrame, site: str, text: str = "text") -> DataFrame:
    """Find and drop boilerplate lines of every site.

    The list of lines is written first, so Spark knows its size when it chooses
    how to join it to the texts.
    """
    return drop_boilerplate(pages, stored(boilerplate_lines(pages, site, text), "boilerplate-lines"), site, text)


def boilerplate_free_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """``documents`` without their sources' boilerplate lines, with line counts per document."""
    cleaned = dedup_lines(read_table(spark, data_dir, "documents"), "source")
    return cleaned.select("doc_id", "source", "n_lines", "n_dropped", "text")
