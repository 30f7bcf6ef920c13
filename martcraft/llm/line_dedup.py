"""Boilerplate line removal by site-relative frequency.

A line is boilerplate on a site if more than ``max_ratio`` of the site's pages
hold it: menus, cookie notices and footers repeat within their own site even
where they are rare in the whole corpus.  Copies of a page count as one page, so
that a page copied often doesn't turn its own text into boilerplate.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, functions as F

from martcraft.llm.tables import read_table, staged

#: Share of a site's pages above which a line is boilerplate.
MAX_RATIO = 0.08
#: Different pages that must hold a line before its share counts; small sites have too few pages to judge by.
MIN_PAGES = 5


def _key(line: Column) -> Column:
    return F.xxhash64(F.btrim(line, F.lit(" \t\r")))


def boilerplate_lines(docs: DataFrame, site: str = "source", text: str = "text", max_ratio: float = MAX_RATIO,
                      min_pages: int = MIN_PAGES) -> DataFrame:
    """One row per site that has boilerplate: ``_site`` and ``_boilerplate``, the hashes of its frequent lines.

    A site's array holds fewer than (its mean lines per page / ``max_ratio``)
    entries, however many pages the site has.
    """
    keys = F.array_distinct(F.transform(F.split(F.col(text), "\n"), _key))
    pages = staged(docs.select(F.col(site).alias("_site"), keys.alias("_lines")).distinct(), "distinct-pages")
    totals = staged(pages.groupBy("_site").agg(F.count(F.lit(1)).alias("_pages")), "site-pages")
    lines = pages.select("_site", F.explode("_lines").alias("_line"))
    blank = F.xxhash64(F.lit(""))
    held = (lines.filter(F.col("_line") != blank).groupBy("_site", "_line").agg(F.count(F.lit(1)).alias("_holding"))
            .filter(F.col("_holding") >= min_pages))
    total = totals.select(F.col("_site").alias("_of"), "_pages")
    frequent = (held.join(total, F.col("_site").eqNullSafe(F.col("_of")))
                .filter(F.col("_holding") > max_ratio * F.col("_pages")))
    return frequent.groupBy("_site").agg(F.collect_set("_line").alias("_boilerplate"))


def remove_boilerplate(docs: DataFrame, site: str = "source", text: str = "text", max_ratio: float = MAX_RATIO,
                       min_pages: int = MIN_PAGES) -> DataFrame:
    """Drop every occurrence of a site's boilerplate lines from its pages; add ``lines_removed``.

    Lines are compared without leading and trailing blanks; a line repeated in
    one page counts once, and so do pages with the same lines.  Pages without a
    site form one site of their own.  Null texts stay null, blank lines always
    stay, and a page made of boilerplate alone keeps its row with an empty text.
    """
    found = staged(boilerplate_lines(docs, site, text, max_ratio, min_pages), "boilerplate")
    rows = docs.select(F.struct("*").alias("row"), F.col(site).alias("_at"), F.col(text).alias("_text"))
    joined = rows.join(found, F.col("_at").eqNullSafe(F.col("_site")), "left")
    lines = F.split("_text", "\n")
    kept = F.filter(lines, lambda line: ~F.array_contains("_boilerplate", _key(line)))
    touched = joined.withColumn("_kept", F.when(F.col("_boilerplate").isNotNull(), kept))
    cleaned = F.coalesce(F.array_join("_kept", "\n"), F.col("_text"))
    return touched.select(
        *[cleaned.alias(c) if c == text else F.col("row").getField(c).alias(c)
          for c in docs.columns if c != "lines_removed"],
        F.coalesce(F.size(lines) - F.size("_kept"), F.lit(0)).alias("lines_removed"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its site's boilerplate lines removed, and how many lines went."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "source", "text")
    return remove_boilerplate(docs)
