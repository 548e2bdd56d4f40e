"""Boilerplate lines: lines that stand on a large share of a site's pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from paddock.llm.text import stored
from paddock.session import feed_path, shared_dir

MAX_SHARE = 0.1
MIN_PAGES = 3  # two pages can be versions of one text, however small the site
CERTAIN = 1.96  # standard errors by which a line must exceed the share: 95% certainty

# Elements that end a line of a web page, and those whose content is not text.
BLOCK_TAGS = r"(?i)</?(?:address|article|aside|blockquote|body|br|dd|div|dl|dt|footer|form|h[1-6]|head|header|hr|li|main|nav|ol|p|pre|section|table|td|th|title|tr|ul)\b[^>]*>"
UNSEEN = r"(?is)<(script|style|noscript|template)\b.*?</\1\s*>|<!--.*?-->"


def html_lines(html: Column) -> Column:
    """The visible text of a web page, one block element a line."""
    text = F.translate(F.regexp_replace(html, UNSEEN, ""), "\r\n", "  ")
    text = F.regexp_replace(F.regexp_replace(text, BLOCK_TAGS, "\n"), "<[^>]*>", "")
    return F.trim(F.regexp_replace(text, r"\n\s*", "\n"), F.lit(" \n\t"))


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, query or fragment, A-Z in lower case; else empty."""
    host = F.regexp_extract(url, r"://([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit(""))


def _line_keys(text: str) -> Column:
    """A hash for every line of the column, blanks around it left out; null for a blank line."""
    lines = F.transform(F.split(text, "\n"), lambda line: F.trim(line, F.lit(" \t\r")))
    return F.transform(lines, lambda line: F.when(line != "", F.xxhash64(line)))


def boilerplate_lines(docs: DataFrame, site: str, text: str, max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES) -> DataFrame:
    """(site, boilerplate): hashes of the lines that surely stand on more than ``max_share`` of the site's pages.

    Pages of a site with the same text count once, so copies of a page do not turn its
    own lines into boilerplate. The array is bounded by a page, not by the site: it holds
    at most 1 / max_share times the lines that the site's pages have on average.
    """
    pages = (
        docs.where(F.col(text).isNotNull())
        .select(F.col(site).alias("site"), F.xxhash64(text).alias("page"), F.array_compact(F.array_distinct(_line_keys(text))).alias("lines"))
        .groupBy("site", "page")
        .agg(F.first("lines").alias("lines"))
    )
    # A page's total rides along as one more line, the null one.
    counts = pages.select("site", F.explode(F.array_append("lines", F.lit(None).cast("long"))).alias("line")).groupBy("site", "line").count()
    totals = counts.where(F.col("line").isNull()).select(F.col("site").alias("of"), F.col("count").alias("total"))
    frequent = counts.where(F.col("line").isNotNull() & (F.col("count") >= min_pages))
    return (
        frequent.join(totals, F.col("site").eqNullSafe(F.col("of")))
        .where(F.col("count") > F.col("total") * max_share + CERTAIN * F.sqrt(F.col("total") * max_share * (1 - max_share)))
        .groupBy("site")
        .agg(F.collect_list("line").alias("boilerplate"))
    )


def drop_boilerplate(
    docs: DataFrame, site: str, text: str, max_share: float = MAX_SHARE, min_pages: int = MIN_PAGES, dropped: str = "n_dropped"
) -> DataFrame:
    """The documents without the boilerplate lines of their site, and how many lines were taken out.

    That number is the column ``dropped``, which replaces one of that name. A line goes if
    it stands on at least ``min_pages`` of the site's different pages and on so many that
    its share exceeds ``max_share`` by more than chance explains: 8 of 24, but not 2 of 10.
    Blanks around it do not count. All other lines stay as they are
    and in order. Null and empty texts stay; null is a site of its own; repeated rows each
    stay; an empty table gives no rows.
    """
    # Stored, the sites' lines show their real size, and texts are shuffled by site only if they are many.
    found = stored(boilerplate_lines(docs, site, text, max_share, min_pages), "boilerplate").withColumnRenamed("site", "_site")
    joined = docs.join(found.withColumnRenamed("boilerplate", "_drop"), F.col(site).eqNullSafe(F.col("_site")), "left")
    numbered = F.arrays_zip(F.split(text, "\n").alias("line"), _line_keys(text).alias("key"))
    kept = F.filter(numbered, lambda one: ~F.coalesce(F.array_contains("_drop", one["key"]), F.lit(False)))
    kept_text = F.array_join(F.transform(kept, lambda one: one["line"]), "\n")
    lines = F.regexp_count(F.col(text), F.lit("\n"))
    return joined.select(
        *[F.when(F.col("_drop").isNull(), F.col(c)).otherwise(kept_text).alias(c) if c == text else F.col(c) for c in docs.columns if c != dropped],
        F.when(F.col("_drop").isNull() | F.col(text).isNull(), 0).otherwise(lines + 1 - F.size(kept)).cast("long").alias(dropped),
    )


def run_page_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every web page's text without its host's boilerplate lines."""
    pages = spark.read.parquet(feed_path(tables_dir, "pages"))
    shared_dir(spark)
    texts = pages.select("page_id", url_host(F.col("url")).alias("host"), html_lines(F.col("html")).alias("text")).checkpoint()
    return drop_boilerplate(texts, "host", "text")
