"""Drop lines that a site repeats on many of its pages."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeshore.llm.common import read_table, sized, text_key, unused


def _key(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def repeated_lines(docs: DataFrame, site: str, max_ratio: float, min_pages: int) -> DataFrame:
    """Keys of each site's boilerplate lines, as rows (site, lines).

    Pages with equal texts count once, so a text that is copied often does not
    make boilerplate of its lines. A site has fewer than (lines per page /
    ``max_ratio``) such lines, so its list is short.
    """
    keys = F.array_distinct(F.transform(F.filter(F.split("text", "\n"), lambda x: F.trim(x) != ""), _key))
    texts = docs.select(F.col(site).alias("site"), text_key(F.col("text")).alias("page"), keys.alias("keys"))
    pages = texts.groupBy("site").agg(F.countDistinct("page").alias("pages"))
    counts = (texts.select(F.col("site").alias("on"), "page", F.explode("keys").alias("line"))
              .groupBy("on", "line").agg(F.countDistinct("page").alias("holding")).where("holding > 1"))
    least = F.least(F.lit(min_pages), F.floor(F.col("pages") / 2) + 1)
    return (counts.join(pages, F.col("on").eqNullSafe(F.col("site")))
            .where((F.col("holding") > F.col("pages") * max_ratio) & (F.col("holding") >= least))
            .groupBy("site").agg(F.collect_set("line").alias("lines")))


def drop_repeated_lines(docs: DataFrame, site: str = "source", max_ratio: float = 0.005, min_pages: int = 5) -> DataFrame:
    """Remove lines that more than ``max_ratio`` of a site's pages hold.

    Lines are compared without outer spaces, by a 64-bit key within their site.
    Such a line must be on ``min_pages`` pages, or on two and more than half of a smaller
    site's pages; others and blank lines stay. Every row stays,
    in place of its text the remaining lines, and ``lines_dropped`` says how many
    went. A NULL text stays NULL; pages with a NULL site form one site. Pages
    with equal texts count as one, repeated rows included. ``n_chars``, if there, follows the text.
    """
    of_site, work = unused("boilerplate_site", docs), unused("boilerplate_lines", docs)
    found = sized(repeated_lines(docs.select(site, "text"), site, max_ratio, min_pages)
                  .withColumnsRenamed({"site": of_site, "lines": work}), 10_000)
    lines = F.split("text", "\n")
    kept = F.when(F.col(work).isNull(), lines).otherwise(
        F.filter(lines, lambda x: ~F.array_contains(work, _key(x))))
    out = (docs.join(found, F.col(site).eqNullSafe(F.col(of_site)), "left")
           .withColumn(work, kept)
           .withColumn("lines_dropped", F.coalesce(F.size(lines) - F.size(work), F.lit(0)))
           .withColumn("text", F.array_join(work, "\n"))
           .drop(of_site, work))
    return out.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else out


def documents_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the boilerplate lines of their source."""
    return drop_repeated_lines(read_table(spark, data_dir, "documents"))
