"""Drop lines that repeat over the pages of one site: menus, notices, footers.

The frequency of a line is relative to its site: the share of the site's different pages that hold
it.  A site can have only few such lines (each takes its share of all lines), so they are kept as
one short list per site and looked up while the pages are read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.llm.tables import read_table, stored

MAX_SHARE = 0.1
# Pages that may hold a line besides that share, so that a line must stand on a larger share of a small site.
SPARE_PAGES = 2


def site_boilerplate(pages: DataFrame, max_share: float = MAX_SHARE, spare_pages: int = SPARE_PAGES) -> DataFrame:
    """site and boilerplate: 64-bit hashes of lines on more than ``max_share`` of the site's different pages and ``spare_pages`` more."""
    lines = F.filter(F.split("text", "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]"))
    hashed = (pages.where("site is not null and text is not null")
              .select("site", F.xxhash64("text").alias("page"), F.transform(lines, lambda x: F.xxhash64(x)).alias("lines"))
              .select("site", "page", F.explode(F.array_append("lines", F.lit(None))).alias("line")).distinct())
    # The null line of every page counts the pages.
    counts = stored(hashed.groupBy("site", "line").agg(F.count("*").alias("pages")).where(
        (F.col("pages") > spare_pages) | F.col("line").isNull()), "line-counts")
    totals = counts.where("line is null").select("site", F.col("pages").alias("total"))
    return (counts.where("line is not null").join(totals, "site").where(F.col("pages") > max_share * F.col("total") + spare_pages)
            .groupBy("site").agg(F.collect_list("line").alias("boilerplate")))


def drop_boilerplate(documents: DataFrame, site: str = "source", max_share: float = MAX_SHARE,
                     spare_pages: int = SPARE_PAGES) -> DataFrame:
    """``documents`` without boilerplate lines; its columns and rows stay as they are otherwise.

    Pages with equal texts count as one, so copies of a page don't make its lines boilerplate.  Lines
    are compared as written; lines without a word stay.  A null site or text is left alone, and a page
    of nothing but boilerplate becomes an empty text.
    """
    found = stored(site_boilerplate(documents.select(F.col(site).alias("site"), "text"), max_share, spare_pages), "boilerplate")
    found = found.select(F.col("site").alias("__site"), F.col("boilerplate").alias("__boilerplate"))
    kept = F.array_join(F.filter(F.split("text", "\n"),
                                 lambda x: ~F.array_contains("__boilerplate", F.xxhash64(x))), "\n")
    return (documents.join(found, F.col(site) == F.col("__site"), "left")
            .withColumn("text", F.when(F.col("__boilerplate").isNull(), F.col("text")).otherwise(kept))
            .select(*documents.columns))


def line_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the boilerplate lines of their source."""
    return drop_boilerplate(read_table(spark, data_dir, "documents")).select("doc_id", "source", "text")
