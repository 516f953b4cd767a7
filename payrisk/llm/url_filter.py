"""Judge URLs by host and path rules.

Each URL is expanded into expressions, every suffix of its host with every folder prefix of its
path.  They meet the rules by an equi-join on the first bytes of a digest; the whole digest and
the rest of the rule's path confirm a match, and the longest confirmed rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.llm.tables import read_table

# Host and path with verdict, as ``host/path``.
RULES = [("com/", "allow"), ("example.com/en/", "block"), ("www.example.com/en/", "allow"),
         ("net/es/", "block"), ("net/fr/", "block")]
DEFAULT_VERDICT = "allow"
# Hex characters of the digest that the join compares first.
SHORT = 8
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    rest = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    part = lambda i: F.coalesce(F.regexp_extract(url, rest, i), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def _expression(host: Column, folder: Column) -> Column:
    return F.sha2(F.concat(host, folder), 256)


def judge_urls(urls: DataFrame, rules: DataFrame, default: str = DEFAULT_VERDICT) -> DataFrame:
    """Adds host, path, rule and verdict to ``urls`` (columns row_key and url; others are dropped).

    ``rules`` has rule (``host/path``) and verdict.  A rule fits its host and all subdomains when
    the URL's path starts with the rule's path.  The longest rule wins, then the longer host, then
    block.  A URL that is null, or that no rule fits, gets a null rule and the default verdict.
    Every input row gives one row, repeated rows included.
    """
    slash = F.instr("rule", "/")
    rules = (rules.select("rule", "verdict", F.translate(F.substring_index("rule", "/", 1), UPPER, LOWER).alias("rule_host"),
                          F.when(slash > 0, F.expr("substring(rule, instr(rule, '/'))")).otherwise("/").alias("rule_path"))
             .withColumn("digest", _expression(F.col("rule_host"), F.regexp_extract("rule_path", "(?s)^.*/", 0)))
             .withColumn("short", F.substring("digest", 1, SHORT)))
    host, path = host_and_path(F.col("url"))
    urls = urls.select("row_key", "url", host.alias("host"), path.alias("path"))
    hosts = F.expr("transform(sequence(1, size(split(host, '[.]'))), i -> substring_index(host, '.', -i))")
    paths = F.expr("transform(sequence(1, size(split(path, '/')) - 1), i -> concat(substring_index(path, '/', i), '/'))")
    met = (urls.where("host != '' and path like '/%'").select("host", "path").distinct()
           .select("host", "path", F.explode(hosts).alias("suffix"), paths.alias("folders"))
           .select("host", "path", F.explode("folders").alias("folder"), "suffix")
           .select("host", "path", _expression(F.col("suffix"), F.col("folder")).alias("found"))
           .withColumn("short", F.substring("found", 1, SHORT))
           .join(rules, "short").where("found = digest and startswith(path, rule_path)"))
    best = F.max(F.struct(F.length("rule").alias("rule_length"), F.length("rule_host").alias("host_length"),
                          F.col("verdict"), F.col("rule"))).alias("best")
    return (urls.join(met.groupBy("host", "path").agg(best), ["host", "path"], "left")
            .select("row_key", "url", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(default)).alias("verdict")))


def url_verdicts_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Verdict on the URL of every page."""
    pages = read_table(spark, data_dir, "pages").select(F.col("page_id").alias("row_key"), "url")
    judged = judge_urls(pages, spark.createDataFrame(RULES, "rule string, verdict string"))
    return judged.select(F.col("row_key").alias("page_id"), "host", "path", "rule", "verdict")
