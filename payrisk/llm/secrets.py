"""Find secrets in texts, and link the parts of credentials that only matter together.

Strong findings stand alone: values assigned to names such as ``password``, access key
identifiers, and long hexadecimal strings.  Weak candidates (key-like identifiers, random-looking
strings, service addresses) are common in harmless text.  They are reported only where
complementary parts of a credential lie close together, found by an interval join in the text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from payrisk.llm.tables import read_table, stored

# kind: pattern, the group that is measured, its least length.
STRONG = {
    "assign": (r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0, 20),
    "hex": (r"[0-9a-f]{24,}", 0, 24),
}
# kind: pattern, and the part of a credential that it can be.
WEAK = {
    "identifier": (r"(?<![A-Za-z0-9])(?=[A-Z]*[0-9])(?=[0-9]*[A-Z])[A-Z0-9]{16,}+(?![a-z])", "identifier"),
    "key": (r"(?<![A-Za-z0-9+/_-])(?=[A-Za-z+/_-]*[0-9])(?=[A-Z0-9+/_-]*[a-z])(?=[a-z0-9+/_-]*[A-Z])"
            r"[A-Za-z0-9+/_-]{32,}+",
            "secret"),
    "endpoint": (r"(?<![A-Za-z0-9])(?:https?|ftp|ssh|jdbc:[a-z]+|postgres(?:ql)?|mysql|mongodb|redis|amqps?|s3)"
                 r"://[^\s\x22'<>]+", "endpoint"),
}
PART_OF_STRONG = {"assign": "secret", "access": "identifier", "hex": "secret"}
# Two parts belong together when they start at most so many code points apart.
SCOPE = 300


def _pieces(text: Column, kind: str, pattern: str, group: int) -> Column:
    """For each match in order: the text before it, the match, and the measured group."""
    found = F.regexp_extract_all(text, F.lit(pattern), F.lit(0))
    parts = F.arrays_zip(F.transform(F.split(text, pattern), F.length).alias("gap"), F.transform(found, F.length).alias("length"),
                         F.transform(F.regexp_extract_all(text, F.lit(pattern), F.lit(group)), F.length).alias("measured"))
    parts = F.transform(parts, lambda x, i: F.struct(F.lit(kind).alias("kind"), i.alias("place"), x["gap"].alias("gap"),
                                                     x["length"].alias("length"), x["measured"].alias("measured")))
    return F.when(text.rlike(pattern), parts)


def find_secrets(documents: DataFrame, scope: int = SCOPE) -> DataFrame:
    """Spans of secrets: doc_id, text_key, kind, start, end (code points, end exclusive), strong.

    ``documents`` has doc_id and text; other columns are ignored.  Null and empty texts have no
    spans.  ``text_key`` tells rows apart that share a doc_id but not the text; repeated rows give
    their spans once.  Strong spans are leftmost and don't overlap within a kind.
    """
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    wanted = {**{k: (p, g) for k, (p, g, _) in STRONG.items()}, **{k: (p, 0) for k, (p, _) in WEAK.items()}}
    pieces = (texts.select("doc_id", "text_key", F.explode(F.array(*[
                  F.coalesce(_pieces(F.col("text"), k, p, g), F.array().cast(
                      "array<struct<kind:string,place:int,gap:int,length:int,measured:int>>"))
                  for k, (p, g) in wanted.items()])).alias("of_kind"))
              .select("doc_id", "text_key", F.explode("of_kind").alias("it")).select("doc_id", "text_key", "it.*")
              .where("length is not null").distinct())
    so_far = Window.partitionBy("doc_id", "text_key", "kind").orderBy("place")
    least = F.create_map(*[F.lit(x) for k, (_, _, n) in STRONG.items() for x in (k, n)])
    spans = (stored(pieces, "secret-pieces").withColumn("end", F.sum(F.col("gap") + F.col("length")).over(so_far))
             .withColumn("start", F.col("end") - F.col("length"))
             .where(F.col("measured") >= F.coalesce(least[F.col("kind")], F.lit(0)))
             .select("doc_id", "text_key", "kind", "start", "end", F.col("kind").isin(*STRONG).alias("strong")))
    return spans.where("strong").unionByName(_linked(spans, scope))


def _linked(spans: DataFrame, scope: int) -> DataFrame:
    """Weak spans with a complementary part in reach, unless a strong span covers them.

    Both sides meet in stretches of ``scope`` code points, so a text with very many candidates is
    compared only within neighbouring stretches.
    """
    part = F.create_map(*[F.lit(x) for k, v in {**PART_OF_STRONG, **{k: p for k, (_, p) in WEAK.items()}}.items()
                          for x in (k, v)])
    keyed = spans.withColumn("part", part[F.col("kind")]).withColumn("stretch", F.floor(F.col("start") / scope))
    weak = keyed.where("not strong")
    near = (keyed.select("doc_id", "text_key", F.col("part").alias("other_part"), F.col("start").alias("other_start"),
                         F.col("end").alias("other_end"), F.col("strong").alias("other_strong"),
                         F.explode(F.sequence(F.col("stretch") - 1, F.col("stretch") + 1)).alias("stretch")))
    same = [weak[c].eqNullSafe(near[c]) for c in ("doc_id", "text_key")] + [weak["stretch"] == near["stretch"]]
    covered = F.expr("other_strong and other_start < end and start < other_end")
    linked = ((F.col("part") != F.col("other_part")) & (F.abs(F.col("start") - F.col("other_start")) <= scope)
              & ((F.col("part") == "secret") | (F.col("other_part") == "secret")) & ~covered)
    return (weak.join(near, same + [linked], "left_semi").join(near, same + [covered], "left_anti")
            .select("doc_id", "text_key", "kind", "start", "end", "strong"))


def secrets_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number and places of secrets in every document."""
    documents = read_table(spark, data_dir, "documents")
    order = F.create_map(*[F.lit(x) for i, k in enumerate([*STRONG, *WEAK]) for x in (k, i)])
    spot = F.struct("start", order[F.col("kind")].alias("rank"), F.concat_ws(":", "kind", "start", "end").alias("spot"))
    joined = lambda kept: F.array_join(F.transform(F.sort_array(F.collect_list(F.when(kept, spot))), lambda x: x["spot"]), ",")
    found = (find_secrets(documents).groupBy(F.col("doc_id").alias("id"), F.col("text_key").alias("key"))
             .agg(*[F.count_if(F.col("kind") == k).alias(f"n_{k}") for k in STRONG],
                  joined(F.col("strong")).alias("strong_spans"), joined(F.lit(True)).alias("spans")))
    rows = documents.select("doc_id", F.xxhash64("text").alias("key"))
    return (rows.join(found, rows["doc_id"].eqNullSafe(found["id"]) & (rows["key"] == found["key"]), "left")
            .select("doc_id", *[F.coalesce(f"n_{k}", F.lit(0)).cast("long").alias(f"n_{k}") for k in STRONG],
                    F.sha2(F.coalesce("strong_spans", F.lit("")), 256).alias("base_sha256"),
                    F.coalesce("spans", F.lit("")).alias("spans")))
