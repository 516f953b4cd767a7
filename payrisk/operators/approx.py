"""Approximate statistics with stated error bounds, for when exact ones cost too much.

All of them are single-pass, bounded-memory sketches merged across tasks:
``percentile_approx`` (rank error n / accuracy), HyperLogLog++ distinct counts,
a frequent-items sketch for heavy hitters, and a pre-binned kernel density whose
cost depends on the number of bins instead of the number of rows.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payrisk.operators.profile import SQRT_2PI


def approx_quartiles(df: DataFrame, cols: list[str], accuracy: int = 1000) -> DataFrame:
    """Quartiles that are column values with rank error at most n / accuracy."""
    wide = df.agg(*[F.percentile_approx(F.col(c).cast("double"), [0.25, 0.5, 0.75], accuracy).alias(c)
                    for c in cols])
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(c)[0].alias("q25"), F.col(c)[1].alias("q50"),
                 F.col(c)[2].alias("q75")) for c in cols])).alias("r")).select("r.*")


def approx_medians(df: DataFrame, cols: list[str], accuracy: int = 1000) -> dict[str, float | None]:
    row = df.agg(*[F.percentile_approx(F.col(c).cast("double"), 0.5, accuracy).alias(c)
                   for c in cols]).first()
    return {c: row[c] for c in cols}


def approx_distinct_counts(df: DataFrame, lg_k: int = 14) -> DataFrame:
    """HLL sketch estimate of distinct non-null values per column (NaN not counted).

    ``lg_k`` = 14 gives a relative standard error near 0.8%, so the 5% bound holds
    with a wide margin; each sketch is a fixed-size binary buffer merged across tasks.
    Doubles enter the sketch as their text, which is one-to-one for non-NaN values.
    """
    def clean(c: str):
        dt = df.schema[c].dataType
        if isinstance(dt, (T.DoubleType, T.FloatType)):
            return F.when(~F.isnan(F.col(c)), (F.col(c) + F.lit(0.0)).cast("string"))
        if isinstance(dt, (T.LongType, T.IntegerType, T.StringType)):
            return F.col(c)
        return F.col(c).cast("string")
    wide = df.agg(*[F.hll_sketch_estimate(F.hll_sketch_agg(clean(c), lg_k)).alias(f"d{i}")
                    for i, c in enumerate(df.columns)])
    return wide.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"d{i}").cast("double").alias("distinct_estimate"))
        for i, c in enumerate(df.columns)])).alias("r")).select("r.*")


def approx_top_values(df: DataFrame, col: str, k: int = 10, tracked: int = 10000) -> DataFrame:
    """Heavy hitters of a column from a frequent-items sketch of ``tracked`` entries.

    The sketch's count error is at most about 3.5 n / tracked, and memory does not
    grow with the number of distinct values.
    """
    top = df.where(F.col(col).isNotNull()).select(
        F.expr(f"approx_top_k(`{col}`, {k}, {tracked})").alias("t"))
    return top.select(F.explode("t").alias("e")).select(
        F.col("e.item").alias(col), F.col("e.count").cast("double").alias("count_estimate"))


def binned_kde(df: DataFrame, col: str, points: int = 200, bins: int = 10000) -> DataFrame:
    """Kernel density on the exact grid and bandwidth, from values grouped into ``bins`` bins.

    Each value moves at most w / 2 (w = range / bins) to its bin centre, so the
    density changes by at most w / (2 h^2 sqrt(2 pi e)).
    """
    v = F.col(col).cast("double")
    st = df.agg(F.count(v).alias("n"), F.stddev_samp(v).alias("s"), F.min(v).alias("lo"),
                F.max(v).alias("hi")).first()
    spark = df.sparkSession
    schema = "point int, x double, density double"
    n, s = int(st["n"] or 0), st["s"]
    if n < 2 or not s or math.isnan(s):
        return spark.createDataFrame([], schema)
    lo, hi = float(st["lo"]), float(st["hi"])
    h = s * n ** (-0.2)
    w = (hi - lo) / bins
    idx = F.least(F.floor((v - F.lit(lo)) / F.lit(w)), F.lit(bins - 1))
    centres = (df.where(v.isNotNull()).groupBy(idx.alias("b")).agg(F.count(F.lit(1)).alias("wt"))
               .select((F.lit(lo) + (F.col("b") + 0.5) * F.lit(w)).alias("c"), "wt"))
    step = (hi - lo) / (points - 1)
    contrib = centres.select("c", "wt", F.explode(F.sequence(F.lit(0), F.lit(points - 1))).alias("point"))
    contrib = contrib.select(
        "point", (F.lit(lo) + F.col("point") * F.lit(step)).alias("x"),
        (F.col("wt") * F.exp(F.lit(-0.5) * (((F.lit(lo) + F.col("point") * F.lit(step)) - F.col("c"))
                                           / F.lit(h)) ** 2)).alias("k"))
    return contrib.groupBy("point", "x").agg(F.sum("k").alias("ks")).select(
        F.col("point").cast("int"), "x", (F.col("ks") / F.lit(n * h * SQRT_2PI)).alias("density"))
