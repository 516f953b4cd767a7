"""Fitted column transforms: median and mode imputation, scaling, one-hot, dummies and WoE.

Fitting runs a handful of aggregates and brings one number or value per column to
the driver, and the levels that name one-hot columns.  Weights of evidence stay in a
table, which is joined to the rows it encodes.
"""

from __future__ import annotations

import json
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from payrisk.operators.quantiles import exact_quantiles
from payrisk.schema import TARGET
from payrisk.session import stored

WOE_EPSILON = 1e-6


def save_json(spark: SparkSession, obj: dict, path: str) -> None:
    """Write a small JSON document through Spark, so any shared file system works."""
    spark.createDataFrame([(json.dumps(obj),)], "doc string").coalesce(1).write.text(path)


def load_json(spark: SparkSession, path: str) -> dict:
    return json.loads(spark.read.text(path).first()["value"])


# ---------------------------------------------------------------- numeric statistics

def fit_medians(df: DataFrame, cols: list[str]) -> dict[str, float | None]:
    """Exact median of each column over non-null values (NaN must already be null)."""
    res = exact_quantiles(df, cols, [0.5])
    return {c: res.get(c)[0] for c in cols}


def impute_columns(df: DataFrame, fills: dict, drop_empty: bool = True) -> DataFrame:
    """Replace nulls with the fitted fill value; columns fitted on no values are dropped."""
    out = {}
    for c, v in fills.items():
        if v is None:
            continue
        out[c] = F.coalesce(F.col(c).cast("double") if isinstance(v, float) else F.col(c), F.lit(v))
    df = df.withColumns(out)
    if drop_empty:
        df = df.drop(*[c for c, v in fills.items() if v is None])
    return df


def fit_moments(df: DataFrame, cols: list[str]) -> dict[str, tuple[float | None, float | None]]:
    """Mean and population std of each column."""
    row = df.agg(*[e for c in cols for e in (F.avg(c).alias(f"m_{c}"),
                                              F.stddev_pop(c).alias(f"s_{c}"))]).first()
    return {c: (row[f"m_{c}"], row[f"s_{c}"]) for c in cols}


def scale_expr(col: str, mean: float | None, std: float | None) -> Column:
    """(x - mean) / std, dividing by 1 when the column is constant."""
    denom = std if std not in (None, 0.0) and not math.isnan(std) else 1.0
    return ((F.col(col).cast("double") - F.lit(mean if mean is not None else 0.0)) /
            F.lit(denom)).alias(col)


# ---------------------------------------------------------------- category statistics

def category_counts(df: DataFrame, cols: list[str], target: str | None = TARGET,
                    key: str | None = None) -> DataFrame:
    """Rows per (feature, category), null categories included, with target class counts.

    One unpivot and one group-by serve every column, with a map-side partial
    aggregate, so hot categories cost one row per task in the shuffle.
    """
    ids = [target] if target else []
    long = df.select(*ids, *[F.col(c).cast("string").alias(c) for c in cols]).unpivot(
        ids, cols, "feature", "category")
    aggs = [F.count(F.lit(1)).alias("total_count")]
    if target:
        t = F.col(target)
        aggs += [F.count_if(t == 0).alias("good_count"), F.count_if(t == 1).alias("bad_count"),
                 F.count_if(t.isNull() | ~t.isin(0, 1)).alias("invalid_count")]
    return long.groupBy("feature", "category").agg(*aggs)


def modes_of(counts: DataFrame, cols: list[str]) -> dict[str, str | None]:
    """Most frequent non-null value of each column (ties: the smallest), from ``category_counts``.

    One row per column reaches the driver, however many values there are.
    """
    rows = (counts.where(F.col("category").isNotNull()).groupBy("feature")
            .agg(F.min_by("category", F.struct(-F.col("total_count"), F.col("category"))).alias("mode"))
            .collect())
    found = {r["feature"]: r["mode"] for r in rows}
    return {c: found.get(c) for c in cols}


def fit_modes(df: DataFrame, cols: list[str]) -> dict[str, str | None]:
    return modes_of(category_counts(df, cols, target=None), cols)


def fit_levels(df: DataFrame, cols: list[str]) -> dict[str, list[str]]:
    """Sorted distinct non-null values of each column; each one names an output column."""
    return levels_of(category_counts(df, cols, target=None), cols)


def levels_of(counts: DataFrame, cols: list[str]) -> dict[str, list[str]]:
    """The values of each column as in ``fit_levels``, from ``category_counts``."""
    rows = (counts.where(F.col("category").isNotNull() & F.col("feature").isin(cols))
            .select("feature", "category").collect())
    return {c: sorted((r["category"] for r in rows if r["feature"] == c), key=lambda s: s.encode("utf-8"))
            for c in cols}


def fit_woe(df: DataFrame, cols: list[str], target: str = TARGET, eps: float = WOE_EPSILON,
            mode_fill: bool = False, counts: DataFrame | None = None) -> tuple[DataFrame, float, dict[str, str | None]]:
    """Weight of evidence of every category; returns (table, fallback, modes).

    The table holds (feature, category, counts, woe, fallback_woe) and stays distributed.  The
    fallback is the overall log-odds, for null and unseen categories.  With ``mode_fill``, rows
    without a category count towards the column's mode.  The source is grouped once, or not at all
    if its stored ``category_counts`` are given, and a non-binary target fails the fit.
    """
    if counts is None:
        counts = stored(category_counts(df, cols, target), "category_counts")
    else:
        counts = counts.where(F.col("feature").isin(cols))
    totals = (counts.groupBy("feature").agg(F.sum("good_count").alias("G"), F.sum("bad_count").alias("B"),
                                            F.sum("invalid_count").alias("invalid"))
              .agg(F.max("invalid").alias("invalid"), F.max("G").alias("G"), F.max("B").alias("B")).first())
    if totals["invalid"]:
        raise ValueError(f"target holds values other than 0 and 1 in {totals['invalid']} rows")
    modes = modes_of(counts, cols)
    if mode_fill:
        filled = F.coalesce("category", *[F.when(F.col("feature") == c, F.lit(m)) for c, m in modes.items()])
        counts = (counts.groupBy("feature", filled.alias("category"))
                  .agg(*[F.sum(c).alias(c) for c in ("total_count", "good_count", "bad_count")]))
    good, bad = float(totals["G"] or 0) + eps, float(totals["B"] or 0) + eps
    fallback = math.log(good / bad)
    woe = F.log(((F.col("good_count") + eps) / good) / ((F.col("bad_count") + eps) / bad))
    table = (counts.where(F.col("category").isNotNull())
             .select("feature", "category", "total_count", "good_count", "bad_count",
                     woe.alias("woe"), F.lit(fallback).alias("fallback_woe")))
    return (stored(table, "woe") if mode_fill else table), fallback, modes


def woe_encode(df: DataFrame, table: DataFrame, cols: list[str], unseen_value: float) -> DataFrame:
    """Replace categories by their weight of evidence; null and unseen ones get ``unseen_value``.

    Each lookup is a left join on a stored table: Spark broadcasts a small table, and splits a
    frequent category when it has to shuffle.
    """
    for c in cols:
        t = table.where(F.col("feature") == c).select(F.col("category").alias(f"_k_{c}"),
                                                      F.col("woe").alias(f"_w_{c}"))
        df = (df.join(t, F.col(c) == F.col(f"_k_{c}"), "left")
              .withColumn(c, F.coalesce(F.col(f"_w_{c}"), F.lit(float(unseen_value))))
              .drop(f"_k_{c}", f"_w_{c}"))
    return df


def distinct_names(names: list[str]) -> list[str]:
    """Column names that differ by more than case: a later clashing name gets ``_2``, ``_3``, ..."""
    taken, out = {n.lower() for n in names}, []
    used = set()
    for name in names:
        new, i = name, 2
        while new.lower() in used or (new != name and new.lower() in taken):
            new, i = f"{name}_{i}", i + 1
        used.add(new.lower())
        out.append(new)
    return out


def one_hot_columns(col: str, levels: list[str]) -> list[Column]:
    """One 0/1 column per level; null and unseen values give all zeros."""
    return [F.coalesce((F.col(col) == F.lit(lv)).cast("int"), F.lit(0)).alias(f"{col}_{lv}")
            for lv in levels]


def indicator_long(df: DataFrame, key: str, levels: dict[str, list[str]],
                   extra: list[str] | None = None) -> DataFrame:
    """Long form (key, feature, level, indicator): one row per row, feature and fitted level."""
    entries = [F.struct(F.lit(c).alias("feature"), F.lit(lv).alias("level"),
                        F.coalesce((F.col(c) == F.lit(lv)).cast("int"), F.lit(0)).alias("indicator"))
               for c, lvls in levels.items() for lv in lvls]
    extra = extra or []
    if not entries:
        return df.sparkSession.createDataFrame(
            [], f"{key} bigint, feature string, level string, indicator int")
    return (df.select(key, *extra, F.explode(F.array(*entries)).alias("e"))
            .select(key, *extra, "e.feature", "e.level", "e.indicator"))
