"""Exploratory profile of a transaction table, as long-format DataFrames.

Every function takes distinct transactions with NaN amounts already null and
shares work across columns: one wide aggregate or one unpivot-and-group per
section, never one scan per column.  Statistics that must reach the driver are
bounded (a few numbers per column).
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payrisk.functions.columns import round_half_even
from payrisk.operators.encoders import category_counts
from payrisk.operators.quantiles import exact_quantiles
from payrisk.schema import EVENT_TIME, ID_COLUMNS, TARGET, TRANSACTION_ID
from payrisk.session import stored

QUARTILES = [0.25, 0.5, 0.75]
SQRT_2PI = math.sqrt(2.0 * math.pi)


def _rows(df: DataFrame, structs: list[Column], fields: list[str]) -> DataFrame:
    """Turn one wide row into many rows by exploding an array of structs."""
    return df.select(F.explode(F.array(*structs)).alias("r")).select(*[f"r.{f}" for f in fields])


def column_roles(schema: T.StructType, target: str = TARGET, time_col: str = EVENT_TIME):
    """(column, data_type, role) for every column of a schema."""
    out = []
    for f in schema.fields:
        if f.name in ID_COLUMNS:
            role = "id"
        elif f.name == target:
            role = "target"
        elif f.name == time_col:
            role = "time"
        elif isinstance(f.dataType, T.NumericType):
            role = "numeric"
        else:
            role = "categorical"
        out.append((f.name, f.dataType.simpleString(), role))
    return out


def overview(raw: DataFrame, key: str = TRANSACTION_ID) -> DataFrame:
    """Per column: type, non-null count over distinct transactions, distinct and stored rows.

    Deduplication and counting share one group-by: the copies of a key are counted
    while one of them is kept.
    """
    cols = raw.columns
    others = [c for c in cols if c != key]
    nan_safe = {c: (F.when(~F.isnan(F.col(c)), F.col(c)) if isinstance(raw.schema[c].dataType,
                                                                       (T.DoubleType, T.FloatType))
                    else F.col(c)) for c in others}
    deduped = raw.groupBy(key).agg(F.count(F.lit(1)).alias("_copies"),
                                   *[F.first(v).alias(c) for c, v in nan_safe.items()])
    wide = deduped.agg(F.sum("_copies").alias("_raw"), F.count(F.lit(1)).alias("_rows"),
                       *[F.count(F.col(c)).alias(f"nn_{c}") for c in cols])
    types = {f.name: f.dataType.simpleString() for f in raw.schema.fields}
    structs = [F.struct(F.lit(c).alias("column"), F.lit(types[c]).alias("data_type"),
                        F.col(f"nn_{c}").alias("non_null"), F.col("_rows").alias("rows"),
                        F.col("_raw").cast("long").alias("raw_rows")) for c in cols]
    return _rows(wide, structs, ["column", "data_type", "non_null", "rows", "raw_rows"])


def numeric_summary(df: DataFrame, cols: list[str]) -> DataFrame:
    """count, mean, sample std, min, exact quartiles and max of each column."""
    q = exact_quantiles(df, cols, QUARTILES)
    wide = df.agg(*[e for c in cols for e in (
        F.count(c).alias(f"n_{c}"), F.avg(F.col(c).cast("double")).alias(f"mean_{c}"),
        F.stddev_samp(F.col(c).cast("double")).alias(f"std_{c}"),
        F.min(F.col(c).cast("double")).alias(f"min_{c}"),
        F.max(F.col(c).cast("double")).alias(f"max_{c}"))])
    structs = []
    for c in cols:
        q25, q50, q75 = q.get(c)
        structs.append(F.struct(
            F.lit(c).alias("column"), F.col(f"n_{c}").alias("count"), F.col(f"mean_{c}").alias("mean"),
            F.col(f"std_{c}").alias("std"), F.col(f"min_{c}").alias("min"),
            F.lit(q25).cast("double").alias("q25"), F.lit(q50).cast("double").alias("q50"),
            F.lit(q75).cast("double").alias("q75"), F.col(f"max_{c}").alias("max")))
    return _rows(wide, structs, ["column", "count", "mean", "std", "min", "q25", "q50", "q75", "max"])


def value_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    """Occurrences of every non-null value of each column."""
    return (category_counts(df, cols, target=None).where(F.col("category").isNotNull())
            .select(F.col("feature").alias("column"), F.col("category").alias("value"),
                    F.col("total_count").alias("count")))


def categorical_summary(df: DataFrame, cols: list[str]) -> DataFrame:
    """Non-null count, distinct values, the most frequent value (ties: smallest) and its count."""
    counts = value_counts(df, cols)
    return counts.groupBy("column").agg(
        F.sum("count").cast("long").alias("count"), F.count(F.lit(1)).alias("unique"),
        F.min_by("value", F.struct((-F.col("count")).alias("c"), F.col("value").alias("v"))).alias("top"),
        F.max("count").alias("freq"))


def missing_report(df: DataFrame) -> DataFrame:
    """Null count and percentage of each column that has nulls."""
    cols = df.columns
    wide = df.agg(F.count(F.lit(1)).alias("_rows"),
                  *[F.count_if(F.col(c).isNull()).alias(f"m_{c}") for c in cols])
    structs = [F.struct(F.lit(c).alias("column"), F.col(f"m_{c}").alias("missing"),
                        round_half_even(F.col(f"m_{c}") * 100.0 / F.col("_rows"), 2).alias("missing_pct"))
               for c in cols]
    out = _rows(wide, structs, ["column", "missing", "missing_pct"])
    return out.where(F.col("missing") > 0).orderBy(F.desc("missing"), "column")


def histogram(df: DataFrame, cols: list[str], bins: int = 30) -> DataFrame:
    """Equal-width bins from min to max; the last bin includes max; empty bins kept."""
    stats = df.agg(*[e for c in cols for e in (F.min(c).alias(f"lo_{c}"),
                                                F.max(c).alias(f"hi_{c}"))]).first()
    parts = []
    spark = df.sparkSession
    for c in cols:
        lo, hi = stats[f"lo_{c}"], stats[f"hi_{c}"]
        if lo is None:
            continue
        lo, hi = float(lo), float(hi)
        if lo == hi:
            lo, hi = lo - 0.5, hi + 0.5
        width = (hi - lo) / bins
        b = F.least(F.floor((F.col(c) - F.lit(lo)) * F.lit(bins / (hi - lo))) + 1, F.lit(bins))
        counted = (df.where(F.col(c).isNotNull()).groupBy(b.cast("int").alias("bin"))
                   .agg(F.count(F.lit(1)).alias("count")))
        grid = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
        parts.append(grid.join(counted, "bin", "left").select(
            F.lit(c).alias("column"), "bin",
            (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("lo"),
            F.when(F.col("bin") == bins, F.lit(hi)).otherwise(
                F.lit(lo) + F.col("bin") * F.lit(width)).alias("hi"),
            F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count")))
    return _union(parts, "column string, bin int, lo double, hi double, count bigint", spark)


def _union(parts: list[DataFrame], schema: str, spark) -> DataFrame:
    if not parts:
        return spark.createDataFrame([], schema)
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def kde(df: DataFrame, cols: list[str], points: int = 200, extend: float = 0.0,
        group_col: str | None = None) -> DataFrame:
    """Gaussian kernel density on an even grid, bandwidth h = s * n^(-1/5).

    The grid spans min - extend*h to max + extend*h.  Duplicate values are counted once
    with a weight.  Every task adds the kernels of its values up, batch by batch, and
    passes on one sum per grid point.
    """
    g = [group_col] if group_col else []
    long = df.select(*g, F.explode(F.array(*[F.struct(F.lit(c).alias("column"),
                                                      F.col(c).cast("double").alias("v"))
                                             for c in cols])).alias("e"))
    long = long.select(*g, "e.column", "e.v").where(F.col("v").isNotNull())
    stats = long.groupBy("column", *g).agg(F.count("v").alias("n"), F.stddev_samp("v").alias("s"),
                                           F.min("v").alias("lo"), F.max("v").alias("hi")).collect()
    grids = {}
    for r in stats:
        n, s = int(r["n"]), r["s"]
        if n < 2 or s is None or s == 0 or math.isnan(s):
            continue
        h = s * n ** (-0.2)
        lo, hi = r["lo"] - extend * h, r["hi"] + extend * h
        key = (r["column"], int(r[group_col]) if g else -1)
        grids[key] = (lo + np.arange(points) * ((hi - lo) / (points - 1)), h, n * h * SQRT_2PI)

    def kernel_sums(batches):
        sums = {}
        for batch in batches:
            for key, part in batch.groupby(["column", "class"]):
                if key in grids:
                    x, h, scale = grids[key]
                    distance = (x[None, :] - part["v"].to_numpy()[:, None]) / h
                    k = part["w"].to_numpy(dtype=float) @ np.exp(-0.5 * distance ** 2) / scale
                    sums[key] = sums.get(key, 0.0) + k
        for (column, group), k in sums.items():
            yield pd.DataFrame({"column": column, "class": group, "point": np.arange(points),
                                "x": grids[column, group][0], "density": k})

    group = F.col(group_col).cast("int") if g else F.lit(-1)
    weighted = long.groupBy("column", group.alias("class"), "v").agg(F.count(F.lit(1)).alias("w"))
    dens = (weighted.mapInPandas(kernel_sums, "column string, class int, point int, x double, density double")
            .groupBy("column", "class", "point", "x").agg(F.sum("density").alias("density")))
    return dens if g else dens.drop("class")


def outliers(df: DataFrame, cols: list[str], reach: float = 1.5, key: str = TRANSACTION_ID) -> DataFrame:
    """Values more than ``reach`` interquartile ranges outside the exact quartiles, with both fences.

    One row per key and column; a value on a fence, and a null, is no outlier.
    """
    quartiles = exact_quantiles(df, cols, [0.25, 0.75])
    found = []
    for c in cols:
        low, high = quartiles.get(c)
        if low is not None:
            fences = low - reach * (high - low), high + reach * (high - low)
            outside = (F.col(c) < fences[0]) | (F.col(c) > fences[1])
            found.append(F.when(outside, F.struct(F.lit(c).alias("column"), F.col(c).cast("double").alias("value"),
                                                  F.lit(fences[0]).alias("lower"), F.lit(fences[1]).alias("upper"))))
    if not found:
        return df.sparkSession.createDataFrame(
            [], f"{key} bigint, column string, value double, lower double, upper double")
    return (df.select(key, F.explode(F.array(*found)).alias("o")).where("o is not null")
            .select(key, "o.column", "o.value", "o.lower", "o.upper"))


def quartiles_by_target(df: DataFrame, cols: list[str], target: str = TARGET) -> DataFrame:
    """Exact quartiles overall ('all') and per target class."""
    overall = exact_quantiles(df, cols, QUARTILES)
    per_class = exact_quantiles(df.where(F.col(target).isin(0, 1)), cols, QUARTILES, [target])
    rows = []
    for c in cols:
        if overall.counts.get((c, ()), 0) > 0:
            rows.append((c, "all", *overall.get(c)))
        for cls in (0, 1):
            if per_class.counts.get((c, (cls,)), 0) > 0:
                rows.append((c, str(cls), *per_class.get(c, (cls,))))
    return df.sparkSession.createDataFrame(
        rows, "column string, target_group string, q25 double, q50 double, q75 double")


def correlation_matrix(df: DataFrame, cols: list[str]) -> DataFrame:
    """Pearson correlation of every ordered pair over pairwise-complete rows; null when undefined."""
    exprs = []
    pairs = [(a, b) for i, a in enumerate(cols) for b in cols[i:]]
    for i, (a, b) in enumerate(pairs):
        y, x = F.col(b).cast("double"), F.col(a).cast("double")
        exprs += [F.regr_sxy(y, x).alias(f"xy_{i}"), F.regr_sxx(y, x).alias(f"xx_{i}"),
                  F.regr_syy(y, x).alias(f"yy_{i}"), F.regr_count(y, x).alias(f"n_{i}")]
    wide = df.agg(*exprs)
    structs = []
    for i, (a, b) in enumerate(pairs):
        den = F.col(f"xx_{i}") * F.col(f"yy_{i}")
        corr = F.when((F.col(f"n_{i}") >= 2) & (den > 0),
                      F.col(f"xy_{i}") / F.sqrt(den))
        corr = F.when(F.lit(a == b) & corr.isNotNull(), F.lit(1.0)).otherwise(corr)
        structs.append(F.struct(F.lit(a).alias("column_a"), F.lit(b).alias("column_b"), corr.alias("corr")))
        if a != b:
            structs.append(F.struct(F.lit(b).alias("column_a"), F.lit(a).alias("column_b"),
                                    corr.alias("corr")))
    return _rows(wide, structs, ["column_a", "column_b", "corr"])


def target_distribution(df: DataFrame, target: str = TARGET) -> DataFrame:
    """Count and percentage share of classes 0 and 1, also when a class is absent."""
    wide = df.agg(F.count(F.lit(1)).alias("total"), F.count_if(F.col(target) == 0).alias("c0"),
                  F.count_if(F.col(target) == 1).alias("c1"))
    structs = [F.struct(F.lit(k).alias("class"), F.col(f"c{k}").alias("count"),
                        (round_half_even(F.coalesce(F.try_divide(F.col(f"c{k}"), F.col("total")),
                                                    F.lit(0.0)), 4) * 100.0).alias("pct"))
               for k in (0, 1)]
    return _rows(wide, structs, ["class", "count", "pct"])


def target_crosstab(df: DataFrame, cols: list[str], target: str = TARGET) -> DataFrame:
    """Per column and non-null value: percentage of rows in each class."""
    g = category_counts(df, cols, target).where(F.col("category").isNotNull())
    return g.select(F.col("feature").alias("column"), F.col("category").alias("value"),
                    round_half_even(F.col("good_count") * 100.0 / F.col("total_count"), 2).alias("pct_0"),
                    round_half_even(F.col("bad_count") * 100.0 / F.col("total_count"), 2).alias("pct_1"))


def _top_values(df: DataFrame, cols: list[str], k: int, min_distinct: int, target: str | None,
                measure: Column, order: str) -> DataFrame:
    """The ``k`` leading values of every column with more than ``min_distinct`` values, ranked.

    The table is grouped once for all columns.  Spark keeps only ``k`` rows per column and task
    before it shuffles for the ranking.
    """
    counts = stored(category_counts(df, cols, target).where(F.col("category").isNotNull())
                    .withColumn("pct_1", measure), "value_counts")
    sizes = counts.groupBy("feature").agg(F.count(F.lit(1)).alias("n")).collect()
    w = Window.partitionBy("feature").orderBy(F.desc(order), F.asc("category"))
    return (counts.where(F.col("feature").isin([r["feature"] for r in sizes if r["n"] > min_distinct]))
            .withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
            .select(F.col("feature").alias("column"), "rank", F.col("category").alias("value"), "pct_1",
                    F.col("total_count").alias("count")))


def top_categories(df: DataFrame, cols: list[str], k: int = 10, min_distinct: int = 20) -> DataFrame:
    """The ``k`` most frequent values of each column with more than ``min_distinct`` values."""
    return _top_values(df, cols, k, min_distinct, None, F.lit(None).cast("double"), "total_count").drop("pct_1")


def top_target_rates(df: DataFrame, cols: list[str], k: int = 10, min_distinct: int = 20,
                     target: str = TARGET) -> DataFrame:
    """The ``k`` values with the highest fraud percentage per high-cardinality column."""
    rate = round_half_even(F.col("bad_count") * 100.0 / F.col("total_count"), 2)
    return _top_values(df, cols, k, min_distinct, target, rate, "pct_1")
