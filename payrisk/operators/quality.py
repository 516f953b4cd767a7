"""Data-quality checks on the model-ready feature table.

Each check returns rows of (check, column, observed, passed).  All checks over
one table run as a single wide aggregate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

CHECK_SCHEMA = "check string, column string, observed double, passed boolean"


def _rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rows, CHECK_SCHEMA)


def _is_missing(df: DataFrame, c: str):
    col = F.col(f"`{c}`")
    if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType)):
        return col.isNull() | F.isnan(col)
    return col.isNull()


def check_no_missing(df: DataFrame) -> DataFrame:
    """Total number of null or NaN cells; passes at 0."""
    total = sum((F.count_if(_is_missing(df, c)) for c in df.columns), F.lit(0))
    n = df.agg(total.alias("n")).first()["n"]
    return _rows(df.sparkSession, [("no_missing", "*", float(n), n == 0)])


def check_feature_schema(df: DataFrame, expected: list[str]) -> DataFrame:
    """Every expected column exists with a numeric type."""
    types = {f.name: f.dataType for f in df.schema.fields}
    rows = []
    for c in expected:
        ok = c in types and isinstance(types[c], T.NumericType)
        rows.append(("numeric_feature", c, 1.0 if ok else 0.0, ok))
    return _rows(df.sparkSession, rows)


def check_binary(df: DataFrame, cols: list[str]) -> DataFrame:
    """Rows whose value is null or neither 0 nor 1, per indicator column; passes at 0."""
    if not cols:
        return _rows(df.sparkSession, [])
    row = df.agg(*[F.count_if(F.col(f"`{c}`").isNull() | ~F.col(f"`{c}`").isin(0, 1)).alias(f"b{i}")
                   for i, c in enumerate(cols)]).first()
    return _rows(df.sparkSession, [("binary", c, float(row[f"b{i}"]), row[f"b{i}"] == 0)
                                   for i, c in enumerate(cols)])


def check_scaled(df: DataFrame, cols: list[str], tol: float = 0.1) -> DataFrame:
    """Mean within ``tol`` of 0 and sample std within ``tol`` of 1, per column."""
    present = [c for c in cols if c in df.columns]
    row = df.agg(*[e for i, c in enumerate(present) for e in (
        F.avg(F.col(f"`{c}`")).alias(f"m{i}"), F.stddev_samp(F.col(f"`{c}`")).alias(f"s{i}"))]).first() \
        if present else None
    rows = []
    for i, c in enumerate(cols):
        if c not in present:
            rows += [("mean", c, None, False), ("std", c, None, False)]
            continue
        m, s = row[f"m{i}"], row[f"s{i}"]
        rows.append(("mean", c, m, m is not None and abs(m) <= tol))
        rows.append(("std", c, s, s is not None and abs(s - 1.0) <= tol))
    return _rows(df.sparkSession, rows)


def all_passed(checks: DataFrame) -> bool:
    return checks.agg(F.bool_and("passed").alias("ok")).first()["ok"] is not False
