"""Exact and approximate quantiles that stay bounded at any scale.

Exact order statistics are found by bracketing: a bounded-memory sketch
(``percentile_approx``) narrows each requested rank to a value interval, an
exact count pass fixes how many values fall below and inside it, and the loop
repeats until every interval holds at most ``max_bracket`` values.  Only then
are the few values inside the intervals ranked, with a window partitioned by
request, so no task ever holds more than ``max_bracket`` values and the driver
only sees counts and interval bounds.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

MAX_BRACKET = 200_000
SKETCH_ACCURACY = 10_000


@dataclass
class _Target:
    column: str
    group: tuple
    rank: int                   # 0-based rank of the order statistic
    below: int = 0              # values known to lie below ``lo``
    inside: int = 0             # values inside [lo, hi]
    lo: float | None = None
    hi: float | None = None
    value: float | None = None  # resolved order statistic
    tid: int = 0


@dataclass
class QuantileResult:
    """Quantiles per (column, group); ``counts`` holds the non-null counts."""
    values: dict = field(default_factory=dict)
    counts: dict = field(default_factory=dict)

    def get(self, column: str, group: tuple = ()) -> list[float | None]:
        return self.values.get((column, group), [])


def _group_cond(group_cols: list[str], group: tuple) -> Column:
    cond = F.lit(True)
    for c, v in zip(group_cols, group):
        cond = cond & (F.col(c) == F.lit(v)) if v is not None else cond & F.col(c).isNull()
    return cond


def _bracket_cond(t: _Target) -> Column:
    v = F.col(t.column)
    cond = v.isNotNull()
    if t.lo is not None:
        cond = cond & (v >= F.lit(t.lo))
    if t.hi is not None:
        cond = cond & (v <= F.lit(t.hi))
    return cond


def exact_quantiles(df: DataFrame, columns: list[str], probs: list[float],
                    group_cols: list[str] | None = None,
                    max_bracket: int = MAX_BRACKET,
                    accuracy: int = SKETCH_ACCURACY) -> QuantileResult:
    """Quantiles by linear interpolation between order statistics (position p(n - 1) from 0).

    ``df`` holds double-castable ``columns`` (nulls ignored) and optional grouping
    columns of few values, such as a class: every group's counts and bounds pass the driver.
    """
    group_cols = list(group_cols or [])
    base = df.select(*group_cols, *[F.col(c).cast("double").alias(c) for c in columns])
    counts_rows = base.groupBy(*group_cols).agg(
        *[F.count(c).alias(f"n_{i}") for i, c in enumerate(columns)]).collect()

    result = QuantileResult()
    targets: dict[tuple, _Target] = {}
    plan: dict[tuple, list[tuple[int, int, float]]] = {}
    for row in counts_rows:
        group = tuple(row[c] for c in group_cols)
        for i, c in enumerate(columns):
            n = int(row[f"n_{i}"])
            result.counts[(c, group)] = n
            if n == 0:
                result.values[(c, group)] = [None] * len(probs)
                continue
            entries = []
            for p in probs:
                pos = p * (n - 1)
                k0 = int(math.floor(pos))
                k1 = min(int(math.ceil(pos)), n - 1)
                entries.append((k0, k1, pos - k0))
                for k in (k0, k1):
                    targets.setdefault((c, group, k), _Target(c, group, k, inside=n))
            plan[(c, group)] = entries

    pending = [t for t in targets.values() if t.value is None]
    while True:
        wide = [t for t in pending if t.value is None and t.inside > max_bracket]
        if not wide:
            break
        _narrow(base, group_cols, wide, accuracy)
        pending = [t for t in pending if t.value is None]

    unresolved = [t for t in targets.values() if t.value is None]
    if unresolved:
        _rank_in_brackets(base, group_cols, unresolved)

    for (c, group), entries in plan.items():
        out = []
        for k0, k1, frac in entries:
            v0 = targets[(c, group, k0)].value
            v1 = targets[(c, group, k1)].value
            out.append(v0 + frac * (v1 - v0) if frac > 0 else v0)
        result.values[(c, group)] = out
    return result


def _narrow(base: DataFrame, group_cols: list[str], wide: list[_Target], accuracy: int) -> None:
    """One sketch pass and one count pass that shrink every wide bracket."""
    sketch_exprs = []
    for i, t in enumerate(wide):
        r = t.rank - t.below
        margin = 3.0 * t.inside / accuracy + 2.0
        qa = min(1.0, max(0.0, (r - margin) / t.inside))
        qb = min(1.0, max(0.0, (r + 1 + margin) / t.inside))
        cond = _group_cond(group_cols, t.group) & _bracket_cond(t)
        sketch_exprs.append(F.percentile_approx(F.when(cond, F.col(t.column)),
                                                [qa, qb], accuracy).alias(f"s_{i}"))
    srow = base.agg(*sketch_exprs).first()
    proposals = []
    count_exprs = []
    for i, t in enumerate(wide):
        a, b = srow[f"s_{i}"]
        proposals.append((a, b))
        cond = _group_cond(group_cols, t.group) & _bracket_cond(t)
        v = F.col(t.column)
        a, b = F.lit(a), F.lit(b)
        count_exprs += [F.count_if(cond & part).alias(f"{name}_{i}") for name, part in (
            ("below", v < a), ("low", v == a), ("between", (v > a) & (v < b)), ("high", (v == b) & (a < b)))]
    crow = base.agg(*count_exprs).first()
    for i, t in enumerate(wide):
        a, b = map(float, proposals[i])
        # The rank is one of the two values, or lies in a part that leaves both of them out.
        ends = {"below": (t.lo, math.nextafter(a, -math.inf)), "low": a,
                "between": (math.nextafter(a, math.inf), math.nextafter(b, -math.inf)), "high": b}
        left = t.inside
        for name, where in ends.items():
            n = int(crow[f"{name}_{i}"])
            if t.rank < t.below + n:
                if isinstance(where, float):
                    t.value = where
                else:
                    t.lo, t.hi, t.inside = *where, n
                break
            t.below += n
            left -= n
        else:
            t.lo, t.inside = math.nextafter(b, math.inf), left


def _rank_in_brackets(base: DataFrame, group_cols: list[str], targets: list[_Target]) -> None:
    """Rank the values inside each (small) bracket and read off the requested order statistic."""
    spark = base.sparkSession
    for i, t in enumerate(targets):
        t.tid = i
    columns = sorted({t.column for t in targets})
    fields = [T.StructField("tid", T.IntegerType()), T.StructField("column", T.StringType())]
    fields += [T.StructField(f"g_{j}", T.StringType()) for j in range(len(group_cols))]
    fields += [T.StructField("lo", T.DoubleType()), T.StructField("hi", T.DoubleType()),
               T.StructField("offset", T.LongType())]
    rows = [(t.tid, t.column, *[None if g is None else str(g) for g in t.group], t.lo, t.hi,
             t.rank - t.below) for t in targets]
    tdf = spark.createDataFrame(rows, T.StructType(fields))
    long = base.select(*[F.col(g).cast("string").alias(f"g_{j}") for j, g in enumerate(group_cols)],
                       F.explode(F.array(*[F.struct(F.lit(c).alias("column"),
                                                    F.col(c).alias("v")) for c in columns])).alias("e"))
    long = long.select("*", "e.column", "e.v").drop("e").where(F.col("v").isNotNull())
    keys = ["column"] + [f"g_{j}" for j in range(len(group_cols))]
    # The request table has one row per requested rank, so its size is bounded by design.
    joined = long.join(F.broadcast(tdf), [long[k].eqNullSafe(tdf[k]) for k in keys])
    joined = joined.where((F.col("lo").isNull() | (F.col("v") >= F.col("lo"))) &
                          (F.col("hi").isNull() | (F.col("v") <= F.col("hi"))))
    w = Window.partitionBy("tid").orderBy("v")
    picked = (joined.select("tid", "v", "offset", (F.row_number().over(w) - 1).alias("pos"))
              .where(F.col("pos") == F.col("offset")).select("tid", "v").collect())
    found = {r["tid"]: r["v"] for r in picked}
    for t in targets:
        t.value = found.get(t.tid)


def approx_quantiles(df: DataFrame, columns: list[str], probs: list[float],
                     accuracy: int = 1000) -> dict[str, list[float | None]]:
    """One-pass sketch quantiles: each value is a column value with rank error at most n / accuracy."""
    row = df.agg(*[F.percentile_approx(F.col(c).cast("double"), probs, accuracy).alias(c)
                   for c in columns]).first()
    return {c: (list(row[c]) if row[c] is not None else [None] * len(probs)) for c in columns}
