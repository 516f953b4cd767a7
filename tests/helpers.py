"""Comparison of Spark results with expected-result SQL run in DuckDB over the same Parquet tables."""

from __future__ import annotations

import math
import os

import duckdb
import numpy as np
import pandas as pd

TABLES = ["transactions", "pending_transactions", "customer_roster", "score_requests"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def sf_dir(sf: str = "sf0.01") -> str:
    return os.path.join(data_root(), sf)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, np.ndarray):
        return tuple(v.tolist())
    if isinstance(v, np.generic):
        return v.item()
    if isinstance(v, (list, tuple)):
        return tuple(v)
    return v


def _close(a, b, rel=1e-6, abs_=1e-9) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=rel, abs_tol=abs_)
    return a == b


def rows_of(pdf: pd.DataFrame, cols: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[cols].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return out


def _sort_key(row):
    return tuple((v is None, str(type(v)), v if v is not None else 0) for v in row)


def assert_same(spark_df, con, sql: str, key: list[str] | None = None, rel: float = 1e-6):
    """Rows of the Spark frame equal the SQL's rows (as multisets, floats within ``rel``)."""
    sp = spark_df.toPandas()
    ref = con.execute(sql).fetchdf()
    cols = list(sp.columns)
    assert sorted(cols) == sorted(ref.columns), (cols, list(ref.columns))
    a = rows_of(sp, cols)
    b = rows_of(ref, cols)
    assert len(a) == len(b), f"row counts differ: spark {len(a)} vs sql {len(b)}"
    if key:
        idx = [cols.index(k) for k in key]
        a.sort(key=lambda r: _sort_key([r[i] for i in idx]))
        b.sort(key=lambda r: _sort_key([r[i] for i in idx]))
    else:
        a.sort(key=_sort_key)
        b.sort(key=_sort_key)
    for ra, rb in zip(a, b):
        for c, x, y in zip(cols, ra, rb):
            assert _close(x, y, rel), f"column {c}: spark {x!r} vs sql {y!r} in {ra} / {rb}"
