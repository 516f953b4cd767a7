"""Error bounds of the approximate jobs, checked against exact answers from DuckDB."""

import math

import numpy as np

from payrisk.plans import analysis, profile
from tests.helpers import duck, sf_dir

DEDUP = """SELECT * REPLACE (CASE WHEN isnan(Amount) THEN NULL ELSE Amount END AS Amount,
                           CASE WHEN isnan("Value") THEN NULL ELSE "Value" END AS "Value")
           FROM transactions QUALIFY row_number() OVER (PARTITION BY TransactionId) = 1"""


def test_approx_quartiles_rank_error(spark):
    folder = sf_dir("sf0.01")
    con = duck(folder)
    for r in analysis.approx_quartiles_job(spark, folder).collect():
        vals = np.sort(np.array([v for (v,) in con.execute(
            f'SELECT "{r.column}" FROM ({DEDUP}) WHERE "{r.column}" IS NOT NULL').fetchall()]))
        n = len(vals)
        for p, q in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            assert q in set(vals.tolist())
            rank = np.searchsorted(vals, q, side="right")
            assert abs(rank - p * n) <= 0.01 * n


def test_approx_distinct_within_five_percent(spark):
    folder = sf_dir("sf0.01")
    con = duck(folder)
    for r in analysis.approx_distinct_counts_job(spark, folder).collect():
        c = r.column
        cond = f'NOT isnan("{c}")' if c in ("Amount", "Value") else "true"
        exact = con.execute(f'SELECT count(DISTINCT "{c}") FILTER (WHERE {cond}) FROM transactions').fetchall()[0][0]
        assert abs(r.distinct_estimate - exact) <= 0.05 * exact + 1e-9, c


def test_approx_top_accounts_bounds(spark):
    folder = sf_dir("sf0.01")
    con = duck(folder)
    n = con.execute("SELECT count(*) FROM transactions").fetchall()[0][0]
    true = dict(con.execute("SELECT AccountId, count(*) FROM transactions WHERE AccountId IS NOT NULL "
                            "GROUP BY 1").fetchall())
    got = {r.AccountId: r.count_estimate for r in analysis.approx_top_accounts_job(spark, folder).collect()}
    assert len(got) <= 10
    for k, est in got.items():
        assert abs(est - true[k]) <= 0.001 * n
    tenth = sorted(true.values(), reverse=True)[9]
    for k, c in true.items():
        if c > tenth + 0.002 * n:
            assert k in got


def test_binned_density_error_bound(spark):
    folder = sf_dir("sf0.01")
    exact = {r.point: r for r in profile.density_job(spark, folder).where("column = 'Amount'").collect()}
    con = duck(folder)
    lo, hi, s, n = con.execute(f"SELECT min(Amount), max(Amount), stddev_samp(Amount), count(Amount) FROM ({DEDUP})").fetchall()[0]
    h = s * n ** (-0.2)
    w = (hi - lo) / 10000
    bound = w / (2 * h * h * math.sqrt(2 * math.pi * math.e))
    for r in analysis.binned_density_job(spark, folder).collect():
        assert math.isclose(r.x, exact[r.point].x, rel_tol=1e-12, abs_tol=1e-9)
        assert abs(r.density - exact[r.point].density) <= bound * (1 + 1e-9) + 1e-300
